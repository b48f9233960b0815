import os
import random
from collections import Counter

import pytest
from tokenizers import AddedToken, Tokenizer

from reqgauge.llm import token_counts
from reqgauge.llm.pieces import load_tokenizer
from reqgauge.llm.token_counts import count_tokens
from tests.llm.support import Odd, make_docs_df, collect_sorted_by_id
from tests.support import collect_multiset, collect_tuples


def sizes(texts):
    tokenizer = load_tokenizer(None)
    return [
        (len((text or "").encode()), len(tokenizer.encode(text or "")))
        for text in texts
    ]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_json_tokenizer_tokens(tokenizer, texts):
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("broadcast_terms", [0, 30, 100_000])
def test_counts_match_full_text_tokenization(spark, broadcast_terms):
    rng = random.Random(1)
    parts = [" ", " ", "  ", " " * 17, "\n", "\r", "\t", "▁"]
    parts += ["the", "ing", ");", "é", "日本", "<s>", "<0x0A>", "7", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]

    counts_df = count_tokens(
        make_docs_df(spark, texts), broadcast_terms=broadcast_terms
    )

    assert collect_sorted_by_id(counts_df, "n_bytes", "n_tokens") == sizes(texts)


def test_rejects_tokenizer_with_multiword_pieces(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "text_pieces", lambda _: [b" of the"])
    with pytest.raises(ValueError, match="one pre-token at a time"):
        count_tokens(make_docs_df(spark, ["of the"]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_tokenizer_counts_match_library_including_edge_cases(spark, name):
    rng = random.Random(2)
    parts = [
        " ",
        "   ",
        "\n",
        "\u00a0",
        "The",
        "'ll",
        "'",
        "e\u0301",
        "İΣ",
        "日本",
        "42",
        "<|",
        "<|endoftext|>",
    ]
    texts = Odd.texts + [
        "".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)
    ]
    ids = Odd.ids + list(range(100, 3100))

    counts_df = count_tokens(
        make_docs_df(spark, texts, doc_id=ids),
        get_tokenizer_path(name),
        broadcast_terms=30,
    )

    expected = count_json_tokenizer_tokens(
        Tokenizer.from_file(get_tokenizer_path(name)), texts
    )
    assert collect_multiset(counts_df, "doc_id", "n_tokens") == Counter(
        zip(ids, expected)
    )


def test_added_tokens_count_once_and_truncation_is_ignored(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    tokenizer.add_tokens(
        [AddedToken("Qx Zy", normalized=True), AddedToken("qx zy w", normalized=True)]
    )
    texts = ["aQX\t\tZYb", "qx zy w<|endoftext|>qx zy", "<|ENDOFTEXT|>", "qx"]
    expected = count_json_tokenizer_tokens(tokenizer, texts)
    tokenizer.enable_truncation(1)
    tokenizer.save(str(tmp_path / "extended.json"))

    counts_df = count_tokens(make_docs_df(spark, texts), tmp_path / "extended.json")

    assert collect_sorted_by_id(counts_df, "n_tokens") == list(
        zip(expected)
    ) and expected[:2] == [3, 3]


def test_rejects_json_tokenizer_with_whitespace_stripping_added_tokens(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_tokens([AddedToken("<mask>", lstrip=True)])
    tokenizer.save(str(tmp_path / "masking.json"))
    with pytest.raises(ValueError, match="one pre-token at a time"):
        count_tokens(make_docs_df(spark, ["a <mask>"]), tmp_path / "masking.json")


def test_edge_case_rows(spark):
    expected = Counter(
        (doc_id, *counts) for doc_id, counts in zip(Odd.ids, sizes(Odd.texts))
    )
    assert collect_multiset(count_tokens(Odd.docs(spark))) == expected


def test_empty_input(spark):
    assert collect_tuples(count_tokens(make_docs_df(spark, []))) == []
