import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reqgauge.llm.language_id import identify_language, train_language_models
from reqgauge.llm.piece_lattice import Lattice, PieceTrie
from reqgauge.llm.texts import Texts
from tests.llm.support import (
    SYLLABLES,
    Odd,
    assert_other_columns_preserved,
    make_docs_df,
    collect_sorted_by_id,
    generate_text,
)
from tests.support import collect_multiset, collect_tuples


def enumerate_segmentations(word, pieces):
    if not word:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(pieces) if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in enumerate_segmentations(word[len(pieces[piece_id]) :], pieces)
    ]


def test_lattice_sums_over_all_segmentations():
    trie = PieceTrie(
        [b" a", b" ab", b"ab", b"ba", b"aba", b"abab", b"bb", "é".encode(), b"b a"]
    )
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(trie.pieces)), 2))
    words = ["ababab", "b", "abbéba", "aaaa"]
    word_counts = np.array([1, 2, 3, 4])
    lattice = Lattice(trie, Texts.of(pa.array(words)))

    log_likelihoods = []
    expected_counts = np.zeros(len(trie.pieces))
    for word, count in zip(words, word_counts):
        paths = enumerate_segmentations(f" {word}".encode(), trie.pieces)
        weights = np.array([np.exp(log_probs[:, path].sum(axis=1)) for path in paths])
        log_likelihoods.append(np.log(weights.sum(axis=0)))
        for path, posterior in zip(paths, weights[:, 0] / weights[:, 0].sum()):
            np.add.at(expected_counts, path, count * posterior)
    assert lattice.log_likelihoods(log_probs).T == pytest.approx(
        np.array(log_likelihoods)
    )
    assert lattice.expected_counts(log_probs[0], word_counts) == pytest.approx(
        expected_counts
    )


def test_identifies_language_of_held_out_docs_from_full_text_only(spark):
    langs = list(SYLLABLES) * 60
    training_df = make_docs_df(
        spark,
        [generate_text(seed, 60, lang) for seed, lang in enumerate(langs)],
        lang=langs,
    )
    models = train_language_models(training_df, docs_per_language=30)
    texts = [generate_text(1000 + seed, 8, lang) for seed, lang in enumerate(langs)]
    texts += [
        f"{generate_text(1, 3000)} {generate_text(2, 9000, 'fr')}",
        generate_text(3, 20, "de").upper(),
        "Совсем другой язык и письмо",
    ]

    *known_lang_rows, unknown_lang_row = collect_sorted_by_id(
        identify_language(make_docs_df(spark, texts), models), "lang_pred", "score"
    )

    assert [lang for lang, _ in known_lang_rows] == [*langs, "fr", "de"]
    assert unknown_lang_row[1] < 0.01 and all(
        0.9 < score <= 1 for _, score in known_lang_rows
    )
    assert np.exp(models.log_probabilities).sum(axis=1) == pytest.approx(1)


def test_breaks_language_ties_alphabetically(spark):
    docs_df = make_docs_df(spark, [generate_text(1, 50)] * 2, lang=["b", "a"])
    predictions = collect_tuples(
        identify_language(docs_df, train_language_models(docs_df.coalesce(1))),
        "lang_pred",
        "score",
    )
    assert predictions == [("a", pytest.approx(0.5))] * 2


def test_handles_edge_cases(spark):
    docs_df = Odd.docs(spark).unionByName(
        make_docs_df(spark, ["12 + 3 = 15 €"], doc_id=[7]), allowMissingColumns=True
    )
    result_df = identify_language(docs_df, train_language_models(docs_df))

    rows = collect_tuples(result_df, "doc_id", "lang_pred", "score")
    assert sorted(row for row in rows if row[1] == "und") == [
        (doc_id, "und", 0.0) for doc_id in (1, 2, 3, 7)
    ]
    assert Counter(row[:2] for row in rows if row[0] in (4, 5, 6)) == {
        (4, "fr"): 3,
        (5, "en"): 2,
        (6, "en"): 1,
    }
    assert len(rows) == len(Odd.ids) + 1 and not any(math.isnan(row[2]) for row in rows)
    assert_other_columns_preserved(result_df.filter("doc_id = 4"), "lang_pred", "score")


def test_handles_empty_input(spark):
    models = train_language_models(make_docs_df(spark, []))
    assert collect_tuples(identify_language(make_docs_df(spark, []), models)) == []
    assert collect_multiset(
        identify_language(make_docs_df(spark, ["words"]), models), "lang_pred", "score"
    ) == {("und", 0.0): 1}
