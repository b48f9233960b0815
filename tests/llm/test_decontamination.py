import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reqgauge.llm.decontamination import find_contamination
from reqgauge.llm.wu_manber import WuManber
from tests.llm import brute_force
from tests.llm.support import (
    Odd,
    assert_other_columns_preserved,
    make_docs_df,
    collect_sorted_by_id,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_tuples

RESULT_COLUMNS = ("n_words", "n_hit", "item_ids")


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@given(
    st.integers(0, 2**32), st.integers(1, 12), st.integers(2, 5), st.integers(0, 700)
)
@settings(deadline=None)
def test_wu_manber_search_matches_brute_force(
    seed, pattern_length, vocab_size, n_words
):
    rng = np.random.default_rng(seed)
    words = rng.integers(vocab_size, size=n_words)
    ngrams = brute_force.ngrams(words.tolist(), pattern_length)
    patterns = sorted(
        {
            *ngrams[::37],
            *map(tuple, rng.integers(vocab_size, size=(5, pattern_length)).tolist()),
        }
    )

    matches = sorted(zip(*WuManber(np.array(patterns)).search(words)))

    assert matches == [
        (start, patterns.index(gram))
        for start, gram in enumerate(ngrams)
        if gram in patterns
    ]


def test_wu_manber_skips_most_positions_in_clean_text():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(1000, size=(500, 10)))
    assert len(matcher.candidates(rng.integers(1000, size=100_000))) < 2000


@pytest.mark.parametrize("shard_bytes", [1 << 20, 200])
def test_matches_ngrams_and_short_items_ignoring_ascii_case_and_punctuation(
    spark, shard_bytes
):
    item_words = generate_text(1, 30).split()
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:20])),
        (2, "Où est"),
        (2, "solo"),
        (None, "x y"),
        (3, None),
    ]
    texts = [
        f"Before: {', '.join(item_words[4:16]).upper()}; after",
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        "é OÙ est, où-EST? Solo solo x",
        f"y x\ny {' '.join(item_words)}",
    ]

    result_df = find_contamination(
        make_docs_df(spark, texts),
        make_benchmark_df(spark, [*items, (4, "?!")]),
        10,
        shard_bytes,
    )

    rows = collect_sorted_by_id(result_df, *RESULT_COLUMNS, "contaminated", "spans")
    assert [row[:3] for row in rows] == brute_force.measure_contamination(texts, items)
    assert [row[3] for row in rows] == [True, False, False, True, True]
    assert [texts[3].encode()[start:end].decode() for start, end in rows[3][4]] == [
        "où-EST? Solo solo"
    ]


def test_handles_edge_cases(spark):
    items = [
        (1, generate_text(4, 12, "fr")),
        (1, generate_text(4, 12, "fr")),
        (2, " ".join(Odd.texts[-1].split()[-40:])),
    ]
    result_df = find_contamination(Odd.docs(spark), make_benchmark_df(spark, items))
    assert sorted(collect_tuples(result_df, *RESULT_COLUMNS)) == sorted(
        brute_force.measure_contamination(Odd.texts, items)
    )
    assert_other_columns_preserved(result_df, *RESULT_COLUMNS, "spans", "contaminated")


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_tuples(
            find_contamination(
                make_docs_df(spark, []), make_benchmark_df(spark, [(1, "a")])
            )
        )
        == []
    )
    assert collect_tuples(
        find_contamination(make_docs_df(spark, ["a b"]), make_benchmark_df(spark, [])),
        *RESULT_COLUMNS,
    ) == [(2, 0, [])]
