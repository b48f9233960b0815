import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reqgauge.llm.substring_dedup import remove_repeated_substrings
from reqgauge.llm.suffix_sort import sort_suffixes
from tests.llm import brute_force
from tests.llm.support import (
    Odd,
    assert_other_columns_preserved,
    make_docs_df,
    apply_random_edits,
    collect_sorted_by_id,
    generate_text,
)
from tests.support import collect_tuples


def dedup_stat_columns():
    return "n_bytes", "n_removed", F.size("spans"), "kept_bytes"


@given(
    st.integers(0, 2**32),
    st.integers(1, 20),
    st.integers(1, 3),
    st.sampled_from([None, [1, 0x9E3779B97F4A7C13]]),
)
@settings(deadline=None)
def test_suffix_sort_is_exact_when_first_hash_base_collides(
    seed, depth, n_symbols, bases
):
    rng = np.random.default_rng(seed)
    data = rng.integers(n_symbols, size=300, dtype=np.uint8)
    starts = rng.permutation(300 - depth + 1)
    bounds = np.sort([0, *rng.integers(len(starts), size=6), len(starts)])

    order, lcp = sort_suffixes(data, starts, bounds, depth, bases)

    for lo, hi in zip(bounds, bounds[1:]):
        windows = [data[start : start + depth].tolist() for start in order[lo:hi]]
        expected_lcp = [
            [*np.equal(left, right), False].index(False)
            for left, right in zip(windows, windows[1:])
        ]
        assert sorted(order[lo:hi]) == sorted(starts[lo:hi])
        assert windows == sorted(windows) and lcp[lo:hi].tolist()[:-1] == expected_lcp


def test_suffix_sort_raises_on_unresolved_hash_collision():
    with pytest.raises(ArithmeticError):
        sort_suffixes(
            np.frombuffer(b"abba", np.uint8),
            np.array([0, 2]),
            np.array([0, 2]),
            2,
            bases=[1],
        )


@pytest.mark.parametrize(
    ("min_bytes", "max_witnesses"), [(400, 4096), (400, 5), (11, 40), (1, 4096)]
)
def test_removed_bytes_match_brute_force(spark, min_bytes, max_witnesses):
    rng = random.Random(2)
    passage = generate_text(0, 100)
    texts = [
        f"{generate_text(seed, rng.randrange(90))}{passage[: rng.randint(380, 520)]}{seed}"
        for seed in range(1, 60)
    ]
    texts += [
        apply_random_edits(generate_text(70, 900, "fr"), seed, 6) for seed in range(4)
    ] + [generate_text(71, 9000), generate_text(72, 80) * 3]
    texts += [
        "a" * 400,
        "b" * 401,
        "cd" * 900,
        passage[:200],
        passage[200:],
        "".join(rng.choices("01", k=900)),
    ]

    result_df = remove_repeated_substrings(
        make_docs_df(spark, texts), min_bytes, max_witnesses
    )

    assert collect_sorted_by_id(
        result_df, *dedup_stat_columns()
    ) == brute_force.without_repeats(texts, min_bytes)


def test_drops_multibyte_characters_split_by_span_boundary(spark):
    result_df = remove_repeated_substrings(
        make_docs_df(spark, ["1 same é!", "2 same è?", None, ""]), min_bytes=6
    )
    assert collect_sorted_by_id(result_df, "text", "kept_bytes", "spans") == [
        ("1!", b"1\xa9!", [(1, 8)]),
        ("2?", b"2\xa8?", [(1, 8)]),
        (None, b"", []),
        ("", b"", []),
    ]


def test_very_long_duplicates_and_periodic_texts(spark):
    long_text = generate_text(1, 300_000)
    result_df = remove_repeated_substrings(
        make_docs_df(spark, [f"1{long_text}", f"{long_text}2", f"3{'na' * 200_000}4"])
    )
    assert collect_sorted_by_id(result_df, "text", F.size("spans")) == [
        ("1", 1),
        ("2", 1),
        ("34", 1),
    ]


def test_edge_case_rows(spark):
    result_df = remove_repeated_substrings(Odd.docs(spark))
    assert sorted(collect_tuples(result_df, *dedup_stat_columns())) == sorted(
        brute_force.without_repeats(Odd.texts, 400)
    )
    assert_other_columns_preserved(result_df, "n_bytes", "spans")


def test_empty_input(spark):
    assert collect_tuples(remove_repeated_substrings(make_docs_df(spark, []))) == []
