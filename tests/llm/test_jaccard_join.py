import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reqgauge.llm.divide_skip import InvertedIndex
from reqgauge.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm import brute_force
from tests.llm.support import (
    Odd,
    assert_other_columns_preserved,
    make_docs_df,
    apply_random_edits,
    collect_sorted_by_id,
    generate_text,
)
from tests.support import collect_multiset, collect_tuples


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def make_near_duplicate_clusters():
    """Generate one large and several small clusters around the threshold, a transitive chain and texts sharing a passage."""
    rng = random.Random(1)
    shared_passage = generate_text(0, 60)
    texts = [
        apply_random_edits(generate_text(1, 150), seed, rng.randrange(6))
        for seed in range(220)
    ]
    texts += [
        apply_random_edits(
            generate_text(cluster_seed, 70), rng.random(), rng.randrange(4)
        )
        for cluster_seed in range(2, 25)
        for _ in range(4)
    ]
    texts += [make_numbered_words(start, start + 60) for start in range(0, 120, 6)]
    texts += [
        f"{generate_text(seed, rng.randrange(30))} {shared_passage}"
        for seed in range(100, 160)
    ]
    texts += [generate_text(seed, 50) for seed in range(200, 230)] + [
        "a b",
        "A\tB",
        "a b c",
        "b a",
        "a b c d e",
        "a " * 9,
    ]
    return rng.sample(texts, len(texts))


@given(st.integers(0, 2**32), st.integers(1, 8))
@settings(deadline=None, max_examples=40)
def test_divide_skip_search_matches_brute_force(seed, threshold):
    rng = np.random.default_rng(seed)
    sets = [np.unique(rng.zipf(1.3, rng.integers(15)) % 2000) for _ in range(1500)]
    query = np.unique(np.concatenate(sets[700:703]))

    matches = zip(*InvertedIndex(sets).search(query, threshold, 100, 1400))

    overlaps = [
        (set_id, len(set(query) & set(sets[set_id]))) for set_id in range(100, 1400)
    ]
    assert list(matches) == [
        (set_id, overlap) for set_id, overlap in overlaps if overlap >= threshold
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"), [(5, 75, 12_000), (2, 90, 1500)]
)
def test_groups_and_link_counts_match_brute_force(
    spark, width, percent, block_shingles
):
    texts = make_near_duplicate_clusters()
    result_df = near_duplicate_groups(
        make_docs_df(spark, texts), width, percent / 100, block_shingles
    )
    expected = brute_force.jaccard_groups(texts, width, percent)
    assert (
        collect_sorted_by_id(result_df, "n_shingles", "component_id", "n_links")
        == expected
    )


def test_large_near_duplicate_cluster_avoids_per_block_search(spark):
    n_docs = 6000
    words_expr = F.expr(
        "transform(sequence(0, 99), place -> if(place = id % 100, 'own' || id, 'w' || place))"
    )
    docs_df = spark.range(n_docs).select(
        F.col("id").alias("doc_id"), F.array_join(words_expr, " ").alias("text")
    )

    # The cluster spans over a thousand blocks of this size, so searching them all would take millions of queries.
    result_df = near_duplicate_groups(docs_df, block_shingles=400)

    assert collect_multiset(result_df, "component_id", "n_links") == {
        (0, n_docs - 1): n_docs
    }


def test_handles_texts_larger_than_block_size(spark):
    texts = [
        apply_random_edits(generate_text(1, 600), seed, n_edits)
        for seed, n_edits in enumerate([0, 1, 1, 2, 14, 16, 40])
    ]
    result_df = near_duplicate_groups(make_docs_df(spark, texts), block_shingles=100)
    assert collect_sorted_by_id(
        result_df, "n_shingles", "component_id", "n_links"
    ) == brute_force.jaccard_groups(texts)


def test_similar_pairs_compares_distinct_sets_with_inclusive_threshold(spark):
    texts = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 79),
        make_numbered_words(26, 104),
        make_numbered_words(0, 104).upper(),
        make_numbered_words(0, 104),
    ]
    assert sorted(collect_tuples(similar_pairs(make_docs_df(spark, texts)))) == [
        (0, 1, 0.75),
        (0, 3, 1.0),
        (0, 4, 1.0),
    ]


def test_handles_edge_cases(spark):
    result_df = near_duplicate_groups(Odd.docs(spark))

    groups = brute_force.jaccard_groups(Odd.texts)
    member_ids = [
        [Odd.ids[i] for i, other in enumerate(groups) if other[1] == component_id]
        for _, component_id, _ in groups
    ]
    min_ids = [
        min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for ids in member_ids
    ]
    expected = [
        (doc_id, n_shingles, min_id, n_links)
        for doc_id, (n_shingles, _, n_links), min_id in zip(Odd.ids, groups, min_ids)
    ]
    assert sorted(collect_tuples(result_df), key=repr) == sorted(expected, key=repr)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(Odd.docs(spark))
    assert collect_multiset(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        set(zip(Odd.ids, Odd.texts)) - {(None, generate_text(1, 120))}, 1
    )
    assert_other_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert collect_tuples(near_duplicate_groups(make_docs_df(spark, []))) == []
