import math
import random

import pytest
from pyspark.sql import functions as F

from reqgauge.llm.mixing import (
    balance_sources,
    allocate_token_budget,
    explode_copies,
    list_sources,
    with_word_counts,
)
from tests.llm import brute_force
from tests.llm.support import Odd, assert_other_columns_preserved, make_docs_df
from tests.support import collect_multiset, group_rows, collect_tuples

WEIGHTS = {"big": 3, "small": 1, "tiny": 2, None: 1.2, "absent": 4, "unwanted": 0}


@pytest.fixture
def sized(spark):
    rng = random.Random(3)
    doc_counts = {
        "big": 3000,
        "small": 500,
        "tiny": 20,
        None: 300,
        "unwanted": 50,
        "unlisted": 50,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, math.ceil(rng.lognormvariate(4, 1)))
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def test_redistributes_excess_budget_from_capped_sources_by_weight():
    assert allocate_token_budget([10, 100, 400, 0, 90], [3, 2, 1, 5, 0], 1.5, 2) == [
        20,
        200,
        680,
        0,
        0,
    ]
    assert allocate_token_budget([10, 10], [1, 1], 5, 2) == [20, 20]


def test_exponentially_tilted_rates_meet_targets_with_bounded_rounding_error(sized):
    rows = balance_sources(sized, WEIGHTS, budget=0.6, max_copies=3).collect()

    rows_by_source = group_rows(rows, lambda row: row.source)
    assert sum(group[0].target for group in rows_by_source.values()) == pytest.approx(
        0.6 * sum(row.size for row in rows)
    )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in rows
    )
    for group in rows_by_source.values():
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            group[0].target, rel=1e-5
        )
        assert (
            abs(sum(row.copies * row.size for row in group) - group[0].target)
            <= max(row.size for row in group) / 2
        )
    for source in ("big", "small", None):
        tilts = [
            math.log(row.rate) / row.size
            for row in rows_by_source[source]
            if row.rate < 3
        ]
        assert min(tilts) == pytest.approx(max(tilts))
    assert {row.copies for row in rows_by_source["tiny"]} == {3}
    assert {
        row.copies for row in rows_by_source["unwanted"] + rows_by_source["unlisted"]
    } == {0}
    high_rate_rows = [row for row in rows_by_source["big"] if row.rate > 0.8]
    assert sum(row.copies for row in high_rate_rows) == pytest.approx(
        sum(row.rate for row in high_rate_rows), rel=0.05
    )


def test_sampling_depends_on_seed_not_partitioning(sized):
    def sample_copies(n_partitions, seed):
        return collect_multiset(
            balance_sources(
                sized.repartition(n_partitions), {"big": 1}, 0.7, seed=seed
            ),
            "doc_id",
            "copies",
        )

    assert (
        sample_copies(1, seed=1) == sample_copies(5, seed=1) != sample_copies(5, seed=2)
    )


def test_rounds_duplicate_rows_individually(spark):
    docs_df = spark.createDataFrame(
        [(7, "a", 10)] * 10 + [(8, "a", None)], "doc_id long, source string, size long"
    )
    assert collect_multiset(
        explode_copies(balance_sources(docs_df, {"a": 1}, budget=1.3)), "copy"
    ) == {(1,): 10, (2,): 3}


def test_large_groups_of_duplicate_rows_meet_targets_exactly(spark):
    docs_df = spark.range(120_000).selectExpr(
        "NULL::long AS doc_id", "if(id % 3 = 0, 'a', 'b') AS source", "5 AS size"
    )

    mixed_df = balance_sources(docs_df, {"a": 1, "b": 1}, budget=1.1)

    counts = collect_tuples(mixed_df.groupBy("source", "copies").count())
    assert sorted(counts) == [
        ("a", 1, 14_000),
        ("a", 2, 26_000),
        ("b", 0, 14_000),
        ("b", 1, 66_000),
    ]


@pytest.mark.parametrize(
    ("budget", "copies"),
    [(0, 0), (0.49, 0), (0.5, 1), (1, 1), (1.49, 1), (1.5, 2), (9, 2)],
)
def test_rounds_single_document_to_nearest_copy_count(spark, budget, copies):
    docs_df = spark.sql("SELECT 1 AS doc_id, 'a' AS source, 100 AS size")
    assert collect_tuples(balance_sources(docs_df, {"a": 1}, budget), "copies") == [
        (copies,)
    ]


def test_texts_are_not_shuffled(sized, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    balance_sources(
        sized.withColumn("text", F.repeat("source", "size")), WEIGHTS, budget=0.6
    ).explain()

    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("BroadcastExchange") > 0


def test_handles_edge_cases(spark):
    sized_df = with_word_counts(Odd.docs(spark))
    assert list_sources(sized_df) == ["", "news", "web", None]

    mixed_df = balance_sources(
        sized_df, dict.fromkeys(list_sources(sized_df), 1), budget=1.5
    )

    rows = collect_tuples(mixed_df, "source", "size", "copies")
    assert sorted(size for _, size, _ in rows) == sorted(
        len(brute_force.words(text)) for text in Odd.texts
    )
    assert all(
        copies == (2 if size else 0) for source, size, copies in rows if source != "web"
    )
    assert_other_columns_preserved(mixed_df, "target", "rate", "copies")


def test_handles_empty_input(spark):
    assert (
        collect_tuples(balance_sources(with_word_counts(make_docs_df(spark, [])), {}))
        == []
    )
