"""Compare the partitioned and optimized analyses with naive reference implementations."""

import random
from datetime import timedelta
from itertools import combinations
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from reqgauge.operators import loads
from reqgauge.operators.co_failures import group_by_shared_hours
from reqgauge.operators.components import connected_components
from reqgauge.operators.outliers import clipped_latency_baseline
from reqgauge.operators.retries import retry_chains
from reqgauge.operators.skew import skew_aware_join
from reqgauge.sources.tables import read_logs
from tests.support import (
    ago,
    collect_multiset,
    group_rows,
    make_logs_df,
    request,
    collect_tuples,
)


def reference_sigma_clip(latencies):
    remaining, iterations = latencies, 0
    while True:
        count, total = len(remaining), sum(remaining)
        squared_threshold = 9 * (count * sum(ms * ms for ms in remaining) - total**2)
        inliers = [
            ms
            for ms in remaining
            if count * ms <= total or (count * ms - total) ** 2 <= squared_threshold
        ]
        if len(inliers) == count:
            return (
                len(latencies),
                len(latencies) - count,
                iterations,
                fmean(remaining),
                pstdev(remaining),
                max(remaining),
            )
        remaining, iterations = inliers, iterations + 1


def assert_clipping_matches_reference(logs_df):
    groups = group_rows(
        collect_tuples(logs_df, "endpoint", "execution_time"), lambda row: row[0]
    )
    expected = {
        endpoint: reference_sigma_clip([ms for _, ms in rows])
        for endpoint, rows in groups.items()
        if len(rows) >= 10
    }
    actual = {
        endpoint: tuple(stats)
        for endpoint, *stats in collect_tuples(clipped_latency_baseline(logs_df))
    }
    assert actual == {
        endpoint: pytest.approx(stats, rel=1e-12)
        for endpoint, stats in expected.items()
    }


def test_clipping_on_edge_cases(spark):
    rng = random.Random(5)
    samples = [
        [7] * 10,
        [0] * 9,
        [0] * 10 + [1],
        [0] * 30 + [4**power for power in range(15)],
    ]
    boundary_samples = [
        [low] * 9 + [low + gap]
        for low in (0, 3, 2**31 - 1000)
        for gap in (1, 7, 10, 999)
    ]
    heavy_tailed_samples = [
        [int(rng.paretovariate(1.2) * 3) for _ in range(rng.randint(10, 200))]
        for _ in range(100)
    ]
    indexed_samples = enumerate(samples + boundary_samples + heavy_tailed_samples)
    rows = [
        request(ms=ms, endpoint=str(index))
        for index, sample in indexed_samples
        for ms in sample
    ]
    assert_clipping_matches_reference(make_logs_df(spark, rows))


def test_clipping_on_typical_traffic(spark, data_root):
    assert_clipping_matches_reference(read_logs(spark, data_root / "sf0.01"))


def test_retry_chains_across_time_slices(spark):
    rng, rows = random.Random(7), []
    for client_id, error_rate in enumerate((0.2, 0.7, 0.97, 1.0)):
        time = ago(days=1)
        gaps = [0, 10_000, 29_999, 30_000, 30_000] + [30_001, 600_000] * (
            error_rate < 1
        )
        for _ in range(400):
            time += timedelta(milliseconds=rng.choice(gaps))
            rows.append(
                request(
                    time,
                    rng.randrange(9),
                    500 if rng.random() < error_rate else 200,
                    ip=str(client_id),
                )
            )
    rng.shuffle(rows)
    rows = [{**row, "id": row_id} for row_id, row in enumerate(rows)]
    chains = []
    for (ip, time), (row, *_) in sorted(
        group_rows(rows, lambda row: (row["ip"], row["request_time"])).items()
    ):
        previous = chains and chains[-1][-1]
        follows_error = previous and previous["ip"] == ip and previous["status"] == 500
        if not follows_error or time - previous["request_time"] > timedelta(seconds=30):
            chains.append([])
        chains[-1].append(row)
    expected = [
        (
            chain[0]["id"],
            len(chain),
            chain[-1]["status"],
            sum(row["execution_time"] for row in chain),
        )
        for chain in chains
        if len(chain) > 1
    ]

    actual = collect_tuples(
        retry_chains(make_logs_df(spark, rows)),
        "first_id",
        "attempts",
        "final_status",
        "execution_ms",
    )

    assert sorted(actual) == sorted(expected)
    assert max(attempts for _, attempts, _, _ in actual) > 300


def reference_co_failure_groups(failure_hours):
    groups = {endpoint: {endpoint} for endpoint in failure_hours}
    for left, right in combinations(failure_hours, 2):
        if (
            4 * len(failure_hours[left] & failure_hours[right])
            >= len(failure_hours[left] | failure_hours[right])
            and right not in groups[left]
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (endpoint, len(failure_hours[endpoint]), min(members), len(members))
        for endpoint, members in groups.items()
    )


def test_group_by_shared_hours_matches_pairwise_reference(spark):
    rng, failure_hours = random.Random(11), {}
    for scenario in range(60):
        hour_range = range(1000 * scenario, 1000 * scenario + rng.choice([15, 40, 300]))
        outage_hours = hour_range[: rng.randrange(4)]
        for endpoint_index in range(rng.randint(1, 20)):
            sampled_hours = rng.sample(hour_range, rng.choice([1, 1, 2, 3, 5, 8, 13]))
            failure_hours[f"/{endpoint_index}/{scenario}"] = {
                *sampled_hours,
                *(hour for hour in outage_hours if rng.random() < 0.8),
            }
    pairs = [
        (endpoint, hour)
        for endpoint in failure_hours
        for hour in failure_hours[endpoint]
    ]
    failures_df = spark.createDataFrame(pairs, "endpoint string, hour int")

    assert sorted(
        collect_tuples(group_by_shared_hours(failures_df, block_size=2))
    ) == reference_co_failure_groups(failure_hours)


def test_large_outage_avoids_pairwise_comparison(spark):
    n_endpoints = 60_000
    hours_col = F.when(F.col("id") % 2 == 0, F.array(F.lit(0))).otherwise(
        F.array(F.lit(0), "id", -F.col("id"))
    )
    failures_df = (
        spark.range(n_endpoints)
        .select(F.col("id").cast("string"), F.explode(hours_col))
        .toDF("endpoint", "hour")
    )
    group_sizes_df = group_by_shared_hours(failures_df).groupBy("group_size").count()
    assert collect_tuples(group_sizes_df) == [(n_endpoints, n_endpoints)]


def test_connected_components_on_long_shuffled_chain(spark):
    nodes = random.Random(2).sample(range(200), 200)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (501, 500), (600, 600)], "a int, b int"
    )
    assert dict(collect_tuples(connected_components(edges_df))) == {
        **dict.fromkeys(range(1, 200), 0),
        501: 500,
    }


def test_duplicate_load_detection_is_exact_when_all_checksums_collide(
    spark, monkeypatch
):
    monkeypatch.setattr(loads, "_digest", lambda: F.lit(0))
    x = {"rows_scanned": None, "joins_count": 0}
    y = {"rows_scanned": 0, "joins_count": None}
    runs = {
        "a": [x, x, y],
        "b": [x, y, y],
        "c": [y, x, x],
        "d": [y, y, x],
        "e": [x, x, x],
        "f": [x, y],
        None: [x, y],
    }
    logs_df = make_logs_df(
        spark,
        [
            request(etl_run_id=run_id, **record)
            for run_id, records in runs.items()
            for record in records
        ],
    )
    assert sorted(
        collect_tuples(loads.duplicate_loads(logs_df), "etl_run_id", "original_run_id")
    ) == [("c", "a"), ("d", "b")]


@pytest.mark.parametrize("limit", [2, 100])
def test_skew_aware_join_matches_inner_join_regardless_of_lookup_size(spark, limit):
    skewed_df = spark.range(300).select(
        "id", F.greatest(F.col("id") % 30, F.lit(10)).alias("key")
    )
    lookup_df = (
        skewed_df.groupBy("key")
        .count()
        .filter("key != 12")
        .withColumn("double", F.col("key") * 2)
    )
    assert collect_multiset(
        skew_aware_join(skewed_df, lookup_df, "key", "count", limit)
    ) == collect_multiset(skewed_df.join(lookup_df.drop("count"), "key"))
