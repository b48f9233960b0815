"""Check that sketch estimates match exact results within their error bounds."""

import math
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import pytest

from reqgauge.operators import sketches
from reqgauge.operators.rejects import reject_sample
from reqgauge.plans.rollups import LATENCY_SUMMARIES_TABLE, update_latency_summaries
from reqgauge.schemas import REJECTS_TABLE
from reqgauge.sources.tables import read_logs
from reqgauge.sources.tableset import TableSet
from tests.support import (
    ago,
    generate_edge_case_requests,
    make_df,
    group_rows,
    make_logs_df,
    make_reject,
    request,
    collect_tuples,
    values,
)


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def logs(spark, data_root, request):
    if request.param == "typical":
        return read_logs(spark, data_root / "sf0.1")
    return make_logs_df(
        spark, make_edge_case_requests() if request.param == "awkward" else []
    )


def make_edge_case_requests():
    key_collision_rows = [
        request(ago(days=20), 2**31 - 1, ip=ip, endpoint=path)
        for ip, path in [("1:", "a"), ("1", ":a")] * 3
    ]
    return (
        generate_edge_case_requests(600, span=timedelta(days=12))
        + key_collision_rows
        + [request(ago(days=40), ip="")]
    )


@pytest.fixture(scope="module")
def rows(logs):
    return (
        logs.select("ip", "endpoint", "status", "request_time", "execution_time")
        .toArrow()
        .to_pylist()
    )


def get_percentile_bounds(requests, percentile):
    """Return the exact latencies at `percentile` - 0.5 and `percentile` + 0.5."""
    latencies = sorted(row["execution_time"] for row in requests)
    return [
        latencies[
            math.ceil(Fraction(10 * percentile + offset, 1000) * len(latencies)) - 1
        ]
        for offset in (-5, 5)
    ]


def test_latency_percentiles(logs, rows):
    groups = group_rows(rows, lambda row: row["endpoint"])
    actual = collect_tuples(sketches.approx_latency_percentiles(logs))
    assert sorted(row[:2] for row in actual) == sorted(
        (name, len(group)) for name, group in groups.items()
    )
    for endpoint, _, *estimates in actual:
        for percentile, estimate in zip((50, 95, 99), estimates):
            low, high = get_percentile_bounds(groups[endpoint], percentile)
            assert low <= estimate <= high


def test_weekly_percentiles(logs, rows):
    def get_endpoint_week_key(row):
        return row["endpoint"], row["request_time"].date() - timedelta(
            row["request_time"].weekday()
        )

    groups = group_rows(rows, get_endpoint_week_key)
    actual = collect_tuples(
        sketches.weekly_percentiles(sketches.latency_summaries(logs))
    )
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for endpoint, week, _, *estimates in actual:
        for percentile, estimate in zip((95, 99), estimates):
            low, high = get_percentile_bounds(groups[endpoint, week], percentile)
            assert 0.99 * low <= estimate <= 1.01 * high


def test_incremental_summaries_match_full_recompute(spark, tmp_path):
    logs_df = make_logs_df(spark, make_edge_case_requests())
    for batch_id in (0, 1, 1):
        update_latency_summaries(
            logs_df.filter(f"id % 2 = {batch_id}"), tmp_path, batch_id
        )
    stored_df = TableSet(spark, tmp_path).read(LATENCY_SUMMARIES_TABLE)
    assert sorted(collect_tuples(stored_df)) == sorted(
        collect_tuples(sketches.latency_summaries(logs_df))
    )


def test_distinct_clients(logs, rows):
    rows_by_day = dict(group_rows(rows, lambda row: row["request_time"].date()))
    actual = collect_tuples(sketches.approx_distinct_clients(logs))
    assert sorted(row[:2] for row in actual) == sorted(
        (day, len(group)) for day, group in rows_by_day.items()
    )
    for day, _, *estimates in actual:
        error_rows = [row for row in rows_by_day[day] if row["status"] == 500]
        trailing_week_rows = [
            row
            for offset in range(7)
            for row in rows_by_day.get(day - timedelta(offset), [])
        ]
        for requests, estimate in zip(
            (rows_by_day[day], error_rows, trailing_week_rows), estimates
        ):
            exact_count = len({row["ip"] for row in requests} - {""})
            assert abs(estimate - exact_count) <= (
                exact_count and max(2, 0.05 * exact_count)
            )


def test_heavy_callers(logs, rows):
    exact_counts = Counter((row["ip"], row["endpoint"]) for row in rows)
    row_count = len(rows)
    actual = collect_tuples(sketches.approx_heavy_callers(logs.repartition(5)))
    assert {
        pair for pair, count in exact_counts.items() if 1000 * count >= row_count
    } <= {row[:2] for row in actual}
    for ip, endpoint, estimate, total_requests in actual:
        assert 2000 * exact_counts[ip, endpoint] >= row_count == total_requests
        assert 2000 * abs(estimate - exact_counts[ip, endpoint]) <= row_count


def test_reject_sample_is_stratified_uniform_and_deterministic(spark):
    reasons = [f"kind {index % 50}: {index}" for index in range(5000)] + [
        "rare",
        "rare",
        "Rare",
        ": no kind",
    ]
    rejects_df = make_df(
        spark, REJECTS_TABLE, [make_reject(reason) for reason in reasons]
    )

    sample = sorted(collect_tuples(reject_sample(rejects_df)))

    category_counts = Counter(reason.split(":")[0] for reason in reasons)
    expected = [
        (category, index + 1, count)
        for category, count in sorted(category_counts.items())
        for index in range(min(count, 20))
    ]
    assert [row[:3] for row in sample] == expected
    assert all(
        reason == reasons[reject_id - 1] for _, _, _, reject_id, reason, _ in sample
    )
    quintile_counts = Counter(row[3] // 1000 for row in sample)
    assert all(150 <= quintile_counts[quintile] <= 250 for quintile in range(5))
    assert sorted(collect_tuples(reject_sample(rejects_df.repartition(7)))) == sample
    assert set(values(reject_sample(rejects_df, seed=1), "id")) != {
        row[3] for row in sample
    }
