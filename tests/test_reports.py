"""Test reports against hand-calculated values, using rows at the rule thresholds."""

import pytest

from reqgauge.operators import (
    audits,
    diagnostics,
    endpoints,
    evidence,
    headline,
    loads,
    traffic,
)
from reqgauge.operators.totals import aggregate_totals
from reqgauge.schemas import LOGS_TABLE, RUNS_TABLE, STORE_SCHEMAS
from tests.support import (
    NOW,
    ago,
    make_df,
    make_logs_df,
    request,
    make_run,
    collect_tuples,
    values,
)


@pytest.fixture(scope="module")
def logs(spark):
    rows = [
        request(ago(hours=1, milliseconds=1), 100, rows_scanned=0, joins_count=0),
        request(ago(hours=1), 101, rows_scanned=None, joins_count=None),
        request(ago(minutes=50), 300, 404, rows_scanned=4999, joins_count=2),
        request(ago(minutes=40), 301, rows_scanned=5000, joins_count=3),
        request(ago(minutes=30), 500, 500),
        request(ago(minutes=20), 501),
        request(ago(days=7), 700),
        request(ago(days=7, milliseconds=1), 701),
        request(ago(days=90), 3000),
        request(ago(days=90, milliseconds=1), 5000),
        request(ago(seconds=-1), 5001, 500, "/b", rows_scanned=6000, joins_count=5),
        request(ago(days=15), 2999, 200, "/b"),
    ]
    return make_logs_df(spark, rows)


def make_request_group(size=100, errors=0, breaches=0, **overrides):
    """Build `size` requests where the first `errors` fail and the last `breaches` breach the SLA."""
    return [
        request(
            **{
                "ms": 501 if size - index <= breaches else 0,
                "status": 500 if index < errors else 200,
                **overrides,
            }
        )
        for index in range(size)
    ]


def assert_labels_by_endpoint(spark, report, cases, *columns):
    rows = [
        row
        for name, (settings, _) in enumerate(cases)
        for row in make_request_group(endpoint=str(name), **settings)
    ]
    actual = {
        name: tuple(labels)
        for name, *labels in collect_tuples(
            report(make_logs_df(spark, rows)), "endpoint", *columns
        )
    }
    assert actual == {
        str(name): labels for name, (_, labels) in enumerate(cases) if labels
    }


def test_health_and_risk_scores(logs):
    assert collect_tuples(headline.health_score(logs)) == [
        (12, 1.6, 75.0, 16.67, 8.33, 58.33, 70.83)
    ]
    assert collect_tuples(
        endpoints.endpoint_risk(logs), "endpoint", "endpoint_risk_score"
    ) == [("/b", 90.0), ("/a", 52.5)]


def test_latency_buckets_and_severity_distribution(logs):
    assert collect_tuples(traffic.latency_buckets(logs)) == [
        ("Slow", 5),
        ("Moderate", 4),
        ("Good", 2),
        ("Excellent", 1),
    ]
    severities = collect_tuples(
        traffic.severity_distribution(logs), "alert_severity", "request_count"
    )
    assert severities == [("NORMAL", 9), ("MEDIUM", 2), ("HIGH", 1)]


def test_only_recent_trend_counts_404_as_error(logs):
    assert values(traffic.recent_daily_trend(logs, NOW), "error_rate_pct") == [
        0.0,
        33.33,
        100.0,
    ]
    assert values(traffic.daily_latency(logs), "error_rate_pct")[-2] == 16.67


def test_evidence_filters_and_minimum_request_count(logs):
    assert values(evidence.slow_requests(logs), "id") == [11]
    assert values(evidence.high_scan_requests(logs), "id") == [11, 4]
    assert values(evidence.join_heavy_requests(logs, k=1), "id") == [11]
    assert values(endpoints.endpoint_summary(logs), "endpoint") == ["/a"]


def test_avg_latency_rounds_half_up(spark):
    assert collect_tuples(
        headline.avg_latency(make_logs_df(spark, [request(ms=500), request(ms=501)]))
    ) == [(0.501,)]


def test_metrics_stay_exact_for_ten_trillion_requests(spark, logs):
    totals_df = aggregate_totals(logs, "endpoint")
    scaled_columns = {
        name: totals_df[name] * 10**12
        for name in totals_df.columns
        if name not in ("endpoint", "max_ms")
    }
    for report in (
        endpoints.endpoint_risk,
        headline.health_score,
        diagnostics.system_overview,
    ):
        scaled_df, baseline_df = (
            report(df).drop("total_requests")
            for df in (totals_df.withColumns(scaled_columns), logs)
        )
        assert collect_tuples(scaled_df) == collect_tuples(baseline_df)


@pytest.mark.parametrize(
    ("breaches", "level"), [(19, "LOW"), (20, "MEDIUM"), (39, "MEDIUM"), (40, "HIGH")]
)
def test_system_overview(spark, breaches, level):
    assert values(
        diagnostics.system_overview(
            make_logs_df(spark, make_request_group(breaches=breaches))
        ),
        "impact_level",
    ) == [level]


def test_high_error_endpoints(spark):
    cases = [
        ({"errors": 10, "ms": 600}, ("Error handling issue",)),
        ({"errors": 9, "ms": 600}, ("Latency + reliability issue",)),
        ({"errors": 5, "ms": 599}, ("Stable error profile",)),
        ({"size": 1001, "errors": 50}, None),
    ]
    assert_labels_by_endpoint(
        spark, diagnostics.high_error_endpoints, cases, "root_cause"
    )


def test_endpoint_action_matrix(spark):
    cases = [
        ({"errors": 8, "breaches": 35}, ("High error endpoint", "HIGH")),
        ({"errors": 7, "breaches": 35}, ("High SLA breach endpoint", "HIGH")),
        ({"ms": 450}, ("Endpoint stable", "MEDIUM")),
        ({"breaches": 34}, ("Endpoint stable", "LOW")),
    ]
    assert_labels_by_endpoint(
        spark,
        diagnostics.endpoint_action_matrix,
        cases,
        "problem_statement",
        "impact_level",
    )
    single_outlier_df = make_logs_df(
        spark, [*make_request_group(size=9), request(ms=6000)]
    )
    assert values(
        diagnostics.endpoint_action_matrix(single_outlier_df), "problem_statement"
    ) == ["Slow endpoint"]


def test_query_complexity(spark):
    cases = [
        (
            {"rows_scanned": 5000, "joins_count": 5},
            ("High table scan pressure", "HIGH"),
        ),
        (
            {"rows_scanned": 4999, "joins_count": 5},
            ("Join-heavy query pattern", "HIGH"),
        ),
        ({"rows_scanned": 2000}, ("Query complexity acceptable", "MEDIUM")),
        (
            {"rows_scanned": None, "joins_count": 3},
            ("Query complexity acceptable", "MEDIUM"),
        ),
        (
            {"rows_scanned": 1999, "joins_count": None},
            ("Query complexity acceptable", "LOW"),
        ),
    ]
    assert_labels_by_endpoint(
        spark, diagnostics.query_complexity, cases, "problem_statement", "impact_level"
    )


def test_endpoint_root_cause(spark):
    cases = [
        ({"ms": 5001, "rows_scanned": 5000}, ("Slow query", "index")),
        ({"ms": 5001}, ("Slow query", "refactor")),
        ({"rows_scanned": 5000, "joins_count": 3}, ("High load", "index")),
        ({"joins_count": 3}, ("Complex query", "simplify_joins")),
        ({"ms": 5000}, ("No critical issue", "monitor")),
        ({"ms": 3000, "rows_scanned": 1999, "joins_count": 2}, None),
    ]
    assert_labels_by_endpoint(
        spark, diagnostics.endpoint_root_cause, cases, "problem", "advice_topic"
    )


def test_hourly_bottlenecks_sort_lexically_or_by_severity(spark):
    hourly_groups = [
        make_request_group(1000, ms=500, time=ago(hours=1)),
        make_request_group(999, ms=500, time=ago(hours=2)),
        make_request_group(errors=8),
    ]
    logs_df = make_logs_df(spark, [row for group in hourly_groups for row in group])
    assert values(diagnostics.hourly_bottlenecks(logs_df), "impact_level") == [
        "MEDIUM",
        "LOW",
        "HIGH",
    ]
    by_severity = collect_tuples(
        diagnostics.hourly_bottlenecks(logs_df, by_severity=True),
        "hour_of_day",
        "impact_level",
    )
    assert by_severity == [(23, "HIGH"), (0, "MEDIUM"), (22, "LOW")]


def test_heavy_minutes_returns_latest_high_traffic_minutes(spark):
    minute_settings = [
        {"size": 19},
        {"size": 50, "ms": 600},
        {"size": 25, "errors": 2},
        {"size": 49, "ms": 600},
        {"size": 99},
    ]
    rows = [
        row
        for offset, settings in enumerate(minute_settings)
        for row in make_request_group(time=ago(minutes=offset), **settings)
    ]
    assert collect_tuples(
        diagnostics.heavy_minutes(make_logs_df(spark, rows), k=3),
        "minute_bucket",
        "root_cause",
    ) == [
        ("2024-01-30 23:59:00", "Traffic burst causing latency"),
        ("2024-01-30 23:58:00", "Error spike in minute bucket"),
        ("2024-01-30 23:57:00", "Normal minute bucket"),
    ]


@pytest.mark.parametrize(
    ("seconds", "expected"),
    [
        (-119, (-1, "HEALTHY")),
        (959, (15, "HEALTHY")),
        (960, (16, "DELAYED")),
        (3659, (60, "DELAYED")),
        (3660, (61, "CRITICAL_DELAY")),
    ],
)
def test_etl_delay(spark, seconds, expected):
    delay_df = loads.etl_delay(
        make_df(spark, RUNS_TABLE, [make_run(load_time=ago(seconds=seconds))]), NOW
    )
    assert collect_tuples(delay_df, "etl_delay_minutes", "load_status") == [expected]


def test_audits_detect_nulls_and_duplicate_keys(spark):
    logs_df = make_logs_df(
        spark,
        [
            request(id=1, status=None, ip=""),
            request(id=1),
            request(id=2, etl_run_id=None),
        ],
    )
    tables = {
        **{name: make_df(spark, name, []) for name in STORE_SCHEMAS},
        LOGS_TABLE: logs_df,
    }

    assert collect_tuples(audits.constraint_violations({LOGS_TABLE: logs_df})) == [
        (LOGS_TABLE, "1", "status", "not_null")
    ]
    violations_df = audits.key_violations(tables).filter("violating_rows > 0")
    assert sorted(collect_tuples(violations_df)) == [
        (LOGS_TABLE, "duplicate_key", 1, 2),
        (LOGS_TABLE, "missing_run", 1, 2),
    ]
