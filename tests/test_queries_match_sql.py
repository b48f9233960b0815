"""Compare each built-in query with its reference SQL on typical, edge-case and empty tables."""

import json
import sys
from collections import Counter
from decimal import Decimal

import pytest

from reqgauge.cli import QUERIES
from tests.support import (
    HEADER,
    ago,
    make_alert,
    generate_edge_case_requests,
    write_export,
    make_csv_line,
    make_record,
    make_reject,
    request,
    make_run,
    run_sql,
    collect_tuples,
)

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}

ORDERED_QUERIES = {
    *(
        "hourly_traffic",
        "peak_hours",
        "hourly_db_load",
        "hourly_bottlenecks",
        "heavy_minutes",
    ),
    *(
        "daily_latency",
        "dashboard_daily_trend",
        "recent_daily_trend",
        "advanced_analytics_report",
    ),
    *(
        "status_distribution",
        "latency_buckets",
        "severity_distribution",
        "rejection_actions",
        "etl_run_quality",
    ),
    *(
        "endpoint_summary",
        "top_endpoints",
        "slow_endpoints",
        "endpoint_risk",
        "high_error_endpoints",
    ),
    *(
        "endpoint_action_matrix",
        "query_complexity",
        "endpoint_root_cause",
        "error_budget",
        "alert_causes",
    ),
    *("slow_requests", "high_scan_requests", "join_heavy_requests"),
}


@pytest.fixture(scope="module")
def typical(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    boundary_times = [
        ago(days=days, milliseconds=ms)
        for days in (7, 8, 14, 90, 91)
        for ms in (-1, 0, 1)
    ]
    boundary_rows = [
        request(time, ms=i, endpoint="/hot", id=10_000 + i)
        for i, time in enumerate(boundary_times)
    ]
    duplicates = [
        request(
            ago(minutes=minutes),
            rows_scanned=None,
            etl_run_id=f"copy {copy_index}",
            id=20_000 - 10 * copy_index - minutes,
        )
        for copy_index in range(3)
        for minutes in (1, 2)
    ]
    logs = generate_edge_case_requests(1500) + boundary_rows + duplicates
    archive = [
        {**row, "status": 503, "execution_time": -7} for row in boundary_rows[::2]
    ]
    archive += [
        request(ago(days=200), ms=-ms, ip="x" * 46, endpoint="/gone", id=-ms)
        for ms in (500, 501)
    ]
    # These records are synthetic and deliberately invalid.
    invalid_fields = [
        {"status": 503},
        {"status": " +0204 "},
        {"status": 301},
        {"execution_time": -3},
        {"endpoint": ""},
    ]
    invalid_fields += [
        {"joins_count": "?"},
        {"timestamp": "soon"},
        {"ip": "x" * 46},
        {"rows_scanned": ""},
    ]
    payloads = [json.dumps(make_record(**overrides)) for overrides in invalid_fields]
    payloads += [
        "[]",
        "{",
        '{"endpoint": 7}',
        '[{"endpoint": "/a"}]',
        json.dumps({**make_record(), "status": 200}),
    ]
    reasons = [
        "Invalid STATUS",
        "execution of endpoint",
        "Missing endpoint",
        "Missing endpoint",
        "other",
    ]
    lines = [
        HEADER,
        "",
        "a,b",
        make_csv_line(),
        make_csv_line(endpoint='"/a,""b"""'),
        *(make_csv_line(**overrides) for overrides in invalid_fields),
    ]
    rules = [
        ("error_rate_pct", ">"),
        ("total_requests_60m", " <= "),
        ("queue", ">"),
        ("error_rate_pct", "above"),
    ]
    return write_export(
        tmp_path_factory.mktemp("awkward"),
        system_logs=logs,
        system_logs_archive=[{**row, "archived_at": ago(days=1)} for row in archive],
        rejected_logs=[
            make_reject(reasons[i % 5], payload) for i, payload in enumerate(payloads)
        ],
        etl_metrics=[
            make_run("run", ago(seconds=-1.5), (3, 1, 1)),
            make_run("RUN", ago(days=1), (8, 7, 1), source_type="CSV", notes="n" * 501),
            make_run("copy 0", ago(days=1), (2, 2, 0)),
            make_run("idle", ago(days=2)),
        ],
        alerts=[
            make_alert("error_rate_pct", ago(minutes=10), "/hot"),
            *[make_alert("sla_breach_rate_pct", ago(minutes=10, milliseconds=1))] * 2,
            make_alert(None, ago(minutes=5), "/A"),
            make_alert("avg_execution_time_sec", None),
            make_alert("error_rate_pct", ago(days=300)),
        ],
        alert_threshold_config=[
            {
                "metric_name": name,
                "comparison_operator": operator,
                "threshold_value": Decimal(5),
            }
            for name, operator in rules
        ],
        raw_log_lines=[
            {"file_name": "f", "line_number": line_number, "line_text": text}
            for line_number, text in enumerate(lines, 1)
        ],
    )


@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    columns, expected = run_sql(data_dir, SQL_STATEMENTS[name])

    result = QUERIES[name](spark, data_dir)

    assert result.columns == columns
    normalize = list if name in ORDERED_QUERIES else Counter
    assert normalize(collect_tuples(result)) == normalize(expected)


def test_every_ordered_query_has_reference_sql():
    assert ORDERED_QUERIES <= SQL_STATEMENTS.keys()
