"""Edge-case tests for each report, using small inputs and hand-calculated expected rows."""

from datetime import date

from reqgauge.operators import (
    alerts,
    endpoints,
    evidence,
    incidents,
    loads,
    percentiles,
    rejects,
    traffic,
)
from reqgauge.operators.audits import (
    SIDE_TABLES,
    constraint_summary,
    constraint_violations,
)
from reqgauge.operators.concurrency import peak_concurrency
from reqgauge.operators.sessions import caller_sessions
from reqgauge.schemas import (
    ALERTS_TABLE,
    ARCHIVE_TABLE,
    REJECTS_TABLE,
    RUNS_TABLE,
    THRESHOLDS_TABLE,
)
from tests.support import (
    NOW,
    ago,
    make_alert,
    make_df,
    make_logs_df,
    make_reject,
    request,
    make_run,
    collect_tuples,
    values,
)


def test_rejection_actions_use_unrounded_shares_and_first_matching_topic(spark):
    counts = {
        "bad STATUS of endpoint": 60,
        "Negative execution_time": 59,
        "Missing endpoint": 30,
        "a": 29,
        "b": 22,
    }
    rejects_df = make_df(
        spark,
        REJECTS_TABLE,
        [make_reject(reason) for reason, count in counts.items() for _ in range(count)],
    )
    assert collect_tuples(
        rejects.rejection_actions(rejects_df),
        "rejected_share_pct",
        "impact_level",
        "advice_topic",
    ) == [
        (30.0, "HIGH", "status"),
        (29.5, "MEDIUM", "execution"),
        (15.0, "MEDIUM", "endpoint"),
        (14.5, "LOW", "other"),
        (11.0, "LOW", "other"),
    ]


def test_reject_rates_deduplicate_requests_and_group_unparseable_payloads_separately(
    spark,
):
    # Synthetic malformed payloads.
    endpoint_payload = '{"endpoint": "/a"}'
    reject_cases = [
        ("z", endpoint_payload),
        ("y", endpoint_payload),
        ("x", f"{endpoint_payload}] junk"),
        ("x", "[]"),
    ]
    rejects_df = make_df(
        spark, REJECTS_TABLE, [make_reject(*case) for case in reject_cases]
    )
    live_df = make_logs_df(spark, [request()] * 3)
    archive_df = make_df(spark, ARCHIVE_TABLE, [request()] * 4)
    result_df = rejects.reject_rate_by_endpoint(rejects_df, live_df, archive_df)
    assert sorted(collect_tuples(result_df)) == [
        ("", 2, 0, 100.0, "x"),
        ("/a", 2, 4, 33.33, "y"),
    ]


def test_percentiles_use_nearest_rank_method(spark):
    rows = [request(ms=ms) for ms in range(1, 21)] + [
        request(ms=ms, endpoint="/b") for ms in (7, 7, 900)
    ]
    assert set(
        collect_tuples(
            percentiles.endpoint_latency_percentiles(make_logs_df(spark, rows))
        )
    ) == {
        ("endpoint", "/a", 20, 10, 19, 20, 20),
        ("endpoint", "/b", 3, 7, 900, 900, 900),
        ("overall", None, 23, 10, 20, 900, 900),
    }


def test_daily_percentiles_compare_only_with_previous_calendar_day(spark):
    rows = [
        request(ago(days=3), 50),
        *(request(ago(milliseconds=1), ms) for ms in range(1, 22)),
        request(NOW, 5),
    ]
    assert sorted(
        collect_tuples(percentiles.daily_latency_percentiles(make_logs_df(spark, rows)))
    ) == [
        (date(2024, 1, 28), 1, 50, 50, 50, None),
        (date(2024, 1, 30), 21, 11, 20, 21, None),
        (date(2024, 1, 31), 1, 5, 5, 5, -15),
    ]


def test_rolling_compliance_window_includes_six_preceding_calendar_days(spark):
    rows = [
        request(ago(days=7), 501),
        request(ago(days=6), 501),
        request(NOW, 500),
        request(NOW, 0),
    ]
    assert [
        row[2:]
        for row in sorted(
            collect_tuples(incidents.rolling_sla_compliance(make_logs_df(spark, rows)))
        )
    ] == [
        (1, 1, 1, 0.0),
        (1, 2, 2, 0.0),
        (2, 3, 1, 66.67),
    ]


def test_breach_episode_spans_midnight_and_ends_at_compliant_or_empty_minute(spark):
    latencies_by_minute = {
        2: [900] + [1] * 9,
        1: [700] + [1] * 8,
        0: [501],
        -2: [800] * 9,
    }
    rows = [
        request(ago(minutes=offset), ms)
        for offset, latencies in latencies_by_minute.items()
        for ms in latencies
    ]
    result_df = incidents.sla_breach_episodes(make_logs_df(spark, rows))
    assert collect_tuples(result_df) == [
        ("/a", ago(minutes=1), ago(minutes=-1), 10, 2, 700)
    ]


def test_error_spike_requires_twice_the_rate_of_preceding_168_hours(spark):
    counts_by_hour = {169: (10, 10), 168: (25, 1), 0: (25, 2), -1: (25, 3)}
    rows = [
        request(ago(hours=offset), status=500 if i < error_count else 200)
        for offset, (request_count, error_count) in counts_by_hour.items()
        for i in range(request_count)
    ]
    assert sorted(
        collect_tuples(incidents.error_spikes(make_logs_df(spark, rows)))
    ) == [
        ("/a", ago(hours=169), 10, 100.0, 0, None),
        ("/a", NOW, 25, 8.0, 25, 4.0),
    ]


def test_week_over_week_windows_include_start_and_exclude_end(spark):
    previous = [request(ago(days=14), 300, status) for status in (500, 200, 200)]
    current = [request(ago(days=7), 100)] * 10 + [
        request(ago(days=1), endpoint="/new")
    ] * 10
    out_of_range = [request(NOW, 9000), request(ago(days=14, milliseconds=1), 9000)]
    result_df = endpoints.endpoint_week_over_week(
        make_logs_df(spark, previous + current + out_of_range), NOW
    )
    assert sorted(collect_tuples(result_df)) == [
        ("/a", 10, 3, -66.67, -33.33),
        ("/new", 10, 0, None, None),
    ]


def test_computes_error_budget_and_burn_rates(spark):
    rows = [request(ago(days=30))] * 37 + [
        request(ago(hours=24), status=status) for status in (500, 404, 200)
    ]
    result_df = incidents.error_budget(
        make_logs_df(spark, [*rows, request(NOW, status=500)]), NOW
    )
    assert collect_tuples(result_df) == [("/a", 40, 1, 50.0, 6.67, None)]


def test_alert_causes_report_only_excess_over_endpoint_weekly_baseline(spark):
    baseline = [request(ago(days=1), 100, status) for status in (500, 200, 200, 200)]
    recent = [request(ago(hours=1), 600, 500)] * 4
    always_slow = [request(time, 900, endpoint="/slow") for time in (ago(days=1), NOW)]
    assert collect_tuples(
        alerts.alert_causes(make_logs_df(spark, baseline + recent + always_slow), NOW)
    ) == [
        ("avg_execution_time_sec", "/a", 4, 2400, 400, 2000, "milliseconds"),
        ("error_rate_pct", "/a", 4, 4, 1, 3, "errors"),
        ("sla_breach_rate_pct", "/a", 4, 4, 0, 4, "breaches"),
    ]


def test_alert_evidence_uses_inclusive_bounds_and_breaks_latency_ties_by_lowest_id(
    spark,
):
    rows = [request(ago(hours=1), 900, 500, id=2**63 - 1), request(NOW, 101, id=3)]
    rows += [
        request(NOW, 900, endpoint="/b", id=-(2**63)),
        request(ago(hours=1, milliseconds=1), 5000, id=1),
    ]
    alerts_df = make_df(
        spark,
        ALERTS_TABLE,
        [
            make_alert("x", NOW),
            make_alert("x", NOW, "/a"),
            make_alert("x", ago(days=5)),
            make_alert("x", None),
        ],
    )
    assert sorted(
        collect_tuples(evidence.alert_evidence(alerts_df, make_logs_df(spark, rows)))
    ) == [
        (1, 3, 33.33, 0.634, 66.67, -(2**63)),
        (2, 2, 50.0, 0.501, 50.0, 2**63 - 1),
        (3, 0, None, None, None, None),
        (4, 0, None, None, None, None),
    ]


def test_ingestion_lag_counts_whole_minutes(spark):
    times = [ago(minutes=minutes) for minutes in (-0.01, 15.99, 16, 60.99, 61)]
    assert collect_tuples(
        loads.ingestion_lag(make_logs_df(spark, map(request, times)))
    ) == [(NOW.date(), 5, 1, 2, 1, 61, 61)]


def test_computes_etl_run_quality_and_freshness(spark):
    runs_df = make_df(
        spark,
        RUNS_TABLE,
        [
            make_run("old", ago(days=1), (800, 799, 1)),
            make_run("idle", ago(seconds=100.9)),
        ],
    )
    quality_rows = collect_tuples(
        loads.etl_run_quality(runs_df), "run_id", "inserted_pct", "rejected_pct"
    )
    assert quality_rows == [("idle", None, None), ("old", 99.88, 0.13)]
    assert [
        collect_tuples(loads.etl_freshness(runs_df, time))
        for time in (NOW, ago(seconds=131))
    ] == [[(1.67,)], [(-0.5,)]]


def test_hourly_reports_aggregate_across_dates_and_status_shares_sum_to_100(spark):
    evening_rows = [
        request(ago(minutes=1), 1, 500, rows_scanned=None),
        request(ago(hours=25), 2, joins_count=None),
    ]
    logs_df = make_logs_df(
        spark, [*evening_rows, request(ago(hours=2), status=404), request(NOW, 40)]
    )

    assert collect_tuples(traffic.hourly_traffic(logs_df)) == [
        (0, 1, 0.0, 0.04),
        (22, 1, 0.0, 0.1),
        (23, 2, 50.0, 0.002),
    ]
    assert collect_tuples(
        traffic.peak_hours(logs_df), "hour_of_day", "traffic_rank"
    ) == [(23, 1), (0, 2), (22, 3)]
    assert collect_tuples(traffic.hourly_db_load(logs_df))[-1] == (
        23,
        2,
        0.002,
        5.0,
        0.5,
    )
    assert collect_tuples(traffic.status_distribution(logs_df)) == [
        (200, 2, 50.0),
        (404, 1, 25.0),
        (500, 1, 25.0),
    ]


def test_dashboard_slices_cover_all_filter_combinations(spark):
    result_df = traffic.dashboard_slices(
        make_logs_df(spark, [request(ms=500), request(ms=501, status=500)])
    )
    by_status = [
        (200, 1, 0, 0.5, 0.5),
        (500, 1, 1, 0.501, 0.501),
        (None, 2, 1, 0.501, 0.501),
    ]
    expected = [
        (day, endpoint, *metrics)
        for day in (NOW.date(), None)
        for endpoint in ("/a", None)
        for metrics in by_status
    ]
    assert sorted(collect_tuples(result_df), key=repr) == sorted(expected, key=repr)


def test_endpoint_rankings_use_rounded_mean_latency_request_count_and_path(spark):
    latencies = {
        "/b": [100] * 10,
        "/B": [100] * 10,
        "/c": [100] * 9 + [104],
        "/d": [100] * 9 + [105],
    }
    latencies |= {"/busy": [100] * 11, "/rare": [9000] * 9}
    logs_df = make_logs_df(
        spark,
        [
            request(ms=ms, endpoint=endpoint)
            for endpoint, samples in latencies.items()
            for ms in samples
        ],
    )

    assert values(endpoints.top_endpoints(logs_df), "endpoint") == [
        "/busy",
        "/d",
        "/B",
        "/b",
        "/c",
        "/rare",
    ]
    assert values(endpoints.slow_endpoints(logs_df, k=4), "endpoint") == [
        "/d",
        "/busy",
        "/B",
        "/b",
    ]


def test_session_spans_midnight_and_gap_of_exactly_30_minutes(spark):
    start = ago(minutes=40)
    end = ago(minutes=-20)
    next_start = ago(minutes=-50, milliseconds=-1)
    rows = [
        *(
            request(start, endpoint="/second", id=8),
            request(start, endpoint="/entry", id=7),
        ),
        request(ago(minutes=10), 501, endpoint="/entry", id=1),
        *(
            request(end, status=404, endpoint="/exit", id=4),
            request(end, status=500, endpoint="/second", id=3),
        ),
        *(request(next_start, id=5), request(NOW, ip="", id=6)),
    ]
    assert sorted(collect_tuples(caller_sessions(make_logs_df(spark, rows)))) == [
        (5, "192.0.2.1", next_start, next_start, "/a", "/a", 200, 1, 1, 0, 0),
        (6, "", NOW, NOW, "/a", "/a", 200, 1, 1, 0, 0),
        (7, "192.0.2.1", start, end, "/entry", "/exit", 404, 5, 3, 1, 1),
    ]


def test_in_flight_requests_carry_over_into_hours_without_new_requests(spark):
    minute_ms = 60_000
    rows = [
        request(ago(minutes=150), 150 * minute_ms),
        request(NOW, 6 * minute_ms),
        request(ago(hours=-5), 0),
    ]
    rows += [request(ago(minutes=offset), 15 * minute_ms) for offset in (45, 30)] + [
        request(ago(hours=-2), 60 * minute_ms)
    ] * 2
    assert sorted(collect_tuples(peak_concurrency(make_logs_df(spark, rows)))) == [
        (ago(hours=3), 1, ago(minutes=150), 0.5),
        (ago(hours=2), 1, ago(hours=2), 1.0),
        (ago(hours=1), 2, ago(minutes=45), 1.5),
        (NOW, 1, NOW, 0.1),
        (ago(hours=-2), 2, ago(hours=-2), 2.0),
    ]


def test_side_table_audit_reports_violations_per_constraint(spark):
    # Synthetic rows that violate the constraints.
    rows_by_table = {
        REJECTS_TABLE: [
            make_reject("é" * 100),
            make_reject("x" * 101, "[] []"),
            make_reject(None, None),
            make_reject(payload=""),
        ],
        ALERTS_TABLE: [
            make_alert(None, None),
            {**make_alert("x", NOW), "severity": " " * 21},
        ],
        THRESHOLDS_TABLE: [],
    }
    tables = {name: make_df(spark, name, rows_by_table[name]) for name in SIDE_TABLES}

    summary = collect_tuples(constraint_summary(tables))

    assert len(summary) == 21
    assert sorted(row for row in summary if row[4]) == [
        (ALERTS_TABLE, "severity", "too_long", 1, 1, 2),
        (REJECTS_TABLE, "raw_payload", "not_json", 3, 2, 2),
        (REJECTS_TABLE, "raw_payload", "not_null", 4, 1, 3),
        (REJECTS_TABLE, "reason", "not_null", 4, 1, 3),
        (REJECTS_TABLE, "reason", "too_long", 3, 1, 2),
    ]
    assert sorted(values(constraint_violations(tables), "row_key")) == [
        "2",
        "2",
        "2",
        "3",
        "3",
        "4",
    ]
