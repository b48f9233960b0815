import random
from decimal import Decimal

import pytest

from reqgauge.operators.alerts import (
    alert_replay,
    configured_alerts,
    system_alert_candidates,
    trailing_health,
)
from reqgauge.operators.cooldown import COOLDOWN, apply_cooldown
from reqgauge.plans.health import endpoint_check, health_check
from reqgauge.schemas import ALERTS_TABLE, THRESHOLDS_TABLE
from tests.support import (
    NOW,
    ago,
    make_alert,
    create_populated_store,
    make_df,
    make_logs_df,
    request,
    collect_tuples,
    values,
)


def candidates(spark, rows):
    candidates_df = system_alert_candidates(
        trailing_health(make_logs_df(spark, rows), NOW)
    )
    return {
        name: (str(value), severity)
        for _, name, value, severity in collect_tuples(candidates_df)
    }


def test_metrics_exactly_at_thresholds_do_not_alert(spark):
    rows = [request(ms=5500, status=500), request(ms=5500), *[request(ms=500)] * 18]
    assert collect_tuples(trailing_health(make_logs_df(spark, rows), NOW)) == [
        (20, 5.0, 1.0, 10.0)
    ]
    assert candidates(spark, rows) == {}


@pytest.mark.parametrize(
    ("latencies", "value"),
    [([1000, 1000, 1001], None), ([1000, 1001], "1.00"), ([1004, 1005], "1.01")],
)
def test_latency_is_rounded_before_threshold_check_and_again_for_storage(
    spark, latencies, value
):
    actual = candidates(spark, [request(ms=ms) for ms in latencies])
    assert actual.get("avg_execution_time_sec") == (value and (value, "HIGH"))


def test_trailing_hour_includes_lower_bound_and_future_requests(spark):
    too_old = request(ago(hours=1, milliseconds=1))
    rows = [too_old, request(ago(hours=1)), request(ago(days=-1))]
    assert values(
        trailing_health(make_logs_df(spark, rows), NOW), "total_requests_60m"
    ) == [2]
    assert candidates(spark, [too_old]) == {"no_traffic_last_60m": ("0.00", "INFO")}


def test_health_check_respects_cooldown_and_is_idempotent(spark, store_path):
    existing_alerts = [
        make_alert("error_rate_pct", ago(seconds=600), "/any"),
        make_alert("sla_breach_rate_pct", ago(seconds=601)),
    ]
    store = create_populated_store(
        spark,
        store_path,
        system_logs=[request(ms=2000, status=500)],
        alerts=existing_alerts,
    )

    checks = [
        health_check(spark, store_path, time) for time in (NOW, NOW, ago(minutes=-1))
    ]

    assert [values(check, "alerts_inserted") for check in checks] == [[2], [0], [1]]
    assert sorted(
        collect_tuples(
            store.read(ALERTS_TABLE), "alert_id", "metric_name", "alert_time"
        )
    )[2:] == [
        (3, "avg_execution_time_sec", NOW),
        (4, "sla_breach_rate_pct", NOW),
        (5, "error_rate_pct", ago(minutes=-1)),
    ]


def test_each_endpoint_has_its_own_cooldown(spark, store_path):
    request_counts = {"/a": 10, "/A": 10, "/few": 9}
    rows = [
        request(status=500, endpoint=endpoint)
        for endpoint, count in request_counts.items()
        for _ in range(count)
    ]
    existing_alerts = [
        make_alert("error_rate_pct", NOW, "/a"),
        make_alert("error_rate_pct", NOW),
    ]
    create_populated_store(spark, store_path, system_logs=rows, alerts=existing_alerts)

    assert collect_tuples(endpoint_check(spark, store_path, NOW)) == [
        (3, "/A", "error_rate_pct", Decimal(100), "HIGH", NOW)
    ]
    assert endpoint_check(spark, store_path, NOW).isEmpty()


def test_configured_comparison_operators(spark):
    expected = {
        ">": False,
        " >= ": True,
        "<": False,
        "<=": True,
        "=": True,
        "==": None,
        "\t=": None,
    }
    rule = {"metric_name": "avg_execution_time_sec", "threshold_value": Decimal("0.07")}
    rules_df = make_df(
        spark,
        THRESHOLDS_TABLE,
        [{**rule, "comparison_operator": operator} for operator in expected],
    )
    result_df = configured_alerts(make_logs_df(spark, [request(ms=70)]), rules_df, NOW)
    assert (
        dict(collect_tuples(result_df, "comparison_operator", "breached")) == expected
    )


def test_replay_alerts_every_third_check_while_request_is_in_window(spark):
    replay_df = alert_replay(
        make_logs_df(spark, [request(ago(minutes=70), status=500)]),
        ago(minutes=79),
        NOW,
    )
    assert sorted(collect_tuples(replay_df, "alert_time", "metric_name")) == [
        (ago(minutes=75), "no_traffic_last_60m"),
        *[(ago(minutes=minutes), "error_rate_pct") for minutes in (70, 55, 40, 25, 10)],
        (ago(minutes=5), "no_traffic_last_60m"),
    ]


def test_cooldown_matches_sequential_reference(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rng = random.Random(3)
    times = [
        ago(minutes=rng.randrange(600), microseconds=rng.randrange(2))
        for _ in range(700)
    ]
    events = {(rng.choice("aaabc"), time) for time in times}
    last_alert_times = {"a": ago(minutes=595)}
    expected = set()
    existing_alerts_df = make_df(
        spark,
        ALERTS_TABLE,
        [make_alert("a", last_alert_times["a"]), make_alert("a", ago(days=1))],
    )
    for key, time in sorted(events):
        if key not in last_alert_times or time - last_alert_times[key] > COOLDOWN:
            last_alert_times[key] = time
            expected.add((key, time))

    result_df = apply_cooldown(
        make_df(spark, ALERTS_TABLE, [make_alert(*event) for event in events]),
        "metric_name",
        existing_alerts_df,
    )

    assert sorted(collect_tuples(result_df, "metric_name", "alert_time")) == sorted(
        expected
    )
