"""Test the physical plan properties that queries need to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from reqgauge.cli import QUERIES
from reqgauge.functions.clock import timestamp_lit
from reqgauge.operators import evidence
from reqgauge.operators.retries import retry_chains
from reqgauge.sources.tables import read_logs
from tests.support import NOW, ago, create_populated_store, request, collect_tuples


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name, data_dir=data_root / "sf0.001"):
        QUERIES[name](spark, str(data_dir)).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("total_requests", set()),
        ("latency_buckets", {"execution_time"}),
        ("endpoint_risk", {"endpoint", "status", "execution_time"}),
        ("error_spikes", {"endpoint", "status", "request_time"}),
    ],
)
def test_report_uses_single_scan_with_column_pruning(plan_of, name, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("slow_requests", "GreaterThan(execution_time,5000)"),
        ("high_scan_requests", "GreaterThanOrEqual(rows_scanned,5000)"),
        ("join_heavy_requests", "GreaterThan(joins_count,2)"),
    ],
)
def test_evidence_queries_push_down_filters_and_avoid_global_sort(
    plan_of, name, pushed
):
    plan = plan_of(name)
    assert pushed in plan
    assert "TakeOrderedAndProject" in steps(plan) and "Exchange" not in steps(plan)


def test_error_filter_is_pushed_down(plan_of):
    assert "EqualTo(status,500)" in plan_of("error_requests")


def test_alert_evidence_avoids_sort_aggregate(plan_of):
    assert "SortAggregate" not in steps(plan_of("alert_evidence"))


def test_archive_candidates_read_only_expired_partitions(spark, store_path):
    create_populated_store(
        spark,
        store_path,
        system_logs=[request(ago(days=days)) for days in (1, 50, 90, 91)],
    )
    [path] = QUERIES["archive_candidates"](spark, store_path).inputFiles()
    assert f"period={ago(days=91).date()}" in path


def test_top_k_prefilter_reduces_rows_and_preserves_all_evidence(spark, data_root):
    logs = read_logs(spark, data_root / "sf0.01")
    candidates = evidence.filter_top_k_candidates(
        logs, logs.groupBy(F.col("id") % 5000).agg(*evidence.peak_aggregates())
    )
    assert candidates.count() < logs.count() / 10
    for query in (
        evidence.slow_requests,
        evidence.high_scan_requests,
        evidence.join_heavy_requests,
    ):
        assert collect_tuples(query(candidates)) == collect_tuples(query(logs))


def test_trailing_health_pushes_down_hour_filter_to_skip_row_groups(
    spark, plan_of, store_path
):
    create_populated_store(spark, store_path, system_logs=[request()])
    assert "GreaterThanOrEqual(hour_number," in plan_of("trailing_health", store_path)


@pytest.mark.parametrize("name", ["slowest_requests_per_endpoint", "reject_sample"])
def test_window_group_limit_precedes_shuffle(plan_of, name):
    operators = steps(plan_of(name))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "endpoint_latency_percentiles",
        "clipped_latency_baseline",
        "rolling_sla_compliance",
        "sla_breach_episodes",
        "ingestion_lag",
        "dashboard_slices",
    ],
)
def test_requests_are_aggregated_before_any_shuffle_window_or_cube(plan_of, name):
    operators = [
        op
        for op in steps(plan_of(name))
        if op in ("HashAggregate", "Exchange", "Window", "Expand")
    ]
    assert operators[0] == "HashAggregate"


@pytest.mark.parametrize(
    "name",
    [
        "validate_logs",
        "alert_evidence",
        "rejection_actions",
        "configured_alerts",
        "retry_chains",
        "key_violations",
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(plan_of, name):
    assert not [
        op
        for op in steps(plan_of(name))
        if re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", op)
    ]


def test_hot_key_triggers_skew_join_when_broadcast_is_disabled(
    spark, data_root, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 64)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    hot_key = {
        "ip": F.lit("gateway"),
        "endpoint": F.lit("/hot"),
        "request_time": timestamp_lit(NOW),
    }
    logs = read_logs(spark, data_root / "sf0.01").repartition(8, "id")
    skewed_columns = {
        name: F.when(F.col("id") % 2 == 0, value).otherwise(F.col(name))
        for name, value in hot_key.items()
    }

    chains = retry_chains(logs.withColumns(skewed_columns))
    chains.collect()
    chains.explain()

    assert "skew=true" in capsys.readouterr().out
