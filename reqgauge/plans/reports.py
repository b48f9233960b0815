"""Publish sets of reports.

All reports in a set are built from one snapshot of the store and replace their previous versions in one commit. The
log is scanned once for totals per endpoint and once for totals over time, and the reports share these aggregates.
The diagnostics report adds one scan for its evidence, with pushed-down filters that skip most Parquet row groups.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqgauge.functions.clock import (
    HOUR,
    MINUTE,
    WEEK,
    truncate_to_period,
    to_naive_utc,
)
from reqgauge.functions.rules import alert_severity, latency_bucket
from reqgauge.operators import (
    diagnostics,
    endpoints,
    evidence,
    headline,
    loads,
    rejects,
    traffic,
)
from reqgauge.operators.totals import DATABASE_SUMS, aggregate_totals
from reqgauge.plans.health import health_check
from reqgauge.plans.ingest import run_etl
from reqgauge.schemas import LOGS_TABLE, REJECTS_TABLE, RUNS_TABLE
from reqgauge.scratch import checkpointed, materialize_as_parquet
from reqgauge.session import concurrently
from reqgauge.sources.filesystem import Folder
from reqgauge.sources.store import open_store
from reqgauge.sources.tableset import Snapshot, Table, TableSet


def publish_reports(
    spark: SparkSession, output_path: str, **reports: DataFrame
) -> Snapshot:
    """Write `reports` concurrently and publish them atomically at `output_path`."""
    with TableSet(spark, output_path).change() as change:
        for name, report_df in reports.items():
            change.tables[name] = Table(dict(report_df.dtypes), ordered=True)
        concurrently(
            spark,
            [
                partial(change.append, name, report_df)
                for name, report_df in reports.items()
            ],
        )
    return change


def read_report(spark: SparkSession, output_path: str, name: str) -> DataFrame:
    """Read the latest published version of a report, preserving the order in which its rows were written."""
    return (
        TableSet(spark, output_path)
        .read(name)
        .orderBy("_metadata.file_name", "_metadata.row_index")
    )


def _compute_shared_totals(
    logs_df: DataFrame,
    grain: timedelta = HOUR,
    database_work: bool = False,
    over_time_too: Sequence[Column] = (),
) -> list[DataFrame]:
    """Compute totals per endpoint, and totals per period, status, latency bucket and severity.

    The second aggregate uses the period start as `request_time` and the group's maximum latency as
    `execution_time`, so any report at the same or a coarser grain can read it in place of the raw log.
    """
    unused_cols = () if database_work else DATABASE_SUMS
    group_keys = (
        truncate_to_period("request_time", grain).alias("request_time"),
        "status",
        latency_bucket(),
        alert_severity(),
    )
    by_time_df = aggregate_totals(logs_df, *group_keys, also=over_time_too).withColumn(
        "execution_time", F.col("max_ms")
    )
    totals_dfs = (aggregate_totals(logs_df, "endpoint"), by_time_df)
    return concurrently(
        logs_df.sparkSession,
        [partial(checkpointed, df.drop(*unused_cols)) for df in totals_dfs],
    )


def basic_analytics_report(
    spark: SparkSession, store_path: str, output_path: str
) -> DataFrame:
    """Publish the traffic overview and return its headline metrics."""
    by_endpoint_df, by_time_df = _compute_shared_totals(
        open_store(spark, store_path).read(LOGS_TABLE)
    )
    published = publish_reports(
        spark,
        output_path,
        headline_figures=headline.headline_figures(by_time_df),
        top_endpoints=endpoints.top_endpoints(by_endpoint_df),
        slow_endpoints=endpoints.slow_endpoints(by_endpoint_df),
        hourly_traffic=traffic.hourly_traffic(by_time_df),
        status_distribution=traffic.status_distribution(by_time_df),
    )
    return published.read("headline_figures")


def kpi_report(
    spark: SparkSession,
    store_path: str,
    output_path: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish the health score, data freshness and per-run data quality, and return the KPI row."""
    snapshot = open_store(spark, store_path).snapshot()
    runs_df = snapshot.read(RUNS_TABLE)
    freshness = loads.etl_freshness(runs_df, to_naive_utc(as_of)).scalar()
    kpis_df = headline.health_score(snapshot.read(LOGS_TABLE)).withColumn(
        "minutes_since_last_load", freshness
    )
    return publish_reports(
        spark, output_path, kpis=kpis_df, etl_run_quality=loads.etl_run_quality(runs_df)
    ).read("kpis")


def advanced_analytics_report(
    spark: SparkSession, store_path: str, output_path: str
) -> DataFrame:
    """Publish the latency and risk reports, and return the daily latency."""
    by_endpoint_df, by_time_df = _compute_shared_totals(
        open_store(spark, store_path).read(LOGS_TABLE)
    )
    published = publish_reports(
        spark,
        output_path,
        daily_latency=traffic.daily_latency(by_time_df),
        latency_buckets=traffic.latency_buckets(by_time_df),
        endpoint_summary=endpoints.endpoint_summary(by_endpoint_df),
        endpoint_risk=endpoints.endpoint_risk(by_endpoint_df),
        peak_hours=traffic.peak_hours(by_time_df),
    )
    return published.read("daily_latency").orderBy("request_date")


def _build_dashboard_reports(
    spark: SparkSession, store_path: str
) -> dict[str, DataFrame]:
    by_endpoint_df, by_time_df = _compute_shared_totals(
        open_store(spark, store_path).read(LOGS_TABLE), database_work=True
    )
    return {
        "dashboard_kpis": headline.dashboard_kpis(by_time_df),
        "dashboard_daily_trend": traffic.dashboard_daily_trend(by_time_df),
        "top_endpoints": endpoints.top_endpoints(by_endpoint_df),
        "slow_endpoints": endpoints.slow_endpoints(by_endpoint_df),
        "status_distribution": traffic.status_distribution(by_time_df),
        "hourly_db_load": traffic.hourly_db_load(by_time_df),
    }


def dashboard_feeds(
    spark: SparkSession, store_path: str, output_path: str
) -> DataFrame:
    """Publish the six dashboard feeds and return the dashboard KPIs."""
    return publish_reports(
        spark, output_path, **_build_dashboard_reports(spark, store_path)
    ).read("dashboard_kpis")


def export_dashboard(
    spark: SparkSession, store_path: str, output_path: str
) -> list[str]:
    """Export the dashboard feeds as plain Parquet to `<output_path>/<feed>` and return their names.

    This gives downstream tools stable paths. All feeds are staged first, then each is swapped in with two
    renames, keeping the previous version under `_earlier`. Rerun the export if it is interrupted.
    """
    output_dir = Folder(spark, output_path)
    export_id = uuid.uuid4().hex
    if TableSet(spark, output_path).snapshot().tables:
        raise ValueError(
            f"{output_path} holds a store or published reports; export to a folder of its own"
        )
    feeds = _build_dashboard_reports(spark, store_path)
    concurrently(
        spark,
        [
            partial(feeds[name].write.parquet, output_dir / f"_new/{name}-{export_id}")
            for name in feeds
        ],
    )
    output_dir.make("_earlier")
    for name in feeds:
        is_target_free = not output_dir.exists(name) or output_dir.rename(
            name, f"_earlier/{name}-{export_id}"
        )
        if not (is_target_free and output_dir.rename(f"_new/{name}-{export_id}", name)):
            raise OSError(f"Could not replace {output_dir / name}")
    return list(feeds)


def diagnostics_report(
    spark: SparkSession,
    store_path: str,
    output_path: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the health check, publish every finding with its evidence, and return the system overview."""
    as_of = to_naive_utc(as_of)
    health_check(spark, store_path, as_of)
    snapshot = open_store(spark, store_path).snapshot()
    logs_df = snapshot.read(LOGS_TABLE)
    by_endpoint_df, by_time_df = _compute_shared_totals(
        logs_df, MINUTE, database_work=True, over_time_too=evidence.peak_aggregates()
    )
    candidates_df = materialize_as_parquet(
        evidence.filter_top_k_candidates(logs_df, by_time_df)
    )
    published = publish_reports(
        spark,
        output_path,
        slow_requests=evidence.slow_requests(candidates_df),
        high_scan_requests=evidence.high_scan_requests(candidates_df),
        join_heavy_requests=evidence.join_heavy_requests(candidates_df),
        system_overview=diagnostics.system_overview(by_time_df),
        recent_daily_trend=traffic.recent_daily_trend(
            snapshot.read(LOGS_TABLE, since=as_of - WEEK), as_of
        ),
        severity_distribution=traffic.severity_distribution(by_time_df),
        high_error_endpoints=diagnostics.high_error_endpoints(by_endpoint_df),
        endpoint_action_matrix=diagnostics.endpoint_action_matrix(by_endpoint_df),
        query_complexity=diagnostics.query_complexity(by_endpoint_df),
        endpoint_root_cause=diagnostics.endpoint_root_cause(by_endpoint_df),
        hourly_bottlenecks=diagnostics.hourly_bottlenecks(by_time_df),
        heavy_minutes=diagnostics.heavy_minutes(by_time_df),
        rejection_actions=rejects.rejection_actions(snapshot.read(REJECTS_TABLE)),
        etl_delay=loads.etl_delay(snapshot.read(RUNS_TABLE), as_of),
    )
    return published.read("system_overview")


def files_to_dashboard(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    output_path: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Load new log files, run the health check and publish the dashboard feeds. Returns the published daily trend.

    Creates the store if needed. Safe to rerun after an interruption: neither file loads nor alerts are duplicated.
    """
    as_of = to_naive_utc(as_of)
    run_etl(spark, input_path, store_path, as_of)
    health_check(spark, store_path, as_of)
    dashboard_feeds(spark, store_path, output_path)
    return read_report(spark, output_path, "dashboard_daily_trend")
