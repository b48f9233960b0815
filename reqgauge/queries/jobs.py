"""Dry runs of the write jobs. Each writes to the shared scratch directory and leaves the source data unchanged."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqgauge.functions.clock import DAY, HOUR, MICROSECOND, timestamp_lit, request_date
from reqgauge.operators import requests
from reqgauge.plans import reports, retention, rollback, rollups, setup
from reqgauge.queries.common import (
    AS_OF,
    AVG_SEC,
    BREACH_COUNT,
    REQUEST_DATE,
    ERROR_PCT,
    ERROR_COUNT,
    NOT_FOUND_PCT,
    AS_OF_SQL,
    SUCCESS_PCT,
    TOTAL_REQUESTS,
    count_if_sql,
    create_scratch_store,
)
from reqgauge.queries.diagnostics import SYSTEM_OVERVIEW_SQL
from reqgauge.queries.headline import DASHBOARD_KPIS_SQL, HEALTH_SCORE_SQL
from reqgauge.queries.quality import DUPLICATE_LOADS_SQL, ETL_FRESHNESS_SQL
from reqgauge.queries.traffic import DAILY_LATENCY_SQL
from reqgauge.schemas import (
    ALERTS_TABLE,
    ARCHIVE_TABLE,
    LOGS_TABLE,
    REJECTS_TABLE,
    RUNS_TABLE,
    STORE_SCHEMAS,
)
from reqgauge.scratch import new_scratch_path
from reqgauge.sources import store
from reqgauge.sources.tables import open_tables, read_logs
from reqgauge.sources.tableset import TableSet

CREATE_TABLES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM (DESCRIBE {name}))::INT AS column_count,
           0::BIGINT AS rows_when_created, count(*) AS row_count FROM {name}
    """ for name in STORE_SCHEMAS)


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, import the exported tables, register the SQL view and return table sizes before and after.

    Table creation is idempotent: rerunning it after the import, as a deployment would on startup, preserves the data.
    """
    store_path = new_scratch_path(spark, "store")
    empty_snapshot = store.create_tables(spark, store_path).snapshot()
    setup.import_tables(spark, data_dir, store_path)
    loaded_snapshot = store.create_tables(spark, store_path).snapshot()
    requests.register_clean_view(loaded_snapshot.read(LOGS_TABLE))
    column_counts = F.create_map(
        *[
            F.lit(item)
            for name in STORE_SCHEMAS
            for item in (name, len(empty_snapshot.read(name).columns))
        ]
    )
    return (
        store.count_table_rows(empty_snapshot)
        .select("table_name", column_counts[F.col("table_name")], "row_count")
        .toDF("table_name", "column_count", "rows_when_created")
        .join(store.count_table_rows(loaded_snapshot), "table_name")
    )


def _expired_sql(as_of: datetime) -> str:
    return f"request_time < TIMESTAMP '{as_of}' - INTERVAL 90 DAY"


_UNARCHIVED = "system_logs ANTI JOIN system_logs_archive USING (id)"

ARCHIVE_CANDIDATES_SQL = f"SELECT *, {AS_OF_SQL} AS archived_at FROM {_UNARCHIVED} WHERE {_expired_sql(AS_OF)}"


def archive_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the expired requests that the next archive run would add to the archive."""
    tables = open_tables(spark, data_dir)
    expired_logs = tables.read(
        LOGS_TABLE, until=as_of - requests.RETENTION_DAYS * DAY - MICROSECOND
    )
    return requests.archive_candidates(expired_logs, tables.read(ARCHIVE_TABLE), as_of)


ARCHIVE_OLD_LOGS_SQL = f"""
SELECT 'archive_completed' AS status, added AS archived_rows, expired AS deleted_rows, {AS_OF_SQL} AS run_time,
       live - expired AS live_rows, added + (SELECT count(*) FROM system_logs_archive) AS archive_rows
FROM (
    SELECT count(*) AS live, {count_if_sql(_expired_sql(AS_OF))} AS expired,
           (SELECT count(*) FROM ({ARCHIVE_CANDIDATES_SQL})) AS added
    FROM system_logs
)
"""


def archive_old_logs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Move requests older than 90 days to the archive and return the moved and remaining row counts."""
    return retention.archive_old_logs(
        spark, create_scratch_store(spark, data_dir, LOGS_TABLE, ARCHIVE_TABLE), as_of
    )


PURGE_EXPIRED_SQL = f"""
SELECT {REQUEST_DATE}, count(*) AS live_rows FROM system_logs WHERE NOT ({_expired_sql(AS_OF)}) GROUP BY 1
"""


def purge_expired(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Delete requests older than 90 days without archiving them and return the remaining row count per date."""
    with store.open_store(
        spark, create_scratch_store(spark, data_dir, LOGS_TABLE)
    ).change() as transaction:
        retention.purge_expired(transaction, as_of)
    return (
        transaction.read(LOGS_TABLE)
        .groupBy(request_date())
        .agg(F.count("*").alias("live_rows"))
    )


def _get_restart_run_times(as_of: datetime) -> tuple[datetime, datetime]:
    """Return the interrupted and resumed run times. Both are offset from `as_of`, so each has its own cutoff."""
    return as_of - 12 * HOUR, as_of + 6.5 * HOUR


_STOPPED_AT, _RESUMED_AT = _get_restart_run_times(AS_OF)

ARCHIVE_RESTART_SQL = f"""
SELECT {REQUEST_DATE}, {count_if_sql("archived_at IS NULL")} AS live_rows, count(archived_at) AS archive_rows,
       {count_if_sql(f"archived_at = '{_STOPPED_AT}'")} AS first_run_rows,
       {count_if_sql(f"archived_at = '{_RESUMED_AT}'")} AS second_run_rows
FROM (
    SELECT request_time, archived_at FROM system_logs_archive
    UNION ALL
    SELECT request_time, if({_expired_sql(_STOPPED_AT)}, '{_STOPPED_AT}', '{_RESUMED_AT}')::TIMESTAMP
    FROM {_UNARCHIVED} WHERE {_expired_sql(_RESUMED_AT)}
    UNION ALL
    SELECT request_time, NULL FROM system_logs WHERE NOT ({_expired_sql(_RESUMED_AT)})
) GROUP BY 1
"""


def archive_restart(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Simulate failure recovery: one archive run stops after the copy step and a later run completes the job.

    Returns the live and archived row counts per request date, plus the number of rows each run archived.
    """
    stopped_at, resumed_at = _get_restart_run_times(as_of)
    store_path = create_scratch_store(spark, data_dir, LOGS_TABLE, ARCHIVE_TABLE)
    tables = store.open_store(spark, store_path)
    with tables.change() as transaction:
        retention.copy_expired(transaction, stopped_at)
    retention.archive_old_logs(spark, store_path, resumed_at)

    archived_at = F.col("archived_at")
    return (
        tables.read(LOGS_TABLE)
        .unionByName(tables.read(ARCHIVE_TABLE), allowMissingColumns=True)
        .groupBy(request_date())
        .agg(
            F.count_if(archived_at.isNull()).alias("live_rows"),
            F.count(archived_at).alias("archive_rows"),
            F.count_if(archived_at == timestamp_lit(stopped_at)).alias(
                "first_run_rows"
            ),
            F.count_if(archived_at == timestamp_lit(resumed_at)).alias(
                "second_run_rows"
            ),
        )
    )


_RECORDED_LOGS = (
    "(FROM system_logs WHERE etl_run_id IN (SELECT run_id FROM etl_metrics))"
)
_RUN_OF_EACH_ROW = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {'run_id' if name == RUNS_TABLE else 'etl_run_id'} AS run FROM {name}"
    for name in rollback.LOADED_TABLES
)

ROLLBACK_LOADS_SQL = f"""
SELECT table_name, count(fate) AS rows_before, {count_if_sql("fate = 'unrecorded'")} AS unrecorded_rows,
       {count_if_sql("fate = 'duplicate'")} AS duplicate_rows, {count_if_sql("fate = 'stays'")} AS rows_after,
       count(DISTINCT run) FILTER (WHERE fate = 'stays') AS runs_after
FROM (SELECT unnest({list(rollback.LOADED_TABLES)}) AS table_name) LEFT JOIN (
    SELECT *, CASE
        WHEN run IS NULL THEN 'stays'
        WHEN run NOT IN (SELECT run_id FROM etl_metrics) THEN 'unrecorded'
        WHEN run IN (SELECT etl_run_id FROM ({DUPLICATE_LOADS_SQL.replace(LOGS_TABLE, _RECORDED_LOGS)})) THEN 'duplicate'
        ELSE 'stays' END AS fate
    FROM ({_RUN_OF_EACH_ROW})
) USING (table_name) GROUP BY 1
"""


def rollback_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back unrecorded and duplicate loads and return the number of rows removed from each table."""
    return rollback.rollback_loads(
        spark, create_scratch_store(spark, data_dir, *rollback.LOADED_TABLES)
    )


_BATCH_AGES = (30 * DAY, 15 * DAY)

DAILY_ROLLUP_UPSERT_SQL = f"""
SELECT {REQUEST_DATE}, endpoint, {TOTAL_REQUESTS}, {ERROR_COUNT} AS error_count, {BREACH_COUNT} AS sla_breach_count,
       sum(execution_time)::BIGINT AS execution_ms, max(execution_time) AS max_ms,
       max(1 + {" + ".join(f"(ingested_at >= '{AS_OF - age}')::INT" for age in _BATCH_AGES)}) AS last_batch
FROM system_logs GROUP BY 1, 2
"""


def daily_rollup_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert three ingestion batches into the daily per-endpoint rollup and return it.

    Batches are split 30 and 15 days before `as_of`. The last is replayed to simulate a restart and is counted once.
    """
    logs = read_logs(spark, data_dir)
    rollup_path = new_scratch_path(spark, "rollup")
    ingested_at = F.col("ingested_at")
    boundaries = [as_of - age for age in _BATCH_AGES]
    batches = list(
        enumerate(
            zip([datetime.min, *boundaries], [*boundaries, datetime.max]), start=1
        )
    )
    for batch_id, (start, end) in [*batches, batches[-1]]:
        rollups.update_daily_rollup(
            logs.filter(
                (ingested_at >= timestamp_lit(start))
                & (ingested_at < timestamp_lit(end))
            ),
            rollup_path,
            batch_id,
        )
    return TableSet(spark, rollup_path).read(rollups.DAILY_ROLLUP_TABLE)


BASIC_ANALYTICS_REPORT_SQL = f"""
SELECT {TOTAL_REQUESTS}, {SUCCESS_PCT}, {ERROR_PCT}, {NOT_FOUND_PCT}, {AVG_SEC}, {ERROR_COUNT} AS error_requests FROM system_logs
"""


def basic_analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the traffic overview and return its summary metrics."""
    return reports.basic_analytics_report(
        spark,
        create_scratch_store(spark, data_dir, LOGS_TABLE),
        new_scratch_path(spark, "reports"),
    )


KPI_REPORT_SQL = f"SELECT *, ({ETL_FRESHNESS_SQL}) AS minutes_since_last_load FROM ({HEALTH_SCORE_SQL})"


def kpi_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the KPIs and per-run data quality metrics and return the KPI row."""
    return reports.kpi_report(
        spark,
        create_scratch_store(spark, data_dir, LOGS_TABLE, RUNS_TABLE),
        new_scratch_path(spark, "reports"),
        as_of,
    )


ADVANCED_ANALYTICS_REPORT_SQL = DAILY_LATENCY_SQL


def advanced_analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latency and risk reports and return the daily latency."""
    return reports.advanced_analytics_report(
        spark,
        create_scratch_store(spark, data_dir, LOGS_TABLE),
        new_scratch_path(spark, "reports"),
    )


DASHBOARD_FEEDS_SQL = DASHBOARD_KPIS_SQL


def dashboard_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six dashboard feeds and return the dashboard KPIs."""
    return reports.dashboard_feeds(
        spark,
        create_scratch_store(spark, data_dir, LOGS_TABLE),
        new_scratch_path(spark, "reports"),
    )


DIAGNOSTICS_REPORT_SQL = SYSTEM_OVERVIEW_SQL


def diagnostics_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the health check, publish the full diagnostics report and return the system overview."""
    store_path = create_scratch_store(
        spark, data_dir, LOGS_TABLE, ALERTS_TABLE, REJECTS_TABLE, RUNS_TABLE
    )
    return reports.diagnostics_report(
        spark, store_path, new_scratch_path(spark, "reports"), as_of
    )
