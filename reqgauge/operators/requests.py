"""The analyst-facing request log view, and retention helpers for live and archived requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqgauge.functions.clock import DAY, timestamp_lit, minute_label, request_date
from reqgauge.functions.measures import SLA_MS, breaches_sla
from reqgauge.schemas import NOT_FOUND, SERVER_ERROR, SUCCESS

CLEAN_VIEW = "vw_system_logs_clean"
RETENTION_DAYS = 90


def clean_logs(logs: DataFrame, sla_ms: int = SLA_MS) -> DataFrame:
    """Return each request with its date, minute bucket, execution time in seconds and 0/1 outcome flags."""
    flags = {
        "is_success": F.col("status") == SUCCESS,
        "is_error": F.col("status") == SERVER_ERROR,
        "is_not_found": F.col("status") == NOT_FOUND,
        "is_sla_breach": breaches_sla(sla_ms),
    }
    return logs.select(
        "id",
        "endpoint",
        "status",
        "request_time",
        "rows_scanned",
        "joins_count",
        request_date(),
        minute_label(F.col("request_time")).alias("minute_bucket"),
        (F.col("execution_time") / 1000).alias("exec_sec"),
        *[flag.cast("int").alias(name) for name, flag in flags.items()],
    )


def register_clean_view(logs: DataFrame, name: str = CLEAN_VIEW) -> DataFrame:
    """Register `clean_logs` as the temporary view `name` and return it."""
    clean_logs(logs).createOrReplaceTempView(name)
    return logs.sparkSession.table(name)


def get_expired_requests(
    logs: DataFrame, as_of: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Return requests older than the retention period. A request exactly at the cutoff has not expired."""
    return logs.filter(F.col("request_time") < timestamp_lit(as_of - days * DAY))


def archive_candidates(
    logs: DataFrame, archive: DataFrame, as_of: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Return expired requests whose id is not yet in the archive, with an `archived_at` timestamp."""
    expired = get_expired_requests(logs, as_of, days)
    # The archive only grows. Ids below the minimum expired id cannot match, so filter them out before the shuffle.
    archived_ids = archive.select("id").filter(
        F.col("id") >= expired.agg(F.min("id")).scalar()
    )
    return expired.join(archived_ids, "id", "left_anti").withColumn(
        "archived_at", timestamp_lit(as_of)
    )


def union_live_and_archived(logs: DataFrame, archive: DataFrame) -> DataFrame:
    """Union live and archived requests with an `is_archived` flag. If an id is in both, keep the live row."""
    # Ids increase over time, so most live ids exceed the archive's maximum and are filtered out before the shuffle.
    live_ids = logs.select("id").filter(
        F.col("id") <= archive.agg(F.max("id")).scalar()
    )
    only_archived = archive.join(live_ids, "id", "left_anti").select(*logs.columns)
    return logs.withColumn("is_archived", F.lit(False)).union(
        only_archived.withColumn("is_archived", F.lit(True))
    )
