"""Move requests older than the retention period from the live log to the archive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqgauge.functions.clock import DAY, MICROSECOND, timestamp_lit, to_naive_utc
from reqgauge.operators.requests import (
    RETENTION_DAYS,
    archive_candidates,
    get_expired_requests,
)
from reqgauge.schemas import ARCHIVE_TABLE, LOGS_TABLE
from reqgauge.sources.store import open_store
from reqgauge.sources.tableset import Transaction


def archive_old_logs(
    spark: SparkSession,
    store_path: str,
    as_of: datetime | None = None,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Archive the requests older than `days` at `as_of`, then delete them from the live log.

    Both steps use the same cutoff and snapshot and commit atomically, so nothing is deleted without being
    archived. Ids already archived by an earlier, incomplete run are deleted without being archived again.
    """
    as_of = to_naive_utc(as_of)
    with open_store(spark, store_path).change() as change:
        archived_count = copy_expired(change, as_of, days)
        deleted_count = purge_expired(change, as_of, days)
    return spark.range(1).select(
        F.lit("archive_completed").alias("status"),
        F.lit(archived_count).cast("long").alias("archived_rows"),
        F.lit(deleted_count).cast("long").alias("deleted_rows"),
        timestamp_lit(as_of).alias("run_time"),
        change.read(LOGS_TABLE).agg(F.count("*")).scalar().alias("live_rows"),
        change.read(ARCHIVE_TABLE).agg(F.count("*")).scalar().alias("archive_rows"),
    )


def _list_expired_folders(change: Transaction, as_of: datetime, days: int) -> list[str]:
    return change.tables[LOGS_TABLE].folders_between(
        until=as_of - days * DAY - MICROSECOND
    )


def copy_expired(
    change: Transaction, as_of: datetime, days: int = RETENTION_DAYS
) -> int:
    """Append expired requests that are not yet in the archive and return the number of rows copied."""
    candidates_df = change.read_folders(
        LOGS_TABLE, _list_expired_folders(change, as_of, days)
    )
    written_folders = change.append(
        ARCHIVE_TABLE,
        archive_candidates(candidates_df, change.read(ARCHIVE_TABLE), as_of, days),
    )
    return change.read_folders(ARCHIVE_TABLE, written_folders).count()


def purge_expired(
    change: Transaction, as_of: datetime, days: int = RETENTION_DAYS
) -> int:
    """Delete expired requests from the live log and return the number of rows deleted.

    Fully expired daily partitions are detached. Only the cutoff partition is rewritten, and later ones are not read.
    """
    expired_folders = _list_expired_folders(change, as_of, days)
    candidates_df = change.read_folders(LOGS_TABLE, expired_folders)
    if get_expired_requests(candidates_df, as_of, days).isEmpty():
        return 0
    cutoff = as_of - days * DAY
    retained_df = change.read(LOGS_TABLE, cutoff, cutoff - MICROSECOND).filter(
        F.col("request_time") >= timestamp_lit(cutoff)
    )
    change.detach(LOGS_TABLE, expired_folders)
    retained_folders = change.append(LOGS_TABLE, retained_df)
    # Unfiltered counts are read from the Parquet footers.
    return (
        candidates_df.count()
        - change.read_folders(LOGS_TABLE, retained_folders).count()
    )
