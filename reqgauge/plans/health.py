"""Scheduled health checks that write alerts. They read only the daily log partitions overlapping the trailing hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqgauge.functions.clock import timestamp_lit, to_naive_utc
from reqgauge.operators.alerts import (
    WINDOW,
    endpoint_alerts,
    suppress_recent_alerts,
    system_alert_candidates,
    trailing_health,
)
from reqgauge.schemas import ALERTS_TABLE, LOGS_TABLE
from reqgauge.sources.store import append_with_ids, open_store


def health_check(
    spark: SparkSession, store_path: str, as_of: datetime | None = None
) -> DataFrame:
    """Check the hour before `as_of` and write an alert for each breached threshold that is not in cooldown.

    Returns one row with the health metrics and the number of alerts inserted.
    """
    as_of = to_naive_utc(as_of)
    with open_store(spark, store_path).change() as change:
        metrics_df = trailing_health(
            change.read(LOGS_TABLE, since=as_of - WINDOW), as_of
        )
        health_df = spark.createDataFrame(metrics_df.toArrow())
        new_alerts_df = suppress_recent_alerts(
            system_alert_candidates(health_df), change.read(ALERTS_TABLE), as_of
        )
        inserted_count = append_with_ids(
            change, ALERTS_TABLE, new_alerts_df, ["metric_name"]
        ).row_count
    return health_df.select(
        F.lit("health_check_completed").alias("status"),
        "*",
        F.lit(inserted_count).cast("long").alias("alerts_inserted"),
        timestamp_lit(as_of).alias("run_time"),
    )


def endpoint_check(
    spark: SparkSession, store_path: str, as_of: datetime | None = None
) -> DataFrame:
    """Apply the health check thresholds to each endpoint and return the inserted alerts."""
    as_of = to_naive_utc(as_of)
    with open_store(spark, store_path).change() as change:
        new_alerts_df = endpoint_alerts(
            change.read(LOGS_TABLE, since=as_of - WINDOW),
            change.read(ALERTS_TABLE),
            as_of,
        )
        return append_with_ids(
            change, ALERTS_TABLE, new_alerts_df, ["endpoint", "metric_name"]
        ).rows
