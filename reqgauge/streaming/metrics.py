"""Streaming metrics tables. Requests may arrive out of order, and late data updates the affected rows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reqgauge.functions.clock import truncate_to_period
from reqgauge.functions.measures import (
    AVG_SECONDS,
    BREACH_RATE,
    ERROR_RATE,
    RISK_SCORE,
    rounded,
)
from reqgauge.operators.alerts import (
    CHECK_INTERVAL,
    DEFAULT_ALERT_THRESHOLDS,
    WINDOW,
    health_metric_columns,
)
from reqgauge.operators.totals import HEALTH_SUMS, request_agg_exprs, aggregate_totals
from reqgauge.plans.rollups import merge_into
from reqgauge.sources.tableset import Transaction, Table, TableSet
from reqgauge.streaming.runner import CALENDAR_PARTITIONS, start_transactional_stream

MINUTE_METRICS_TABLE = "minute_metrics"
TRAILING_HEALTH_TABLE = "trailing_health"
ENDPOINT_RISK_TABLE = "endpoint_risk"


def start_minute_metrics(
    requests: DataFrame, location: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that upserts per-minute volume, latency, error rate and SLA breach rate into `minute_metrics`."""
    metrics_df = aggregate_totals(
        requests, F.window("request_time", "1 minute")
    ).select(
        F.col("window.start").alias("minute_start"),
        "total_requests",
        *rounded(AVG_SECONDS, ERROR_RATE, BREACH_RATE),
    )

    upsert = _make_upsert_handler(MINUTE_METRICS_TABLE, "minute_start")
    table = Table(dict(metrics_df.dtypes), time_column="minute_start", monthly=True)
    return start_transactional_stream(
        metrics_df,
        location,
        {MINUTE_METRICS_TABLE: table},
        upsert,
        every,
        "update",
        CALENDAR_PARTITIONS,
    )


def start_trailing_health(
    requests: DataFrame, location: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stream of trailing one-hour health metrics at five-minute intervals; see `read_trailing_health`.

    A sliding window would duplicate every request twelve times. Instead, requests are pre-aggregated into
    five-minute slots, and each slot's sums are merged into the twelve stored windows that contain it.
    """

    def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return _compute_window_health(existing_df.unionByName(updates_df))

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        merge_into(
            txn,
            TRAILING_HEALTH_TABLE,
            _aggregate_trailing_windows(batch_df),
            merge_totals,
        )

    input_df = requests.select("request_time", "status", "execution_time")
    table = Table(
        dict(_aggregate_trailing_windows(input_df).dtypes),
        time_column="window_end",
        monthly=True,
    )
    return start_transactional_stream(
        input_df, location, {TRAILING_HEALTH_TABLE: table}, merge_batch, every
    )


def _aggregate_trailing_windows(requests: DataFrame) -> DataFrame:
    slot_totals_df = aggregate_totals(
        requests, truncate_to_period("request_time", CHECK_INTERVAL).alias("slot")
    )
    exploded_df = slot_totals_df.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(WINDOW // CHECK_INTERVAL)))
    )
    return _compute_window_health(
        exploded_df.withColumn(
            "window_end", F.col("slot") + F.lit(CHECK_INTERVAL) * F.col("ahead")
        )
    )


def _compute_window_health(partial_totals_df: DataFrame) -> DataFrame:
    health_df = aggregate_totals(partial_totals_df, "window_end").select(
        "window_end", *HEALTH_SUMS, *health_metric_columns()
    )
    return health_df.withColumn(
        "limits_broken",
        sum(
            threshold.is_broken().cast("int") for threshold in DEFAULT_ALERT_THRESHOLDS
        ),
    )


def read_trailing_health(spark: SparkSession, location: str) -> DataFrame:
    """Return the health metrics and the number of breached alert thresholds for each non-empty window."""
    return TableSet(spark, location).read(TRAILING_HEALTH_TABLE).drop(*HEALTH_SUMS)


def start_endpoint_risk(
    requests: DataFrame,
    location: str,
    every: timedelta | None = None,
    buckets: int = 16,
) -> StreamingQuery:
    """Start a stream that upserts each endpoint's all-time risk score into `endpoint_risk`.

    The table is hash-bucketed, with `buckets` fixed on the first run. Each batch rewrites only the affected buckets.
    """
    metric_columns = rounded(AVG_SECONDS, ERROR_RATE, BREACH_RATE, RISK_SCORE)
    risk_df = (
        requests.groupBy("endpoint")
        .agg(*request_agg_exprs(), F.max("request_time").alias("last_request_at"))
        .select("endpoint", "total_requests", "last_request_at", *metric_columns)
    )

    table = Table(dict(risk_df.dtypes), bucket_column="endpoint", buckets=buckets)
    return start_transactional_stream(
        risk_df,
        location,
        {ENDPOINT_RISK_TABLE: table},
        _make_upsert_handler(ENDPOINT_RISK_TABLE, "endpoint"),
        every,
        "update",
    )


def _make_upsert_handler(
    table_name: str, key_column: str
) -> Callable[[Transaction, DataFrame], None]:
    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, key_column, "left_anti").unionByName(
            updates_df
        )

    return lambda txn, updates_df: merge_into(txn, table_name, updates_df, upsert)
