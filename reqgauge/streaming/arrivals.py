"""Handle duplicate and late-arriving requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reqgauge.functions.clock import (
    HOUR,
    MICROSECOND,
    truncate_to_period,
    period_index_col,
)
from reqgauge.operators.skew import skew_aware_join
from reqgauge.plans.rollups import merge_into
from reqgauge.schemas import LOGS_TABLE, REQUEST_SCHEMA, SERVER_ERROR, STORE_SCHEMAS
from reqgauge.scratch import checkpointed
from reqgauge.session import concurrently
from reqgauge.sources.tableset import Transaction, Table
from reqgauge.streaming.runner import start_transactional_stream

DISTINCT_REQUESTS_TABLE = "distinct_requests"
HOURLY_ARRIVALS_TABLE = "hourly_arrivals"
LATE_REQUESTS_TABLE = "late_requests"

_COUNT_COLUMNS = ("on_time_requests", "late_requests", "late_errors")


def start_distinct_requests(
    requests: DataFrame, location: str, every: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate requests, ignoring id and run, and append each first occurrence to `distinct_requests`.

    Duplicates are detected however late they arrive, so the state holds every distinct request. It is hash
    partitioned on all request fields across the session's shuffle partitions; size those before the first start.
    `dropDuplicates` would shuffle all duplicates of a request to one task, whereas `groupBy` pre-aggregates them.
    """

    def process_batch(txn: Transaction, first_seen_df: DataFrame) -> None:
        observation = Observation()
        folders = txn.append(
            DISTINCT_REQUESTS_TABLE,
            first_seen_df.observe(observation, F.max("batch_time").alias("batch_time")),
        )
        if not folders:
            return
        batch_time = observation.get["batch_time"]
        max_batch_time = txn.tables[DISTINCT_REQUESTS_TABLE].marks.get("batch_time", 0)
        if batch_time <= max_batch_time:
            # The clock did not advance or moved backwards, so requests from earlier batches may appear to be new.
            new_df = txn.read_folders(DISTINCT_REQUESTS_TABLE, folders).subtract(
                txn.base.read(DISTINCT_REQUESTS_TABLE)
            )
            txn.detach(DISTINCT_REQUESTS_TABLE, folders)
            txn.append(DISTINCT_REQUESTS_TABLE, new_df)
        txn.mark(DISTINCT_REQUESTS_TABLE, batch_time=max(batch_time, max_batch_time))

    # In a stream, `current_timestamp` is the micro-batch timestamp, which is stable when a batch is replayed.
    timestamped_df = requests.select(
        *REQUEST_SCHEMA, F.unix_micros(F.current_timestamp()).alias("batch_time")
    )
    deduplicated_df = timestamped_df.groupBy(*REQUEST_SCHEMA).agg(
        F.min("batch_time").alias("first"), F.max("batch_time").alias("batch_time")
    )
    tables = {
        DISTINCT_REQUESTS_TABLE: Table(REQUEST_SCHEMA, time_column="request_time")
    }
    return start_transactional_stream(
        deduplicated_df.filter("first = batch_time"),
        location,
        tables,
        process_batch,
        every,
        mode="update",
    )


def start_late_arrivals(
    requests: DataFrame,
    location: str,
    every: timedelta | None = None,
    tolerance: timedelta = HOUR,
) -> StreamingQuery:
    """Count on-time and late requests per hour in `hourly_arrivals`, and append the late ones to `late_requests`.

    A request is late if it is more than `tolerance` behind the high watermark: the latest request time ingested
    before it, excluding future-dated requests caused by clock skew. Micro-batches must arrive in `ingested_at`
    order. Spark's built-in watermark advances once per batch and would make the result depend on batch sizes.
    """

    def merge_counts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(new_df)
            .groupBy("hour_start")
            .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        watermarks_df = checkpointed(
            _compute_high_watermarks(batch, **txn.tables[LATE_REQUESTS_TABLE].marks)
        )
        next_state = watermarks_df.agg(
            F.max("arrival").alias("last_arrival"),
            F.max_by("high_mark", "arrival").alias("mark_before"),
            F.max(F.greatest("high_mark", "newest")).alias("mark_after"),
        ).first()
        if next_state.last_arrival is None:
            return
        is_late = (
            period_index_col("request_time", MICROSECOND)
            < F.col("high_mark") - tolerance // MICROSECOND
        )
        flagged_df = skew_aware_join(
            batch, watermarks_df, "ingested_at", weight="count"
        ).withColumn("is_late", is_late)
        concurrently(
            txn.spark,
            [
                lambda: txn.append(LATE_REQUESTS_TABLE, flagged_df.filter("is_late")),
                lambda: merge_into(
                    txn,
                    HOURLY_ARRIVALS_TABLE,
                    _count_hourly_arrivals(flagged_df),
                    merge_counts,
                ),
            ],
        )
        txn.mark(LATE_REQUESTS_TABLE, **next_state.asDict())

    hourly_schema = {
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    }
    tables = {
        HOURLY_ARRIVALS_TABLE: Table(
            hourly_schema, time_column="hour_start", monthly=True
        ),
        LATE_REQUESTS_TABLE: Table(
            STORE_SCHEMAS[LOGS_TABLE], time_column="ingested_at", monthly=True
        ),
    }
    return start_transactional_stream(requests, location, tables, process_batch, every)


def _compute_high_watermarks(
    batch: DataFrame, last_arrival: int = 0, mark_before: int = 0, mark_after: int = 0
) -> DataFrame:
    """Return one row per `ingested_at` with its `high_mark`. Times are in microseconds; 0 means no watermark.

    Rows with the same `ingested_at` may span two batches, so the watermarks before and after `last_arrival` carry over.
    """
    valid_request_time = F.when(
        F.col("request_time") <= F.col("ingested_at"), F.col("request_time")
    )
    arrivals_df = (
        batch.groupBy("ingested_at")
        .agg(
            F.count("*").alias("count"),
            period_index_col(F.max(valid_request_time), MICROSECOND).alias("newest"),
        )
        .withColumns(
            {
                "arrival": period_index_col("ingested_at", MICROSECOND),
                "hour": period_index_col("ingested_at", HOUR),
            }
        )
    )
    prior_hours_window = Window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    intra_hour_window = (
        Window.partitionBy("hour")
        .orderBy("arrival")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_df = arrivals_df.groupBy("hour").agg(
        F.max(F.max("newest")).over(prior_hours_window).alias("before_hour")
    )
    prior_watermark = F.when(F.col("arrival") > last_arrival, mark_after).otherwise(
        mark_before
    )
    return arrivals_df.join(hourly_df, "hour").select(
        "ingested_at",
        "count",
        "arrival",
        "newest",
        F.greatest(
            prior_watermark, "before_hour", F.max("newest").over(intra_hour_window)
        ).alias("high_mark"),
    )


def _count_hourly_arrivals(flagged_df: DataFrame) -> DataFrame:
    is_late = F.col("is_late")
    return flagged_df.groupBy(
        truncate_to_period("request_time", HOUR).alias("hour_start")
    ).agg(
        F.count_if(~is_late).alias("on_time_requests"),
        F.count_if(is_late).alias("late_requests"),
        F.count_if(is_late & (F.col("status") == SERVER_ERROR)).alias("late_errors"),
    )
