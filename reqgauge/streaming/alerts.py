"""Streaming alerts on incoming requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reqgauge.functions.clock import (
    MICROSECOND,
    MINUTE,
    truncate_to_period,
    elapsed,
    period_index_col,
    period_start,
)
from reqgauge.functions.rules import VERY_SLOW_MS
from reqgauge.operators.alerts import (
    CHECK_INTERVAL,
    WINDOW,
    totals_by_check_range,
    scheduled_alerts,
)
from reqgauge.operators.cooldown import COOLDOWN, apply_cooldown
from reqgauge.operators.totals import HEALTH_SUMS, aggregate_totals
from reqgauge.schemas import ALERTS_TABLE, STORE_SCHEMAS
from reqgauge.session import cached, concurrently
from reqgauge.sources.store import append_with_ids
from reqgauge.sources.tableset import Transaction, Table, TableSet
from reqgauge.streaming.runner import CALENDAR_PARTITIONS, start_transactional_stream

SLOW_ALERTS_TABLE = "slow_alerts"
SILENCES_TABLE = "silences"
LATE_SLOW_REQUESTS_TABLE = "late_slow_requests"
MISSED_TRAFFIC_TABLE = "missed_traffic"

_COOLDOWNS_TABLE = "slow_alert_cooldowns"
_UNCHECKED_TRAFFIC_TABLE = "unchecked_traffic"


def start_slow_alerts(
    requests: DataFrame,
    location: str,
    every: timedelta | None = None,
    over_ms: int = VERY_SLOW_MS,
) -> StreamingQuery:
    """Append each request slower than `over_ms` to `slow_alerts`, unless its endpoint is in cooldown.

    Micro-batches should arrive in request-time order. A slow request older than one from an earlier batch
    cannot be evaluated in order and is recorded in `late_slow_requests`. The only state is the list of
    endpoints that alerted within the last cooldown period.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        event_micros = period_index_col("request_time", MICROSECOND)
        min_micros, max_micros = batch.agg(
            F.min(event_micros), F.max(event_micros)
        ).first()
        if max_micros is None:
            return
        watermark = txn.tables[SLOW_ALERTS_TABLE].marks.get("newest", min_micros)
        if min_micros < watermark:
            txn.append(LATE_SLOW_REQUESTS_TABLE, batch.filter(event_micros < watermark))
        txn.mark(SLOW_ALERTS_TABLE, newest=max(max_micros, watermark))
        cooldowns_df = txn.read(_COOLDOWNS_TABLE)
        new_folders = txn.append(
            SLOW_ALERTS_TABLE,
            apply_cooldown(
                _build_slow_alert_candidates(batch), "endpoint", cooldowns_df
            ),
        )
        alerts_df = cooldowns_df.union(
            txn.read_folders(SLOW_ALERTS_TABLE, new_folders).select(
                *cooldowns_df.columns
            )
        )
        cutoff = alerts_df.agg(F.max("alert_time") - F.lit(COOLDOWN)).scalar()
        txn.replace_rows(
            _COOLDOWNS_TABLE,
            alerts_df.filter(F.col("alert_time") >= cutoff).hint("rebalance"),
        )

    slow_df = requests.filter(F.col("execution_time") > over_ms).select(
        "id", "endpoint", "request_time", "execution_time"
    )
    tables = {
        SLOW_ALERTS_TABLE: Table(
            dict(_build_slow_alert_candidates(slow_df).dtypes),
            time_column="alert_time",
            monthly=True,
        ),
        _COOLDOWNS_TABLE: Table({"endpoint": "string", "alert_time": "timestamp_ntz"}),
        LATE_SLOW_REQUESTS_TABLE: Table(
            dict(slow_df.dtypes), time_column="request_time", monthly=True
        ),
    }
    return start_transactional_stream(slow_df, location, tables, process_batch, every)


def _build_slow_alert_candidates(slow_df: DataFrame) -> DataFrame:
    """Return one candidate alert per endpoint and timestamp, breaking ties by lowest request id."""
    return (
        slow_df.groupBy("endpoint", F.col("request_time").alias("alert_time"))
        .agg(
            F.min("id").alias("request_id"),
            (F.min_by("execution_time", "id") / 1000).alias("execution_time_sec"),
        )
        .select(
            "request_id",
            "endpoint",
            "alert_time",
            "execution_time_sec",
            F.lit("HIGH").alias("severity"),
        )
    )


def start_health_alerts(
    requests: DataFrame, location: str, every: timedelta | None = None
) -> StreamingQuery:
    """Run the health check at every five-minute boundary of request time, and append its alerts to `alerts`.

    Micro-batches should arrive in request-time order. A check runs once a later request has arrived, since only
    then is its one-hour window complete; `finish_health_alerts` runs the final check after the stream ends.
    Requests that arrive after their first check has run are counted in `missed_traffic` under that check's time.
    The state is the last hour's five-minute totals. `location` may be a log store that has no other writers.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        with (
            cached(totals_by_check_range(batch)) as batch_totals_df,
            cached(
                aggregate_totals(
                    txn.read(_UNCHECKED_TRAFFIC_TABLE).union(batch_totals_df),
                    "first_check",
                    "last_check",
                )
            ) as totals_df,
        ):
            missed_df = batch_totals_df.filter(
                F.col("first_check")
                < txn.tables[_UNCHECKED_TRAFFIC_TABLE].marks.get("next_check", 0)
            )
            if not missed_df.isEmpty():
                check_time = period_start(F.col("first_check"), CHECK_INTERVAL)
                txn.append(
                    MISSED_TRAFFIC_TABLE, missed_df.withColumn("check_time", check_time)
                )
            _run_checks(txn, totals_df, has_ended=False)

    metrics_df = requests.select("request_time", "status", "execution_time")
    tables = {
        _UNCHECKED_TRAFFIC_TABLE: Table(dict(totals_by_check_range(metrics_df).dtypes)),
        ALERTS_TABLE: Table(STORE_SCHEMAS[ALERTS_TABLE]),
        MISSED_TRAFFIC_TABLE: Table(
            {"check_time": "timestamp_ntz", **dict.fromkeys(HEALTH_SUMS, "bigint")}
        ),
    }
    return start_transactional_stream(
        metrics_df, location, tables, process_batch, every
    )


def finish_health_alerts(spark: SparkSession, location: str) -> None:
    """Run the check that coincides with the final request, if any. Call only once the stream has permanently ended."""
    with TableSet(spark, location).change() as txn:
        _run_checks(txn, txn.read(_UNCHECKED_TRAFFIC_TABLE), has_ended=True)


def _run_checks(txn: Transaction, totals_df: DataFrame, has_ended: bool) -> None:
    stop_expr = (
        F.max("last_check") - WINDOW // CHECK_INTERVAL + 1
        if has_ended
        else F.max("first_check")
    )
    start, stop = totals_df.agg(
        F.zeroifnull(F.min("first_check")), F.zeroifnull(stop_expr)
    ).first()
    due_checks = range(
        txn.tables[_UNCHECKED_TRAFFIC_TABLE].marks.get("next_check", start), stop
    )

    def write_alerts() -> None:
        is_earlier = F.col("alert_time") < period_start(
            F.lit(due_checks.start), CHECK_INTERVAL
        )
        prior_alerts_df = txn.read(ALERTS_TABLE).filter(
            F.col("endpoint").isNull() & is_earlier
        )
        alerts_df = scheduled_alerts(totals_df, due_checks, prior_alerts_df).withColumn(
            "endpoint", F.lit(None).cast("string")
        )
        append_with_ids(txn, ALERTS_TABLE, alerts_df, ["alert_time", "metric_name"])

    def write_state() -> None:
        txn.replace_rows(
            _UNCHECKED_TRAFFIC_TABLE,
            totals_df.filter(F.col("last_check") >= stop).hint("rebalance"),
        )

    concurrently(
        txn.spark, [write_alerts, write_state] if due_checks else [write_state]
    )
    if due_checks:
        txn.mark(_UNCHECKED_TRAFFIC_TABLE, next_check=stop)


def start_silences(
    requests: DataFrame, location: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the `silences` table of gaps longer than an hour between consecutive requests.

    Requests may arrive out of order, and a late one can shorten, split or remove a gap. No such gap fits within
    a clock hour, so the state is just each hour's first and last request time: at most 8,784 rows per year.
    """
    hourly_bounds_df = requests.groupBy(
        truncate_to_period("request_time", WINDOW).alias("hour")
    ).agg(
        F.min("request_time").alias("first_request_at"),
        F.max("request_time").alias("last_request_at"),
    )

    def refresh_silences(txn: Transaction, all_hours_df: DataFrame) -> None:
        txn.replace_rows(SILENCES_TABLE, _find_traffic_gaps(all_hours_df))

    tables = {SILENCES_TABLE: Table(dict(_find_traffic_gaps(hourly_bounds_df).dtypes))}
    return start_transactional_stream(
        hourly_bounds_df,
        location,
        tables,
        refresh_silences,
        every,
        "complete",
        CALENDAR_PARTITIONS,
    )


def _find_traffic_gaps(hourly_bounds_df: DataFrame) -> DataFrame:
    gap_start = F.col("last_request_at")
    gap_end = F.col("resumed_at")
    return (
        hourly_bounds_df.select(
            gap_start,
            F.lead("first_request_at").over(Window.orderBy("hour")).alias("resumed_at"),
        )
        .withColumns(
            {
                "alert_time": gap_start + F.lit(WINDOW),
                "silent_minutes": elapsed(gap_start, gap_end, MINUTE),
            }
        )
        .filter(gap_end > F.col("alert_time"))
    )
