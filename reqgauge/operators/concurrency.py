"""Request concurrency metrics for sizing worker and connection pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqgauge.functions.clock import (
    HOUR,
    MICROSECOND,
    MILLISECOND,
    period_index_col,
    period_start,
)
from reqgauge.functions.exact import integer_divide

_TICKS_PER_HOUR = HOUR // MICROSECOND


def peak_concurrency(logs: DataFrame) -> DataFrame:
    """Return peak concurrency, its first timestamp and mean concurrency for each clock hour with in-flight requests.

    A request is in flight over the half-open interval [start, end). Start and end events are netted per timestamp,
    so an hour has at most 3.6 million rows regardless of traffic. A sweep line runs over each hour independently,
    and only one row per hour is then sorted globally to carry unfinished requests forward.
    """
    window = Window.orderBy("hour")
    hourly = _sweep_hourly_events(logs).withColumns(
        {
            "left_over": F.sum("net").over(window),
            "next_hour": F.lead("hour").over(window),
        }
    )
    last_active_hour = F.when(F.col("left_over") > 0, F.col("next_hour") - 1).otherwise(
        F.col("hour")
    )
    hourly = hourly.withColumn(
        "each_hour", F.explode(F.sequence("hour", last_active_hour))
    )

    carryover = F.col("left_over") - F.col("net")
    is_gap = F.col("each_hour") > F.col("hour")
    peaks_at_start = (F.col("first_tick") > 0) & (F.col("highest") <= 0)
    peak = (
        F.when(is_gap, F.col("left_over"))
        .when(peaks_at_start, carryover)
        .otherwise(carryover + F.col("highest"))
    )
    peak_tick = F.when(is_gap | peaks_at_start, 0).otherwise(F.col("highest_tick"))
    busy_ticks = F.when(is_gap, peak * _TICKS_PER_HOUR).otherwise(
        carryover * _TICKS_PER_HOUR + F.col("added_ticks")
    )
    return hourly.select(
        period_start(F.col("each_hour"), HOUR).alias("hour_start"),
        peak.alias("peak_in_flight"),
        period_start(
            F.col("each_hour") * _TICKS_PER_HOUR + peak_tick, MICROSECOND
        ).alias("peak_at"),
        (busy_ticks / _TICKS_PER_HOUR).alias("avg_in_flight"),
    ).filter(F.col("peak_in_flight") > 0)


def _sweep_hourly_events(logs: DataFrame) -> DataFrame:
    """Aggregate each hour's concurrency changes relative to the start of that hour. A tick is a microsecond."""
    duration = F.col("execution_time").cast("long") * (MILLISECOND // MICROSECOND)
    intervals = logs.filter(F.col("execution_time") > 0).select(
        period_index_col("request_time", MICROSECOND), duration
    )
    events = intervals.toDF("start", "length").selectExpr(
        "stack(2, start, 1, start + length, -1) AS (instant, step)"
    )
    hour = integer_divide(F.col("instant"), _TICKS_PER_HOUR)
    tick = F.col("instant") % _TICKS_PER_HOUR
    return (
        events.groupBy("instant")
        .agg(F.sum("step").alias("step"))
        .select(hour.alias("hour"), tick.alias("tick"), "step")
        .withColumn(
            "level", F.sum("step").over(Window.partitionBy("hour").orderBy("tick"))
        )
        .groupBy("hour")
        .agg(
            F.sum("step").alias("net"),
            F.min("tick").alias("first_tick"),
            F.max("level").alias("highest"),
            F.min_by("tick", F.struct(-F.col("level"), "tick")).alias("highest_tick"),
            F.sum(F.col("step") * (_TICKS_PER_HOUR - F.col("tick"))).alias(
                "added_ticks"
            ),
        )
    )
