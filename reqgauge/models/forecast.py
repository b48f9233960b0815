"""Forecast hourly request volume one week ahead.

Requests are aggregated by hour in one scan. Later stages process at most 8,784 rows per year of history,
and the final window functions process only the 168 hours of a week.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqgauge.functions.clock import (
    HOUR,
    WEEK,
    truncate_to_period,
    period_index,
    period_index_col,
    period_start,
)
from reqgauge.functions.exact import integer_divide
from reqgauge.scratch import checkpointed

_HOURS_PER_WEEK = WEEK // HOUR
_RECENT_WEEKS = 2


def traffic_forecast(logs: DataFrame, start: datetime) -> DataFrame:
    """Return forecast and actual counts for the 168 hours from `start`, training only on earlier requests.

    Spikes and outages in the history are clipped. The forecast for each hour of the week averages its historical
    mean with a smoothed estimate: the hour-of-day mean times a day-of-week factor. Half of the last
    two weeks' deviation from the long-run level is assumed to persist.
    """
    start_hour = period_index(start, HOUR)
    hourly = logs.groupBy(
        truncate_to_period("request_time", HOUR).alias("hour_start")
    ).count()
    counts = checkpointed(
        hourly.select(period_index_col("hour_start", HOUR).alias("hour"), "count")
    )
    horizon = (
        logs.sparkSession.range(start_hour, start_hour + _HOURS_PER_WEEK)
        .select(
            F.col("id").alias("hour"), (F.col("id") % _HOURS_PER_WEEK).alias("slot")
        )
        .join(
            _hour_of_week_means(_build_hourly_history(counts, start_hour), start_hour),
            "slot",
            "left",
        )
        .join(counts, "hour", "left")
    )
    week_window = Window.partitionBy()
    level = F.avg("mean").over(week_window)
    weekday_factor = F.try_divide(
        F.avg("mean").over(Window.partitionBy(integer_divide(F.col("slot"), 24))), level
    )
    smoothed = F.avg("mean").over(Window.partitionBy(F.col("slot") % 24)) * F.coalesce(
        weekday_factor, F.lit(1)
    )
    growth = F.coalesce(
        F.try_divide(F.avg("recent_mean").over(week_window), level), F.lit(1)
    )
    forecast = (F.coalesce("mean", smoothed) + smoothed) / 2 * (1 + growth) / 2
    return horizon.select(
        period_start(F.col("hour"), HOUR).alias("hour_start"),
        F.zeroifnull("count").alias("actual_requests"),
        F.zeroifnull(forecast).alias("forecast_requests"),
    ).orderBy("hour_start")


def _build_hourly_history(counts: DataFrame, end_hour: int) -> DataFrame:
    """Return hourly counts from the first request up to `end_hour` (exclusive), filling gaps with 0."""
    hours = (
        counts.agg(F.min("hour").alias("hour"))
        .filter(F.col("hour") < end_hour)
        .select(F.explode(F.sequence("hour", F.lit(end_hour - 1))).alias("hour"))
    )
    return (
        hours.join(counts, "hour", "left")
        .fillna(0)
        .withColumn("slot", F.col("hour") % _HOURS_PER_WEEK)
    )


def _hour_of_week_means(history: DataFrame, end_hour: int) -> DataFrame:
    """Return the long-run and recent mean count per hour of the week, after clipping outliers around the median."""
    median = F.col("median")
    clipped = F.col("clipped")
    # Three standard deviations of Poisson noise, plus 25% for normal week-to-week variation.
    tolerance = F.sqrt(median + 1) * 3 + median / 4
    is_recent = F.col("hour") >= end_hour - _RECENT_WEEKS * _HOURS_PER_WEEK
    return (
        history.withColumn("median", F.median("count").over(Window.partitionBy("slot")))
        .withColumn(
            "clipped",
            F.greatest(F.least("count", median + tolerance), median - tolerance),
        )
        .groupBy("slot")
        .agg(
            F.avg(clipped).alias("mean"),
            F.avg(F.when(is_recent, clipped)).alias("recent_mean"),
        )
    )
