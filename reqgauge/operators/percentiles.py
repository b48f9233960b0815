"""Exact percentiles computed from histograms, without sorting individual requests.

Latencies are integer milliseconds, so requests are first counted per value. A group's histogram size is bounded
by its latency range regardless of traffic volume, and a cumulative count gives each value's rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqgauge.functions.clock import request_date

PERCENTILES = (50, 95, 99)


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add the cumulative `count` in value order (`last_position`) and the group's total count (`group_size`)."""
    value_window = Window.partitionBy(*keys).orderBy(value_column)
    cumulative_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.sum("count")
    return histogram.withColumns(
        {
            "last_position": count.over(cumulative_window),
            "group_size": count.over(full_window),
        }
    )


def percentile(value_column: str, percent: int) -> Column:
    """Build a nearest-rank percentile aggregate over the output of `with_cumulative_counts`.

    The result is the value at rank ceiling(percent / 100 * n), without interpolation.
    """
    return F.min(
        F.when(
            F.col("last_position") * 100 >= F.col("group_size") * percent,
            F.col(value_column),
        )
    )


def _compute_latency_percentiles(histogram: DataFrame, *keys: str) -> DataFrame:
    return (
        with_cumulative_counts(histogram, keys, "execution_time")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("total_requests"),
            *[
                percentile("execution_time", percent).alias(f"p{percent}_ms")
                for percent in PERCENTILES
            ],
            F.max("execution_time").alias("max_ms"),
        )
    )


def endpoint_latency_percentiles(logs: DataFrame) -> DataFrame:
    """Return median, P95, P99 and maximum latency per endpoint and across all endpoints (scope `overall`)."""
    per_endpoint = logs.groupBy("endpoint", "execution_time").count()
    overall = per_endpoint.groupBy("execution_time").agg(F.sum("count").alias("count"))
    histogram = per_endpoint.withColumn("scope", F.lit("endpoint")).unionByName(
        overall.withColumn("scope", F.lit("overall")), allowMissingColumns=True
    )
    return _compute_latency_percentiles(histogram, "scope", "endpoint")


def daily_latency_percentiles(logs: DataFrame) -> DataFrame:
    """Return median, P95 and P99 latency per date, with the change in P95 from the previous calendar day."""
    daily = _compute_latency_percentiles(
        logs.groupBy(request_date(), "execution_time").count(), "request_date"
    )
    previous_day_window = Window.orderBy(F.unix_date("request_date")).rangeBetween(
        -1, -1
    )
    p95_change = F.col("p95_ms").cast("long") - F.max("p95_ms").over(
        previous_day_window
    )
    return daily.drop("max_ms").withColumn("p95_change_ms", p95_change)
