"""Per-endpoint SLA compliance tracking and incident detection.

Requests are pre-aggregated by endpoint and day, hour or minute. Window functions then run over those periods,
so partition size is bounded by the time range and high-traffic endpoints do not cause skew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqgauge.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_lit,
    truncate_to_period,
    period_index_col,
    request_date,
)
from reqgauge.functions.exact import WIDE_DECIMAL, percentage, rounded_ratio
from reqgauge.functions.measures import BREACH_RATE, ERROR_RATE
from reqgauge.operators.totals import MIN_REQUESTS, aggregate_totals
from reqgauge.schemas import SERVER_ERROR


def rolling_sla_compliance(logs: DataFrame) -> DataFrame:
    """Return the percentage of requests within the SLA per endpoint and date, over a trailing seven-day window."""
    week_window = (
        Window.partitionBy("endpoint")
        .orderBy("day")
        .rangeBetween(-6, Window.currentRow)
    )
    return (
        aggregate_totals(logs, "endpoint", request_date())
        .withColumn("day", F.unix_date("request_date"))
        .select(
            "endpoint",
            "request_date",
            F.col("total_requests").alias("day_requests"),
            F.sum("total_requests").over(week_window).alias("week_requests"),
            F.sum("sla_breach_count").over(week_window).alias("week_breaches"),
        )
        .withColumn(
            "sla_compliance_pct",
            percentage("week_requests - week_breaches", "week_requests"),
        )
    )


def sla_breach_episodes(
    logs: DataFrame, over_pct: float = 10, min_requests: int = MIN_REQUESTS
) -> DataFrame:
    """Find runs of consecutive minutes in which an endpoint's SLA breach rate exceeds `over_pct`."""
    # Gaps and islands: the minute index minus the row number is constant across consecutive minutes.
    episode_id = period_index_col("minute", MINUTE) - F.row_number().over(
        Window.partitionBy("endpoint").orderBy("minute")
    )
    return (
        aggregate_totals(
            logs, "endpoint", truncate_to_period("request_time", MINUTE).alias("minute")
        )
        .filter(BREACH_RATE > over_pct)
        .withColumn("episode", episode_id)
        .groupBy("endpoint", "episode")
        .agg(
            F.min("minute").alias("episode_start"),
            (F.max("minute") + F.lit(MINUTE)).alias("episode_end"),
            F.sum("total_requests").alias("total_requests"),
            F.sum("sla_breach_count").alias("breach_requests"),
            F.max("max_ms").alias("max_ms"),
        )
        .filter(F.col("total_requests") >= min_requests)
        .drop("episode")
    )


def is_error_rate_elevated(
    factor: int, baseline_errors: Column, baseline_requests: Column
) -> Column:
    """Check whether an aggregated row's error rate is at least `factor` times the baseline, using exact arithmetic."""
    errors = F.col("error_count").cast(WIDE_DECIMAL)
    requests = F.col("total_requests").cast(WIDE_DECIMAL)
    return errors * baseline_requests >= requests * baseline_errors * factor


def error_spikes(
    logs: DataFrame,
    min_pct: float = 8,
    factor: int = 2,
    baseline_hours: int = 168,
    min_requests: int = MIN_REQUESTS,
) -> DataFrame:
    """Find hours in which an endpoint's error rate reaches both `min_pct` and `factor` times its trailing baseline."""
    window = Window.partitionBy("endpoint").orderBy("hour")

    def sum_over_baseline(col_name: str) -> Column:
        # Spark recomputes a sliding frame for every row; subtracting two running sums is O(1) per row.
        preceding, pre_baseline = (
            window.rangeBetween(Window.unboundedPreceding, -lag)
            for lag in (1, baseline_hours + 1)
        )
        return F.zeroifnull(F.sum(col_name).over(preceding)) - F.zeroifnull(
            F.sum(col_name).over(pre_baseline)
        )

    return (
        aggregate_totals(
            logs,
            "endpoint",
            truncate_to_period("request_time", HOUR).alias("hour_start"),
        )
        .withColumn("hour", period_index_col("hour_start", HOUR))
        .withColumn("baseline_errors", sum_over_baseline("error_count"))
        .withColumn("baseline_requests", sum_over_baseline("total_requests"))
        .filter((F.col("total_requests") >= min_requests) & (ERROR_RATE >= min_pct))
        .filter(
            is_error_rate_elevated(
                factor, F.col("baseline_errors"), F.col("baseline_requests")
            )
        )
        .select(
            "endpoint",
            "hour_start",
            "total_requests",
            ERROR_RATE.rounded(),
            "baseline_requests",
            percentage("baseline_errors", "baseline_requests").alias(
                "baseline_error_rate_pct"
            ),
        )
    )


def error_budget(
    logs: DataFrame,
    as_of: datetime,
    requests_per_error: int = 20,
    days: int = 30,
    min_requests: int = MIN_REQUESTS,
) -> DataFrame:
    """Return each endpoint's error budget consumption over the `days` before `as_of`, highest first.

    The budget allows one error per `requests_per_error` requests. The burn rate is the recent error rate divided by
    the allowed rate, so a value above 1 exhausts the budget early. It is null when there is no recent traffic.
    """
    request_time = F.col("request_time")
    is_error = F.col("status") == SERVER_ERROR
    lookbacks = {"total": days * DAY, "day": DAY, "hour": HOUR}
    time_filters = {
        name: request_time >= timestamp_lit(as_of - lookback)
        for name, lookback in lookbacks.items()
    }
    return (
        logs.filter(time_filters["total"] & (request_time < timestamp_lit(as_of)))
        .groupBy("endpoint")
        .agg(
            *[
                F.count_if(in_period).alias(f"{name}_requests")
                for name, in_period in time_filters.items()
            ],
            *[
                F.count_if(in_period & is_error).alias(f"{name}_errors")
                for name, in_period in time_filters.items()
            ],
        )
        .filter(F.col("total_requests") >= min_requests)
        .select(
            "endpoint",
            "total_requests",
            F.col("total_errors").alias("error_count"),
            percentage(f"total_errors * {requests_per_error}", "total_requests").alias(
                "budget_used_pct"
            ),
            rounded_ratio(f"day_errors * {requests_per_error}", "day_requests").alias(
                "burn_rate_last_day"
            ),
            rounded_ratio(f"hour_errors * {requests_per_error}", "hour_requests").alias(
                "burn_rate_last_hour"
            ),
        )
        .orderBy(F.desc("budget_used_pct"), "endpoint")
    )
