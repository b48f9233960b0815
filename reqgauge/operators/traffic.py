"""Traffic, latency and error reports by time, status and latency bucket."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqgauge.functions.clock import DAY, timestamp_lit, hour_of_day, request_date
from reqgauge.functions.exact import percentage
from reqgauge.functions.measures import (
    AVG_JOINS,
    AVG_ROWS,
    AVG_SECONDS,
    BREACH_RATE,
    ERROR_RATE,
    MAX_SECONDS,
    rounded,
)
from reqgauge.functions.rules import alert_severity, latency_bucket
from reqgauge.operators.requests import union_live_and_archived
from reqgauge.operators.totals import (
    rollup_agg_exprs,
    request_agg_exprs,
    aggregate_totals,
    with_pct_of_total,
)

_FIRST_FAILURE_STATUS = 400


def hourly_traffic(logs: DataFrame) -> DataFrame:
    """Return request volume, error rate and latency by hour of day across all dates."""
    return (
        aggregate_totals(logs, hour_of_day())
        .select("hour_of_day", "total_requests", *rounded(ERROR_RATE, AVG_SECONDS))
        .orderBy("hour_of_day")
    )


def peak_hours(logs: DataFrame) -> DataFrame:
    """Rank the hours of the day by request volume, breaking ties by the earlier hour."""
    rank = F.row_number().over(Window.orderBy(F.desc("total_requests"), "hour_of_day"))
    return (
        aggregate_totals(logs, hour_of_day())
        .select(
            "hour_of_day",
            rank.alias("traffic_rank"),
            "total_requests",
            *rounded(AVG_SECONDS, ERROR_RATE),
        )
        .orderBy("traffic_rank")
    )


def hourly_db_load(logs: DataFrame) -> DataFrame:
    """Return average rows scanned and joins per request by hour of day."""
    return (
        aggregate_totals(logs, hour_of_day())
        .select(
            "hour_of_day", "total_requests", *rounded(AVG_SECONDS, AVG_ROWS, AVG_JOINS)
        )
        .orderBy("hour_of_day")
    )


def dashboard_daily_trend(logs: DataFrame) -> DataFrame:
    """Return request volume, latency, error rate and SLA breach rate by date, oldest first."""
    return (
        aggregate_totals(logs, request_date())
        .select(
            "request_date",
            "total_requests",
            *rounded(AVG_SECONDS, ERROR_RATE, BREACH_RATE),
        )
        .orderBy("request_date")
    )


def daily_latency(logs: DataFrame) -> DataFrame:
    """Return request volume, latency and error rate by date, oldest first."""
    return dashboard_daily_trend(logs).drop(BREACH_RATE.name)


def recent_daily_trend(logs: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Return the daily trend starting `days` before `as_of`. This report counts any status >= 400 as an error."""
    failure_rate = percentage(
        f"count_if(status >= {_FIRST_FAILURE_STATUS})", "count(*)"
    )
    return (
        logs.filter(F.col("request_time") >= timestamp_lit(as_of - days * DAY))
        .groupBy(request_date())
        .agg(*request_agg_exprs(), failure_rate.alias(ERROR_RATE.name))
        .select(
            "request_date",
            "total_requests",
            AVG_SECONDS.rounded(),
            ERROR_RATE.name,
            BREACH_RATE.rounded(),
        )
        .orderBy("request_date")
    )


def full_history_trend(logs: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the daily trend over live and archived requests, counting each request once."""
    return (
        union_live_and_archived(logs, archive)
        .groupBy(request_date())
        .agg(*request_agg_exprs(), F.count_if("is_archived").alias("archived_requests"))
        .select(
            "request_date",
            "total_requests",
            "archived_requests",
            *rounded(AVG_SECONDS, ERROR_RATE, BREACH_RATE),
        )
        .orderBy("request_date")
    )


def status_distribution(logs: DataFrame) -> DataFrame:
    """Return the request count and percentage for each status code, most frequent first."""
    counts = aggregate_totals(logs, "status").select("status", "total_requests")
    return with_pct_of_total(counts, "total_requests", "request_share_pct").orderBy(
        F.desc("total_requests"), "status"
    )


def latency_buckets(logs: DataFrame) -> DataFrame:
    """Return the request count per latency bucket, most frequent first."""
    return (
        aggregate_totals(logs, latency_bucket())
        .select("latency_bucket", F.col("total_requests").alias("request_count"))
        .orderBy(F.desc("request_count"), "latency_bucket")
    )


def severity_distribution(logs: DataFrame) -> DataFrame:
    """Return request count, mean latency and maximum latency per alert severity, most frequent first."""
    return (
        aggregate_totals(logs, alert_severity())
        .select(
            "alert_severity",
            F.col("total_requests").alias("request_count"),
            *rounded(AVG_SECONDS, MAX_SECONDS),
        )
        .orderBy(F.desc("request_count"), "alert_severity")
    )


def dashboard_slices(logs: DataFrame) -> DataFrame:
    """Return totals for every combination of the date, endpoint and status dimensions; null means all values.

    Requests are pre-aggregated so that the cube's eightfold expansion applies to totals rather than raw rows.
    """
    dimensions = ("request_date", "endpoint", "status")
    base_totals = aggregate_totals(logs, request_date(), "endpoint", "status")
    return (
        base_totals.cube(*dimensions)
        .agg(*rollup_agg_exprs(base_totals))
        .select(
            *dimensions,
            "total_requests",
            "sla_breach_count",
            *rounded(AVG_SECONDS, MAX_SECONDS),
        )
    )
