"""Single-row metrics over the whole request log. For empty input, counts are 0 and rates are null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqgauge.functions.measures import (
    AVG_SECONDS,
    BREACH_RATE,
    ERROR_RATE,
    HEALTH_SCORE,
    NOT_FOUND_RATE,
    SUCCESS_RATE,
    rounded,
)
from reqgauge.operators.totals import aggregate_totals
from reqgauge.schemas import SERVER_ERROR

_SCORECARD_MEASURES = (
    SUCCESS_RATE,
    ERROR_RATE,
    NOT_FOUND_RATE,
    BREACH_RATE,
    HEALTH_SCORE,
)


def total_requests(logs: DataFrame) -> DataFrame:
    """Return the number of requests."""
    return aggregate_totals(logs).select("total_requests")


def success_rate(logs: DataFrame) -> DataFrame:
    """Return the percentage of requests with status 200."""
    return aggregate_totals(logs).select(SUCCESS_RATE.rounded())


def error_rate(logs: DataFrame) -> DataFrame:
    """Return the percentage of requests with status 500."""
    return aggregate_totals(logs).select(ERROR_RATE.rounded())


def not_found_rate(logs: DataFrame) -> DataFrame:
    """Return the percentage of requests with status 404."""
    return aggregate_totals(logs).select(NOT_FOUND_RATE.rounded())


def sla_breach_rate(logs: DataFrame) -> DataFrame:
    """Return the percentage of requests that exceed the SLA latency threshold."""
    return aggregate_totals(logs).select(BREACH_RATE.rounded())


def avg_latency(logs: DataFrame) -> DataFrame:
    """Return the mean execution time in seconds."""
    return aggregate_totals(logs).select(AVG_SECONDS.rounded())


def error_requests(logs: DataFrame) -> DataFrame:
    """Return the number of requests with status 500."""
    return aggregate_totals(logs.filter(F.col("status") == SERVER_ERROR)).select(
        F.col("error_count").alias("error_requests")
    )


def headline_figures(logs: DataFrame) -> DataFrame:
    """Return the request count, rates by status, mean latency and error count."""
    return aggregate_totals(logs).select(
        "total_requests",
        *rounded(SUCCESS_RATE, ERROR_RATE, NOT_FOUND_RATE, AVG_SECONDS),
        F.col("error_count").alias("error_requests"),
    )


def health_score(logs: DataFrame) -> DataFrame:
    """Return the overall health score and its component rates."""
    return aggregate_totals(logs).select(
        "total_requests", *rounded(AVG_SECONDS, *_SCORECARD_MEASURES)
    )


def dashboard_kpis(logs: DataFrame) -> DataFrame:
    """Return the dashboard KPIs. For empty input, every column except `total_requests` is null."""
    return aggregate_totals(logs).select(
        "total_requests",
        AVG_SECONDS.rounded(),
        F.when(F.col("total_requests") > 0, F.col("error_count")).alias("error_count"),
        *rounded(*_SCORECARD_MEASURES),
    )
