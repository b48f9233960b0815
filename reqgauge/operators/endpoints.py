"""Endpoint summaries and rankings. Paths are compared exactly and used as the final tiebreaker."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqgauge.functions.clock import WEEK, timestamp_lit
from reqgauge.functions.exact import WIDE_DECIMAL, percentage
from reqgauge.functions.measures import (
    AVG_SECONDS,
    BREACH_RATE,
    ERROR_RATE,
    MAX_SECONDS,
    RISK_SCORE,
    rounded,
)
from reqgauge.functions.parsing import route_of
from reqgauge.operators.totals import (
    MIN_REQUESTS,
    get_eligible_endpoint_totals,
    rollup_agg_exprs,
    aggregate_totals,
)
from reqgauge.schemas import SERVER_ERROR


def _endpoint_metrics(logs: DataFrame, min_requests: int) -> DataFrame:
    return get_eligible_endpoint_totals(logs, min_requests).select(
        "endpoint",
        "total_requests",
        *rounded(AVG_SECONDS, MAX_SECONDS, ERROR_RATE, BREACH_RATE),
    )


def endpoint_summary(logs: DataFrame, min_requests: int = MIN_REQUESTS) -> DataFrame:
    """Return volume, latency, error rate and SLA breach rate for endpoints meeting `min_requests`, busiest first."""
    return _endpoint_metrics(logs, min_requests).orderBy(
        F.desc("total_requests"), F.desc(AVG_SECONDS.name), "endpoint"
    )


def top_endpoints(logs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` endpoints by request count."""
    return endpoint_summary(logs, min_requests=1).limit(k)


def slow_endpoints(
    logs: DataFrame, min_requests: int = MIN_REQUESTS, k: int = 10
) -> DataFrame:
    """Return the `k` slowest endpoints with at least `min_requests` requests."""
    return (
        _endpoint_metrics(logs, min_requests)
        .orderBy(F.desc(AVG_SECONDS.name), F.desc("total_requests"), "endpoint")
        .limit(k)
    )


def endpoint_risk(logs: DataFrame) -> DataFrame:
    """Rank all endpoints by a weighted score of errors, SLA breaches and latency, highest risk first."""
    return (
        aggregate_totals(logs, "endpoint")
        .select(
            "endpoint",
            "total_requests",
            *rounded(AVG_SECONDS, ERROR_RATE, BREACH_RATE, RISK_SCORE),
        )
        .orderBy(F.desc(RISK_SCORE.name), F.desc("total_requests"), "endpoint")
    )


def route_summary(logs: DataFrame) -> DataFrame:
    """Aggregate latency and errors by route, grouping paths that differ only in IDs or query strings."""
    endpoint_totals = aggregate_totals(logs, "endpoint")
    return (
        endpoint_totals.groupBy(route_of(F.col("endpoint")).alias("route"))
        .agg(
            F.count("*").alias("distinct_endpoints"), *rollup_agg_exprs(endpoint_totals)
        )
        .select(
            "route",
            "distinct_endpoints",
            "total_requests",
            *rounded(AVG_SECONDS, ERROR_RATE, BREACH_RATE),
        )
    )


def endpoint_week_over_week(
    logs: DataFrame, as_of: datetime, min_requests: int = MIN_REQUESTS
) -> DataFrame:
    """Return each endpoint's change in mean latency and error rate between the two weeks before `as_of`."""
    request_time = F.col("request_time")
    is_current = request_time >= timestamp_lit(as_of - WEEK)
    totals = (
        logs.filter(
            (request_time >= timestamp_lit(as_of - 2 * WEEK))
            & (request_time < timestamp_lit(as_of))
        )
        .groupBy("endpoint")
        .agg(
            *_weekly_aggregates("current", is_current),
            *_weekly_aggregates("previous", ~is_current),
        )
        .filter(F.greatest("current_requests", "previous_requests") >= min_requests)
    )
    decimal_totals = totals.withColumns(
        {
            week: F.col(f"{week}_requests").cast(WIDE_DECIMAL)
            for week in ("current", "previous")
        }
    )
    latency_change = percentage(
        "current_ms * previous - previous_ms * current", "previous_ms * current"
    )
    error_change = percentage(
        "current_errors * previous - previous_errors * current", "current * previous"
    )
    return decimal_totals.select(
        "endpoint",
        "current_requests",
        "previous_requests",
        latency_change.alias("latency_change_pct"),
        error_change.alias("error_rate_change_pts"),
    )


def _weekly_aggregates(prefix: str, in_week: Column) -> list[Column]:
    return [
        F.count_if(in_week).alias(f"{prefix}_requests"),
        F.count_if(in_week & (F.col("status") == SERVER_ERROR)).alias(
            f"{prefix}_errors"
        ),
        F.sum(F.when(in_week, F.col("execution_time"))).alias(f"{prefix}_ms"),
    ]
