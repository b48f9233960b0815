"""Rule-based diagnostics that report problems, impact levels and recommended fixes.

Rules are evaluated on unrounded values and the first match wins; rows are sorted by the rounded output values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqgauge.functions.clock import (
    MINUTE,
    truncate_to_period,
    hour_of_day,
    minute_label,
)
from reqgauge.functions.measures import (
    AVG_JOINS,
    AVG_ROWS,
    AVG_SECONDS,
    BREACH_RATE,
    ERROR_RATE,
    MAX_SECONDS,
    rounded,
)
from reqgauge.functions.rules import (
    first_match_columns,
    impact_level,
    first_match_with_recommendation,
)
from reqgauge.operators.totals import (
    MIN_REQUESTS,
    get_eligible_endpoint_totals,
    aggregate_totals,
)

_DIAGNOSIS_COLUMNS = ("problem_statement", "impact_level", "recommended_solution")
_ROOT_CAUSE_COLUMNS = ("root_cause", "recommended_fix")


def _impact_order(by_severity: bool) -> Column:
    """Return the impact sort key: HIGH, MEDIUM, LOW if `by_severity`, otherwise reverse alphabetical order."""
    level = F.col("impact_level")
    return (
        F.array_position(F.lit(["HIGH", "MEDIUM", "LOW"]), level)
        if by_severity
        else level.desc()
    )


def system_overview(logs: DataFrame) -> DataFrame:
    """Return a single system-wide diagnosis based on the SLA breach rate."""
    diagnosis = first_match_with_recommendation(
        _DIAGNOSIS_COLUMNS,
        (BREACH_RATE >= 40, "High SLA breach rate", "HIGH"),
        (BREACH_RATE >= 20, "Moderate SLA breach rate", "MEDIUM"),
        otherwise=["SLA mostly stable", "LOW"],
    )
    scope = F.lit("system_overview").alias("scope")
    return aggregate_totals(logs).select(
        scope, *diagnosis, *rounded(AVG_SECONDS, ERROR_RATE, BREACH_RATE)
    )


def high_error_endpoints(
    logs: DataFrame, min_requests: int = MIN_REQUESTS, k: int = 20
) -> DataFrame:
    """Return the top `k` failing or slow endpoints by error rate, each with a likely root cause."""
    diagnosis = first_match_with_recommendation(
        _ROOT_CAUSE_COLUMNS,
        (ERROR_RATE >= 10, "Error handling issue"),
        (AVG_SECONDS >= 0.6, "Latency + reliability issue"),
        otherwise=["Stable error profile"],
    )
    return (
        get_eligible_endpoint_totals(logs, min_requests)
        .filter((ERROR_RATE >= 5) | (AVG_SECONDS >= 0.6))
        .select(
            "endpoint", "total_requests", *rounded(ERROR_RATE, AVG_SECONDS), *diagnosis
        )
        .orderBy(F.desc(ERROR_RATE.name), F.desc(AVG_SECONDS.name), "endpoint")
        .limit(k)
    )


def endpoint_action_matrix(
    logs: DataFrame, min_requests: int = MIN_REQUESTS, by_severity: bool = False
) -> DataFrame:
    """Return a problem statement, impact level and action for each endpoint with at least `min_requests` requests."""
    is_failing = ERROR_RATE >= 8
    is_breaching = BREACH_RATE >= 35
    problem, action = first_match_with_recommendation(
        ("problem_statement", "recommended_solution"),
        (is_failing, "High error endpoint"),
        (is_breaching, "High SLA breach endpoint"),
        (AVG_SECONDS >= 0.6, "Slow endpoint"),
        otherwise=["Endpoint stable"],
    )
    impact = impact_level(high=is_failing | is_breaching, medium=AVG_SECONDS >= 0.45)
    metrics = rounded(AVG_SECONDS, MAX_SECONDS, ERROR_RATE, BREACH_RATE)
    return (
        get_eligible_endpoint_totals(logs, min_requests)
        .select("endpoint", "total_requests", *metrics, problem, impact, action)
        .orderBy(
            _impact_order(by_severity),
            F.desc(AVG_SECONDS.name),
            F.desc("total_requests"),
            "endpoint",
        )
    )


def hourly_bottlenecks(logs: DataFrame, by_severity: bool = False) -> DataFrame:
    """Classify each hour of the day as overloaded, an error spike or normal."""
    is_overloaded = (F.col("total_requests") >= 1000) & (AVG_SECONDS >= 0.5)
    diagnosis = first_match_with_recommendation(
        _DIAGNOSIS_COLUMNS,
        (is_overloaded, "Peak-hour overload", "HIGH"),
        (ERROR_RATE >= 8, "Error spike hour", "MEDIUM"),
        otherwise=["Normal hour", "LOW"],
    )
    return (
        aggregate_totals(logs, hour_of_day())
        .select(
            "hour_of_day",
            "total_requests",
            *rounded(AVG_SECONDS, ERROR_RATE),
            *diagnosis,
        )
        .orderBy(_impact_order(by_severity), F.desc("total_requests"), "hour_of_day")
    )


def heavy_minutes(logs: DataFrame, min_requests: int = 20, k: int = 120) -> DataFrame:
    """Return the latest `k` high-traffic minutes, each classified as a burst, an error spike or normal."""
    request_count = F.col("total_requests")
    diagnosis = first_match_with_recommendation(
        _ROOT_CAUSE_COLUMNS,
        ((request_count >= 50) & (AVG_SECONDS >= 0.6), "Traffic burst causing latency"),
        (ERROR_RATE >= 8, "Error spike in minute bucket"),
        otherwise=["Normal minute bucket"],
    )
    return (
        aggregate_totals(
            logs, truncate_to_period("request_time", MINUTE).alias("minute")
        )
        .filter(request_count >= min_requests)
        .orderBy(F.desc("minute"))
        .limit(k)
        .select(
            minute_label(F.col("minute")).alias("minute_bucket"),
            request_count.alias("requests_per_minute"),
            *rounded(AVG_SECONDS, ERROR_RATE),
            *diagnosis,
        )
    )


def query_complexity(
    logs: DataFrame, min_requests: int = MIN_REQUESTS, by_severity: bool = False
) -> DataFrame:
    """Classify each endpoint with at least `min_requests` requests by its average rows scanned and join count."""
    is_scan_heavy = AVG_ROWS >= 5000
    is_join_heavy = AVG_JOINS >= 5
    problem, action = first_match_with_recommendation(
        ("problem_statement", "recommended_solution"),
        (is_scan_heavy, "High table scan pressure"),
        (is_join_heavy, "Join-heavy query pattern"),
        otherwise=["Query complexity acceptable"],
    )
    impact = impact_level(
        high=is_scan_heavy | is_join_heavy, medium=(AVG_ROWS >= 2000) | (AVG_JOINS >= 3)
    )
    request_count = F.col("total_requests").alias("sampled_requests")
    return (
        get_eligible_endpoint_totals(logs, min_requests)
        .select(
            "endpoint",
            request_count,
            *rounded(AVG_SECONDS, AVG_ROWS, AVG_JOINS),
            problem,
            impact,
            action,
        )
        .orderBy(
            _impact_order(by_severity),
            F.desc(AVG_ROWS.name),
            F.desc(AVG_JOINS.name),
            "endpoint",
        )
    )


def endpoint_root_cause(logs: DataFrame, min_requests: int = MIN_REQUESTS) -> DataFrame:
    """Return the likely root cause and recommended fix for slow, scan-heavy or join-heavy endpoints.

    Latency takes precedence in the diagnosis, but database load takes precedence in the recommendation.
    """
    is_very_slow = AVG_SECONDS > 5
    is_scan_heavy = AVG_ROWS >= 5000
    is_join_heavy = AVG_JOINS > 2
    diagnosis = first_match_columns(
        ("problem", "cause"),
        (is_very_slow, "Slow query", "High execution time"),
        (is_scan_heavy, "High load", "rows_scanned high"),
        (is_join_heavy, "Complex query", "joins_count > 2"),
        otherwise=["No critical issue", "Stable behavior"],
    )
    recommendation = first_match_with_recommendation(
        ("advice_topic", "recommended_solution"),
        (is_scan_heavy, "index"),
        (is_join_heavy, "simplify_joins"),
        (is_very_slow, "refactor"),
        otherwise=["monitor"],
    )
    return (
        get_eligible_endpoint_totals(logs, min_requests)
        .filter((AVG_SECONDS > 3) | (AVG_ROWS >= 2000) | is_join_heavy)
        .select(
            "endpoint",
            "total_requests",
            *rounded(AVG_SECONDS, AVG_ROWS, AVG_JOINS),
            *diagnosis,
            *recommendation,
        )
        .orderBy(
            F.desc(AVG_SECONDS.name),
            F.desc(AVG_ROWS.name),
            F.desc(AVG_JOINS.name),
            "endpoint",
        )
    )
