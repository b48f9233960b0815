"""Summaries and rankings of endpoints and routes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reqgauge.functions.clock import DAY, WEEK
from reqgauge.operators import endpoints, incidents
from reqgauge.queries.common import (
    AS_OF,
    AVG_SEC,
    BREACH_PCT,
    ERROR_PCT,
    ERROR_COUNT,
    MAX_SEC,
    AS_OF_SQL,
    RISK_SCORE,
    TOTAL_REQUESTS,
    count_if_sql,
    rounded_ratio_sql,
)
from reqgauge.sources.tables import read_logs

_FIGURES = f"SELECT endpoint, {TOTAL_REQUESTS}, {AVG_SEC}, {MAX_SEC}, {ERROR_PCT}, {BREACH_PCT} FROM system_logs GROUP BY 1"

ENDPOINT_SUMMARY_SQL = f"{_FIGURES} HAVING count(*) >= 10 ORDER BY 2 DESC, 3 DESC, 1"


def endpoint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, latency, error rate and SLA breach rate for each endpoint with at least ten requests."""
    return endpoints.endpoint_summary(read_logs(spark, data_dir))


TOP_ENDPOINTS_SQL = f"{_FIGURES} ORDER BY 2 DESC, 3 DESC, 1 LIMIT 10"


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten endpoints by request count."""
    return endpoints.top_endpoints(read_logs(spark, data_dir))


SLOW_ENDPOINTS_SQL = (
    f"{_FIGURES} HAVING count(*) >= 10 ORDER BY 3 DESC, 2 DESC, 1 LIMIT 10"
)


def slow_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest endpoints among those with at least ten requests."""
    return endpoints.slow_endpoints(read_logs(spark, data_dir))


ENDPOINT_RISK_SQL = f"""
SELECT endpoint, {TOTAL_REQUESTS}, {AVG_SEC}, {ERROR_PCT}, {BREACH_PCT}, {RISK_SCORE}
FROM system_logs GROUP BY 1 ORDER BY 6 DESC, 2 DESC, 1
"""


def endpoint_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all endpoints by a weighted risk score of errors, SLA breaches and latency."""
    return endpoints.endpoint_risk(read_logs(spark, data_dir))


_ROUTE = """array_to_string(list_transform(
    string_split(split_part(endpoint, '?', 1), '/'),
    lambda segment: if(regexp_full_match(segment, '[0-9]+'), '{id}', segment)
), '/')"""

ROUTE_SUMMARY_SQL = f"""
SELECT {_ROUTE} AS route, count(DISTINCT endpoint) AS distinct_endpoints, {TOTAL_REQUESTS}, {AVG_SEC}, {ERROR_PCT}, {BREACH_PCT}
FROM system_logs GROUP BY 1
"""


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency and error metrics per route, grouping paths that differ only in ids or query strings."""
    return endpoints.route_summary(read_logs(spark, data_dir))


def _weekly_totals_sql(weeks_back: int) -> str:
    return f"""(
        SELECT endpoint, count(*) AS n, sum(execution_time) AS ms, {ERROR_COUNT} AS errors FROM system_logs
        WHERE request_time >= {AS_OF_SQL} - INTERVAL {weeks_back} WEEK
          AND request_time < {AS_OF_SQL} - INTERVAL {weeks_back - 1} WEEK
        GROUP BY 1
    )"""


ENDPOINT_WEEK_OVER_WEEK_SQL = f"""
SELECT endpoint, coalesce(c.n, 0) AS current_requests, coalesce(p.n, 0) AS previous_requests,
       {rounded_ratio_sql("100 * (c.ms * p.n - p.ms * c.n)", "p.ms * c.n")} AS latency_change_pct,
       {rounded_ratio_sql("100 * (c.errors * p.n - p.errors * c.n)", "c.n * p.n")} AS error_rate_change_pts
FROM {_weekly_totals_sql(1)} c FULL JOIN {_weekly_totals_sql(2)} p USING (endpoint) WHERE c.n >= 10 OR p.n >= 10
"""


def endpoint_week_over_week(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each endpoint's metrics week over week to detect regressions."""
    return endpoints.endpoint_week_over_week(
        read_logs(spark, data_dir, since=as_of - 2 * WEEK), as_of
    )


def _burn_rate_sql(span: str) -> str:
    time_filter = f"request_time >= {AS_OF_SQL} - INTERVAL 1 {span}"
    return rounded_ratio_sql(
        "20 * " + count_if_sql(f"{time_filter} AND status = 500"),
        count_if_sql(time_filter),
    )


ERROR_BUDGET_SQL = f"""
SELECT endpoint, {TOTAL_REQUESTS}, {ERROR_COUNT} AS error_count, {rounded_ratio_sql(f"2000 * {ERROR_COUNT}", "count(*)")} AS budget_used_pct,
       {_burn_rate_sql("DAY")} AS burn_rate_last_day, {_burn_rate_sql("HOUR")} AS burn_rate_last_hour
FROM system_logs WHERE request_time >= {AS_OF_SQL} - INTERVAL 30 DAY AND request_time < {AS_OF_SQL}
GROUP BY 1 HAVING count(*) >= 10 ORDER BY 4 DESC, 1
"""


def error_budget(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each endpoint's usage of a 5% error budget over the last 30 days and its current burn rates."""
    return incidents.error_budget(
        read_logs(spark, data_dir, since=as_of - 30 * DAY), as_of
    )
