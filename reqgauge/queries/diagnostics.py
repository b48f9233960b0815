"""Diagnostic queries for slow and failing endpoints, with request-level evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqgauge.operators import co_failures, diagnostics, evidence, incidents
from reqgauge.queries.common import (
    AVG_JOINS,
    AVG_ROWS,
    AVG_SEC,
    BREACH_PCT,
    BREACH_COUNT,
    ERROR_PCT,
    ERROR_COUNT,
    HOUR_OF_DAY,
    MAX_SEC,
    MINUTE_BUCKET,
    TOTAL_REQUESTS,
    advice_sql,
    rounded_ratio_sql,
)
from reqgauge.sources.tables import read_logs

_MS = "sum(execution_time)"
_ROWS = "sum(coalesce(rows_scanned, 0))"
_JOINS = "sum(coalesce(joins_count, 0))"


def _evidence_sql(problem: str, cause: str, condition: str, order: str) -> str:
    return f"""
    SELECT id, endpoint, status, request_time, execution_time / 1000 AS execution_time_sec, rows_scanned, joins_count,
           '{problem}' AS problem, '{cause}' AS cause, {advice_sql("problem")} AS recommended_solution
    FROM system_logs WHERE {condition} ORDER BY {order} DESC, execution_time DESC, id LIMIT 200
    """


SLOW_REQUESTS_SQL = _evidence_sql(
    "Slow query", "High execution time", "execution_time > 5000", "execution_time"
)


def slow_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 slowest requests that took over five seconds."""
    return evidence.slow_requests(read_logs(spark, data_dir))


HIGH_SCAN_REQUESTS_SQL = _evidence_sql(
    "High load query", "rows_scanned high", "rows_scanned >= 5000", "rows_scanned"
)


def high_scan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 high-scan requests by database rows scanned."""
    return evidence.high_scan_requests(read_logs(spark, data_dir))


JOIN_HEAVY_REQUESTS_SQL = _evidence_sql(
    "Complex query", "joins_count > 2", "joins_count > 2", "joins_count"
)


def join_heavy_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 join-heavy requests by database join count."""
    return evidence.join_heavy_requests(read_logs(spark, data_dir))


SLOWEST_REQUESTS_PER_ENDPOINT_SQL = """
SELECT endpoint, (row_number() OVER (PARTITION BY endpoint ORDER BY execution_time DESC, id))::INT AS slow_rank,
       id, status, request_time, execution_time, rows_scanned, joins_count,
       count(*) OVER (PARTITION BY endpoint) AS endpoint_breaches
FROM system_logs WHERE execution_time > 500 QUALIFY slow_rank <= 5
"""


def slowest_requests_per_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five slowest SLA-breaching requests per endpoint."""
    return evidence.slowest_requests_per_endpoint(read_logs(spark, data_dir))


SYSTEM_OVERVIEW_SQL = f"""
SELECT 'system_overview' AS scope, verdict[1] AS problem_statement, verdict[2] AS impact_level,
       {advice_sql("problem_statement")} AS recommended_solution, * EXCLUDE (verdict)
FROM (
    SELECT {AVG_SEC}, {ERROR_PCT}, {BREACH_PCT},
           CASE WHEN 100 * {BREACH_COUNT} >= 40 * nullif(count(*), 0) THEN ['High SLA breach rate', 'HIGH']
                WHEN 100 * {BREACH_COUNT} >= 20 * nullif(count(*), 0) THEN ['Moderate SLA breach rate', 'MEDIUM']
                ELSE ['SLA mostly stable', 'LOW'] END AS verdict
    FROM system_logs
)
"""


def system_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify overall system health by SLA breach rate."""
    return diagnostics.system_overview(read_logs(spark, data_dir))


HIGH_ERROR_ENDPOINTS_SQL = f"""
SELECT *, {advice_sql("root_cause")} AS recommended_fix
FROM (
    SELECT endpoint, {TOTAL_REQUESTS}, {ERROR_PCT}, {AVG_SEC},
           CASE WHEN 100 * {ERROR_COUNT} >= 10 * count(*) THEN 'Error handling issue'
                WHEN {_MS} >= 600 * count(*) THEN 'Latency + reliability issue'
                ELSE 'Stable error profile' END AS root_cause
    FROM system_logs GROUP BY 1
    HAVING count(*) >= 10 AND (100 * {ERROR_COUNT} >= 5 * count(*) OR {_MS} >= 600 * count(*))
) ORDER BY 3 DESC, 4 DESC, 1 LIMIT 20
"""


def high_error_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 failing or slow endpoints by error rate, each with a likely root cause."""
    return diagnostics.high_error_endpoints(read_logs(spark, data_dir))


ENDPOINT_ACTION_MATRIX_SQL = f"""
SELECT *, {advice_sql("problem_statement")} AS recommended_solution
FROM (
    SELECT endpoint, {TOTAL_REQUESTS}, {AVG_SEC}, {MAX_SEC}, {ERROR_PCT}, {BREACH_PCT},
           CASE WHEN 100 * {ERROR_COUNT} >= 8 * count(*) THEN 'High error endpoint'
                WHEN 100 * {BREACH_COUNT} >= 35 * count(*) THEN 'High SLA breach endpoint'
                WHEN {_MS} >= 600 * count(*) THEN 'Slow endpoint'
                ELSE 'Endpoint stable' END AS problem_statement,
           if(problem_statement LIKE 'High %', 'HIGH', if({_MS} >= 450 * count(*), 'MEDIUM', 'LOW')) AS impact_level
    FROM system_logs GROUP BY 1 HAVING count(*) >= 10
) ORDER BY impact_level DESC, 3 DESC, 2 DESC, 1
"""


def endpoint_action_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a problem statement, impact level and recommendation for each endpoint with at least ten requests."""
    return diagnostics.endpoint_action_matrix(read_logs(spark, data_dir))


HOURLY_BOTTLENECKS_SQL = f"""
SELECT * EXCLUDE (verdict), verdict[1] AS problem_statement, verdict[2] AS impact_level,
       {advice_sql("problem_statement")} AS recommended_solution
FROM (
    SELECT {HOUR_OF_DAY}, {TOTAL_REQUESTS}, {AVG_SEC}, {ERROR_PCT},
           CASE WHEN count(*) >= 1000 AND {_MS} >= 500 * count(*) THEN ['Peak-hour overload', 'HIGH']
                WHEN 100 * {ERROR_COUNT} >= 8 * count(*) THEN ['Error spike hour', 'MEDIUM']
                ELSE ['Normal hour', 'LOW'] END AS verdict
    FROM system_logs GROUP BY 1
) ORDER BY impact_level DESC, 2 DESC, 1
"""


def hourly_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hour of the day as overloaded, an error spike or normal."""
    return diagnostics.hourly_bottlenecks(read_logs(spark, data_dir))


HEAVY_MINUTES_SQL = f"""
SELECT *, {advice_sql("root_cause")} AS recommended_fix
FROM (
    SELECT {MINUTE_BUCKET}, count(*) AS requests_per_minute, {AVG_SEC}, {ERROR_PCT},
           CASE WHEN count(*) >= 50 AND {_MS} >= 600 * count(*) THEN 'Traffic burst causing latency'
                WHEN 100 * {ERROR_COUNT} >= 8 * count(*) THEN 'Error spike in minute bucket'
                ELSE 'Normal minute bucket' END AS root_cause
    FROM system_logs GROUP BY 1 HAVING count(*) >= 20
) ORDER BY 1 DESC LIMIT 120
"""


def heavy_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the latest 120 high-traffic minutes as traffic bursts, error spikes or normal."""
    return diagnostics.heavy_minutes(read_logs(spark, data_dir))


QUERY_COMPLEXITY_SQL = f"""
SELECT *, {advice_sql("problem_statement")} AS recommended_solution
FROM (
    SELECT endpoint, count(*) AS sampled_requests, {AVG_SEC}, {AVG_ROWS}, {AVG_JOINS},
           CASE WHEN {_ROWS} >= 5000 * count(*) THEN 'High table scan pressure'
                WHEN {_JOINS} >= 5 * count(*) THEN 'Join-heavy query pattern'
                ELSE 'Query complexity acceptable' END AS problem_statement,
           if(problem_statement NOT LIKE '% acceptable', 'HIGH',
              if({_ROWS} >= 2000 * count(*) OR {_JOINS} >= 3 * count(*), 'MEDIUM', 'LOW')) AS impact_level
    FROM system_logs GROUP BY 1 HAVING count(*) >= 10
) ORDER BY impact_level DESC, 4 DESC, 5 DESC, 1
"""


def query_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify endpoints by mean rows scanned and joins per request."""
    return diagnostics.query_complexity(read_logs(spark, data_dir))


ENDPOINT_ROOT_CAUSE_SQL = f"""
SELECT * EXCLUDE (finding, advice_topic), finding[1] AS problem, finding[2] AS cause, advice_topic,
       {advice_sql("advice_topic")} AS recommended_solution
FROM (
    SELECT endpoint, {TOTAL_REQUESTS}, {AVG_SEC}, {AVG_ROWS}, {AVG_JOINS},
           CASE WHEN {_MS} > 5000 * count(*) THEN ['Slow query', 'High execution time']
                WHEN {_ROWS} >= 5000 * count(*) THEN ['High load', 'rows_scanned high']
                WHEN {_JOINS} > 2 * count(*) THEN ['Complex query', 'joins_count > 2']
                ELSE ['No critical issue', 'Stable behavior'] END AS finding,
           CASE WHEN {_ROWS} >= 5000 * count(*) THEN 'index'
                WHEN {_JOINS} > 2 * count(*) THEN 'simplify_joins'
                WHEN {_MS} > 5000 * count(*) THEN 'refactor'
                ELSE 'monitor' END AS advice_topic
    FROM system_logs GROUP BY 1
    HAVING count(*) >= 10 AND ({_MS} > 3000 * count(*) OR {_ROWS} >= 2000 * count(*) OR {_JOINS} > 2 * count(*))
) ORDER BY 3 DESC, 4 DESC, 5 DESC, 1
"""


def endpoint_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely root cause and recommended fix for slow, high-scan or join-heavy endpoints."""
    return diagnostics.endpoint_root_cause(read_logs(spark, data_dir))


_HOURLY = f"""
SELECT endpoint, date_trunc('hour', request_time) AS hour_start, count(*) AS n, {ERROR_COUNT} AS errors
FROM system_logs GROUP BY 1, 2
"""

ERROR_SPIKES_SQL = f"""
SELECT endpoint, hour_start, n AS total_requests, {rounded_ratio_sql("100 * errors", "n")} AS error_rate_pct,
       baseline_requests, {rounded_ratio_sql("100 * baseline_errors", "baseline_requests")} AS baseline_error_rate_pct
FROM (
    SELECT *, coalesce(sum(n) OVER prior, 0)::BIGINT AS baseline_requests, sum(errors) OVER prior AS baseline_errors
    FROM ({_HOURLY})
    WINDOW prior AS (
        PARTITION BY endpoint ORDER BY hour_start
        RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
)
WHERE n >= 10 AND 100 * errors >= 8 * n
  AND (baseline_requests = 0 OR errors * baseline_requests >= 2 * baseline_errors * n)
"""


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which an endpoint's error rate spiked above its prior-week baseline."""
    return incidents.error_spikes(read_logs(spark, data_dir))


CO_FAILING_ENDPOINTS_SQL = f"""
WITH RECURSIVE failures AS (
    SELECT endpoint, hour_start FROM ({_HOURLY})
    WINDOW whole AS (PARTITION BY endpoint)
    QUALIFY errors >= 3 AND errors * sum(n) OVER whole >= 2 * n * sum(errors) OVER whole
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY endpoint) AS failing_hours FROM failures
), links AS (
    SELECT a.endpoint AS here, b.endpoint AS there FROM sized a JOIN sized b USING (hour_start)
    GROUP BY 1, 2, a.failing_hours, b.failing_hours
    HAVING 4 * count(*) >= a.failing_hours + b.failing_hours - count(*)
), reach AS (
    SELECT endpoint, failing_hours, endpoint AS reached FROM sized
    UNION
    SELECT endpoint, failing_hours, there FROM reach JOIN links ON here = reached
)
SELECT endpoint, failing_hours, min(reached) AS group_leader, count(DISTINCT reached) AS group_size
FROM reach GROUP BY 1, 2
"""


def co_failing_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group endpoints that tend to fail in the same hours into connected components."""
    return co_failures.co_failing_endpoints(read_logs(spark, data_dir))
