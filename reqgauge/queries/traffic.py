"""Queries for traffic by time, status and latency bucket, and for caller behaviour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reqgauge.functions.clock import WEEK
from reqgauge.operators import (
    concurrency,
    requests,
    retries,
    sessions,
    sketches,
    traffic,
)
from reqgauge.queries.common import (
    ALL_REQUESTS,
    AS_OF,
    AVG_JOINS,
    AVG_ROWS,
    AVG_SEC,
    BREACH_PCT,
    BREACH_COUNT,
    REQUEST_DATE,
    ERROR_PCT,
    ERROR_COUNT,
    HOUR_OF_DAY,
    MAX_SEC,
    MINUTE_BUCKET,
    AS_OF_SQL,
    TOTAL_REQUESTS,
    count_if_sql,
    percentage_sql,
    rounded_ratio_sql,
)
from reqgauge.schemas import ARCHIVE_TABLE, LOGS_TABLE
from reqgauge.sources.tables import read_logs, read_tables

CLEAN_LOGS_SQL = f"""
SELECT id, endpoint, status, request_time, rows_scanned, joins_count, {REQUEST_DATE}, {MINUTE_BUCKET},
       execution_time / 1000 AS exec_sec, (status = 200)::INT AS is_success, (status = 500)::INT AS is_error,
       (status = 404)::INT AS is_not_found, (execution_time > 500)::INT AS is_sla_breach
FROM system_logs
"""


def clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return `vw_system_logs_clean`: logs with date, minute, latency in seconds and outcome flags."""
    return requests.register_clean_view(read_logs(spark, data_dir))


HOURLY_TRAFFIC_SQL = f"SELECT {HOUR_OF_DAY}, {TOTAL_REQUESTS}, {ERROR_PCT}, {AVG_SEC} FROM system_logs GROUP BY 1 ORDER BY 1"


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request volume, error rate and latency by hour of day."""
    return traffic.hourly_traffic(read_logs(spark, data_dir))


PEAK_HOURS_SQL = f"""
SELECT hour_of_day, (row_number() OVER (ORDER BY total_requests DESC, hour_of_day))::INT AS traffic_rank,
       total_requests, avg_execution_time_sec, error_rate_pct
FROM ({HOURLY_TRAFFIC_SQL}) ORDER BY 2
"""


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by request volume."""
    return traffic.peak_hours(read_logs(spark, data_dir))


HOURLY_DB_LOAD_SQL = f"""
SELECT {HOUR_OF_DAY}, {TOTAL_REQUESTS}, {AVG_SEC}, {AVG_ROWS}, {AVG_JOINS} FROM system_logs GROUP BY 1 ORDER BY 1
"""


def hourly_db_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return database load (average rows scanned and joins per request) by hour of day."""
    return traffic.hourly_db_load(read_logs(spark, data_dir))


DASHBOARD_DAILY_TREND_SQL = f"""
SELECT {REQUEST_DATE}, {TOTAL_REQUESTS}, {AVG_SEC}, {ERROR_PCT}, {BREACH_PCT} FROM system_logs GROUP BY 1 ORDER BY 1
"""


def dashboard_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request volume, latency, error rate and SLA breach rate."""
    return traffic.dashboard_daily_trend(read_logs(spark, data_dir))


DAILY_LATENCY_SQL = f"SELECT {REQUEST_DATE}, {TOTAL_REQUESTS}, {AVG_SEC}, {ERROR_PCT} FROM system_logs GROUP BY 1 ORDER BY 1"


def daily_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request volume, latency and error rate."""
    return traffic.daily_latency(read_logs(spark, data_dir))


RECENT_DAILY_TREND_SQL = f"""
SELECT {REQUEST_DATE}, {TOTAL_REQUESTS}, {AVG_SEC}, {percentage_sql("status >= 400")} AS error_rate_pct, {BREACH_PCT}
FROM system_logs WHERE request_time >= {AS_OF_SQL} - INTERVAL 7 DAY GROUP BY 1 ORDER BY 1
"""


def recent_daily_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the daily trend for the last seven days, counting 404 responses as errors."""
    return traffic.recent_daily_trend(
        read_logs(spark, data_dir, since=as_of - WEEK), as_of
    )


FULL_HISTORY_TREND_SQL = f"""
SELECT {REQUEST_DATE}, {TOTAL_REQUESTS}, {count_if_sql("is_archived")} AS archived_requests, {AVG_SEC}, {ERROR_PCT}, {BREACH_PCT}
FROM {ALL_REQUESTS} GROUP BY 1 ORDER BY 1
"""


def full_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trend across both live and archived requests."""
    return traffic.full_history_trend(
        *read_tables(spark, data_dir, LOGS_TABLE, ARCHIVE_TABLE)
    )


STATUS_DISTRIBUTION_SQL = f"""
SELECT status, {TOTAL_REQUESTS}, {rounded_ratio_sql("100 * count(*)", "sum(count(*)) OVER ()")} AS request_share_pct
FROM system_logs GROUP BY 1 ORDER BY 2 DESC, 1
"""


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of requests per status code."""
    return traffic.status_distribution(read_logs(spark, data_dir))


LATENCY_BUCKETS_SQL = """
SELECT CASE WHEN execution_time <= 100 THEN 'Excellent' WHEN execution_time <= 300 THEN 'Good'
            WHEN execution_time <= 700 THEN 'Moderate' ELSE 'Slow' END AS latency_bucket,
       count(*) AS request_count
FROM system_logs GROUP BY 1 ORDER BY 2 DESC, 1
"""


def latency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests in each of four latency buckets."""
    return traffic.latency_buckets(read_logs(spark, data_dir))


SEVERITY_DISTRIBUTION_SQL = f"""
SELECT CASE WHEN execution_time > 5000 THEN 'HIGH' WHEN execution_time >= 3000 THEN 'MEDIUM'
            ELSE 'NORMAL' END AS alert_severity,
       count(*) AS request_count, {AVG_SEC}, {MAX_SEC}
FROM system_logs GROUP BY 1 ORDER BY 2 DESC, 1
"""


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request count and average and maximum execution time per latency-based alert severity."""
    return traffic.severity_distribution(read_logs(spark, data_dir))


DASHBOARD_SLICES_SQL = f"""
SELECT request_date, endpoint, status, {TOTAL_REQUESTS}, {BREACH_COUNT} AS sla_breach_count, {AVG_SEC}, {MAX_SEC}
FROM (SELECT *, {REQUEST_DATE} FROM system_logs) GROUP BY CUBE (request_date, endpoint, status) HAVING count(*) > 0
"""


def dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a metrics cube over the dashboard's date, endpoint and status dimensions."""
    return traffic.dashboard_slices(read_logs(spark, data_dir))


RETRY_CHAINS_SQL = """
WITH once AS (
    SELECT * FROM system_logs QUALIFY id = min(id) OVER (PARTITION BY ip, endpoint, request_time)
), marked AS (
    SELECT *, lag(status) OVER calls = 500
              AND request_time <= lag(request_time) OVER calls + INTERVAL 30 SECOND AS retry
    FROM once WINDOW calls AS (PARTITION BY ip, endpoint ORDER BY request_time)
), numbered AS (
    SELECT *, sum((retry IS NOT TRUE)::INT) OVER (PARTITION BY ip, endpoint ORDER BY request_time) AS chain FROM marked
)
SELECT arg_min(id, request_time) AS first_id, ip, endpoint, min(request_time) AS started_at, count(*) AS attempts,
       arg_max(status, request_time) AS final_status, sum(execution_time)::BIGINT AS execution_ms
FROM numbered GROUP BY ip, endpoint, chain HAVING count(*) > 1
"""


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group callers' retries after server errors into chains, with the final status of each."""
    return retries.retry_chains(read_logs(spark, data_dir))


CALLER_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, request_time > lag(request_time) OVER calls + INTERVAL 30 MINUTE AS after_pause
    FROM system_logs WINDOW calls AS (PARTITION BY ip ORDER BY request_time, id)
), numbered AS (
    SELECT *, sum((after_pause IS TRUE)::INT) OVER calls AS visit, row_number() OVER calls AS place
    FROM marked WINDOW calls AS (PARTITION BY ip ORDER BY request_time, id)
)
SELECT arg_min(id, place) AS first_id, ip, min(request_time) AS started_at, max(request_time) AS ended_at,
       arg_min(endpoint, place) AS entry_endpoint, arg_max(endpoint, place) AS exit_endpoint,
       arg_max(status, place) AS exit_status, {TOTAL_REQUESTS}, count(DISTINCT endpoint) AS distinct_endpoints,
       {ERROR_COUNT} AS error_count, {BREACH_COUNT} AS sla_breach_count
FROM numbered GROUP BY ip, visit
"""


def caller_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by caller, with entry and exit endpoints and error and SLA breach counts per session."""
    return sessions.caller_sessions(read_logs(spark, data_dir))


PEAK_CONCURRENCY_SQL = """
WITH events AS (
    SELECT unnest([request_time, request_time + to_milliseconds(execution_time)]) AS instant, unnest([1, -1]) AS step
    FROM system_logs
), levels AS (
    SELECT instant, lead(instant) OVER (ORDER BY instant) AS until, sum(sum(step)) OVER (ORDER BY instant) AS level
    FROM events GROUP BY 1 QUALIFY level > 0
), pieces AS (
    SELECT *, greatest(instant, hour_start) AS since,
           date_sub('microsecond', since, least(until, hour_start + INTERVAL 1 HOUR)) AS length
    FROM (SELECT *, unnest(range(date_trunc('hour', instant), until, INTERVAL 1 HOUR)) AS hour_start FROM levels)
)
SELECT hour_start, max(level)::BIGINT AS peak_in_flight, first(since ORDER BY level DESC, since) AS peak_at,
       sum(level * length)::DOUBLE / 3600000000 AS avg_in_flight
FROM pieces GROUP BY 1
"""


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak and average number of in-flight requests per hour."""
    return concurrency.peak_concurrency(read_logs(spark, data_dir))


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active callers and callers with errors, per day and rolling week."""
    return sketches.approx_distinct_clients(read_logs(spark, data_dir))


def approx_heavy_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: (caller, endpoint) pairs that account for at least 0.1% of all requests."""
    return sketches.approx_heavy_callers(read_logs(spark, data_dir))
