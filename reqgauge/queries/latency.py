"""Tail latency, baseline latency and SLA compliance queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqgauge.operators import incidents, outliers, percentiles, sketches
from reqgauge.plans.rollups import LATENCY_SUMMARIES_TABLE, update_latency_summaries
from reqgauge.queries.common import (
    BREACH_COUNT,
    REQUEST_DATE,
    TOTAL_REQUESTS,
    percentile_sql,
    rounded_ratio_sql,
)
from reqgauge.scratch import new_scratch_path
from reqgauge.sources.tables import read_logs
from reqgauge.sources.tableset import TableSet

_PERCENTILES = ", ".join(
    f"{percentile_sql('execution_time', percentile)} AS p{percentile}_ms"
    for percentile in (50, 95, 99)
)

ENDPOINT_LATENCY_PERCENTILES_SQL = f"""
SELECT if(grouping(endpoint) = 1, 'overall', 'endpoint') AS scope, endpoint, {TOTAL_REQUESTS}, {_PERCENTILES},
       max(execution_time) AS max_ms
FROM system_logs GROUP BY ROLLUP (endpoint) HAVING count(*) > 0
"""


def endpoint_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median, P95 and P99 latency per endpoint and overall."""
    return percentiles.endpoint_latency_percentiles(read_logs(spark, data_dir))


DAILY_LATENCY_PERCENTILES_SQL = f"""
WITH daily AS (SELECT {REQUEST_DATE}, {TOTAL_REQUESTS}, {_PERCENTILES} FROM system_logs GROUP BY 1)
SELECT today.*, today.p95_ms::BIGINT - yesterday.p95_ms AS p95_change_ms
FROM daily today LEFT JOIN daily yesterday ON yesterday.request_date = today.request_date - 1
"""


def daily_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily median, P95 and P99 latency, with the day-over-day change in P95."""
    return percentiles.daily_latency_percentiles(read_logs(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median, P95 and P99 latency per endpoint."""
    return sketches.approx_latency_percentiles(read_logs(spark, data_dir))


def approx_weekly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact latency summaries per endpoint and date, then estimate weekly P95 and P99 from them alone."""
    summaries_path = new_scratch_path(spark, "summaries")
    update_latency_summaries(read_logs(spark, data_dir), summaries_path, batch=1)
    return sketches.weekly_percentiles(
        TableSet(spark, summaries_path).read(LATENCY_SUMMARIES_TABLE)
    )


def clipped_latency_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each endpoint's baseline latency and outlier threshold."""
    return outliers.clipped_latency_baseline(read_logs(spark, data_dir))


ROLLING_SLA_COMPLIANCE_SQL = f"""
SELECT *, {rounded_ratio_sql("100 * (week_requests - week_breaches)", "week_requests")} AS sla_compliance_pct
FROM (
    SELECT endpoint, request_date, n AS day_requests,
           (sum(n) OVER recent)::BIGINT AS week_requests, (sum(breaches) OVER recent)::BIGINT AS week_breaches
    FROM (SELECT endpoint, {REQUEST_DATE}, count(*) AS n, {BREACH_COUNT} AS breaches FROM system_logs GROUP BY 1, 2)
    WINDOW recent AS (PARTITION BY endpoint ORDER BY request_date RANGE INTERVAL 6 DAY PRECEDING)
)
"""


def rolling_sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each endpoint's SLA compliance over a rolling seven-day window."""
    return incidents.rolling_sla_compliance(read_logs(spark, data_dir))


SLA_BREACH_EPISODES_SQL = f"""
WITH bad AS (
    SELECT endpoint, date_trunc('minute', request_time) AS starts, starts + INTERVAL 1 MINUTE AS ends,
           count(*) AS n, {BREACH_COUNT} AS breaches, max(execution_time) AS worst
    FROM system_logs GROUP BY 1, 2 HAVING 100 * breaches > 10 * n
), marked AS (
    SELECT *, starts IS DISTINCT FROM lag(ends) OVER (PARTITION BY endpoint ORDER BY starts) AS is_first FROM bad
)
SELECT endpoint, min(starts) AS episode_start, max(ends) AS episode_end, sum(n)::BIGINT AS total_requests,
       sum(breaches)::BIGINT AS breach_requests, max(worst) AS max_ms
FROM (SELECT *, sum(is_first::INT) OVER (PARTITION BY endpoint ORDER BY starts) AS episode FROM marked)
GROUP BY endpoint, episode HAVING sum(n) >= 10
"""


def sla_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive minutes in which an endpoint breached its SLA into episodes."""
    return incidents.sla_breach_episodes(read_logs(spark, data_dir))
