"""Single-row summary metrics over the entire request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqgauge.operators import headline
from reqgauge.queries.common import (
    AVG_SEC,
    BREACH_PCT,
    ERROR_PCT,
    ERROR_COUNT,
    HEALTH_SCORE,
    NOT_FOUND_PCT,
    SUCCESS_PCT,
    TOTAL_REQUESTS,
)
from reqgauge.sources.tables import read_logs

TOTAL_REQUESTS_SQL = f"SELECT {TOTAL_REQUESTS} FROM system_logs"


def total_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of logged requests."""
    return headline.total_requests(read_logs(spark, data_dir))


SUCCESS_RATE_SQL = f"SELECT {SUCCESS_PCT} FROM system_logs"


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of successful requests (HTTP 200)."""
    return headline.success_rate(read_logs(spark, data_dir))


ERROR_RATE_SQL = f"SELECT {ERROR_PCT} FROM system_logs"


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of requests with a server error (HTTP 500)."""
    return headline.error_rate(read_logs(spark, data_dir))


NOT_FOUND_RATE_SQL = f"SELECT {NOT_FOUND_PCT} FROM system_logs"


def not_found_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of requests with a Not Found response (HTTP 404)."""
    return headline.not_found_rate(read_logs(spark, data_dir))


SLA_BREACH_RATE_SQL = f"SELECT {BREACH_PCT} FROM system_logs"


def sla_breach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of requests that exceeded the 500 ms SLA."""
    return headline.sla_breach_rate(read_logs(spark, data_dir))


AVG_LATENCY_SQL = f"SELECT {AVG_SEC} FROM system_logs"


def avg_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean latency in seconds."""
    return headline.avg_latency(read_logs(spark, data_dir))


ERROR_REQUESTS_SQL = f"SELECT {ERROR_COUNT} AS error_requests FROM system_logs"


def error_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of requests with a server error (HTTP 500)."""
    return headline.error_requests(read_logs(spark, data_dir))


HEALTH_SCORE_SQL = f"""
SELECT {TOTAL_REQUESTS}, {AVG_SEC}, {SUCCESS_PCT}, {ERROR_PCT}, {NOT_FOUND_PCT}, {BREACH_PCT}, {HEALTH_SCORE} FROM system_logs
"""


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall health score and its underlying rates."""
    return headline.health_score(read_logs(spark, data_dir))


DASHBOARD_KPIS_SQL = f"""
SELECT {TOTAL_REQUESTS}, {AVG_SEC}, sum((status = 500)::INT)::BIGINT AS error_count,
       {SUCCESS_PCT}, {ERROR_PCT}, {NOT_FOUND_PCT}, {BREACH_PCT}, {HEALTH_SCORE}
FROM system_logs
"""


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs without publishing them."""
    return headline.dashboard_kpis(read_logs(spark, data_dir))
