"""Shared helpers for the built-in queries: the default as-of time, scratch stores and SQL for common metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from reqgauge.functions.advice import RECOMMENDATIONS
from reqgauge.plans.setup import attach_tables
from reqgauge.scratch import new_scratch_path

# An export is a static snapshot, so queries default to a fixed timestamp. Pass `as_of` to override it.
AS_OF = datetime(2024, 1, 31)


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Create a store in the shared scratch directory with `tables` attached from `data_dir`, which is never modified."""
    store_path = new_scratch_path(spark, "store")
    attach_tables(spark, data_dir, store_path, tables)
    return store_path


def rounded_ratio_sql(numerator: str, denominator: str, decimals: int = 2) -> str:
    """Build SQL for a ratio of integers, rounded half away from zero."""
    num_sql = f"({numerator})::HUGEINT"
    denom_sql = f"nullif(({denominator})::HUGEINT, 0)"
    scale = 10**decimals
    return f"((2 * {scale} * {num_sql} + sign({num_sql}) * {denom_sql}) // (2 * {denom_sql}))::DOUBLE / {scale}"


def count_if_sql(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def percentage_sql(condition: str) -> str:
    return rounded_ratio_sql(f"100 * {count_if_sql(condition)}", "count(*)")


def percentile_sql(column: str, percentile: int) -> str:
    return f"list_sort(list({column}))[({percentile} * count(*) + 99) // 100]"


def advice_sql(label_column: str) -> str:
    escaped_recommendations = {
        label: text.replace("'", "''") for label, text in RECOMMENDATIONS.items()
    }
    return (
        f"CASE {label_column} "
        + " ".join(
            f"WHEN '{label}' THEN '{text}'"
            for label, text in escaped_recommendations.items()
        )
        + " END"
    )


AS_OF_SQL = f"TIMESTAMP '{AS_OF}'"
ERROR_COUNT = count_if_sql("status = 500")
BREACH_COUNT = count_if_sql("execution_time > 500")

TOTAL_REQUESTS = "count(*) AS total_requests"
SUCCESS_PCT = f"{percentage_sql('status = 200')} AS success_rate_pct"
ERROR_PCT = f"{percentage_sql('status = 500')} AS error_rate_pct"
NOT_FOUND_PCT = f"{percentage_sql('status = 404')} AS not_found_rate_pct"
BREACH_PCT = f"{percentage_sql('execution_time > 500')} AS sla_breach_rate_pct"
AVG_SEC = f"{rounded_ratio_sql('sum(execution_time)', '1000 * count(*)', 3)} AS avg_execution_time_sec"
MAX_SEC = "max(execution_time) / 1000 AS max_execution_time_sec"
AVG_ROWS = f"{rounded_ratio_sql('sum(coalesce(rows_scanned, 0))', 'count(*)')} AS avg_rows_scanned"
AVG_JOINS = f"{rounded_ratio_sql('sum(coalesce(joins_count, 0))', 'count(*)')} AS avg_joins_count"

_HEALTH_POINTS = f"50 * {count_if_sql('status = 200')} + 30 * (count(*) - {ERROR_COUNT}) + 20 * (count(*) - {BREACH_COUNT})"
_RISK_POINTS = f"50000 * {ERROR_COUNT} + 35000 * {BREACH_COUNT} + 30 * least(sum(execution_time), 1000 * count(*))"
HEALTH_SCORE = f"{rounded_ratio_sql(_HEALTH_POINTS, 'count(*)')} AS health_score_pct"
RISK_SCORE = (
    f"{rounded_ratio_sql(_RISK_POINTS, '1000 * count(*)')} AS endpoint_risk_score"
)

REQUEST_DATE = "request_time::DATE AS request_date"
HOUR_OF_DAY = "hour(request_time)::INT AS hour_of_day"
MINUTE_BUCKET = "strftime(request_time, '%Y-%m-%d %H:%M:00') AS minute_bucket"

ALL_REQUESTS = """(
    SELECT *, false AS is_archived FROM system_logs
    UNION ALL
    SELECT * EXCLUDE (archived_at), true FROM system_logs_archive WHERE id NOT IN (SELECT id FROM system_logs)
)"""
