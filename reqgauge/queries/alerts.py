"""Health metrics and alerting queries over a trailing one-hour window."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reqgauge.functions.clock import DAY, WEEK
from reqgauge.operators import alerts, evidence
from reqgauge.plans import health
from reqgauge.queries.common import (
    AS_OF,
    AVG_SEC,
    BREACH_PCT,
    BREACH_COUNT,
    ERROR_PCT,
    ERROR_COUNT,
    AS_OF_SQL,
    TOTAL_REQUESTS,
    rounded_ratio_sql,
    create_scratch_store,
)
from reqgauge.schemas import ALERTS_TABLE, LOGS_TABLE, THRESHOLDS_TABLE
from reqgauge.sources.tables import read_logs, read_table, read_tables

_REPLAY_DAYS = 103

_FIGURES = f"count(*) AS total_requests_60m, {ERROR_PCT}, {AVG_SEC}, {BREACH_PCT}"
_LAST_HOUR = f"system_logs WHERE request_time >= {AS_OF_SQL} - INTERVAL 1 HOUR"
_COOLING = f"FROM alerts a WHERE a.alert_time >= {AS_OF_SQL} - INTERVAL 10 MINUTE AND a.metric_name = firing.metric_name"


def _firing_rules_sql(metrics_sql: str, key: str) -> str:
    """Build SQL for the alert rules that fire on each row of `metrics_sql`, including the row's `key` column."""
    rules = [
        ("no_traffic_last_60m", "0", "total_requests_60m = 0", "INFO"),
        ("error_rate_pct", "error_rate_pct", "error_rate_pct > 5", "HIGH"),
        (
            "avg_execution_time_sec",
            "avg_execution_time_sec",
            "avg_execution_time_sec > 1",
            "HIGH",
        ),
        (
            "sla_breach_rate_pct",
            "sla_breach_rate_pct",
            "sla_breach_rate_pct > 10",
            "MEDIUM",
        ),
    ]
    selects = (
        f"""SELECT {key}, '{name}' AS metric_name, round({value}::DECIMAL(11, 3), 2)::DECIMAL(10, 2) AS metric_value,
                   '{severity}' AS severity FROM figures WHERE {condition}"""
        for name, value, condition, severity in rules
    )
    return f"(WITH figures AS ({metrics_sql}) {' UNION ALL '.join(selects)}) firing"


TRAILING_HEALTH_SQL = (
    f"SELECT coalesce(COLUMNS(*), 0) FROM (SELECT {_FIGURES} FROM {_LAST_HOUR})"
)


def trailing_health(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the request count, error rate, mean latency and SLA breach rate for the last hour."""
    return alerts.trailing_health(
        read_logs(spark, data_dir, since=as_of - alerts.WINDOW), as_of
    )


ALERT_CANDIDATES_SQL = f"""
SELECT metric_name, endpoint, metric_value, severity, EXISTS ({_COOLING}) AS suppressed
FROM {_firing_rules_sql(TRAILING_HEALTH_SQL, "NULL::VARCHAR AS endpoint")}
"""


def alert_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the alert rules that fire for the last hour, flagging those suppressed by the cooldown."""
    candidates = alerts.system_alert_candidates(trailing_health(spark, data_dir, as_of))
    return alerts.flag_suppressed(
        candidates, read_table(spark, data_dir, ALERTS_TABLE), as_of
    )


SUPPRESS_RECENT_ALERTS_SQL = f"""
SELECT endpoint, metric_name, metric_value, severity, {AS_OF_SQL} AS alert_time
FROM ({ALERT_CANDIDATES_SQL}) WHERE NOT suppressed
"""


def suppress_recent_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the alerts that a health check would insert, without writing them."""
    candidates = alerts.system_alert_candidates(trailing_health(spark, data_dir, as_of))
    return alerts.suppress_recent_alerts(
        candidates, read_table(spark, data_dir, ALERTS_TABLE), as_of
    )


HEALTH_CHECK_SQL = f"""
SELECT 'health_check_completed' AS status, *,
       (SELECT count(*) FROM ({SUPPRESS_RECENT_ALERTS_SQL})) AS alerts_inserted, {AS_OF_SQL} AS run_time
FROM ({TRAILING_HEALTH_SQL})
"""


def health_check(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the health check on a scratch store and return its metrics and the number of alerts inserted."""
    return health.health_check(
        spark, create_scratch_store(spark, data_dir, LOGS_TABLE, ALERTS_TABLE), as_of
    )


ENDPOINT_ALERTS_SQL = f"""
SELECT *, {AS_OF_SQL} AS alert_time
FROM {_firing_rules_sql(f"SELECT endpoint, {_FIGURES} FROM {_LAST_HOUR} GROUP BY 1 HAVING count(*) >= 10", "endpoint")}
WHERE NOT EXISTS ({_COOLING} AND a.endpoint = firing.endpoint)
"""


def endpoint_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the per-endpoint check for the last hour on a scratch store and return the inserted alerts."""
    return health.endpoint_check(
        spark, create_scratch_store(spark, data_dir, LOGS_TABLE, ALERTS_TABLE), as_of
    ).drop("alert_id")


def _endpoint_metrics_sql(from_clause: str) -> str:
    return f"""(
        UNPIVOT (
            SELECT endpoint, count(*) AS n, {ERROR_COUNT} AS error_rate_pct, {BREACH_COUNT} AS sla_breach_rate_pct,
                   sum(execution_time)::BIGINT AS avg_execution_time_sec
            FROM {from_clause} GROUP BY 1
        ) ON COLUMNS(* EXCLUDE (endpoint, n)) INTO NAME metric_name VALUE amount
    )"""


_WEEK_BEFORE = f"system_logs WHERE request_time >= {AS_OF_SQL} - INTERVAL 169 HOUR AND request_time < {AS_OF_SQL} - INTERVAL 1 HOUR"

ALERT_CAUSES_SQL = f"""
SELECT metric_name, endpoint, recent.n AS recent_requests, recent.amount AS observed,
       coalesce({rounded_ratio_sql("usual.amount * recent.n", "usual.n", 0)}, 0)::BIGINT AS expected,
       observed - expected AS excess,
       CASE metric_name WHEN 'error_rate_pct' THEN 'errors' WHEN 'sla_breach_rate_pct' THEN 'breaches'
                        ELSE 'milliseconds' END AS unit
FROM {_endpoint_metrics_sql(_LAST_HOUR)} recent LEFT JOIN {_endpoint_metrics_sql(_WEEK_BEFORE)} usual USING (metric_name, endpoint)
WHERE excess > 0 ORDER BY 1, 6 DESC, 2
"""


def alert_causes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return endpoints whose errors, latency or SLA breaches in the last hour exceed their prior-week baseline."""
    return alerts.alert_causes(
        read_logs(spark, data_dir, since=as_of - alerts.WINDOW - WEEK), as_of
    )


CONFIGURED_ALERTS_SQL = f"""
SELECT config_id, metric_name, comparison_operator, threshold_value, measured_value,
       list_contains(
           MAP {{'>': [1], '>=': [0, 1], '<': [-1], '<=': [-1, 0], '=': [0]}}[trim(comparison_operator, ' ')],
           sign(measured_value::DECIMAL(18, 3) - threshold_value)
       ) AS breached
FROM alert_threshold_config
LEFT JOIN (
    UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM ({TRAILING_HEALTH_SQL})) ON COLUMNS(*)
    INTO NAME metric_name VALUE measured_value
) USING (metric_name)
"""


def configured_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Evaluate the last hour's metrics against the thresholds in the alert configuration table."""
    recent_requests = read_logs(spark, data_dir, since=as_of - alerts.WINDOW)
    return alerts.configured_alerts(
        recent_requests, read_table(spark, data_dir, THRESHOLDS_TABLE), as_of
    )


def scheduled_alerts_sql(first_check: str, last_check: str) -> str:
    """Build SQL for the alerts raised by health checks run every five minutes from `first_check` to `last_check`."""
    metrics_sql = f"""
    WITH checks AS (SELECT unnest(generate_series({first_check}, {last_check}, INTERVAL 5 MINUTE)) AS alert_time)
    SELECT alert_time, coalesce(COLUMNS(* EXCLUDE (alert_time)), 0) FROM checks LEFT JOIN (
        SELECT alert_time, {_FIGURES}
        FROM checks JOIN system_logs ON request_time BETWEEN alert_time - INTERVAL 1 HOUR AND alert_time GROUP BY 1
    ) USING (alert_time)
    """
    return f"""
    WITH RECURSIVE fired AS MATERIALIZED (
        FROM {_firing_rules_sql(metrics_sql, "alert_time")}
    ), successors AS MATERIALIZED (
        SELECT a.metric_name, a.alert_time, b.alert_time AS next_time FROM fired a
        ASOF JOIN fired b ON a.metric_name = b.metric_name AND a.alert_time + INTERVAL 10 MINUTE < b.alert_time
    ), raised AS (
        SELECT metric_name, min(alert_time) AS alert_time FROM fired GROUP BY 1
        UNION ALL
        SELECT metric_name, next_time FROM successors JOIN raised USING (metric_name, alert_time)
    )
    FROM fired SEMI JOIN raised USING (metric_name, alert_time)
    """


ALERT_REPLAY_SQL = scheduled_alerts_sql(
    f"{AS_OF_SQL} - INTERVAL {_REPLAY_DAYS} DAY", AS_OF_SQL
)


def alert_replay(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = _REPLAY_DAYS,
) -> DataFrame:
    """Return the alerts that health checks every five minutes would have raised in the `days` days up to `as_of`."""
    start = as_of - days * DAY
    return alerts.alert_replay(
        read_logs(spark, data_dir, since=start - alerts.WINDOW), start, as_of
    )


ALERT_EVIDENCE_SQL = f"""
SELECT alert_id, coalesce(total_requests, 0) AS total_requests, found.* EXCLUDE (alert_id, total_requests)
FROM alerts LEFT JOIN (
    SELECT alert_id, {TOTAL_REQUESTS}, {ERROR_PCT}, {AVG_SEC}, {BREACH_PCT},
           first(id ORDER BY execution_time DESC, id) AS slowest_id
    FROM alerts a JOIN system_logs l ON request_time BETWEEN alert_time - INTERVAL 1 HOUR AND alert_time
    WHERE a.endpoint IS NULL OR a.endpoint = l.endpoint GROUP BY 1
) found USING (alert_id)
"""


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic metrics and slowest request for the hour preceding each stored alert."""
    return evidence.alert_evidence(
        *read_tables(spark, data_dir, ALERTS_TABLE, LOGS_TABLE)
    )
