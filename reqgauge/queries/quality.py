"""Data quality queries: validation, quarantined records, ETL runs and table audits."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reqgauge.operators import audits, loads, rejects, validation
from reqgauge.plans import recovery
from reqgauge.queries.common import (
    ALL_REQUESTS,
    AS_OF,
    AS_OF_SQL,
    TOTAL_REQUESTS,
    advice_sql,
    count_if_sql,
    percentile_sql,
    rounded_ratio_sql,
    create_scratch_store,
)
from reqgauge.schemas import (
    ALERTS_TABLE,
    ARCHIVE_TABLE,
    LOGS_TABLE,
    RAW_LINES_TABLE,
    REJECTS_TABLE,
    REQUEST_SCHEMA,
    RUNS_TABLE,
    STORE_SCHEMAS,
    THRESHOLDS_TABLE,
    primary_key,
)
from reqgauge.sources.tables import open_tables, read_logs, read_table, read_tables


def split_lines_sql(table: str) -> str:
    """Build SQL that splits each CSV line in `table` into a `fields` list and seven string columns."""
    quoted_pattern = '^"((?:[^"]|"")*)"?(.*)$'
    field_exprs = ", ".join(
        f"if(len(fields) = 7, fields[{position}], NULL) AS {name}"
        for position, name in enumerate(REQUEST_SCHEMA, 1)
    )
    return f"""(
        SELECT file_name, line_number, fields, len(fields)::INT AS field_count, {field_exprs}
        FROM (
            SELECT *, if(line_text = '', [], list_transform(
                regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
                lambda raw: if(raw LIKE '"%',
                    replace(regexp_extract(raw, '{quoted_pattern}', 1), '""', '"') || regexp_extract(raw, '{quoted_pattern}', 2), raw)
            )) AS fields FROM {table}
        )
    )"""


def validated_records_sql(records_sql: str, require_endpoint: bool = True) -> str:
    """Build SQL that casts the seven string columns of `records_sql` and adds a rejection `reason` (null if valid)."""
    int_columns = ("status", "execution_time", "rows_scanned", "joins_count")
    cast_exprs = ", ".join(
        f"if(regexp_full_match({name}, ' *[+-]?[0-9]+ *'), try_cast({name} AS INT), NULL) AS n_{name}"
        for name in int_columns
    )
    parse_error_sql = "'Data type parsing error: invalid literal for int() with base 10: ''' || {} || ''''".format
    return f"""(
        SELECT * REPLACE (
            {", ".join(f"n_{name} AS {name}" for name in int_columns)},
            date_trunc('millisecond', moment + INTERVAL 500 MICROSECOND) AS request_time
        ), left(CASE
            WHEN field_count <> 7 THEN 'Invalid column count'
            WHEN {require_endpoint} AND endpoint = '' THEN 'Missing endpoint'
            WHEN n_status IS NULL THEN {parse_error_sql("status")}
            WHEN n_status NOT IN (200, 404, 500) THEN 'Invalid status code: ' || n_status
            WHEN n_execution_time IS NULL THEN {parse_error_sql("execution_time")}
            WHEN n_execution_time < 0 THEN 'Negative execution_time'
            WHEN n_rows_scanned IS NULL AND rows_scanned <> '' THEN {parse_error_sql("rows_scanned")}
            WHEN n_rows_scanned < 0 THEN 'Negative rows_scanned'
            WHEN n_joins_count IS NULL AND joins_count <> '' THEN {parse_error_sql("joins_count")}
            WHEN n_joins_count < 0 THEN 'Negative joins_count'
            WHEN moment IS NULL THEN 'Data type parsing error: time data ''' || request_time
                || ''' does not match format ''%Y-%m-%d %H:%M:%S.%f'''
            WHEN length(ip) > 45 THEN 'Constraint violation: ip'
            WHEN length(endpoint) > 255 THEN 'Constraint violation: endpoint'
        END, 100) AS reason
        FROM (
            SELECT *, {cast_exprs}, if(
                regexp_full_match(request_time, '\\d{{4}}(-\\d\\d?){{2}} \\d\\d?(:\\d\\d?){{2}}\\.\\d{{1,6}}'),
                try_strptime(request_time, '%Y-%m-%d %H:%M:%S.%f'), NULL
            ) AS moment FROM {records_sql}
        )
    )"""


CHECKED_RECORDS_SQL = f"(FROM {validated_records_sql(split_lines_sql(RAW_LINES_TABLE))} WHERE line_number > 1)"

VALIDATE_LOGS_SQL = f"SELECT file_name, line_number, reason FROM {CHECKED_RECORDS_SQL}"


def validate_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw log record with the first validation rule it fails, if any."""
    return validation.validate_logs(_read_raw_records(spark, data_dir)).select(
        "file_name", "line_number", "reason"
    )


FLAG_BAD_ARITY_SQL = f"""
SELECT file_name, line_number, field_count, if(field_count <> 7, 'Invalid column count', NULL) AS reason
FROM {split_lines_sql(RAW_LINES_TABLE)} WHERE line_number > 1
"""


def flag_bad_arity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw log record's field count, flagging records that do not have exactly seven fields."""
    records = validation.split_fields(_read_raw_records(spark, data_dir))
    return validation.flag_bad_arity(records).select(
        "file_name", "line_number", "field_count", "reason"
    )


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.drop_header(read_table(spark, data_dir, RAW_LINES_TABLE))


RUN_METRICS_SQL = f"""
SELECT file_name, count(line_number) AS total_rows, count(line_number) - count(reason) AS inserted_rows,
       count(reason) AS rejected_rows
FROM (SELECT DISTINCT file_name FROM raw_log_lines) LEFT JOIN {CHECKED_RECORDS_SQL} USING (file_name) GROUP BY 1
"""


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row counts an ETL run would record for each raw file, without loading it."""
    return validation.count_records(
        validation.validate_logs(read_table(spark, data_dir, RAW_LINES_TABLE)),
        "file_name",
    )


REJECTION_ACTIONS_SQL = f"""
SELECT reason, n AS rejected_count, {rounded_ratio_sql("100 * n", "whole")} AS rejected_share_pct,
       if(100 * n >= 30 * whole, 'HIGH', if(100 * n >= 15 * whole, 'MEDIUM', 'LOW')) AS impact_level,
       coalesce(
           list_filter(['status', 'execution', 'endpoint'], lambda word: contains(lower(reason), word))[1], 'other'
       ) AS advice_topic,
       {advice_sql("advice_topic")} AS recommended_solution
FROM (SELECT reason, count(*) AS n, sum(count(*)) OVER () AS whole FROM rejected_logs GROUP BY 1) ORDER BY 2 DESC, 1
"""


def rejection_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rejection reasons by count, with a recommended upstream fix for each."""
    return rejects.rejection_actions(read_table(spark, data_dir, REJECTS_TABLE))


def _payload_field_sql(name: str) -> str:
    payload = "try_cast(raw_payload AS JSON)"
    return f"if(json_type({payload}, '$.{name}') = 'VARCHAR', json_extract_string({payload}, '$.{name}'), NULL)"


REJECT_RATE_BY_ENDPOINT_SQL = f"""
SELECT endpoint, rejected_count, coalesce(accepted, 0) AS accepted_count,
       {rounded_ratio_sql("100 * rejected_count", "rejected_count + accepted_count")} AS rejected_pct, top_reason
FROM (
    SELECT endpoint, sum(n)::BIGINT AS rejected_count, first(reason ORDER BY n DESC, reason) AS top_reason
    FROM (
        SELECT coalesce({_payload_field_sql("endpoint")}, '') AS endpoint, reason, count(*) AS n
        FROM rejected_logs GROUP BY 1, 2
    ) GROUP BY 1
) LEFT JOIN (SELECT endpoint, count(*) AS accepted FROM {ALL_REQUESTS} GROUP BY 1) USING (endpoint)
"""


def reject_rate_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection rate and most common reason for each endpoint with rejected records."""
    return rejects.reject_rate_by_endpoint(
        *read_tables(spark, data_dir, REJECTS_TABLE, LOGS_TABLE, ARCHIVE_TABLE)
    )


def reject_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of 20 quarantined payloads per rejection type."""
    return rejects.reject_sample(read_table(spark, data_dir, REJECTS_TABLE))


_REPAIRED = f"""(
    SELECT 7 AS field_count, * REPLACE (
        regexp_replace(status, '^ *\\+?0*([25])[0-9][0-9] *$', '\\100') AS status,
        if(regexp_full_match(execution_time, ' *-[0-9]+ *') AND try_cast(execution_time AS INT) < 0,
           '0', execution_time) AS execution_time
    )
    FROM (
        SELECT id AS reject_id,
               {", ".join(f"{_payload_field_sql(name.replace('request_time', 'timestamp'))} AS {name}" for name in REQUEST_SCHEMA)}
        FROM rejected_logs
    ) WHERE COLUMNS(*) IS NOT NULL
)"""

REJECT_REPLAY_SQL = f"SELECT reject_id, {', '.join(REQUEST_SCHEMA)} FROM {validated_records_sql(_REPAIRED)} WHERE reason IS NULL"


def reject_replay(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Repair and replay quarantined records in a scratch store and return those that loaded successfully."""
    return recovery.reject_replay(
        spark,
        create_scratch_store(
            spark, data_dir, REJECTS_TABLE, LOGS_TABLE, ARCHIVE_TABLE, RUNS_TABLE
        ),
        as_of,
    )


ETL_RUN_QUALITY_SQL = f"""
SELECT * EXCLUDE (load_time, notes), {rounded_ratio_sql("100 * inserted_rows", "total_rows")} AS inserted_pct,
       {rounded_ratio_sql("100 * rejected_rows", "total_rows")} AS rejected_pct, load_time
FROM etl_metrics ORDER BY load_time DESC, run_id
"""


def etl_run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserted and rejected row percentages for each recorded ETL run."""
    return loads.etl_run_quality(read_table(spark, data_dir, RUNS_TABLE))


ETL_FRESHNESS_SQL = f"""
SELECT {rounded_ratio_sql(f"date_sub('second', max(load_time), {AS_OF_SQL})", "60")} AS minutes_since_last_load FROM etl_metrics
"""


def etl_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the number of minutes since the latest ETL run."""
    return loads.etl_freshness(read_table(spark, data_dir, RUNS_TABLE), as_of)


ETL_DELAY_SQL = f"""
SELECT *, CASE WHEN etl_delay_minutes IS NULL THEN 'NO_RUN_HISTORY'
               WHEN etl_delay_minutes <= 15 THEN 'HEALTHY'
               WHEN etl_delay_minutes <= 60 THEN 'DELAYED'
               ELSE 'CRITICAL_DELAY' END AS load_status,
       {advice_sql("load_status")} AS recommended_fix
FROM (
    SELECT max(load_time) AS last_etl_run_time, date_sub('minute', last_etl_run_time, {AS_OF_SQL}) AS etl_delay_minutes
    FROM etl_metrics
)
"""


def etl_delay(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Classify the ETL pipeline as healthy, delayed or critically delayed."""
    return loads.etl_delay(read_table(spark, data_dir, RUNS_TABLE), as_of)


INGESTION_LAG_SQL = f"""
SELECT ingested_at::DATE AS ingest_date, {TOTAL_REQUESTS}, {count_if_sql("request_time > ingested_at")} AS future_requests,
       {count_if_sql("wait BETWEEN 16 AND 60")} AS delayed_requests, {count_if_sql("wait > 60")} AS critical_requests,
       {percentile_sql("wait", 95)} AS p95_lag_minutes, max(wait) AS max_lag_minutes
FROM (SELECT *, date_sub('minute', request_time, ingested_at) AS wait FROM system_logs) GROUP BY 1
"""


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ingestion lag, with counts of late-arriving and future-dated (clock-skewed) requests."""
    return loads.ingestion_lag(read_logs(spark, data_dir))


RUN_RECONCILIATION_SQL = f"""
SELECT run_id, total_rows, inserted_rows, rejected_rows,
       coalesce(logs, 0) AS stored_logs, coalesce(rejects, 0) AS stored_rejects,
       CASE WHEN total_rows IS NULL THEN 'unrecorded'
            WHEN total_rows <> inserted_rows + rejected_rows THEN 'inconsistent_record'
            WHEN (stored_logs, stored_rejects) <> (inserted_rows, rejected_rows) THEN 'count_mismatch'
            ELSE 'ok' END AS verdict
FROM etl_metrics
FULL JOIN (SELECT etl_run_id AS run_id, count(*) AS logs FROM {ALL_REQUESTS} GROUP BY 1) USING (run_id)
FULL JOIN (SELECT etl_run_id AS run_id, count(*) AS rejects FROM rejected_logs GROUP BY 1) USING (run_id)
WHERE run_id IS NOT NULL
"""


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ETL run's recorded row counts with the rows actually stored."""
    return loads.run_reconciliation(
        *read_tables(
            spark, data_dir, RUNS_TABLE, LOGS_TABLE, ARCHIVE_TABLE, REJECTS_TABLE
        )
    )


DUPLICATE_LOADS_SQL = f"""
SELECT etl_run_id, arg_min(etl_run_id, first_id) OVER (PARTITION BY content) AS original_run_id,
       duplicate_rows, loaded_at
FROM (
    SELECT etl_run_id, list_sort(list(json_array({", ".join(REQUEST_SCHEMA)})::VARCHAR)) AS content,
           min(id) AS first_id, count(*) AS duplicate_rows, min(ingested_at) AS loaded_at
    FROM system_logs WHERE etl_run_id IS NOT NULL GROUP BY 1
) QUALIFY etl_run_id <> original_run_id
"""


def duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loads of the same file, which inflate the counts in every report."""
    return loads.duplicate_loads(read_logs(spark, data_dir))


def _unpivot_table_sql(table: str) -> str:
    return f"""
    FROM (SELECT '{table}' AS table_name, {primary_key(table)}::VARCHAR AS row_key, COLUMNS(*)::VARCHAR FROM {table})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(STORE_SCHEMAS[table])}))
    """


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH cells AS ({" UNION ALL ".join(map(_unpivot_table_sql, (LOGS_TABLE, ARCHIVE_TABLE, RUNS_TABLE)))})
SELECT * EXCLUDE (cell), 'not_null' AS rule FROM cells
WHERE cell IS NULL AND column_name NOT IN ('rows_scanned', 'joins_count', 'etl_run_id', 'notes')
UNION ALL
SELECT * EXCLUDE (cell), 'too_long' FROM cells
WHERE length(cell) > MAP {{
    'ip': 45, 'endpoint': 255, 'etl_run_id': 36, 'run_id': 36, 'source_type': 20, 'notes': 500
}}[column_name]
UNION ALL
SELECT * EXCLUDE (cell), 'negative' FROM cells
WHERE cell LIKE '-%' AND (column_name IN ('execution_time', 'rows_scanned', 'joins_count') OR column_name LIKE '%_rows')
UNION ALL
SELECT * EXCLUDE (cell), 'not_allowed' FROM cells
WHERE column_name = 'status' AND cell NOT IN ('200', '404', '500')
   OR column_name = 'source_type' AND cell NOT IN ('csv', 'api', 'batch', 'manual')
"""


def constraint_violations(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str] = audits.CONSTRAINED_TABLES,
) -> DataFrame:
    """Return rows that violate a not-null, length or value constraint. Checks the log and run tables by default."""
    snapshot = open_tables(spark, data_dir)
    return audits.constraint_violations({name: snapshot.read(name) for name in tables})


def _column_constraint_sql(table: str, column: str, rule: str, condition: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
           count({"*" if rule == "not_null" else column}) AS checked_rows, {count_if_sql(condition)} AS violating_rows,
           min({primary_key(table)}) FILTER (WHERE {condition}) AS first_key
    FROM {table}
    """


_REQUIRED = {
    REJECTS_TABLE: tuple(STORE_SCHEMAS[REJECTS_TABLE]),
    ALERTS_TABLE: ("alert_id",),
    THRESHOLDS_TABLE: (
        "config_id",
        "metric_name",
        "threshold_value",
        "comparison_operator",
    ),
}
_LONGEST = {
    REJECTS_TABLE: {"etl_run_id": 36, "source_type": 20, "reason": 100},
    ALERTS_TABLE: {"endpoint": 255, "metric_name": 100, "severity": 20},
    THRESHOLDS_TABLE: {"metric_name": 100, "comparison_operator": 10},
}

SIDE_TABLE_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        *(
            _column_constraint_sql(table, name, "not_null", f"{name} IS NULL")
            for table, required_columns in _REQUIRED.items()
            for name in required_columns
        ),
        *(
            _column_constraint_sql(
                table, name, "too_long", f"length({name}) > {max_length}"
            )
            for table, max_lengths in _LONGEST.items()
            for name, max_length in max_lengths.items()
        ),
        _column_constraint_sql(
            REJECTS_TABLE, "raw_payload", "not_json", "NOT json_valid(raw_payload)"
        ),
    ]
)


def side_table_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each not-null, length and JSON constraint in the rejects, alerts and thresholds tables."""
    tables = open_tables(spark, data_dir)
    return audits.constraint_summary(
        {name: tables.read(name) for name in audits.SIDE_TABLES}
    )


def _key_constraint_sql(table: str, rule: str, key: str, condition: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule,
           count(DISTINCT {key}) AS violating_keys, count({key}) AS violating_rows
    FROM {table} WHERE {key} {condition}
    """


KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        *(
            _key_constraint_sql(
                table,
                "duplicate_key",
                key,
                f"IN (SELECT {key} FROM {table} GROUP BY 1 HAVING count(*) > 1)",
            )
            for table, (key, *_) in STORE_SCHEMAS.items()
        ),
        _key_constraint_sql(
            LOGS_TABLE,
            "missing_run",
            "etl_run_id",
            "NOT IN (SELECT run_id FROM etl_metrics)",
        ),
        _key_constraint_sql(
            REJECTS_TABLE,
            "missing_run",
            "etl_run_id",
            "NOT IN (SELECT run_id FROM etl_metrics)",
        ),
        _key_constraint_sql(
            LOGS_TABLE, "also_archived", "id", "IN (SELECT id FROM system_logs_archive)"
        ),
    ]
)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate primary keys, orphan rows with no run record and requests that are both live and archived."""
    tables = open_tables(spark, data_dir)
    return audits.key_violations({name: tables.read(name) for name in STORE_SCHEMAS})
