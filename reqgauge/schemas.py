"""Table names, schemas and column constraints."""

LOGS_TABLE = "system_logs"
ARCHIVE_TABLE = "system_logs_archive"
REJECTS_TABLE = "rejected_logs"
RUNS_TABLE = "etl_metrics"
ALERTS_TABLE = "alerts"
THRESHOLDS_TABLE = "alert_threshold_config"

RAW_LINES_TABLE = "raw_log_lines"
BULK_LINES_TABLE = "bulk_log_lines"
METHODS_TABLE = "request_methods"

# Request fields in a log line, in CSV column order.
REQUEST_SCHEMA = {
    "ip": "string",
    "endpoint": "string",
    "status": "int",
    "request_time": "timestamp_ntz",
    "execution_time": "int",
    "rows_scanned": "int",
    "joins_count": "int",
}

_LOG_SCHEMA = {
    "id": "bigint",
    **REQUEST_SCHEMA,
    "etl_run_id": "string",
    "ingested_at": "timestamp_ntz",
}
_LINE_SCHEMA = {"file_name": "string", "line_number": "bigint", "line_text": "string"}
_METHOD_SCHEMA = {"id": "bigint", "http_method": "string"}

# Schemas of the log store tables. The first column of each is its primary key.
STORE_SCHEMAS = {
    LOGS_TABLE: _LOG_SCHEMA,
    ARCHIVE_TABLE: {**_LOG_SCHEMA, "archived_at": "timestamp_ntz"},
    REJECTS_TABLE: {
        "id": "bigint",
        "etl_run_id": "string",
        "source_type": "string",
        "line_number": "bigint",
        "reason": "string",
        "raw_payload": "string",
        "created_at": "timestamp_ntz",
    },
    RUNS_TABLE: {
        "run_id": "string",
        "source_type": "string",
        "total_rows": "bigint",
        "inserted_rows": "bigint",
        "rejected_rows": "bigint",
        "load_time": "timestamp_ntz",
        "notes": "string",
    },
    ALERTS_TABLE: {
        "alert_id": "bigint",
        "endpoint": "string",
        "metric_name": "string",
        "metric_value": "decimal(10,2)",
        "severity": "string",
        "alert_time": "timestamp_ntz",
    },
    THRESHOLDS_TABLE: {
        "config_id": "bigint",
        "metric_name": "string",
        "threshold_value": "decimal(10,2)",
        "comparison_operator": "string",
        "created_at": "timestamp_ntz",
    },
}

EXPORT_SCHEMAS = {
    **STORE_SCHEMAS,
    RAW_LINES_TABLE: _LINE_SCHEMA,
    BULK_LINES_TABLE: _LINE_SCHEMA,
    METHODS_TABLE: _METHOD_SCHEMA,
}

SUCCESS, NOT_FOUND, SERVER_ERROR = 200, 404, 500
STATUS_CODES = (SUCCESS, NOT_FOUND, SERVER_ERROR)
SOURCE_TYPES = ("csv", "api", "batch", "manual")

# Maximum string length per column, in code points.
MAX_LENGTH = {
    "ip": 45,
    "endpoint": 255,
    "etl_run_id": 36,
    "run_id": 36,
    "source_type": 20,
    "reason": 100,
    "notes": 500,
    "metric_name": 100,
    "severity": 20,
    "comparison_operator": 10,
}


def primary_key(table: str) -> str:
    return next(iter(STORE_SCHEMAS[table]))


def to_ddl(schema: dict[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
