"""Validate log lines and build accepted requests, quarantined records and run metrics."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqgauge.functions.clock import timestamp_lit
from reqgauge.functions.parsing import (
    csv_fields,
    json_object,
    parse_integer,
    parse_request_time,
)
from reqgauge.schemas import MAX_LENGTH, REQUEST_SCHEMA, STATUS_CODES

# Rejection reasons stored with invalid records; `{}` is a placeholder for the offending value or column.
BAD_FIELD_COUNT = "Invalid column count"
_MISSING_ENDPOINT = "Missing endpoint"
_BAD_STATUS = "Invalid status code: {}"
_NEGATIVE_VALUE = "Negative {}"
_BAD_INTEGER = "Data type parsing error: invalid literal for int() with base 10: '{}'"
_BAD_TIME = "Data type parsing error: time data '{}' does not match format '%Y-%m-%d %H:%M:%S.%f'"
_TOO_LONG = "Constraint violation: {}"

_RUN_COMPLETED = "Completed successfully"

_OPTIONAL_COUNTS = ("rows_scanned", "joins_count")
_PARSERS = {
    "status": parse_integer,
    "request_time": parse_request_time,
    "execution_time": parse_integer,
    "rows_scanned": parse_integer,
    "joins_count": parse_integer,
}


def drop_header(lines_df: DataFrame) -> DataFrame:
    """Drop line 1 of each file, which is treated as the header regardless of its content."""
    return lines_df.filter(F.col("line_number") > 1)


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Parse `line_text` into `field_count` and seven string columns, which are null unless the count is seven."""
    fields = F.col("fields")
    has_expected_count = F.size(fields) == len(REQUEST_SCHEMA)
    return lines_df.withColumn("fields", csv_fields(F.col("line_text"))).select(
        *lines_df.columns,
        F.size(fields).alias("field_count"),
        *[
            F.when(has_expected_count, fields[index]).alias(name)
            for index, name in enumerate(REQUEST_SCHEMA)
        ],
    )


def flag_bad_arity(records_df: DataFrame) -> DataFrame:
    """Add `reason`, set only for records without exactly seven fields."""
    return records_df.withColumn(
        "reason", F.when(F.col("field_count") != len(REQUEST_SCHEMA), BAD_FIELD_COUNT)
    )


def validate_fields(records_df: DataFrame, require_endpoint: bool = True) -> DataFrame:
    """Parse the string fields to their target types and fill a null `reason` with the first failed rule."""
    parsed_df = records_df.withColumns(
        {f"parsed_{name}": parse(F.col(name)) for name, parse in _PARSERS.items()}
    )
    reason = F.coalesce(F.col("reason"), *_rejection_reason_exprs(require_endpoint))
    return parsed_df.withColumns(
        {
            "reason": F.substring(reason, 1, MAX_LENGTH["reason"]),
            **{name: _parsed_col(name) for name in _PARSERS},
        }
    ).select(*records_df.columns)


def validate_logs(lines_df: DataFrame, require_endpoint: bool = True) -> DataFrame:
    """Parse `line_text` into typed request columns and add `reason`: the first failed rule, or null if valid."""
    return validate_fields(
        flag_bad_arity(split_fields(lines_df)), require_endpoint
    ).drop("field_count")


def filter_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records with a null `reason`. Intended for uncached input.

    A plain filter would be pushed down below the projections and repeat the parsing for every rule.
    """
    return validated_df.select(
        F.inline(
            F.when(F.col("reason").isNull(), F.array(F.struct(*validated_df.columns)))
        )
    )


def _rejection_reason_exprs(require_endpoint: bool) -> Iterator[Column]:
    """Yield one expression per rule, in order of precedence, that gives the rejection reason if the rule fails."""
    if require_endpoint:
        yield F.when(F.col("endpoint") == "", _MISSING_ENDPOINT)
    yield _parse_error_reason("status", _BAD_INTEGER)
    yield F.when(
        ~_parsed_col("status").isin(*STATUS_CODES),
        _format_reason(_BAD_STATUS, _parsed_col("status")),
    )
    for name in ("execution_time", *_OPTIONAL_COUNTS):
        yield _parse_error_reason(name, _BAD_INTEGER)
        yield F.when(_parsed_col(name) < 0, _NEGATIVE_VALUE.format(name))
    yield _parse_error_reason("request_time", _BAD_TIME)
    for name in ("ip", "endpoint"):
        yield F.when(F.length(name) > MAX_LENGTH[name], _TOO_LONG.format(name))


def _parsed_col(name: str) -> Column:
    return F.col(f"parsed_{name}")


def _parse_error_reason(name: str, template: str) -> Column:
    parse_failed = _parsed_col(name).isNull()
    if name in _OPTIONAL_COUNTS:
        parse_failed &= F.col(name) != ""
    return F.when(parse_failed, _format_reason(template, F.col(name)))


def _format_reason(template: str, value: Column) -> Column:
    prefix, suffix = template.split("{}")
    return F.concat(F.lit(prefix), value.cast("string"), F.lit(suffix))


def build_accepted_logs(
    validated_df: DataFrame, first_id: int, load_time: datetime
) -> DataFrame:
    """Build request log rows from the numbered lines that passed validation."""
    return drop_header(validated_df.filter(F.col("reason").isNull())).select(
        "file_name",
        "line_number",
        (F.col("ordinal") + first_id).alias("id"),
        *REQUEST_SCHEMA,
        "etl_run_id",
        timestamp_lit(load_time).alias("ingested_at"),
    )


def build_quarantined_logs(
    validated_df: DataFrame, first_id: int, load_time: datetime
) -> DataFrame:
    """Build quarantine rows from invalid records, with their rejection reason and raw payload.

    The payload is a JSON object keyed by the file's own header, or an array if the field count is wrong.
    """
    fields = csv_fields(F.col("line_text"))
    headers_df = validated_df.filter(F.col("line_number") == 1).select(
        "file_name", fields.alias("header")
    )
    invalid_df = drop_header(
        validated_df.filter(F.col("reason").isNotNull())
    ).withColumn("fields", fields)
    array_payload = F.when(F.col("reason") == BAD_FIELD_COUNT, F.to_json("fields"))
    return invalid_df.join(headers_df, "file_name").select(
        "file_name",
        "line_number",
        (F.col("ordinal") + first_id).alias("id"),
        "etl_run_id",
        F.lit("csv").alias("source_type"),
        "reason",
        array_payload.otherwise(json_object(F.col("header"), F.col("fields"))).alias(
            "raw_payload"
        ),
        timestamp_lit(load_time).alias("created_at"),
    )


def count_records(validated_df: DataFrame, *group_keys: str) -> DataFrame:
    """Count total, valid and invalid records per group, excluding headers."""
    is_data_row = F.col("line_number") > 1
    return validated_df.groupBy(*group_keys).agg(
        F.count_if(is_data_row).alias("total_rows"),
        F.count_if(is_data_row & F.col("reason").isNull()).alias("inserted_rows"),
        F.count_if(is_data_row & F.col("reason").isNotNull()).alias("rejected_rows"),
    )


def run_metrics(validated_df: DataFrame, load_time: datetime) -> DataFrame:
    """Build one run record per `etl_run_id`. A run without records has zero counts."""
    return count_records(validated_df, "etl_run_id").select(
        F.col("etl_run_id").alias("run_id"),
        F.lit("csv").alias("source_type"),
        "total_rows",
        "inserted_rows",
        "rejected_rows",
        timestamp_lit(load_time).alias("load_time"),
        F.lit(_RUN_COMPLETED).alias("notes"),
    )
