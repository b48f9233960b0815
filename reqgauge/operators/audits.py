"""Audit the constraints that a database would enforce on write but file-based storage cannot."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqgauge.functions.parsing import is_json
from reqgauge.schemas import (
    ALERTS_TABLE,
    ARCHIVE_TABLE,
    LOGS_TABLE,
    MAX_LENGTH,
    REJECTS_TABLE,
    RUNS_TABLE,
    SOURCE_TYPES,
    STATUS_CODES,
    STORE_SCHEMAS,
    THRESHOLDS_TABLE,
    primary_key,
)

CONSTRAINED_TABLES = (LOGS_TABLE, ARCHIVE_TABLE, RUNS_TABLE)
SIDE_TABLES = (REJECTS_TABLE, ALERTS_TABLE, THRESHOLDS_TABLE)

_NULLABLE_COLUMNS = {
    **dict.fromkeys(
        (LOGS_TABLE, ARCHIVE_TABLE), ("rows_scanned", "joins_count", "etl_run_id")
    ),
    RUNS_TABLE: ("notes",),
    ALERTS_TABLE: ("endpoint", "metric_name", "metric_value", "severity", "alert_time"),
    THRESHOLDS_TABLE: ("created_at",),
}
_NON_NEGATIVE_COLUMNS = {
    "execution_time",
    "rows_scanned",
    "joins_count",
    "total_rows",
    "inserted_rows",
    "rejected_rows",
}
_ALLOWED_VALUES = {"status": STATUS_CODES, "source_type": SOURCE_TYPES}


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per record, column and violated rule across the given store tables."""
    return reduce(
        DataFrame.union,
        (_find_table_violations(name, df) for name, df in tables.items()),
    )


def constraint_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return checked and violating row counts and the lowest violating key per table, column and rule, pass or fail."""
    return reduce(
        DataFrame.union,
        (_summarise_table_checks(name, df) for name, df in tables.items()),
    )


def _summarise_table_checks(table: str, df: DataFrame) -> DataFrame:
    checks = _build_table_checks(table)
    findings = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.count("*" if rule == "not_null" else column).alias("checked_rows"),
            F.count_if(f"{column}_{rule}").alias("violating_rows"),
            F.min(F.when(F.col(f"{column}_{rule}"), F.col(primary_key(table)))).alias(
                "first_key"
            ),
        )
        for column, rule, _ in checks
    ]
    flagged = df.withColumns(
        {f"{column}_{rule}": violated for column, rule, violated in checks}
    )
    return flagged.agg(F.array(*findings).alias("findings")).select(
        F.inline("findings")
    )


def _build_table_checks(table: str) -> list[tuple[str, str, Column]]:
    return [
        (column, rule, violated)
        for column in STORE_SCHEMAS[table]
        for rule, violated in _iter_column_rules(table, column)
    ]


def _find_table_violations(table: str, df: DataFrame) -> DataFrame:
    checks = _build_table_checks(table)
    findings = [
        F.when(
            violated,
            F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")),
        )
        for column, rule, violated in checks
    ]
    return df.filter(reduce(or_, (violated for _, _, violated in checks))).select(
        F.lit(table).alias("table_name"),
        F.col(primary_key(table)).cast("string").alias("row_key"),
        F.inline(F.array_compact(F.array(*findings))),
    )


def _iter_column_rules(table: str, column: str) -> Iterator[tuple[str, Column]]:
    value = F.col(column)
    if column not in _NULLABLE_COLUMNS.get(table, ()):
        yield "not_null", value.isNull()
    if column in MAX_LENGTH:
        yield "too_long", F.length(value) > MAX_LENGTH[column]
    if column in _NON_NEGATIVE_COLUMNS:
        yield "negative", value < 0
    if column in _ALLOWED_VALUES and table in CONSTRAINED_TABLES:
        yield "not_allowed", ~value.isin(*_ALLOWED_VALUES[column])
    if column == "raw_payload":
        yield "not_json", value.isNotNull() & ~is_json(value)


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate primary keys, rows referencing a missing run and requests that are both live and archived.

    Returns one row per table and rule, with zero counts if the rule passes. Tables that share a key are
    aggregated together, so all their rules are evaluated with one shuffle.
    """

    def duplicate_key_rule(table: str) -> tuple[str, str, Column]:
        return table, "duplicate_key", F.col(table) > 1

    missing_run_rules = [
        (table, "missing_run", F.col(RUNS_TABLE) == 0)
        for table in (LOGS_TABLE, REJECTS_TABLE)
    ]
    also_archived_rule = (LOGS_TABLE, "also_archived", F.col(ARCHIVE_TABLE) > 0)
    audits = [
        _audit_key(
            tables,
            {LOGS_TABLE: "id", ARCHIVE_TABLE: "id"},
            duplicate_key_rule(LOGS_TABLE),
            duplicate_key_rule(ARCHIVE_TABLE),
            also_archived_rule,
        ),
        _audit_key(
            tables,
            {
                RUNS_TABLE: "run_id",
                LOGS_TABLE: "etl_run_id",
                REJECTS_TABLE: "etl_run_id",
            },
            duplicate_key_rule(RUNS_TABLE),
            *missing_run_rules,
        ),
        *[
            _audit_key(tables, {table: primary_key(table)}, duplicate_key_rule(table))
            for table in (REJECTS_TABLE, ALERTS_TABLE, THRESHOLDS_TABLE)
        ],
    ]
    return reduce(DataFrame.union, audits)


def _audit_key(
    tables: Mapping[str, DataFrame],
    keys: dict[str, str],
    *rules: tuple[str, str, Column],
) -> DataFrame:
    """Evaluate `rules` against per-key row counts. Each table's count is in a column named after that table."""
    tagged_keys = (
        tables[name].select(F.col(key).alias("key"), F.lit(name).alias("source"))
        for name, key in keys.items()
    )
    counts = (
        reduce(DataFrame.union, tagged_keys)
        .filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(*[F.count_if(F.col("source") == name).alias(name) for name in keys])
    )
    findings = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.count_if(violated & (F.col(table) > 0)).alias("violating_keys"),
            F.zeroifnull(F.sum(F.when(violated, F.col(table)))).alias("violating_rows"),
        )
        for table, rule, violated in rules
    ]
    return counts.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))
