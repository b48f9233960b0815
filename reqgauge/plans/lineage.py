"""Trace stored rows back to their source files and line numbers."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqgauge.schemas import LOGS_TABLE, REJECTS_TABLE, RUNS_TABLE, STORE_SCHEMAS
from reqgauge.sources.log_files import find_log_files
from reqgauge.sources.store import open_store
from reqgauge.sources.tableset import Transaction, Table, create_empty_df

LINEAGE_TABLE = "loaded_files"
_LINEAGE_SCHEMA = {
    "etl_run_id": "string",
    "file_name": "string",
    "file_bytes": "bigint",
    "header_id": "bigint",
}


def default_run_id(root: str) -> Column:
    """Return a deterministic, UUID-formatted run id for `file_name` under `root`.

    The id depends only on the file's full path. A rerun can therefore identify a loaded file without reading it,
    whichever input folder it is listed from, and files with the same name in different folders get distinct ids.
    """
    digest = F.md5(F.concat(F.lit(f"{root}/"), "file_name"))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-").alias(
        "etl_run_id"
    )


def append_origins(
    change: Transaction, files: DataFrame, splits: DataFrame, first_id: int
) -> None:
    """Record each run's source file. Ids are sequential by line, so one offset per file maps ids to line numbers."""
    change.declare(LINEAGE_TABLE, Table(_LINEAGE_SCHEMA))
    first_splits_df = splits.filter(F.col("split_offset") == F.col("file_offset"))
    header_ids_df = first_splits_df.select(
        "file_name", (F.col("file_offset") + first_id).alias("header_id")
    )
    change.append(
        LINEAGE_TABLE, files.coalesce(1).join(header_ids_df, "file_name", "left")
    )


def read_lineage(snapshot: Snapshot) -> DataFrame:
    """Return `etl_run_id`, `file_name`, `file_bytes` and `header_id` (the id reserved for line 1) per file load."""
    return (
        snapshot.read(LINEAGE_TABLE)
        if LINEAGE_TABLE in snapshot.tables
        else create_empty_df(snapshot.spark, _LINEAGE_SCHEMA)
    )


def _read_with_lineage(
    spark: SparkSession, store_path: str, table_name: str
) -> DataFrame:
    snapshot = open_store(spark, store_path).snapshot()
    return snapshot.read(table_name).join(read_lineage(snapshot), "etl_run_id")


def read_requests_with_lineage(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the live requests loaded from log files, with their source file and line number."""
    line_number = (F.col("id") - F.col("header_id") + 1).alias("line_number")
    return _read_with_lineage(spark, store_path, LOGS_TABLE).select(
        "file_name", line_number, *STORE_SCHEMAS[LOGS_TABLE]
    )


def rejects_by_line(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the rejected records from log files, with their source file, line number and payload kind."""
    payload_kind = (
        F.when(F.col("raw_payload").startswith("["), "array")
        .otherwise("object")
        .alias("payload_kind")
    )
    return _read_with_lineage(spark, store_path, REJECTS_TABLE).select(
        "file_name",
        "line_number",
        "id",
        "etl_run_id",
        "source_type",
        "reason",
        payload_kind,
        "raw_payload",
        "created_at",
    )


def file_status(spark: SparkSession, input_path: str, store_path: str) -> DataFrame:
    """Return current stored row counts for each log file at `input_path` by default run id, or zeros if none."""
    log_files = find_log_files(spark, input_path)
    files_df = log_files.listing().select("file_name", default_run_id(log_files.root))
    return _with_stored_row_counts(
        files_df, open_store(spark, store_path).snapshot()
    ).drop("etl_run_id", "total_rows")


def run_status(spark: SparkSession, store_path: str) -> DataFrame:
    """Return current stored row counts for each run that loaded a log file, including runs with custom ids."""
    snapshot = open_store(spark, store_path).snapshot()
    runs_df = _with_stored_row_counts(
        read_lineage(snapshot).select("etl_run_id", "file_name"), snapshot
    )
    return runs_df.withColumnRenamed("etl_run_id", "run_id")


def _with_stored_row_counts(runs_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    source_dfs = [
        snapshot.read(RUNS_TABLE).select(
            F.col("run_id").alias("etl_run_id"), "total_rows"
        ),
        snapshot.read(LOGS_TABLE).select("etl_run_id", "execution_time"),
        snapshot.read(REJECTS_TABLE).select("etl_run_id", "line_number"),
    ]
    aggregates = {
        "run_records": F.count("total_rows"),
        "total_rows": F.sum("total_rows"),
        "log_rows": F.count("execution_time"),
        "reject_rows": F.count("line_number"),
        "execution_ms": F.sum("execution_time"),
    }
    run_stats_df = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
        .groupBy("etl_run_id")
        .agg(
            *[expr.alias(name) for name, expr in aggregates.items()],
            F.min("line_number").alias("first_rejected_line"),
        )
    )
    return runs_df.join(run_stats_df, "etl_run_id", "left").fillna(0, list(aggregates))
