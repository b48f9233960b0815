"""Load CSV log files into a store.

Spark lists the files and skips those already loaded. A single pass parses, validates and caches their lines, which
are then counted per split and numbered. Bulk loads do not cache lines and count them in a separate pass. Requests
are shuffled only once, to partition them by day.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reqgauge.functions.clock import to_naive_utc
from reqgauge.operators.validation import (
    build_accepted_logs,
    build_quarantined_logs,
    run_metrics,
    filter_valid_records,
    validate_logs,
)
from reqgauge.plans.lineage import (
    LINEAGE_TABLE,
    append_origins,
    default_run_id,
    read_lineage,
)
from reqgauge.schemas import (
    LOGS_TABLE,
    MAX_LENGTH,
    REJECTS_TABLE,
    RUNS_TABLE,
    STORE_SCHEMAS,
)
from reqgauge.scratch import materialize_as_parquet
from reqgauge.session import cached, concurrently
from reqgauge.sources.log_files import (
    LogFiles,
    find_log_files,
    index_splits,
    number_lines,
)
from reqgauge.sources.store import reserve_ids, create_tables, count_table_rows
from reqgauge.sources.tableset import Transaction, Snapshot, TableSet

log = logging.getLogger(__name__)

BYTES_PER_STEP = 256 << 30
# Each file counts as at least this size when batching, which also caps the number of files per batch.
_MIN_FILE_BYTES = 16 << 20


class BulkLoadResult(NamedTuple):
    loaded_rows: int
    skipped_rows: int


class FileChangedError(RuntimeError):
    """A previously loaded file has changed size. Its new content was not loaded; all other files were."""


def run_etl(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    load_time: datetime | None = None,
    bytes_per_step: int = BYTES_PER_STEP,
    run_ids: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load each log file at `input_path` as a separate run and return the files' run records.

    Valid records are appended to the request log and invalid ones are quarantined. Each run commits atomically,
    failures are raised, and files whose run id is already recorded are skipped without being read. `run_ids` maps
    file names to ids, so a re-uploaded file can keep its old id or a file can be reloaded under a new one; other
    files get an id derived from their full path. A backlog is committed in batches of about `bytes_per_step`,
    which bounds the cache size and the work lost to an interruption.
    """
    log_files = find_log_files(spark, input_path)
    files_df = with_run_ids(
        materialize_as_parquet(log_files.listing()), log_files.root, run_ids or {}
    )
    store = create_tables(spark, store_path)
    initial_snapshot = store.snapshot()
    load_files(store, log_files, files_df, to_naive_utc(load_time), bytes_per_step)
    if LINEAGE_TABLE in initial_snapshot.tables:
        _require_unchanged(
            files_df.filter(F.col("etl_run_id") == default_run_id(log_files.root)),
            initial_snapshot,
        )
    return files_df.join(
        store.read(RUNS_TABLE), F.col("etl_run_id") == F.col("run_id")
    ).select("file_name", *STORE_SCHEMAS[RUNS_TABLE])


def with_run_ids(
    listing_df: DataFrame, root: str, run_ids: Mapping[str, str]
) -> DataFrame:
    """Add each file's `etl_run_id`, using the override in `run_ids` or falling back to the default."""
    if not run_ids:
        return listing_df.select("*", default_run_id(root))
    if not all(0 < len(run_id) <= MAX_LENGTH["run_id"] for run_id in run_ids.values()):
        raise ValueError(f"A run id has 1 to {MAX_LENGTH['run_id']} characters")
    overrides = pa.table({"file_name": list(run_ids), "given": list(run_ids.values())})
    files_df = listing_df.join(
        listing_df.sparkSession.createDataFrame(overrides), "file_name", "full"
    )
    files_df = files_df.withColumn(
        "etl_run_id", F.coalesce("given", default_run_id(root))
    )
    missing_file_expr = F.min(F.when(F.col("file_bytes").isNull(), F.col("file_name")))
    missing_file, has_duplicate_ids = files_df.agg(
        missing_file_expr, F.count_distinct("etl_run_id") < F.count("*")
    ).first()
    if missing_file is not None:
        raise FileNotFoundError(
            f"A run id is given for {missing_file}, but {root} has no such log file"
        )
    if has_duplicate_ids:
        raise ValueError("Two files cannot share a run id")
    return files_df.drop("given")


def _require_unchanged(files_df: DataFrame, snapshot: Snapshot) -> None:
    loaded_df = read_lineage(snapshot).select(
        "etl_run_id", F.col("file_bytes").alias("loaded_bytes")
    )
    changed_file = (
        files_df.join(loaded_df, "etl_run_id")
        .filter("file_bytes != loaded_bytes")
        .first()
    )
    if changed_file:
        raise FileChangedError(
            f"{changed_file.file_name} has changed since it was loaded; give it a new name or run id"
        )


def load_files(
    store: TableSet,
    log_files: LogFiles,
    files_df: DataFrame,
    load_time: datetime,
    bytes_per_step: int = BYTES_PER_STEP,
) -> None:
    """Load the files in `files_df` whose `etl_run_id` has no run record yet, with one commit per batch."""
    snapshot = store.snapshot()
    new_files_df = files_df.join(
        snapshot.read(RUNS_TABLE), F.col("etl_run_id") == F.col("run_id"), "left_anti"
    )
    for batch in _batch_files_by_size(new_files_df, bytes_per_step):
        with store.change(snapshot) as snapshot:
            _load_file_batch(snapshot, log_files, batch, load_time)


def _batch_files_by_size(files_df: DataFrame, target_bytes: int) -> Iterator[pa.Table]:
    """Yield the file listing in name order, in batches of about `target_bytes` of input. Rows are fetched lazily."""
    batch, batch_bytes = [], 0
    for file in files_df.orderBy("file_name").toLocalIterator():
        if batch and batch_bytes + file.file_bytes > target_bytes:
            yield pa.Table.from_pylist(batch)
            batch, batch_bytes = [], 0
        batch.append(file.asDict())
        batch_bytes += max(file.file_bytes, _MIN_FILE_BYTES)
    if batch:
        yield pa.Table.from_pylist(batch)


def _load_file_batch(
    change: Transaction, log_files: LogFiles, batch: pa.Table, load_time: datetime
) -> None:
    files_df = change.spark.createDataFrame(batch)
    lines_df = log_files.scan(batch["file_name"].to_pylist())
    runs_df = files_df.select("file_name", "etl_run_id")
    # Cache raw text only for the quarantine, which needs the invalid records and the headers (usually invalid too).
    is_invalid = F.col("reason").isNotNull()
    starts_valid = F.min_by(~is_invalid, "position").alias("starts_valid")
    has_valid_header = F.col("starts_valid") & (
        F.col("split_offset") == F.col("file_offset")
    )
    with (
        cached(
            validate_logs(lines_df).withColumn(
                "line_text", F.when(is_invalid, F.col("line_text"))
            )
        ) as validated_df,
        cached(
            index_splits(validated_df, log_files.root, starts_valid).join(
                runs_df, "file_name"
            )
        ) as splits_df,
    ):
        line_count, _, valid_header_count = _count_lines(
            splits_df, F.count_if(has_valid_header)
        )
        first_log_id, first_reject_id = (
            reserve_ids(change, table, line_count)
            for table in (LOGS_TABLE, REJECTS_TABLE)
        )
        # Safe to broadcast: the index has one row per split in this batch, regardless of backlog size.
        split_index_df = F.broadcast(splits_df)
        numbered_df = number_lines(validated_df, split_index_df)
        metrics_input_df, rejects_input_df = numbered_df.unionByName(
            runs_df, allowMissingColumns=True
        ), numbered_df.filter(is_invalid)
        if valid_header_count:
            # Headers that pass validation have no cached text, so re-read the files to recover it.
            headers_df = number_lines(lines_df, split_index_df).filter(
                has_valid_header & (F.col("line_number") == 1)
            )
            rejects_input_df = rejects_input_df.unionByName(
                headers_df, allowMissingColumns=True
            )
        write_tasks = [
            partial(
                change.append, RUNS_TABLE, run_metrics(metrics_input_df, load_time)
            ),
            partial(append_logs, change, numbered_df, first_log_id, load_time),
            partial(
                append_rejects, change, rejects_input_df, first_reject_id, load_time
            ),
            partial(append_origins, change, files_df, splits_df, first_log_id),
        ]
        concurrently(change.spark, write_tasks)
    log.info(
        "Wrote %d lines from %s to %s", line_count, log_files.root, change.root.location
    )


def _count_lines(splits_df: DataFrame, *aggregates: Column) -> Row:
    """Return the total line count, the header count and any extra `aggregates` over the splits."""
    header_count = F.expr("count_if(split_offset = file_offset)")
    return splits_df.agg(
        F.zeroifnull(F.sum("split_lines")), header_count, *aggregates
    ).first()


def append_logs(
    change: Transaction, checked: DataFrame, first_id: int, load_time: datetime
) -> list[str]:
    """Append the numbered lines that passed validation to the request log and return the folders written."""
    return change.append(LOGS_TABLE, build_accepted_logs(checked, first_id, load_time))


def append_rejects(
    change: Transaction, checked: DataFrame, first_id: int, load_time: datetime
) -> None:
    """Append the numbered lines that failed validation to the quarantine table."""
    change.append(REJECTS_TABLE, build_quarantined_logs(checked, first_id, load_time))


def bulk_load_logs(
    spark: SparkSession,
    export_path: str,
    store_path: str,
    load_time: datetime | None = None,
) -> BulkLoadResult:
    """Append cleaned CSV exports to the request log without writing quarantine or run records.

    Records that fail type or constraint checks are skipped and counted. This is not idempotent: the files are
    not tracked, so loading one twice duplicates its requests.
    """
    log_files = find_log_files(spark, export_path)
    with create_tables(spark, store_path).change() as change:
        return _bulk_load(change, log_files, to_naive_utc(load_time))


def _bulk_load(
    change: Transaction, log_files: LogFiles, load_time: datetime
) -> BulkLoadResult:
    """Parse and write lines in one pass without caching them. Batching keeps each shuffle and split index small."""
    loaded_count = record_count = 0
    for batch in _batch_files_by_size(log_files.listing(), BYTES_PER_STEP):
        lines_df = log_files.scan(batch["file_name"].to_pylist())
        with cached(index_splits(lines_df, log_files.root)) as splits_df:
            line_count, header_count = _count_lines(splits_df)
            numbered_df = number_lines(lines_df, splits_df).withColumn(
                "etl_run_id", F.lit(None)
            )
            valid_df = filter_valid_records(
                validate_logs(numbered_df, require_endpoint=False).drop("line_text")
            )
            folders = append_logs(
                change, valid_df, reserve_ids(change, LOGS_TABLE, line_count), load_time
            )
        record_count += line_count - header_count
        loaded_count += change.read_folders(LOGS_TABLE, folders).count()
    log.info(
        "Bulk load from %s: %d loaded, %d skipped",
        log_files.root,
        loaded_count,
        record_count - loaded_count,
    )
    return BulkLoadResult(loaded_count, record_count - loaded_count)


def reset_and_reload(
    spark: SparkSession,
    export_path: str,
    store_path: str,
    load_time: datetime | None = None,
) -> DataFrame:
    """Truncate every table and bulk-load the request log. Returns each table's row counts before and after.

    Both happen in one commit, so an interrupted refresh leaves the existing data intact and can be rerun.
    """
    log_files = find_log_files(spark, export_path)
    with create_tables(spark, store_path).change() as change:
        for name in change.base.tables:
            change.truncate(name)
        skipped_count = _bulk_load(
            change, log_files, to_naive_utc(load_time)
        ).skipped_rows
    counts_before_df = count_table_rows(change.base).toDF("table_name", "rows_before")
    counts_after_df = count_table_rows(change).toDF("table_name", "rows_after")
    skipped_rows = (
        F.when(F.col("table_name") == LOGS_TABLE, skipped_count)
        .otherwise(0)
        .cast("long")
    )
    return counts_before_df.join(counts_after_df, "table_name").withColumn(
        "skipped_rows", skipped_rows
    )
