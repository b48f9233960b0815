"""Ingest CSV log files as they arrive."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reqgauge.functions.clock import to_naive_utc
from reqgauge.plans.ingest import load_files
from reqgauge.plans.lineage import default_run_id
from reqgauge.sources.filesystem import escape_glob
from reqgauge.sources.log_files import file_name, find_log_files
from reqgauge.sources.store import create_tables
from reqgauge.sources.tableset import TableSet
from reqgauge.streaming.runner import (
    BYTES_PER_BATCH,
    create_file_stream_reader,
    start_foreach_batch,
)

_FILES_PER_LISTING = 10_000
# The stream is only used for file discovery. `content` is never selected, so whole files are never read into memory.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_ingest(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    load_time: datetime | None = None,
    every: timedelta | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Store or quarantine each record of the files that arrive in `input_path`, and record a run per file.

    A file or multipart folder must appear atomically, for example via a move. It is loaded in full by the
    micro-batch that discovers its first part. Run ids match those of `run_etl`, so ingestion is idempotent
    across replayed micro-batches, micro-batches with further parts, and files already loaded by the batch job.
    `load_time` defaults to the start time of each micro-batch.
    """
    source = find_log_files(spark, input_path)
    reader = (
        create_file_stream_reader(spark, None, bytes_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    new_files_df = reader.load(escape_glob(source.location)).select(
        file_name("_metadata.file_path", source.root)
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        store = TableSet(batch.sparkSession, store_path)
        log_files = source._replace(spark=batch.sparkSession)
        started_at = to_naive_utc(load_time)
        for rows in batched(batch.distinct().toLocalIterator(), _FILES_PER_LISTING):
            files_df = log_files.listing(row.file_name for row in rows).select(
                "*", default_run_id(log_files.root)
            )
            load_files(store, log_files, files_df, started_at)

    return start_foreach_batch(
        new_files_df, create_tables(spark, store_path), "ingest", process_batch, every
    )
