"""Read requests as a stream, and apply each micro-batch to stored tables exactly once.

Every `start_*` function in this package takes `every`, the trigger interval. Without it, the stream
processes all available data and stops, which suits scheduled jobs. In both cases it resumes from a checkpoint
stored alongside its tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reqgauge.functions.clock import MILLISECOND
from reqgauge.schemas import LOGS_TABLE, STORE_SCHEMAS, to_ddl
from reqgauge.sources.filesystem import escape_glob
from reqgauge.sources.tableset import Transaction, Table, TableSet

BYTES_PER_BATCH = 16 << 30
# Each state partition costs a commit per batch, and one row per minute or hour does not need thousands of them.
CALENDAR_PARTITIONS = 4

# Late data is never dropped, so state is never evicted. Use RocksDB so that state can outgrow the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Stateful streams disable adaptive query execution, but the micro-batch writes rely on it to balance tasks.
_AQE_CONF = {"spark.sql.adaptive.enabled": "true"}


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None, bytes_per_batch: int
) -> DataStreamReader:
    """Create a recursive file stream reader that processes files oldest first, in batches of bounded size.

    `maxFileAge` is raised because by default Spark skips files over a week older than the newest, such as backfills.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": bytes_per_batch}
    )
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", **rate_limit
    )


def read_request_stream(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream requests from Parquet files anywhere under `input_dir`. `files_per_batch` overrides `bytes_per_batch`."""
    reader = create_file_stream_reader(spark, files_per_batch, bytes_per_batch).schema(
        to_ddl(STORE_SCHEMAS[LOGS_TABLE])
    )
    return reader.parquet(escape_glob(str(input_dir)))


def start_transactional_stream(
    stream_df: DataFrame,
    location: str,
    tables: dict[str, Table],
    apply_batch: Callable[[Transaction, DataFrame], None],
    every: timedelta | None,
    mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream that calls `apply_batch` on each micro-batch and commits its writes together with the batch ID.

    The first entry in `tables` names the stream and stores the last committed batch ID. When Spark replays a
    batch after a failure, that ID is used to skip writes that were already committed.
    """
    stream_name = next(iter(tables))
    table_set = TableSet(stream_df.sparkSession, location)
    with table_set.change() as txn:
        for table_name, table in tables.items():
            txn.declare(table_name, table)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with TableSet(batch_df.sparkSession, location).change() as txn:
            last_batch_id = txn.tables[stream_name].marks.get("last_batch", -1)
            if last_batch_id not in (batch_id - 1, batch_id):
                raise RuntimeError(
                    f"{stream_name} at {location} holds batch {last_batch_id}, but its checkpoint is at {batch_id}"
                )
            if last_batch_id == batch_id:
                # Stateful operators save their state only if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                apply_batch(txn, batch_df)
                txn.mark(stream_name, last_batch=batch_id)

    return start_foreach_batch(
        stream_df, table_set, stream_name, commit_batch, every, mode, state_partitions
    )


def start_foreach_batch(
    stream_df: DataFrame,
    table_set: TableSet,
    stream_name: str,
    on_batch: Callable[[DataFrame, int], None],
    every: timedelta | None,
    mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream that passes each micro-batch to `on_batch`, which must be idempotent to handle replays.

    State uses the session's shuffle partition count unless `state_partitions` is given.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _temporary_conf(batch_df.sparkSession, _AQE_CONF):
            on_batch(batch_df, batch_id)

    spark = stream_df.sparkSession
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every // MILLISECOND} milliseconds"}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    settings = {
        key: spark.conf.get(key, value) for key, value in _ROCKSDB_STATE_CONF.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with _temporary_conf(spark, settings):
        return writer.start(
            checkpointLocation=table_set.root / f"_checkpoints/{stream_name}"
        )


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session config. A stream started inside the block keeps its own copy."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
