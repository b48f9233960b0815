"""The log store: six atomically updated tables and their row id allocation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqgauge.schemas import (
    ARCHIVE_TABLE,
    LOGS_TABLE,
    REJECTS_TABLE,
    STORE_SCHEMAS,
    primary_key,
)
from reqgauge.scratch import materialize_as_parquet
from reqgauge.session import cached
from reqgauge.sources.tableset import Transaction, Snapshot, Table, TableSet

_PARTITION_COLUMNS = {
    LOGS_TABLE: "request_time",
    ARCHIVE_TABLE: "request_time",
    REJECTS_TABLE: "created_at",
}

# `monotonically_increasing_id` stores the row index in this many low bits and the partition id above them.
_ROW_INDEX_BITS = 33


class AppendResult(NamedTuple):
    rows: DataFrame
    row_count: int


def create_tables(spark: SparkSession, store_path: str) -> TableSet:
    """Initialize a store with empty, readable tables. An existing store is left unchanged."""
    store = TableSet(spark, store_path)
    with store.change() as txn:
        for name, schema in STORE_SCHEMAS.items():
            txn.declare(name, Table(schema, _PARTITION_COLUMNS.get(name)))
    return store


def open_store(spark: SparkSession, store_path: str) -> TableSet:
    """Open an existing store. Raise if it is missing, so a mistyped path is not mistaken for zero traffic."""
    store = TableSet(spark, store_path)
    if not STORE_SCHEMAS.keys() <= store.snapshot().tables.keys():
        raise FileNotFoundError(
            f"No log store at {store_path}; set one up with create_tables"
        )
    return store


def count_table_rows(
    snapshot: Snapshot, table_names: Iterable[str] = STORE_SCHEMAS
) -> DataFrame:
    """Return `table_name` and `row_count` for each of `table_names`."""
    count_dfs = (
        snapshot.read(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in table_names
    )
    return reduce(DataFrame.union, count_dfs)


def reserve_ids(txn: Transaction, table_name: str, count: int) -> int:
    """Reserve `count` consecutive ids above the highest the table has used, and return the first.

    Only the first reservation scans existing ids. Archived requests keep their ids, so the archive is included.
    """
    last_id = txn.tables[table_name].marks.get("last_id")
    if last_id is None:
        source_tables = (
            (LOGS_TABLE, ARCHIVE_TABLE) if table_name == LOGS_TABLE else (table_name,)
        )
        id_dfs = [
            txn.read(name).select(primary_key(table_name))
            for name in source_tables
            if txn.tables[name].folders
        ]
        max_id = (
            reduce(DataFrame.union, id_dfs).groupBy().max().first()[0]
            if id_dfs
            else None
        )
        last_id = max(max_id or 0, 0)
    txn.mark(table_name, last_id=last_id + count)
    return last_id + 1


def with_sequential_ids(
    df: DataFrame, id_col: str, first_id: int, unique_key: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids starting at `first_id`, ordered by `unique_key`.

    Rows are numbered within each range partition, then offset by the sizes of the preceding partitions. Range
    boundaries are sampled, so the sorted rows are materialized first to keep them stable across task retries.
    """
    sorted_df = materialize_as_parquet(
        df.orderBy(*unique_key).withColumn(id_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(id_col, _ROW_INDEX_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))),
        initial=first_id,
    )
    return sorted_df.withColumn(
        id_col,
        F.lit(list(offsets)).cast("array<bigint>")[partition_id]
        + F.col(id_col) % (1 << _ROW_INDEX_BITS),
    )


def append_with_ids(
    txn: Transaction, table_name: str, df: DataFrame, unique_key: Sequence[str]
) -> AppendResult:
    """Assign new ids to `df` and append it to a table. An empty `df` leaves the table unchanged."""
    folders = []
    with cached(df):
        row_count = df.count()
        if row_count:
            first_id = reserve_ids(txn, table_name, row_count)
            folders = txn.append(
                table_name,
                with_sequential_ids(df, primary_key(table_name), first_id, unique_key),
            )
    return AppendResult(txn.read_folders(table_name, folders), row_count)
