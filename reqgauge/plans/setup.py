"""Initialize a store from exported tables, and register a store's tables as SQL views."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reqgauge.operators.requests import register_clean_view
from reqgauge.schemas import LOGS_TABLE, STORE_SCHEMAS
from reqgauge.session import concurrently
from reqgauge.sources.store import create_tables, open_store, count_table_rows
from reqgauge.sources.tables import open_tables
from reqgauge.sources.tableset import Transaction


def import_tables(
    spark: SparkSession,
    data_dir: str,
    store_path: str,
    tables: Iterable[str] = STORE_SCHEMAS,
) -> DataFrame:
    """Copy exported tables into a new or empty store, preserving ids, and return the store's row counts."""
    source = open_tables(spark, data_dir)
    with create_tables(spark, store_path).change() as txn:
        _require_empty(txn)
        concurrently(
            spark, [partial(txn.append, name, source.read(name)) for name in tables]
        )
    return count_table_rows(txn)


def attach_tables(
    spark: SparkSession,
    data_dir: str,
    store_path: str,
    tables: Iterable[str] = STORE_SCHEMAS,
) -> None:
    """Initialize a new or empty store from exported tables without copying them.

    The export is read in place and never modified; all later writes go to `store_path`.
    """
    source = open_tables(spark, data_dir)
    with create_tables(spark, store_path).change() as txn:
        _require_empty(txn)
        for name in tables:
            txn.attach(name, source)


def _require_empty(txn: Transaction) -> None:
    if any(table.folders or table.marks for table in txn.tables.values()):
        raise ValueError(
            f"The store at {txn.root.location} is in use, and imported ids could clash with its own"
        )


def register_views(spark: SparkSession, store_path: str) -> None:
    """Register a temp view for each table in the store's current snapshot, plus the clean view for analysts."""
    snapshot = open_store(spark, store_path).snapshot()
    for name in snapshot.tables:
        snapshot.read(name).createOrReplaceTempView(name)
    register_clean_view(spark.table(LOGS_TABLE))
