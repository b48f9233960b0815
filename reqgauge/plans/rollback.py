"""Roll back bad ETL runs from a store."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqgauge.operators.loads import duplicate_loads
from reqgauge.schemas import ARCHIVE_TABLE, LOGS_TABLE, REJECTS_TABLE, RUNS_TABLE
from reqgauge.scratch import materialize_as_parquet
from reqgauge.session import concurrently
from reqgauge.sources.store import reserve_ids, open_store
from reqgauge.sources.tableset import Transaction

LOADED_TABLES = (LOGS_TABLE, ARCHIVE_TABLE, REJECTS_TABLE, RUNS_TABLE)


def undo_runs(
    spark: SparkSession, store_path: str, run_ids: Iterable[str]
) -> dict[str, int]:
    """Delete all rows of the given runs in one commit and return the deleted row count per table.

    Deleted ids are never reused, and the runs' source files are no longer considered loaded.
    """
    run_ids_df = spark.createDataFrame(
        pa.table({"run_id": pa.array(list(run_ids), pa.string())})
    )
    with open_store(spark, store_path).change() as txn:
        return _remove_runs(txn, run_ids_df)


def rollback_loads(spark: SparkSession, store_path: str) -> DataFrame:
    """Roll back runs missing from the runs table, then duplicates of earlier runs, in one commit.

    Returns each table's row counts before and after, the rows deleted for each reason, and the remaining run count.
    Rows with a null run id are never deleted.
    """
    with open_store(spark, store_path).change() as txn:
        referenced_runs = reduce(
            DataFrame.union,
            (
                txn.read(name).select("etl_run_id")
                for name in (LOGS_TABLE, ARCHIVE_TABLE, REJECTS_TABLE)
            ),
        )
        unrecorded_runs = (
            referenced_runs.dropna()
            .distinct()
            .join(
                txn.read(RUNS_TABLE),
                F.col("etl_run_id") == F.col("run_id"),
                "left_anti",
            )
        )
        unrecorded_counts = _remove_runs(txn, materialize_as_parquet(unrecorded_runs))
        duplicate_counts = _remove_runs(
            txn,
            materialize_as_parquet(
                duplicate_loads(txn.read(LOGS_TABLE)).select("etl_run_id")
            ),
        )

    def summarize_table(name: str) -> DataFrame:
        return txn.read(name).agg(
            F.lit(name).alias("table_name"),
            (F.count("*") + unrecorded_counts[name] + duplicate_counts[name]).alias(
                "rows_before"
            ),
            F.lit(unrecorded_counts[name]).cast("long").alias("unrecorded_rows"),
            F.lit(duplicate_counts[name]).cast("long").alias("duplicate_rows"),
            F.count("*").alias("rows_after"),
            F.count_distinct(_run_id_column(name)).alias("runs_after"),
        )

    return reduce(DataFrame.union, map(summarize_table, LOADED_TABLES))


def _run_id_column(table_name: str) -> str:
    return "run_id" if table_name == RUNS_TABLE else "etl_run_id"


def _remove_runs(txn: Transaction, run_ids_df: DataFrame) -> dict[str, int]:
    """Delete the runs' rows from every table with a run id column, rewriting only the affected date partitions."""
    # Reserving zero ids persists the high-water mark before the row with the max id can be deleted.
    for name in (LOGS_TABLE, REJECTS_TABLE):
        reserve_ids(txn, name, 0)

    def delete_from_table(name: str) -> int:
        delete_keys = run_ids_df.toDF(_run_id_column(name))
        affected_folders = txn.tables[name].folders_holding(
            txn.read(name).join(delete_keys, delete_keys.columns, "left_semi")
        )
        if not affected_folders:
            return 0
        existing_df = txn.read_folders(name, affected_folders)
        txn.detach(name, affected_folders)
        rewritten_folders = txn.append(
            name, existing_df.join(delete_keys, delete_keys.columns, "left_anti")
        )
        return existing_df.count() - txn.read_folders(name, rewritten_folders).count()

    table_names = [
        name
        for name, table in txn.tables.items()
        if _run_id_column(name) in table.columns
    ]
    return dict(
        zip(
            table_names,
            concurrently(
                txn.spark, [partial(delete_from_table, name) for name in table_names]
            ),
        )
    )
