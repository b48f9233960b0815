"""Read tables from a data folder: either a log store, or an export with one `<table>.parquet` per table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reqgauge.schemas import EXPORT_SCHEMAS, LOGS_TABLE, METHODS_TABLE, to_ddl
from reqgauge.sources.filesystem import Folder, escape_glob
from reqgauge.sources.tableset import Snapshot, Table, TableSet


def open_tables(spark: SparkSession, data_dir: str) -> Snapshot:
    """Return the current snapshot of the tables in `data_dir`."""
    snapshot = TableSet(spark, data_dir).snapshot()
    if snapshot.tables:
        return snapshot
    export_tables = {
        name: Table(schema, folders={f"{name}.parquet": None})
        for name, schema in EXPORT_SCHEMAS.items()
    }
    return Snapshot(spark, snapshot.root, 0, export_tables)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the same snapshot of `data_dir`."""
    snapshot = open_tables(spark, data_dir)
    return [snapshot.read(name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return open_tables(spark, data_dir).read(name)


def read_methods(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the gateway's HTTP methods table from an export or store folder, or return None if it is missing."""
    folder = Folder(spark, data_dir)
    file_name = f"{METHODS_TABLE}.parquet"
    if not folder.exists(file_name):
        return None
    return spark.read.schema(to_ddl(EXPORT_SCHEMAS[METHODS_TABLE])).parquet(
        escape_glob(folder / file_name)
    )


def read_logs(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    """Read the request log. For a store, `since` prunes files that contain only earlier requests."""
    return open_tables(spark, data_dir).read(LOGS_TABLE, since)
