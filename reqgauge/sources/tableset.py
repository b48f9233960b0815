"""Parquet tables with atomic multi-table commits.

A load writes three tables and a dashboard has six feeds, and readers must see all of them or none.
Plain Parquet folders cannot guarantee that, so every write goes to a new folder, and a small manifest
then lists the folders that make up each table:

    <location>/<table>/<write id>/[period=<date>/]part-*.parquet
    <location>/_manifests/<version>.json

Nothing is overwritten or deleted. An aborted job leaves all tables unchanged, and readers get snapshot
isolation. Writers use optimistic concurrency control: a job fails if another one commits first.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqgauge.functions.clock import HOUR, period_index, period_index_col
from reqgauge.schemas import to_ddl
from reqgauge.sources.filesystem import Folder, escape_glob

_MANIFEST_DIR = "_manifests"
_PERIOD_COLUMN = "period"
# Spark has no Parquet predicate pushdown for `timestamp_ntz`, so each row's hour is also stored as an integer.
_HOUR_COLUMN = "hour_number"

FOLDERS_PER_PARTITION = 4


def create_empty_df(spark: SparkSession, schema: dict[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .selectExpr(
            *[f"NULL::{dtype} AS `{column}`" for column, dtype in schema.items()]
        )
        .limit(0)
    )


class ConcurrentWriteError(RuntimeError):
    """Another job wrote to the tables after this one started. Nothing was committed; rerun the job."""


@dataclass(frozen=True)
class Table:
    """Table metadata: schema, partitioning and data folders.

    With a `time_column`, rows are partitioned by day, or by month if `monthly`; with a `bucket_column`, they are
    hash partitioned. `folders` maps each folder to its partition value, or to None if it is unpartitioned. `marks`
    are counters committed atomically with the data, such as the last allocated id. In an `ordered` table, file
    and row order is significant.
    """

    columns: dict[str, str]
    time_column: str | None = None
    monthly: bool = False
    bucket_column: str | None = None
    buckets: int = 1
    ordered: bool = False
    folders: dict[str, str | None] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def period(self) -> Column:
        """Return the partition expression. Dates are capped at year 9999 so they compare correctly as strings."""
        if self.time_column is None:
            return F.pmod(
                F.xxhash64(self.bucket_column or F.lit(0)), F.lit(self.buckets)
            ).alias(_PERIOD_COLUMN)
        day = F.least(
            F.col(self.time_column).cast("date"),
            F.lit(date.max.isoformat()).cast("date"),
        )
        return (F.trunc(day, "month") if self.monthly else day).alias(_PERIOD_COLUMN)

    def folders_between(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> list[str]:
        """Return the folders that may contain rows between `since` and `until`, inclusive."""
        start_date = (since or datetime.min).date()
        start = (start_date.replace(day=1) if self.monthly else start_date).isoformat()
        end = (until or datetime.max).date().isoformat()
        return [
            folder
            for folder, period in self.folders.items()
            if period is None or start <= period <= end
        ]

    def folders_holding(self, rows: DataFrame) -> list[str]:
        """Return the folders that may contain data for the partitions that `rows` belong to."""
        periods = {
            row[0]
            for row in rows.select(self.period().cast("string")).distinct().collect()
        }
        return [
            folder
            for folder, period in self.folders.items()
            if period in periods or (periods and period is None)
        ]

    def partitions(self) -> dict[str | None, list[str]]:
        """Group the folders by partition value."""
        folders = defaultdict(list)
        for folder, period in self.folders.items():
            folders[period].append(folder)
        return folders


class Snapshot:
    """A consistent view of the tables at one version."""

    def __init__(
        self, spark: SparkSession, root: Folder, version: int, tables: dict[str, Table]
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.tables = tables

    def read(
        self, name: str, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read a table, pruning partitions outside the time range and row groups that end before the hour of `since`."""
        table = self.tables[name]
        folders = (
            table.folders_between(since, until) if table.time_column else table.folders
        )
        if since is None:
            return self.read_folders(name, folders)
        df = self._scan({**table.columns, _HOUR_COLUMN: "bigint"}, folders)
        return df.filter(
            F.col(_HOUR_COLUMN).isNull()
            | (F.col(_HOUR_COLUMN) >= period_index(since, HOUR))
        ).drop(_HOUR_COLUMN)

    def read_folders(self, name: str, folders: Iterable[str]) -> DataFrame:
        return self._scan(self.tables[name].columns, folders)

    def _scan(self, schema: dict[str, str], folders: Iterable[str]) -> DataFrame:
        paths = [escape_glob(self.path_of(folder)) for folder in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(*paths)

    def path_of(self, folder: str) -> str:
        return folder if ":/" in folder else self.root / folder


class Transaction(Snapshot):
    """The next, uncommitted version of the tables. Different tables may be written concurrently."""

    def __init__(self, base: Snapshot):
        super().__init__(base.spark, base.root, base.version + 1, dict(base.tables))
        self.base = base

    def declare(self, name: str, table: Table) -> None:
        """Register a table if it does not already exist."""
        self.tables.setdefault(name, table)

    def append(self, name: str, rows: DataFrame, rebalance: bool = True) -> list[str]:
        """Append `rows` to a table and return the new folders.

        Rebalancing coalesces small partitions into one task and splits skewed partitions across several.
        """
        table = self.tables[name]
        target = f"{name}/{uuid.uuid4().hex}"
        rows = rows.selectExpr(
            *[
                f"CAST(`{column}` AS {dtype}) AS `{column}`"
                for column, dtype in table.columns.items()
            ]
        )
        if table.time_column or table.bucket_column:
            rows = rows.select("*", table.period())
            if rebalance:
                rows = rows.hint("rebalance", _PERIOD_COLUMN)
            if table.time_column:
                rows = rows.withColumn(
                    _HOUR_COLUMN, period_index_col(table.time_column, HOUR)
                ).sortWithinPartitions(_PERIOD_COLUMN, _HOUR_COLUMN)
            rows.write.partitionBy(_PERIOD_COLUMN).parquet(self.root / target)
            new_folders = {
                f"{target}/{entry}": entry.partition("=")[2]
                for entry in self.root.names(target)
            }
        else:
            rows.write.parquet(self.root / target)
            new_folders = {target: None}
        self.tables[name] = replace(table, folders={**table.folders, **new_folders})
        return list(new_folders)

    def attach(self, name: str, source: Snapshot) -> None:
        """Add the files of the same table in `source` by reference, without copying them."""
        table = self.tables[name]
        source_folders = {
            source.path_of(folder): period
            for folder, period in source.tables[name].folders.items()
        }
        self.tables[name] = replace(table, folders={**table.folders, **source_folders})

    def detach(self, name: str, folders: Iterable[str]) -> None:
        """Remove folders from a table's metadata. Their files are retained for readers of earlier versions."""
        table, removed = self.tables[name], set(folders)
        remaining = {
            folder: period
            for folder, period in table.folders.items()
            if folder not in removed
        }
        self.tables[name] = replace(table, folders=remaining)

    def replace_rows(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table with `rows`, which may be derived from the table itself."""
        self.detach(name, self.tables[name].folders)
        self.append(name, rows)

    def truncate(self, name: str) -> None:
        """Remove all rows from a table and reset its `marks`."""
        self.tables[name] = replace(self.tables[name], folders={}, marks={})

    def mark(self, name: str, **marks: int) -> None:
        table = self.tables[name]
        self.tables[name] = replace(table, marks={**table.marks, **marks})

    def merge_crowded(self, name: str) -> None:
        """Compact the smallest folders of each partition that exceeds `FOLDERS_PER_PARTITION`.

        This keeps manifest size and the cost of opening a table proportional to the number of days, not loads.
        """
        table = self.tables[name]
        fragmented = [
            folders
            for folders in table.partitions().values()
            if len(folders) > FOLDERS_PER_PARTITION
        ]
        folder_sizes = (
            {
                folder: Folder(self.spark, self.path_of(folder)).size()
                for folder in folders
            }
            for folders in fragmented
        )
        to_compact = [
            folder
            for sizes in folder_sizes
            for folder in _select_folders_to_compact(sizes)
        ]
        if to_compact:
            rows = self.read_folders(name, to_compact)
            self.detach(name, to_compact)
            self.append(name, rows if table.time_column else rows.hint("rebalance"))


def _select_folders_to_compact(sizes: dict[str, int]) -> list[str]:
    """Select folders to compact so that the remaining sizes grow geometrically and large ones are rarely rewritten."""
    remaining = sorted(sizes, key=sizes.get, reverse=True)
    size_ratio = (sum(sizes.values()) / max(sizes[remaining[-1]], 1)) ** (
        1 / FOLDERS_PER_PARTITION
    )
    to_compact = []
    while len(remaining) >= FOLDERS_PER_PARTITION or (
        remaining
        and sizes[remaining[-1]] <= size_ratio * sum(map(sizes.get, to_compact))
    ):
        to_compact.append(remaining.pop())
    return to_compact


class TableSet:
    """A set of versioned tables stored at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. A location with no commits has version 0 and no tables."""
        latest_file = self.root.last_name(f"{_MANIFEST_DIR}/*.json")
        if latest_file is None:
            return Snapshot(self.spark, self.root, 0, {})
        manifest = json.loads(self.root.read_text(f"{_MANIFEST_DIR}/{latest_file}"))
        tables = {name: Table(**metadata) for name, metadata in manifest.items()}
        return Snapshot(
            self.spark, self.root, int(latest_file.removesuffix(".json")), tables
        )

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def change(self, base: Snapshot | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits atomically when the block exits, or aborts if it raises.

        The transaction starts from `base`, which must still be the latest version at commit time.
        """
        base = base or self.snapshot()
        txn = Transaction(Snapshot(self.spark, self.root, base.version, base.tables))
        yield txn
        changed_tables = [
            name
            for name, table in txn.tables.items()
            if table != txn.base.tables.get(name)
        ]
        for name in changed_tables:
            txn.merge_crowded(name)
        if changed_tables:
            self._commit(txn)

    def _commit(self, txn: Transaction) -> None:
        temp_path = f"{_MANIFEST_DIR}/.draft-{uuid.uuid4().hex}"
        self.root.write_text(
            temp_path,
            json.dumps({name: asdict(table) for name, table in txn.tables.items()}),
        )
        has_conflict = self.snapshot().version >= txn.version
        if has_conflict or not self.root.rename(
            temp_path, f"{_MANIFEST_DIR}/{txn.version:012d}.json"
        ):
            raise ConcurrentWriteError(
                f"Another job has written to {self.root.location}"
            )
