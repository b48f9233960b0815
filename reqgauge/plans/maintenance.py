"""Small-file compaction and unused-folder detection for a store, summary or report folder."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from reqgauge.session import concurrently
from reqgauge.sources.filesystem import list_files, relative_path, strip_scheme_and_host
from reqgauge.sources.tableset import Transaction, ConcurrentWriteError, TableSet

TARGET_FILE_BYTES = 128 << 20


def compact(
    spark: SparkSession,
    location: str,
    target_bytes: int = TARGET_FILE_BYTES,
    restarts: int = 5,
) -> dict[str, int]:
    """Compact small files until each partition has at most one below half of `target_bytes`. Rows are unchanged.

    Published reports and folders without small files are skipped, and attached exports are rewritten into
    partitions. Each pass commits atomically. If a load commits concurrently, the partitions it changed are
    compacted again, up to `restarts` times. Returns the number of folders replaced per table;
    `unused_folders` lists them.
    """
    return compact_tables(TableSet(spark, location), target_bytes, restarts)


def compact_tables(
    tables: TableSet, target_bytes: int = TARGET_FILE_BYTES, restarts: int = 5
) -> dict[str, int]:
    """Compact an already open table set. See `compact`."""
    replaced_counts = Counter()
    previous_layouts = None
    failed_change = None
    # Folders are immutable once written, so their sizes can be cached across passes.
    sizes = {}
    while True:
        try:
            with tables.change() as change:
                if failed_change:
                    _reuse_compacted_partitions(change, failed_change)
                table_names = [
                    name for name, table in change.tables.items() if not table.ordered
                ]
                new_folders = [
                    folder
                    for name in table_names
                    for folder in change.tables[name].folders
                    if folder not in sizes
                ]
                sizes |= _get_folder_sizes(change, new_folders, target_bytes)
                compaction_tasks = [
                    partial(_compact_small_files, change, name, sizes, target_bytes)
                    for name in table_names
                ]
                layouts = concurrently(tables.spark, compaction_tasks)
        except ConcurrentWriteError:
            if not restarts:
                raise
            restarts, failed_change = restarts - 1, change
            continue
        for name, table in change.base.tables.items():
            replaced_counts[name] += len(
                table.folders.keys() - change.tables[name].folders.keys()
            )
        # Better compression after compaction can produce small files again, which requires another pass.
        if not any(layouts) or layouts == previous_layouts:
            return dict(+replaced_counts)
        previous_layouts, failed_change = layouts, None


def _reuse_compacted_partitions(
    change: Transaction, failed_change: Transaction
) -> None:
    """Reuse the output of a pass that hit a write conflict, for partitions that no other job has since modified."""
    for name, base_table in failed_change.base.tables.items():
        compacted_table, table = failed_change.tables[name], change.tables[name]
        changed_partitions = {
            period for _, period in base_table.folders.items() ^ table.folders.items()
        }
        # Rows from an unpartitioned folder can end up in any partition, so reuse is all-or-nothing for such a table.
        if changed_partitions and None in base_table.partitions():
            continue
        reusable_folders = {
            folder: period
            for folder, period in compacted_table.folders.items()
            if period not in changed_partitions
        }
        current_folders = {
            folder: period
            for folder, period in table.folders.items()
            if period in changed_partitions
        }
        change.tables[name] = replace(table, folders=reusable_folders | current_folders)


def _compact_small_files(
    change: Transaction, name: str, sizes: dict[str, Row], target_bytes: int
) -> dict[str | None, int]:
    """Rewrite the partitions that need compaction and return the target file count for each."""
    table = change.tables[name]
    partitions = table.partitions()
    if table.time_column and None in partitions:
        change.detach(name, partitions[None])
        change.append(name, change.read_folders(name, partitions[None]))
        return {None: 0}

    folders_to_compact, layout = [], {}
    for period, folders in partitions.items():
        small_file_folders = [folder for folder in folders if sizes[folder].small_files]
        if sum(sizes[folder].small_files for folder in small_file_folders) > 1:
            folders_to_compact += small_file_folders
            layout[period or "0"] = max(
                1,
                sum(sizes[folder].bytes for folder in small_file_folders)
                // target_bytes,
            )
    if folders_to_compact:
        *first_file_ids, n_files = accumulate(layout.values(), initial=0)
        plan = pa.table(
            {
                "planned": list(layout),
                "first_file": first_file_ids,
                "n_files": list(layout.values()),
            }
        )
        join_condition = table.period().cast("string") == F.col("planned")
        df = change.read_folders(name, folders_to_compact).join(
            F.broadcast(change.spark.createDataFrame(plan)), join_condition
        )
        file_id = F.col("first_file") + F.pmod(F.xxhash64(*table.columns), "n_files")
        change.detach(name, folders_to_compact)
        change.append(
            name, df.repartitionById(n_files, file_id.cast("int")), rebalance=False
        )
    return layout


def _get_folder_sizes(
    change: Transaction, folders: list[str], target_bytes: int
) -> dict[str, Row]:
    """Return the total `bytes` and `small_files` count for each folder. An attached file counts as a folder."""
    paths = {folder: change.path_of(folder) for folder in folders}
    if not paths:
        return {}
    folder_lookup = pa.table(
        {
            "folder": list(paths),
            "path": [strip_scheme_and_host(path)[1:] for path in paths.values()],
        }
    )
    path = relative_path("url", "")
    size = F.col("size")
    file_or_parent_path = F.explode(
        F.array(path, F.regexp_replace(path, "/[^/]*$", ""))
    )
    sizes_df = (
        list_files(change.spark, *paths.values())
        .withColumn("path", file_or_parent_path)
        .join(change.spark.createDataFrame(folder_lookup), "path", "right")
        .groupBy("folder")
        .agg(
            F.sum(size).alias("bytes"),
            F.count_if((size > 0) & (2 * size < target_bytes)).alias("small_files"),
        )
    )
    return {row.folder: row for row in sizes_df.collect()}


def unused_folders(spark: SparkSession, location: str) -> list[str]:
    """List the data folders that no table references: dropped partitions, replaced versions and uncommitted writes.

    Nothing is deleted; remove them with the storage system's own tools. Call this only when no job is running,
    because an in-progress write is not referenced yet and a reader may still be using an older snapshot.
    """
    snapshot = TableSet(spark, location).snapshot()
    root, unused_paths = snapshot.root, []
    for name, table in snapshot.tables.items():
        write_dirs = (
            [f"{name}/{entry}" for entry in root.names(name)]
            if root.exists(name)
            else []
        )
        referenced_dirs = {
            folder.rpartition("/")[0]
            for folder, period in table.folders.items()
            if period
        }
        for write_dir in write_dirs:
            candidates = (
                [f"{write_dir}/{entry}" for entry in root.names(write_dir)]
                if write_dir in referenced_dirs
                else [write_dir]
            )
            unused_paths += [
                root / candidate
                for candidate in candidates
                if candidate not in table.folders
            ]
    return unused_paths
