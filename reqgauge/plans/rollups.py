"""Rollup tables that are updated incrementally per batch and retained after the raw requests are deleted."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqgauge.functions.clock import request_date
from reqgauge.operators.sketches import latency_summaries, merge_latency_summaries
from reqgauge.operators.totals import HEALTH_SUMS, rollup_agg_exprs, aggregate_totals
from reqgauge.session import cached
from reqgauge.sources.tableset import Transaction, Table, TableSet

DAILY_ROLLUP_TABLE = "daily_rollup"
LATENCY_SUMMARIES_TABLE = "latency_summaries"

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


def merge_into(
    txn: Transaction, table_name: str, updates_df: DataFrame, combine: CombineFn
) -> None:
    """Overwrite the partitions affected by `updates_df` with `combine(existing_df, updates_df)`.

    Other partitions are neither read nor written.
    """
    table = txn.tables[table_name]
    if not table.folders:
        txn.append(table_name, updates_df)
        return
    with cached(updates_df):
        affected_folders = table.folders_holding(updates_df)
        existing_df = txn.read_folders(table_name, affected_folders)
        txn.detach(table_name, affected_folders)
        txn.append(table_name, combine(existing_df, updates_df))


def _merge_batch(
    location: str,
    table_name: str,
    batch: int,
    summary_df: DataFrame,
    combine: CombineFn,
) -> bool:
    with TableSet(summary_df.sparkSession, location).change() as txn:
        txn.declare(
            table_name, Table(dict(summary_df.dtypes), time_column="request_date")
        )
        # Track merged batch numbers as contiguous ranges (first -> last) to keep `marks` small.
        merged_ranges = {
            int(first): last for first, last in txn.tables[table_name].marks.items()
        }
        if any(first <= batch <= last for first, last in merged_ranges.items()):
            return False
        merge_into(txn, table_name, summary_df, combine)
        range_start = next(
            (first for first, last in merged_ranges.items() if last == batch - 1), batch
        )
        merged_ranges[range_start] = merged_ranges.pop(batch + 1, batch)
        txn.tables[table_name] = replace(
            txn.tables[table_name],
            marks={str(first): last for first, last in merged_ranges.items()},
        )
        return True


def update_daily_rollup(requests: DataFrame, location: str, batch: int) -> bool:
    """Merge a numbered batch of new requests into the rollup by date and endpoint at `location`.

    Late-arriving requests update their original request date. The batch number is committed with the totals,
    so the merge is idempotent. Returns True if the batch was new, or False if it had already been merged.
    """
    group_keys = ("request_date", "endpoint")

    def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates_df)
            .groupBy(*group_keys)
            .agg(*rollup_agg_exprs(updates_df), F.max("last_batch").alias("last_batch"))
        )

    summary_df = aggregate_totals(requests, request_date(), "endpoint").select(
        *group_keys, *HEALTH_SUMS, "max_ms", F.lit(batch).alias("last_batch")
    )
    return _merge_batch(location, DAILY_ROLLUP_TABLE, batch, summary_df, merge_totals)


def update_latency_summaries(requests: DataFrame, location: str, batch: int) -> bool:
    """Merge a batch into the compact latency summaries used for weekly percentiles. See `update_daily_rollup`."""

    def merge_summaries(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return merge_latency_summaries(existing_df.unionByName(updates_df))

    return _merge_batch(
        location,
        LATENCY_SUMMARIES_TABLE,
        batch,
        latency_summaries(requests),
        merge_summaries,
    )
