"""Detect caller retries after server errors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqgauge.functions.clock import SECOND, truncate_to_period
from reqgauge.operators.skew import prepare_for_skew_join
from reqgauge.schemas import SERVER_ERROR

_RETRY_KEYS = ("ip", "endpoint")
_GAPS_PER_SLICE = 20


def retry_chains(logs: DataFrame, max_gap: timedelta = 30 * SECOND) -> DataFrame:
    """Return one row per retried request, with its attempt count and final status.

    A request is a retry if the same caller's previous request to the endpoint failed at most `max_gap`
    earlier. A gateway may send a large share of all traffic to one endpoint, so to limit skew, chains are
    first built within short time slices, and only partial chains at slice boundaries are then merged.
    """
    slice_length = max_gap * _GAPS_PER_SLICE
    attempts = _init_retry_chains(_filter_retry_candidates(logs, max_gap)).withColumn(
        "slice", truncate_to_period("started_at", slice_length)
    )
    slice_window = Window.partitionBy(*_RETRY_KEYS, "slice").orderBy("started_at")
    offset = F.col("started_at") - F.col("slice")
    at_start = F.lag("started_at").over(slice_window).isNull() & (
        offset <= F.lit(max_gap)
    )
    at_end = F.lead("started_at").over(slice_window).isNull() & (
        offset >= F.lit(slice_length - max_gap)
    )
    chains = _merge_retry_chains(
        attempts.withColumn("at_edge", at_start | at_end), "slice", max_gap
    )

    # Chains at slice boundaries (at most two per slice) share one group; every other chain gets its own group.
    at_edge = F.col("at_edge")
    chains = chains.filter(at_edge | (F.col("attempts") > 1)).withColumn(
        "alone", F.when(~at_edge, F.col("started_at"))
    )
    return (
        _merge_retry_chains(chains, "alone", max_gap)
        .filter(F.col("attempts") > 1)
        .select(
            "first_id",
            *_RETRY_KEYS,
            "started_at",
            "attempts",
            "final_status",
            "execution_ms",
        )
    )


def _filter_retry_candidates(logs: DataFrame, max_gap: timedelta) -> DataFrame:
    """Keep requests whose caller and endpoint had a server error in the same or previous `max_gap` period.

    This covers every request that can be in a chain, including any between an error and its retry, so the window
    functions can skip the rest. Joining on a hash keeps the join cheap; a collision only retains an extra row.
    """
    bucketed = logs.withColumn("period", truncate_to_period("request_time", max_gap))
    key, next_key = (
        F.xxhash64(*_RETRY_KEYS, start)
        for start in (F.col("period"), F.col("period") + F.lit(max_gap))
    )
    error_keys = bucketed.filter(F.col("status") == SERVER_ERROR).select(
        F.explode(F.array(key, next_key)).alias("near")
    )
    return bucketed.join(
        prepare_for_skew_join(error_keys.distinct()), key == F.col("near"), "left_semi"
    )


def _init_retry_chains(logs: DataFrame) -> DataFrame:
    """Convert each request to a single-attempt chain, deduplicating requests by keeping the smallest id."""
    return logs.groupBy(*_RETRY_KEYS, F.col("request_time").alias("started_at")).agg(
        F.min("id").alias("first_id"),
        F.col("request_time").alias("ended_at"),
        F.lit(1).alias("attempts"),
        F.min_by("status", "id").alias("final_status"),
        F.min_by("execution_time", "id").alias("execution_ms"),
    )


def _merge_retry_chains(
    chains: DataFrame, group_column: str, max_gap: timedelta
) -> DataFrame:
    """Merge each chain into the previous chain in its group if it starts with a retry of that chain."""
    group_window = Window.partitionBy(*_RETRY_KEYS, group_column).orderBy("started_at")
    after_error = F.lag("final_status").over(group_window).eqNullSafe(SERVER_ERROR)
    within_gap = F.col("started_at") <= F.lag("ended_at").over(group_window) + F.lit(
        max_gap
    )
    return (
        chains.withColumn("is_new", ~(after_error & within_gap))
        .withColumn("chain", F.count_if("is_new").over(group_window))
        .groupBy(*_RETRY_KEYS, group_column, "chain")
        .agg(
            F.min_by("first_id", "started_at").alias("first_id"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("attempts").alias("attempts"),
            F.max_by("final_status", "started_at").alias("final_status"),
            F.sum("execution_ms").alias("execution_ms"),
            F.max("at_edge").alias("at_edge"),
        )
    )
