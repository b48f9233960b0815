"""Helpers for many-to-one joins on skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With keys of at most 255 characters and a few numeric columns, the broadcast is several megabytes.
MAX_BROADCAST_ROWS = 50_000


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    weight: str,
    limit: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join `df` with `lookup`, whose `weight` column holds each key's row count in `df`.

    A lookup table of up to `limit` rows is broadcast. For a larger one, only the `limit` hottest keys are broadcast,
    so their rows avoid a shuffle; the rest are shuffled, and none of those keys has over 1/`limit` of the rows.
    `lookup` is read several times, so it should be checkpointed.
    """
    if lookup.count() <= limit:
        return df.join(F.broadcast(lookup.drop(weight)), key)
    hot_keys = F.broadcast(
        lookup.orderBy(F.desc(weight), key).limit(limit).drop(weight)
    )
    return df.join(hot_keys, key).union(
        df.join(hot_keys, key, "left_anti").join(lookup.drop(weight), key)
    )


def prepare_for_skew_join(aggregate: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping keys with potentially skewed data.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. An aggregate is already
    partitioned by its keys and would not be shuffled again, so the hint discards that partitioning.
    """
    return aggregate.hint("rebalance")
