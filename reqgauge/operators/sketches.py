"""Approximate metrics from small mergeable sketches, for cases where exact results would shuffle too much data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqgauge.functions.clock import request_date
from reqgauge.operators.percentiles import (
    PERCENTILES,
    percentile,
    with_cumulative_counts,
)
from reqgauge.schemas import SERVER_ERROR

# Each latency bucket is 2% wider than the last, so its midpoint is within 1% of every value in it and
# 1,087 buckets cover all 32-bit latencies (Masson, Rim and Lee: "DDSketch", 2019).
_BUCKET_GROWTH = 1.02
_ZERO_BUCKET = -1

_MERGE_TASKS = 256


def approx_latency_percentiles(logs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate median, P95 and P99 latency per endpoint in one shuffle, with rank error at most 1/`accuracy`."""
    estimates = F.percentile_approx(
        "execution_time", [percent / 100 for percent in PERCENTILES], accuracy
    )
    return logs.groupBy("endpoint").agg(
        F.count("*").alias("total_requests"),
        *[
            estimates[i].alias(f"p{percent}_ms")
            for i, percent in enumerate(PERCENTILES)
        ],
    )


def latency_summaries(logs: DataFrame) -> DataFrame:
    """Build one bounded-size summary per endpoint and date: a map from latency bucket to request count."""
    ms = F.col("execution_time")
    bucket = (
        F.when(ms > 0, F.ceil(F.log(ms) / math.log(_BUCKET_GROWTH)))
        .otherwise(_ZERO_BUCKET)
        .cast("int")
    )
    return _pack_bucket_counts(
        logs.groupBy(request_date(), "endpoint", bucket.alias("bucket")).count()
    )


def merge_latency_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries that share an endpoint and date, with no loss of accuracy."""
    return _pack_bucket_counts(
        _sum_bucket_counts(summaries, "request_date", "endpoint")
    )


def weekly_percentiles(summaries: DataFrame) -> DataFrame:
    """Estimate P95 and P99 latency per endpoint and week to within 1%, using only `latency_summaries` output."""
    counts = _sum_bucket_counts(
        summaries, "endpoint", F.trunc("request_date", "week").alias("week_start")
    )
    return (
        with_cumulative_counts(counts, ["endpoint", "week_start"], "bucket")
        .groupBy("endpoint", "week_start")
        .agg(
            F.sum("count").alias("total_requests"),
            *[
                _bucket_midpoint(percentile("bucket", percent)).alias(f"p{percent}_ms")
                for percent in (95, 99)
            ],
        )
    )


def _pack_bucket_counts(counts: DataFrame) -> DataFrame:
    buckets = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("bucket", "count")))
    )
    return counts.groupBy("request_date", "endpoint").agg(
        buckets.alias("latency_buckets")
    )


def _sum_bucket_counts(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    exploded = summaries.select(
        "*", F.explode("latency_buckets").alias("bucket", "count")
    )
    return exploded.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def _bucket_midpoint(bucket: Column) -> Column:
    return F.when(bucket == _ZERO_BUCKET, 0.0).otherwise(
        F.pow(_BUCKET_GROWTH, bucket) * 2 / (_BUCKET_GROWTH + 1)
    )


def approx_distinct_clients(logs: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct clients per date: for that day, with a server error, and over the trailing seven days.

    HyperLogLog sketches with 2^`precision` registers (0.8% standard error at 14) are built once per date;
    the rolling week merges seven of them instead of rescanning the requests.
    """
    client = F.nullif("ip", F.lit(""))
    daily = logs.groupBy(request_date()).agg(
        F.count("*").alias("total_requests"),
        F.hll_sketch_agg(client, precision).alias("clients"),
        F.hll_sketch_agg(
            F.when(F.col("status") == SERVER_ERROR, client), precision
        ).alias("failed"),
    )

    def get_same_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("days_later") == 0, value))

    return (
        daily.withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("request_date", "days_later").alias("request_date"))
        .agg(
            get_same_day_value(F.col("total_requests")).alias("total_requests"),
            get_same_day_value(F.hll_sketch_estimate("clients")).alias("daily_clients"),
            get_same_day_value(F.hll_sketch_estimate("failed")).alias("error_clients"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("weekly_clients"),
        )
        .filter(F.col("total_requests").isNotNull())
    )


def approx_heavy_callers(logs: DataFrame, inverse_threshold: int = 1000) -> DataFrame:
    """Find heavy hitters in one scan: (caller, endpoint) pairs with at least 1/`inverse_threshold` of all requests.

    A frequent-items sketch tracking 10 * `inverse_threshold` pairs has an error below a quarter of the threshold,
    so every pair that reaches the threshold is reported, and none below half of it. Only sketches are shuffled,
    and they are merged in two stages so that no task receives one from every input split.
    """
    max_tracked = F.lit(10 * inverse_threshold)
    pair_key = F.concat(F.length("ip").cast("string"), F.lit(":"), "ip", "endpoint")
    merged = (
        logs.groupBy(F.spark_partition_id() % _MERGE_TASKS)
        .agg(
            F.count("*").alias("requests"),
            F.call_function("approx_top_k_accumulate", pair_key, max_tracked).alias(
                "sketch"
            ),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.sum("requests").alias("all_requests"),
            F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_threshold)
    )
    ip_length, ip_and_endpoint = (F.split("item", ":", 2)[i] for i in (0, 1))
    return (
        merged.select("all_requests", F.inline(frequent_items))
        .filter(F.col("count") * (4 * inverse_threshold) >= F.col("all_requests") * 3)
        .select(
            F.left(ip_and_endpoint, ip_length.cast("int")).alias("ip"),
            F.substr(ip_and_endpoint, ip_length.cast("int") + 1).alias("endpoint"),
            F.col("count").alias("estimated_requests"),
            "all_requests",
        )
    )
