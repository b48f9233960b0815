"""ETL load monitoring: freshness, completeness and duplicate load detection."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqgauge.functions.clock import MINUTE, SECOND, timestamp_lit, elapsed
from reqgauge.functions.exact import WIDE_DECIMAL, percentage, rounded_ratio, wide_sum
from reqgauge.functions.rules import first_match_column, first_match_with_recommendation
from reqgauge.operators.percentiles import percentile, with_cumulative_counts
from reqgauge.operators.requests import union_live_and_archived
from reqgauge.operators.skew import skew_aware_join, prepare_for_skew_join
from reqgauge.schemas import REQUEST_SCHEMA
from reqgauge.scratch import checkpointed

ON_TIME_MINUTES = 15
CRITICAL_MINUTES = 60

_RECORDED_COUNTS = ("total_rows", "inserted_rows", "rejected_rows")


def etl_run_quality(runs: DataFrame) -> DataFrame:
    """Return the inserted and rejected percentages of each recorded ETL run, newest first."""
    return runs.select(
        "run_id",
        "source_type",
        *_RECORDED_COUNTS,
        percentage(
            f"inserted_rows::{WIDE_DECIMAL}", f"total_rows::{WIDE_DECIMAL}"
        ).alias("inserted_pct"),
        percentage(
            f"rejected_rows::{WIDE_DECIMAL}", f"total_rows::{WIDE_DECIMAL}"
        ).alias("rejected_pct"),
        "load_time",
    ).orderBy(F.desc("load_time"), "run_id")


def etl_freshness(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Return the minutes from the latest load to `as_of`, or null if there are no loads."""
    load_age = runs.agg(
        elapsed(F.max("load_time"), timestamp_lit(as_of), SECOND).alias("seconds")
    )
    return load_age.select(
        rounded_ratio("seconds", "60").alias("minutes_since_last_load")
    )


def etl_delay(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Classify the load status at `as_of` as healthy, delayed or critically delayed."""
    delay = F.col("etl_delay_minutes")
    status_columns = first_match_with_recommendation(
        ("load_status", "recommended_fix"),
        (delay.isNull(), "NO_RUN_HISTORY"),
        (delay <= ON_TIME_MINUTES, "HEALTHY"),
        (delay <= CRITICAL_MINUTES, "DELAYED"),
        otherwise=["CRITICAL_DELAY"],
    )
    latest = F.max("load_time")
    return runs.agg(
        latest.alias("last_etl_run_time"),
        elapsed(latest, timestamp_lit(as_of), MINUTE).alias("etl_delay_minutes"),
    ).select("*", *status_columns)


def ingestion_lag(logs: DataFrame) -> DataFrame:
    """Summarize ingestion lag per ingest date and count requests that are future-dated due to clock skew."""
    lag = F.col("lag")
    request_time = F.col("request_time")
    ingested_at = F.col("ingested_at")
    histogram = logs.groupBy(
        ingested_at.cast("date").alias("ingest_date"),
        elapsed(request_time, ingested_at, MINUTE).alias("lag"),
    ).agg(
        F.count("*").alias("count"),
        F.count_if(request_time > ingested_at).alias("future"),
    )

    def count_requests_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        with_cumulative_counts(histogram, ["ingest_date"], "lag")
        .groupBy("ingest_date")
        .agg(
            F.sum("count").alias("total_requests"),
            F.sum("future").alias("future_requests"),
            count_requests_if(
                (lag > ON_TIME_MINUTES) & (lag <= CRITICAL_MINUTES)
            ).alias("delayed_requests"),
            count_requests_if(lag > CRITICAL_MINUTES).alias("critical_requests"),
            percentile("lag", 95).alias("p95_lag_minutes"),
            F.max(lag).alias("max_lag_minutes"),
        )
    )


def run_reconciliation(
    runs: DataFrame, logs: DataFrame, archive: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Reconcile each run's recorded counts against the rows actually stored, and add a `verdict` column."""

    def count_rows_per_run(df: DataFrame, alias: str) -> DataFrame:
        run_id = F.col("etl_run_id")
        return (
            df.filter(run_id.isNotNull())
            .groupBy(run_id.alias("run_id"))
            .agg(F.count("*").alias(alias))
        )

    total, inserted, rejected = map(F.col, _RECORDED_COUNTS)
    verdict = first_match_column(
        "verdict",
        (total.isNull(), "unrecorded"),
        (total - inserted != rejected, "inconsistent_record"),
        (
            (F.col("stored_logs") != inserted) | (F.col("stored_rejects") != rejected),
            "count_mismatch",
        ),
        otherwise="ok",
    )
    return (
        runs.select("run_id", *_RECORDED_COUNTS)
        .join(
            count_rows_per_run(union_live_and_archived(logs, archive), "stored_logs"),
            "run_id",
            "full",
        )
        .join(count_rows_per_run(rejects, "stored_rejects"), "run_id", "full")
        .fillna(0, ["stored_logs", "stored_rejects"])
        .select("*", verdict)
    )


def duplicate_loads(logs: DataFrame) -> DataFrame:
    """Return runs that contain exactly the same requests as an earlier run, with the original run's id.

    An order-independent checksum identifies candidate duplicates. Only their requests are shuffled, to compare
    each run with the earliest run sharing its checksum. Mismatched runs are then compared among themselves.
    """
    requests = logs.filter(F.col("etl_run_id").isNotNull())
    runs = (
        requests.withColumn("digest", _digest())
        .groupBy("etl_run_id")
        .agg(
            F.count("*").alias("duplicate_rows"),
            wide_sum("digest", bits=64).alias("checksum"),
            F.min("id").alias("first_id"),
            F.min("ingested_at").alias("loaded_at"),
        )
    )
    confirmed, pending = [], checkpointed(runs)
    while not confirmed or not pending.isEmpty():
        candidates = checkpointed(_find_duplicate_candidates(pending))
        compared = checkpointed(
            candidates.join(
                _find_mismatched_runs(requests, candidates), "etl_run_id", "left"
            )
        )
        confirmed.append(
            compared.filter(
                F.col("differs").isNull()
                & (F.col("etl_run_id") != F.col("original_run_id"))
            )
        )
        pending = compared.filter("differs").select(*pending.columns)
    return reduce(DataFrame.union, confirmed).select(
        "etl_run_id", "original_run_id", "duplicate_rows", "loaded_at"
    )


def _digest() -> Column:
    # xxhash64 skips nulls, so the flag distinguishes a null `rows_scanned` from a null `joins_count`.
    return F.xxhash64(*REQUEST_SCHEMA, F.col("rows_scanned").isNull())


def _find_duplicate_candidates(runs: DataFrame) -> DataFrame:
    """Return runs that share a row count and checksum with another run, with the earliest matching run's id."""
    signature = ["duplicate_rows", "checksum"]
    candidate_groups = (
        runs.groupBy(*signature)
        .agg(
            F.min_by("etl_run_id", "first_id").alias("original_run_id"),
            F.count("*").alias("runs"),
        )
        .filter(F.col("runs") > 1)
    )
    return runs.join(prepare_for_skew_join(candidate_groups.drop("runs")), signature)


def _find_mismatched_runs(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return candidates whose per-request counts differ from their original run's. Assumes equal row counts."""
    counts = (
        skew_aware_join(requests, candidates, "etl_run_id", weight="duplicate_rows")
        .groupBy(
            "etl_run_id", "original_run_id", F.struct(*REQUEST_SCHEMA).alias("request")
        )
        .count()
    )
    is_original = F.col("etl_run_id") == F.col("original_run_id")
    candidate_counts = counts.filter(~is_original)
    original_counts = counts.filter(is_original)
    unmatched = candidate_counts.join(
        original_counts, ["original_run_id", "request", "count"], "left_anti"
    )
    return unmatched.select("etl_run_id", F.lit(True).alias("differs")).distinct()
