"""Request-level detail for debugging findings and alerts."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from functools import reduce
from heapq import nlargest
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqgauge.functions.advice import RECOMMENDATIONS
from reqgauge.functions.clock import HOUR, MICROSECOND, MINUTE, period_index_col
from reqgauge.functions.exact import integer_divide
from reqgauge.functions.measures import (
    AVG_SECONDS,
    BREACH_RATE,
    ERROR_RATE,
    breaches_sla,
    rounded,
)
from reqgauge.functions.rules import VERY_SLOW_MS
from reqgauge.operators.skew import prepare_for_skew_join
from reqgauge.operators.totals import rollup_agg_exprs, request_agg_exprs

_TICKS_PER_MINUTE = MINUTE // MICROSECOND
_MEASURES = ("execution_time", "rows_scanned", "joins_count")
_BUCKETS_PER_RANK = 10
_ID_RANGE = Decimal(2**64)


def peak_aggregates() -> list[Column]:
    """Return the max aggregations required by `filter_top_k_candidates`."""
    return [F.max(name).alias(f"peak_{name}") for name in _MEASURES]


def filter_top_k_candidates(
    logs: DataFrame, group_peaks: DataFrame, k: int = 200
) -> DataFrame:
    """Keep requests that could be in the top `k` by any measure, given `peak_aggregates` over any grouping of `logs`.

    The `k` highest peaks come from `k` distinct requests, so any request below all of them can be pruned. Groups
    are first merged into a fixed number of buckets, whose peaks give nearly as tight a bound.
    """
    buckets = group_peaks.groupBy(
        F.monotonically_increasing_id() % (_BUCKETS_PER_RANK * k)
    )
    peak_rows = buckets.agg(
        *[F.max(f"peak_{name}").alias(name) for name in _MEASURES]
    ).collect()
    top_k = {
        name: nlargest(k, (row[name] for row in peak_rows if row[name] is not None))
        for name in _MEASURES
    }
    filters = [
        F.col(name) >= min(vals) if len(vals) == k else F.col(name).isNotNull()
        for name, vals in top_k.items()
    ]
    return logs.filter(reduce(or_, filters))


def _top_k_requests(
    candidates: DataFrame, sort_cols: list[str], k: int, problem: str, cause: str
) -> DataFrame:
    """Return the top `k` requests by `sort_cols`. Each task keeps its own top `k`, avoiding a global sort."""
    return (
        candidates.orderBy(*map(F.desc, sort_cols), "id")
        .limit(k)
        .select(
            "id",
            "endpoint",
            "status",
            "request_time",
            (F.col("execution_time") / 1000).alias("execution_time_sec"),
            "rows_scanned",
            "joins_count",
            F.lit(problem).alias("problem"),
            F.lit(cause).alias("cause"),
            F.lit(RECOMMENDATIONS[problem]).alias("recommended_solution"),
        )
    )


def slow_requests(
    logs: DataFrame, over_ms: int = VERY_SLOW_MS, k: int = 200
) -> DataFrame:
    """Return the `k` slowest requests with an execution time above `over_ms`."""
    candidates = logs.filter(F.col("execution_time") > over_ms)
    return _top_k_requests(
        candidates, ["execution_time"], k, "Slow query", "High execution time"
    )


def high_scan_requests(
    logs: DataFrame, min_rows: int = 5000, k: int = 200
) -> DataFrame:
    """Return the top `k` requests by database rows scanned, among those that scanned at least `min_rows`."""
    candidates = logs.filter(F.col("rows_scanned") >= min_rows)
    return _top_k_requests(
        candidates,
        ["rows_scanned", "execution_time"],
        k,
        "High load query",
        "rows_scanned high",
    )


def join_heavy_requests(
    logs: DataFrame, over_joins: int = 2, k: int = 200
) -> DataFrame:
    """Return the top `k` requests by database join count, among those with more than `over_joins` joins."""
    candidates = logs.filter(F.col("joins_count") > over_joins)
    return _top_k_requests(
        candidates,
        ["joins_count", "execution_time"],
        k,
        "Complex query",
        f"joins_count > {over_joins}",
    )


def slowest_requests_per_endpoint(logs: DataFrame, k: int = 5) -> DataFrame:
    """Return each endpoint's `k` slowest SLA-breaching requests, along with its total breach count.

    The count is joined rather than computed in the window: when the rank is the only window expression, Spark
    applies the limit before the shuffle, so each task emits at most `k` rows even for a high-traffic endpoint.
    """
    breaches = logs.filter(breaches_sla())
    breach_counts = breaches.groupBy("endpoint").agg(
        F.count("*").alias("endpoint_breaches")
    )
    rank = F.row_number().over(
        Window.partitionBy("endpoint").orderBy(F.desc("execution_time"), "id")
    )
    detail_cols = (
        "id",
        "status",
        "request_time",
        "execution_time",
        "rows_scanned",
        "joins_count",
    )
    slowest = breaches.select("endpoint", rank.alias("slow_rank"), *detail_cols).filter(
        F.col("slow_rank") <= k
    )
    return slowest.join(breach_counts, "endpoint")


def alert_evidence(
    alerts: DataFrame, logs: DataFrame, window: timedelta = HOUR
) -> DataFrame:
    """Return traffic metrics and the slowest request in the `window` before each alert (both bounds inclusive).

    An alert with a null endpoint covers all endpoints. To avoid joining requests to alerts, time is sliced at
    every minute and window boundary, requests are pre-aggregated per slice, and slices are rolled up per alert.
    """
    alert_minutes = _explode_alert_minutes(alerts, window)
    slice_totals = _time_slice_totals(logs, alert_minutes)
    slice_in_window = (
        F.col("endpoint").eqNullSafe(F.col("scope"))
        & (F.col("minute") == integer_divide(F.col("piece"), _TICKS_PER_MINUTE))
        & F.col("piece").between(F.col("first_tick"), F.col("last_tick"))
    )
    window_totals = (
        alert_minutes.join(slice_totals, slice_in_window)
        .groupBy("scope", F.col("alert_time").alias("until"))
        .agg(*rollup_agg_exprs(slice_totals), F.min("slowest").alias("slowest"))
    )
    join_condition = F.col("endpoint").eqNullSafe(F.col("scope")) & (
        F.col("alert_time") == F.col("until")
    )
    return alerts.join(window_totals, join_condition, "left").select(
        "alert_id",
        F.zeroifnull("total_requests").alias("total_requests"),
        *rounded(ERROR_RATE, AVG_SECONDS, BREACH_RATE),
        (F.pmod(F.col("slowest") + _ID_RANGE / 2, F.lit(_ID_RANGE)) - _ID_RANGE / 2)
        .cast("long")
        .alias("slowest_id"),
    )


def _explode_alert_minutes(alerts: DataFrame, window: timedelta) -> DataFrame:
    """Return one row per distinct alert window and clock minute that it overlaps. A tick is a microsecond."""
    last_tick = period_index_col("alert_time", MICROSECOND)
    minutes = F.sequence(
        *[
            integer_divide(F.col(bound), _TICKS_PER_MINUTE)
            for bound in ("first_tick", "last_tick")
        ]
    )
    return (
        alerts.filter(F.col("alert_time").isNotNull())
        .select("endpoint", "alert_time")
        .distinct()
        .withColumns(
            {"first_tick": last_tick - window // MICROSECOND, "last_tick": last_tick}
        )
        .withColumn("minute", F.explode(minutes))
    )


def _time_slice_totals(logs: DataFrame, alert_minutes: DataFrame) -> DataFrame:
    """Aggregate requests per time slice for each alerted endpoint, and across all endpoints (null `scope`)."""
    minute_start = F.col("minute") * _TICKS_PER_MINUTE
    minute_end = (F.col("minute") + 1) * _TICKS_PER_MINUTE
    start = F.greatest("first_tick", minute_start)
    end = F.least(F.col("last_tick") + 1, minute_end)
    boundaries = alert_minutes.select(
        "minute", F.explode(F.array(start, end)).alias("cut")
    )
    boundaries_by_minute = boundaries.groupBy("minute").agg(
        F.collect_set("cut").alias("cuts")
    )
    alerted_endpoints = alert_minutes.select(
        F.col("endpoint").alias("named")
    ).distinct()
    # Pack (latency descending, id) into one numeric key. Taking the min of a struct would force a sort aggregation.
    sort_key = F.col("id") - F.col("execution_time") * _ID_RANGE
    # A matching boundary always exists. Making the result non-nullable stops Spark re-evaluating it in a null check.
    slice_start = F.zeroifnull(
        F.array_max(F.filter("cuts", lambda boundary: boundary <= F.col("tick")))
    )
    endpoint_totals = (
        logs.withColumn("tick", period_index_col("request_time", MICROSECOND))
        .withColumn("minute", integer_divide(F.col("tick"), _TICKS_PER_MINUTE))
        .join(prepare_for_skew_join(boundaries_by_minute), "minute")
        .join(
            prepare_for_skew_join(alerted_endpoints),
            F.col("endpoint") == F.col("named"),
            "left",
        )
        .groupBy("named", slice_start.alias("piece"))
        .agg(*request_agg_exprs(), F.min(sort_key).alias("slowest"))
    )
    scopes = F.array_distinct(F.array("named", F.lit(None)))
    return (
        endpoint_totals.withColumn("scope", F.explode(scopes))
        .groupBy("scope", "piece")
        .agg(*rollup_agg_exprs(endpoint_totals), F.min("slowest").alias("slowest"))
    )
