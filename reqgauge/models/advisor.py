"""Rank endpoint tuning actions by the number of SLA breaches they are predicted to remove."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqgauge.functions.advice import RECOMMENDATIONS
from reqgauge.functions.clock import MILLISECOND, MINUTE, truncate_to_period
from reqgauge.functions.exact import percentage
from reqgauge.functions.measures import SLA_MS, breaches_sla
from reqgauge.models.cost import weighted_costs
from reqgauge.operators.skew import skew_aware_join, prepare_for_skew_join
from reqgauge.operators.totals import MIN_REQUESTS
from reqgauge.schemas import SUCCESS
from reqgauge.scratch import checkpointed

_TUNING_ACTIONS = ("index", "simplify_joins", "cache")
_CACHEABLE_METHODS = ("GET", "HEAD")


@dataclass(frozen=True)
class TuningAssumptions:
    """Assumed effect of each tuning action."""

    rows_saved_by_index: float = 0.9
    joins_after_rewrite: int = 2
    cache_lifetime: timedelta = MINUTE


def tuning_advisor(
    logs: DataFrame,
    methods: DataFrame | None = None,
    assumptions: TuningAssumptions = TuningAssumptions(),
    min_requests: int = MIN_REQUESTS,
    outlier_stddevs: float = 3,
) -> DataFrame:
    """Rank the tuning actions predicted to remove SLA breaches, for endpoints with at least `min_requests` requests.

    Each action is simulated independently against historical breaches. An index or query rewrite removes a breach
    if the time saved, at the endpoint's fitted cost per row or join, brings the request within the SLA.
    Costs are fitted on all requests, with outliers such as timeouts and runaway scans down-weighted: the weight
    halves at `outlier_stddevs` standard deviations above the endpoint's log-scale mean and decays beyond that.

    Caching removes breaches that start after a successful response completed in the same TTL window. If `methods`
    (`id`, `http_method`) is provided, only GET and HEAD requests are cached. Ties share a rank.
    """
    endpoints = checkpointed(_breaching_endpoints(logs, min_requests, outlier_stddevs))
    cache_gains = _estimate_cache_gains(logs, methods, assumptions.cache_lifetime)
    gains = _estimate_database_gains(logs, endpoints, assumptions).union(cache_gains)
    positive_gains = checkpointed(
        gains.filter(F.col("breaches_removed") > 0).join(endpoints, "endpoint")
    )
    advice_map = F.create_map(
        *[
            F.lit(text)
            for action in _TUNING_ACTIONS
            for text in (action, RECOMMENDATIONS[action])
        ]
    )
    return (
        positive_gains.join(_rank_gains(positive_gains), "breaches_removed")
        .select(
            "gain_rank",
            "endpoint",
            "change",
            "total_requests",
            "sla_breaches",
            "breaches_removed",
            percentage("breaches_removed", "sla_breaches").alias(
                "breaches_removed_pct"
            ),
            advice_map[F.col("change")].alias("recommended_solution"),
        )
        .orderBy("gain_rank", "endpoint", "change")
    )


def _breaching_endpoints(
    logs: DataFrame, min_requests: int, outlier_stddevs: float
) -> DataFrame:
    """Return counts per breaching endpoint, with the latency and row thresholds at which sample weights halve."""

    def outlier_threshold(name: str) -> Column:
        return F.ceil(
            F.exp(F.avg(F.log1p(name)) + F.stddev_pop(F.log1p(name)) * outlier_stddevs)
        )

    return (
        logs.groupBy("endpoint")
        .agg(
            F.count("*").alias("total_requests"),
            F.count_if(breaches_sla()).alias("sla_breaches"),
            outlier_threshold("execution_time").alias("extreme_ms"),
            outlier_threshold("rows_scanned").alias("extreme_rows"),
        )
        .filter((F.col("total_requests") >= min_requests) & (F.col("sla_breaches") > 0))
    )


def _estimate_database_gains(
    logs: DataFrame, endpoints: DataFrame, assumptions: TuningAssumptions
) -> DataFrame:
    weight = F.expr(
        "1 / (1 + pow(execution_time / extreme_ms, 4) + pow(rows_scanned / extreme_rows, 4))"
    )
    weighted_logs = skew_aware_join(
        logs, endpoints, "endpoint", weight="total_requests"
    ).withColumn("weight", weight)
    costs = weighted_costs(weighted_logs).join(endpoints, "endpoint")
    costs = checkpointed(
        costs.select("endpoint", "ms_per_row", "ms_per_join", "sla_breaches")
    )
    joins_saved = F.greatest(
        F.col("joins_count") - assumptions.joins_after_rewrite, F.lit(0)
    )
    saved_ms = {
        "index": F.col("ms_per_row")
        * F.col("rows_scanned")
        * assumptions.rows_saved_by_index,
        "simplify_joins": F.col("ms_per_join") * joins_saved,
    }
    return (
        skew_aware_join(
            logs.filter(breaches_sla()), costs, "endpoint", weight="sla_breaches"
        )
        .groupBy("endpoint")
        .agg(
            *[
                F.count_if(F.col("execution_time") - saved <= SLA_MS).alias(name)
                for name, saved in saved_ms.items()
            ]
        )
        .unpivot("endpoint", list(saved_ms), "change", "breaches_removed")
    )


def _estimate_cache_gains(
    logs: DataFrame, methods: DataFrame | None, ttl: timedelta
) -> DataFrame:
    """Count successful requests that breached the SLA and started after their TTL window's cache was populated."""
    cache_key = ["endpoint", "lifetime"]
    cacheable = logs.filter(F.col("status") == SUCCESS).withColumn(
        "lifetime", truncate_to_period("request_time", ttl)
    )
    if methods is not None:
        normalised_methods = methods.select(
            "id", F.upper(F.trim("http_method")).alias("method")
        )
        cacheable = cacheable.join(
            normalised_methods.filter(F.col("method").isin(*_CACHEABLE_METHODS)), "id"
        )
        cache_key.append("method")
    finished_at = F.col("request_time") + F.lit(MILLISECOND) * F.greatest(
        "execution_time", F.lit(1)
    )
    cache_fill_times = prepare_for_skew_join(
        cacheable.groupBy(*cache_key).agg(F.min(finished_at).alias("filled_at"))
    )
    return (
        cacheable.filter(breaches_sla())
        .join(cache_fill_times, cache_key)
        .filter(F.col("request_time") >= F.col("filled_at"))
        .groupBy("endpoint")
        .agg(F.lit("cache").alias("change"), F.count("*").alias("breaches_removed"))
    )


def _rank_gains(gains: DataFrame) -> DataFrame:
    """Rank each distinct gain. The global window is small: gains summing to n have under sqrt(2n) distinct values."""
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("breaches_removed")))
    rank = cumulative_count - F.col("count") + 1
    return (
        gains.groupBy("breaches_removed")
        .count()
        .select("breaches_removed", rank.alias("gain_rank"))
    )
