"""Detect change points in endpoint latency: sustained shifts, such as after a release, not transient incidents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqgauge.functions.clock import request_date
from reqgauge.operators.totals import MIN_REQUESTS

# A shift of this many standard errors is very unlikely to occur by chance.
_MIN_T_STATISTIC = 5
# With Gaussian noise, the standard error of an n-day median is this factor * median day-to-day change / sqrt(n).
_ERROR_PER_CHANGE = 1.31


def latency_shifts(
    logs: DataFrame,
    min_factor: float = 1.25,
    min_days: int = 5,
    min_requests: int = MIN_REQUESTS,
) -> DataFrame:
    """Return the dates on which an endpoint's typical latency had a sustained shift of at least `min_factor`.

    The daily level is the geometric mean latency, which is robust to occasional timeouts. For each date, the median
    level before it is compared with the median from that date on, over windows wide enough to ignore incidents shorter
    than `min_days`. Both windows must hold their level on `min_days` days and have `min_requests` requests, and the
    shift must be statistically significant. Nearby candidates for the same shift are deduplicated, keeping the
    best-fitting date. Request counts extend back to the endpoint's previous shift and forward to its next.
    """
    window_days = 2 * min_days - 1
    daily = logs.groupBy("endpoint", request_date()).agg(
        F.count("*").alias("requests"), F.avg(F.log1p("execution_time")).alias("level")
    )
    by_endpoint = Window.partitionBy("endpoint")
    by_date = by_endpoint.orderBy("request_date")
    before_window = by_date.rowsBetween(-window_days, -1)
    after_window = by_date.rowsBetween(0, window_days - 1)
    window_stats = daily.withColumns(
        {
            "day": F.row_number().over(by_date),
            "change": F.abs(F.col("level") - F.lag("level").over(by_date)),
            "before": F.collect_list("level").over(before_window),
            "after": F.collect_list("level").over(after_window),
            "evidence": F.least(
                F.sum("requests").over(before_window),
                F.sum("requests").over(after_window),
            ),
            "so_far": F.sum("requests").over(by_date) - F.col("requests"),
            "in_all": F.sum("requests").over(by_endpoint),
        }
    ).withColumns(
        {
            "noise": F.median("change").over(by_endpoint),
            "old": _median("before"),
            "new": _median("after"),
        }
    )

    shift = F.col("new") - F.col("old")
    std_error = (
        _ERROR_PER_CHANGE
        * F.col("noise")
        * F.sqrt(1 / F.size("before") + 1 / F.size("after"))
    )
    significant_shifts = (
        window_stats.filter(
            (F.least(F.size("before"), F.size("after")) >= min_days)
            & (F.col("evidence") >= min_requests)
        )
        .filter(
            (F.abs(shift) >= math.log(min_factor))
            & (F.abs(shift) > _MIN_T_STATISTIC * std_error)
        )
        .withColumns(
            {
                "before": _closeness("before", "old", "new"),
                "after": _closeness("after", "new", "old"),
            }
        )
    )
    is_stable = [
        F.size(F.filter(side, lambda closeness: closeness > 0.5)) >= min_days
        for side in ("before", "after")
    ]
    crosses_midpoint = (F.element_at("before", -1) > 0.5) & (
        F.element_at("after", 1) > 0.5
    )
    fit_error = F.aggregate(
        F.concat("before", "after"),
        F.lit(0.0),
        lambda acc, closeness: acc + 1 - closeness,
    )
    sustained_shifts = significant_shifts.filter(
        is_stable[0] & is_stable[1] & crosses_midpoint
    ).withColumn("misfit", fit_error)
    neighbour_window = (
        Window.partitionBy("endpoint", shift > 0)
        .orderBy("day")
        .rangeBetween(1 - window_days, window_days - 1)
    )
    rank_key = F.struct("misfit", "day").alias("merit")
    midpoint = F.col("old") + shift / 2

    def is_better_candidate(other: Column) -> Column:
        return (other.merit < rank_key) & (
            (midpoint - other.old) * (other.new - midpoint) > 0
        )

    return (
        sustained_shifts.withColumn(
            "rivals",
            F.collect_list(F.struct(rank_key, "old", "new")).over(neighbour_window),
        )
        .filter(~F.exists("rivals", is_better_candidate))
        .select(
            "endpoint",
            F.col("request_date").alias("shifted_on"),
            (F.col("so_far") - F.lag("so_far", 1, 0).over(by_date)).alias(
                "requests_before"
            ),
            (
                F.coalesce(F.lead("so_far").over(by_date), "in_all") - F.col("so_far")
            ).alias("requests_after"),
            F.expm1("old").alias("typical_before_ms"),
            F.expm1("new").alias("typical_after_ms"),
        )
    )


def _median(levels_col: str) -> Column:
    ordered = F.sort_array(levels_col)
    size = F.size(levels_col)
    return (
        F.get(ordered, F.shiftright(size - 1, 1))
        + F.get(ordered, F.shiftright(size, 1))
    ) / 2


def _closeness(levels_col: str, target_col: str, other_col: str) -> Column:
    """Scale each daily level linearly from 0 at `other_col` to 1 at `target_col`, clipped to [0, 1]."""
    return F.transform(
        levels_col,
        lambda level: F.greatest(
            F.least(
                (level - F.col(other_col)) / (F.col(target_col) - F.col(other_col)),
                F.lit(1),
            ),
            F.lit(0),
        ),
    )
