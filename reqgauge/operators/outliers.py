"""Per-endpoint latency baselines, with outliers removed by sigma clipping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqgauge.functions.exact import WIDE_DECIMAL, integer_divide
from reqgauge.operators.totals import MIN_REQUESTS

_SIGMA_THRESHOLD = 3


def clipped_latency_baseline(
    logs: DataFrame, min_requests: int = MIN_REQUESTS
) -> DataFrame:
    """Return the latency mean and stddev per endpoint after iteratively dropping values above mean + 3 * stddev.

    Clipping only removes the largest values, so cumulative sums over an endpoint's histogram give the upper
    bound of every set that can remain. Dropping outliers lowers the bound, so clipping converges at the largest
    value that lies within its own bound. This takes a single scan regardless of the number of iterations.
    """
    ms = F.col("execution_time")
    latency_window = Window.partitionBy("endpoint").orderBy("execution_time")
    cumulative_window = latency_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = latency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_sums = (
        logs.groupBy("endpoint", "execution_time")
        .count()
        .withColumns(
            {
                "total_requests": F.sum("count").over(full_window),
                "kept": F.sum("count").over(cumulative_window),
                "sum_ms": F.sum(F.col("count") * ms).over(cumulative_window),
                "sum_squares": F.sum(
                    (F.col("count") * ms).cast(WIDE_DECIMAL) * ms
                ).over(cumulative_window),
            }
        )
        .filter(F.col("total_requests") >= min_requests)
    )
    with_bounds = _with_upper_bound(cumulative_sums).withColumns(
        {
            "max_normal_ms": F.max(F.when(ms <= F.col("limit"), ms)).over(full_window),
            "limit_moved": F.col("limit") != F.lag("limit").over(latency_window),
            "previous_ms": F.lag(ms).over(latency_window),
        }
    )
    max_normal_ms = F.col("max_normal_ms")
    is_step = (ms > max_normal_ms) & (
        F.col("limit_moved") | (F.col("previous_ms") == max_normal_ms)
    )

    def get_converged_value(name: str) -> Column:
        return F.max(F.when(ms == max_normal_ms, F.col(name)))

    steps = F.sort_array(
        F.collect_list(F.when(is_step, F.struct("execution_time", "limit"))), asc=False
    )
    return (
        with_bounds.filter(is_step | (ms == max_normal_ms))
        .groupBy("endpoint", "total_requests")
        .agg(
            (F.col("total_requests") - get_converged_value("kept")).alias(
                "outlier_requests"
            ),
            _count_clip_iterations(steps).alias("rounds"),
            (get_converged_value("sum_ms") / get_converged_value("kept")).alias(
                "baseline_ms"
            ),
            get_converged_value("stddev_ms").alias("stddev_ms"),
            get_converged_value("execution_time").alias("max_normal_ms"),
        )
    )


def _with_upper_bound(df: DataFrame) -> DataFrame:
    """Add `stddev_ms` and `limit`, the largest integer latency not above mean + 3 * stddev.

    Floating-point arithmetic finds the integer nearest the bound, and exact integer arithmetic checks which side
    it falls on. Both are centered on the mean's integer part, which keeps values small and the doubles accurate.
    """
    n, int_mean, remainder, squares, offset = map(
        F.col, ("kept", "whole_mean", "remainder", "squares", "offset")
    )
    distance = n.cast(WIDE_DECIMAL) * offset - remainder
    # Check distance^2 > sigmas^2 * (n * squares - remainder^2), rearranged so that the large terms cancel first.
    slack = squares * _SIGMA_THRESHOLD**2 - (distance - remainder) * offset
    exceeds_bound = (distance > 0) & (
        slack * n < remainder.cast(WIDE_DECIMAL) * remainder * (_SIGMA_THRESHOLD**2 + 1)
    )
    return (
        df.withColumns(
            {
                "whole_mean": integer_divide(F.col("sum_ms"), n),
                "remainder": F.col("sum_ms") % n,
            }
        )
        .withColumn(
            "squares",
            F.col("sum_squares")
            - (F.col("sum_ms") + remainder).cast(WIDE_DECIMAL) * int_mean,
        )
        .withColumn(
            "stddev_ms",
            F.sqrt(
                F.greatest(
                    squares.cast("double") / n - (remainder / n) ** 2, F.lit(0.0)
                )
            ),
        )
        .withColumn(
            "offset",
            F.floor(remainder / n + F.col("stddev_ms") * _SIGMA_THRESHOLD + 0.5),
        )
        .withColumn("limit", int_mean + offset - exceeds_bound.cast("long"))
    )


def _count_clip_iterations(steps: Column) -> Column:
    """Count the iterations that remove values, given the latencies at which the bound changes, highest first."""

    def clip(state: Column, step: Column) -> Column:
        already_dropped = step["execution_time"] > state["limit"]
        next_state = F.struct(
            step["limit"].alias("limit"), (state["count"] + 1).alias("count")
        )
        return F.when(already_dropped, state).otherwise(next_state)

    initial_state = F.struct(
        F.lit(None).cast("long").alias("limit"), F.lit(0).alias("count")
    )
    return F.aggregate(steps, initial_state, clip)["count"]
