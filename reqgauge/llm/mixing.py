"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Among all sampling rates that give each source its target token count, those closest to a uniform rate of 1 in
relative entropy are `min(max_copies, exp(tilt * size))`, with one exponential tilt per source. The tilts minimise a
convex dual, whose gradient and Hessian are sums over documents; Spark computes them for each Newton step. Because the
tilt multiplies the size, long documents are upsampled or downsampled the most, and few documents are affected.

Rates are rounded to copy counts by Pareto order sampling (Rosén, 1997): a source's rows are ordered by a random
priority and rounded up until its target is met. Tilts and cutoffs need only three numbers per row, so computing them
does not shuffle the text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqgauge.llm.frames import (
    annotate_documents,
    materialize_and_clean_shuffles,
    deterministic_uniform,
)

Weights = Mapping[str | None, float]

# The dual has one variable per weighted source, and a few numbers per source are broadcast.
MAX_SOURCES = 200_000

_TOLERANCE = 1e-6
_MAX_STEPS = 100
# Each priority band holds at most 1 / (4 * _BANDS_PER_UNIT) of a source's documents.
_BANDS_PER_UNIT = 4096
# Tied rows are ranked in subpartitions of at most 2^_SUBPARTITION_BITS rows.
_SUBPARTITION_BITS = 14
_OUTPUT_COLUMNS = ("source_size", "target", "rate", "copies")


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add `size`: the number of words delimited by ASCII whitespace, or 0 for a null text."""
    return annotate_documents(docs, lambda texts: [texts.word_counts()], "size long")


def list_sources(docs: DataFrame) -> list[str | None]:
    """Return the distinct sources sorted by code point, null last. Raise if there are more than `MAX_SOURCES`."""
    names = [
        row.source
        for row in docs.select("source").distinct().limit(MAX_SOURCES + 1).collect()
    ]
    if len(names) > MAX_SOURCES:
        raise ValueError(f"More than {MAX_SOURCES} sources; group them before mixing")
    return sorted(names, key=lambda name: (name is None, name))


def balance_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row of `docs`, which requires `doc_id`, `source` and `size` in tokens.

    `budget` times the total token count is allocated across sources in proportion to `weights`. Each source is capped
    at `max_copies` times its own tokens, and the excess is redistributed by weight. Adds `source_size`, the source's
    `target`, the row's `rate` and its `copies`: the rate rounded up or down, so that each source is within half a
    document of its target. The result depends on `seed` but not on partitioning.

    A null source maps to the key `None`. Rows from an unweighted source or with a null or zero size get zero copies.
    Duplicate rows and rows with a null id each count separately, and tied rows may be rounded differently.
    """
    if (
        len(weights) > MAX_SOURCES
        or min(weights.values(), default=0) < 0
        or budget < 0
        or max_copies < 1
    ):
        raise ValueError(
            f"Give up to {MAX_SOURCES} weights and a budget, none negative, and allow at least one copy"
        )
    spark = docs.sparkSession
    source_lookup = pa.table(
        {
            "name": pa.array(list(weights), pa.string()),
            "number": np.arange(len(weights)),
        }
    )
    size = F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size")
    indexed_docs = (
        docs.select(F.struct("*").alias("original"), "doc_id", "source", size)
        .join(
            F.broadcast(spark.createDataFrame(source_lookup)),
            F.col("source").eqNullSafe(F.col("name")),
            "left",
        )
        .fillna({"number": len(weights)})
        .withColumn("draw", deterministic_uniform(F.lit(seed), "doc_id", "size"))
    )
    sampling_inputs = materialize_and_clean_shuffles(
        indexed_docs.filter("size > 0").select("number", "size", "draw")
    )
    histogram = materialize_and_clean_shuffles(
        sampling_inputs.groupBy("number", "size").agg(F.sum("size").alias("tokens"))
    )
    plan = spark.createDataFrame(
        _solve_sampling_plan(histogram, [*weights.values(), 0], budget, max_copies)
    )
    cutoffs = _find_cutoffs(_with_rounding_priority(sampling_inputs, plan, max_copies))
    passthrough_cols = [
        F.col("original")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _OUTPUT_COLUMNS
    ]
    return _round_copies(
        _with_rounding_priority(indexed_docs, plan, max_copies), cutoffs
    ).select(*passthrough_cols, *_OUTPUT_COLUMNS)


def explode_copies(balanced: DataFrame) -> DataFrame:
    """Explode the output of `balance_sources` into one row per copy, numbered from 1 in `copy`."""
    return balanced.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def allocate_token_budget(
    sizes: list[int], weights: list[float], budget: float, max_copies: int
) -> list[float]:
    """Allocate tokens by weight using exact arithmetic, starting with the sources that reach their cap first."""
    remaining_tokens = Fraction(budget) * sum(sizes)
    remaining_weight = sum(map(Fraction, weights))
    targets = [0.0] * len(sizes)
    size_ratios = [
        (sizes[source_id] / Fraction(weight), source_id)
        for source_id, weight in enumerate(weights)
        if weight
    ]
    for _, source_id in sorted(size_ratios):
        weight = Fraction(weights[source_id])
        target = min(
            remaining_tokens * weight / remaining_weight, max_copies * sizes[source_id]
        )
        targets[source_id], remaining_tokens, remaining_weight = (
            float(target),
            remaining_tokens - target,
            remaining_weight - weight,
        )
    return targets


def _sampling_rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(38,10)")).cast("double")


def _aggregate_by_source(
    histogram: DataFrame, n_sources: int, *agg_exprs: Column
) -> np.ndarray:
    """Return one vector per aggregate, indexed by source, with 0 for sources that have no rows."""
    result = np.zeros((len(agg_exprs), n_sources))
    for source_id, *values in histogram.groupBy("number").agg(*agg_exprs).collect():
        result[:, source_id] = values
    return result


def _solve_sampling_plan(
    histogram: DataFrame, weights: list[float], budget: float, max_copies: int
) -> pa.Table:
    """Compute each source's size, target and tilt. The last entry represents all sources without a weight."""
    tokens = F.col("tokens").cast("double")
    size = F.col("size")
    agg_exprs = (
        F.sum("tokens"),
        _deterministic_sum(tokens * size),
        F.min("size"),
        F.max("size"),
    )
    totals, sum_squares, min_sizes, max_sizes = _aggregate_by_source(
        histogram, len(weights), *agg_exprs
    )
    sizes = totals.astype(np.int64)
    targets = np.array(
        allocate_token_budget(sizes.tolist(), weights, budget, max_copies)
    )

    # A target at zero or at the cap fully determines the rates, and the dual's minimum lies at infinity.
    tilts = np.where(targets > 0, math.inf, -math.inf)
    active = np.flatnonzero((targets > 0) & (targets < max_copies * totals))
    log_ratio = np.log(targets[active] / totals[active])
    tilts[active] = log_ratio * totals[active] / sum_squares[active]
    low, high = np.sort(
        [log_ratio / min_sizes[active], log_ratio / max_sizes[active]], axis=0
    )

    rate = _sampling_rate(max_copies)
    derivatives = _deterministic_sum(tokens * rate), _deterministic_sum(
        F.when(rate < max_copies, tokens * size * rate).otherwise(0)
    )
    for _ in range(_MAX_STEPS):
        if not len(active):
            source_size = pa.array([*sizes[:-1].tolist(), None], pa.int64())
            return pa.table(
                {
                    "number": range(len(sizes)),
                    "source_size": source_size,
                    "target": targets,
                    "tilt": tilts,
                }
            )
        trial_tilts = F.broadcast(
            histogram.sparkSession.createDataFrame(
                pa.table({"number": active, "tilt": tilts[active]})
            )
        )
        expected_tokens, hessian = _aggregate_by_source(
            histogram.join(trial_tilts, "number"), len(weights), *derivatives
        )[:, active]
        gradient = expected_tokens - targets[active]
        unconverged = np.abs(gradient) > _TOLERANCE * np.maximum(targets[active], 1)
        next_tilts, low, high = (
            array[unconverged]
            for array in _newton_step(tilts[active], gradient, hessian, low, high)
        )
        active = active[unconverged]
        tilts[active] = next_tilts
    raise ArithmeticError(f"The tilts did not settle in {_MAX_STEPS} steps")


def _newton_step(
    tilt: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the next tilts and their narrowed brackets. Each document has one source, so the Hessian is diagonal.

    The cap on copies makes the gradient non-smooth; a step that leaves its bracket falls back to bisection.
    """
    low = np.where(gradient < 0, tilt, low)
    high = np.where(gradient > 0, tilt, high)
    next_tilt = tilt - np.divide(
        gradient, hessian, out=np.zeros_like(tilt), where=hessian > 0
    )
    return (
        np.where(
            (low < next_tilt) & (next_tilt < high),
            next_tilt,
            np.sign(tilt) * np.sqrt(low * high),
        ),
        low,
        high,
    )


def _with_rounding_priority(
    df: DataFrame, plan: DataFrame, max_copies: int
) -> DataFrame:
    """Add each row's sampling `rate` and its sort key for rounding, `place`.

    Rates with a larger fractional part tend to sort earlier. An integer rate has a null sort key.
    """

    def logit(probability: Column) -> Column:
        return F.log(probability) - F.log1p(-probability)

    rate = F.when(F.col("size") > 0, _sampling_rate(max_copies)).otherwise(0.0)
    fraction = F.col("rate") - F.floor("rate")
    priority = logit(F.col("draw")) - logit(F.greatest(fraction, F.lit(1e-12)))
    sort_key = F.when(fraction > 0, F.struct(priority.alias("priority"), "size"))
    return (
        df.join(F.broadcast(plan), "number")
        .withColumn("rate", rate)
        .withColumn("place", sort_key)
    )


def _find_cutoffs(prioritized: DataFrame) -> DataFrame:
    """Find the sort key at which each source meets its target.

    Returns the key as `cutoff`, the number of rows with that key as `n_rows`, and how many to round up as `quota`.
    The search finds the priority band first and then the key within it, so that no task processes a whole source.
    A source that needs all its rows rounded up has no cutoff.
    """
    deficit = F.greatest(
        F.first("target") - F.sum(F.floor("rate") * F.col("size")), F.lit(0.0)
    )
    deficits = materialize_and_clean_shuffles(
        prioritized.groupBy("number").agg(deficit.alias("gap"))
    )
    candidates = prioritized.filter("place IS NOT NULL").withColumn(
        "band", F.floor(F.col("place.priority") * _BANDS_PER_UNIT)
    )
    cutoff_bands = _find_cutoff_step(
        candidates.join(F.broadcast(deficits), "number"), "band"
    )
    cutoff_keys = _find_cutoff_step(
        candidates.join(F.broadcast(cutoff_bands), ["number", "band"]), "place"
    )
    return cutoff_keys.selectExpr(
        "number", "place AS cutoff", "n_rows", "floor(gap / place.size + 0.5) AS quota"
    )


def _find_cutoff_step(candidates: DataFrame, order_col: str) -> DataFrame:
    """Find the first `order_col` value at which a source's running token total exceeds its deficit, `gap`.

    Returns at most one row per source, with `gap` set to the deficit remaining before that value.
    """
    totals = candidates.groupBy("number", "gap", order_col).agg(
        F.sum("size").alias("tokens"), F.count("*").alias("n_rows")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("number").orderBy(order_col)
    ) - F.col("tokens")
    return materialize_and_clean_shuffles(
        totals.withColumn("gap", F.col("gap") - preceding_tokens).filter(
            "gap >= 0 AND gap < tokens"
        )
    )


def _round_copies(prioritized: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `copies`. Tie-breaking is only needed when some, but not all, of the rows at a cutoff round up."""
    needs_tiebreak = F.expr("quota BETWEEN 1 AND n_rows - 1")
    ranked = prioritized.join(F.broadcast(cutoffs), "number", "left").withColumn(
        "turn", F.lit(1)
    )
    if not cutoffs.filter(needs_tiebreak).isEmpty():
        is_tied = (needs_tiebreak & F.expr("place = cutoff")).eqNullSafe(True)
        ranked = ranked.filter(~is_tied).unionByName(
            _rank_tied_rows(ranked.filter(is_tied))
        )
    within_cutoff = F.expr(
        "cutoff IS NULL OR place < cutoff OR (place = cutoff AND turn <= quota)"
    )
    rounded_up = F.col("place").isNotNull() & within_cutoff
    return ranked.withColumn(
        "copies", (F.floor("rate") + rounded_up.cast("int")).cast("int")
    )


def _rank_tied_rows(tied_rows: DataFrame) -> DataFrame:
    """Number each source's rows from 1 in `turn`, using subpartitions to scale to any number of ties."""
    # Materialize the generated ids so that a task retry cannot change them.
    indexed = materialize_and_clean_shuffles(
        tied_rows.withColumn("serial", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("lane", F.shiftright("serial", _SUBPARTITION_BITS))
    preceding_rows = F.sum("count").over(
        Window.partitionBy("number").orderBy("lane")
    ) - F.col("count")
    offsets = (
        indexed.groupBy("number", "lane")
        .count()
        .select("number", "lane", preceding_rows.alias("ahead"))
    )
    rank = F.col("ahead") + F.row_number().over(
        Window.partitionBy("number", "lane").orderBy("serial")
    )
    return (
        indexed.join(offsets, ["number", "lane"])
        .withColumn("turn", rank)
        .select(tied_rows.columns)
    )
