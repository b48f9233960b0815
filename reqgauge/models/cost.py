"""Estimate each endpoint's latency cost per scanned row and per join."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqgauge.functions.exact import wide_sum
from reqgauge.operators.totals import MIN_REQUESTS

_VARIABLES = {"r": "rows_scanned", "j": "joins_count", "t": "execution_time"}
_FIT_COLUMNS = ("intercept_ms", "ms_per_row", "ms_per_join", "r_squared")
_RIDGE = 1e-9

_Batches = Iterator[pa.RecordBatch]


def latency_cost_model(
    logs: DataFrame, min_requests: int = MIN_REQUESTS, allow_constant: bool = False
) -> DataFrame:
    """Fit a least-squares regression of latency on rows scanned and joins for each endpoint with enough requests.

    Moments are summed exactly in one scan, and the normal equations are solved in integer arithmetic.
    This stays accurate with row counts in the billions and reliably detects singular systems, which get
    null coefficients. With `allow_constant`, a constant predictor gets a coefficient of 0 instead.
    """
    exprs = {symbol: f"bigint({name})" for symbol, name in _VARIABLES.items()}
    products = {
        a + b: f"{exprs[a]} * {exprs[b]}"
        for a, b in combinations_with_replacement(exprs, 2)
    }
    moments = (
        logs.filter(
            F.col("rows_scanned").isNotNull() & F.col("joins_count").isNotNull()
        )
        .groupBy("endpoint")
        .agg(
            F.count("*").alias("n"),
            *[wide_sum(exprs[a]).alias(a) for a in exprs],
            *[
                wide_sum(product, bits=64).alias(name)
                for name, product in products.items()
            ],
        )
        .filter(F.col("n") >= min_requests)
    )
    schema = ", ".join(
        [
            "endpoint string",
            "training_rows bigint",
            *[f"{name} double" for name in _FIT_COLUMNS],
        ]
    )
    return moments.mapInArrow(_make_solver(allow_constant), schema)


def weighted_costs(logs: DataFrame) -> DataFrame:
    """Fit `ms_per_row` and `ms_per_join` per endpoint by weighted least squares, using the `weight` column.

    A small ridge penalty gives constant predictors a cost near 0 and splits the cost between collinear predictors.
    """
    weight = F.col("weight")

    def weighted_mean(*names: str) -> Column:
        return F.sum(math.prod(map(F.col, names), start=weight)) / F.sum(weight)

    def covariance(x: str, y: str) -> Column:
        ridge = _RIDGE * (weighted_mean(x, x) + 1) if x == y else 0
        return weighted_mean(x, y) - weighted_mean(x) * weighted_mean(y) + ridge

    moments = [
        covariance(_VARIABLES[a], _VARIABLES[b]).alias(a + b)
        for a, b in ("rr", "jj", "rj", "rt", "jt")
    ]
    return (
        logs.dropna(subset=["rows_scanned", "joins_count"])
        .groupBy("endpoint")
        .agg(*moments)
        .selectExpr(
            "endpoint",
            "try_divide(rt * jj - jt * rj, rr * jj - rj * rj) AS ms_per_row",
            "try_divide(jt * rr - rt * rj, rr * jj - rj * rj) AS ms_per_join",
        )
    )


def _make_solver(allow_constant: bool) -> Callable[[_Batches], _Batches]:
    def fit(sums: dict) -> tuple[float | None, ...]:
        n, sum_rows, sum_joins, sum_time = (int(sums[name]) for name in "nrjt")
        rr, jj, tt, rj, rt, jt = (
            n * int(sums[a + b]) - int(sums[a]) * int(sums[b])
            for a, b in ("rr", "jj", "tt", "rj", "rt", "jt")
        )
        if allow_constant:
            rr, jj = rr or 1, jj or 1
        determinant = rr * jj - rj * rj
        if not determinant:
            return None, None, None, None
        row_numerator = rt * jj - jt * rj
        join_numerator = jt * rr - rt * rj
        intercept = (
            sum_time * determinant
            - row_numerator * sum_rows
            - join_numerator * sum_joins
        ) / (n * determinant)
        r_squared = (
            (row_numerator * rt + join_numerator * jt) / (determinant * tt)
            if tt
            else None
        )
        return (
            intercept,
            row_numerator / determinant,
            join_numerator / determinant,
            r_squared,
        )

    def solve(batches: _Batches) -> _Batches:
        for batch in batches:
            fits = [fit(sums) for sums in batch.to_pylist()]
            fit_arrays = {
                name: pa.array([row[i] for row in fits], pa.float64())
                for i, name in enumerate(_FIT_COLUMNS)
            }
            yield pa.record_batch(
                {
                    "endpoint": batch["endpoint"],
                    "training_rows": batch["n"],
                    **fit_arrays,
                }
            )

    return solve
