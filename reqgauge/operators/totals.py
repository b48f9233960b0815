"""Integer aggregates that nearly every report is derived from.

All of them support map-side partial aggregation, so even an endpoint with a third of the traffic shuffles
only one row per task. Spark prunes the aggregates that a report does not use, along with their input columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqgauge.functions.exact import percentage, wide_sum
from reqgauge.functions.measures import SLA_MS
from reqgauge.schemas import NOT_FOUND, SERVER_ERROR, SUCCESS

MIN_REQUESTS = 10

HEALTH_SUMS = ("total_requests", "error_count", "sla_breach_count", "execution_ms")
DATABASE_SUMS = {"scanned_rows": "rows_scanned", "joins": "joins_count"}

# Maps each total to (aggregate over raw requests, rollup template over finer-grained totals).
_SUM_EXPRESSIONS = {
    "total_requests": ("count(*)", "zeroifnull(sum({}))"),
    "success_count": (f"count_if(status = {SUCCESS})", "zeroifnull(sum({}))"),
    "error_count": (f"count_if(status = {SERVER_ERROR})", "zeroifnull(sum({}))"),
    "not_found_count": (f"count_if(status = {NOT_FOUND})", "zeroifnull(sum({}))"),
    "sla_breach_count": (f"count_if(execution_time > {SLA_MS})", "zeroifnull(sum({}))"),
    "execution_ms": ("sum(execution_time)", "sum({})"),
    "max_ms": ("max(execution_time)", "max({})"),
}


def request_agg_exprs() -> list[Column]:
    """Return the expressions that aggregate request status and latency into totals."""
    return [
        F.expr(f"{aggregate} AS {name}")
        for name, (aggregate, _) in _SUM_EXPRESSIONS.items()
    ]


def _database_agg_exprs(logs: DataFrame) -> list[Column]:
    """Return sum expressions for the database workload columns present in `logs`. Nulls count as zero."""
    source_columns = {
        name: source for name, source in DATABASE_SUMS.items() if source in logs.columns
    }
    return [
        wide_sum(f"zeroifnull({source})").alias(name)
        for name, source in source_columns.items()
    ]


def rollup_agg_exprs(totals: DataFrame) -> list[Column]:
    """Return the expressions that roll up the aggregate columns present in `totals`."""
    templates = {
        name: sql for name, (_, sql) in _SUM_EXPRESSIONS.items()
    } | dict.fromkeys(DATABASE_SUMS, "sum({})")
    return [
        F.expr(f"{templates[name].format(name)} AS {name}")
        for name in totals.columns
        if name in templates
    ]


def aggregate_totals(
    logs: DataFrame, *keys: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate totals by `keys`, or globally if there are none, plus any extra aggregates in `also`.

    `logs` may hold raw requests or finer-grained totals, so several reports can share one scan.
    """
    exprs = (
        rollup_agg_exprs(logs)
        if "total_requests" in logs.columns
        else request_agg_exprs() + _database_agg_exprs(logs)
    )
    return logs.groupBy(*keys).agg(*exprs, *also)


def get_eligible_endpoint_totals(
    logs: DataFrame, min_requests: int = MIN_REQUESTS
) -> DataFrame:
    """Return totals for endpoints with at least `min_requests` requests."""
    return aggregate_totals(logs, "endpoint").filter(
        F.col("total_requests") >= min_requests
    )


def grand_total(counts: DataFrame, count_column: str) -> Column:
    """Return the sum of a column over all groups, as a scalar subquery that reuses the aggregation's shuffle."""
    return counts.agg(F.sum(count_column)).scalar()


def with_pct_of_total(counts: DataFrame, count_column: str, name: str) -> DataFrame:
    """Add each group's percentage of the grand total."""
    with_total = counts.withColumn(name, grand_total(counts, count_column))
    return with_total.withColumn(name, percentage(count_column, name))
