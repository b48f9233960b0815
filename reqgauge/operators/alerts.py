"""Health check alerts: compute trailing-hour metrics, evaluate thresholds and suppress repeat alerts."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqgauge.functions.clock import (
    HOUR,
    MICROSECOND,
    MINUTE,
    WEEK,
    timestamp_lit,
    truncate_to_period,
    period_index,
    period_index_col,
    period_start,
)
from reqgauge.functions.exact import WIDE_DECIMAL, rounded_ratio
from reqgauge.functions.measures import AVG_SECONDS, BREACH_RATE, ERROR_RATE, Measure
from reqgauge.operators.cooldown import COOLDOWN, apply_cooldown
from reqgauge.operators.totals import (
    HEALTH_SUMS,
    MIN_REQUESTS,
    get_eligible_endpoint_totals,
    aggregate_totals,
)

WINDOW = HOUR
CHECK_INTERVAL = 5 * MINUTE

VOLUME = "total_requests_60m"
NO_TRAFFIC = "no_traffic_last_60m"

_UNITS = {
    ERROR_RATE.name: "errors",
    AVG_SECONDS.name: "milliseconds",
    BREACH_RATE.name: "breaches",
}
_COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
}


class AlertThreshold(NamedTuple):
    measure: Measure
    highest_allowed: float
    severity: str

    def is_broken(self) -> Column:
        """Compare the rounded metric with the threshold, so an alert never shows a value that looks within it."""
        return F.col(self.measure.name) > self.highest_allowed


DEFAULT_ALERT_THRESHOLDS = (
    AlertThreshold(ERROR_RATE, 5, "HIGH"),
    AlertThreshold(AVG_SECONDS, 1, "HIGH"),
    AlertThreshold(BREACH_RATE, 10, "MEDIUM"),
)


def health_metric_columns() -> list[Column]:
    """Return the four health metric columns, derived from totals. All are 0 when there is no traffic."""
    rates = [
        F.zeroifnull(threshold.measure.rounded()).alias(threshold.measure.name)
        for threshold in DEFAULT_ALERT_THRESHOLDS
    ]
    return [F.zeroifnull("total_requests").alias(VOLUME), *rates]


def _filter_trailing_window(
    logs: DataFrame, as_of: datetime, window: timedelta
) -> DataFrame:
    # No upper bound: requests with future timestamps due to clock skew still count as current traffic.
    return logs.filter(F.col("request_time") >= timestamp_lit(as_of - window))


def trailing_health(
    logs: DataFrame, as_of: datetime, window: timedelta = WINDOW
) -> DataFrame:
    """Compute volume, error rate, mean latency and breach rate for requests since `as_of - window`."""
    return aggregate_totals(_filter_trailing_window(logs, as_of, window)).select(
        *health_metric_columns()
    )


def alert_candidates(
    health: DataFrame,
    *keys: Column | str,
    thresholds: Sequence[AlertThreshold] = DEFAULT_ALERT_THRESHOLDS,
) -> DataFrame:
    """For each row of health metrics, return one candidate per exceeded threshold, or a no-traffic candidate."""

    def build_candidate(
        condition: Column, name: str, value: Column, severity: str
    ) -> Column:
        # The first cast recovers the exact three decimals, so that the second rounds half up correctly.
        metric_value = (
            value.cast("decimal(11,3)").cast("decimal(10,2)").alias("metric_value")
        )
        alert = F.struct(
            F.lit(name).alias("metric_name"),
            metric_value,
            F.lit(severity).alias("severity"),
        )
        return F.when(condition, alert)

    candidates = [
        build_candidate(F.col(VOLUME) == 0, NO_TRAFFIC, F.lit(0), "INFO"),
        *[
            build_candidate(
                t.is_broken(), t.measure.name, F.col(t.measure.name), t.severity
            )
            for t in thresholds
        ],
    ]
    return health.select(*keys, F.inline(F.array_compact(F.array(*candidates))))


def system_alert_candidates(health: DataFrame) -> DataFrame:
    """Return system-wide `alert_candidates`, identified by a null endpoint."""
    return alert_candidates(health, F.lit(None).cast("string").alias("endpoint"))


def flag_suppressed(
    candidates: DataFrame,
    alerts: DataFrame,
    as_of: datetime,
    dedup_keys: Sequence[str] = ("metric_name",),
    cooldown: timedelta = COOLDOWN,
) -> DataFrame:
    """Add `suppressed`: whether an alert with the same `dedup_keys` was raised within the cooldown."""
    recent_alerts = alerts.filter(
        F.col("alert_time") >= timestamp_lit(as_of - cooldown)
    ).select(*dedup_keys, F.lit(True).alias("suppressed"))
    return candidates.join(recent_alerts.distinct(), list(dedup_keys), "left").fillna(
        False, ["suppressed"]
    )


def suppress_recent_alerts(
    candidates: DataFrame,
    alerts: DataFrame,
    as_of: datetime,
    dedup_keys: Sequence[str] = ("metric_name",),
    cooldown: timedelta = COOLDOWN,
) -> DataFrame:
    """Drop candidates suppressed by the cooldown and return the rest as alerts raised at `as_of`."""
    return (
        flag_suppressed(candidates, alerts, as_of, dedup_keys, cooldown)
        .filter(~F.col("suppressed"))
        .select(
            "endpoint",
            "metric_name",
            "metric_value",
            "severity",
            timestamp_lit(as_of).alias("alert_time"),
        )
    )


def endpoint_alerts(
    logs: DataFrame,
    alerts: DataFrame,
    as_of: datetime,
    min_requests: int = MIN_REQUESTS,
) -> DataFrame:
    """Return new alerts for endpoints that exceed a threshold, with a cooldown per endpoint and metric."""
    health = get_eligible_endpoint_totals(
        _filter_trailing_window(logs, as_of, WINDOW), min_requests
    ).select("endpoint", *health_metric_columns())
    return suppress_recent_alerts(
        alert_candidates(health, "endpoint"), alerts, as_of, ("endpoint", "metric_name")
    )


def alert_causes(
    logs: DataFrame, as_of: datetime, baseline: timedelta = WEEK
) -> DataFrame:
    """Return the endpoints that increased each health metric in the trailing hour, largest excess first.

    Excess is an endpoint's observed errors, milliseconds or breaches minus the amount expected for the same volume
    in the preceding `baseline` period. This avoids flagging endpoints that are merely busy or consistently slow.
    For an endpoint with no baseline, the whole observed amount is excess. `unit` gives the unit of the amounts.
    """
    is_recent = F.col("request_time") >= timestamp_lit(as_of - WINDOW)
    period_totals = aggregate_totals(
        _filter_trailing_window(logs, as_of, WINDOW + baseline),
        "endpoint",
        is_recent.alias("is_recent"),
    )
    amounts = [
        F.col(threshold.measure.numerator).alias(threshold.measure.name)
        for threshold in DEFAULT_ALERT_THRESHOLDS
    ]

    def sum_for_period(recent: bool, name: str) -> Column:
        return F.sum(F.when(F.col("is_recent") == recent, F.col(name)))

    units = F.create_map(*[F.lit(text) for pair in _UNITS.items() for text in pair])
    expected = F.zeroifnull(
        rounded_ratio(
            f"usual::{WIDE_DECIMAL} * recent_requests", "usual_requests", decimals=0
        )
    ).cast("long")
    return (
        period_totals.unpivot(
            ["endpoint", "is_recent", "total_requests"],
            amounts,
            "metric_name",
            "amount",
        )
        .groupBy("metric_name", "endpoint")
        .agg(
            sum_for_period(True, "total_requests").alias("recent_requests"),
            sum_for_period(True, "amount").alias("observed"),
            sum_for_period(False, "total_requests").alias("usual_requests"),
            sum_for_period(False, "amount").alias("usual"),
        )
        .select(
            "metric_name",
            "endpoint",
            "recent_requests",
            "observed",
            expected.alias("expected"),
        )
        .withColumn("excess", F.col("observed") - F.col("expected"))
        .withColumn("unit", units[F.col("metric_name")])
        .filter(F.col("excess") > 0)
        .orderBy("metric_name", F.desc("excess"), "endpoint")
    )


def configured_alerts(
    logs: DataFrame, thresholds: DataFrame, as_of: datetime
) -> DataFrame:
    """Evaluate each configured threshold against its measured value. `breached` is null for unrecognised rules."""
    health = trailing_health(logs, as_of)
    decimal_health = health.select(
        *[F.col(name).cast("decimal(22,3)").alias(name) for name in health.columns]
    )
    metrics = F.broadcast(
        decimal_health.unpivot([], health.columns, "metric_name", "measured")
    )
    comparisons = [
        F.when(
            F.trim("comparison_operator") == symbol,
            compare(F.col("measured"), F.col("threshold_value")),
        )
        for symbol, compare in _COMPARISONS.items()
    ]
    return thresholds.join(metrics, "metric_name", "left").select(
        "config_id",
        "metric_name",
        "comparison_operator",
        "threshold_value",
        F.col("measured").cast("double").alias("measured_value"),
        F.coalesce(*comparisons).alias("breached"),
    )


def totals_by_check_range(logs: DataFrame) -> DataFrame:
    """Aggregate totals by `first_check` and `last_check`, the range of scheduled checks that include a request.

    Checks are indexed by `CHECK_INTERVAL` period. Both window bounds are inclusive, so a request exactly
    on a check boundary is included in one extra check. There are at most two rows per interval.
    """
    slotted = logs.withColumn(
        "slot", truncate_to_period("request_time", CHECK_INTERVAL)
    )
    slot_totals = aggregate_totals(
        slotted, "slot", (F.col("request_time") > F.col("slot")).alias("is_past_check")
    )
    check_index = period_index_col("slot", CHECK_INTERVAL)
    return slot_totals.select(
        (check_index + F.col("is_past_check").cast("int")).alias("first_check"),
        (check_index + WINDOW // CHECK_INTERVAL).alias("last_check"),
        *HEALTH_SUMS,
    )


def scheduled_alerts(
    range_totals: DataFrame, checks: range, prior_alerts: DataFrame | None = None
) -> DataFrame:
    """Return the alerts for the check indices in `checks`, given `totals_by_check_range` and any `prior_alerts`."""
    per_check = aggregate_totals(
        range_totals.withColumn(
            "check", F.explode(F.sequence("first_check", "last_check"))
        ),
        "check",
    )
    schedule = range_totals.sparkSession.range(checks.start, checks.stop).toDF("check")
    health = schedule.join(per_check, "check", "left").select(
        period_start(F.col("check"), CHECK_INTERVAL).alias("alert_time"),
        *health_metric_columns(),
    )
    return apply_cooldown(
        alert_candidates(health, "alert_time"), "metric_name", prior_alerts
    )


def alert_replay(logs: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Replay health checks every five minutes from `start` through `end` and return the resulting alerts."""
    first_check = period_index(start + CHECK_INTERVAL - MICROSECOND, CHECK_INTERVAL)
    logs_in_range = logs.filter(
        F.col("request_time").between(timestamp_lit(start - WINDOW), timestamp_lit(end))
    )
    return scheduled_alerts(
        totals_by_check_range(logs_in_range),
        range(first_check, period_index(end, CHECK_INTERVAL) + 1),
    )
