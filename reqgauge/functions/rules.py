"""Ordered classification rules that map metrics to labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reqgauge.functions.advice import RECOMMENDATIONS

VERY_SLOW_MS = 5000


def first_match_columns(
    names: Sequence[str], *rules: tuple, otherwise: Sequence[str]
) -> list[Column]:
    """Return one column per name, populated from the first matching rule.

    Each rule is a condition followed by one label per name. A null condition is treated as false.
    """
    return [
        F.coalesce(
            *[F.when(condition, labels[index]) for condition, *labels in rules],
            F.lit(fallback),
        ).alias(name)
        for index, (name, fallback) in enumerate(zip(names, otherwise, strict=True))
    ]


def first_match_column(name: str, *rules: tuple[Column, str], otherwise: str) -> Column:
    """Return the label of the first matching rule; the single-column form of `first_match_columns`."""
    return first_match_columns([name], *rules, otherwise=[otherwise])[0]


def first_match_with_recommendation(
    names: Sequence[str], *rules: tuple, otherwise: Sequence[str]
) -> list[Column]:
    """Apply `first_match_columns`, filling the last column with the recommendation for each rule's first label."""
    extended_rules = [(*rule, RECOMMENDATIONS[rule[1]]) for rule in rules]
    return first_match_columns(
        names, *extended_rules, otherwise=[*otherwise, RECOMMENDATIONS[otherwise[0]]]
    )


def impact_level(high: Column, medium: Column) -> Column:
    return first_match_column(
        "impact_level", (high, "HIGH"), (medium, "MEDIUM"), otherwise="LOW"
    )


def latency_bucket() -> Column:
    """Bucket a request's latency by perceived responsiveness."""
    ms = F.col("execution_time")
    return first_match_column(
        "latency_bucket",
        (ms <= 100, "Excellent"),
        (ms <= 300, "Good"),
        (ms <= 700, "Moderate"),
        otherwise="Slow",
    )


def alert_severity() -> Column:
    """Return the alert severity for a request's latency."""
    ms = F.col("execution_time")
    return first_match_column(
        "alert_severity",
        (ms > VERY_SLOW_MS, "HIGH"),
        (ms >= 3000, "MEDIUM"),
        otherwise="NORMAL",
    )
