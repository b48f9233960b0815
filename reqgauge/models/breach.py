"""Predict a request's SLA breach probability from its endpoint, hour and database workload.

Each endpoint has a profile of feature means. Sparse profiles are smoothed toward the route mean, and sparse routes
toward the global mean, so a path with an unseen id is scored like others on its route. A logistic regression
then combines the profile with the request's deviation from it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqgauge.functions.clock import timestamp_lit
from reqgauge.functions.measures import breaches_sla
from reqgauge.functions.parsing import route_of
from reqgauge.operators.skew import skew_aware_join, prepare_for_skew_join
from reqgauge.scratch import checkpointed

# Smoothing strength: the weight of the parent-level mean, expressed as a number of requests.
_PRIOR_REQUESTS = 10
# Minority-class count at which the regression and the baseline breach rate have equal weight.
_HALF_WEIGHT_EXAMPLES = 100
_GRID_STEP = 0.25
_MAX_DEVIATION = 3.0


def _base_features() -> dict[str, Column]:
    return {
        "breach": breaches_sla().cast("double"),
        "latency": F.log1p("execution_time"),
        "rows": F.log1p("rows_scanned"),
        "joins": F.log1p("joins_count"),
    }


@dataclass(frozen=True)
class EndpointProfiles:
    """Per-endpoint feature sums and counts from the training data, plus global feature means."""

    per_endpoint: DataFrame
    overall: dict[str, float]

    def attach(self, requests: DataFrame, were_learned: bool) -> DataFrame:
        """Add smoothed means as `usual_<feature>`. Set `were_learned` on training data for leave-one-out means."""
        stat_cols = self.per_endpoint.columns[1:]
        route = route_of(F.col("endpoint")).alias("route")
        per_route = self.per_endpoint.groupBy(route).agg(
            *[F.sum(name).alias(f"route_{name}") for name in stat_cols]
        )
        if were_learned:
            endpoints = self.per_endpoint.withColumn("count", F.col("breach_known"))
        else:
            endpoints = (
                requests.groupBy("endpoint")
                .count()
                .join(self.per_endpoint, "endpoint", "left")
            )
        lookup = (
            endpoints.select("*", route)
            .join(prepare_for_skew_join(per_route), "route", "left")
            .drop("route")
            .fillna(0)
        )
        means = {
            f"usual_{name}": self._usual(name, value if were_learned else None)
            for name, value in _base_features().items()
        }
        return skew_aware_join(
            requests, checkpointed(lookup), "endpoint", weight="count"
        ).withColumns(means)

    def _usual(self, feature: str, left_out: Column | None) -> Column:
        estimate = F.lit(self.overall[feature])
        for prefix in ("route_", ""):
            total = F.col(f"{prefix}{feature}_sum")
            count = F.col(f"{prefix}{feature}_known")
            if left_out is not None:
                total = total - F.zeroifnull(left_out)
                count = count - left_out.isNotNull().cast("int")
            estimate = (total + estimate * _PRIOR_REQUESTS) / (count + _PRIOR_REQUESTS)
        return estimate


def _model_features() -> dict[str, Column]:
    def clipped_deviation(feature: str) -> Column:
        difference = F.zeroifnull(_base_features()[feature] - F.col(f"usual_{feature}"))
        return F.greatest(
            F.least(difference, F.lit(_MAX_DEVIATION)), F.lit(-_MAX_DEVIATION)
        )

    rate = F.greatest(F.least("usual_breach", F.lit(1 - 1e-4)), F.lit(1e-4))
    hour_angle = F.hour("request_time") * (2 * math.pi / 24)
    return {
        "usual_odds": F.log(rate / (1 - rate)),
        "usual_latency": F.col("usual_latency"),
        "extra_rows": clipped_deviation("rows"),
        "extra_joins": clipped_deviation("joins"),
        "clock_sine": F.sin(hour_angle),
        "clock_cosine": F.cos(hour_angle),
    }


def _quantize_feature(name: str, feature: Column) -> Column:
    """Round a feature to the training grid.

    Leave-one-out means shift slightly with the request's own label. They use stochastic rounding, because
    a fixed bin boundary falling within that shift would cause target leakage.
    """
    offset = (
        F.pmod(F.xxhash64("id", F.lit(name)), F.lit(1024)) / 1024
        if name.startswith("usual_")
        else 0.5
    )
    return (F.floor(feature / _GRID_STEP + offset) * _GRID_STEP).alias(name)


@dataclass(frozen=True)
class BreachModel:
    """A trained model that blends a logistic regression, weighted by `trust`, with the baseline breach rate."""

    profiles: EndpointProfiles
    weights: tuple[float, ...] = ()
    intercept: float = 0.0
    trust: float = 0.0

    def score(self, requests: DataFrame) -> DataFrame:
        """Add `breach_probability` without using the request's own latency or status."""
        terms = (
            feature * weight
            for feature, weight in zip(_model_features().values(), self.weights)
        )
        log_odds = sum(terms, F.lit(self.intercept))
        probability = self.trust / (1 + F.exp(-log_odds)) + (1 - self.trust) * F.col(
            "usual_breach"
        )
        enriched = self.profiles.attach(requests, were_learned=False)
        return enriched.select(
            *requests.columns, probability.alias("breach_probability")
        )


def train_breach_model(training: DataFrame) -> BreachModel:
    """Fit the model on all of `training` in two scans. With empty input, the model always predicts 0.5."""
    features = _base_features()
    per_endpoint = checkpointed(
        training.groupBy("endpoint").agg(
            *[
                F.sum(feature).alias(f"{name}_sum")
                for name, feature in features.items()
            ],
            *[
                F.count(feature).alias(f"{name}_known")
                for name, feature in features.items()
            ],
        )
    )
    sums = per_endpoint.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in per_endpoint.columns[1:]]
    ).first()
    global_means = {
        name: (
            sums[f"{name}_sum"] / sums[f"{name}_known"]
            if sums[f"{name}_known"]
            else 0.5
        )
        for name in features
    }
    profiles = EndpointProfiles(per_endpoint, global_means)
    minority_count = min(sums["breach_sum"], sums["breach_known"] - sums["breach_sum"])
    if not minority_count:
        return BreachModel(profiles)

    # Train on counts per feature bin, so the optimiser's input stays bounded as the log grows.
    quantized = [
        _quantize_feature(name, feature) for name, feature in _model_features().items()
    ]
    bins = (
        profiles.attach(training, were_learned=True)
        .groupBy(features["breach"].alias("label"), *quantized)
        .count()
    )
    weighted_samples = bins.select(
        "label",
        "count",
        array_to_vector(F.array(*bins.columns[1:-1])).alias("features"),
    )
    model = LogisticRegression(
        weightCol="count", regParam=1 / minority_count, tol=1e-5
    ).fit(checkpointed(weighted_samples))
    blend_weight = minority_count / (minority_count + _HALF_WEIGHT_EXAMPLES)
    return BreachModel(
        profiles, tuple(map(float, model.coefficients)), model.intercept, blend_weight
    )


def sla_breach_prediction(logs: DataFrame, split: datetime) -> DataFrame:
    """Train on requests before `split` and return the label and predicted probability for the remaining requests."""
    is_training = F.col("request_time") < timestamp_lit(split)
    scored = train_breach_model(logs.filter(is_training)).score(
        logs.filter(~is_training)
    )
    return scored.select(
        "id", breaches_sla().cast("int").alias("is_sla_breach"), "breach_probability"
    )
