"""Groups of endpoints that behave alike, so that one remedy can serve a whole group."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqgauge.operators.totals import MIN_REQUESTS, get_eligible_endpoint_totals
from reqgauge.scratch import checkpointed

_RATE_FEATURES = ("error_count", "sla_breach_count")
_MEAN_FEATURES = ("execution_ms", "scanned_rows", "joins")
_FEATURES = (*_RATE_FEATURES, *_MEAN_FEATURES)

_ENDPOINTS_PER_TASK = 200_000
_MAX_ITERATIONS = 300

Point = list[float]


def endpoint_clusters(
    logs: DataFrame, k: int = 5, min_requests: int = MIN_REQUESTS, seed: int = 42
) -> DataFrame:
    """Put every endpoint with enough traffic into one of `k` clusters, or one per profile if there are fewer.

    A profile is the shares of errors and breaches and the logarithms of mean latency, rows and joins, each
    standardised. Clusters are numbered from the fastest to the slowest.
    """
    profiles, size = _standardise_profiles(
        checkpointed(_build_profiles(logs, min_requests))
    )
    # A fixed order in a fixed number of partitions makes the seeded start the same on every cluster.
    arranged = profiles.repartition(
        1 + size // _ENDPOINTS_PER_TASK, "endpoint"
    ).sortWithinPartitions("endpoint")
    points = checkpointed(arranged)
    centres = _fit_centroids(points, k, seed)
    members = points.withColumn("cluster_id", _nearest_centroid(centres))
    own_mean = F.element_at(
        _centroids_lit(list(_cluster_means(members).values())), F.col("cluster_id")
    )
    return members.select(
        "endpoint",
        "total_requests",
        "cluster_id",
        _euclidean_distance(own_mean).alias("centre_distance"),
    )


def _build_profiles(logs: DataFrame, min_requests: int) -> DataFrame:
    per_request = {
        name: F.col(name).cast("double") / F.col("total_requests") for name in _FEATURES
    }
    traits = [
        (value if name in _RATE_FEATURES else F.log1p(value)).alias(name)
        for name, value in per_request.items()
    ]
    return get_eligible_endpoint_totals(logs, min_requests).select(
        "endpoint", "total_requests", *traits
    )


def _standardise_profiles(profiles: DataFrame) -> tuple[DataFrame, int]:
    """The profiles with mean 0 and deviation 1 in every trait that varies, and their number."""
    spreads = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in _FEATURES
    ]
    size, *moments = profiles.agg(F.count("*"), *spreads).first()
    scaled = {
        name: (F.col(name) - mean) / deviation if varies else F.lit(0.0)
        for name, (mean, deviation, varies) in zip(_FEATURES, moments)
    }
    return profiles.withColumns(scaled), size


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[Point]:
    """Centres that each attract at least one point, fastest first."""
    centres = [list(row) for row in points.select(*_FEATURES).distinct().take(k + 1)]
    if len(centres) > k:
        features = points.select(array_to_vector(F.array(*_FEATURES)).alias("features"))
        model = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS).fit(features)
        centres = [centre.tolist() for centre in model.clusterCenters()]
        while (
            len(
                occupied := _cluster_means(
                    points.withColumn("cluster_id", _nearest_centroid(centres))
                )
            )
            < k
        ):
            centres = [centres[number - 1] for number in occupied]
            loneliest = (
                points.orderBy(
                    F.array_min(_centroid_distances(centres)).desc(), "endpoint"
                )
                .select(*_FEATURES)
                .first()
            )
            centres.append(list(loneliest))
    return sorted(
        centres, key=lambda centre: (centre[_FEATURES.index("execution_ms")], centre)
    )


def _cluster_means(members: DataFrame) -> dict[int, Point]:
    rows = members.groupBy("cluster_id").avg(*_FEATURES).collect()
    return {number: mean for number, *mean in sorted(rows)}


def _centroids_lit(centres: list[Point]) -> Column:
    return F.array(*map(F.lit, centres)).cast("array<array<double>>")


def _euclidean_distance(centre: Column) -> Column:
    return F.sqrt(
        sum((F.col(name) - centre[place]) ** 2 for place, name in enumerate(_FEATURES))
    )


def _centroid_distances(centres: list[Point]) -> Column:
    return F.transform(_centroids_lit(centres), _euclidean_distance)


def _nearest_centroid(centres: list[Point]) -> Column:
    distances = _centroid_distances(centres)
    return F.array_position(distances, F.array_min(distances)).cast("int")
