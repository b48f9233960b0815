"""Connected components by alternating large-star and small-star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It needs few iterations even for
long chains, never increases the edge count, and handles high-degree nodes using only joins and min aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqgauge.operators.skew import prepare_for_skew_join
from reqgauge.scratch import checkpointed


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `leader`, the minimum node in its component.

    Leaders themselves have no row.
    """
    node_cols = pairs.columns
    edges = _canonical_edges(pairs.select(F.greatest(*node_cols), F.least(*node_cols)))
    while not _is_star_forest(edges):
        edges = _canonical_edges(_small_star(_canonical_edges(_large_star(edges))))
    return edges


def _canonical_edges(pairs: DataFrame) -> DataFrame:
    """Deduplicate edges and drop self-loops. Each edge points from a `node` to a smaller `leader`."""
    return checkpointed(
        pairs.toDF("node", "leader").filter(F.col("node") != F.col("leader")).distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(F.col("node").alias("centre")).agg(F.min("leader").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _min_neighbours(edges), F.col("leader") == F.col("centre"), "left"
    )
    return joined.select("node", F.coalesce("least", "leader"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(_min_neighbours(edges), F.col("node") == F.col("centre"))
    return joined.select(
        F.when(F.col("leader") == F.col("least"), F.col("node")).otherwise(
            F.col("leader")
        ),
        "least",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a leader appears in no other edge."""
    nodes = edges.select("node", F.lit(True).alias("follows")).union(
        edges.select("leader", F.lit(False))
    )
    return (
        nodes.groupBy("node")
        .agg((F.max("follows") & (F.count("*") > 1)).alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
