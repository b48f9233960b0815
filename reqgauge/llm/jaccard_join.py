"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. Filter out documents that provably have no match, and deduplicate identical shingle sets.
2. Index each set in one size-bounded block, chosen by its minimum hash, so similar sets tend to be co-located.
3. Route each set as a query to the blocks where its prefix (its rarest shingles) overlaps the prefix of an indexed
   set. The prefix filter (Xiao et al., 2008) guarantees that no other block contains a match.
4. Build an inverted index per block, and use DivideSkip to find the sets that reach the required overlap.

Each set only searches for smaller sets, so every matching pair is found once. When a family of near-duplicates (sets
with the same minimum hash) spans several blocks, the triangle inequality guarantees that the sets close to its core
shingles all match each other. They form a *clique*, and members skip searching their own clique.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from reqgauge.llm.divide_skip import InvertedIndex
from reqgauge.llm.frames import (
    unique_column_name,
    compute_num_groups,
    materialize_and_clean_shuffles,
    text_hash_key,
)
from reqgauge.llm.shingles import prefilter_shingle_sets
from reqgauge.operators.components import connected_components
from reqgauge.operators.skew import prepare_for_skew_join

BLOCK_SHINGLES = 250_000

# Families with at least this many sets get dedicated blocks, where their core shingles are factored out.
_MIN_FAMILY_SETS = 48


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (minimum id in its connected component) and `n_links`.

    Two rows are linked if the Jaccard similarity of their `width`-word shingle sets is at least `threshold`.
    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. Links are
    counted and merged within each task, so pairs are never shuffled. `block_shingles` controls the work per task
    and does not affect the result.

    A text with fewer than `width` words is a single shingle. Null or blank texts have no shingles and no links.
    Duplicate rows are linked to each other. Rows with null or duplicate ids are still matched on their text;
    `component_id` is null only if every id in the component is null.
    """
    return _assign_duplicate_groups(docs, width, threshold, block_shingles).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep one row with the minimum id from each group in `near_duplicate_groups`, preserving all columns.

    Rows with no words are kept, but rows with identical id and text are always deduplicated.
    """
    row_key_col = unique_column_name(docs, "identity")
    row_num_col = unique_column_name(docs, "place")
    linked = _assign_duplicate_groups(docs, width, threshold, block_shingles).where(
        "n_links > 0"
    )
    linked = materialize_and_clean_shuffles(
        linked.withColumn(row_key_col, _row_key(F.col("key")))
    )
    representatives = (
        linked.where("doc_id <=> component_id")
        .groupBy("leader")
        .agg(F.min(row_key_col).alias(row_key_col))
    )
    keys_to_drop = linked.select(row_key_col).subtract(
        representatives.select(row_key_col)
    )
    retained = docs.withColumn(row_key_col, _row_key(text_hash_key())).join(
        keys_to_drop, row_key_col, "left_anti"
    )
    ranked = retained.withColumn(
        row_num_col,
        F.row_number().over(Window.partitionBy(row_key_col).orderBy(row_key_col)),
    )
    return ranked.where(F.col(row_num_col) == 1).drop(row_key_col, row_num_col)


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the links of `near_duplicate_groups` as rows of `doc_id`, `other_id` (the larger id) and `similarity`.

    Documents with identical shingle sets are represented by their minimum id, and the duplicates are paired only
    with that id. Every link between distinct sets is returned, so large near-duplicate families produce many rows.
    """
    min_jaccard = _validate_threshold(width, threshold)
    doc_sets = materialize_and_clean_shuffles(
        prefilter_shingle_sets(docs, width, min_jaccard)
    )
    sets = _deduplicate_sets(doc_sets)

    def find_block_pairs(indexed: pa.Table, queries: pa.Table) -> pa.Table:
        index = _BlockIndex(indexed, min_jaccard)
        matches = [
            (np.full(len(rows), query_idx), rows, overlaps)
            for query_idx, rows, overlaps in index.matches(queries)
        ]
        query_idx, match_idx, overlap = (
            np.concatenate(arrays)
            for arrays in zip(*matches, [np.empty(0, np.int64)] * 3)
        )
        union_size = (
            queries["n_shingles"].to_numpy()[query_idx]
            + index.sizes[match_idx]
            - overlap
        )
        pair_ids = queries["first_id"].take(query_idx), index.sets["first_id"].take(
            match_idx
        )
        return pa.table(
            [*pair_ids, overlap / union_size], names=["one", "other", "similarity"]
        )

    blocks = _cogroup_blocks(
        _filter_shared_shingles(sets, min_jaccard).withColumn("clique", F.lit(None)),
        min_jaccard,
        block_shingles,
    )
    links = blocks.applyInArrow(
        find_block_pairs, "one long, other long, similarity double"
    )
    duplicates = doc_sets.join(
        sets.select("fingerprint", "first_id"), "fingerprint"
    ).where("doc_id != first_id")
    pairs = links.select(
        F.least("one", "other"), F.greatest("one", "other"), "similarity"
    )
    return pairs.union(duplicates.select("first_id", "doc_id", F.lit(1.0))).toDF(
        "doc_id", "other_id", "similarity"
    )


def _validate_threshold(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0.001 <= threshold <= 1:
        raise ValueError("width must be at least 1, and threshold from 0.001 to 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _row_key(text_key: Column) -> Column:
    return F.concat(
        text_key, F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    )


def _assign_duplicate_groups(
    docs: DataFrame, width: int, threshold: float, block_shingles: int
) -> DataFrame:
    """Return the `near_duplicate_groups` columns, plus the text hash `key` and group `leader` for linked rows."""
    min_jaccard = _validate_threshold(width, threshold)
    doc_sets = materialize_and_clean_shuffles(
        prefilter_shingle_sets(docs, width, min_jaccard)
    )
    sets = _deduplicate_sets(doc_sets)

    def build_block_forest(indexed: pa.Table, queries: pa.Table) -> pa.Table:
        return _BlockIndex(indexed, min_jaccard).forest(queries)

    candidates = _filter_shared_shingles(sets, min_jaccard)
    cliques = materialize_and_clean_shuffles(
        _find_cliques(candidates, min_jaccard, block_shingles)
    )
    clique_stats = prepare_for_skew_join(
        cliques.groupBy("clique").agg(
            F.min("node").alias("root"), F.sum("copies").alias("in_all")
        )
    )
    clique_links = cliques.join(clique_stats, "clique").select(
        "node", "root", F.col("in_all") - F.col("copies")
    )
    blocks = _cogroup_blocks(
        candidates.join(cliques.drop("copies"), "node", "left"),
        min_jaccard,
        block_shingles,
    )
    forest = materialize_and_clean_shuffles(
        blocks.applyInArrow(
            build_block_forest, "node long, root long, links long"
        ).union(clique_links)
    )
    components = connected_components(forest.select("node", "root"))
    node_attrs = sets.select(
        "node", "fingerprint", "first_id", (F.col("copies") - 1).alias("links")
    )
    for extra_attrs in (forest.drop("root"), components):
        node_attrs = node_attrs.unionByName(extra_attrs, allowMissingColumns=True)
    node_stats = materialize_and_clean_shuffles(
        node_attrs.groupBy("node").agg(
            F.max("fingerprint").alias("fingerprint"),
            F.max("first_id").alias("first_id"),
            F.sum("links").alias("links"),
            F.coalesce(F.max("leader"), "node").alias("leader"),
        )
    )
    min_ids = prepare_for_skew_join(
        node_stats.groupBy("leader").agg(F.min("first_id").alias("least_id"))
    )
    linked = doc_sets.drop("shingles").join(
        node_stats.join(min_ids, "leader"), "fingerprint"
    )
    all_docs = linked.unionByName(
        doc_sets.drop("shingles").where("fingerprint IS NULL"), allowMissingColumns=True
    )
    component_id = F.coalesce("least_id", F.col("doc_id").cast("long"))
    n_links = F.coalesce("links", F.lit(0))
    return all_docs.select(
        "doc_id",
        "key",
        "leader",
        "n_shingles",
        component_id.alias("component_id"),
        n_links.alias("n_links"),
    )


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Deduplicate sets with map-side aggregation, giving each distinct set a `node` id and a `copies` count."""
    groups = doc_sets.where("fingerprint IS NOT NULL").groupBy(
        "fingerprint", "n_shingles", "shingles"
    )
    sets = groups.agg(
        F.count("*").alias("copies"),
        F.min(F.col("doc_id").cast("long")).alias("first_id"),
    )
    return materialize_and_clean_shuffles(
        sets.withColumn("node", F.monotonically_increasing_id())
    )


def _prefix_shingles(overlap_ratio: Fraction) -> Column:
    """Return the prefix of a set's shingles that any overlap covering `overlap_ratio` of the set must intersect."""
    min_overlap = F.expr(
        f"(n_shingles * {overlap_ratio.numerator} + {overlap_ratio.denominator - 1}) div {overlap_ratio.denominator}"
    )
    return F.slice(
        "shingles",
        1,
        F.greatest(F.size("shingles") - min_overlap + 1, F.lit(0)).cast("int"),
    )


def _filter_shared_shingles(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Reduce each set to its shared shingles, sorted rarest first, and drop sets that share too few to match."""
    postings = sets.select("node", F.explode("shingles").alias("shingle"))
    shingle_counts = prepare_for_skew_join(
        postings.groupBy("shingle").count().where("count > 1")
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    shared = (
        postings.join(shingle_counts, "shingle")
        .repartition("node")
        .groupBy("node")
        .agg(sorted_shingles.alias("shingles"))
    )
    candidates = shared.join(sets.drop("shingles", "fingerprint"), "node").where(
        F.size(_prefix_shingles(min_jaccard)) > 0
    )
    return materialize_and_clean_shuffles(
        candidates.withColumns(
            {"family": F.array_min("shingles"), "load": F.size("shingles")}
        )
    )


def _find_cliques(
    sets: DataFrame, min_jaccard: Fraction, block_shingles: int
) -> DataFrame:
    """Return `node`, `copies` and `clique` for the sets close to the core of a family that exceeds one block.

    At threshold t, two sets match if and only if their symmetric difference is at most (1 - t) / (1 + t) of their
    combined size. This is guaranteed when each differs from the same core by at most that fraction of its own size.
    A shingle counts only towards the core of the largest family, so near-duplicates that lack that family's minimum
    hash can still be assigned to its clique.
    """
    families = sets.groupBy("family").agg(
        F.count("*").alias("n_sets"), F.sum("load").alias("family_load")
    )
    oversized_families = materialize_and_clean_shuffles(
        families.where(F.col("family_load") > block_shingles)
    )
    postings = sets.join(oversized_families, "family").withColumn(
        "shingle", F.explode("shingles")
    )
    majority_shingles = (
        postings.groupBy("shingle", "family", "n_sets")
        .count()
        .where("2 * count > n_sets")
    )
    cores = materialize_and_clean_shuffles(
        majority_shingles.groupBy("shingle").agg(
            F.max_by("family", F.struct("n_sets", "family")).alias("clique")
        )
    )
    core_sizes = prepare_for_skew_join(
        cores.groupBy("clique").agg(F.count("*").alias("core_size"))
    )
    core_overlaps = (
        postings.join(cores, "shingle")
        .groupBy("node", "copies", "n_shingles", "clique")
        .count()
    )
    tolerance = (1 - min_jaccard) / (1 + min_jaccard)
    distance = F.col("n_shingles") + F.col("core_size") - 2 * F.col("count")
    members = core_overlaps.join(core_sizes, "clique").where(
        distance * tolerance.denominator <= F.col("n_shingles") * tolerance.numerator
    )
    return members.groupBy("node", "copies").agg(F.min("clique").alias("clique"))


def _cogroup_blocks(
    sets: DataFrame, min_jaccard: Fraction, block_shingles: int
) -> PandasCogroupedOps:
    """Cogroup each block's indexed sets with its queries. Blocks with many queries are salted on `wave`."""
    n_blocks = compute_num_groups(
        sets.sparkSession, sets.agg(F.sum("load")).first()[0], block_shingles
    )
    in_clique = F.col("clique").isNotNull()
    sets = sets.withColumn(
        "family", F.shiftright(F.xxhash64(F.coalesce("clique", "family"), in_clique), 1)
    )
    n_splits = F.ceil(F.sum("load") / block_shingles).alias("parts")
    families = sets.groupBy("family").agg(
        n_splits, ((F.count("*") >= _MIN_FAMILY_SETS) | F.max(in_clique)).alias("apart")
    )
    dedicated_families = prepare_for_skew_join(
        families.where("apart OR parts > 1").drop("apart")
    )
    block_id = F.coalesce(
        F.col("family") + F.pmod(F.xxhash64("node"), "parts"),
        F.pmod("family", F.lit(n_blocks)),
    )
    # A clique's blocks have consecutive ids, so queries are routed to them as a single range.
    block_columns = {
        "block": block_id,
        "first": F.when(in_clique, F.col("family")).otherwise(block_id),
        "last": F.when(in_clique, F.col("family") + F.col("parts") - 1).otherwise(
            block_id
        ),
        "known": F.when(in_clique, F.col("family")),
    }
    assigned = materialize_and_clean_shuffles(
        sets.join(dedicated_families, "family", "left")
        .withColumns(block_columns)
        .drop("family", "parts", "clique")
    )

    # The overlap covers a larger fraction of the smaller set in a pair, so a shorter index prefix is sufficient.
    index_prefixes = assigned.withColumn(
        "shingle", F.explode(_prefix_shingles(2 * min_jaccard / (1 + min_jaccard)))
    )
    index_prefixes = index_prefixes.groupBy("shingle", "first", "last").agg(
        F.min("n_shingles").alias("smallest")
    )
    query_prefixes = assigned.select(
        "node",
        "load",
        "n_shingles",
        "known",
        F.explode(_prefix_shingles(min_jaccard)).alias("shingle"),
    )
    candidate_ranges = query_prefixes.join(index_prefixes, "shingle").where(
        "smallest <= n_shingles AND NOT first <=> known"
    )
    candidate_ranges = candidate_ranges.select(
        "node", "load", "first", "last"
    ).distinct()
    probes = materialize_and_clean_shuffles(
        candidate_ranges.select(
            "node", "load", F.explode(F.sequence("first", "last")).alias("block")
        )
    )

    salt_counts = prepare_for_skew_join(probes.groupBy("block").agg(n_splits))
    salt = F.pmod(F.xxhash64("node", "block"), "parts").alias("wave")
    queries = (
        probes.join(salt_counts, "block")
        .select("block", salt, "node")
        .join(assigned.drop("block"), "node")
    )
    indexed = assigned.join(salt_counts, "block").withColumn(
        "wave", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    columns = ["block", "wave", "node", "first_id", "copies", "n_shingles", "shingles"]
    indexed, queries = (
        df.select(columns).toDF(*columns).groupBy("block", "wave")
        for df in (indexed, queries)
    )
    return indexed.cogroup(queries)


def _sorted_shingle_arrays(sets: pa.Table) -> list[np.ndarray]:
    return [np.sort(row.values.to_numpy()) for row in sets["shingles"]]


class _BlockIndex:
    """Inverted index over one block's sets, which are sorted by size.

    For `core` shingles, which occur in most sets, the posting list stores the sets that lack the shingle instead.
    This keeps posting lists short for near-duplicates, and the overlap of two sets is derived from their symmetric
    differences with the core.
    """

    def __init__(self, sets: pa.Table, min_jaccard: Fraction):
        self.limit = min_jaccard
        self.sets = sets.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
        self.sizes, self.nodes = (
            self.sets["n_shingles"].to_numpy(),
            self.sets["node"].to_numpy(),
        )
        self.order = list(zip(self.sizes.tolist(), self.nodes.tolist()))
        shingle_arrays = _sorted_shingle_arrays(self.sets)
        distinct, counts = np.unique(
            np.concatenate([np.empty(0, np.int64), *shingle_arrays]), return_counts=True
        )
        self.core = distinct[2 * counts > max(len(shingle_arrays), _MIN_FAMILY_SETS)]
        core_comparisons = [self._against_core(shingles) for shingles in shingle_arrays]
        self.lists = InvertedIndex([difference for difference, _ in core_comparisons])
        self.in_core = np.array([core_overlap for _, core_overlap in core_comparisons])

    def matches(
        self, queries: pa.Table
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (query index, indices of matching smaller sets, overlap sizes) for each query that has a match."""
        numerator = self.limit.numerator
        denominator = self.limit.denominator
        query_sets = zip(
            queries["n_shingles"].to_pylist(),
            queries["node"].to_pylist(),
            _sorted_shingle_arrays(queries),
        )
        for query_idx, (size, node, shingles) in enumerate(query_sets):
            low = bisect_left(self.order, (-(-size * numerator // denominator),))
            high = bisect_left(self.order, (size, node))
            if low >= high:
                continue
            difference, core_overlap = self._against_core(shingles)
            min_overlaps = -(
                -(size + self.sizes[low:high]) * numerator // (numerator + denominator)
            )
            overlaps = self.in_core[low:high] + (core_overlap - len(self.core))
            rows, counts = self.lists.search(
                difference, max(1, int((min_overlaps - overlaps).min())), low, high
            )
            overlaps[rows - low] += counts
            match_offsets = np.flatnonzero(overlaps >= min_overlaps)
            if len(match_offsets):
                yield query_idx, match_offsets + low, overlaps[match_offsets]

    def forest(self, queries: pa.Table) -> pa.Table:
        """Return each linked `node`, its `root` (minimum node in its local component) and `links` (matching docs)."""
        nodes, node_indices = np.unique(
            np.append(self.nodes, queries["node"].to_numpy()), return_inverse=True
        )
        roots = np.arange(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        copies = self.sets["copies"].to_numpy()
        query_copies = queries["copies"].to_numpy()
        for query_idx, rows, _ in self.matches(queries):
            source = node_indices[len(self.nodes) + query_idx]
            neighbors = node_indices[rows]
            link_counts[source] += copies[rows].sum()
            link_counts[neighbors] += query_copies[query_idx]
            if (roots[neighbors] != roots[source]).any():
                roots_to_merge = np.append(roots[neighbors], roots[source])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)

    def _against_core(self, shingles: np.ndarray) -> tuple[np.ndarray, int]:
        """Return a set's symmetric difference with the core and the size of their intersection."""
        difference = np.setxor1d(shingles, self.core, assume_unique=True)
        return difference, (len(shingles) + len(self.core) - len(difference)) // 2
