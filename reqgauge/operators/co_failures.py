"""Group endpoints that fail in the same hours, which suggests a shared dependency.

Two endpoints share an edge when the Jaccard similarity of their failing hours is at least 0.25.
An outage makes many endpoints fail in the same hour, so a self-join on hour would be too large. Three exact
optimizations avoid it:

1. Each endpoint's hours are sorted by ascending number of failing endpoints. An edge is detected at the first
   common hour, and depends only on the two suffixes starting at that hour and the two failing-hour counts.
   Suffixes too short to reach the threshold are pruned.
2. Endpoints with the same suffix and failing-hour count form one cohort. High-frequency hours sort last, so
   their suffixes are short and all their endpoints collapse into a few cohorts.
3. Cohorts with an edge to their hour's longest suffix are connected through it and not compared with each other.

A suffix is stored as a bitmap with one bit per calendar hour. The remaining cohorts are joined in blocks of
bounded size, and the bitmaps are compared in the join condition, so only matching pairs are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqgauge.functions.clock import HOUR, truncate_to_period
from reqgauge.operators.components import connected_components
from reqgauge.operators.incidents import is_error_rate_elevated
from reqgauge.operators.skew import prepare_for_skew_join
from reqgauge.operators.totals import aggregate_totals
from reqgauge.scratch import checkpointed

_MIN_OVERLAP_DIVISOR = 4
_COHORTS_PER_BLOCK = 500


def co_failing_endpoints(
    logs: DataFrame, min_errors: int = 3, factor: int = 2
) -> DataFrame:
    """Return every endpoint with at least one failing hour, along with its co-failure group.

    A failing hour has at least `min_errors` errors and at least `factor` times the endpoint's overall error rate.
    """
    window = Window.partitionBy("endpoint")
    is_elevated = is_error_rate_elevated(
        factor, F.sum("error_count").over(window), F.sum("total_requests").over(window)
    )
    failures = (
        aggregate_totals(
            logs, "endpoint", truncate_to_period("request_time", HOUR).alias("hour")
        )
        .withColumn("is_unusual", is_elevated)
        .filter((F.col("error_count") >= min_errors) & F.col("is_unusual"))
    )
    return group_by_shared_hours(failures.select("endpoint", "hour"))


def group_by_shared_hours(
    failures: DataFrame, block_size: int = _COHORTS_PER_BLOCK
) -> DataFrame:
    """Group endpoints into connected components, given distinct (`endpoint`, `hour`) rows."""
    endpoints = checkpointed(_hour_bitmaps(failures))
    suffixes = _suffix_bitmaps(endpoints)
    cohorts = checkpointed(_build_cohorts(suffixes))
    edges = checkpointed(_find_cohort_edges(cohorts, block_size))
    # All members of a cohort share its edges, so a single edge connects the whole cohort.
    connected_cohorts = cohorts.join(edges, ["speaker", "hour"], "left_semi")
    member_edges = suffixes.join(connected_cohorts, ["tail", "failing_hours"]).select(
        "endpoint", "speaker"
    )
    components = connected_components(
        member_edges.union(edges.select("speaker", "partner"))
    )

    grouped = endpoints.join(
        components, F.col("endpoint") == F.col("node"), "left"
    ).select(
        "endpoint",
        "failing_hours",
        F.coalesce("leader", "endpoint").alias("group_leader"),
    )
    group_sizes = grouped.groupBy("group_leader").agg(F.count("*").alias("group_size"))
    return grouped.join(prepare_for_skew_join(group_sizes), "group_leader").select(
        *grouped.columns, "group_size"
    )


def _hour_bitmaps(failures: DataFrame) -> DataFrame:
    """Encode each endpoint's shared hours as indices (`bits`, most frequent first) and a `bitmap` of 64-bit words."""
    counts = failures.groupBy("hour").count().filter("count > 1")
    indices = counts.select(
        "hour",
        (F.row_number().over(Window.orderBy(F.desc("count"), "hour")) - 1).alias("bit"),
    )
    word_sql = "aggregate(filter(bits, bit -> bit div 64 = word), 0L, (set, bit) -> set | shiftleft(1L, bit % 64))"
    return (
        failures.join(indices, "hour", "left")
        .groupBy("endpoint")
        .agg(
            F.sort_array(F.collect_list("bit")).alias("bits"),
            F.count("*").alias("failing_hours"),
        )
        .withColumn(
            "bitmap",
            F.expr(
                f"transform(sequence(0, array_max(bits) div 64), word -> {word_sql})"
            ),
        )
    )


def _suffix_bitmaps(endpoints: DataFrame) -> DataFrame:
    """For each `hour` that could be an edge's first common hour, build a bitmap of it and all more frequent hours."""
    full_words = "slice(bitmap, 1, int(hour div 64))"
    last_word = "bitmap[hour div 64] & shiftrightunsigned(-1L, 63 - hour % 64)"
    return (
        endpoints.select("*", F.posexplode("bits").alias("place", "hour"))
        .withColumn("length", F.col("place") + 1)
        .filter(F.col("length") * _MIN_OVERLAP_DIVISOR >= F.col("failing_hours"))
        .selectExpr(
            "endpoint",
            "failing_hours",
            "hour",
            "length",
            f"concat({full_words}, array({last_word})) AS tail",
        )
    )


def _count_common_hours(left_col: str, right_col: str) -> Column:
    counts = F.zip_with(
        left_col, right_col, lambda left, right: F.bit_count(left.bitwiseAND(right))
    )
    return F.aggregate(counts, F.lit(0), lambda acc, count: acc + count)


def _has_min_overlap(
    overlap: Column, left_count_col: str, right_count_col: str
) -> Column:
    """Check whether `overlap` meets the similarity threshold, given both endpoints' failing-hour count columns."""
    return overlap * (_MIN_OVERLAP_DIVISOR + 1) >= F.col(left_count_col) + F.col(
        right_count_col
    )


def _build_cohorts(suffixes: DataFrame) -> DataFrame:
    """Return one row per cohort, keyed by `hour` and minimum endpoint (`speaker`), with the hour's `hub` if linked."""
    cohorts = suffixes.groupBy("tail", "failing_hours", "hour", "length").agg(
        F.min("endpoint").alias("speaker")
    )
    sort_key = F.struct(-F.col("length"), "failing_hours", "speaker", "tail")
    hubs = cohorts.groupBy("hour").agg(F.min(sort_key).alias("longest"))
    matches_hub = _has_min_overlap(
        _count_common_hours("tail", "longest.tail"),
        "failing_hours",
        "longest.failing_hours",
    )
    hub = F.when(matches_hub, F.col("longest.speaker"))
    return cohorts.join(prepare_for_skew_join(hubs), "hour").select(
        *cohorts.columns, hub.alias("hub")
    )


def _find_cohort_edges(cohorts: DataFrame, block_size: int) -> DataFrame:
    """Return `hour`, `speaker` and `partner` for every cohort edge, including self-loops for edges within a cohort."""
    cohort_struct = F.struct("speaker", "failing_hours", "length", "tail")
    unmatched = cohorts.filter(F.col("hub").isNull())
    blocks = prepare_for_skew_join(
        unmatched.groupBy("hour").agg(F.ceil(F.count("*") / block_size).alias("blocks"))
    )
    block_id = F.pmod(F.xxhash64("speaker"), "blocks").alias("block")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    salted = unmatched.join(blocks, "hour").select(
        "hour", block_id, cohort_struct.alias("other")
    )
    replicated = cohorts.join(blocks, "hour").select(
        "hour", all_block_ids, cohort_struct.alias("one"), "hub"
    )

    is_canonical = F.col("hub").isNotNull() | (
        F.col("one.speaker") <= F.col("other.speaker")
    )
    is_candidate, is_match = (
        _has_min_overlap(overlap, "one.failing_hours", "other.failing_hours")
        for overlap in (
            F.least("one.length", "other.length"),
            _count_common_hours("one.tail", "other.tail"),
        )
    )
    edges_sql = "stack(2, one.speaker, other.speaker, other.speaker, one.speaker) AS (speaker, partner)"
    edges = (
        replicated.join(salted, ["hour", "block"])
        .filter(is_canonical & is_candidate & is_match)
        .selectExpr("hour", edges_sql)
    )
    return edges.union(
        cohorts.filter(F.col("hub").isNotNull()).select("hour", "speaker", "hub")
    )
