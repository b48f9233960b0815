"""Remove boilerplate: lines that appear on many distinct sites.

A line repeated many times on one site may be real content, while a line shared across sites is typically a cookie
notice or a licence. Distinct sites per line are estimated with a HyperLogLog sketch, which supports map-side
aggregation and has a bounded size regardless of line frequency. Only lines near the threshold are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqgauge.llm.frames import (
    attach,
    unique_column_name,
    materialize_and_clean_shuffles,
    text_hash_key,
)

_WHITE_SPACE = " \t\x0b\x0c\r"
# Estimates more than this many standard errors from the threshold skip the exact count.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    precision: int = 10,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove from `text` every line that appears on at least `min_sites` distinct sites.

    Adds `n_lines` and `n_removed_lines`. Lines are split on line feeds and compared by 64-bit hash after trimming
    whitespace; retained lines keep their original bytes and order. Each sketch has 2^`precision` registers.

    Blank lines are always kept. Null text stays null, and null or empty texts have zero lines. All null sites count
    as a single site. Duplicate rows do not increase site counts and are all returned. A text duplicated across
    `min_sites` sites loses all its non-blank lines unless `copies_count_once` is set. In that case identical texts
    count towards only one of their sites, so a syndicated article loses only the lines shared by different texts.
    """
    lines = extract_site_lines(docs, site_col)
    lines = materialize_and_clean_shuffles(
        _sample_site_per_text(lines) if copies_count_once else lines
    )
    boilerplate = lines.join(
        materialize_and_clean_shuffles(
            find_boilerplate_lines(lines, min_sites, precision)
        ),
        "line_hash",
        "left_semi",
    )
    removed_col = unique_column_name(docs, "removed")
    lines_col = unique_column_name(docs, "parts")
    annotated = attach(
        docs, boilerplate.groupBy("key").agg(F.collect_set("position")), removed_col
    ).withColumn(lines_col, _split_lines())
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), removed_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: F.col(lines_col)[position]),
        "\n",
    )
    output_columns = {
        "text": F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
            cleaned_text
        ),
        "n_lines": F.when(F.col("text") != "", F.size(lines_col))
        .otherwise(0)
        .cast("long"),
        "n_removed_lines": F.coalesce(F.array_size(removed_col), F.lit(0)).cast("long"),
    }
    return annotated.withColumns(output_columns).drop(removed_col, lines_col)


def extract_site_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one narrow row per non-blank line: the text hash `key`, `position`, `line_hash` and hashed `site`."""
    site_hash = F.xxhash64(F.col(site_col).isNull(), site_col)
    texts = docs.select(
        text_hash_key().alias("key"),
        site_hash.alias("site"),
        _split_lines().alias("lines"),
    )
    lines = texts.select(
        "key", "site", F.posexplode_outer("lines").alias("position", "line")
    )
    trimmed_line = F.btrim("line", F.lit(_WHITE_SPACE))
    return lines.filter(trimmed_line != "").select(
        "key", "position", F.xxhash64(trimmed_line).alias("line_hash"), "site"
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int = 10
) -> DataFrame:
    """Find the lines from `extract_site_lines` that appear on at least `min_sites` sites.

    Returns `line_hash`, `n_sites` and `exact`, which is false if `n_sites` is an estimate.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = 1 + _STANDARD_ERRORS * 1.04 / math.sqrt(2**precision)
    lower_bound = math.floor(min_sites / margin)
    upper_bound = math.ceil(min_sites * margin)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", precision))
    line_stats = lines.groupBy("line_hash").agg(
        estimate.alias("n_sites"), F.count("*").alias("occurrences")
    )
    candidates = materialize_and_clean_shuffles(
        line_stats.filter(
            (F.col("n_sites") >= lower_bound) & (F.col("occurrences") >= min_sites)
        )
    )
    high_confidence = candidates.filter(F.col("n_sites") > upper_bound).select(
        "line_hash", "n_sites", F.lit(False).alias("exact")
    )
    borderline = lines.join(
        candidates.filter(F.col("n_sites") <= upper_bound), "line_hash", "left_semi"
    )
    # Include the site in the shuffle key to avoid skew from sending every occurrence of a line to one task.
    distinct_pairs = borderline.groupBy(F.xxhash64("line_hash", "site")).agg(
        F.first("line_hash").alias("line_hash")
    )
    exact_counts = (
        distinct_pairs.groupBy("line_hash")
        .agg(F.count("*").alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites)
    )
    return high_confidence.union(exact_counts.withColumn("exact", F.lit(True)))


def _sample_site_per_text(lines: DataFrame) -> DataFrame:
    """Pick one pseudo-random site per distinct text.

    Using the minimum site would map widely duplicated texts to the same site and hide their shared boilerplate.
    """
    sampled_site = F.min_by("site", F.xxhash64("key", "site"))
    return lines.groupBy("key", "position", "line_hash").agg(sampled_site.alias("site"))


def _split_lines() -> Column:
    return F.split("text", "\n")
