"""Count term frequencies in a corpus and aggregate per-term values by document."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqgauge.llm.frames import (
    annotate_documents,
    map_chunks,
    materialize_and_clean_shuffles,
    text_bytes,
)
from reqgauge.llm.texts import Terms, Texts, lists, segment_sums

Splitter = Callable[[Texts], Terms]

# Together, these limits cap the vocabulary sent to every task at about 25 MB.
MAX_COMMON_TERMS = 400_000
_MAX_COMMON_TERM_BYTES = 32


def count_terms(docs: DataFrame, splitter: Splitter) -> DataFrame:
    """Count the `occurrences` of each distinct `term`."""

    def count_chunk_terms(texts: Texts):
        terms = splitter(texts)
        return terms.distinct, np.bincount(terms.codes, minlength=len(terms.distinct))

    partial_counts = map_chunks(
        docs.select(text_bytes()), count_chunk_terms, "term binary, occurrences long"
    )
    return partial_counts.groupBy("term").agg(F.sum("occurrences").alias("occurrences"))


def collect_common_terms(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` of the most frequent short terms, in descending order of frequency.

    The frequency threshold comes from a log-scale histogram, which avoids sorting the full vocabulary.
    """
    short_terms = vocabulary.filter(F.length("term") <= _MAX_COMMON_TERM_BYTES)
    frequency_bin = F.floor(16 * F.log2("occurrences"))
    histogram = sorted(
        short_terms.groupBy(frequency_bin).count().collect(), reverse=True
    )
    cumulative_counts = accumulate(count for _, count in histogram)
    selected_bins = [
        row[0] for row, total in zip(histogram, cumulative_counts) if total <= limit
    ]
    common_terms = short_terms.filter(
        frequency_bin >= selected_bins[-1] if selected_bins else F.lit(False)
    ).toArrow()
    return common_terms.sort_by(
        [("occurrences", "descending"), ("term", "ascending")]
    ).combine_chunks()


def sum_term_values(
    docs: DataFrame,
    splitter: Splitter,
    vocabulary: DataFrame,
    common_terms: pa.Table,
    value_cols: list[str],
) -> DataFrame:
    """Replace `text` with `n_terms` and the sums of the vocabulary's `value_cols` over each document's terms.

    Joins per-document term frequencies to the vocabulary in two parts. `common_terms` would be hot join keys, so
    they use a map-side lookup and only the remaining terms are shuffled. Out-of-vocabulary terms contribute zero
    to the sums.
    """
    lookup_terms = common_terms["term"].cast(pa.large_binary()).combine_chunks()
    lookup_values = common_terms.select(value_cols)

    def sum_common_terms(texts: Texts):
        terms = splitter(texts)
        lookup_indices = terms.places_in(lookup_terms)
        common_sums = [
            segment_sums(
                lookup_values[name]
                .take(lookup_indices)
                .fill_null(0)
                .to_numpy()[terms.codes],
                terms.bounds,
            )
            for name in value_cols
        ]
        rare_positions = np.flatnonzero(
            lookup_indices.is_null().to_numpy(zero_copy_only=False)[terms.codes]
        )
        doc_indices = np.searchsorted(terms.bounds, rare_positions, "right") - 1
        doc_term_keys, frequency = np.unique(
            doc_indices << 32 | terms.codes[rare_positions], return_counts=True
        )
        offsets = np.searchsorted(doc_term_keys >> 32, np.arange(len(texts) + 1))
        rare_terms = lists(
            offsets,
            term=terms.distinct.take(doc_term_keys & 0xFFFFFFFF),
            frequency=frequency,
        )
        return np.diff(terms.bounds), *common_sums, rare_terms

    dtypes = dict(vocabulary.dtypes)
    value_schema = ", ".join(f"{name} {dtypes[name]}" for name in value_cols)
    annotated_docs = annotate_documents(
        docs,
        sum_common_terms,
        f"n_terms long, {value_schema}, rare array<struct<term: binary, frequency: int>>",
    )
    # Materialize the generated row IDs so that task retries cannot change them.
    partial_sums = materialize_and_clean_shuffles(
        annotated_docs.drop("text").withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    rare_sums = (
        partial_sums.select("serial", F.inline("rare"))
        .join(vocabulary, "term")
        .groupBy("serial")
        .agg(
            F.struct(
                *[
                    F.sum(F.col(name) * F.col("frequency")).alias(name)
                    for name in value_cols
                ]
            ).alias("rest")
        )
    )
    total_cols = {
        name: F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0))
        for name in value_cols
    }
    return (
        partial_sums.join(rare_sums, "serial", "left")
        .withColumns(total_cols)
        .drop("serial", "rare", "rest")
    )
