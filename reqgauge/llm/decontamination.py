"""Detect benchmark contamination in documents using a word-level Wu-Manber search.

The benchmark is indexed and shipped to every task, which avoids shuffling the corpus. A benchmark that is too
large for this is split into shards, which are searched sequentially.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqgauge.llm.frames import (
    SPANS_TYPE,
    annotate_documents,
    attach,
    unique_column_name,
    materialize_and_clean_shuffles,
    text_bytes,
    text_hash_key,
)
from reqgauge.llm.texts import (
    Terms,
    Texts,
    byte_class,
    coverage_mask,
    find_run_offsets,
    concat_ranges,
    find_true_runs,
    segment_sums,
)
from reqgauge.llm.wu_manber import WuManber

# Word bytes after lowercasing: digits, a-z and all non-ASCII bytes.
_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, spans {SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag words in `docs` covered by an n-gram of `ngram_size` words from any `benchmark` item (`item_id`, `text`).

    Shorter items must match in full. Words are split on non-alphanumeric ASCII characters, and A-Z is lowercased.
    Adds `n_words`, `n_hit`, the `spans` of matched words as UTF-8 byte ranges, the sorted `item_ids` as strings,
    and `contaminated`. Each task holds an index of about `shard_bytes` of benchmark text at a time; the shard size
    does not affect the result.

    Null texts and texts without words never match, in either input. Items with the same id count as one, and a
    null id becomes the empty string. The result for each row of `docs` depends only on its text.
    """
    if ngram_size < 1:
        raise ValueError("window must be at least 1")
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items_df = benchmark.select(item_id.alias("item_id"), text_bytes().alias("text"))
    total_bytes = (
        items_df.agg(F.sum(F.length("text") + F.length("item_id"))).first()[0] or 0
    )
    n_shards = max(1, -(-total_bytes // shard_bytes))

    def build_shard(shard_id: int) -> _BenchmarkShard:
        shard_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        )
        return _BenchmarkShard(shard_df.distinct().toArrow(), ngram_size)

    empty_spans = F.array().cast(SPANS_TYPE)
    if n_shards == 1:
        annotated_df = annotate_documents(
            docs, build_shard(0).scan, _CONTAMINATION_SCHEMA, empty_spans
        )
    else:
        scan_dfs = (
            annotate_documents(
                docs.select("text"),
                build_shard(shard_id).scan,
                _CONTAMINATION_SCHEMA,
                empty_spans,
            )
            for shard_id in range(1, n_shards)
        )
        hit_dfs = [
            materialize_and_clean_shuffles(
                df.filter("n_hit > 0").select(
                    text_hash_key().alias("key"), "spans", "item_ids"
                )
            )
            for df in scan_dfs
        ]
        merge_exprs = [
            F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "item_ids")
        ]
        prior_col = unique_column_name(docs, "earlier")
        joined_df = attach(
            docs,
            reduce(DataFrame.union, hit_dfs).groupBy("key").agg(F.struct(*merge_exprs)),
            prior_col,
        )
        annotated_df = annotate_documents(
            joined_df,
            build_shard(0).scan,
            _CONTAMINATION_SCHEMA,
            F.col(prior_col)["spans"],
        )
        item_ids = F.array_union(
            "item_ids", F.coalesce(F.col(prior_col)["item_ids"], F.array())
        )
        annotated_df = annotated_df.withColumn("item_ids", item_ids).drop(prior_col)
    return annotated_df.withColumns(
        {"item_ids": F.sort_array("item_ids"), "contaminated": F.col("n_hit") > 0}
    )


class _NgramIndex:
    """Index mapping distinct n-grams of one length to the benchmark items that contain them."""

    def __init__(self, words: Terms, items: np.ndarray, length: int):
        counts = np.diff(words.bounds)[items] - length + 1
        ngrams = np.lib.stride_tricks.sliding_window_view(words.codes, length)[
            concat_ranges(words.bounds[items], counts)
        ]
        patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
        packed_pairs = np.unique(pattern_ids.ravel() << 32 | np.repeat(items, counts))
        self.matcher = WuManber(patterns)
        self.items = (packed_pairs & 0xFFFFFFFF).astype(np.int32)
        self.bounds = find_run_offsets(packed_pairs >> 32)

    def items_of(self, pattern_ids: np.ndarray) -> list[int]:
        starts = self.bounds[pattern_ids]
        return np.unique(
            self.items[concat_ranges(starts, self.bounds[pattern_ids + 1] - starts)]
        ).tolist()


class _BenchmarkShard:
    """Search indexes for one shard, split by n-gram length so short items do not limit all Wu-Manber shifts."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = Texts.of(items["text"].combine_chunks()).lowered().words(_WORD_BYTES)
        lengths = np.minimum(np.diff(words.bounds), ngram_size)
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary = words.distinct
        self.windows = [
            _NgramIndex(words, np.flatnonzero(lengths == n), int(n))
            for n in np.unique(lengths)
            if n
        ]

    def scan(self, texts: Texts, prior_spans: pa.Array):
        """Return the `_CONTAMINATION_SCHEMA` columns, also counting spans found by other shards as hits."""
        texts = texts.lowered()
        words = texts.words(_WORD_BYTES)
        token_ids = (
            pc.index_in(words.distinct, value_set=self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        word_starts, word_ends = find_true_runs(texts.mask(_WORD_BYTES), texts.bounds)
        hit_mask = coverage_mask(
            *np.searchsorted(word_starts, texts.locate(prior_spans)), len(token_ids)
        )
        item_ids = defaultdict(set)
        for index in self.windows:
            starts, pattern_ids = index.matcher.search(token_ids)
            ends = starts + index.matcher.length
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            within_doc = ends <= words.bounds[rows + 1]
            hit_mask |= coverage_mask(
                starts[within_doc], ends[within_doc], len(token_ids)
            )
            packed_pairs = np.unique(rows[within_doc] << 32 | pattern_ids[within_doc])
            for row_pairs in np.split(
                packed_pairs, find_run_offsets(packed_pairs >> 32)
            )[1:-1]:
                item_ids[int(row_pairs[0] >> 32)].update(
                    self.item_ids[i] for i in index.items_of(row_pairs & 0xFFFFFFFF)
                )
        run_starts, run_ends = find_true_runs(hit_mask, words.bounds)
        item_id_lists = pa.array(
            [list(item_ids.get(row, ())) for row in range(len(texts))],
            pa.list_(pa.string()),
        )
        spans = texts.spans(word_starts[run_starts], word_ends[run_ends - 1])
        return (
            np.diff(words.bounds),
            segment_sums(hit_mask, words.bounds),
            spans,
            item_id_lists,
        )
