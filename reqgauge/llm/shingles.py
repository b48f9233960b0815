"""Build word shingle sets, with a cheap prefilter that prunes documents that cannot have a near duplicate.

A document can only be similar to another if few of its shingles are unique to it. Counting unique shingles in part of
the hash range gives a lower bound on their number, which is enough to prune nearly all original documents.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqgauge.llm.frames import (
    annotate_documents,
    compute_num_groups,
    map_chunks,
    materialize_and_clean_shuffles,
    text_bytes,
    text_hash_key,
)
from reqgauge.llm.texts import (
    Texts,
    lengths_to_offsets,
    find_run_offsets,
    ngram_hashes,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)

# Approximate amount of text per bucket, which yields one to two million shingles.
_TEXT_BYTES_PER_BUCKET = 8 << 20
# Use a broadcast join to look up the texts of up to this many ids, and a shuffle join above that.
_MAX_BROADCAST_IDS = 1_000_000

# Row kinds, by the contents of the two packed arrays: hashes and document ids; hashes only; document ids and set
# sizes; document ids and unique shingle counts.
_OWNED, _RECURRING, _SIZES, _OWN_COUNTS = range(4)
_PACKED_SCHEMA = "bucket long, kind long, keys binary, values binary"
_PACKED_COLUMNS = ["bucket", "kind", "keys", "values"]


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and their offsets.

    A non-empty text with fewer than `width` words yields a single shingle.
    """
    words = texts.lowered().words()
    vocabulary = words.distinct.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    n_words = np.diff(words.bounds)
    widths = np.minimum(n_words, width)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    offsets = lengths_to_offsets(counts)
    hashes = np.empty(offsets[-1], np.int64)
    for length in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == length)
        ngrams = ngram_hashes(
            word_hashes, concat_ranges(words.bounds[rows], counts[rows]), length
        )
        hashes[concat_ranges(offsets[rows], counts[rows])] = ngrams.view(np.int64)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_run_start = np.zeros(len(hashes) + 1, bool)
    is_run_start[find_run_offsets(hashes)] = is_run_start[offsets] = True
    return hashes[is_run_start[:-1]], lengths_to_offsets(
        segment_sums(is_run_start[:-1], offsets)
    )


def prefilter_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each row's `doc_id` and `n_shingles`, plus the text's `key`, `shingles` and `fingerprint` for candidates.

    A row is a candidate unless its id is unique and it provably cannot reach `threshold` with any other row. Only
    candidates are shingled a second time. An empty shingle set is null and has no fingerprint.
    """

    def compute_shingle_columns(texts: Texts):
        hashes, offsets = shingle_sets(texts, width)
        sets = [
            doc_hashes if len(doc_hashes) else None
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ]
        fingerprints = [
            None if doc_hashes is None else xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in sets
        ]
        return (
            np.diff(offsets),
            pa.array(sets, pa.list_(pa.int64())),
            pa.array(fingerprints, pa.binary()),
        )

    # Sampling twice the fraction of unique shingles that a match allows is enough to prune a text that is half unique.
    counts = materialize_and_clean_shuffles(
        _count_unique_shingles(
            docs, width, min(1.0, max(0.1, float(2 * (1 - threshold))))
        )
    )
    size = F.col("n_shingles")
    max_overlap = F.col("n_shingles") - F.col("n_own")
    may_match = (size > 0) & (
        max_overlap * threshold.denominator >= size * threshold.numerator
    )
    is_candidate = may_match | (F.col("n_rows") > 1)
    candidate_ids = counts.filter(is_candidate).select("owner")
    if candidate_ids.count() <= _MAX_BROADCAST_IDS:
        candidate_ids = F.broadcast(candidate_ids)

    candidates = docs.select("doc_id", _owner_id(), "text").join(
        candidate_ids, "owner", "left_semi"
    )
    sets = annotate_documents(
        candidates,
        compute_shingle_columns,
        "n_shingles long, shingles array<long>, fingerprint binary",
    )
    sets = sets.select(
        "doc_id", "n_shingles", text_hash_key().alias("key"), "shingles", "fingerprint"
    )
    non_candidates = counts.filter(~is_candidate).select(
        F.col("owner").alias("doc_id"), "n_shingles"
    )
    return sets.unionByName(non_candidates, allowMissingColumns=True)


def _owner_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("owner")


def _count_unique_shingles(
    docs: DataFrame, width: int, sample_fraction: float
) -> DataFrame:
    """Return `n_rows`, `n_shingles` and `n_own` for each document id (`owner`).

    `n_own` counts the shingles within `sample_fraction` of the hash range that occur in no other row.

    Postings are shuffled as one array per text chunk and hash bucket. A shingle that repeats within a chunk is sent
    once, without document ids, so a frequent shingle cannot skew its bucket. A row with a null id counts as two rows.
    """
    total_bytes = docs.agg(F.sum(F.length(text_bytes()))).first()[0]
    n_buckets = compute_num_groups(
        docs.sparkSession,
        int(sample_fraction * (total_bytes or 0)),
        _TEXT_BYTES_PER_BUCKET,
    )

    def build_postings(texts: Texts, chunk_doc_ids: pa.Array, n_rows: pa.Array):
        hashes, offsets = shingle_sets(texts, width)
        is_sampled = (hashes >> 48 & 0xFFFF) < sample_fraction * 0x10000
        hashes = hashes[is_sampled]
        doc_ids = chunk_doc_ids.to_numpy()[
            offsets_to_parent_indices(offsets)[is_sampled]
        ]
        is_unique = _occurs_once(hashes)
        duplicates = np.unique(hashes[~is_unique])
        parts = [
            _pack_buckets(_OWNED, hashes[is_unique], doc_ids[is_unique], n_buckets),
            _pack_buckets(_RECURRING, duplicates, np.zeros_like(duplicates), n_buckets),
            _pack_buckets(
                _SIZES,
                np.repeat(chunk_doc_ids.to_numpy(), n_rows),
                np.repeat(np.diff(offsets), n_rows),
                n_buckets,
            ),
        ]
        return map(pa.concat_arrays, zip(*parts))

    def count_unique_in_bucket(bucket: pa.Table) -> pa.Table:
        (hashes, doc_ids), (duplicates, _) = _unpack_bucket(
            bucket, _OWNED
        ), _unpack_bucket(bucket, _RECURRING)
        unique_counts = np.unique(
            doc_ids[_occurs_once(np.append(hashes, duplicates))[: len(doc_ids)]],
            return_counts=True,
        )
        parts = _pack_buckets(_OWN_COUNTS, *unique_counts, n_buckets), _pack_buckets(
            _SIZES, *_unpack_bucket(bucket, _SIZES), n_buckets
        )
        return pa.table(
            [pa.concat_arrays(pair) for pair in zip(*parts)], names=_PACKED_COLUMNS
        )

    def aggregate_by_doc(bucket: pa.Table) -> pa.Table:
        sizes = _unpack_bucket(bucket, _SIZES)
        unique_counts = _unpack_bucket(bucket, _OWN_COUNTS)
        doc_ids, n_rows = np.unique(sizes[0], return_counts=True)
        n_shingles, n_unique = (
            np.bincount(np.searchsorted(doc_ids, keys), values, len(doc_ids)).astype(
                np.int64
            )
            for keys, values in (sizes, unique_counts)
        )
        return pa.table(
            {
                "owner": doc_ids,
                "n_rows": n_rows,
                "n_shingles": n_shingles,
                "n_own": n_unique,
            }
        )

    rows = docs.select(
        text_bytes(),
        _owner_id(),
        F.when(F.col("doc_id").isNull(), 2).otherwise(1).alias("n_rows"),
    )
    partial_counts = (
        map_chunks(rows, build_postings, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_unique_in_bucket, _PACKED_SCHEMA)
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        aggregate_by_doc, "owner long, n_rows long, n_shingles long, n_own long"
    )


def _occurs_once(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    offsets = find_run_offsets(values[order])
    is_unique = np.zeros(len(values), bool)
    is_unique[order[offsets[:-1][np.diff(offsets) == 1]]] = True
    return is_unique


def _pack_buckets(
    kind: int, keys: np.ndarray, values: np.ndarray, n_buckets: int
) -> list[pa.Array]:
    """Hash-partition 64-bit keys and their values, returning columns with one packed row per non-empty bucket."""
    buckets = (
        ngram_hashes(keys, np.arange(len(keys)), 1) % np.uint64(n_buckets)
    ).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    offsets = find_run_offsets(buckets[order])
    bucket_ids = buckets[order[offsets[:-1]]].astype(np.int64)
    arrays = [
        Texts(column[order].tobytes(), 8 * offsets).to_arrow().cast(pa.binary())
        for column in (keys, values)
    ]
    return [pa.array(bucket_ids), pa.array(np.full_like(bucket_ids, kind)), *arrays]


def _unpack_bucket(bucket: pa.Table, kind: int) -> list[np.ndarray]:
    """Unpack the keys and values from all rows of the given `kind`."""
    columns = bucket.filter(bucket["kind"].to_numpy() == kind).select(
        ["keys", "values"]
    )
    return [
        np.frombuffer(
            b"".join(Texts.of(chunk).raw for chunk in column.chunks), np.int64
        )
        for column in columns
    ]
