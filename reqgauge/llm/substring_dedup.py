"""Remove long duplicate substrings from a corpus by sorting suffixes (Lee et al., 2022).

A *window* is the first `min_bytes` bytes of a suffix. It is repeated if an adjacent suffix in sorted order has the same
prefix. A whole corpus is too large to sort in one task, so suffixes are partitioned by content:

1. A window's *anchor* is its minimum-hash substring (Schleimer et al., 2003). Identical windows have the same anchor
   at the same offset. Consecutive windows that share an anchor form a *segment*.
2. A segment with a unique anchor cannot contain a repeated window, so most text is never sorted.
3. Each set of identical segments is represented by at most two occurrences, its *witnesses*. Only these are sorted,
   and the result is joined back to every occurrence.
4. Witnesses are shuffled by anchor, and each task sorts their suffixes. Skewed anchors with too many witnesses are
   repartitioned using the whole window as the anchor.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqgauge.llm.frames import (
    SPANS_TYPE,
    annotate_documents,
    attach,
    unique_column_name,
    compute_num_groups,
    map_chunks,
    materialize_and_clean_shuffles,
    text_bytes,
    text_hash_key,
)
from reqgauge.llm.suffix_sort import powers, prefix_hashes, sort_suffixes
from reqgauge.llm.texts import (
    Texts,
    lengths_to_offsets,
    coverage_mask,
    find_run_offsets,
    offsets_to_parent_indices,
    iter_chunk_ranges,
    concat_ranges,
    find_true_runs,
    segment_sums,
)
from reqgauge.operators.skew import prepare_for_skew_join

# Modulo 2^64, some 1,024-byte strings collide for every base, so a sort at that depth might never pass verification.
MAX_WINDOW = 1000

_ANCHOR_BASE = 0x9E3779B97F4A7C13
_SCANNED_WINDOWS = 1 << 15
_WINDOWS_PER_BUCKET = 1 << 20
_SORTED_BYTES = 1 << 18


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, max_witnesses: int = 4096
) -> DataFrame:
    """Remove from `text` every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    All occurrences are removed, within and across documents, including overlapping ones. A match never crosses a
    document boundary. Adds `n_bytes`, `n_removed`, `spans` (the removed UTF-8 byte ranges) and `kept_bytes` (the exact
    remaining bytes). Partially removed characters are also dropped from the output `text`. `max_witnesses` limits how
    many witnesses a task sorts together and does not affect the result.

    Null texts stay null and count as zero bytes. Texts shorter than `min_bytes` are unchanged. Duplicate rows count
    as separate occurrences of their text. Document IDs are ignored.
    """
    if not 1 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW}")
    texts = docs.select(text_bytes().alias("text"), text_hash_key().alias("key"))
    repeats = _find_repeated_ranges(texts, min_bytes, -(-min_bytes // 4), max_witnesses)
    repeats_col = unique_column_name(docs, "repeats")
    # Ranges that start less than a window apart overlap. Merging them keeps the span list small for periodic text.
    binned_repeats = repeats.groupBy("key", F.floor(F.col("start") / min_bytes))
    merged_spans = binned_repeats.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    docs_with_repeats = attach(
        docs, merged_spans.groupBy("key").agg(F.collect_list("span")), repeats_col
    )
    schema = f"text string, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept_bytes binary"
    return annotate_documents(
        docs_with_repeats,
        _remove_spans,
        schema,
        F.col(repeats_col),
        F.col("text").isNull(),
    ).drop(repeats_col)


def _remove_spans(texts: Texts, repeats: pa.Array, is_null: pa.Array):
    removed_mask = coverage_mask(*texts.locate(repeats), len(texts.raw))
    n_bytes = np.diff(texts.bounds)
    n_removed = segment_sums(removed_mask, texts.bounds)
    kept_bytes = Texts(
        texts.data[~removed_mask].tobytes(), lengths_to_offsets(n_bytes - n_removed)
    )
    starts, ends = find_true_runs(~removed_mask, texts.bounds)
    parts = [
        texts.raw[start:end].decode(errors="ignore")
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    part_offsets = np.searchsorted(starts, texts.bounds).tolist()
    cleaned_texts = [
        None if null else "".join(parts[start:end])
        for start, end, null in zip(part_offsets, part_offsets[1:], is_null.to_pylist())
    ]
    return (
        pa.array(cleaned_texts, pa.string()),
        n_bytes,
        n_removed,
        texts.spans(*find_true_runs(removed_mask, texts.bounds)),
        kept_bytes.to_arrow(),
    )


def _find_repeated_ranges(
    texts: DataFrame, window_bytes: int, anchor_bytes: int, max_witnesses: int
) -> DataFrame:
    """Return byte ranges (`key`, `start`, `end`) covering exactly the repeated windows in `texts` (`text`, `key`)."""
    schema = (
        "key binary, position int, length int, lead int, anchor long, digest binary"
    )
    segments = materialize_and_clean_shuffles(
        map_chunks(
            texts,
            _SegmentFinder(window_bytes, anchor_bytes).find,
            schema,
            _SCANNED_WINDOWS * 16,
        )
    )
    repeated_anchors = prepare_for_skew_join(
        segments.groupBy("anchor").count().filter("count > 1")
    )
    segments = materialize_and_clean_shuffles(
        segments.join(repeated_anchors, "anchor", "left_semi")
    )
    witnesses = materialize_and_clean_shuffles(_select_witnesses(segments))

    # An anchor that spans the whole window has only two witnesses, barring hash collisions.
    is_skewed = (F.col("n_witnesses") > max_witnesses) & F.lit(
        anchor_bytes < window_bytes
    )
    n_windows, has_skew = witnesses.agg(
        F.sum(F.col("length") - window_bytes + 1), F.bool_or(is_skewed)
    ).first()
    n_buckets = compute_num_groups(
        texts.sparkSession,
        n_windows,
        _WINDOWS_PER_BUCKET * (window_bytes - anchor_bytes + 1) // window_bytes,
    )

    def sort_bucket(bucket: pa.Table) -> pa.Table:
        return _sort_bucket(bucket, window_bytes)

    bucketed_witnesses = _with_witness_text(
        witnesses.filter(~is_skewed), texts
    ).withColumn("bucket", F.pmod(F.xxhash64("anchor"), n_buckets))
    repeated_ranges = materialize_and_clean_shuffles(
        bucketed_witnesses.groupBy("bucket").applyInArrow(
            sort_bucket, "digest binary, start long, end long"
        )
    )
    if has_skew:
        skewed_texts = materialize_and_clean_shuffles(
            _with_witness_text(witnesses.filter(is_skewed), texts).select(
                "text", F.col("digest").alias("key")
            )
        )
        skewed_ranges = _find_repeated_ranges(
            skewed_texts, window_bytes, window_bytes, max_witnesses
        ).distinct()
        repeated_ranges = repeated_ranges.union(
            materialize_and_clean_shuffles(skewed_ranges)
        )
    doc_offset_cols = [
        (F.col("position") + F.col(name)).alias(name) for name in ("start", "end")
    ]
    return segments.join(repeated_ranges, "digest").select("key", *doc_offset_cols)


def _select_witnesses(segments: DataFrame) -> DataFrame:
    """Select the first and last occurrence of each distinct segment, with the `n_witnesses` count for its anchor."""
    location = F.struct("key", "position")
    first_and_last = F.slice(
        F.array(F.min(location), F.max(location)),
        1,
        F.least(F.count("*"), F.lit(2)).cast("int"),
    )
    distinct_segments = segments.groupBy("anchor", "digest", "length", "lead").agg(
        first_and_last.alias("places")
    )
    witness_counts = prepare_for_skew_join(
        distinct_segments.groupBy("anchor").agg(
            F.sum(F.size("places")).alias("n_witnesses")
        )
    )
    return (
        distinct_segments.join(witness_counts, "anchor")
        .select("*", F.inline("places"))
        .drop("places")
    )


def _with_witness_text(witnesses: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each witness's `anchor`, `digest` and `lead`, with its `text` sliced from the source document."""
    witness_list = F.collect_list(
        F.struct("anchor", "digest", "lead", "position", "length")
    ).alias("wanted")
    source_texts = texts.dropDuplicates(["key"]).join(
        witnesses.groupBy("key").agg(witness_list), "key"
    )

    def extract_segments(text: Column) -> Column:
        return F.transform(
            "wanted",
            lambda witness: witness.withField(
                "text", F.substring(text, witness.position + 1, witness.length)
            ),
        )

    # Bind the text as a lambda argument so it is read once; a column reference would copy all of it for every witness.
    return source_texts.select(
        F.inline(F.transform(F.array("text"), extract_segments)[0])
    ).drop("position", "length")


def _sort_bucket(bucket: pa.Table, window_bytes: int) -> pa.Table:
    """Sort suffixes grouped by anchor and anchor offset, and return the repeated ranges in each segment."""
    bucket = bucket.sort_by("anchor")
    segments = Texts.of(bucket["text"].combine_chunks())
    anchor_offsets = bucket["lead"].to_numpy()
    anchor_run_offsets = find_run_offsets(bucket["anchor"].to_numpy())
    is_repeated = np.zeros(len(segments.raw), bool)
    for anchor_start, anchor_end in iter_chunk_ranges(
        segments.bounds[anchor_run_offsets], _SORTED_BYTES
    ):
        row_start = anchor_run_offsets[anchor_start]
        row_end = anchor_run_offsets[anchor_end]
        base_offset = segments.bounds[row_start]
        offsets = segments.bounds[row_start : row_end + 1] - base_offset
        n_windows = np.diff(offsets) - window_bytes + 1
        group_ids = concat_ranges(
            offsets_to_parent_indices(anchor_run_offsets[anchor_start : anchor_end + 1])
            * window_bytes
            - anchor_offsets[row_start:row_end],
            n_windows,
        )
        packed_keys = np.sort(group_ids << 32 | concat_ranges(offsets[:-1], n_windows))
        data = segments.data[base_offset : base_offset + offsets[-1]]
        group_offsets = find_run_offsets(packed_keys >> 32)
        for group_start, group_end in iter_chunk_ranges(group_offsets, _SORTED_BYTES):
            starts = (
                packed_keys[group_offsets[group_start] : group_offsets[group_end]]
                & 0xFFFFFFFF
            )
            suffix_array, lcp = sort_suffixes(
                data,
                starts,
                group_offsets[group_start : group_end + 1] - group_offsets[group_start],
                window_bytes,
            )
            matches = np.flatnonzero(lcp == window_bytes)
            is_repeated[base_offset + suffix_array[matches]] = is_repeated[
                base_offset + suffix_array[matches + 1]
            ] = True
    starts, ends = find_true_runs(is_repeated, segments.bounds)
    row_indices = np.searchsorted(segments.bounds, starts, "right") - 1
    starts = starts - segments.bounds[row_indices]
    ends = ends - segments.bounds[row_indices] + window_bytes - 1
    repeated_ranges = pa.table(
        {"digest": bucket["digest"].take(row_indices), "start": starts, "end": ends}
    )
    return repeated_ranges.group_by(
        repeated_ranges.column_names, use_threads=False
    ).aggregate([])


class _SegmentFinder:
    def __init__(self, window_bytes: int, anchor_bytes: int):
        self.window = window_bytes
        self.anchor_bytes = anchor_bytes

    def find(self, texts: Texts, keys: pa.Array):
        """Return each segment's text key, position, length, anchor offset, anchor hash and digest."""
        n_windows = np.maximum(np.diff(texts.bounds) - self.window + 1, 0)
        scans = [
            self._scan(texts, scan_start)
            for scan_start in range(
                0, len(texts.raw) - self.window + 1, _SCANNED_WINDOWS
            )
        ]
        starts, anchor_positions, anchor_hashes = (
            np.concatenate(arrays)
            for arrays in zip(*scans, [np.empty(0, np.int64)] * 3)
        )
        row_indices = np.searchsorted(texts.bounds, starts, "right") - 1
        start_limits = (texts.bounds[:-1] + n_windows)[row_indices]
        # Drop splits caused only by a scan boundary, and segments that cross a document boundary.
        valid_indices = find_run_offsets(anchor_positions + row_indices)[:-1]
        valid_indices = valid_indices[
            starts[valid_indices] < start_limits[valid_indices]
        ]
        starts, anchor_positions, anchor_hashes, row_indices = (
            starts[valid_indices],
            anchor_positions[valid_indices],
            anchor_hashes[valid_indices],
            row_indices[valid_indices],
        )
        ends = (
            np.minimum(
                np.append(starts[1:], len(texts.raw)), start_limits[valid_indices]
            )
            + self.window
            - 1
        )
        digests = [
            xxhash.xxh3_128_digest(texts.raw[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        positions = starts - texts.bounds[row_indices]
        return (
            keys.take(row_indices),
            positions,
            ends - starts,
            anchor_positions - starts,
            anchor_hashes,
            pa.array(digests, pa.binary()),
        )

    @cached_property
    def _powers(self) -> tuple[np.ndarray, np.ndarray]:
        count = _SCANNED_WINDOWS + self.window
        return powers(_ANCHOR_BASE, count), powers(
            pow(_ANCHOR_BASE, -1, 1 << 64), count
        ) * np.uint64(_ANCHOR_BASE)

    def _scan(
        self, texts: Texts, scan_start: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scan a batch of windows, returning the start, anchor position and anchor hash at each new text or anchor."""
        base_powers, inverse_powers = self._powers
        prefixes = prefix_hashes(
            texts.data[scan_start : scan_start + _SCANNED_WINDOWS + self.window - 1],
            base_powers,
        )
        hashes = prefixes[self.anchor_bytes :] - prefixes[: -self.anchor_bytes]
        hashes = (hashes * inverse_powers[: len(hashes)]).view(np.int64)
        # Pack the position into the low bits so the sliding minimum breaks ties by leftmost position.
        minimizers = hashes & ~0xFFFFF | np.arange(len(hashes))
        width = 1
        target_width = self.window - self.anchor_bytes + 1
        while width < target_width:
            step = min(width, target_width - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        text_starts = (
            texts.bounds[
                slice(
                    *np.searchsorted(
                        texts.bounds, [scan_start, scan_start + len(minimizers)]
                    )
                )
            ]
            - scan_start
        )
        starts = np.union1d(find_run_offsets(minimizers)[:-1], text_starts)
        anchor_positions = minimizers[starts] & 0xFFFFF
        return (
            starts + scan_start,
            anchor_positions + scan_start,
            hashes[anchor_positions],
        )
