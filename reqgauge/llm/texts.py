"""Text batches stored in a contiguous byte buffer, and array utilities shared by operators.

Ragged data is a flat array plus offsets (`bounds` on `Texts` and `Terms`): item i spans `offsets[i]:offsets[i + 1]`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A chunk's intermediate arrays use tens of bytes of memory per byte of text.
CHUNK_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a regex character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` within each segment defined by `offsets`."""
    non_empty = offsets[:-1] < offsets[1:]
    totals = np.zeros(
        len(non_empty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at item boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one half-open range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def ngram_hashes(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the n-gram of `length` integers at each start position."""
    hashes = np.full(len(starts), length, np.uint64) * _HASH_MULTIPLIER
    for offset in range(length):
        hashes ^= values[offset:].take(starts).astype(np.uint64, copy=False)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def iter_chunk_ranges(
    offsets: np.ndarray, max_elements: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive item ranges of at most `max_elements` elements. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield start, end
        start = end


def lists(list_offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow array with one list of structs per item."""
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), structs)


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded terms of a text batch, in their original order. `codes` indexes into `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def places_in(self, vocabulary: pa.Array) -> pa.Array:
        """Return each distinct term's index in `vocabulary`, or null. Hashes `distinct` as it is the smaller side."""
        codes = (
            pc.index_in(vocabulary, value_set=self.distinct).fill_null(-1).to_numpy()
        )
        indices = np.full(len(self.distinct), -1)
        indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        return pa.array(indices, mask=indices < 0)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start of every window of `length` terms that fits within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - length + 1, 0)
        )


@dataclass(frozen=True)
class Texts:
    """A batch of byte strings concatenated into one buffer."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> Texts:
        """Build a batch from an Arrow string or binary array, treating nulls as empty strings."""
        if not len(array):
            return cls(b"", np.zeros(1, np.int64))
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            bytes(memoryview(data_buffer or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.raw)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def chunks(self, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[slice, Texts]]:
        """Yield (row slice, chunk) pairs of at most `max_bytes` bytes. An oversized text gets its own chunk."""
        for start, end in iter_chunk_ranges(self.bounds, max_bytes):
            offsets = self.bounds[start : end + 1]
            yield slice(start, end), Texts(
                self.raw[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def lowered(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.bounds)

    def indented(self) -> Texts:
        """Return a copy with a space prepended to each non-empty text."""
        non_empty = np.diff(self.bounds) > 0
        return Texts(
            np.insert(self.data, self.bounds[:-1][non_empty], 0x20).tobytes(),
            self.bounds + lengths_to_offsets(non_empty),
        )

    def mask(self, char_class: bytes) -> np.ndarray:
        """Return a mask of the bytes that match `char_class`, a table built by `byte_class`."""
        return np.frombuffer(self.raw.translate(char_class), bool)

    def word_counts(self, char_class: bytes = NON_SPACE) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                find_true_runs(self.mask(char_class), self.bounds)[0], self.bounds
            )
        )

    def words(self, char_class: bytes = NON_SPACE) -> Terms:
        """Tokenize each text into maximal runs of bytes that match `char_class`, a table built by `byte_class`."""
        word_mask = self.mask(char_class)
        starts, ends = find_true_runs(word_mask, self.bounds)
        words = Texts(self.data[word_mask].tobytes(), lengths_to_offsets(ends - starts))
        return words.as_terms(np.searchsorted(starts, self.bounds))

    def as_terms(self, offsets: np.ndarray) -> Terms:
        """Dictionary-encode these strings as terms, grouped into documents by `offsets`."""
        encoded = self.to_arrow().dictionary_encode()
        return Terms(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def locate(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text lists of byte ranges (`start`, `end`) to start and end offsets in the buffer."""
        base_offsets = np.repeat(
            self.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = spans.flatten().flatten()
        return base_offsets + starts.to_numpy(), base_offsets + ends.to_numpy()

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Convert buffer ranges, which must be in ascending order, to per-text span lists. Inverse of `locate`."""
        span_offsets = np.searchsorted(starts, self.bounds)
        base_offsets = self.bounds[offsets_to_parent_indices(span_offsets)]
        return lists(span_offsets, start=starts - base_offsets, end=ends - base_offsets)
