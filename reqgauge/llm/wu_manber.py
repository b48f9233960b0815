"""Multi-pattern search over sequences of word IDs (Wu and Manber, 1994)."""

from __future__ import annotations

import numpy as np

from reqgauge.llm.texts import ngram_hashes, concat_ranges

# The scan is vectorized across cursors, each covering a segment of this many words.
_SEGMENT_LENGTH = 128


class WuManber:
    """Matcher for distinct, equal-length patterns given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(3, (self.length + 1) // 2)
        self.bits = min(24, max(12, (16 * len(patterns)).bit_length()))

        flat_patterns = patterns.ravel()
        starts = np.arange(len(patterns)) * self.length
        max_shift = min(self.length - self.block + 1, 255)
        self.shifts = np.full(1 << self.bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[self._last_block(flat_patterns, starts - shift)] = shift

        keys = self._keys(flat_patterns, starts)
        self.bucketed = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.bucketed]

    def search(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        starts = self.candidates(word_ids)
        keys = self._keys(word_ids, starts)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_ends = np.searchsorted(self.keys, keys, "right")
        starts = np.repeat(starts, bucket_ends - bucket_starts)
        pattern_indices = self.bucketed[
            concat_ranges(bucket_starts, bucket_ends - bucket_starts)
        ]
        is_match = np.ones(len(starts), bool)
        for offset in range(self.length):
            is_match &= (
                word_ids[starts + offset] == self.patterns[pattern_indices, offset]
            )
        return starts[is_match], pattern_indices[is_match]

    def candidates(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        n_starts = len(word_ids) - self.length + 1
        cursors = np.arange(0, n_starts, _SEGMENT_LENGTH)
        segment_ends = np.minimum(cursors + _SEGMENT_LENGTH, n_starts)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._last_block(word_ids, cursors)]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < segment_ends
            cursors = cursors[is_active]
            segment_ends = segment_ends[is_active]
        return np.concatenate(candidate_starts)

    def _last_block(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the last block of each window at `starts` to a shift table index."""
        hashes = ngram_hashes(word_ids, starts + self.length - self.block, self.block)
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def _keys(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys from the suffix bucket and a prefix hash, which avoids most comparisons in large buckets."""
        prefix_hashes = ngram_hashes(
            word_ids, starts, self.length - self.block
        ) >> np.uint64(32)
        return self._last_block(word_ids, starts) << 32 | prefix_hashes.astype(np.int64)
