"""T-occurrence search on inverted lists with DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# Cost ratio of probing a long list to merging a short one, taken from the paper.
_MU = 0.0085
# Advance the heap by this many set ids at a time, counting the postings in that range as one batch.
_STRIDE = 256

_EMPTY_IDS = np.empty(0, np.int64)


class InvertedIndex:
    """Index mapping each token to a sorted posting list of the ids of the sets that contain it."""

    def __init__(self, token_sets: Sequence[np.ndarray]):
        self.n_sets = len(token_sets)
        self.tokens, codes = np.unique(
            np.concatenate([_EMPTY_IDS, *token_sets]), return_inverse=True
        )
        set_ids = np.repeat(
            np.arange(self.n_sets), np.fromiter(map(len, token_sets), np.int64)
        )
        self.postings = np.sort(codes * self.n_sets + set_ids)
        self.members = (self.postings % self.n_sets).astype(np.int32)

    def search(
        self, query: np.ndarray, threshold: int, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlap counts of sets in `[low, high)` sharing at least `threshold` tokens with `query`.

        The short posting lists are merged to find candidates that could reach the threshold if they also appear in
        all the long lists. Only those candidates are looked up in the long lists, using binary search.
        """
        if min(len(query), len(self.tokens)) < threshold:
            return _EMPTY_IDS, _EMPTY_IDS
        positions = np.searchsorted(self.tokens, query)
        base_keys = (
            positions[self.tokens.take(positions, mode="clip") == query] * self.n_sets
        )
        starts = np.searchsorted(self.postings, base_keys + low)
        ends = np.searchsorted(self.postings, base_keys + high)
        lengths = ends - starts
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        if len(longest_first) < threshold:
            return _EMPTY_IDS, _EMPTY_IDS
        n_long = min(
            threshold - 1, int(threshold / (_MU * math.log2(lengths.max()) + 1))
        )
        long_lists = longest_first[:n_long]
        short_lists = longest_first[n_long:]

        candidate_ids, counts = self._merge_skip(
            starts[short_lists], ends[short_lists], threshold - n_long
        )
        probes = base_keys[long_lists, None] + candidate_ids
        counts += (
            self.postings.take(np.searchsorted(self.postings, probes), mode="clip")
            == probes
        ).sum(axis=0)
        return candidate_ids[counts >= threshold], counts[counts >= threshold]

    def _merge_skip(
        self, starts: np.ndarray, ends: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and occurrence counts of sets that appear in at least `threshold` of the given posting lists."""
        members = memoryview(self.members)
        heap = list(zip(self.members[starts].tolist(), starts.tolist(), ends.tolist()))
        heapify(heap)
        set_ids, counts = [_EMPTY_IDS], [_EMPTY_IDS]
        while len(heap) >= threshold:
            min_id, popped = heap[0][0], []
            stop_id = min_id + _STRIDE
            while heap and heap[0][0] < stop_id:
                popped.append(heappop(heap))
            if len(popped) < threshold:
                # Skip to the head of the threshold-th list, since no smaller id can appear in enough lists.
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                stop_id = heap[0][0]
            consumed = []
            for _, start, end in popped:
                cursor = bisect_left(members, stop_id, start, end)
                consumed.append(members[start:cursor])
                if cursor < end:
                    heappush(heap, (members[cursor], cursor, end))
            if len(popped) >= threshold:
                batch_counts = np.bincount(
                    np.frombuffer(b"".join(consumed), np.int32) - min_id
                )
                match_offsets = np.flatnonzero(batch_counts >= threshold)
                set_ids.append(match_offsets + min_id)
                counts.append(batch_counts[match_offsets])
        return np.concatenate(set_ids), np.concatenate(counts)
