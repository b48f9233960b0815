"""Sort suffixes with mergesort, using polynomial hashes for comparisons.

Prefix hashes allow constant-time substring comparison, so a binary search can find the longest common prefix (LCP) of
two suffixes; the next byte determines their order (Karp and Rabin, 1987). Hashes can collide, so the result is
verified against the raw bytes, and the sort is retried with another base if verification fails.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from reqgauge.llm.texts import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_chunk_ranges,
    concat_ranges,
)

_VERIFIED_BYTES = 1 << 19


def powers(base: int, count: int) -> np.ndarray:
    """Return `base` raised to the powers 1 through `count`, modulo 2^64."""
    return np.cumprod(np.full(count, base, np.uint64))


def prefix_hashes(data: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted byte sum of every prefix of `data`, starting with the empty prefix."""
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * weights[: len(data)], out=hashes[1:])
    return hashes


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    group_offsets: np.ndarray,
    depth: int,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group of suffixes by their first `depth` bytes, all of which must lie within `data`.

    Returns the sorted `starts`, and each suffix's LCP length with the next in its group, capped at `depth`.
    """
    has_next = np.ones(len(starts), bool)
    has_next[group_offsets[1:][np.diff(group_offsets) > 0] - 1] = False
    pair_indices = np.flatnonzero(has_next)
    for base in bases or _generate_hash_bases():
        hashed_buffer = _HashedBuffer(data, base, depth)
        suffix_array = hashed_buffer.mergesort(starts, group_offsets)
        lcp = np.zeros(len(suffix_array), np.int64)
        lcp[pair_indices] = hashed_buffer.common_extension(
            suffix_array[pair_indices], suffix_array[pair_indices + 1]
        )
        if _verify_sort_order(
            data,
            suffix_array[pair_indices],
            suffix_array[pair_indices + 1],
            lcp[pair_indices],
            depth,
        ):
            return suffix_array, lcp
    raise ArithmeticError("Hashes collided under every base")


def _generate_hash_bases() -> Iterator[int]:
    """Generate bases congruent to 3 modulo 8, which have the maximum period modulo 2^64."""
    rng = np.random.default_rng(0)
    return (8 * int(rng.integers(1 << 60)) + 3 for _ in range(16))


class _HashedBuffer:
    def __init__(self, data: np.ndarray, base: int, depth: int):
        self.data, self.depth = data, depth
        self.powers = powers(base, len(data))
        self.prefixes = prefix_hashes(data, self.powers)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the hash-based LCP length of each suffix pair, capped at `depth`."""
        lcp = np.full(len(left), self.depth)
        # Scale each side by the other's power to avoid a division.
        left_scale, right_scale = self.powers.take(right), self.powers.take(left)

        def compute_hash_diff(length: np.ndarray | int) -> np.ndarray:
            return (
                self.prefixes.take(left + length) * left_scale
                - self.prefixes.take(right + length) * right_scale
            )

        baseline = compute_hash_diff(0)
        mismatches = np.flatnonzero(compute_hash_diff(self.depth) != baseline)
        left, right, baseline = (
            left[mismatches],
            right[mismatches],
            baseline[mismatches],
        )
        left_scale, right_scale = left_scale[mismatches], right_scale[mismatches]
        match_lengths = np.zeros(len(mismatches), np.int64)
        search_width = self.depth
        while search_width > 1 and len(mismatches):
            half = search_width // 2
            match_lengths += half * (
                compute_hash_diff(match_lengths + half) == baseline
            )
            search_width -= half
        lcp[mismatches] = match_lengths
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        compare_offsets = np.minimum(self.common_extension(left, right), self.depth - 1)
        return self.data.take(left + compare_offsets) <= self.data.take(
            right + compare_offsets
        )

    def mergesort(self, starts: np.ndarray, group_offsets: np.ndarray) -> np.ndarray:
        """Run a bottom-up mergesort, vectorized across all groups."""
        suffix_array = starts.copy()
        group_ids = offsets_to_parent_indices(group_offsets)
        indices = np.arange(len(starts))
        group_positions = indices - group_offsets[group_ids]
        group_sizes = np.diff(group_offsets)[group_ids]
        width = 1
        while (unsorted := group_sizes > width).any():
            indices = indices[unsorted]
            group_positions = group_positions[unsorted]
            group_sizes = group_sizes[unsorted]
            suffix_array[indices] = self._merge(
                suffix_array[indices], group_positions, group_sizes, width
            )
            width *= 2
        return suffix_array

    def _merge(
        self,
        suffix_array: np.ndarray,
        group_positions: np.ndarray,
        group_sizes: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Merge adjacent pairs of sorted runs of `width` suffixes.

        Each suffix in the right run is ranked within the left run. Ranking at decreasing strides limits each binary
        search to the gap between already ranked neighbours, so a merge takes a linear number of comparisons.
        """
        right_indices = np.flatnonzero(group_positions & width)
        run_positions = group_positions[right_indices] & (width - 1)
        left_starts = right_indices - run_positions - width
        n_remaining = np.minimum(
            group_sizes[right_indices] - group_positions[right_indices],
            width - run_positions,
        )
        ranks = np.zeros(len(right_indices), np.int64)
        lowest_set_bit = np.where(
            run_positions > 0, run_positions & -run_positions, width
        )
        for stride in (width >> shift for shift in range(width.bit_length())):
            batch = np.flatnonzero(lowest_set_bit == stride)
            low = np.where(
                run_positions[batch] > 0, ranks.take(batch - stride, mode="clip"), 0
            )
            high = np.where(
                stride < n_remaining[batch],
                ranks.take(batch + stride, mode="clip"),
                width,
            )
            while len(active := np.flatnonzero(low < high)):
                mid = (low[active] + high[active]) // 2
                targets = batch[active]
                is_after = self.in_order(
                    suffix_array[left_starts[targets] + mid],
                    suffix_array[right_indices[targets]],
                )
                low[active[is_after]], high[active[~is_after]] = (
                    mid[is_after] + 1,
                    mid[~is_after],
                )
            ranks[batch] = low
        merged = np.empty_like(suffix_array)
        is_unfilled = np.ones(len(suffix_array), bool)
        output_indices = left_starts + run_positions + ranks
        merged[output_indices], is_unfilled[output_indices] = (
            suffix_array[right_indices],
            False,
        )
        merged[is_unfilled] = suffix_array[group_positions & width == 0]
        return merged


def _verify_sort_order(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, lcp: np.ndarray, depth: int
) -> bool:
    """Check that adjacent suffixes share `lcp` bytes and then ascend, which verifies the full sort order."""
    has_mismatch = lcp < depth
    if (data[(left + lcp)[has_mismatch]] >= data[(right + lcp)[has_mismatch]]).any():
        return False
    # A pair's LCP follows from its first byte and the LCP of the pair one byte later, so long matches are read once.
    next_suffix = np.full(len(data) + 1, -1, np.int32)
    lcp_by_start = np.zeros(len(data) + 1, np.int32)
    next_suffix[left], lcp_by_start[left] = right, lcp
    needs_check = (
        (next_suffix[left + 1] != right + 1)
        | (lcp_by_start[left + 1] < lcp - 1)
        | (data[left] != data[right])
    )
    left, right, lcp = left[needs_check], right[needs_check], lcp[needs_check]
    return all(
        np.array_equal(
            *(
                data[concat_ranges(side[start:end], lcp[start:end])]
                for side in (left, right)
            )
        )
        for start, end in iter_chunk_ranges(lengths_to_offsets(lcp), _VERIFIED_BYTES)
    )
