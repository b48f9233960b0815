"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd

from reqgauge.llm.texts import Texts, find_run_offsets, offsets_to_parent_indices


class PieceTrie:
    """A trie of the pieces that can occur within a word, plus all single bytes so that any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted(
            {piece for piece in pieces if b" " not in piece[1:]}
            | {bytes([b]) for b in range(256)}
        )
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = -1
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children))
            terminal_nodes.append(node)
        self.steps = pd.Index(np.fromiter(children, np.int64))
        self.piece_at = np.full(len(children), -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def matches(self, raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, length and piece id of every match in a buffer of space-prefixed words."""
        data = np.frombuffer(raw + b" ", np.uint8)
        starts = np.arange(len(raw))
        nodes = np.full(len(raw), -1)
        matches_by_length = []
        while len(starts):
            nodes = self.steps.get_indexer(
                nodes * 256 + data[starts + len(matches_by_length)]
            )
            active = np.flatnonzero(nodes >= 0)
            starts, nodes = starts[active], nodes[active]
            piece_ids = self.piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            matches_by_length.append(
                (
                    starts[matched],
                    np.full(len(matched), len(matches_by_length) + 1),
                    piece_ids[matched],
                )
            )
        return tuple(np.concatenate(column) for column in zip(*matches_by_length))


class Lattice:
    """A segmentation graph with a node at every byte boundary of each word and an edge for each matching piece."""

    def __init__(self, trie: PieceTrie, words: Texts):
        words = words.indented()
        starts, lengths, self.pieces = trie.matches(words.raw)
        self.words = offsets_to_parent_indices(words.bounds)[starts]
        self.sources = starts + self.words
        self.targets = self.sources + lengths
        node_offsets = words.bounds + np.arange(len(words) + 1)
        self.firsts = node_offsets[:-1]
        self.lasts = node_offsets[1:] - 1

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations, for each row of `log_probabilities`."""
        return self._forward(log_probabilities)[:, self.lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model, weighting segmentations by posterior probability."""
        model = log_probabilities[None]
        [forward] = self._forward(model)
        [backward] = self._sweep(
            model, self.targets, self.sources, self.lasts[self.words] - self.sources
        )
        edge_scores = (
            forward[self.sources]
            + log_probabilities[self.pieces]
            + backward[self.targets]
        )
        posteriors = np.exp(edge_scores - forward[self.lasts][self.words])
        return np.bincount(
            self.pieces, posteriors * word_counts[self.words], len(log_probabilities)
        )

    def _forward(self, models: np.ndarray) -> np.ndarray:
        return self._sweep(
            models, self.sources, self.targets, self.targets - self.firsts[self.words]
        )

    def _sweep(
        self,
        models: np.ndarray,
        src_nodes: np.ndarray,
        dst_nodes: np.ndarray,
        depths: np.ndarray,
    ) -> np.ndarray:
        """Sum the path probabilities into every node in log space. Each depth is vectorized across words and models."""
        order = np.argsort(depths << 32 | dst_nodes)
        src_nodes = src_nodes[order]
        piece_ids = self.pieces[order]
        edge_offsets = find_run_offsets(dst_nodes[order])
        first_edges = order[edge_offsets[:-1]]
        nodes = dst_nodes[first_edges]
        depth_offsets = find_run_offsets(depths[first_edges]).tolist()
        node_scores = np.zeros((len(models), self.lasts[-1] + 1))
        for start, end in zip(depth_offsets, depth_offsets[1:]):
            low, high = edge_offsets[start], edge_offsets[end]
            path_scores = node_scores.take(src_nodes[low:high], axis=1) + models.take(
                piece_ids[low:high], axis=1
            )
            node_scores[:, nodes[start:end]] = np.logaddexp.reduceat(
                path_scores, edge_offsets[start:end] - low, axis=1
            )
        return node_scores
