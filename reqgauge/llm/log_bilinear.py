"""A log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted vector is the sum of the context embeddings, each multiplied by its position matrix. A candidate's score
is the dot product of its embedding with that vector plus its log-frequency, so an untrained model equals the unigram
model. The softmax is class-factored: symbols are grouped by frequency, and P(symbol) = P(class) * P(symbol | class).
Exact normalisation then takes two small matrix products instead of one over the full vocabulary.
"""

from __future__ import annotations

import math

import numpy as np

from reqgauge.llm.texts import find_run_offsets, offsets_to_parent_indices, segment_sums

_NOISE_TABLE_SIZE = 8192
_LEARNING_RATE = 0.25
_TRAINING_BATCH = 1024
_SCORING_BATCH = 1024
# Clip logits before the softmax so that their exponentials fit in float32.
_MAX_SCORE = 60


class LogBilinear:
    """Log-bilinear model with all parameters stored as rows of `weights`.

    The row order is: symbol output embeddings, class output embeddings, input embeddings, position matrices.
    `effort` is the AdaGrad accumulator: each row's sum of squared gradients, which scales down its learning rate.
    """

    def __init__(self, counts: np.ndarray, context: int, dimensions: int, seed: int):
        self.context = context
        self.log_unigrams = np.log(counts / counts.sum())
        sqrt_counts = np.sqrt(counts)
        self.class_bounds = find_run_offsets(
            (
                (np.cumsum(sqrt_counts) - sqrt_counts)
                / sqrt_counts.sum()
                * math.sqrt(len(counts))
            ).astype(int)
        )
        self.classes = offsets_to_parent_indices(self.class_bounds)
        self.first_class = len(counts)
        self.first_input = self.first_class + len(self.class_bounds) - 1
        self.first_position = self.first_input + len(counts)

        class_log_priors = np.log(
            segment_sums(counts, self.class_bounds) / counts.sum()
        )
        self.log_priors = np.append(
            self.log_unigrams - class_log_priors[self.classes], class_log_priors
        ).astype(np.float32)
        # Softmax groups: a symbol is normalised over its class, and a class over all classes.
        group_starts = np.append(
            self.class_bounds[self.classes],
            np.full(len(class_log_priors), self.first_class),
        )
        group_sizes = np.append(
            np.diff(self.class_bounds)[self.classes],
            np.full(len(class_log_priors), len(class_log_priors)),
        )
        self.first_rival = group_starts
        self.n_rivals = group_sizes
        # Log ratio of each row's unigram probability to its noise probability.
        self.log_odds = (self.log_priors + np.log(group_sizes)).astype(np.float32)
        noise_counts = np.ceil(np.exp(class_log_priors) * _NOISE_TABLE_SIZE).astype(int)
        self.noise_classes = np.repeat(
            self.first_class + np.arange(len(noise_counts)), noise_counts
        )
        self.log_odds[self.first_class :] = class_log_priors - np.log(
            noise_counts / noise_counts.sum()
        )

        input_embeddings = np.random.default_rng(seed).normal(
            0, 0.1 / math.sqrt(dimensions), (len(counts), dimensions)
        )
        weight_blocks = (
            np.zeros((self.first_input, dimensions)),
            input_embeddings,
            np.tile(np.eye(dimensions), (context, 1)),
        )
        self.weights = np.vstack(weight_blocks).astype(np.float32)
        self.effort = np.ones(len(self.weights), np.float32)

    def train(
        self, histories: np.ndarray, symbols: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one pass over the examples, in random order.

        The network learns to distinguish each target symbol from a noise symbol sampled uniformly from its class, and
        the target class from a noise class sampled by frequency.
        """
        order = rng.permutation(len(symbols))
        input_rows = histories.take(order, axis=0).astype(np.intp) + self.first_input
        symbols = symbols.take(order)
        classes = self.first_class + self.classes.take(symbols)
        noise_offsets = (rng.random(len(symbols)) * self.n_rivals.take(symbols)).astype(
            np.intp
        )
        noise_classes = self.noise_classes.take(
            rng.integers(len(self.noise_classes), size=len(symbols))
        )
        output_rows = np.stack(
            [
                symbols,
                classes,
                self.first_rival.take(symbols) + noise_offsets,
                noise_classes,
            ]
        )
        pair_indices = np.arange(self.weights.size // 2).reshape(len(self.weights), -1)
        for start in range(0, len(order), _TRAINING_BATCH):
            batch = slice(start, start + _TRAINING_BATCH)
            self._step(
                input_rows[batch],
                np.ascontiguousarray(output_rows[:, batch]),
                pair_indices,
            )

    def log_probabilities(
        self, histories: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the exactly normalised natural log-probability of each symbol given its history."""
        classes = self.classes[symbols]
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        result = np.empty(len(symbols))
        for example_indices in np.split(order, find_run_offsets(classes[order]))[1:-1]:
            class_row = self.first_class + classes[example_indices[0]]
            for start in range(0, len(example_indices), _SCORING_BATCH):
                batch = example_indices[start : start + _SCORING_BATCH]
                _, predicted = self._predict(
                    histories.take(batch, axis=0) + self.first_input
                )
                class_log_probs = self._log_softmax(
                    predicted, np.full(len(batch), class_row)
                )
                result[batch] = class_log_probs + self._log_softmax(
                    predicted, symbols[batch]
                )
        return result

    def _predict(self, input_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated input embeddings and the prediction, with element 0 fixed at 1 as a bias term."""
        input_embeddings = self.weights.take(input_rows, axis=0).reshape(
            len(input_rows), -1
        )
        predicted = input_embeddings @ self.weights[self.first_position :]
        predicted[:, 0] = 1
        return input_embeddings, predicted

    def _log_softmax(
        self, predicted: np.ndarray, output_rows: np.ndarray
    ) -> np.ndarray:
        """Return the log-probabilities of `output_rows`, which must all belong to the same softmax group."""
        group_start = self.first_rival[output_rows[0]]
        group_rows = slice(group_start, group_start + self.n_rivals[output_rows[0]])
        output_embeddings = self.weights[group_rows].copy()
        output_embeddings[:, 0] += self.log_priors[group_rows]
        logits = output_embeddings @ predicted.T
        np.clip(logits, -_MAX_SCORE, _MAX_SCORE, out=logits)
        target_logits = logits[output_rows - group_start, np.arange(len(output_rows))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def _step(
        self, input_rows: np.ndarray, output_rows: np.ndarray, pair_indices: np.ndarray
    ) -> None:
        """Run one logistic regression step. Each example's first two output rows are targets; the rest are noise."""
        input_embeddings, predicted = self._predict(input_rows)
        output_embeddings = self.weights.take(output_rows, axis=0)
        logits = np.einsum(
            "kbd,bd->kb", output_embeddings, predicted
        ) + self.log_odds.take(output_rows)
        errors = -0.5 - 0.5 * np.tanh(logits / 2)
        errors[:2] += 1

        predicted_grad = np.einsum("kb,kbd->bd", errors, output_embeddings)
        predicted_grad[:, 0] = 0
        input_grad = (predicted_grad @ self.weights[self.first_position :].T).reshape(
            input_rows.size, -1
        )
        self._ascend(output_rows, errors, predicted, pair_indices)
        self._ascend(input_rows.reshape(1, -1), 1, input_grad, pair_indices)
        self._ascend(
            np.arange(self.first_position, len(self.weights))[None],
            1,
            input_embeddings.T @ predicted_grad,
            pair_indices,
        )

    def _ascend(
        self,
        rows: np.ndarray,
        scales: np.ndarray | int,
        directions: np.ndarray,
        pair_indices: np.ndarray,
    ) -> None:
        """Apply an AdaGrad update in which `rows[k, b]` has the gradient `scales[k, b] * directions[b]`.

        `add.at` is the bottleneck, so adjacent values are added in pairs as complex numbers, addressed by
        `pair_indices`. It is also many times slower on an unpickled array than on a view of that array.
        """
        squared_grads = np.einsum("bd,bd->b", directions, directions) * (
            scales * scales
        )
        np.add.at(
            self.effort.view(np.float32),
            rows.ravel(),
            squared_grads.ravel().view(np.float32),
        )
        updates = np.einsum(
            "kb,bd->kbd",
            _LEARNING_RATE * scales / np.sqrt(self.effort.take(rows)),
            directions,
        )
        flat_indices = pair_indices.take(rows, axis=0).ravel()
        np.add.at(
            self.weights.view(np.complex64).ravel(),
            flat_indices,
            updates.ravel().view(np.complex64),
        )
