"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over precomputed candidate segments.

A labelling segments a line into bounded-length entities and single outside (non-entity) tokens. Its score is the sum
of each entity's span-level feature weights, plus a transition weight for each pair of adjacent entities.
Outside tokens score 0. In the dynamic programming tables, label 0 is outside and label ``k + 1`` is entity type ``k``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tastegrid.kernels import arrays

LOG_ZERO = -1e9


class Segments(NamedTuple):
    """Ordered candidate segments, each with a line index, start token, token count and row of feature indices."""

    lines: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class SemiMarkovCrf:
    """A CRF with feature weights ``weights[feature, type]`` and transition weights ``touching[type, next_type]``."""

    weights: np.ndarray
    touching: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Segments, np.ndarray]],
        n_features: int,
        n_types: int,
        epochs: int = 2,
        learning_rate: float = 0.4,
    ) -> SemiMarkovCrf:
        """Maximise the likelihood with AdaGrad. Each batch holds candidates and gold types (-1 for non-entities)."""
        model = cls(
            np.zeros((n_features, n_types), np.float32), np.zeros((n_types, n_types))
        )
        grad_sq_sum = np.full_like(model.weights, 0.1)
        transition_grad_sq_sum = np.full_like(model.touching, 0.1)
        for segments, types in list(batches) * epochs:
            errors, transition_grad = model.expectations(segments)
            gold = np.flatnonzero(types >= 0)
            errors[gold, types[gold]] -= 1
            lines = segments.lines[gold]
            starts = segments.starts[gold]
            sizes = segments.sizes[gold]
            is_adjacent = (lines[1:] == lines[:-1]) & (
                starts[1:] == (starts + sizes)[:-1]
            )
            np.subtract.at(
                transition_grad,
                (types[gold][:-1][is_adjacent], types[gold][1:][is_adjacent]),
                1,
            )

            has_error = np.abs(errors).max(axis=1) > 1e-4
            active_features, inverse = np.unique(
                segments.features[has_error].ravel(), return_inverse=True
            )
            feature_errors = np.repeat(
                errors[has_error].T, segments.features.shape[1], axis=1
            )
            gradient = np.column_stack(
                [
                    np.bincount(inverse, error, len(active_features))
                    for error in feature_errors
                ]
            )
            grad_sq_sum[active_features] += gradient**2
            model.weights[active_features] -= (
                learning_rate * gradient / np.sqrt(grad_sq_sum[active_features])
            )
            transition_grad_sq_sum += transition_grad**2
            model.touching[:] -= (
                learning_rate * transition_grad / np.sqrt(transition_grad_sq_sum)
            )
        return model

    def scores(self, segments: Segments) -> np.ndarray:
        """Score each candidate for each entity type."""
        return sum(self.weights.take(column, axis=0) for column in segments.features.T)

    def may_be_chosen(self, scores: np.ndarray) -> np.ndarray:
        """Return a pruning mask that is False where a candidate cannot outscore outside tokens under any transition."""
        return (
            scores
            + self.touching.max(axis=0, initial=0)
            + self.touching.max(axis=1, initial=0)
            > 0
        )

    def best_path(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        types: np.ndarray,
        scores: np.ndarray,
    ) -> list[int]:
        """Run Viterbi decoding on one line's typed candidates and return the indices of those on the best path."""
        by_start = defaultdict(list)
        by_end = defaultdict(list)
        for index, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
            by_start[start].append(index)
            by_end[end].append(index)
        # Track the best score of a path ending in each candidate, and of a path ending in an outside token.
        path_scores = {}
        backpointers = {}
        best_outside = (0.0, -1)
        for position in sorted({*by_start, *by_end}):
            for index in by_start[position]:
                adjacent = [
                    (path_scores[i] + self.touching[types[i], types[index]], i)
                    for i in by_end[position]
                ]
                prefix_score, backpointers[index] = max([best_outside, *adjacent])
                path_scores[index] = prefix_score + float(scores[index])
            best_outside = max(
                [best_outside, *((path_scores[i], i) for i in by_end[position])]
            )
        path = [best_outside[1]]
        while path[-1] >= 0:
            path.append(backpointers[path[-1]])
        return path[-2::-1]

    def expectations(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get the marginals per candidate and type, and the expected transition counts."""
        lines = arrays.factorize(segments.lines)[1]
        starts = segments.starts
        sizes = segments.sizes
        n_tokens = (starts + sizes).max()
        max_size = sizes.max()
        scores = self.scores(segments)
        transitions = np.pad(self.touching, (1, 0))
        # Log potentials, indexed by position, size, line and label. Shorter lines are padded with outside tokens.
        potentials = np.full(
            (n_tokens, max_size, lines.max() + 1, len(transitions)), LOG_ZERO
        )
        potentials[:, 0, :, 0], potentials[starts, sizes - 1, lines, 1:] = 0, scores

        # Forward pass: the log weight of all labellings before a position, by the label that ends or starts there.
        alpha_end, alpha_start = np.full(
            (2, n_tokens + max_size, *potentials.shape[2:]), LOG_ZERO
        )
        alpha_end[0, :, 0] = 0
        for position in range(n_tokens):
            alpha_start[position] = _logsumexp(
                alpha_end[position][:, :, None] + transitions, axis=1
            )
            lags = np.arange(min(max_size, position + 1))
            alpha_end[position + 1] = _logsumexp(
                alpha_start[position - lags] + potentials[position - lags, lags], axis=0
            )

        # Backward pass: the same for all labellings after a position.
        beta_end = np.zeros_like(alpha_end)
        beta_start = np.full_like(alpha_end, LOG_ZERO)
        for position in reversed(range(n_tokens)):
            beta_start[position] = _logsumexp(
                potentials[position] + beta_end[position + 1 : position + 1 + max_size],
                axis=0,
            )
            beta_end[position] = _logsumexp(
                transitions + beta_start[position][:, None, :], axis=2
            )

        log_z = beta_end[0, :, :1]
        marginals = np.exp(
            alpha_start[starts, lines, 1:]
            + scores
            + beta_end[starts + sizes, lines, 1:]
            - log_z[lines]
        )
        pair_log_probs = (
            (alpha_end - log_z)[:n_tokens, :, 1:, None]
            + self.touching
            + beta_start[:n_tokens, :, None, 1:]
        )
        return marginals, np.exp(np.maximum(pair_log_probs, -50)).sum(axis=(0, 1))


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis=axis, keepdims=True)
    return np.log(
        np.exp(np.maximum(values - max_value, -50)).sum(axis=axis)
    ) + max_value.squeeze(axis)
