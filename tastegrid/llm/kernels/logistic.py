"""Multinomial logistic regression on sparse rows, trained by FTRL-Proximal (McMahan et al., 2013)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tastegrid.kernels import arrays

TEMPERATURES = np.geomspace(0.05, 20, 121)


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix: row ``i`` has ``sizes[i]`` consecutive entries in ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def take(self, row_ids: np.ndarray) -> SparseRows:
        entries = arrays.concat_ranges(
            arrays.run_offsets(self.sizes)[row_ids], self.sizes[row_ids]
        )
        return SparseRows(
            self.columns[entries], self.values[entries], self.sizes[row_ids]
        )


class SparseWeights(NamedTuple):
    """The weights of feature ``f`` are ``by_class[:, places[f]]``; all unused features share a column of zeros."""

    places: np.ndarray
    by_class: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        row_ids = arrays.run_ids(rows.sizes)
        indices = self.places[rows.columns]
        sums = [
            np.bincount(row_ids, rows.values * weights[indices], len(rows.sizes))
            for weights in self.by_class
        ]
        return np.column_stack(sums)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with per-coordinate learning rates and elastic-net penalties ``l1`` and ``l2``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    batch_size: int = 16
    seed: int = 0

    def fit(
        self, rows: SparseRows, labels: np.ndarray, n_features: int, n_classes: int
    ) -> SparseWeights:
        feature_ids, columns = arrays.factorize(rows.columns)
        rows = rows._replace(columns=columns)
        rng = np.random.default_rng(self.seed)
        z, grad_sq_sum = np.zeros((2, len(feature_ids), n_classes), np.float32)
        order = np.concatenate(
            [rng.permutation(len(labels)) for _ in range(self.epochs)]
        )
        for start in range(0, len(order), self.batch_size):
            row_ids = order[start : start + self.batch_size]
            batch = rows.take(row_ids)
            active_features, indices = np.unique(batch.columns, return_inverse=True)
            dense = np.zeros((len(row_ids), len(active_features)), np.float32)
            dense[arrays.run_ids(batch.sizes), indices] = batch.values

            old_sq_sum = grad_sq_sum[active_features]
            weights = self.weights(z[active_features], old_sq_sum)
            errors = softmax(dense @ weights)
            errors[np.arange(len(row_ids)), labels[row_ids]] -= 1
            gradient = dense.T @ errors
            grad_sq_sum[active_features] = new_sq_sum = old_sq_sum + gradient**2
            z[active_features] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
            )

        weights = self.weights(z, grad_sq_sum)
        nonzero = np.flatnonzero(weights.any(axis=1))
        indices = np.full(n_features, len(nonzero), np.int32)
        indices[feature_ids[nonzero]] = np.arange(len(nonzero))
        return SparseWeights(indices, np.pad(weights[nonzero].T, ((0, 0), (0, 1))))

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights minimising the cumulative linearised loss plus penalties; zero where ``|z| <= l1``."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature with the lowest cross-entropy, or 1 if there are no examples.

    Label smoothing, as if one extra example were misclassified, prevents overconfidence on an error-free sample.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 1)
    targets = (1 - smoothing) * np.eye(logits.shape[1])[
        labels
    ] + smoothing / logits.shape[1]
    losses = [
        -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
        for temperature in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])
