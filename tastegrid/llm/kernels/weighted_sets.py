"""Sampling and similarity for weighted sets of 64-bit hashes, stored contiguously in flat arrays."""

from __future__ import annotations

import numpy as np

from tastegrid.kernels import arrays

# Elements per sampling batch, sized so that their random values for all samples fit in the CPU cache.
BATCH_ELEMENTS = 512


def consistent_samples(
    elements: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    n_samples: int,
    seed: int = 0,
) -> np.ndarray:
    """Return ``n_samples`` hashes per non-empty set using improved consistent weighted sampling (Ioffe, 2010).

    The probability that two sets match on a sample equals their weighted Jaccard similarity.
    """
    multipliers = (
        arrays.hash_int64(np.arange(5 * n_samples) + (seed << 32)) | 1
    ).reshape(5, n_samples, 1)
    samples = np.zeros((len(sizes), n_samples), np.uint64)
    sample_idx = np.arange(n_samples)
    log_weights = np.log(weights, dtype=np.float32)
    for signature, set_start, set_end in zip(
        samples, arrays.run_offsets(sizes), np.cumsum(sizes)
    ):
        min_log_a = np.full(n_samples, np.inf, np.float32)
        for start in range(set_start, set_end, BATCH_ELEMENTS):
            batch = slice(start, min(start + BATCH_ELEMENTS, set_end))
            u = [_uniforms(elements[batch], factors) for factors in multipliers]
            # Notation follows the paper: r and c are Gamma(2, 1), beta is uniform, and the sampled element minimises a.
            r = -np.log(u[0] * u[1])
            c = -np.log(u[2] * u[3])
            beta = u[4]
            t = np.floor(log_weights[batch] / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)
            best = log_a.argmin(axis=1)
            hashes = arrays.hash_int64(
                elements[batch][best].view(np.int64)
                + t[sample_idx, best].astype(np.int64)
            )
            is_lower = log_a[sample_idx, best] < min_log_a
            signature[is_lower], min_log_a[is_lower] = (
                hashes[is_lower],
                log_a[sample_idx, best][is_lower],
            )
    return samples


def _uniforms(elements: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Map already-hashed elements to uniform values in the open interval (0, 1) with multiply-shift hashing."""
    return (
        ((elements * multipliers) >> 41).astype(np.int32).astype(np.float32) + 0.5
    ) * np.float32(2.0**-23)


class WeightedSets:
    """Weighted sets indexed for comparing any one set against the targets, the sets from ``first_target`` onwards."""

    def __init__(
        self,
        elements: np.ndarray,
        weights: np.ndarray,
        sizes: np.ndarray,
        first_target: int = 0,
    ):
        unique_elements, self._places = np.unique(elements, return_inverse=True)
        self._weights = weights.astype(np.float64)
        self._edges = np.append(0, np.cumsum(sizes))
        self._totals = np.add.reduceat(self._weights, self._edges[:-1])
        self._spread = np.zeros(len(unique_elements))
        self._first_target = first_target

    def jaccard(self, index: int) -> np.ndarray:
        """Return the weighted Jaccard similarity, ``sum(min) / sum(max)``, between set ``index`` and each target."""
        probe = slice(*self._edges[index : index + 2])
        starts = self._edges[self._first_target : -1]
        self._spread[self._places[probe]] = self._weights[probe]
        min_weights = np.minimum(
            self._spread[self._places[starts[0] :]], self._weights[starts[0] :]
        )
        self._spread[self._places[probe]] = 0
        intersection = np.add.reduceat(min_weights, starts - starts[0])
        return intersection / (
            self._totals[index] + self._totals[self._first_target :] - intersection
        )
