"""The nearest centres of vectors, and a first choice of centres among a few candidates."""

from __future__ import annotations

import numpy as np

from tastegrid.kernels import scores

KMEANS_ITERATIONS = 12


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1; a zero vector stays zero."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def nearest(points: np.ndarray, centres: np.ndarray, count: int = 1) -> np.ndarray:
    """For each point, the indexes of its ``count`` nearest centres, nearest first."""
    half_squares = (centres**2).sum(axis=1) / 2
    found = np.empty((len(points), count), np.int32)
    height = max(1, scores.STRIP_SCORES // len(centres))
    for first in range(0, len(points), height):
        closeness = points[first : first + height] @ centres.T - half_squares
        closest = (
            closeness.argmax(axis=1)
            if count == 1
            else scores.best(closeness, count)[0].columns
        )
        found[first : first + height] = closest.reshape(-1, count)
    return found


def kmeans(points: np.ndarray, count: int, seed: int) -> np.ndarray:
    """At most ``count`` centres, each of which is the nearest for at least one of the distinct ``points``."""
    centres = np.random.default_rng(seed).permutation(points)[:count]
    for _ in range(KMEANS_ITERATIONS):
        _, member = np.unique(nearest(points, centres).ravel(), return_inverse=True)
        centres = (
            np.column_stack([np.bincount(member, values) for values in points.T])
            / np.bincount(member)[:, None]
        )
    return centres[np.unique(nearest(points, centres))]


def with_farthest(centres: np.ndarray, points: np.ndarray, count: int) -> np.ndarray:
    """Keep adding the farthest of the distinct ``points`` to ``centres``, up to ``count`` or one per point."""
    while len(centres) < min(count, len(points)):
        distances = ((points - centres[nearest(points, centres).ravel()]) ** 2).sum(
            axis=1
        )
        centres = np.vstack([centres, points[distances.argmax()]])
    return centres
