"""Per-task operations on a rating matrix block, which holds all rated pairs for a subset of users."""

from __future__ import annotations

from collections.abc import Collection
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tastegrid.kernels import arrays
from tastegrid.kernels.ridge import Equations, squared_errors


class Block(NamedTuple):
    """Ratings aggregated per pair and sorted by user. Each entry holds the user id, the item's catalogue index, the
    data split (``part``), the rating count, the mean rating and the sum of squared deviations from it (``spread``).
    """

    user_id: np.ndarray
    item: np.ndarray
    part: np.ndarray
    n_ratings: np.ndarray
    rating: np.ndarray
    spread: np.ndarray

    def merged(self) -> Block:
        """Return a sorted block with duplicates aggregated into one entry per (user, item, part)."""
        order = np.lexsort([self.part, self.item, self.user_id])
        user_id, item, part, n_ratings, rating, sq_dev = (
            column[order] for column in self
        )
        starts, sizes = arrays.runs(user_id, item, part)
        counts = np.add.reduceat(n_ratings, starts)
        with np.errstate(over="ignore"):
            means = np.add.reduceat(n_ratings * rating, starts) / counts
            total_sq_dev = np.add.reduceat(
                sq_dev + n_ratings * (rating - np.repeat(means, sizes)) ** 2, starts
            )
        return Block(
            user_id[starts], item[starts], part[starts], counts, means, total_sq_dev
        )

    def of_parts(self, parts: Collection[int]) -> Block:
        """Filter the block to pairs in the given data splits."""
        mask = np.isin(self.part, list(parts))
        return self if mask.all() else Block(*(column[mask] for column in self))

    def slices(self, n_pairs: int) -> list[Block]:
        """Split a sorted block at user boundaries into near-equal slices of at most ``n_pairs`` plus one user's pairs."""
        size = len(self.user_id)
        target_offsets = np.linspace(
            0, size, -(-size // n_pairs), endpoint=False
        ).astype(int)
        boundaries = np.unique(
            np.searchsorted(self.user_id, self.user_id[target_offsets])
        )
        return [
            Block(*(column[start:stop] for column in self))
            for start, stop in pairwise([*boundaries, size])
        ]

    def user_equations(self, item_vectors: np.ndarray) -> KeyedEquations:
        """Build each user's equations from item vectors in catalogue order."""
        return self._equations(self.user_id, slice(None), self.item, item_vectors)

    def item_equations(self, user_vectors: np.ndarray) -> KeyedEquations:
        """Build this block's contribution to each item's equations from user vectors in user id order."""
        user_idx = arrays.run_ids(arrays.runs(self.user_id)[1])
        return self._equations(
            self.item, _stable_argsort(self.item), user_idx, user_vectors
        )

    def _equations(
        self,
        keys: np.ndarray,
        order: np.ndarray | slice,
        rows: np.ndarray,
        vectors: np.ndarray,
    ):
        keys, counts = keys[order], self.n_ratings[order]
        starts, sizes = arrays.runs(keys)
        equations = Equations(
            sizes, rows[order], self.rating[order], np.sqrt(counts), vectors
        )
        return KeyedEquations(keys[starts], np.add.reduceat(counts, starts), equations)


BLOCK_TYPES = Block(np.int64, np.int32, np.int32, np.int64, np.float64, np.float64)


class KeyedEquations(NamedTuple):
    """Sorted keys with the rating count and least-squares equations for each key."""

    keys: np.ndarray
    n_ratings: np.ndarray
    equations: Equations

    def between(self, low: int, high: int) -> KeyedEquations:
        """Select the equations for keys in the half-open range ``[low, high)``."""
        key_slice = slice(*np.searchsorted(self.keys, [low, high]))
        start = self.equations.sizes[: key_slice.start].sum()
        sizes = self.equations.sizes[key_slice]
        equations = self.equations.select(sizes, slice(start, start + sizes.sum()))
        return KeyedEquations(
            self.keys[key_slice], self.n_ratings[key_slice], equations
        )

    def squared_errors(self, solutions: np.ndarray) -> np.ndarray:
        """Return the sum of squared residuals for each key's solution."""
        return squared_errors(self.equations, solutions)

    def to_bytes(self) -> list[bytes]:
        """Serialise the arrays to a list of binary values."""
        sizes, rows, targets, weights, vectors = self.equations
        per_key = np.stack([self.keys, self.n_ratings, sizes], dtype=np.int64)
        return [
            array.tobytes()
            for array in (
                per_key,
                rows.astype(np.int32),
                np.stack([targets, weights]),
                vectors,
            )
        ]

    @classmethod
    def from_bytes(cls, buffers: list[bytes], rank: int, dtype: str) -> KeyedEquations:
        """Deserialise the output of :meth:`to_bytes`."""
        per_key, rows, per_row, vectors = map(
            np.frombuffer, buffers, (np.int64, np.int32, np.float64, dtype)
        )
        keys, n_ratings, sizes = per_key.reshape(3, -1)
        return cls(
            keys,
            n_ratings,
            Equations(sizes, rows, *per_row.reshape(2, -1), vectors.reshape(-1, rank)),
        )

    @classmethod
    def stack(cls, partials: list[KeyedEquations]) -> KeyedEquations:
        """Merge the partial equations from multiple blocks by key."""
        keys, n_ratings, equations = zip(*partials)
        offsets = np.cumsum([0, *(len(eqs.vectors) for eqs in equations)])
        shifted = (
            eqs._replace(rows=eqs.rows + offset)
            for eqs, offset in zip(equations, offsets)
        )
        keys = np.concatenate(keys)
        combined = Equations(*map(np.concatenate, zip(*shifted)))
        order = _stable_argsort(keys)
        starts, _ = arrays.runs(keys[order])
        row_idx = arrays.concat_ranges(
            arrays.run_offsets(combined.sizes)[order], combined.sizes[order]
        )
        n_ratings, sizes = (
            np.add.reduceat(counts[order], starts)
            for counts in (np.concatenate(n_ratings), combined.sizes)
        )
        return cls(keys[order][starts], n_ratings, combined.select(sizes, row_idx))


def random_vectors(ids: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Generate positive pseudorandom vectors of roughly unit length, deterministic for each id and seed."""
    id_seeds = arrays.hash_int64(
        ids.view(np.uint64) ^ arrays.hash_int64(np.array([seed]))
    )
    random_bits = arrays.hash_int64(
        id_seeds[:, None] + np.arange(rank, dtype=np.uint64)
    )
    return (random_bits >> 11) * (np.sqrt(3 / rank) / 2**53)


def _stable_argsort(indices: np.ndarray) -> np.ndarray:
    """Return a stable sort order, downcasting first because NumPy uses radix sort for small integer types."""
    return np.argsort(
        indices.astype(np.min_scalar_type(indices.max(initial=0))), kind="stable"
    )
