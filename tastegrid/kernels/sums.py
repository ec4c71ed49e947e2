"""Accumulate least-squares equations from any number of blocks, in memory that depends only on the number of keys.

A key with many equations stores the lower triangle of their Gram matrix, updated incrementally. A key with few stores
the raw equations, which is smaller. Equations with very large values also stay raw, to avoid precision loss in the sum.

Learnt vectors lie close to a few principal axes. Along the other axes their components and products are small, so
their low-order bits fall below the overall rounding error. Serialisation drops these bits by quantizing the sums.
Coarser quantization is possible once the solutions are approximately known: the targets are adjusted to cancel the
quantization error at the expected solution, so it affects only the small difference from the true solution.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tastegrid.kernels import arrays, ridge
from tastegrid.kernels.blocks import KeyedEquations

# Accumulate float32 vectors in float64 as long as the sums for all keys fit within this size.
MAX_DOUBLE_BYTES = 32 << 20

# A vector is accumulated only if its squared norm is at most this multiple of the per-rating penalty.
MAX_PENALTY_RATIO = 1e5

# Quantization step of a Gram matrix relative to its trace, and of a vector relative to its norm.
# Each perturbs a solution about as much as accumulating in float32 does.
GRAM_STEP = 2.0**-26
VECTOR_STEP = 2.0**-21

# Quantizing a Gram matrix to this fraction of its key's total penalty perturbs the solution by about one float32 ULP.
PENALTY_STEP = 2.0**-23

# Maximum factor by which hints can scale a quantization step. This bounds the error if the hints are inaccurate.
MAX_WIDENING = 16


class QuantizationHints(NamedTuple):
    """Per-key expected solution, rating count across all partial sums, and acceptable Gram quantization step."""

    solutions: np.ndarray
    n_ratings: np.ndarray
    gram_steps: np.ndarray


class KeyedGrams(NamedTuple):
    """A batch of keys with their rating counts and the Gram matrices of their ``[vector, target]`` rows."""

    keys: np.ndarray
    n_ratings: np.ndarray
    grams: np.ndarray

    def squared_errors(self, solutions: np.ndarray) -> np.ndarray:
        """Return the sum of squared residuals for each key's solution."""
        factors = np.column_stack([solutions, -np.ones(len(solutions))])
        return np.maximum(0, np.vecdot(factors, np.matvec(self.grams, factors)))


class EquationAccumulator:
    """Accumulates equations for keys in ``[0, n_keys)``. A key stored as a Gram matrix takes ``key_bytes``.

    Orthonormal ``axes`` close to the vectors' principal axes reduce the serialised size of float32 sums. Accumulators
    that are merged must use the same axes. Sums in float64 are always serialised losslessly.
    """

    def __init__(
        self,
        n_keys: int,
        rank: int,
        reg_param: float,
        dtype: str,
        axes: np.ndarray | None = None,
    ):
        self._rank = rank
        self._dtype = dtype
        self._max_squared_length = MAX_PENALTY_RATIO * reg_param
        self._cells = np.flatnonzero(np.tri(rank + 1))
        positions = np.zeros((rank + 1, rank + 1), np.int64)
        positions.flat[self._cells] = np.arange(len(self._cells))
        self._places = np.maximum(positions, positions.T)
        precision = (
            "float64" if 8 * n_keys * len(self._cells) <= MAX_DOUBLE_BYTES else dtype
        )
        self._triangles = np.zeros((0, len(self._cells)), precision)
        self._slots = np.full(n_keys, -1)
        self.key_bytes = self._triangles.itemsize * len(self._cells)
        self._max_equations = self.key_bytes // (np.dtype(dtype).itemsize * (rank + 1))
        self._held: list[KeyedEquations] = []
        self._axes = axes if precision == "float32" else None
        if self._axes is not None:
            # Gram triangles compress better than raw equations, so the break-even point is lower.
            self._max_equations = self._max_equations * 3 // 4

    def add(self, block: KeyedEquations) -> None:
        """Add one block of equations."""
        self._hold(self._absorb(block, block.equations.sizes > self._max_equations))

    def add_packed(self, values: Sequence[bytes]) -> None:
        """Merge one section from another accumulator's :meth:`packed_sections`."""
        keys, triangles, steps, *equation_buffers = map(arrays.inflate, values)
        slots = self._slots_for(np.frombuffer(keys, np.int64))
        steps = np.frombuffer(steps)
        triangles = np.frombuffer(triangles, self._triangles.dtype).reshape(
            len(slots), len(self._cells)
        )
        for batch in self._batches(len(slots)):
            if len(steps):
                products = triangles[batch, : -self._rank - 1]
                products[:] = arrays.from_fixed_point(
                    products.view(np.uint32), steps[batch]
                )
            self._triangles[slots[batch]] += triangles[batch]
        self._hold(self._unpacked_equations(*equation_buffers))

    def packed_sections(
        self,
        key_ranges: Sequence[tuple[int, int]],
        hints: QuantizationHints | None = None,
    ) -> Iterator[list[bytes]]:
        """Yield the serialised state of each key range. Deserialising does not require ``hints``."""
        remaining = self._settle()
        for start, end in key_ranges:
            keys = start + np.flatnonzero(self._slots[start:end] >= 0)
            section = remaining.between(start, end)
            values = (
                keys,
                *self._packed_triangles(keys, hints),
                *self._packed_equations(section, hints),
            )
            yield list(map(arrays.deflate, values))

    def problems(self) -> Iterator[KeyedEquations | KeyedGrams]:
        """Yield each key exactly once: as a Gram matrix if it is fully aggregated, otherwise as equations."""
        remaining = self._settle()
        has_gram = self._slots[remaining.keys] >= 0
        has_rows = remaining.equations.sizes > 0
        keys = remaining.keys[~has_rows]
        n_ratings = remaining.n_ratings[~has_rows]
        for batch in self._batches(len(keys)):
            yield KeyedGrams(keys[batch], n_ratings[batch], self._grams(keys[batch]))

        equations = remaining.equations._replace(
            sizes=remaining.equations.sizes[has_rows]
        )
        keyed_equations = KeyedEquations(
            remaining.keys[has_rows], remaining.n_ratings[has_rows], equations
        )
        if len(mixed_keys := remaining.keys[has_gram & has_rows]):
            roots = KeyedEquations(
                mixed_keys,
                np.zeros(len(mixed_keys), np.int64),
                ridge.equations_from_grams(self._grams(mixed_keys)),
            )
            keyed_equations = KeyedEquations.stack([keyed_equations, roots])
        yield keyed_equations

    def _hold(self, block: KeyedEquations) -> None:
        self._held.append(block)
        merged_bytes, *pending_bytes = (
            buffered.equations.vectors.nbytes for buffered in self._held
        )
        if sum(pending_bytes) > max(merged_bytes, arrays.CHUNK_BYTES // 4):
            self._settle()

    def _settle(self) -> KeyedEquations:
        """Merge buffered blocks and aggregate keys over the size limit. Return all keys with their remaining rows."""
        merged, self._held = (
            KeyedEquations.stack(self._held) if len(self._held) > 1 else self._held[0]
        ), []
        key_mask = (merged.equations.sizes > self._max_equations) | (
            self._slots[merged.keys] >= 0
        )
        self._held.append(self._absorb(merged, key_mask))
        return self._held[0]

    def _absorb(self, block: KeyedEquations, key_mask: np.ndarray) -> KeyedEquations:
        """Add the numerically safe equations of keys in ``key_mask`` to their Gram triangles, and return the rest."""
        equations = block.equations
        row_mask = np.repeat(key_mask, equations.sizes) & self._is_moderate(equations)
        remaining = np.flatnonzero(~row_mask)
        n_remaining = np.diff(
            np.searchsorted(remaining, np.cumsum(equations.sizes)), prepend=0
        )
        summed = np.flatnonzero(equations.sizes > n_remaining)
        slots = self._slots_for(block.keys[summed])
        n_summed = (equations.sizes - n_remaining)[summed]
        for keys, grams in ridge.iter_gram_batches(
            equations.select(n_summed, row_mask), self._triangles.dtype, self._axes
        ):
            self._triangles[slots[keys]] += grams.reshape(len(keys), -1).take(
                self._cells, axis=1
            )
        return block._replace(
            equations=ridge.compact(equations.select(n_remaining, remaining))
        )

    def _is_moderate(self, equations: ridge.Equations) -> np.ndarray:
        with np.errstate(over="ignore"):
            within_limit = (
                np.vecdot(equations.vectors, equations.vectors)
                <= self._max_squared_length
            )
        return within_limit[equations.rows] & (
            np.abs(equations.targets) <= ridge.MAX_SQUARED_VALUE
        )

    def _packed_triangles(
        self, keys: np.ndarray, hints: QuantizationHints | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Gram triangles and their quantization steps, if any. The last row (targets) is never quantized."""
        triangles = self._triangles[self._slots[keys]]
        if self._axes is None:
            return triangles, np.empty(0)
        diagonal = np.flatnonzero(self._cells % (self._rank + 2) == 0)[:-1]
        steps = _quantization_steps(
            triangles[:, diagonal].sum(axis=1, dtype=np.float64), GRAM_STEP
        )
        if hints:
            expected = hints.solutions[keys] @ self._axes
            within_limit = np.vecdot(expected, expected) <= self._max_squared_length
            expected[~within_limit] = 0
            steps = np.where(
                within_limit, np.maximum(steps, hints.gram_steps[keys]), steps
            )
        for batch in self._batches(len(keys)):
            products = triangles[batch, : -self._rank - 1]
            quantized = arrays.to_fixed_point(products, steps[batch])
            if hints:
                errors = arrays.from_fixed_point(quantized, steps[batch]) - products
                triangles[batch, -self._rank - 1 :] += self._offsets(
                    errors, expected[batch]
                )
            products.view(np.uint32)[:] = quantized
        return triangles, steps

    def _offsets(self, errors: np.ndarray, solutions: np.ndarray) -> np.ndarray:
        """Return last-row corrections that preserve each solution's loss and gradient despite errors in other rows."""
        moments = np.matvec(errors.take(self._places[:-1, :-1], axis=1), solutions)
        return np.column_stack([moments, np.vecdot(moments, solutions)])

    def _packed_equations(
        self, block: KeyedEquations, hints: QuantizationHints | None
    ) -> list[np.ndarray | bytes]:
        """Return any vector quantization steps and the serialised equations. Very large values disable quantization."""
        equations = ridge.compact(block.equations)
        steps = np.empty(0)
        if self._axes is not None and self._is_moderate(equations).all():
            rotated = equations.vectors @ self._axes
            multipliers = (
                _vector_step_multipliers(equations, hints.n_ratings[block.keys])
                if hints
                else 1
            )
            steps = _quantization_steps(
                np.linalg.norm(rotated, axis=1) * multipliers, VECTOR_STEP
            )
            equations = equations._replace(
                vectors=arrays.to_fixed_point(rotated, steps)
            )
        return [steps, *block._replace(equations=equations).to_bytes()]

    def _unpacked_equations(
        self, steps: np.ndarray, *values: np.ndarray
    ) -> KeyedEquations:
        block = KeyedEquations.from_bytes(values, self._rank, self._dtype)
        if not len(steps):
            return block
        rotated = arrays.from_fixed_point(
            block.equations.vectors.view(np.uint32), np.frombuffer(steps)
        )
        return block._replace(
            equations=block.equations._replace(
                vectors=(rotated @ self._axes.T).astype(self._dtype)
            )
        )

    def _slots_for(self, keys: np.ndarray) -> np.ndarray:
        new_keys = keys[self._slots[keys] < 0]
        n_used = len(self._triangles)
        self._slots[new_keys] = n_used + np.arange(len(new_keys))
        self._triangles.resize(
            (n_used + len(new_keys), len(self._cells)), refcheck=False
        )
        return self._slots[keys]

    def _grams(self, keys: np.ndarray) -> np.ndarray:
        grams = (
            self._triangles[self._slots[keys]]
            .astype(np.float64)
            .take(self._places, axis=1)
        )
        if self._axes is None:
            return grams
        rotation = np.eye(self._rank + 1)
        rotation[:-1, :-1] = self._axes
        return rotation @ grams @ rotation.T

    def _batches(self, n_keys: int) -> Iterator[slice]:
        batch_size = max(1, ridge.BATCH_ELEMENTS // len(self._cells))
        return (
            slice(start, start + batch_size) for start in range(0, n_keys, batch_size)
        )


def principal_axes(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the principal axes as orthonormal columns. Vectors are normalised first so large ones cannot dominate."""
    vectors = vectors.astype(np.float64)
    vectors *= (np.sqrt(weights) / np.maximum(np.abs(vectors).max(axis=1), 1e-100))[
        :, None
    ]
    return np.linalg.eigh(vectors.T @ vectors).eigenvectors


def gram_steps(
    solutions: np.ndarray, previous: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Compute :class:`QuantizationHints` steps, assuming solutions change about as much as since ``previous``."""
    solutions = solutions.astype(np.float64)
    norms = np.linalg.norm(solutions, axis=1)
    update_norms = np.linalg.norm(solutions - previous, axis=1)
    multipliers = np.minimum(norms / np.maximum(update_norms, 1e-100), MAX_WIDENING)
    return (PENALTY_STEP * penalties * multipliers).astype(np.float32)


def _vector_step_multipliers(
    equations: ridge.Equations, n_ratings: np.ndarray
) -> np.ndarray:
    """Return each vector's step multiplier for its most sensitive key. Rounding errors average out over ratings."""
    multipliers = np.full(len(equations.vectors), float(MAX_WIDENING))
    np.minimum.at(
        multipliers,
        equations.rows,
        np.repeat(np.sqrt(n_ratings), equations.sizes) / equations.weights,
    )
    return np.maximum(multipliers, 1)


def _quantization_steps(magnitudes: np.ndarray, share: float) -> np.ndarray:
    """Return the power of two nearest to ``share`` times each magnitude."""
    return np.ldexp(share, np.frexp(magnitudes * 0.5**0.5)[1])
