"""Batched solvers for many small regularised least-squares problems."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np

from tastegrid.kernels.arrays import factorize, concat_ranges, run_offsets

# Number of float64 elements per batch; small enough to fit in the CPU cache.
BATCH_ELEMENTS = 1 << 16
LARGE_KEY_EQUATIONS = 4096

# When Gram matrix entries exceed the penalty by this factor, the penalty is lost to rounding.
MAX_GRAM_RATIO = 1e9

# Magnitude limit for forming normal equations when the penalty is not yet known.
MAX_SQUARED_VALUE = 1e4

BLOCK_PIVOT_ATTEMPTS = 12
PIVOT_TOLERANCE = 1e-9


class Equations(NamedTuple):
    """Equations ``weight * (vectors[row] . x - target) = 0``, with ``sizes[key]`` contiguous rows per unknown ``x``."""

    sizes: np.ndarray
    rows: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def select(self, sizes: np.ndarray, index: np.ndarray | slice) -> Equations:
        """Return the equations at ``index``, regrouped by ``sizes``."""
        return Equations(
            sizes,
            self.rows[index],
            self.targets[index],
            self.weights[index],
            self.vectors,
        )


class PaddedBatch(NamedTuple):
    """Zero-padded equations, one row per key, without vectors. ``weights`` apply at the flat indices ``weighted``."""

    rows: np.ndarray
    targets: np.ndarray
    weighted: np.ndarray
    weights: np.ndarray

    def design(self, vectors: np.ndarray) -> np.ndarray:
        """Build the weighted design matrix for each key."""
        design = vectors.take(self.rows, axis=0).astype(np.float64, copy=False)
        design.reshape(-1, vectors.shape[1])[self.weighted] *= self.weights
        return design


# Pairs of similarly sized keys and their padded batch, or of a single large key and its list of chunks.
BatchLayout = Iterable[tuple[np.ndarray, PaddedBatch | list[PaddedBatch]]]


def build_layout(equations: Equations) -> BatchLayout:
    """Batch equations for solving. Materialise as a list to reuse the layout with other vectors of the same length."""
    sizes = equations.sizes
    rank = equations.vectors.shape[1]
    starts = run_offsets(sizes)
    chunk_size = max(1, BATCH_ELEMENTS // rank)
    is_large = sizes > max(LARGE_KEY_EQUATIONS, rank)
    for key in np.flatnonzero(is_large)[:, None]:
        chunks = (
            (offset, min(chunk_size, sizes[key[0]] - offset))
            for offset in range(0, sizes[key[0]], chunk_size)
        )
        yield key, [
            _build_padded_batch(
                equations, starts[key] + offset, sizes[key] - offset, n_rows
            )
            for offset, n_rows in chunks
        ]

    for keys, n_rows in _batch_keys_by_size(sizes, ~is_large, rank):
        yield keys, _build_padded_batch(equations, starts[keys], sizes[keys], n_rows)


def solve(
    equations: Equations,
    penalties: np.ndarray,
    nonnegative: bool = False,
    layout: BatchLayout | None = None,
) -> np.ndarray:
    """For each key, find the ``x`` that minimises the sum of squared residuals plus ``penalty * |x|^2``."""
    solver = _solve_nonnegative if nonnegative else _solve_unconstrained
    solutions = np.empty((len(equations.sizes), equations.vectors.shape[1]))
    for keys, design, targets in _iter_padded_batches(equations, layout):
        solutions[keys] = solver(design, targets, penalties[keys])[..., 0]
    return solutions


def solve_implicit(
    equations: Equations,
    gram: np.ndarray,
    penalties: np.ndarray,
    confidence: float,
    layout: BatchLayout | None = None,
) -> np.ndarray:
    """Solve for each key's factor vector under implicit feedback (Hu, Koren and Volinsky, 2008).

    ``gram`` is the Gram matrix of all fixed vectors, which shrinks every score towards 0; observed equations have
    weight ``1 + confidence``. Whitening by ``gram`` and the key's penalty reduces this to standard ridge regression.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    solutions = np.empty((len(equations.sizes), len(gram)))
    for keys, design, targets in _iter_padded_batches(
        equations._replace(vectors=equations.vectors @ eigenvectors), layout
    ):
        scale = (np.maximum(eigenvalues, 0) + penalties[keys, None]) ** -0.5
        whitened = _solve_unconstrained(
            design * scale[:, None], targets, np.full(len(keys), 1 / confidence)
        )
        solutions[keys] = scale * whitened[..., 0]
    return (1 + 1 / confidence) * solutions @ eigenvectors.T


def solve_normal(
    gram: np.ndarray,
    moments: np.ndarray,
    penalties: np.ndarray,
    nonnegative: bool = False,
) -> np.ndarray:
    """Solve the same problem as :func:`solve` from pre-aggregated normal equations ``gram @ x = moments``."""
    gram = gram.copy()
    diagonals = np.einsum("kii->ki", gram)
    diagonals += penalties[:, None]

    def solve_subproblem(
        keys: np.ndarray, is_free: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        batch_gram = gram[keys]
        candidate = np.linalg.solve(
            np.where(is_free & is_free.mT, batch_gram, np.eye(gram.shape[1])),
            moments[keys] * is_free,
        )
        return (
            candidate,
            (moments[keys] - batch_gram @ candidate) / penalties[keys, None, None],
        )

    return (
        _solve_by_block_pivoting(solve_subproblem, moments > 0)
        if nonnegative
        else np.linalg.solve(gram, moments)
    )[..., 0]


def condense(equations: Equations) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each key to at most ``rank + 1`` unweighted equations with the same squared error for any ``x``.

    Returns ``[vector, target]`` rows and the row count per key. Condensed equations from several
    partitions can be concatenated and condensed again, so this serves as a combiner before a shuffle.
    """
    n_columns = equations.vectors.shape[1] + 1
    sizes = np.minimum(equations.sizes, n_columns)
    starts = run_offsets(sizes)
    condensed = np.empty((sizes.sum(), n_columns))
    for keys, design, targets in _iter_padded_batches(equations):
        augmented = np.concatenate([design, targets], axis=2)
        if augmented.shape[1] > n_columns:
            augmented = _triangles(
                augmented, rough=equations.vectors.dtype == np.float32
            )
        condensed[concat_ranges(starts[keys], sizes[keys])] = augmented[
            np.arange(augmented.shape[1]) < sizes[keys, None]
        ]
    return condensed, sizes


def compact(equations: Equations) -> Equations:
    """Return equivalent equations with large keys condensed and unused vectors dropped to save space."""
    is_large_key = equations.sizes > equations.vectors.shape[1] + 1
    in_large_key = np.repeat(is_large_key, equations.sizes)
    condensed, _ = condense(
        equations.select(equations.sizes[is_large_key], in_large_key)
    )
    used_rows, remapped_rows = factorize(equations.rows[~in_large_key])

    sizes = np.minimum(equations.sizes, condensed.shape[1])
    is_new = np.repeat(is_large_key, sizes)
    rows = np.empty(len(is_new), np.int64)
    targets = np.empty(len(is_new))
    weights = np.ones(len(is_new))
    rows[~is_new], targets[~is_new], weights[~is_new] = (
        remapped_rows,
        equations.targets[~in_large_key],
        equations.weights[~in_large_key],
    )
    rows[is_new], targets[is_new] = (
        len(used_rows) + np.arange(len(condensed)),
        condensed[:, -1],
    )
    vectors = np.concatenate(
        [equations.vectors.take(used_rows, axis=0), condensed[:, :-1]],
        dtype=equations.vectors.dtype,
    )
    return Equations(sizes, rows, targets, weights, vectors)


def normal_equations(equations: Equations) -> np.ndarray:
    """Compute each key's Gram matrix of ``[vector, target]`` rows. Unlike condensed rows, these can be subtracted."""
    n_columns = equations.vectors.shape[1] + 1
    grams = np.empty((len(equations.sizes), n_columns, n_columns))
    for keys, design, targets in _iter_padded_batches(equations):
        augmented = np.concatenate([design, targets], axis=2)
        grams[keys] = augmented.mT @ augmented
    return grams


def iter_gram_batches(
    equations: Equations, dtype: np.dtype, axes: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of keys with their :func:`normal_equations` in ``dtype``, rotated onto ``axes`` if given."""
    if not len(equations.sizes):
        return
    starts, (n_vectors, rank) = run_offsets(equations.sizes), equations.vectors.shape
    # The extra column holds the targets, and the extra zero row pads keys with fewer equations.
    lookup = np.zeros((n_vectors + 1, rank + 1), dtype)
    if axes is None:
        lookup[:-1, :-1] = equations.vectors
    else:
        np.matmul(equations.vectors, axes.astype(dtype), out=lookup[:-1, :-1])

    def compute_chunk_gram(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        index = starts[keys, None] + positions
        is_valid = positions < equations.sizes[keys, None]
        chunk = lookup.take(
            np.where(is_valid, equations.rows.take(index, mode="clip"), n_vectors),
            axis=0,
        )
        chunk[..., -1] = equations.targets.take(index, mode="clip") * is_valid
        weights = equations.weights.take(index, mode="clip").reshape(-1)
        weighted = np.flatnonzero(weights != 1)
        chunk.reshape(-1, rank + 1)[weighted] *= weights[weighted, None].astype(dtype)
        return chunk.mT @ chunk

    chunk_size = max(1, BATCH_ELEMENTS // rank)
    for keys, n_rows in _batch_keys_by_size(
        equations.sizes, np.ones(len(starts), bool), rank, rank
    ):
        chunks = (
            np.arange(offset, min(offset + chunk_size, n_rows))
            for offset in range(0, n_rows, chunk_size)
        )
        yield keys, reduce(
            np.add, (compute_chunk_gram(keys, positions) for positions in chunks)
        )


def equations_from_grams(grams: np.ndarray) -> Equations:
    """Construct equations whose :func:`normal_equations` equal ``grams``."""
    eigenvalues, eigenvectors = np.linalg.eigh(grams)
    rows = (eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))[:, None]).mT.reshape(
        -1, grams.shape[1]
    )
    sizes = np.full(len(grams), grams.shape[1])
    return Equations(
        sizes, np.arange(len(rows)), rows[:, -1], np.ones(len(rows)), rows[:, :-1]
    )


def squared_errors(equations: Equations, solutions: np.ndarray) -> np.ndarray:
    """Return the sum of squared residuals for each key's solution."""
    errors = np.empty(len(equations.sizes))
    for keys, design, targets in _iter_padded_batches(equations):
        errors[keys] = ((design @ solutions[keys, :, None] - targets) ** 2).sum(
            axis=(1, 2)
        )
    return errors


def leave_one_out(
    equations: Equations, group_sizes: np.ndarray
) -> tuple[np.ndarray, Equations, Equations]:
    """Return the keys in contiguous groups of two or more, their equations, and those of the rest of each group."""
    totals = np.add.reduceat(equations.sizes, run_offsets(group_sizes))
    keys = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
    group_start, group_total = (
        np.repeat(values, group_sizes)[keys] for values in (run_offsets(totals), totals)
    )
    start = run_offsets(equations.sizes)[keys]
    size = equations.sizes[keys]
    other_rows = concat_ranges(group_start, group_total - size)
    other_rows += np.repeat(size, group_total - size) * (
        other_rows >= np.repeat(start, group_total - size)
    )
    return (
        keys,
        equations.select(size, concat_ranges(start, size)),
        equations.select(group_total - size, other_rows),
    )


def _triangles(matrices: np.ndarray, rough: bool) -> np.ndarray:
    """Return each QR decomposition's R factor. Uses faster Cholesky if float32 suffices and values are moderate."""
    if not rough or np.abs(matrices).max() > MAX_SQUARED_VALUE**0.5:
        return np.linalg.qr(matrices, mode="r")
    gram = matrices.mT @ matrices
    diagonals = np.einsum("kii->ki", gram)
    diagonals += 1e-10 * diagonals + 1e-30
    return np.linalg.cholesky(gram).mT


def _iter_padded_batches(
    equations: Equations, layout: BatchLayout | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of similarly sized keys with their design matrices and targets as zero-padded 3-D arrays."""
    for keys, batch in build_layout(equations) if layout is None else layout:
        if isinstance(batch, list):
            yield keys, *_condense_large_key(batch, equations.vectors)
        else:
            yield keys, batch.design(equations.vectors), batch.targets


def _batch_keys_by_size(
    sizes: np.ndarray, key_mask: np.ndarray, rank: int, min_rows: int = 1
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield batches of the keys in ``key_mask`` with their padded size. Each key counts as at least ``min_rows``."""
    bucket_width = 1 << np.maximum(np.log2(sizes).astype(int) - 2, 0)
    padded_sizes = -(-sizes // bucket_width) * bucket_width
    for n_rows in np.unique(padded_sizes[key_mask]):
        bucket_keys = np.flatnonzero((padded_sizes == n_rows) & key_mask)
        batch_size = max(1, BATCH_ELEMENTS // (max(n_rows, min_rows) * rank))
        for start in range(0, len(bucket_keys), batch_size):
            yield bucket_keys[start : start + batch_size], n_rows


def _build_padded_batch(
    equations: Equations, starts: np.ndarray, sizes: np.ndarray, n_rows: int
) -> PaddedBatch:
    index = starts[:, None] + np.arange(n_rows)
    scale = equations.weights.take(index, mode="clip") * (
        np.arange(n_rows) < sizes[:, None]
    )
    targets = equations.targets.take(index, mode="clip") * scale
    weighted = np.flatnonzero(scale != 1)
    return PaddedBatch(
        equations.rows.take(index, mode="clip"),
        targets[..., None],
        weighted,
        scale.take(weighted)[:, None],
    )


def _condense_large_key(
    batches: list[PaddedBatch], vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a square root of one key's Gram matrix, accumulated in chunks that fit in the CPU cache.

    Falls back to the slower QR decomposition when large values would cause precision loss in that sum.
    """
    n_rows = sum(batch.rows.size for batch in batches)

    def iter_chunks() -> Iterator[np.ndarray]:
        return (
            np.concatenate([batch.design(vectors), batch.targets], 2)[0]
            for batch in batches
        )

    with np.errstate(over="ignore", invalid="ignore"):
        gram = sum(chunk.T @ chunk for chunk in iter_chunks())
    if gram.trace() <= n_rows * MAX_SQUARED_VALUE:
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        root = (eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))).T
    else:
        root = reduce(
            lambda acc, chunk: np.linalg.qr(np.vstack([chunk, acc]), "r"),
            iter_chunks(),
            np.zeros(gram.shape),
        )
    return root[None, :, :-1], root[None, :, -1:]


def _solve_unconstrained(
    design: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Solve ridge problems, in dual form when smaller: most users have far fewer ratings than the model's rank."""
    use_dual = design.shape[1] < design.shape[2]
    with np.errstate(over="ignore", invalid="ignore"):
        gram = design @ design.mT if use_dual else design.mT @ design
    diagonals = np.einsum("kii->ki", gram)
    if not (within_limit := diagonals <= MAX_GRAM_RATIO * penalties[:, None]).all():
        is_stable = within_limit.all(axis=1)
        solutions = np.empty((len(design), design.shape[2], 1))
        for mask, solver in (
            (is_stable, _solve_unconstrained),
            (~is_stable, _solve_svd),
        ):
            solutions[mask] = solver(design[mask], targets[mask], penalties[mask])
        return solutions
    diagonals += penalties[:, None]
    return (
        design.mT @ np.linalg.solve(gram, targets)
        if use_dual
        else np.linalg.solve(gram, design.mT @ targets)
    )


def _solve_svd(
    design: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Solve by SVD without forming the Gram matrix, so the penalty is preserved for values of any magnitude."""
    u, sigma, vh = np.linalg.svd(design, full_matrices=False)
    norm = np.hypot(sigma, np.sqrt(penalties)[:, None])
    is_noise = sigma <= sigma[:, :1] * np.finfo(float).eps * max(design.shape[1:])
    return vh.mT @ (
        np.where(is_noise, 0, sigma / norm / norm)[..., None] * (u.mT @ targets)
    )


def _solve_nonnegative(
    design: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    def solve_subproblem(
        keys: np.ndarray, is_free: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        batch_design = design[keys]
        candidate = _solve_unconstrained(
            batch_design * is_free.mT, targets[keys], penalties[keys]
        )
        return (
            candidate,
            batch_design.mT
            @ (targets[keys] - batch_design @ candidate)
            / penalties[keys, None, None],
        )

    return _solve_by_block_pivoting(solve_subproblem, design.mT @ targets > 0)


def _solve_by_block_pivoting(
    solve_subproblem: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    is_free: np.ndarray,
) -> np.ndarray:
    """Solve non-negative least squares by block principal pivoting (Kim and Park, 2011).

    ``solve_subproblem`` solves the given keys for their free variables and returns the scaled negative gradient for
    the rest. Exchanging all infeasible variables at once is fast but can cycle; exchanging only the first cannot.
    """
    rank = is_free.shape[1]
    solutions = np.zeros(is_free.shape)
    pending = np.arange(len(is_free))
    for iteration in range(BLOCK_PIVOT_ATTEMPTS + rank * rank):
        candidate, neg_gradient = solve_subproblem(pending, is_free)
        solutions[pending] = candidate
        infeasible = np.where(is_free, -candidate, neg_gradient) > PIVOT_TOLERANCE
        if iteration >= BLOCK_PIVOT_ATTEMPTS:
            infeasible &= infeasible.cumsum(axis=1) == 1
        unconverged = infeasible.any(axis=(1, 2))
        if not unconverged.any():
            break
        pending = pending[unconverged]
        is_free = (is_free ^ infeasible)[unconverged]
    return np.maximum(solutions, 0)
