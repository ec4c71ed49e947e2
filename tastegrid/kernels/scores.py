"""Inner products of query vectors with target vectors, a strip at a time, and ways to reduce a strip.

Targets are sorted by id, so a tie goes to the lower column. An excluded target scores minus infinity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastegrid.kernels import arrays

STRIP_SCORES = 1 << 18
MIN_STRIP_ROWS = 48
LOWEST_SCORE = np.finfo(np.float64).min


class Cells(NamedTuple):
    """Positions in a matrix of scores, sorted by row."""

    rows: np.ndarray = np.empty(0, np.int64)
    columns: np.ndarray = np.empty(0, np.int64)

    def transposed(self) -> Cells:
        order = np.argsort(self.columns)
        return Cells(self.columns[order], self.rows[order])


class Targets(NamedTuple):
    """Vectors sorted by id. ``originals`` holds, for each, the first column with the same vector."""

    ids: np.ndarray
    vectors: np.ndarray
    originals: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, id_column: str = "target_id") -> Targets:
        table = table.select([id_column, "features"]).sort_by(id_column)
        vectors = arrays.to_matrix(table["features"])
        return cls(
            arrays.numbers(table[id_column]), vectors, arrays.first_equal_rows(vectors)
        )

    def named_by(self, queries: pa.Table, lists: str) -> Cells:
        """The cells named by the queries' column ``lists``, if they have it. It holds only ids of these targets."""
        if lists not in queries.column_names:
            return Cells()
        ids, sizes = arrays.from_lists(queries[lists])
        return Cells(arrays.owners_of(sizes), np.searchsorted(self.ids, ids))


def strips(
    queries: np.ndarray, targets: Targets, excluded: Cells = Cells()
) -> Iterator[tuple[int, np.ndarray]]:
    """The first row and the scores of each strip of queries. A strip's memory is reused by the next."""
    height = max(MIN_STRIP_ROWS, STRIP_SCORES // len(targets.ids))
    buffer = np.empty((height, len(targets.ids)))
    copies = np.flatnonzero(targets.originals != np.arange(len(targets.ids)))
    for first in range(0, len(queries), height):
        part = queries[first : first + height]
        scores = np.matmul(part, targets.vectors.T, out=buffer[: len(part)])
        # The order of additions may differ from column to column, yet equal vectors must tie.
        scores[:, copies] = scores[:, targets.originals[copies]]
        within = slice(*np.searchsorted(excluded.rows, [first, first + height]))
        scores[excluded.rows[within] - first, excluded.columns[within]] = -np.inf
        yield first, scores


def best(
    scores: np.ndarray,
    k: int,
    decimals: int | None = None,
    floor: np.ndarray | float = LOWEST_SCORE,
) -> tuple[Cells, np.ndarray]:
    """Each row's ``k`` highest scores of at least ``floor``, compared at ``decimals``, and their places from 1.

    The ``k``-th highest among the maxima of groups of columns rules out most columns before any sorting.
    """
    n_rows, n_columns = scores.shape
    bound = np.full(n_rows, floor)
    if n_columns > k:
        n_groups = min(n_columns, max(4 * k, 128))
        peaks = (
            scores[:, : n_columns - n_columns % n_groups]
            .reshape(n_rows, -1, n_groups)
            .max(axis=1)
        )
        slack = 0 if decimals is None else 10.0**-decimals
        bound = np.maximum(bound, np.partition(peaks, -k, axis=1)[:, -k] - slack)
    rows, columns = np.divmod(np.flatnonzero(scores >= bound[:, None]), n_columns)
    compared = (
        scores[rows, columns]
        if decimals is None
        else scores[rows, columns].round(decimals)
    )
    order = np.lexsort((-compared, rows))
    places = arrays.ranges(1, np.bincount(rows)).astype(np.int32)
    return Cells(rows[places <= k], columns[order[places <= k]]), places[places <= k]


def most_alike(
    directions: np.ndarray, cells: Cells, offered: Cells, decimals: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each cell, the column ``offered`` to its row that has the highest cosine with its own, and that cosine.

    Cosines are compared at ``decimals``. A zero vector has none; where that leaves no column, it is -1.
    """
    starts, ends = (
        np.searchsorted(offered.rows, cells.rows, side) for side in ("left", "right")
    )
    columns = np.full(len(starts), -1)
    cosines = np.zeros(len(starts))
    rounds = arrays.starts_of(ends - starts) * directions.shape[1] // STRIP_SCORES
    for first, count in zip(*arrays.runs(rounds)):
        sizes = (ends - starts)[first : first + count]
        owners = first + arrays.owners_of(sizes)
        rivals = offered.columns[arrays.ranges(starts[first:][:count], sizes)]
        own = directions[cells.columns[owners]]
        other = directions[rivals]
        valid = own.any(axis=1) & other.any(axis=1)
        owners = owners[valid]
        rivals = rivals[valid]
        values = np.vecdot(own, other)[valid]
        winners = np.lexsort((rivals, -values.round(decimals), owners))[
            arrays.runs(owners)[0]
        ]
        columns[owners[winners]], cosines[owners[winners]] = (
            rivals[winners],
            values[winners],
        )
    return columns, cosines


def full_order(scores: np.ndarray) -> np.ndarray:
    """Each row's columns by descending score. Sorts with the fast unstable method, then orders the ties."""
    order = np.argsort(-scores, axis=1)
    ranked = np.take_along_axis(scores, order, axis=1)
    continues = np.zeros(scores.shape, dtype=bool)
    continues[:, 1:] = ranked[:, 1:] == ranked[:, :-1]
    continues = continues.ravel()
    flat = order.reshape(-1)
    tied = np.flatnonzero(continues | np.roll(continues, -1))
    flat[tied] = (
        np.sort(np.cumsum(~continues[tied]) * scores.shape[1] + flat[tied])
        % scores.shape[1]
    )
    return order


def count_ahead(
    scores: np.ndarray, cells: Cells, own: np.ndarray, present: np.ndarray
) -> np.ndarray:
    """How many of a row's scores are above ``own``, or equal to it and left of the cell.

    ``present`` tells where the cell itself holds that score.
    """
    n_columns = scores.shape[1]
    ascending = np.sort(scores, axis=1)
    below, at_most = (
        _count_below(ascending, cells.rows, limit)
        for limit in (own, np.nextafter(own, np.inf))
    )
    ahead = n_columns - at_most
    tied = np.flatnonzero(at_most - below > present)
    for first in range(0, len(tied), MIN_STRIP_ROWS):
        part = tied[first : first + MIN_STRIP_ROWS]
        equal = scores[cells.rows[part]] == own[part, None]
        ahead[part] += (equal & (np.arange(n_columns) < cells.columns[part, None])).sum(
            axis=1
        )
    return ahead


def _count_below(
    ascending: np.ndarray, rows: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Binary search in many rows at once."""
    n_columns = ascending.shape[1]
    count = np.zeros(len(rows), np.int64)
    for bit in reversed(range(n_columns.bit_length())):
        probe = np.minimum(count + (1 << bit), n_columns)
        count = np.where(ascending[rows, probe - 1] < limits, probe, count)
    return count
