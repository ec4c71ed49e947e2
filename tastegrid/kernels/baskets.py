"""Counting how often items share a user's basket. An item travels as its place in the sorted catalogue."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastegrid.kernels import arrays, scores

ENTRIES_PER_PASS = 1_000_000

PACKED_COLUMNS = ("own", "own_sizes", "baskets", "basket_sizes")


class Layout(NamedTuple):
    """The items' sorted ids and audience sizes, and each item's turn, from 0 for the largest audience.

    The first ``n_heavy`` turns have a row of counts in every block. The other items are dealt to the blocks in turn.
    """

    ids: np.ndarray
    audiences: np.ndarray
    turns: np.ndarray
    n_heavy: int
    n_blocks: int

    @property
    def dtype(self) -> np.dtype:
        """The smallest type that holds any place and the size of any basket."""
        return np.min_scalar_type(len(self.ids))


def route(pairs: pa.Table, layout: Layout) -> Iterator[pa.RecordBatch]:
    """From all pairs of some users: per block and user, the rows that the block counts in and the whole basket.

    A user's heavy items share a block, so that the basket travels once for all of them.
    """
    pairs = pairs.sort_by("user_id")
    user = arrays.numbers(pairs["user_id"]).astype(np.int64)
    places = np.searchsorted(layout.ids, arrays.numbers(pairs["item_id"])).astype(
        layout.dtype
    )
    starts, n_rated = arrays.runs(user)
    owner = arrays.owners_of(n_rated)
    turn = layout.turns[places]
    row, block = np.divmod(turn - layout.n_heavy, layout.n_blocks)
    heavy = turn < layout.n_heavy
    row, block[heavy] = (
        np.where(heavy, turn, layout.n_heavy + row),
        arrays.scramble(user[heavy]) % layout.n_blocks,
    )

    order = np.argsort(block, kind="stable")
    for own in np.split(order, arrays.runs(block[order])[0][1:]):
        firsts, n_own = arrays.runs(owner[own])
        users = owner[own[firsts]]
        columns = (
            row[own],
            n_own,
            places[arrays.ranges(starts[users], n_rated[users])],
            n_rated[users],
        )
        packed = [[values.astype(layout.dtype).tobytes()] for values in columns]
        yield pa.record_batch(
            [np.int32(block[own[:1]]), *packed], ["block", *PACKED_COLUMNS]
        )


def overlaps(
    block: int, routed: Iterable[pa.RecordBatch], layout: Layout, k: int, decimals: int
) -> Iterator[pa.RecordBatch]:
    """The ``k`` best neighbours of the block's light items, and all partial counts of its heavy ones.

    Baskets are counted as they arrive and then dropped, so memory depends only on the size of the catalogue.
    """
    by_turn = np.argsort(layout.turns)
    width = len(layout.ids)
    owned = np.append(
        by_turn[: layout.n_heavy], by_turn[layout.n_heavy + block :: layout.n_blocks]
    )
    table = np.zeros((len(owned), width), np.min_scalar_type(layout.audiences.max()))
    for row in (row for batch in routed for row in batch.to_struct_array()):
        _count(
            table,
            *(
                np.frombuffer(row[name].as_buffer(), layout.dtype).astype(np.int64)
                for name in PACKED_COLUMNS
            ),
        )

    audiences = layout.audiences.astype(np.float64)
    height = max(1, scores.STRIP_SCORES // width)
    weights = audiences**-0.5
    for first in range(0, len(owned), height):
        own = owned[first : first + height]
        counts = table[first : first + height]
        counts[np.arange(len(own)), own] = 0
        n_heavy = max(0, layout.n_heavy - first)
        similarities = counts * weights * weights[own, None]
        similarities[:n_heavy] = 0
        best, _ = scores.best(
            similarities, k, decimals, floor=np.finfo(np.float64).tiny
        )
        rows, columns = map(np.append, best, np.nonzero(counts[:n_heavy]))
        yield pa.record_batch(
            {
                "item_id": layout.ids[own[rows]],
                "neighbour_id": layout.ids[columns],
                "n_common": counts[rows, columns].astype(np.int64),
                "scale": np.sqrt(audiences[own[rows]] * audiences[columns]),
            }
        )


def _count(
    table: np.ndarray,
    own: np.ndarray,
    n_own: np.ndarray,
    baskets: np.ndarray,
    sizes: np.ndarray,
) -> None:
    """Add every basket to the rows of ``table`` that its user names in ``own``."""
    order = np.argsort(own)
    offsets = own[order] * table.shape[1]
    basket = arrays.owners_of(n_own)[order]
    starts = arrays.starts_of(sizes)[basket]
    sizes = sizes[basket]
    for part in np.split(
        np.arange(len(own)), arrays.runs(np.cumsum(sizes) // ENTRIES_PER_PASS)[0][1:]
    ):
        cells = (
            np.repeat(offsets[part], sizes[part])
            + baskets[arrays.ranges(starts[part], sizes[part])]
        )
        np.add.at(table.reshape(-1), cells, table.dtype.type(1))
