"""Recompression (Jeż, 2016): parse a word sequence so that equal substrings get equal interior symbols.

Rounds alternate between block compression, which replaces each run of equal symbols with a new symbol, and pair
compression, which partitions the alphabet into left and right symbols and replaces each left-right pair. Symbol ids
are content hashes and the alphabet is partitioned by a hash of the id, so all tasks agree without a shared dictionary.

Whether a symbol is created depends only on a few neighbours. Each symbol records this *context*, the range of words
it depends on. Every occurrence of a window that contains the context has the same symbol at the same offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from tastegrid.llm.kernels.words import BASE, RollingHash

START_BITS, NAME_BITS = 31, 20
MAX_WINDOW = (1 << (63 - START_BITS - NAME_BITS)) - 1


class Symbols(NamedTuple):
    """Symbols with ids ``names``, spanning ``sizes`` words from ``starts``, with context ``[seen_from, seen_to)``."""

    names: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    seen_from: np.ndarray
    seen_to: np.ndarray


def recompress(
    words: np.ndarray, rolling_hash: RollingHash, window: int
) -> Iterator[Symbols]:
    """Yield each round's new symbols whose context fits in ``window`` words, stopping once no context fits."""
    ids = words
    offsets = np.arange(len(words) + 1, dtype=np.int32)
    ctx_starts, ctx_ends = offsets[:-1], offsets[1:]
    for step in count():
        if not (ctx_ends - ctx_starts <= window).any():
            return
        extended_starts = np.append(np.int32(-window), ctx_starts[:-1])
        extended_ends = np.append(ctx_ends[1:], np.int32(len(words) + window))
        is_boundary = np.ones(len(offsets), bool)
        if step % 2 == 0:
            is_boundary[1:-1] = ids[1:] != ids[:-1]
        else:
            is_left = (ids * np.uint64(pow(BASE, step, 1 << 64))).view(np.int64) < 0
            is_boundary[1:-1] = ~is_left[:-1] | is_left[1:]
            # A left symbol never merges leftwards, so its context need not extend left; likewise for right symbols.
            extended_starts += is_left * (ctx_starts - extended_starts)
            extended_ends -= ~is_left * (extended_ends - ctx_ends)

        bounds = np.flatnonzero(is_boundary)
        firsts, lasts = bounds[:-1], bounds[1:] - 1
        ids = ids[firsts]
        offsets = offsets[bounds]
        ctx_starts = extended_starts[firsts]
        ctx_ends = extended_ends[lasts]
        merged = np.flatnonzero(firsts != lasts)
        ids[merged] = rolling_hash(
            offsets[merged], offsets[merged + 1] - offsets[merged]
        )
        merged = merged[ctx_ends[merged] - ctx_starts[merged] <= window]
        yield Symbols(
            ids[merged],
            offsets[merged],
            offsets[merged + 1] - offsets[merged],
            ctx_starts[merged],
            ctx_ends[merged],
        )


def anchor_starts(
    words: np.ndarray, rolling_hash: RollingHash, window: int, anchor_words: int
) -> np.ndarray:
    """Return the anchor start for the window at each position. Identical windows get the same relative offset.

    The anchor is the ``anchor_words`` words centred on the window's longest interior symbol, or its first words if
    there is no such symbol. Adjacent windows usually share an anchor, so there are far fewer anchors than windows.
    """
    # Sparse table, filled top down: best[k, i] is the best symbol known to lie inside all 2^k windows starting at i.
    best = np.zeros((window.bit_length(), len(words) + 2 * window), np.int64)
    start_mask = (1 << START_BITS) - 1
    for symbols in recompress(words, rolling_hash, window):
        priority = symbols.sizes.astype(np.int64) << NAME_BITS | (
            symbols.names >> (64 - NAME_BITS)
        ).view(np.int64)
        priority = priority << START_BITS | (start_mask - symbols.starts)
        start = symbols.seen_to.astype(np.int64)
        end = symbols.seen_from.astype(np.int64) + window + 1
        level = np.log2(end - start).astype(np.int64)
        np.maximum.at(best.ravel(), level * best.shape[1] + start, priority)
        np.maximum.at(
            best.ravel(), level * best.shape[1] + end - (1 << level), priority
        )
    for level in range(len(best) - 1, 0, -1):
        lower, half = best[level - 1], 1 << (level - 1)
        np.maximum(lower, best[level], out=lower)
        np.maximum(lower[half:], best[level, :-half], out=lower[half:])

    positions = np.arange(len(words))
    selected = best[0, window : window + len(words)]
    centred = (
        start_mask
        - (selected & start_mask)
        + ((selected >> (START_BITS + NAME_BITS)) - anchor_words) // 2
    )
    return np.where(
        selected > 0,
        centred.clip(positions, positions + window - anchor_words),
        positions,
    )
