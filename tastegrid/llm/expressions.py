"""Column expressions for linear-time operations on word arrays and for deterministic hash-based sampling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
    zip_with,
)

POSITION_BITS = 31


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body or a nested lambda references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the next ``width - 1`` in ``log2(width)`` passes, padding the end with nulls."""
    if width == 1:
        return values
    step = width // 2
    partials = sliding_reduce(values, width - step, combine)
    return let(
        partials,
        lambda arr: zip_with(
            arr, F.slice(arr, step + 1, size(arr)), lambda a, b: combine(a, b)
        ),
    )


def positional_gram_hashes(words: Column, k: int) -> Column:
    """Return the packed hash and position of the k-gram starting at each word. Trailing k-grams are truncated."""
    return transform(
        sliding_reduce(words, k, xxhash64),
        lambda gram, position: pack_hash_position(xxhash64(gram), position),
    )


def pack_hash_position(hash_value: Column, position: Column) -> Column:
    """Pack the top 32 bits of a hash and a position into a non-negative long that sorts by hash, then position."""
    return shiftleft(shiftrightunsigned(hash_value, 32), POSITION_BITS).bitwiseOR(
        position
    )


def unpack_hash(packed: Column) -> Column:
    """Extract the hash from a :func:`pack_hash_position` value."""
    return shiftright(packed, POSITION_BITS)


def unpack_position(packed: Column) -> Column:
    """Extract the position from a :func:`pack_hash_position` value."""
    return packed.bitwiseAND((1 << POSITION_BITS) - 1).cast("int")


def deterministic_uniform(*cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the values of ``cols``."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def oversampling_fraction(sample_size: int, n_rows: int) -> float:
    """Return a :func:`deterministic_uniform` threshold that leaves only about ``2 * sample_size`` rows to sort."""
    return (2 * sample_size + 20) / max(n_rows, 1)
