"""Arithmetic on array columns, always in double precision."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, sqrt

# More terms than this would make a whole stage's generated method too large for the JVM to compile.
TERMS_PER_METHOD = 20

# Similarities are compared at this many decimals, so that floating-point noise cannot break a tie.
TIE_DECIMALS = 9


def rounded_sort_key(name: str, decimals: int = TIE_DECIMALS) -> Column:
    """A sort key under which values that agree at ``decimals`` are equal. NumPy's ``round`` orders the same."""
    return expr(f"rint({name} * 1e{decimals})")


def dot(left: str, right: str, rank: int | None = None) -> Column:
    """The inner product of two array columns, over all their elements. Fails if their lengths differ.

    Given the ``rank`` that both must have, the sum is written out term by term and so runs as generated code.
    """
    lengths = f"array_size({left}), ' and ', array_size({right})"
    mismatch = f"raise_error(concat('Vector lengths disagree: ', {lengths}{f", ' at rank {rank}'" if rank else ''}))"
    looped = f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * double(b)), 0d, (s, x) -> s + x)"
    if not rank:
        return expr(
            f"IF(array_size({left}) != array_size({right}), {mismatch}, {looped})"
        )
    terms = (f"double({left}[{i}]) * double({right}[{i}])" for i in range(rank))
    written_out = " + ".join(
        f"({' + '.join(some)})" for some in batched(terms, TERMS_PER_METHOD)
    )
    # Only nulls reach the last branch. A lambda there takes a long sum out of its stage's method, to be split up.
    return expr(
        f"""CASE WHEN array_size({left}) = {rank} AND array_size({right}) = {rank} THEN {written_out}
                 WHEN array_size({left}) != {rank} OR array_size({right}) != {rank} THEN {mismatch}
                 ELSE {looped if rank > TERMS_PER_METHOD else "NULL"} END"""
    )


def norm(name: str, rank: int | None = None) -> Column:
    """The Euclidean length of an array column."""
    return sqrt(dot(name, name, rank))


def is_nonzero(name: str) -> Column:
    """Whether an array column has any element other than zero, and so a direction."""
    return expr(f"array_max({name}) != 0 OR array_min({name}) != 0")


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Scale ``features`` to length 1, so that inner products are cosines. All-zero vectors are left out."""
    return (
        vectors.filter(is_nonzero("features"))
        .withColumn("length", norm("features"))
        .withColumn(
            "features",
            expr(
                "zip_with(features, array_repeat(length, size(features)), (x, n) -> x / n)"
            ),
        )
        .drop("length")
    )
