"""Ridge regression per key, for keys with any number of rows.

This works like a partial aggregation: each task condenses its rows for a key to at most ``rank + 1``
equations, and only those are shuffled. The reduce task condenses incrementally, so its memory is also
bounded. Input rows have integer keys, ``rating``, and a vector from :func:`pack_features`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tastegrid.kernels import arrays, ridge
from tastegrid.session import get_task_count

CONDENSED_COLUMNS = "n_ratings bigint, n_equations bigint, equations binary"

# Builds result rows from a table with one row per key (key columns and n_ratings) and those keys' equations.
Finalizer = Callable[[pa.Table, ridge.Equations], pa.Table]


def pack_features(vectors: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and serialize ``features`` to a binary ``packed`` column, for joining to regression rows.

    Spark transfers arrays to Python element by element; packing incurs that cost once per vector, not once per row.
    """

    @arrow_udf("binary")
    def pack(features: pa.Array) -> pa.Array:
        return arrays.pack(arrays.to_matrix(features), np.ones(len(features), np.int64))

    return vectors.select(*columns, pack("features").alias("packed"))


def solve_ridge_per_key(
    df: DataFrame, keys: Sequence[str], reg_param: float, base_penalty: float = 0.0
) -> DataFrame:
    """Return each key with its row count ``n_ratings`` and ``features``, the vector ``x`` that minimises

    ``sum((rating - vector . x)^2) + (base_penalty + reg_param * n_ratings) * |x|^2``.
    """

    def solve(key_counts: pa.Table, equations: ridge.Equations) -> pa.Table:
        penalties = base_penalty + reg_param * arrays.numbers(key_counts["n_ratings"])
        return key_counts.append_column(
            "features", arrays.from_matrix(ridge.solve(equations, penalties))
        )

    schema = (
        f"{df.select(*keys).schema.toDDL()}, n_ratings bigint, features array<double>"
    )
    return reduce_condensed(condense_rows(df, keys), keys, solve, schema)


def build_signed_normal_equations(df: DataFrame, key: str) -> DataFrame:
    """Compute ``n_ratings`` and the flattened ``gram`` of ``[vector, rating]`` per key, weighting rows by ``sign``."""

    def sum_signed_grams(partials: pa.Table, equations: ridge.Equations) -> pa.Table:
        (starts, _), signs = arrays.runs(arrays.numbers(partials[key])), arrays.numbers(
            partials["sign"]
        )
        grams = np.add.reduceat(
            ridge.normal_equations(equations).reshape(len(partials), -1)
            * signs[:, None],
            starts,
        )
        n_ratings = np.add.reduceat(
            arrays.numbers(partials["n_ratings"]) * signs, starts
        )
        return pa.table(
            {
                key: partials[key].take(starts),
                "n_ratings": n_ratings,
                "gram": arrays.from_matrix(grams),
            }
        )

    schema = f"{key} bigint, n_ratings bigint, gram array<double>"
    return reduce_condensed(
        condense_rows(df, [key, "sign"]),
        [key],
        sum_signed_grams,
        schema,
        within=["sign"],
    )


def cross_validate_ridge(
    df: DataFrame, key: str, reg_params: Sequence[float]
) -> DataFrame:
    """Predict each ``fold`` of a key from its other folds and return ``(grid_index, fold, n_scored, rmse)``.

    Condensed equations preserve errors as well as solutions, so one shuffle covers all folds and ``reg_params``.
    """

    def compute_fold_errors(partials: pa.Table, equations: ridge.Equations) -> pa.Table:
        starts, folds_per_key = arrays.runs(arrays.numbers(partials[key]))
        n_ratings = arrays.numbers(partials["n_ratings"])
        n_train = (
            np.repeat(np.add.reduceat(n_ratings, starts), folds_per_key) - n_ratings
        )
        scored, held_out, train = ridge.leave_one_out(equations, folds_per_key)
        folds, fold_idx = np.unique(
            arrays.numbers(partials["fold"])[scored], return_inverse=True
        )
        error_sums = [
            np.bincount(
                fold_idx,
                ridge.squared_errors(
                    held_out, ridge.solve(train, reg_param * n_train[scored])
                ),
            )
            for reg_param in reg_params
        ]
        return pa.table(
            {
                "grid_index": np.arange(len(error_sums), dtype=np.int32).repeat(
                    len(folds)
                ),
                "fold": np.tile(folds, len(error_sums)),
                "n": np.tile(
                    np.bincount(fold_idx, n_ratings[scored]).astype(np.int64),
                    len(error_sums),
                ),
                "squared_error": np.concatenate(error_sums, dtype=np.float64),
            }
        )

    schema = "grid_index int, fold int, n bigint, squared_error double"
    return (
        reduce_condensed(
            condense_rows(df, [key, "fold"]),
            [key],
            compute_fold_errors,
            schema,
            within=["fold"],
        )
        .groupBy("grid_index", "fold")
        .agg(
            expr("sum(n) AS n_scored"),
            expr("sqrt(sum(squared_error) / sum(n)) AS rmse"),
        )
    )


def with_condensed_equations(
    key_counts: pa.Table, equations: ridge.Equations
) -> pa.Table:
    """Append each key's condensed equations to its row."""
    condensed, sizes = ridge.condense(equations)
    return key_counts.append_column("n_equations", [sizes]).append_column(
        "equations", arrays.pack(condensed, sizes)
    )


def reduce_condensed(
    partials: DataFrame,
    keys: Sequence[str],
    finalizer: Finalizer,
    schema: str,
    within: Sequence[str] = (),
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Merge the condensed partial aggregates of each key, and pass fully merged keys to ``finalizer``.

    A key gets one row per value of the ``within`` columns. Keys that differ in the leading key columns
    ``split_by`` are finalized in separate calls, so their ranks may differ.
    """
    sort_cols = [*keys, *within]

    def merge_partials(sorted_partials: pa.Table) -> tuple[pa.Table, ridge.Equations]:
        starts, _ = arrays.runs(
            *(arrays.numbers(sorted_partials[name]) for name in sort_cols)
        )
        n_ratings = np.add.reduceat(
            arrays.numbers(sorted_partials["n_ratings"]), starts
        )
        sizes = np.add.reduceat(arrays.numbers(sorted_partials["n_equations"]), starts)
        rows = arrays.unpack(sorted_partials["equations"], np.float64)[0].reshape(
            sizes.sum(), -1
        )
        vectors = rows[:, :-1].copy()
        targets = rows[:, -1].copy()
        equations = ridge.Equations(
            sizes, np.arange(len(rows)), targets, np.ones(len(rows)), vectors
        )
        return (
            sorted_partials.select(sort_cols)
            .take(starts)
            .append_column("n_ratings", [n_ratings]),
            equations,
        )

    def finalize_keys(sorted_partials: pa.Table) -> Iterator[pa.RecordBatch]:
        for group in arrays.split_runs(sorted_partials, split_by):
            yield from finalizer(*merge_partials(group)).to_batches()

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in arrays.iter_small_chunks(batches):
            chunk = pa.concat_tables([*pending, chunk])
            last_key_start = arrays.runs(*(arrays.numbers(chunk[key]) for key in keys))[
                0
            ][-1]
            if last_key_start:
                yield from finalize_keys(chunk[:last_key_start])
            pending = [
                with_condensed_equations(*merge_partials(chunk[last_key_start:])).cast(
                    chunk.schema
                )
            ]
        for chunk in pending:
            yield from finalize_keys(chunk)

    partitioned = partials.repartition(
        get_task_count(partials.sparkSession), *keys
    ).sortWithinPartitions(*sort_cols)
    return partitioned.mapInArrow(reduce_partition, schema)


def condense_rows(df: DataFrame, keys: Sequence[str], repeats: str = "1L") -> DataFrame:
    """Condense each task's rows into partial aggregates per key. Each row counts as ``repeats`` ratings."""

    def condense_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_small_chunks(batches):
            key_values = [arrays.numbers(chunk[key]) for key in keys]
            sort_idx = np.lexsort(key_values)
            starts, sizes = arrays.runs(*(values[sort_idx] for values in key_values))
            vectors = arrays.unpack(chunk["packed"], np.float64)[0].reshape(
                len(chunk), -1
            )
            ratings, counts = (
                arrays.numbers(chunk[name])[sort_idx] for name in ("rating", "repeats")
            )
            equations = ridge.Equations(
                sizes, sort_idx, ratings, np.sqrt(counts), vectors
            )
            n_ratings = np.add.reduceat(counts, starts)
            key_counts = (
                chunk.select(keys)
                .take(sort_idx[starts])
                .append_column("n_ratings", [n_ratings])
            )
            yield from with_condensed_equations(key_counts, equations).to_batches()

    schema = f"{df.select(*keys).schema.toDDL()}, {CONDENSED_COLUMNS}"
    return df.selectExpr(*keys, "packed", "rating", f"{repeats} AS repeats").mapInArrow(
        condense_partition, schema
    )
