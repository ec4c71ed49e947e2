"""Code shared by both ALS implementations, and the join-based trainer that handles any matrix shape.

:mod:`tastegrid.operators.blocked` is much faster, and is used whenever the item factors are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, arrow_udf, coalesce, col, expr, lit

from tastegrid.columns import OTHER_SIDE, PAIR_COLUMNS
from tastegrid.functions.vectors import dot
from tastegrid.kernels import arrays, ridge
from tastegrid.kernels.blocks import random_vectors
from tastegrid.model import AlsSettings, FactorModel
from tastegrid.operators.least_squares import (
    condense_rows,
    pack_features,
    reduce_condensed,
)
from tastegrid.operators.summing import sum_over_partitions
from tastegrid.sources.workspace import ScratchSpace

# Above this rating, factors could overflow float32 and are stored as doubles instead.
MAX_FLOAT_RATING = 1e30

# A pair's total squared error, computed from its mean rating and sum of squared deviations (``spread``).
PAIR_SQUARED_ERROR = "n_ratings * pow(rating - prediction, 2) + spread"

FEATURE_TYPES = {"float32": "array<float>", "float64": "array<double>"}


class TrainingRun(NamedTuple):
    """Configuration for one model: its hyperparameters, training splits and test split."""

    settings: AlsSettings
    parts: Collection[int] = (0,)
    tested_part: int = 0


class AlsTrainer(Protocol):
    """Trains a group of runs, indexed from 0 in the ``run`` column. Returned tables are valid until the next iteration."""

    def iterate(self) -> None:
        """Update the user factors, then the item factors."""

    def iterate_and_measure(self) -> tuple[float | None, float | None]:
        """Run one iteration and return the training MSE and the mean sum of squared user and item norms per rating."""

    def vectors(self) -> DataFrame:
        """Return the current factors as ``(run, side, id, n_ratings, features)``."""

    def train_and_test(self) -> DataFrame:
        """Fully train new runs and return ``(run, n_ratings, rating, spread, prediction)`` per scorable test pair."""


def to_unaggregated_pairs(ratings: DataFrame, implicit: bool) -> DataFrame:
    """Convert ratings to the output schema of :func:`aggregate_pairs` without merging duplicate pairs."""
    keys = (f"bigint({key}) AS {key}" for key in PAIR_COLUMNS)
    rating = "1d" if implicit else "double(rating)"
    return ratings.selectExpr(
        *keys, "int(part)", "1L AS n_ratings", f"{rating} AS rating", "0d AS spread"
    )


def aggregate_pairs(ratings: DataFrame, implicit: bool) -> DataFrame:
    """Aggregate ratings into ``(user_id, item_id, part, n_ratings, rating, spread)``.

    Each pair's ratings are reduced to their count, mean and sum of squared deviations, which does not change the
    least-squares solution. Implicit feedback counts each pair once, with the value 1.
    """
    pairs = to_unaggregated_pairs(ratings, implicit)
    if implicit:
        return pairs.distinct()
    agg_exprs = (
        "count(*) AS n_ratings",
        "avg(rating) AS rating",
        "count(*) * var_pop(rating) AS spread",
    )
    return pairs.groupBy(*PAIR_COLUMNS, "part").agg(*map(expr, agg_exprs))


def compute_background_stats(vectors: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of the fixed factors, with an extra row holding the vector count.

    Implicit ALS needs these statistics, which can be summed across partitions.
    """
    vectors = vectors.astype(np.float64, copy=False)
    return np.vstack([vectors.T @ vectors, np.full(vectors.shape[1], len(vectors))])


def solve_side(
    settings: AlsSettings,
    equations: ridge.Equations,
    n_ratings: np.ndarray,
    background_stats: np.ndarray | None,
    layout: ridge.BatchLayout | None = None,
) -> np.ndarray:
    """Solve for one factor vector per key. The L2 penalty is ``reg_param`` times the key's total weight in the loss."""
    if (confidence := settings.implicit_confidence) is None:
        return ridge.solve(
            equations, settings.reg_param * n_ratings, settings.nonnegative, layout
        )
    penalties = settings.reg_param * (confidence * n_ratings + background_stats[-1, 0])
    return ridge.solve_implicit(
        equations, background_stats[:-1], penalties, confidence, layout
    )


def solve_side_from_grams(
    settings: AlsSettings,
    grams: np.ndarray,
    n_ratings: np.ndarray,
    background_stats: np.ndarray | None,
) -> np.ndarray:
    """Solve as in :func:`solve_side`, using the Gram matrix of each key's ``[vector, target]`` rows."""
    gram = grams[:, :-1, :-1]
    moments = grams[:, :-1, -1:]
    if (confidence := settings.implicit_confidence) is None:
        return ridge.solve_normal(
            gram, moments, settings.reg_param * n_ratings, settings.nonnegative
        )
    penalties = settings.reg_param * (confidence * n_ratings + background_stats[-1, 0])
    return ridge.solve_normal(
        confidence * gram + background_stats[:-1], (1 + confidence) * moments, penalties
    )


class JoinAlsTrainer:
    """Trains one run with user and item factors as tables.

    Each half-step joins the fixed factors to the pairs and solves per key. Adaptive query execution splits skewed
    joins, a hot key's equations are partially aggregated before the shuffle, and only factors are materialized.
    """

    def __init__(
        self,
        pairs: DataFrame,
        run: TrainingRun,
        start: DataFrame | None,
        dtype: str,
        scratch: ScratchSpace,
    ):
        self._pairs = pairs
        self._run = run
        self._type = FEATURE_TYPES[dtype]
        self._scratch = scratch
        self._learnt = pairs.filter(col("part").isin(*run.parts))
        items = self._learnt.select("item_id").distinct()
        if start is None:

            @arrow_udf("array<double>")
            def init_random_factors(ids: pa.Array) -> pa.Array:
                return arrays.from_matrix(
                    random_vectors(
                        arrays.numbers(ids), run.settings.rank, run.settings.seed
                    )
                )

            features = init_random_factors("item_id")
        else:
            items = items.join(start, "item_id", "left")
            features = coalesce("features", array_repeat(lit(0.0), run.settings.rank))
        self._sides = {
            "item": scratch.table(
                items.select("item_id", features.cast(self._type).alias("features"))
            )
        }

    def iterate(self) -> None:
        for side in ("user", "item"):
            self._sides[side] = self._scratch.table(self._solved(side), replacing=side)

    def iterate_and_measure(self) -> tuple[float | None, float | None]:
        self.iterate()
        mean_exprs = (
            f"sum({term}) / sum(n_ratings)"
            for term in (PAIR_SQUARED_ERROR, "n_ratings * squared_lengths")
        )
        return self._scored(self._learnt).selectExpr(*mean_exprs).first()

    def vectors(self) -> DataFrame:
        return (
            FactorModel(self._sides["user"], self._sides["item"])
            .vectors()
            .selectExpr("0 AS run", "*")
        )

    def train_and_test(self) -> DataFrame:
        for _ in range(self._run.settings.max_iter):
            self.iterate()
        return self._scored(
            self._pairs.filter(col("part") == self._run.tested_part)
        ).drop("squared_lengths")

    def _scored(self, pairs: DataFrame) -> DataFrame:
        users, items = (
            self._sides[side].selectExpr(f"{side}_id", f"features AS {side}_vector")
            for side in OTHER_SIDE
        )
        pairs = pairs.join(users, "user_id").join(items, "item_id")
        squared_norms = dot("user_vector", "user_vector") + dot(
            "item_vector", "item_vector"
        )
        score_cols = dot("user_vector", "item_vector").alias(
            "prediction"
        ), squared_norms.alias("squared_lengths")
        return pairs.select(
            lit(0).alias("run"), "n_ratings", "rating", "spread", *score_cols
        )

    def _solved(self, side: str) -> DataFrame:
        key = f"{side}_id"
        join_key = f"{OTHER_SIDE[side]}_id"
        settings = self._run.settings
        fixed_factors, background_stats = self._sides[OTHER_SIDE[side]], None

        def accumulate_stats(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            acc += compute_background_stats(arrays.to_matrix(batch["features"]))

        def solve(keys: pa.Table, equations: ridge.Equations) -> pa.Table:
            solutions = solve_side(
                settings, equations, arrays.numbers(keys["n_ratings"]), background_stats
            )
            return keys.append_column("features", arrays.from_matrix(solutions))

        if settings.implicit_confidence:
            background_stats = sum_over_partitions(
                fixed_factors, (settings.rank + 1, settings.rank), accumulate_stats
            )
        partials = condense_rows(
            self._learnt.join(pack_features(fixed_factors, join_key), join_key),
            [key],
            repeats="n_ratings",
        )
        factors = reduce_condensed(
            partials,
            [key],
            solve,
            f"{key} bigint, n_ratings bigint, features array<double>",
        )
        return factors.withColumn("features", col("features").cast(self._type))
