"""Incrementally train user and item vectors from the rating stream, publishing a model version per step.

Each step refits the affected users and then the affected items from all their current ratings in the stream.
A vector is regularized towards its *anchor*: its value in the base model, which represents the ratings that
predate the stream, or that side's mean vector for a new ID. A few ratings therefore adjust a vector instead
of replacing it, and retracting them all resets it to the anchor.

A step reads only the affected users' ratings. Each item keeps running normal equations, which are updated by
subtracting those users' previous contributions and adding their current ones. If this causes catastrophic
cancellation, e.g. when an extreme rating is retracted, the item's equations are recomputed from its ratings.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    posexplode,
)
from pyspark.sql.streaming import StreamingQuery

from tastegrid.columns import PAIR_COLUMNS, SIDES, RATING_COLUMNS
from tastegrid.functions.calendar import period_number
from tastegrid.functions.vectors import dot
from tastegrid.kernels import arrays
from tastegrid.model import AlsSettings, FactorModel
from tastegrid.operators.errors import SQUARED_ERROR
from tastegrid.operators.least_squares import (
    pack_features,
    solve_ridge_per_key,
    build_signed_normal_equations,
)
from tastegrid.operators.relational import select_distinct_keys, join_aggregate
from tastegrid.sources.tables import create_local_dataframe
from tastegrid.sources.versioned import EMPTY_VERSION, KeyedTable, VersionedTable
from tastegrid.sources.workspace import ScratchSpace
from tastegrid.streaming import current_ratings
from tastegrid.streaming.batches import for_each_batch

# Base L2 penalty on a vector's squared distance from its anchor. A term proportional to its rating count is added.
ANCHOR_WEIGHT = 5.0

# A backlog is processed in arrival order, with one model version per non-empty window of this length.
STEP = timedelta(days=10)

# Running equations that fall below their peak by this factor have lost 6 of their 16 significant digits.
MAX_SHRINKAGE = 1e6

HISTORY_SCHEMA = (
    "version int, n_rated bigint, n_retracted bigint, n_users_solved bigint, n_items_solved bigint, "
    "n_scored bigint, rmse double, n_compared bigint, compared_rmse double, base_rmse double"
)


def start(
    events: DataFrame,
    base_model: FactorModel,
    folder: str,
    reg_param: float = AlsSettings.reg_param,
    anchor_weight: float = ANCHOR_WEIGHT,
    step: timedelta = STEP,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a training query that publishes at least one model version per micro-batch.

    Only changes are written. A version is published once its row appears in :func:`read_history`.
    """
    spark = events.sparkSession
    trainer = _IncrementalTrainer(base_model, folder, reg_param, anchor_weight)
    progress_table = VersionedTable(spark, f"{folder}/reached")

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        version = (
            progress_table.read(batch_id - 1).first().version
            if batch_id
            else EMPTY_VERSION
        )
        trainer.expire(version)
        period = period_number("received_at", step)
        for (period_id,) in sorted(changes.select(period).distinct().collect()) or [
            (0,)
        ]:
            version += 1
            trainer.learn(
                changes.filter(period == period_id).drop("received_at"), version
            )
        progress_table.replace(
            create_local_dataframe(spark, [(version,)], "version int"), batch_id
        )

    return for_each_batch(
        current_ratings.get_latest_events(events, "received_at"),
        process_batch,
        [progress_table],
        folder,
        interval,
    )


def read_model(
    base_model: FactorModel, folder: str, as_of: int | None = None
) -> FactorModel:
    """Read the published model at version ``as_of`` (default: latest), or return ``base_model`` if there is none."""
    version = _history(base_model.users.sparkSession, folder).latest_version(as_of)
    return (
        base_model
        if version is None
        else FactorModel(
            *(
                _read_vectors_at_version(base_model, folder, side, version)
                for side in SIDES
            )
        )
    )


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read each version's change counts and the previous version's prediction error on the new ratings.

    ``n_scored`` and ``rmse`` describe that previous version. ``compared_rmse`` and ``base_rmse`` cover the
    ``n_compared`` ratings that the base model can also score, and show the gain from incremental training.
    """
    return _history(spark, folder).read()


class _IncrementalTrainer:
    """Manages the job's tables and advances them by one version per training step."""

    def __init__(
        self,
        base_model: FactorModel,
        folder: str,
        reg_param: float,
        anchor_weight: float,
    ):
        self._base = base_model
        self._folder = folder
        self._reg_param = reg_param
        self._anchor_weight = anchor_weight
        self._spark = spark = base_model.users.sparkSession
        self._means = {
            side: _compute_mean_vector(base_model.side(side)) for side in SIDES
        }
        self._vectors = {
            s: _changes(spark, folder, s).created(
                f"{s}_id bigint, features array<double>"
            )
            for s in SIDES
        }
        self._ratings = current_ratings.table(spark, folder).created(
            current_ratings.SCHEMA
        )
        self._history = _history(spark, folder).created(HISTORY_SCHEMA)
        equations_table = KeyedTable(spark, f"{folder}/item_equations", ["item_id"])
        self._equations = equations_table.created(
            "item_id bigint, n_ratings bigint, gram array<double>, peak double"
        )

    def expire(self, min_version: int) -> None:
        """Expire superseded versions of the ratings and equations tables. Published model versions are retained."""
        self._ratings.expire(min_version)
        self._equations.expire(min_version)

    def learn(self, changes: DataFrame, version: int) -> None:
        with ScratchSpace(self._spark, "learning") as scratch:

            def materialize(df: DataFrame) -> DataFrame:
                return scratch.table(df.hint("rebalance"))

            changes = materialize(changes)
            affected_users = select_distinct_keys(changes, ["user_id"])
            previous_ratings = materialize(
                self._ratings.read(version - 1, among=affected_users).select(
                    *RATING_COLUMNS
                )
            )
            previous_users = materialize(
                _read_vectors_at_version(
                    self._base, self._folder, "user", version - 1, affected_users
                )
            )
            previous_model = FactorModel(
                previous_users,
                _read_vectors_at_version(self._base, self._folder, "item", version - 1),
            )
            ratings = previous_ratings.join(changes, PAIR_COLUMNS, "left_anti").union(
                changes.filter("NOT deleted").select(*RATING_COLUMNS)
            )
            users = materialize(
                self._solved_users(changes, ratings, previous_model.items)
            )

            to_subtract = previous_ratings.join(
                pack_features(previous_users, "user_id"), "user_id"
            ).withColumn("sign", lit(-1))
            to_add = ratings.join(
                pack_features(users, "user_id"), "user_id"
            ).withColumn("sign", lit(1))
            equations = materialize(
                self._equations_with(to_subtract.union(to_add), version - 1)
            )
            self._ratings.upsert(changes, version)
            self._vectors["user"].upsert(users, version)
            self._equations.upsert(self._without_noise(equations, version), version)
            self._vectors["item"].upsert(
                self._solved_items(changes, self._equations.read(version)), version
            )
            self._history.upsert(
                materialize(
                    _summarize_update(changes, previous_model, self._base, version)
                ),
                version,
            )

    def _anchors(self, changes: DataFrame, side: str) -> DataFrame:
        join_key = f"{side}_id"
        anchor = coalesce(col("features").cast("array<double>"), self._means[side])
        anchors = (
            changes.select(join_key)
            .distinct()
            .join(self._base.side(side), join_key, "left")
        )
        return anchors.select(join_key, anchor.alias("anchor")).filter(
            "anchor IS NOT NULL"
        )

    def _solved_users(
        self, changes: DataFrame, ratings: DataFrame, items: DataFrame
    ) -> DataFrame:
        anchors = self._anchors(changes, "user")
        training_rows = join_aggregate(ratings, anchors, "user_id").join(
            pack_features(items, "item_id", "features"), "item_id"
        )
        residuals = training_rows.withColumn(
            "rating", col("rating") - dot("anchor", "features", self._base.rank)
        )
        offsets = solve_ridge_per_key(
            residuals, ["user_id"], self._reg_param, self._anchor_weight
        )
        features_expr = (
            "coalesce(zip_with(anchor, features, (a, b) -> a + b), anchor) AS features"
        )
        return anchors.join(offsets, "user_id", "left").selectExpr(
            "user_id", features_expr
        )

    def _equations_with(self, signed_rows: DataFrame, version: int) -> DataFrame:
        stored_equations = self._equations.read(version).toDF(
            "item_id", "n_stored", "stored", "peak"
        )
        updated_equations = (
            build_signed_normal_equations(signed_rows, "item_id")
            .join(stored_equations, "item_id", "left")
            .selectExpr(
                "item_id",
                "n_ratings + zeroifnull(n_stored) AS n_ratings",
                "coalesce(zip_with(gram, stored, (a, b) -> a + b), gram) AS gram",
                "peak",
            )
        )
        return updated_equations.withColumn("peak", greatest("peak", array_max("gram")))

    def _without_noise(self, equations: DataFrame, version: int) -> DataFrame:
        """Recompute equations that have lost too much precision, or set them to null if no ratings remain."""
        has_lost_precision = col("peak") > MAX_SHRINKAGE * greatest(
            array_max("gram"), lit(1.0)
        )
        if (
            to_recompute := equations.filter(has_lost_precision).select("item_id")
        ).isEmpty():
            return equations
        ratings = self._ratings.read(version).join(
            select_distinct_keys(to_recompute, ["item_id"]), "item_id", "left_semi"
        )
        rows = ratings.join(
            pack_features(self._vectors["user"].read(version), "user_id"), "user_id"
        )
        recomputed = to_recompute.join(
            build_signed_normal_equations(rows.withColumn("sign", lit(1)), "item_id"),
            "item_id",
            "left",
        )
        return equations.filter(~has_lost_precision).unionByName(
            recomputed.withColumn("peak", array_max("gram"))
        )

    def _solved_items(self, changes: DataFrame, equations: DataFrame) -> DataFrame:
        @arrow_udf("array<double>")
        def solve(anchor: pa.Array, gram: pa.Array, penalty: pa.Array) -> pa.Array:
            vectors = arrays.to_matrix(anchor).copy()
            has_ratings = arrays.numbers(gram.is_valid())
            grams = arrays.to_matrix(gram.drop_null()).reshape(
                -1, vectors.shape[1] + 1, vectors.shape[1] + 1
            )
            # Rounding errors can leave a running Gram matrix slightly indefinite, so clip its eigenvalues at zero.
            eigenvalues, eigenvectors = np.linalg.eigh(grams[:, :-1, :-1])
            projected_residuals = np.vecmat(
                grams[:, :-1, -1] - np.matvec(grams[:, :-1, :-1], vectors[has_ratings]),
                eigenvectors,
            )
            vectors[has_ratings] += np.matvec(
                eigenvectors,
                projected_residuals
                / (eigenvalues.clip(0) + arrays.numbers(penalty)[has_ratings, None]),
            )
            return arrays.from_matrix(vectors)

        items = self._anchors(changes, "item").join(
            equations.filter("n_ratings > 0"), "item_id", "left"
        )
        penalty = self._anchor_weight + self._reg_param * col("n_ratings")
        return items.select(
            "item_id", solve("anchor", "gram", penalty).alias("features")
        )


def _summarize_update(
    changes: DataFrame,
    previous_model: FactorModel,
    base_model: FactorModel,
    version: int,
) -> DataFrame:
    scored = changes
    for error_column, model in (
        ("error", previous_model),
        ("base_error", base_model.for_users(changes)),
    ):
        scored = model.predict(scored, keep_unscored=True)
        scored = scored.withColumn(
            error_column, expr(f"if(deleted, NULL, {SQUARED_ERROR})")
        ).drop("prediction")
    return scored.selectExpr(
        f"{version} AS version",
        "count_if(NOT deleted) AS n_rated",
        "count_if(deleted) AS n_retracted",
        *(f"count(DISTINCT {side}_id) AS n_{side}s_solved" for side in SIDES),
        "count(error) AS n_scored",
        "sqrt(avg(error)) AS rmse",
        "count(base_error) AS n_compared",
        "sqrt(avg(if(base_error IS NULL, NULL, error))) AS compared_rmse",
        "sqrt(avg(base_error)) AS base_rmse",
    )


def _compute_mean_vector(vectors: DataFrame) -> Column:
    means = sorted(
        vectors.select(posexplode("features")).groupBy("pos").avg("col").collect()
    )
    return lit([mean for _, mean in means] or None).cast("array<double>")


def _read_vectors_at_version(
    base_model: FactorModel,
    folder: str,
    side: str,
    version: int,
    among: DataFrame | None = None,
) -> DataFrame:
    join_key = f"{side}_id"
    base_vectors = base_model.side(side).select(
        join_key, col("features").cast("array<double>")
    )
    if among is not None:
        base_vectors = base_vectors.join(among, join_key, "left_semi")
    updated_vectors = _changes(base_vectors.sparkSession, folder, side).read(
        version, among
    )
    return base_vectors.join(updated_vectors, join_key, "left_anti").unionByName(
        updated_vectors
    )


def _changes(spark: SparkSession, folder: str, side: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/{side}_vectors", [f"{side}_id"])


def _history(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/history", ["version"])
