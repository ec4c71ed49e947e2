"""Train with Spark ML's ALS estimator, to reproduce its exact behaviour or cross-check results.

The estimator requires 32-bit ids, so ids are mapped to indices before training and restored afterwards.
It holds all ratings of a user or item in one task; prefer :func:`tastegrid.operators.als.fit` for skewed data.
"""

from __future__ import annotations

from math import ceil

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame

from tastegrid.columns import SIDES
from tastegrid.functions.ratings import filter_valid_ratings
from tastegrid.model import AlsSettings, FactorModel
from tastegrid.operators.indexing import build_id_index, with_indices
from tastegrid.session import core_count
from tastegrid.sources.workspace import checkpoint_table

RATINGS_PER_BLOCK = 2_000_000


def fit(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Train an explicit-feedback model on the valid ratings with ``pyspark.ml.recommendation.ALS``."""
    if settings.implicit_confidence:
        raise ValueError(
            "Spark ML regularises implicit feedback differently; use als.fit for these settings."
        )
    ratings = filter_valid_ratings(ratings)
    id_indexes = {side: build_id_index(ratings, side) for side in SIDES}
    n_blocks = max(
        core_count(ratings.sparkSession), ceil(ratings.count() / RATINGS_PER_BLOCK)
    )
    model = ALS(
        rank=settings.rank,
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        nonnegative=settings.nonnegative,
        seed=settings.seed,
        userCol="user_index",
        itemCol="item_index",
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
    ).fit(with_indices(ratings, id_indexes["user"], id_indexes["item"]))

    def restore_ids(side: str, factors: DataFrame) -> DataFrame:
        factors_with_ids = factors.withColumnRenamed("id", f"{side}_index").join(
            id_indexes[side], f"{side}_index"
        )
        return checkpoint_table(
            factors_with_ids.select(f"{side}_id", "features"), "vectors"
        )

    return FactorModel(
        restore_ids("user", model.userFactors),
        restore_ids("item", model.itemFactors),
        settings,
    )
