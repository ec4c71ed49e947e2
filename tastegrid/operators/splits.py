"""Repeatable splits of ratings into training rows, test rows and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    grouping,
    lit,
    when,
)

from tastegrid.columns import PAIR_COLUMNS, SIDES, RATING_COLUMNS
from tastegrid.functions.hashing import pair_bucket
from tastegrid.functions.ratings import filter_valid_ratings
from tastegrid.operators.relational import first_per_group, join_aggregate
from tastegrid.sources.tables import create_local_dataframe
from tastegrid.sources.workspace import checkpoint_table

N_FOLDS = 10
COLD_START_STATUSES = ("warm", "cold_user", "cold_item", "cold_both")


def with_split(
    ratings: DataFrame, train_tenths: int = 8, n_folds: int = N_FOLDS
) -> DataFrame:
    """The usable ratings with ``split`` ('train' or 'test') and, for training rows, ``fold`` from 0.

    Both are hashes of the pair. So they need no shuffle, stay the same when a task is retried or rows are
    added, and never put repeats of a pair on both sides.
    """
    split = when(pair_bucket("split", 10) < train_tenths, "train").otherwise("test")
    fold = when(col("split") == "train", pair_bucket("fold", n_folds))
    # Behind a generator the hash is computed once; a plain column would be copied into every filter on it.
    return (
        filter_valid_ratings(ratings)
        .withColumn("split", explode(array(split)))
        .withColumn("fold", fold)
    )


def materialize_split(ratings: DataFrame) -> DataFrame:
    """The triples with their ``split``, hashed once and written out, for work that reads them several times."""
    return checkpoint_table(
        with_split(ratings).select(*RATING_COLUMNS, "split"), "split"
    )


def get_training_rows(split: DataFrame) -> DataFrame:
    """The rows to learn from."""
    return split.filter("split = 'train'")


def get_holdout_rows(split: DataFrame) -> DataFrame:
    """The rows to test on."""
    return split.filter("split = 'test'")


def compute_split_sizes(split: DataFrame) -> DataFrame:
    """``(split, fold, n_rows)`` for each fold, each split (null fold) and everything (both null)."""
    sizes = split.rollup("split", "fold").agg(
        count("*").alias("n_rows"), grouping("fold").alias("all_folds")
    )
    return sizes.filter("fold IS NOT NULL OR all_folds = 1").drop("all_folds")


def leave_last_out(ratings: DataFrame) -> DataFrame:
    """Each pair's latest rating, with the newest pair of every user who has several as ``split`` 'test'."""
    latest = first_per_group(
        filter_valid_ratings(ratings), PAIR_COLUMNS, [desc("rated_at"), desc("rating")]
    )
    newest = (
        latest.groupBy("user_id")
        .agg(
            expr("max_by(item_id, struct(rated_at, ~item_id)) AS item_id"),
            count("*").alias("n_pairs"),
        )
        .filter("n_pairs > 1")
    )
    split = "if(n_pairs IS NULL, 'train', 'test') AS split"
    return latest.join(newest, PAIR_COLUMNS, "left").selectExpr(
        *RATING_COLUMNS, "rated_at", split
    )


def summarize_cold_start(split: DataFrame) -> DataFrame:
    """Test ratings by whether training has their user and their item: one row per status, even if empty."""
    pairs = get_holdout_rows(split).select(*PAIR_COLUMNS)
    for side in SIDES:
        known = (
            get_training_rows(split)
            .select(f"{side}_id")
            .distinct()
            .withColumn(f"{side}_known", lit(True))
        )
        pairs = join_aggregate(pairs, known, f"{side}_id", "left")
    status = """CASE WHEN user_known AND item_known THEN 'warm' WHEN item_known THEN 'cold_user'
                     WHEN user_known THEN 'cold_item' ELSE 'cold_both' END AS status"""
    statuses = create_local_dataframe(
        split.sparkSession, zip(COLD_START_STATUSES), "status string"
    )
    return (
        pairs.selectExpr(status, *PAIR_COLUMNS)
        .unionByName(statuses, allowMissingColumns=True)
        .groupBy("status")
        .agg(
            count("user_id").alias("n_ratings"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("item_id").alias("n_items"),
        )
        .withColumn("share", expr("try_divide(n_ratings, sum(n_ratings) OVER ())"))
    )
