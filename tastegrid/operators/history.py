"""User rating history and item title lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, sort_array

from tastegrid.columns import RATING_COLUMNS
from tastegrid.functions.ratings import filter_valid_ratings
from tastegrid.operators.relational import top_k_per_group

DEFAULT_TOP_K = 10


def with_titles(
    df: DataFrame,
    catalog: DataFrame,
    item_col: str = "item_id",
    title_col: str = "title",
) -> DataFrame:
    """Insert a title column after ``item_col``. The title is null for items missing from the catalog."""
    insert_idx = df.columns.index(item_col) + 1
    joined = df.join(
        catalog.selectExpr(f"item_id AS {item_col}", f"title AS {title_col}"),
        item_col,
        "left",
    )
    return joined.select(*df.columns[:insert_idx], title_col, *df.columns[insert_idx:])


def get_user_ratings(ratings: DataFrame, user_id: int) -> DataFrame:
    """Return one user's valid ratings. The filter is pushed down to the scan."""
    return filter_valid_ratings(ratings).filter(col("user_id") == user_id)


def get_user_history(ratings: DataFrame, user_id: int) -> DataFrame:
    """Return one user's valid ratings, with the total count on every row as ``n_ratings``."""
    user_ratings = get_user_ratings(ratings, user_id).drop("user_id")
    return user_ratings.withColumn(
        "n_ratings", user_ratings.selectExpr("count(*)").scalar()
    )


def get_top_rated_items(ratings: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each user's top ``k`` ratings as ``(user_id, place, item_id, rating)``, breaking ties by lowest item id."""
    top_k = top_k_per_group(
        filter_valid_ratings(ratings).select(*RATING_COLUMNS),
        ["user_id"],
        [desc("rating"), "item_id"],
        k,
    )
    return top_k.select("user_id", "place", "item_id", "rating")


def collect_item_lists(ratings: DataFrame) -> DataFrame:
    """Collect each user's rated ``item_ids`` in ascending order, keeping duplicates. Rows are ordered by user.

    Each list is a single row, so it must fit in memory. The ranking metrics do not depend on these lists.
    """
    item_lists = (
        filter_valid_ratings(ratings)
        .groupBy("user_id")
        .agg(collect_list("item_id").alias("item_ids"))
    )
    return item_lists.orderBy("user_id").withColumn("item_ids", sort_array("item_ids"))
