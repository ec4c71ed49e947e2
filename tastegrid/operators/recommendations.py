"""Top-k item and user recommendations from a factor model, and recommendation explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    size,
    try_divide,
    zeroifnull,
)

from tastegrid.columns import PAIR_COLUMNS
from tastegrid.functions.ratings import filter_valid_ratings
from tastegrid.functions.vectors import dot
from tastegrid.model import FactorModel
from tastegrid.operators.history import DEFAULT_TOP_K
from tastegrid.operators.profiling import audiences
from tastegrid.operators.relational import (
    join_aggregate,
    with_global_row_number,
    top_k_per_group,
)
from tastegrid.operators.search import ExactSearch, as_queries, as_targets
from tastegrid.sources.workspace import checkpoint

RECOMMENDATION_COLUMNS = ["user_id", "place", "item_id", "score"]
MIN_LIKED_RATING = 4.0


def build_item_search(model: FactorModel) -> tuple[ExactSearch, DataFrame]:
    """Return an exact search over the model's item vectors, and its user vectors as queries."""
    return ExactSearch(as_targets(model.items, "item_id")), as_queries(
        model.users, "user_id"
    )


def to_search_pairs(ratings: DataFrame | None) -> DataFrame | None:
    """Convert valid ratings to ``(query_id, target_id)`` pairs for use with :func:`build_item_search`."""
    return (
        None
        if ratings is None
        else filter_valid_ratings(ratings)
        .select(*PAIR_COLUMNS)
        .toDF("query_id", "target_id")
    )


def recommend_top_items(
    model: FactorModel,
    k: int = DEFAULT_TOP_K,
    seen: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return each user's top ``k`` items as ``(user_id, place, item_id, score)``, excluding pairs rated in ``seen``."""
    search, users = build_item_search(model)
    return search.best_targets(users, k, to_search_pairs(seen), decimals).toDF(
        *RECOMMENDATION_COLUMNS
    )


def recommend_top_items_for_user(
    model: FactorModel, user_id: int, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute :func:`recommend_top_items` for one user in a single scan of the items. Empty for an unknown user."""
    user_vector = (
        model.users.filter(col("user_id") == user_id).select("features").scalar()
    )
    scored = model.items.withColumn("taste", user_vector).select(
        "item_id", dot("taste", "features").alias("score")
    )
    top_k = top_k_per_group(
        scored.filter("score IS NOT NULL"), [], [desc("score"), "item_id"], k
    )
    return top_k.withColumn("user_id", lit(user_id).cast("long")).select(
        *RECOMMENDATION_COLUMNS
    )


def recommend_top_users(
    model: FactorModel, k: int = DEFAULT_TOP_K, seen: DataFrame | None = None
) -> DataFrame:
    """Return each item's top ``k`` users as ``(item_id, place, user_id, score)``, excluding pairs rated in ``seen``."""
    search, users = build_item_search(model)
    return search.best_queries(users, k, to_search_pairs(seen)).toDF(
        "item_id", "place", "user_id", "score"
    )


def build_full_rankings(model: FactorModel) -> DataFrame:
    """Return ``(user_id, item_ids)`` with all of the model's items in descending score order."""
    search, users = build_item_search(model)
    return search.rankings(users).toDF("user_id", "item_ids")


def score_ranges(model: FactorModel) -> DataFrame:
    """Compute each user's minimum, mean and maximum score over all of the model's items."""
    search, users = build_item_search(model)
    return search.score_ranges(users).withColumnsRenamed(
        {"query_id": "user_id", "n_targets": "n_items"}
    )


def rank_items_by_popularity(ratings: DataFrame) -> DataFrame:
    """Return every rated item with its distinct rater count as ``score`` and its rank as ``chart_place``."""
    popularity = audiences(ratings).selectExpr("item_id", "double(n_users) AS score")
    return with_global_row_number(popularity, [desc("score"), "item_id"], "chart_place")


def recommend_popular_unseen(
    users: DataFrame, ratings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend the ``k`` most popular items that each user has not rated. ``users`` must be distinct.

    For a user with ``n`` rated items, the top ``k`` unrated ones are among the ``k + n`` most popular, so the
    result is exact and needs at most ``k + n`` candidates for that user.
    """
    seen = (
        filter_valid_ratings(ratings)
        .join(users, "user_id", "left_semi")
        .select(*PAIR_COLUMNS)
        .distinct()
    )
    candidates = (
        users.join(seen.groupBy("user_id").count(), "user_id", "left")
        .selectExpr(
            "user_id", f"explode(sequence(1L, {k} + zeroifnull(count))) AS chart_place"
        )
        .join(rank_items_by_popularity(ratings), "chart_place")
        .join(seen, PAIR_COLUMNS, "left_anti")
    )
    return top_k_per_group(candidates, ["user_id"], ["chart_place"], k).select(
        *RECOMMENDATION_COLUMNS
    )


def recommend_with_popularity_fallback(
    model: FactorModel, requests: DataFrame, ratings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend unseen items to every requesting user. ``origin`` is 'model', or 'popular' for cold-start users."""
    users = requests.filter("user_id IS NOT NULL").select("user_id").distinct()
    cold_start_users = users.join(model.users, "user_id", "left_anti").hint("rebalance")
    personalized = recommend_top_items(
        model.for_users(users),
        k,
        seen=join_aggregate(ratings, users, "user_id", "left_semi"),
    )
    popular = recommend_popular_unseen(cold_start_users, ratings, k)
    return personalized.withColumn("origin", lit("model")).unionByName(
        popular.withColumn("origin", lit("popular"))
    )


def recommend_with_explanations(
    model: FactorModel, ratings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top ``k`` unrated items with the most similar liked item (``because_item_id``, ``similarity``).

    Each liked item is compared only with that user's top ``k`` items, in the same task that selects them.
    """
    (search, users), liked = build_item_search(model), ratings.filter(
        col("rating") >= MIN_LIKED_RATING
    )
    explained = search.best_with_reasons(
        users, k, to_search_pairs(ratings), to_search_pairs(liked)
    )
    return explained.toDF(
        "user_id", "place", "item_id", "because_item_id", "similarity"
    )


def compute_item_exposure(
    recs: DataFrame, items: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute each item's recommendation count, mean rank, exposure share and number of distinct raters."""
    counts = checkpoint(
        recs.groupBy("item_id").agg(
            count("*").alias("n"), avg("place").alias("mean_place")
        )
    )
    return (
        items.select("item_id")
        .join(counts, "item_id", "left")
        .join(audiences(ratings), "item_id", "left")
        .select(
            "item_id",
            zeroifnull("n").alias("n_recommended"),
            "mean_place",
            try_divide(zeroifnull("n"), counts.selectExpr("sum(n)").scalar()).alias(
                "exposure_share"
            ),
            zeroifnull("n_users").alias("n_raters"),
        )
    )


def compute_churn(old_recs: DataFrame, new_recs: DataFrame) -> DataFrame:
    """Return the distribution of retained item counts as ``(n_kept, n_users, share)``, for users in both inputs."""
    old_lists, new_lists = (
        recs.groupBy("user_id").agg(collect_list("item_id").alias(name))
        for recs, name in ((old_recs, "old"), (new_recs, "new"))
    )
    return (
        old_lists.join(new_lists, "user_id")
        .groupBy(size(array_intersect("old", "new")).alias("n_kept"))
        .agg(count("*").alias("n_users"))
        .withColumn("share", expr("n_users / sum(n_users) OVER ()"))
    )
