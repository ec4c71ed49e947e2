"""Exact nearest neighbour search in the model's latent factor space, and neighbourhood-based recommendations."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    try_divide,
)

from tastegrid.columns import PAIR_COLUMNS
from tastegrid.functions.ratings import filter_valid_ratings
from tastegrid.functions.vectors import (
    TIE_DECIMALS,
    rounded_sort_key,
    dot,
    norm,
    normalize_vectors,
)
from tastegrid.operators.history import DEFAULT_TOP_K, get_user_ratings
from tastegrid.operators.recommendations import MIN_LIKED_RATING
from tastegrid.operators.relational import (
    MAX_BROADCAST_KEYS,
    join_aggregate,
    top_k_per_group,
)
from tastegrid.operators.search import ExactSearch, as_queries, as_targets
from tastegrid.session import get_task_count
from tastegrid.sources.workspace import checkpoint_table

N_NEIGHBOURS = 50

# Target number of candidate rows aggregated per task in the worst case, where every rated item is liked.
CANDIDATES_PER_TASK = 5_000_000


def find_similar_items(items: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return ``(item_id, place, neighbour_id, similarity)`` by cosine similarity, excluding items with zero vectors."""
    unit_vectors = normalize_vectors(items.select("item_id", "features"))
    self_pairs = items.selectExpr("item_id AS query_id", "item_id AS target_id")
    search = ExactSearch(as_targets(unit_vectors, "item_id"))
    neighbours = search.best_targets(
        as_queries(unit_vectors, "item_id"), k, self_pairs, TIE_DECIMALS
    )
    return neighbours.toDF("item_id", "place", "neighbour_id", "similarity")


def find_similar_users(
    users: DataFrame, user_id: int, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Return the top ``k`` ``(user_id, similarity)`` by cosine; empty if the user's vector is missing or zero."""
    query_user = users.filter(col("user_id") == user_id).select("features").first()
    rank = len(query_user.features) if query_user else None
    cosine = try_divide(
        dot("own", "features", rank), norm("own", rank) * norm("features", rank)
    )
    return (
        users.filter(col("user_id") != user_id)
        .withColumn(
            "own",
            lit(query_user.features if query_user else None).cast("array<double>"),
        )
        .withColumn("similarity", cosine)
        .select(
            "user_id", "similarity", rounded_sort_key("similarity").alias("compared")
        )
        .orderBy(desc("compared"), "user_id")
        .limit(k)
        .filter("similarity IS NOT NULL")
        .drop("compared")
    )


def recommend_user_based(
    users: DataFrame,
    ratings: DataFrame,
    user_id: int,
    k: int = DEFAULT_TOP_K,
    n_neighbours: int = N_NEIGHBOURS,
) -> DataFrame:
    """Rank unseen items by similarity-weighted neighbour ratings, as ``(place, item_id, n_neighbours, score)``."""
    neighbours = broadcast(find_similar_users(users, user_id, n_neighbours))
    candidates = (
        filter_valid_ratings(ratings)
        .join(neighbours, "user_id")
        .groupBy("item_id", "user_id", "similarity")
        .agg(avg("rating").alias("rating"))
        .groupBy("item_id")
        .agg(
            count("*").alias("n_neighbours"), expr("sum(similarity * rating) AS score")
        )
        .join(
            get_user_ratings(ratings, user_id).select("item_id").distinct(),
            "item_id",
            "left_anti",
        )
    )
    top_k = top_k_per_group(
        candidates, [], [rounded_sort_key("score").desc(), "item_id"], k
    )
    return top_k.select("place", "item_id", "n_neighbours", "score")


def recommend_item_based(
    ratings: DataFrame, neighbours: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank unseen items by summed similarity to each user's liked items, as ``(user_id, place, item_id, score)``.

    ``neighbours`` holds a short list of ``(neighbour_id, similarity)`` per ``item_id``. Only the rated pairs are
    shuffled: one task generates, aggregates and ranks a user's candidates. The task count scales with the ratings.
    """
    list_expr = expr(
        "collect_list(struct(neighbour_id AS item_id, similarity, false AS seen)) AS offers"
    )
    neighbour_lists = checkpoint_table(
        neighbours.groupBy("item_id").agg(list_expr), "neighbours"
    )
    total_size, max_size = neighbour_lists.selectExpr(
        "zeroifnull(sum(size(offers)))", "zeroifnull(max(size(offers)))"
    ).first()
    ratings = filter_valid_ratings(ratings)
    n_tasks = max(
        get_task_count(ratings.sparkSession),
        ceil(ratings.count() * (1 + max_size) / CANDIDATES_PER_TASK),
    )
    pairs = ratings.groupBy(*PAIR_COLUMNS).agg(
        F.max(col("rating") >= MIN_LIKED_RATING).alias("liked")
    )
    if total_size <= MAX_BROADCAST_KEYS:
        pairs = pairs.repartition(n_tasks, "user_id").join(
            broadcast(neighbour_lists), "item_id", "left"
        )
    else:
        pairs = join_aggregate(pairs, neighbour_lists, "item_id", "left").repartition(
            n_tasks, "user_id"
        )
    seen_item = "array(struct(item_id, 0d AS similarity, true AS seen))"
    candidates = (
        pairs.selectExpr(
            "user_id",
            f"inline(if(liked AND offers IS NOT NULL, concat({seen_item}, offers), {seen_item}))",
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("similarity").alias("score"), F.max("seen").alias("seen"))
        .filter("NOT seen")
    )
    top_k = top_k_per_group(
        candidates, ["user_id"], [rounded_sort_key("score").desc(), "item_id"], k
    )
    return top_k.select("user_id", "place", "item_id", "score")
