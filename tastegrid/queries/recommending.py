"""Queries that generate predictions and recommendations from the stored model or directly from ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.columns import PAIR_COLUMNS
from tastegrid.operators import (
    approximate,
    clustering,
    co_rating,
    neighbours,
    recommendations,
)
from tastegrid.operators.history import with_titles
from tastegrid.plans.recommend import OWN_USER_ID
from tastegrid.queries.common_sql import (
    COSINE_EXPR,
    NONZERO_VECTORS_CTE,
    DOT_PRODUCT_EXPR,
    RANK_EXPR,
    SCORES_CTE,
    VALID_RATINGS_CTE,
)
from tastegrid.sources.models import load_model_from_tables
from tastegrid.sources.tables import read_table

REQUEST_PREDICTIONS_SQL = f"""
SELECT request_id, user_id, item_id, title, {DOT_PRODUCT_EXPR} AS prediction
FROM score_requests JOIN user_vectors u USING (user_id) JOIN item_vectors i USING (item_id)
LEFT JOIN movies USING (item_id)"""


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request whose user and item are in the model, and add the item title."""
    requests = read_table(spark, data_dir, "score_requests").select(
        "request_id", *PAIR_COLUMNS
    )
    return with_titles(
        load_model_from_tables(spark, data_dir).predict(requests),
        read_table(spark, data_dir, "movies"),
    )


SCORE_RANGES_SQL = f"""WITH {SCORES_CTE}
SELECT user_id, count(*) AS n_items, min(score) AS min_score, avg(score) AS mean_score, max(score) AS max_score
FROM scores GROUP BY user_id"""


def score_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's score range over all items, to find users with uninformative scores."""
    return recommendations.score_ranges(load_model_from_tables(spark, data_dir))


FULL_RANKINGS_SQL = f"""WITH {SCORES_CTE}
SELECT user_id, list(item_id ORDER BY score DESC, item_id) AS item_ids FROM scores GROUP BY user_id"""


def rank_items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items in the model for each user by descending score."""
    return recommendations.build_full_rankings(load_model_from_tables(spark, data_dir))


TOP_ITEMS_SQL = f"""WITH {SCORES_CTE}
SELECT user_id, place, item_id, title, score
FROM (SELECT *, {RANK_EXPR} AS place FROM scores QUALIFY place <= 10) LEFT JOIN movies USING (item_id)"""


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 items for each user, including items they have already rated."""
    top_items = recommendations.recommend_top_items(
        load_model_from_tables(spark, data_dir)
    )
    return with_titles(top_items, read_table(spark, data_dir, "movies"))


OWN_TOP_ITEMS_SQL = f"SELECT * FROM ({TOP_ITEMS_SQL}) WHERE user_id = {OWN_USER_ID}"


def recommend_for_user(
    spark: SparkSession, data_dir: str, user_id: int = OWN_USER_ID
) -> DataFrame:
    """Return the top 10 items for one user, including items they have already rated."""
    top_items = recommendations.recommend_top_items_for_user(
        load_model_from_tables(spark, data_dir), user_id
    )
    return with_titles(top_items, read_table(spark, data_dir, "movies"))


_UNSEEN_RECOMMENDATIONS_CTE = f"""{VALID_RATINGS_CTE}, {SCORES_CTE},
lists AS (SELECT *, {RANK_EXPR} AS place FROM scores ANTI JOIN usable USING (user_id, item_id) QUALIFY place <= 10)"""

TOP_UNSEEN_ITEMS_SQL = f"""WITH {_UNSEEN_RECOMMENDATIONS_CTE}
SELECT user_id, place, item_id, title, score FROM lists LEFT JOIN movies USING (item_id)"""


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 items for each user, excluding items they have already rated."""
    top_items = recommendations.recommend_top_items(
        load_model_from_tables(spark, data_dir),
        seen=read_table(spark, data_dir, "ratings"),
    )
    return with_titles(top_items, read_table(spark, data_dir, "movies"))


FALLBACK_RECOMMENDATIONS_SQL = f"""WITH {VALID_RATINGS_CTE}, {SCORES_CTE},
served AS (SELECT DISTINCT user_id FROM score_requests WHERE user_id IS NOT NULL),
candidates AS (
    SELECT *, 'model' AS origin FROM scores SEMI JOIN served USING (user_id)
    UNION ALL
    SELECT user_id, item_id, score, 'popular'
    FROM (FROM served ANTI JOIN user_vectors USING (user_id)),
         (SELECT item_id, count(DISTINCT user_id)::DOUBLE AS score FROM usable GROUP BY item_id))
SELECT user_id, {RANK_EXPR} AS place, item_id, score, origin
FROM candidates ANTI JOIN usable USING (user_id, item_id) QUALIFY place <= 10"""


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unseen items per requesting user, falling back to popular items for users not in the model."""
    requests = read_table(spark, data_dir, "score_requests")
    ratings = read_table(spark, data_dir, "ratings")
    return recommendations.recommend_with_popularity_fallback(
        load_model_from_tables(spark, data_dir), requests, ratings
    )


TOP_USERS_SQL = f"""WITH {VALID_RATINGS_CTE}, {SCORES_CTE}
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id) AS INTEGER) AS place,
       user_id, score
FROM scores ANTI JOIN usable USING (user_id, item_id) QUALIFY place <= 10"""


def recommend_users_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users for each item, excluding users who have already rated it."""
    return recommendations.recommend_top_users(
        load_model_from_tables(spark, data_dir),
        seen=read_table(spark, data_dir, "ratings"),
    )


EXPLANATIONS_SQL = f"""WITH {_UNSEEN_RECOMMENDATIONS_CTE}, {NONZERO_VECTORS_CTE},
reasons AS (
    SELECT lists.user_id, place, b.item_id AS because_item_id, {COSINE_EXPR} AS similarity
    FROM lists JOIN item_directions a USING (item_id)
    JOIN usable liked ON liked.user_id = lists.user_id AND liked.rating >= 4
    JOIN item_directions b ON b.item_id = liked.item_id
    QUALIFY 1 = row_number() OVER (PARTITION BY lists.user_id, place ORDER BY round(similarity, 9) DESC, b.item_id))
SELECT user_id, place, item_id, because_item_id, similarity FROM lists LEFT JOIN reasons USING (user_id, place)"""


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unseen items, each with a 'because you liked' item from the user's rating history."""
    return recommendations.recommend_with_explanations(
        load_model_from_tables(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


NEAREST_ITEMS_SQL = f"""WITH {NONZERO_VECTORS_CTE},
nearest AS (
    SELECT a.item_id, b.item_id AS neighbour_id, {COSINE_EXPR} AS similarity,
           row_number() OVER (PARTITION BY a.item_id ORDER BY round(similarity, 9) DESC, b.item_id) AS place
    FROM item_directions a JOIN item_directions b ON a.item_id <> b.item_id QUALIFY place <= 10)
SELECT nearest.item_id, CAST(place AS INTEGER) AS place, neighbour_id, title AS neighbour_title, similarity
FROM nearest LEFT JOIN movies ON movies.item_id = neighbour_id"""


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbours by cosine similarity of the item vectors."""
    nearest_items = neighbours.find_similar_items(
        read_table(spark, data_dir, "item_vectors")
    )
    return with_titles(
        nearest_items,
        read_table(spark, data_dir, "movies"),
        "neighbour_id",
        "neighbour_title",
    )


CO_RATED_ITEMS_SQL = f"""WITH {VALID_RATINGS_CTE},
pairs AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS audience FROM (SELECT DISTINCT user_id, item_id FROM usable)),
shared AS (
    SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS n_common,
           count(*) / sqrt(max(a.audience) * max(b.audience)) AS similarity
    FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INTEGER AS place,
       neighbour_id, n_common, similarity
FROM shared QUALIFY place <= 10"""


def co_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbours by co-rating similarity. Does not require a model."""
    return co_rating.find_co_rated_items(read_table(spark, data_dir, "ratings"))


ITEM_BASED_RECOMMENDATIONS_SQL = f"""WITH {VALID_RATINGS_CTE},
candidates AS (
    SELECT user_id, neighbour_id AS item_id, sum(similarity) AS score
    FROM (SELECT DISTINCT user_id, item_id FROM usable WHERE rating >= 4) JOIN ({CO_RATED_ITEMS_SQL}) USING (item_id)
    GROUP BY user_id, neighbour_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INTEGER AS place,
       item_id, score
FROM candidates ANTI JOIN usable USING (user_id, item_id) QUALIFY place <= 10"""


def recommend_from_co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to 10 unseen items per user by co-rating similarity to liked items. Does not require a model."""
    ratings = read_table(spark, data_dir, "ratings")
    return neighbours.recommend_item_based(
        ratings, co_rating.find_co_rated_items(ratings)
    )


USER_BASED_RECOMMENDATIONS_SQL = f"""WITH {VALID_RATINGS_CTE}, {NONZERO_VECTORS_CTE},
neighbours AS (
    SELECT b.user_id, {COSINE_EXPR} AS similarity FROM user_directions a JOIN user_directions b ON a.user_id <> b.user_id
    WHERE a.user_id = {OWN_USER_ID} ORDER BY round(similarity, 9) DESC, b.user_id LIMIT 50),
candidates AS (
    SELECT item_id, count(*) AS n_neighbours, sum(similarity * rating) AS score
    FROM (SELECT user_id, item_id, avg(rating) AS rating FROM usable GROUP BY ALL) JOIN neighbours USING (user_id)
    WHERE item_id NOT IN (SELECT item_id FROM usable WHERE user_id = {OWN_USER_ID}) GROUP BY item_id)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, item_id)::INTEGER AS place, item_id, title, n_neighbours, score
FROM candidates LEFT JOIN movies USING (item_id) QUALIFY place <= 10"""


def recommend_from_similar_users(
    spark: SparkSession, data_dir: str, user_id: int = OWN_USER_ID
) -> DataFrame:
    """Recommend 10 unseen items to one user, based on ratings from the 50 most similar users."""
    user_vectors = read_table(spark, data_dir, "user_vectors")
    ratings = read_table(spark, data_dir, "ratings")
    top_items = neighbours.recommend_user_based(user_vectors, ratings, user_id)
    return with_titles(top_items, read_table(spark, data_dir, "movies"))


def recommend_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 items for each user, scoring only a candidate set."""
    return approximate.top_items(load_model_from_tables(spark, data_dir))


def similar_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 10 approximate nearest neighbours, avoiding an all-pairs comparison."""
    return approximate.nearest_users(read_table(spark, data_dir, "user_vectors"))


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into 10 segments by preference, each described by its top 10 items."""
    return clustering.segment_users(load_model_from_tables(spark, data_dir))
