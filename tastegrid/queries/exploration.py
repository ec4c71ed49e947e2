"""Exploratory and profiling queries over the stored ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.functions.text import display_line
from tastegrid.operators import graph, history, profiling
from tastegrid.plans.recommend import OWN_USER_ID
from tastegrid.queries.common_sql import VALID_RATINGS_CTE
from tastegrid.sources.tables import read_table

DATA_QUALITY_COUNTS_SQL = """WITH counts AS (
    SELECT count(*) FILTER (user_id IS NULL OR item_id IS NULL) AS null_id,
           count(*) FILTER (rating IS NULL OR NOT isfinite(rating)) AS no_rating,
           count(*) FILTER (isfinite(rating) AND NOT (rating BETWEEN 0.5 AND 5 AND rating % 0.5 = 0)) AS off_scale,
           count(*) FILTER (rated_at IS NULL) AS null_time,
           count(item_id) FILTER (item_id NOT IN (SELECT item_id FROM movies)) AS unknown_item,
           count(*) - count(DISTINCT (user_id, item_id, rating, rated_at)) AS repeated_row,
           count(*) - null_id
             - count(DISTINCT (user_id, item_id)) FILTER (user_id IS NOT NULL AND item_id IS NOT NULL) AS repeated_pair
    FROM ratings)
SELECT *, n_rows / nullif((SELECT count(*) FROM ratings), 0) AS share
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE n_rows)"""


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings with each data quality issue that would break or distort training or title lookups."""
    return profiling.audit(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


MATRIX_SHAPE_SQL = f"""WITH {VALID_RATINGS_CTE}
SELECT (SELECT count(*) FROM ratings) AS n_rows, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items, count(DISTINCT (user_id, item_id)) AS n_pairs,
       n_pairs / nullif(n_users * n_items, 0) AS density, avg(rating) AS mean_rating,
       stddev_pop(rating) AS stddev_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM usable"""


def matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, density and rating distribution of the user-item matrix."""
    return profiling.profile_rating_matrix(read_table(spark, data_dir, "ratings"))


def matrix_growth_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user and item counts by month, for sizing future models."""
    return profiling.estimate_monthly_growth(read_table(spark, data_dir, "ratings"))


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-item graph. Predictions across components are meaningless."""
    return graph.find_connected_components(read_table(spark, data_dir, "ratings"))


USER_STATS_SQL = f"""WITH {VALID_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       stddev_pop(rating) AS stddev_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM usable GROUP BY user_id"""


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating counts, mean, standard deviation, and first and last rating timestamps."""
    return profiling.compute_user_stats(read_table(spark, data_dir, "ratings"))


ITEM_STATS_SQL = f"""WITH {VALID_RATINGS_CTE}
SELECT *, row_number() OVER (ORDER BY n_users DESC, item_id) AS place
FROM (SELECT item_id, title, movies.item_id IS NOT NULL AS in_catalog, count(rating) AS n_ratings,
             count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
      FROM movies FULL JOIN usable USING (item_id) GROUP BY 1, 2, 3)"""


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by distinct user count, including unrated items and items missing from the catalog."""
    return profiling.compute_item_stats(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


USER_HISTORY_SQL = f"""WITH {VALID_RATINGS_CTE}
SELECT item_id, title, rating, rated_at, count(*) OVER () AS n_ratings
FROM usable LEFT JOIN movies USING (item_id) WHERE user_id = {OWN_USER_ID}"""


def user_history(
    spark: SparkSession, data_dir: str, user_id: int = OWN_USER_ID
) -> DataFrame:
    """Return a user's rating history with titles and the total rating count."""
    user_ratings = history.get_user_history(
        read_table(spark, data_dir, "ratings"), user_id
    )
    return history.with_titles(user_ratings, read_table(spark, data_dir, "movies"))


ITEM_LISTS_SQL = f"""WITH {VALID_RATINGS_CTE}
SELECT user_id, list(item_id ORDER BY item_id) AS item_ids FROM usable GROUP BY user_id ORDER BY user_id"""


def user_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's rated items into an array, sorted by user, as ground truth for ranking evaluators."""
    return history.collect_item_lists(read_table(spark, data_dir, "ratings"))


TOP_RATED_SQL = f"""WITH {VALID_RATINGS_CTE}
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS INTEGER) AS place,
       item_id, title, rating, title || ', ' || rating AS display_line
FROM usable LEFT JOIN movies USING (item_id) QUALIFY place <= 10"""


def top_rated_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten highest-rated titles, formatted for display."""
    return _get_top_rated_with_titles(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


OWN_TOP_RATED_SQL = f"SELECT * FROM ({TOP_RATED_SQL}) WHERE user_id = {OWN_USER_ID}"


def top_rated_for_user(
    spark: SparkSession, data_dir: str, user_id: int = OWN_USER_ID
) -> DataFrame:
    """Return the given user's ten highest-rated titles, formatted for display."""
    user_ratings = history.get_user_ratings(
        read_table(spark, data_dir, "ratings"), user_id
    )
    return _get_top_rated_with_titles(
        user_ratings, read_table(spark, data_dir, "movies")
    )


def _get_top_rated_with_titles(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    top_rated = history.with_titles(history.get_top_rated_items(ratings), catalog)
    return top_rated.withColumn("display_line", display_line("title", "rating"))
