"""Queries that evaluate the stored model against the stored ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.columns import RATING_COLUMNS
from tastegrid.functions.ratings import filter_valid_ratings
from tastegrid.model import FactorModel
from tastegrid.operators import (
    als,
    errors,
    profiling,
    ranking_metrics,
    recommendations,
    splits,
)
from tastegrid.queries.common_sql import (
    RANK_EXPR,
    PREDICTIONS_CTE,
    SCORES_CTE,
    SPLIT_CTE,
    VALID_RATINGS_CTE,
)
from tastegrid.sources.models import load_model_from_tables
from tastegrid.sources.reports import write_report
from tastegrid.sources.tables import read_table
from tastegrid.sources.workspace import resolve_output_dir

_SIDE_COVERAGE_SQL = """
SELECT '{side}' AS side, count(*) AS n_vectors, max(len(features))::INTEGER AS vector_length,
       count(*) FILTER (norm = 0) AS n_zero, avg(norm) AS mean_norm, max(norm) AS max_norm,
       (SELECT count(DISTINCT {side}_id) FROM usable ANTI JOIN {side}_vectors USING ({side}_id)) AS n_without_vector,
       count(*) FILTER ({side}_id NOT IN (SELECT {side}_id FROM usable)) AS n_without_rating
FROM (SELECT *, sqrt(list_dot_product(features::DOUBLE[], features::DOUBLE[])) AS norm FROM {side}_vectors)"""

MODEL_COVERAGE_SQL = f"""WITH {VALID_RATINGS_CTE}
{_SIDE_COVERAGE_SQL.format(side="user")} UNION ALL {_SIDE_COVERAGE_SQL.format(side="item")}"""


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the model's dimensions and its coverage of users and items with ratings."""
    return profiling.compute_model_coverage(
        load_model_from_tables(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


RESIDUALS_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT *, rating - prediction AS residual FROM predicted WHERE prediction IS NOT NULL"""


def join_actual_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating the model can score, with its prediction and residual."""
    return errors.with_residual(_score_ratings(spark, data_dir))


ERROR_SUMMARY_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT count(*) AS n_ratings, count(prediction) AS n_scored, avg((rating - prediction) ** 2) AS mse, sqrt(mse) AS rmse
FROM predicted"""


def prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's MSE and RMSE, and the number of ratings it can score."""
    return errors.summarize_errors(_score_ratings(spark, data_dir, keep_unscored=True))


ERROR_BY_ACTIVITY_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT band, count(DISTINCT user_id) AS n_users, count(*) AS n_ratings, count(prediction) AS n_scored,
       avg(rating - prediction) AS mean_residual, sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM (SELECT *, CAST(2 ** floor(log2(count(*) OVER (PARTITION BY user_id))) AS BIGINT) AS band FROM predicted)
GROUP BY band"""


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error and coverage for users bucketed by rating count."""
    return errors.summarize_errors_by_activity(
        _score_ratings(spark, data_dir, keep_unscored=True)
    )


ERROR_BY_GENRE_SQL = f"""WITH {PREDICTIONS_CTE},
genres AS (SELECT DISTINCT * FROM (SELECT item_id, unnest(split(genres, '|')) AS genre FROM movies) WHERE genre <> '')
SELECT genre, count(*) AS n_ratings, count(prediction) AS n_scored,
       avg((rating - prediction) ** 2) AS mse, sqrt(mse) AS rmse
FROM predicted LEFT JOIN genres USING (item_id) GROUP BY genre"""


def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error and coverage per genre, to find where the model underperforms."""
    predictions = _score_ratings(spark, data_dir, keep_unscored=True)
    return errors.summarize_errors_by_genre(
        predictions, read_table(spark, data_dir, "movies")
    )


CALIBRATION_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT floor(prediction * 2) / 2 AS band_start, count(*) AS n_scored, avg(prediction) AS mean_prediction,
       avg(rating) AS mean_rating, sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM predicted WHERE prediction IS NOT NULL GROUP BY band_start"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per half-star prediction bin, to check whether predictions can be shown uncalibrated."""
    return errors.compute_calibration(_score_ratings(spark, data_dir))


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of the absolute error."""
    return errors.compute_error_quantiles(_score_ratings(spark, data_dir))


BASELINE_ERRORS_SQL = f"""WITH {SPLIT_CTE},
centred AS (SELECT *, rating - (SELECT avg(rating) FROM train) AS excess FROM split_ratings),
items AS (SELECT item_id, avg(excess) AS item_offset FROM centred WHERE split = 'train' GROUP BY item_id),
users AS (
    SELECT user_id, avg(excess - item_offset) AS user_offset
    FROM centred JOIN items USING (item_id) WHERE split = 'train' GROUP BY user_id),
squared AS (
    SELECT count(*) AS n_test, avg(excess ** 2) AS global_mean,
           avg((excess - ifnull(item_offset, 0)) ** 2) AS item_mean,
           avg((excess - ifnull(item_offset, 0) - ifnull(user_offset, 0)) ** 2) AS item_and_user
    FROM centred LEFT JOIN items USING (item_id) LEFT JOIN users USING (user_id) WHERE split = 'test')
SELECT predictor, n_test, mse, sqrt(mse) AS rmse
FROM squared UNPIVOT INCLUDE NULLS (mse FOR predictor IN (global_mean, item_mean, item_and_user))"""


def bias_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors for three mean-based baselines that a trained model should outperform."""
    return errors.evaluate_baselines(
        splits.materialize_split(read_table(spark, data_dir, "ratings"))
    )


GROUND_TRUTH_RANKS_SQL = f"""WITH {VALID_RATINGS_CTE}, {SCORES_CTE}
SELECT * FROM (SELECT user_id, item_id, {RANK_EXPR}::BIGINT AS place FROM scores)
SEMI JOIN usable USING (user_id, item_id)"""


def rated_item_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank of each user's rated items among all items in the model."""
    ranks = ranking_metrics.truth_places(
        load_model_from_tables(spark, data_dir), read_table(spark, data_dir, "ratings")
    )
    return ranks.filter("place IS NOT NULL")


AVERAGE_PRECISION_SQL = f"""WITH {VALID_RATINGS_CTE},
hits AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY place) AS hit FROM ({GROUND_TRUTH_RANKS_SQL}))
SELECT user_id, count(*) AS n_truth, count(place) AS n_ranked, min(place) AS first_hit,
       ifnull(sum(hit / place), 0) / count(*) AS average_precision
FROM (SELECT DISTINCT user_id, item_id FROM usable SEMI JOIN user_vectors USING (user_id))
LEFT JOIN hits USING (user_id, item_id) GROUP BY user_id"""


def average_precision_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision over each user's rated items, to find users with poor rankings."""
    metrics = ranking_metrics.user_metrics(
        load_model_from_tables(spark, data_dir), read_table(spark, data_dir, "ratings")
    )
    return metrics.select(
        "user_id", "n_truth", "n_ranked", "first_hit", "average_precision"
    )


MEAN_AVERAGE_PRECISION_SQL = f"""
SELECT count(*) AS n_users, avg(average_precision) AS mean_avg_precision FROM ({AVERAGE_PRECISION_SQL})"""


def mean_average_precision(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute mean average precision over full rankings, write it as a report and read it back."""
    metrics = ranking_metrics.mean_metrics(
        load_model_from_tables(spark, data_dir), read_table(spark, data_dir, "ratings")
    )
    return write_report(
        metrics.select("n_users", "mean_avg_precision"),
        resolve_output_dir(spark, folder, "ranking-report"),
    )


def estimate_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean average precision and its standard error from a 10% sample of users."""
    ratings = read_table(spark, data_dir, "ratings")
    return ranking_metrics.sampled_mean_average_precision(
        load_model_from_tables(spark, data_dir), ratings
    )


_HOLDOUT_RANKING_FRAGMENT = f"""
ranked AS (SELECT user_id, item_id, {RANK_EXPR} AS place FROM scores ANTI JOIN train USING (user_id, item_id)),
hits AS (
    SELECT user_id, place, row_number() OVER (PARTITION BY user_id ORDER BY place NULLS LAST) AS hit
    FROM (SELECT DISTINCT user_id, item_id FROM test SEMI JOIN user_vectors USING (user_id))
    LEFT JOIN ranked USING (user_id, item_id)),
users AS (
    SELECT count(*) AS n_truth, count(*) FILTER (place <= 10) AS n_top, ifnull(sum(hit / place), 0) AS precisions,
           ifnull(sum(1 / log2(place + 1)) FILTER (place <= 10), 0) / sum(1 / log2(hit + 1)) FILTER (hit <= 10) AS ndcg
    FROM hits GROUP BY user_id)
SELECT count(*) AS n_users, avg(n_top / 10) AS precision_at_10, avg(n_top / n_truth) AS recall_at_10,
       avg(ndcg) AS ndcg_at_10, avg(precisions / n_truth) AS mean_avg_precision
FROM users"""

HOLDOUT_RANKING_SQL = f"WITH {SPLIT_CTE}, {SCORES_CTE}, {_HOLDOUT_RANKING_FRAGMENT}"


def holdout_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics on the test set, excluding each user's training items."""
    split = splits.materialize_split(read_table(spark, data_dir, "ratings"))
    model = load_model_from_tables(spark, data_dir)
    return ranking_metrics.mean_metrics(
        model, splits.get_holdout_rows(split), seen=splits.get_training_rows(split)
    )


RANKER_COMPARISON_SQL = f"""
SELECT 'model' AS ranker, * FROM ({HOLDOUT_RANKING_SQL})
UNION ALL
SELECT 'popularity', * FROM (
    WITH {SPLIT_CTE},
    scores AS (FROM user_vectors, (SELECT item_id, count(DISTINCT user_id) AS score FROM train GROUP BY item_id)),
    {_HOLDOUT_RANKING_FRAGMENT})"""


def compare_with_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's holdout ranking metrics with a popularity baseline that ranks by rater count."""
    split = splits.materialize_split(read_table(spark, data_dir, "ratings"))
    model = load_model_from_tables(spark, data_dir)
    return ranking_metrics.against_popularity(
        model, splits.get_holdout_rows(split), splits.get_training_rows(split)
    )


def recommendation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much users' top 10 unseen items would change if their vectors were refit on all their ratings."""
    stored_model = load_model_from_tables(spark, data_dir)
    ratings = read_table(spark, data_dir, "ratings")
    refit_model = FactorModel(
        als.fold_in(ratings, stored_model.items, "user"), stored_model.items
    )
    return recommendations.compute_churn(
        *(
            recommendations.recommend_top_items(model, seen=ratings)
            for model in (stored_model, refit_model)
        )
    )


EXPOSURE_SQL = f"""WITH {VALID_RATINGS_CTE}, {SCORES_CTE}, lists AS (SELECT item_id, {RANK_EXPR} AS place FROM scores QUALIFY place <= 10)
SELECT item_id, count(place) AS n_recommended, avg(place) AS mean_place,
       count(place) / nullif((SELECT count(*) FROM lists), 0) AS exposure_share,
       (SELECT count(DISTINCT user_id) FROM usable WHERE usable.item_id = item_vectors.item_id) AS n_raters
FROM item_vectors LEFT JOIN lists USING (item_id) GROUP BY item_id"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's recommendation count with its rater count, to show coverage and popularity bias."""
    model = load_model_from_tables(spark, data_dir)
    top_items = recommendations.recommend_top_items(model)
    return recommendations.compute_item_exposure(
        top_items, model.items, read_table(spark, data_dir, "ratings")
    )


def _score_ratings(
    spark: SparkSession, data_dir: str, keep_unscored: bool = False
) -> DataFrame:
    ratings = filter_valid_ratings(read_table(spark, data_dir, "ratings")).select(
        *RATING_COLUMNS
    )
    return load_model_from_tables(spark, data_dir).predict(ratings, keep_unscored)
