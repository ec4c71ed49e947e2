"""Queries that train, validate and tune models.

The end-to-end jobs read input files as tables of raw lines. Their ``run`` functions in :mod:`tastegrid.plans`
read CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tastegrid.columns import RATING_COLUMNS
from tastegrid.model import AlsSettings
from tastegrid.operators import als, recommendations, splits, tuning, validation
from tastegrid.plans import (
    evaluate,
    holdout,
    promote,
    recommend,
    serving,
    tune,
    tune_and_serve,
)
from tastegrid.sources.models import load_model_from_tables
from tastegrid.sources.tables import read_table
from tastegrid.sources.workspace import checkpoint, checkpoint_table, resolve_output_dir


def tune_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the tuning job on the raw rating lines: cross-validate 25 settings on 10 folds, then refit and test."""
    return tune.tune(
        read_table(spark, data_dir, "rating_lines"),
        resolve_output_dir(spark, folder, "tuning-report"),
    )


def evaluate_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the evaluation job on the raw rating lines, reporting MSE, RMSE and mean average precision."""
    lines = read_table(spark, data_dir, "rating_lines")
    return evaluate.evaluate(
        lines, resolve_output_dir(spark, folder, "evaluation-report")
    )


def recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommendation job on the raw rating and catalog lines."""
    return recommend.recommend(
        read_table(spark, data_dir, "rating_lines"),
        read_table(spark, data_dir, "movie_lines"),
    )


def tune_and_serve_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Tune on the raw lines, save the best model, then use it for evaluation and recommendations."""
    raw_tables = read_table(spark, data_dir, "rating_lines"), read_table(
        spark, data_dir, "movie_lines"
    )
    return tune_and_serve.tune_and_serve(
        *raw_tables, resolve_output_dir(spark, folder, "tuned")
    )


def serve_saved_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a model on all ratings and save it, then score the requests using only the saved model."""
    folder = resolve_output_dir(spark, folder, "model")
    serving.train_and_save(read_table(spark, data_dir, "ratings"), folder)
    requests = read_table(spark, data_dir, "score_requests")
    catalog = read_table(spark, data_dir, "movies")
    return serving.answer_requests(folder, requests, catalog)


def promote_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Evaluate a newly trained model against the stored model on the rating events, and promote the better one."""
    ratings = read_table(spark, data_dir, "ratings")
    events = read_table(spark, data_dir, "rating_events")
    return promote.train_and_promote(
        ratings,
        events,
        resolve_output_dir(spark, folder, "in-service"),
        load_model_from_tables(spark, data_dir),
    )


def train_als(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train an ALS model on all ratings, save it and return its user and item vectors."""
    ratings = read_table(spark, data_dir, "ratings")
    return serving.train_and_save(
        ratings, resolve_output_dir(spark, folder, "model")
    ).vectors()


def train_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit nonnegative vectors, whose latent factors can be interpreted as additive preferences."""
    return als.fit(
        read_table(spark, data_dir, "ratings"), AlsSettings(nonnegative=True), save=None
    ).vectors()


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training set and return the test ratings with their predictions."""
    split = _prepare_split(spark, data_dir)
    model = als.fit(splits.get_training_rows(split)).broadcasting_items()
    return model.predict(splits.get_holdout_rows(split).select(*RATING_COLUMNS))


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors and coverage for a model trained with the default settings."""
    split = _prepare_split(spark, data_dir)
    return holdout.holdout_errors(als.fit(splits.get_training_rows(split)), split)


def recommend_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unseen items each user is likely to rate, treating the training ratings as implicit feedback."""
    train = splits.get_training_rows(_prepare_split(spark, data_dir))
    return recommendations.recommend_top_items(
        als.fit(train, als.IMPLICIT_SETTINGS), seen=train
    )


def publish_recommendations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train on all ratings and publish each user's top 10 unseen items with titles, as one restartable job."""
    ratings = read_table(spark, data_dir, "ratings")
    catalog = read_table(spark, data_dir, "movies")
    return serving.publish_lists(
        ratings, catalog, resolve_output_dir(spark, folder, "published")
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the default settings on 10 folds, reporting model and mean-baseline errors per fold."""
    train = splits.get_training_rows(
        splits.with_split(read_table(spark, data_dir, "ratings"))
    )
    fold_metrics = validation.fold_errors(train, {0: AlsSettings()}).drop("grid_index")
    return fold_metrics.withColumn("mean_rmse", expr("avg(rmse) OVER ()"))


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's errors using a model trained on all earlier years, to simulate production use."""
    return validation.yearly_errors(read_table(spark, data_dir, "ratings"))


def tune_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the 25 settings by successive halving (45 fits instead of 250) and evaluate the best on the test set."""
    split = checkpoint_table(
        splits.with_split(
            read_table(spark, data_dir, "ratings").select(*RATING_COLUMNS)
        ),
        "split",
    )
    grid = tuning.param_grid()
    return tune.with_test_errors(
        checkpoint(tuning.successive_halving(splits.get_training_rows(split), grid)),
        split,
        grid,
    )


def fold_in_users(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit user vectors against the stored item vectors and upsert them into a copy of the stored user vectors."""
    ratings = read_table(spark, data_dir, "ratings")
    model = load_model_from_tables(spark, data_dir)
    return serving.fold_into(
        ratings, model, "user", resolve_output_dir(spark, folder, "user-vectors")
    )


def fold_in_items(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit item vectors against the stored user vectors and upsert them into a copy of the stored item vectors."""
    ratings = read_table(spark, data_dir, "ratings")
    model = load_model_from_tables(spark, data_dir)
    return serving.fold_into(
        ratings, model, "item", resolve_output_dir(spark, folder, "item-vectors")
    )


def tune_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the regularization parameter for user fold-in with 10-fold cross-validation."""
    train = splits.get_training_rows(
        splits.with_split(read_table(spark, data_dir, "ratings"))
    )
    return tuning.fold_in_search(train, read_table(spark, data_dir, "item_vectors"))


def warm_start_als(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Warm-start ALS from the stored model and run 10 more iterations on all ratings, as a restartable job."""
    stored_model = load_model_from_tables(spark, data_dir)
    ratings = read_table(spark, data_dir, "ratings")
    settings = AlsSettings(rank=stored_model.rank or 1)
    return serving.retrain_from(
        ratings,
        stored_model.items,
        resolve_output_dir(spark, folder, "model"),
        settings,
    ).vectors()


def als_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the learning curve starting from the stored item vectors, to help choose the iteration count."""
    stored_model = load_model_from_tables(spark, data_dir)
    ratings = read_table(spark, data_dir, "ratings")
    return als.learning_curve(
        ratings,
        AlsSettings(rank=stored_model.rank or 1, max_iter=50),
        stored_model.items,
    )


def _prepare_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.materialize_split(read_table(spark, data_dir, "ratings"))
