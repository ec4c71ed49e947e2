"""Promote a newly trained model only if it outperforms the production model on new ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, lit

from tastegrid.columns import PAIR_COLUMNS, RATING_COLUMNS
from tastegrid.functions.ratings import filter_valid_ratings
from tastegrid.model import AlsSettings, FactorModel
from tastegrid.operators import als
from tastegrid.operators.relational import join_aggregate
from tastegrid.sources.models import load_model, save_model, get_latest_model_version
from tastegrid.sources.tables import create_local_dataframe
from tastegrid.streaming.current_ratings import get_latest_events

OUTCOME_SCHEMA = (
    "n_train bigint, n_test bigint, n_stored bigint, n_candidate bigint, n_common bigint, "
    "baseline_rmse double, stored_rmse double, candidate_rmse double, promoted boolean"
)


def train_and_promote(
    ratings: DataFrame,
    events: DataFrame,
    model_dir: str,
    initial_model: FactorModel | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train a candidate on ``ratings``, save it as the next version if its RMSE is lower, and return a summary row.

    The production model is the latest version in ``model_dir``; a new directory is seeded with ``initial_model``.
    Both models are evaluated on the latest non-deleted ratings in ``events``, restricted to user-item pairs that are
    not in the candidate's training set and that both can score. The production model is kept on a tie, on an empty
    test set, or if the job is interrupted before the candidate is fully saved.
    """
    spark = ratings.sparkSession
    train = filter_valid_ratings(ratings)
    if initial_model is not None and get_latest_model_version(spark, model_dir) is None:
        save_model(initial_model, model_dir)
    models = {
        "stored": load_model(spark, model_dir),
        "candidate": als.fit(train, settings),
    }
    n_train, mean_rating = train.agg(count("*"), avg("rating")).first()

    current_ratings = (
        get_latest_events(events).filter("NOT deleted").select(*RATING_COLUMNS)
    )
    test = join_aggregate(
        current_ratings,
        train.select(*PAIR_COLUMNS).distinct(),
        PAIR_COLUMNS,
        "left_anti",
    ).withColumn("baseline", lit(mean_rating))
    for name, model in models.items():
        test = model.predict(test, keep_unscored=True).withColumnRenamed(
            "prediction", name
        )
    both_scored = "stored IS NOT NULL AND candidate IS NOT NULL"
    rmse_exprs = (
        f"sqrt(avg(pow(rating - {name}, 2)) FILTER (WHERE {both_scored})) AS {name}"
        for name in ("baseline", *models)
    )
    metrics = test.selectExpr(
        "count(*)",
        "count(stored)",
        "count(candidate)",
        f"count_if({both_scored})",
        *rmse_exprs,
    ).first()

    should_promote = (
        metrics.candidate is not None and metrics.candidate < metrics.stored
    )
    if should_promote:
        save_model(models["candidate"], model_dir)
    return create_local_dataframe(
        spark, [(n_train, *metrics, should_promote)], OUTCOME_SCHEMA
    )
