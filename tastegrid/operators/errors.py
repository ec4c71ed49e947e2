"""Prediction error metrics. ``predictions`` DataFrames have a ``rating`` and a nullable ``prediction`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    lit,
    percentile_approx,
    posexplode,
)

from tastegrid.operators.relational import join_aggregate
from tastegrid.operators.splits import get_holdout_rows, get_training_rows
from tastegrid.sources.workspace import checkpoint_table

SQUARED_ERROR = "(rating - prediction) * (rating - prediction)"

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def with_residual(predictions: DataFrame) -> DataFrame:
    """Add ``residual``, the rating minus the prediction."""
    return predictions.withColumn("residual", expr("rating - prediction"))


def summarize_errors(predictions: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``n_ratings``, ``n_scored``, ``mse`` and ``rmse``, per group or overall. Supports streaming input."""
    return predictions.groupBy(*group_cols).agg(
        expr("count(*) AS n_ratings"),
        expr("count(prediction) AS n_scored"),
        expr(f"avg({SQUARED_ERROR}) AS mse"),
        expr(f"sqrt(avg({SQUARED_ERROR})) AS rmse"),
    )


def merge_error_summaries(summaries: DataFrame, *group_cols: str) -> DataFrame:
    """Merge :func:`summarize_errors` results for disjoint sets of rows into a pooled summary."""
    mse = "try_divide(sum(mse * n_scored), sum(n_scored))"
    agg_exprs = [
        "sum(n_ratings) AS n_ratings",
        "sum(n_scored) AS n_scored",
        f"{mse} AS mse",
        f"sqrt({mse}) AS rmse",
    ]
    return summaries.groupBy(*group_cols).agg(*map(expr, agg_exprs))


def summarize_errors_by_genre(predictions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize errors per ``genre``. An item counts under each of its genres, or under null if it has none."""
    genre_expr = (
        "explode_outer(array_distinct(array_remove(split(genres, '[|]'), ''))) AS genre"
    )
    item_errors = summarize_errors(predictions, "item_id").join(
        catalog, "item_id", "left"
    )
    return merge_error_summaries(item_errors.selectExpr("*", genre_expr), "genre")


def compute_calibration(predictions: DataFrame, bin_width: float = 0.5) -> DataFrame:
    """Compare the mean prediction and mean rating per prediction bin. ``band_start`` is the bin's lower bound."""
    return predictions.groupBy(
        (floor(col("prediction") / bin_width) * bin_width).alias("band_start")
    ).agg(
        expr("count(*) AS n_scored"),
        expr("avg(prediction) AS mean_prediction"),
        expr("avg(rating) AS mean_rating"),
        expr(f"sqrt(avg({SQUARED_ERROR})) AS rmse"),
    )


def summarize_errors_by_activity(predictions: DataFrame) -> DataFrame:
    """Compute coverage and pooled error per ``band``: a user's rating count rounded down to a power of two."""
    # Grouping by the bitwise NOT of the id forces a new shuffle with partial aggregation. If the grouping
    # reused a join's partitioning by user, AQE would not split skewed partitions in that join.
    user_errors = predictions.groupBy(expr("~user_id")).agg(
        expr("count(*) AS n"),
        expr("count(prediction) AS n_scored"),
        expr("sum(rating - prediction) AS residual"),
        expr(f"sum({SQUARED_ERROR}) AS squared_error"),
    )
    return user_errors.groupBy(expr("shiftleft(1L, length(bin(n)) - 1) AS band")).agg(
        expr("count(*) AS n_users"),
        expr("sum(n) AS n_ratings"),
        expr("sum(n_scored) AS n_scored"),
        expr("try_divide(sum(residual), sum(n_scored)) AS mean_residual"),
        expr("sqrt(try_divide(sum(squared_error), sum(n_scored))) AS rmse"),
    )


def compute_error_quantiles(
    predictions: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.95, 0.99)
) -> DataFrame:
    """Estimate absolute error quantiles from one mergeable sketch, as ``(probability, n_scored, abs_error)``."""
    levels = lit(list(probabilities))
    quantiles = percentile_approx(
        expr("abs(rating - prediction)"), levels, QUANTILE_ACCURACY
    )
    return (
        predictions.agg(
            count("prediction").alias("n_scored"), quantiles.alias("errors")
        )
        .select("*", posexplode(levels).alias("index", "probability"))
        .selectExpr("probability", "n_scored", "errors[index] AS abs_error")
    )


def evaluate_baselines(split: DataFrame) -> DataFrame:
    """Compute test errors for three baselines: training mean, mean plus item bias, and both plus user bias."""
    train = get_training_rows(split)
    item_means = train.groupBy("item_id").agg(
        count("*").alias("n"), avg("rating").alias("item_mean")
    )
    item_means = checkpoint_table(item_means, "item-means")
    user_biases = (
        train.join(item_means, "item_id")
        .groupBy("user_id")
        .agg(expr("avg(rating - item_mean) AS user_offset"))
    )
    test = join_aggregate(
        get_holdout_rows(split).join(item_means, "item_id", "left"),
        user_biases,
        "user_id",
        "left",
    )
    predictors = {
        "global_mean": "mean",
        "item_mean": "coalesce(item_mean, mean)",
        "item_and_user": "coalesce(item_mean, mean) + zeroifnull(user_offset)",
    }
    mse_exprs = [
        expr(f"avg(pow(rating - ({prediction}), 2)) AS {name}")
        for name, prediction in predictors.items()
    ]
    return (
        test.withColumn(
            "mean", item_means.selectExpr("sum(n * item_mean) / sum(n)").scalar()
        )
        .agg(count("*").alias("n_test"), *mse_exprs)
        .unpivot("n_test", list(predictors), "predictor", "mse")
        .selectExpr("predictor", "n_test", "mse", "sqrt(mse) AS rmse")
    )
