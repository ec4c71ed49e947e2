"""Ratings profiling: data quality checks, and summary statistics overall and per user, item and month."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    size,
    trunc,
    xxhash64,
)

from tastegrid.columns import PAIR_COLUMNS, SIDES
from tastegrid.functions.calendar import utc_date
from tastegrid.functions.ratings import is_finite, filter_valid_ratings
from tastegrid.functions.vectors import norm
from tastegrid.model import FactorModel
from tastegrid.operators.relational import (
    repartition_round_robin,
    join_aggregate,
    with_global_row_number,
)
from tastegrid.session import get_task_count

RATING_SCALE = [half_stars / 2 for half_stars in range(1, 11)]

# Target number of rows per task when counting duplicates.
ROWS_PER_TASK = 1_000_000

# 2^14 registers per sketch give a standard error of 0.8%.
SKETCH_BITS = 14

# Merging partial variances can leave floating-point error when all values are equal.
STDDEV_RATING = "if(min(rating) = max(rating), 0d, stddev_pop(rating)) AS stddev_rating"


def audit(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(check_name, n_rows, share)`` for each data quality issue that affects training or title lookups."""
    has_finite_rating = coalesce(is_finite("rating"), lit(False))
    checks = {
        "null_id": expr("user_id IS NULL OR item_id IS NULL"),
        "no_rating": ~has_finite_rating,
        "off_scale": has_finite_rating & ~col("rating").isin(RATING_SCALE),
        "null_time": expr("rated_at IS NULL"),
        "unknown_item": expr("item_id IS NOT NULL AND listed IS NULL"),
    }
    catalog_items = catalog.selectExpr("item_id", "true AS listed").distinct()
    violation_counts = join_aggregate(ratings, catalog_items, "item_id", "left").agg(
        count("*").alias("total"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
    )
    duplicate_checks = {
        "repeated_row": expr("total - n_distinct"),
        "repeated_pair": expr("total - null_id - n_pairs"),
    }
    return (
        violation_counts.crossJoin(_count_distinct_rows_and_pairs(ratings))
        .withColumns(duplicate_checks)
        .unpivot("total", [*checks, *duplicate_checks], "check_name", "n_rows")
        .selectExpr("check_name", "n_rows", "try_divide(n_rows, total) AS share")
    )


def _count_distinct_rows_and_pairs(ratings: DataFrame) -> DataFrame:
    """Return one row with the number of distinct rows (``n_distinct``) and user-item pairs (``n_pairs``).

    Rows are first repartitioned by a hash of all columns, which limits task size and spreads out a hot pair.
    """
    columns = [*PAIR_COLUMNS, "rating", "rated_at"]
    n_tasks = max(
        get_task_count(ratings.sparkSession), ceil(ratings.count() / ROWS_PER_TASK)
    )
    partitioned = repartition_round_robin(
        ratings.select(*columns, xxhash64(*columns).alias("draw")), "draw", n_tasks
    ).drop("draw")
    partial_counts = partitioned.distinct().groupBy("task", *PAIR_COLUMNS).count()
    pair_counts = (
        partial_counts.repartition(n_tasks, *PAIR_COLUMNS)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("count").alias("n"))
    )
    return pair_counts.selectExpr(
        "zeroifnull(sum(n)) AS n_distinct", "count(user_id, item_id) AS n_pairs"
    )


def profile_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Return one row with the size, density and summary statistics of the rating matrix. All counts are exact."""
    stat_exprs = [
        "avg(rating) AS mean_rating",
        STDDEV_RATING,
        "min(rating) AS min_rating",
        "max(rating) AS max_rating",
    ]
    n_users, n_items, n_pairs = (
        f"count(DISTINCT {key})" for key in (*PAIR_COLUMNS, "user_id, item_id")
    )
    summary = filter_valid_ratings(ratings).selectExpr(
        "count(*) AS n_ratings",
        f"{n_users} AS n_users",
        f"{n_items} AS n_items",
        f"{n_pairs} AS n_pairs",
        f"try_divide({n_pairs}, double({n_users}) * {n_items}) AS density",
        *stat_exprs,
    )
    return summary.select(ratings.selectExpr("count(*)").scalar().alias("n_rows"), "*")


def compute_user_stats(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating and item counts, rating mean and stddev, and first and last rating times."""
    return (
        filter_valid_ratings(ratings)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_ratings"),
            count_distinct("item_id").alias("n_items"),
            avg("rating").alias("mean_rating"),
            expr(STDDEV_RATING),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


def audiences(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings``, distinct ``n_users`` and ``mean_rating`` for each rated item."""
    return (
        filter_valid_ratings(ratings)
        .groupBy("item_id")
        .agg(
            count("*").alias("n_ratings"),
            count_distinct("user_id").alias("n_users"),
            avg("rating").alias("mean_rating"),
        )
    )


def compute_item_stats(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute statistics for every item in the ratings or catalog. ``place`` is its rank by distinct raters."""
    items = (
        catalog.selectExpr("item_id", "title", "true AS in_catalog")
        .join(audiences(ratings), "item_id", "full")
        .fillna({"in_catalog": False, "n_ratings": 0, "n_users": 0})
    )
    return with_global_row_number(items, [desc("n_users"), "item_id"], "place")


def compute_model_coverage(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Summarize the user and item factor vectors, and count ids found only in the model or only in the ratings."""

    def summarize_side(side: str) -> DataFrame:
        key = f"{side}_id"
        vector_norm = norm("features", model.rank).alias("norm")
        vectors = model.side(side).select(
            key, size("features").alias("size"), vector_norm
        )
        rated_ids = (
            filter_valid_ratings(ratings)
            .select(key)
            .distinct()
            .withColumn("rated", lit(True))
        )
        return vectors.join(rated_ids, key, "full").selectExpr(
            f"'{side}' AS side",
            "count(size) AS n_vectors",
            "max(size) AS vector_length",
            "count_if(norm = 0) AS n_zero",
            "avg(norm) AS mean_norm",
            "max(norm) AS max_norm",
            "count_if(size IS NULL) AS n_without_vector",
            "count_if(rated IS NULL) AS n_without_rating",
        )

    return summarize_side("user").unionByName(summarize_side("item"))


def estimate_monthly_growth(ratings: DataFrame) -> DataFrame:
    """Count ratings and estimate the active and cumulative distinct users and items per UTC month.

    The ratings are read once into a HyperLogLog sketch per month; the running totals merge those sketches.
    """
    monthly_sketches = (
        filter_valid_ratings(ratings)
        .filter("rated_at IS NOT NULL")
        .groupBy(trunc(utc_date("rated_at"), "month").alias("month_start"))
        .agg(
            count("*").alias("n_ratings"),
            *(hll_sketch_agg(f"{s}_id", SKETCH_BITS).alias(s) for s in SIDES),
        )
    )
    # The window has one row per month, so a single partition is enough.
    cumulative_window = Window.orderBy("month_start")
    return monthly_sketches.select(
        "month_start",
        "n_ratings",
        *(hll_sketch_estimate(side).alias(f"active_{side}s") for side in SIDES),
        *(
            hll_sketch_estimate(hll_union_agg(side).over(cumulative_window)).alias(
                f"total_{side}s"
            )
            for side in SIDES
        ),
    )
