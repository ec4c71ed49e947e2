"""Queries that prepare ratings for training: splits, matrix indexing and k-core filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.columns import PAIR_COLUMNS, SIDES, RATING_COLUMNS
from tastegrid.functions.ratings import filter_valid_ratings
from tastegrid.operators import graph, indexing, splits
from tastegrid.queries.common_sql import SPLIT_CTE, VALID_RATINGS_CTE
from tastegrid.sources.tables import read_table
from tastegrid.sources.versioned import overwrite_table
from tastegrid.sources.workspace import resolve_output_dir

SPLIT_RATINGS_SQL = f"WITH {SPLIT_CTE} SELECT * FROM split_ratings"


def train_test_split(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the ratings partitioned by split and fold, so that each partition can be read independently."""
    split = splits.with_split(
        read_table(spark, data_dir, "ratings").select(*RATING_COLUMNS)
    )
    return overwrite_table(
        split,
        resolve_output_dir(spark, folder, "split"),
        partition_by=["split", "fold"],
    )


SPLIT_SIZES_SQL = f"""WITH {SPLIT_CTE}
SELECT split, fold, count(*) AS n_rows FROM train GROUP BY ALL
UNION ALL SELECT split, NULL, count(*) FROM split_ratings GROUP BY ALL
UNION ALL SELECT NULL, NULL, count(*) FROM split_ratings HAVING count(*) > 0"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings overall, per split and per fold."""
    return splits.compute_split_sizes(
        splits.with_split(read_table(spark, data_dir, "ratings"))
    )


LEAVE_LAST_OUT_SQL = f"""WITH {VALID_RATINGS_CTE},
latest AS (
    SELECT * FROM usable
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC))
SELECT *, CASE WHEN count(*) OVER (PARTITION BY user_id) > 1
                AND 1 = row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, item_id)
               THEN 'test' ELSE 'train' END AS split
FROM latest"""


def leave_last_out_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's latest rating, to evaluate next-item prediction."""
    return splits.leave_last_out(read_table(spark, data_dir, "ratings"))


COLD_START_SQL = f"""WITH {SPLIT_CTE},
marked AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS user_known, item_id IN (SELECT item_id FROM train) AS item_known
    FROM test)
SELECT status, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(rating) / nullif((SELECT count(*) FROM test), 0) AS share
FROM (VALUES ('warm', true, true), ('cold_user', false, true), ('cold_item', true, false), ('cold_both', false, false))
     statuses(status, user_known, item_known)
LEFT JOIN marked USING (user_known, item_known) GROUP BY status"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of test ratings that cannot be scored because the user or item is not in the training set."""
    return splits.summarize_cold_start(
        splits.materialize_split(read_table(spark, data_dir, "ratings"))
    )


MATRIX_INDICES_SQL = f"""WITH {VALID_RATINGS_CTE}
SELECT user_id, item_id, dense_rank() OVER (ORDER BY user_id) AS user_index,
       dense_rank() OVER (ORDER BY item_id) AS item_index, rating
FROM usable"""


def index_rating_matrix(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Add contiguous user and item indices to the ratings. Both id-to-index mappings are written as tables."""
    ratings, folder = filter_valid_ratings(
        read_table(spark, data_dir, "ratings")
    ), resolve_output_dir(spark, folder, "index")
    index_tables = (
        overwrite_table(indexing.build_id_index(ratings, side), f"{folder}/{side}s")
        for side in SIDES
    )
    return indexing.with_indices(ratings, *index_tables).select(
        *PAIR_COLUMNS, "user_index", "item_index", "rating"
    )


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the ratings to the 5-core of the user-item graph, where every node has at least five neighbours."""
    return graph.filter_k_core(
        read_table(spark, data_dir, "ratings").select(*RATING_COLUMNS)
    )
