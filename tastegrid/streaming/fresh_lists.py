"""Refresh each user's recommendations from their current ratings in the stream, keeping the item vectors fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline, isnull
from pyspark.sql.streaming import StreamingQuery

from tastegrid.functions.vectors import TIE_DECIMALS
from tastegrid.model import AlsSettings, FactorModel
from tastegrid.operators import als
from tastegrid.operators.history import DEFAULT_TOP_K
from tastegrid.operators.recommendations import recommend_top_items
from tastegrid.operators.relational import select_distinct_keys
from tastegrid.sources.versioned import KeyedTable
from tastegrid.streaming import current_ratings
from tastegrid.streaming.batches import for_each_batch

SCHEMA = (
    "user_id bigint, entries array<struct<place: int, item_id: bigint, score: double>>"
)


def start(
    events: DataFrame,
    items: DataFrame,
    folder: str,
    k: int = DEFAULT_TOP_K,
    reg_param: float = AlsSettings.reg_param,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that refits the users whose ratings changed in each batch and recomputes their top unrated items.

    A user's recommendations are stored in one row, which is replaced as a whole, or deleted if no ratings remain.
    """
    ratings_table = current_ratings.table(events.sparkSession, folder).created(
        current_ratings.SCHEMA
    )
    recs_table = _get_recommendations_table(events.sparkSession, folder).created(SCHEMA)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        changes = changes.join(items, "item_id", "left_semi")
        ratings_table.upsert(changes, batch_id)
        ratings = ratings_table.read(
            batch_id, among=select_distinct_keys(changes, ["user_id"])
        )
        model = FactorModel(als.fold_in(ratings, items, "user", reg_param), items)
        entries = expr("collect_list(struct(place, item_id, score)) AS entries")
        recs = (
            recommend_top_items(model, k, seen=ratings, decimals=TIE_DECIMALS)
            .groupBy("user_id")
            .agg(entries)
        )
        affected_users = changes.select("user_id").distinct()
        recs_table.upsert(
            affected_users.join(recs, "user_id", "left").withColumn(
                "deleted", isnull("entries")
            ),
            batch_id,
        )

    return for_each_batch(
        current_ratings.get_latest_events(events),
        process_batch,
        [ratings_table, recs_table],
        folder,
        interval,
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current recommendations as ``(user_id, place, item_id, score)``."""
    return (
        _get_recommendations_table(spark, folder)
        .read()
        .select("user_id", inline("entries"))
    )


def _get_recommendations_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/lists", ["user_id"])
