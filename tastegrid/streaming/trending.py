"""Incrementally maintain each day's most-rated items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc
from pyspark.sql.streaming import StreamingQuery

from tastegrid.columns import PAIR_COLUMNS
from tastegrid.functions.calendar import utc_date
from tastegrid.functions.ratings import filter_rate_events
from tastegrid.operators.history import DEFAULT_TOP_K, with_titles
from tastegrid.operators.relational import select_distinct_keys, top_k_per_group
from tastegrid.sources.versioned import KeyedTable
from tastegrid.streaming.batches import deduplicate_stream, for_each_batch

DATE_ITEM_KEYS = ["event_date", "item_id"]
SCHEMA = "event_date date, place int, item_id bigint, title string, n_users bigint"


def start(
    events: DataFrame,
    catalog: DataFrame,
    folder: str,
    k: int = DEFAULT_TOP_K,
    interval: str | None = None,
) -> StreamingQuery:
    """Count distinct raters per UTC day and item, and maintain each day's top ``k`` items with their titles.

    Counts are held in streaming state and only increase, so a day's new top ``k`` can be computed from its previous
    top ``k`` and the items updated in the micro-batch. Days without updates are neither read nor written.
    """
    trending_table = _get_trending_table(events.sparkSession, folder).created(SCHEMA)

    def upsert_batch(counts: DataFrame, batch_id: int) -> None:
        previous_top_k = trending_table.read(
            batch_id - 1, among=select_distinct_keys(counts, ["event_date"])
        ).select(*counts.columns)
        candidates = (
            counts.union(previous_top_k)
            .groupBy(*DATE_ITEM_KEYS)
            .agg(F.max("n_users").alias("n_users"))
        )
        top_k = top_k_per_group(
            candidates, ["event_date"], [desc("n_users"), "item_id"], k
        )
        trending_table.upsert(
            with_titles(
                top_k.select("event_date", "place", "item_id", "n_users"), catalog
            ),
            batch_id,
        )

    raters = filter_rate_events(events).select(
        utc_date("event_at").alias("event_date"), *PAIR_COLUMNS
    )
    counts = (
        deduplicate_stream(raters)
        .groupBy(*DATE_ITEM_KEYS)
        .agg(count("*").alias("n_users"))
    )
    return for_each_batch(counts, upsert_batch, [trending_table], folder, interval)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the trending table as ``(event_date, place, item_id, title, n_users)``."""
    return _get_trending_table(spark, folder).read()


def _get_trending_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/lists", ["event_date", "place"])
