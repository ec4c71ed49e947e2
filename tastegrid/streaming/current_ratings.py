"""Maintain the current rating for each user-item pair from a stream of ratings and retractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import StreamingQuery

from tastegrid.columns import PAIR_COLUMNS
from tastegrid.functions.ratings import filter_valid_events
from tastegrid.sources.versioned import KeyedTable
from tastegrid.streaming.batches import for_each_batch

SCHEMA = (
    "user_id bigint, item_id bigint, rating double, event_at timestamp, event_id bigint"
)


def get_latest_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest valid event for each user-item pair, breaking ties by highest ``event_id``.

    Retractions are flagged as ``deleted`` and stay in state as tombstones, so an older rating that
    arrives late cannot restore the pair.
    """
    event = struct(
        "event_at",
        "event_id",
        "rating",
        expr("event_kind = 'retract' AS deleted"),
        *extra_columns,
    )
    fields = (
        f"latest.{name}"
        for name in ("rating", "event_at", "event_id", "deleted", *extra_columns)
    )
    return (
        filter_valid_events(events)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max(event).alias("latest"))
        .select(*PAIR_COLUMNS, *fields)
    )


def table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the current ratings table for the job in ``folder``."""
    return KeyedTable(spark, f"{folder}/ratings", PAIR_COLUMNS)


def start(
    events: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that applies incoming events to :func:`table` as upserts and deletes."""
    ratings_table = table(events.sparkSession, folder).created(SCHEMA)
    return for_each_batch(
        get_latest_events(events),
        ratings_table.upsert,
        [ratings_table],
        folder,
        interval,
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current ratings as ``(user_id, item_id, rating, event_at, event_id)``."""
    return table(spark, folder).read()
