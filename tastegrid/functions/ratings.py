"""Validation rules for ratings and rating events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when


def is_finite(col_name: str) -> Column:
    """Return false for infinities and NaN, which Spark orders above infinity. Supports Parquet predicate pushdown."""
    return expr(f"{col_name} > double('-inf') AND {col_name} < double('inf')")


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a finite rating. Duplicates and out-of-range ratings are not removed."""
    return ratings.filter("user_id IS NOT NULL AND item_id IS NOT NULL").filter(
        is_finite("rating")
    )


def event_rejection_reason() -> Column:
    """Return the rejection reason for a rating event, or null if the event is valid."""
    return (
        when(expr("user_id IS NULL OR item_id IS NULL"), "null_id")
        .when(expr("event_at IS NULL"), "null_time")
        .when(
            expr("event_kind IS NULL OR event_kind NOT IN ('rate', 'retract')"),
            "unknown_kind",
        )
        .when(expr("event_kind = 'retract'") | is_finite("rating"), None)
        .otherwise("no_rating")
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep valid events that set or retract a rating."""
    return events.filter(event_rejection_reason().isNull())


def filter_rate_events(events: DataFrame) -> DataFrame:
    """Keep valid events that set a rating."""
    return filter_valid_ratings(events).filter(
        "event_kind = 'rate' AND event_at IS NOT NULL"
    )
