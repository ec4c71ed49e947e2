"""Upsert rating events into stored ratings, and a new catalog version into the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tastegrid.columns import PAIR_COLUMNS, RATING_COLUMNS
from tastegrid.functions.ratings import filter_valid_ratings, filter_valid_events
from tastegrid.operators.relational import first_per_group


def to_rating_states(ratings: DataFrame) -> DataFrame:
    """Convert stored ratings to the state schema that :func:`apply_events` takes and returns."""
    return filter_valid_ratings(ratings).selectExpr(
        *RATING_COLUMNS, "rated_at", "bigint(NULL) AS event_id", "false AS retracted"
    )


def apply_events(states: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest state per user-item pair, breaking ties by highest event id, then highest stored rating.

    A retracted pair is kept as a tombstone, so that an older, late-arriving event cannot restore it.
    """
    changes = filter_valid_events(events).selectExpr(
        *RATING_COLUMNS,
        "event_at AS rated_at",
        "event_id",
        "event_kind = 'retract' AS retracted",
    )
    newest_first = [desc("rated_at"), desc("event_id"), desc("rating")]
    return first_per_group(states.unionByName(changes), PAIR_COLUMNS, newest_first)


def get_current_ratings(states: DataFrame) -> DataFrame:
    """Return the ratings that are not retracted, with ``origin`` set to 'stored' or 'event'."""
    origin_expr = "if(event_id IS NULL, 'stored', 'event') AS origin"
    return states.filter("NOT retracted").selectExpr(
        *RATING_COLUMNS, "rated_at", origin_expr
    )


def merge_titles(stored_catalog: DataFrame, new_catalog: DataFrame) -> DataFrame:
    """Return every item in either catalog with its upserted ``title``, ``previous_title`` and merge ``outcome``."""
    return (
        stored_catalog.selectExpr(
            "item_id", "title AS previous_title", "true AS is_stored"
        )
        .join(
            new_catalog.selectExpr("item_id", "title", "true AS is_listed"),
            "item_id",
            "full",
        )
        .selectExpr(
            "item_id",
            "if(is_listed, title, previous_title) AS title",
            "previous_title",
            """CASE WHEN is_stored IS NULL THEN 'inserted' WHEN is_listed IS NULL THEN 'retained'
                    WHEN title = previous_title THEN 'unchanged' ELSE 'updated' END AS outcome""",
        )
    )
