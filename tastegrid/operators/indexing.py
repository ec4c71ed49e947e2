"""Map sparse 64-bit ids to contiguous matrix row and column indices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastegrid.operators.relational import with_global_row_number


def build_id_index(ratings: DataFrame, side: str) -> DataFrame:
    """Assign each distinct user or item id a contiguous, 1-based ``<side>_index`` in ascending id order."""
    return with_global_row_number(
        ratings.select(f"{side}_id").distinct(), [f"{side}_id"], f"{side}_index"
    )


def with_indices(
    ratings: DataFrame, user_index: DataFrame, item_index: DataFrame
) -> DataFrame:
    """Add ``user_index`` and ``item_index`` to every rating."""
    return ratings.join(user_index, "user_id").join(item_index, "item_id")
