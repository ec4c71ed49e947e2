"""Monitor a model's daily error and coverage as new ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastegrid.columns import RATING_COLUMNS
from tastegrid.functions.calendar import utc_date
from tastegrid.functions.ratings import filter_rate_events
from tastegrid.model import FactorModel
from tastegrid.operators.errors import summarize_errors, merge_error_summaries
from tastegrid.sources.versioned import VersionedTable
from tastegrid.streaming.batches import deduplicate_stream, for_each_batch

SCHEMA = "event_date date, n_ratings bigint, n_scored bigint, mse double, rmse double"


def start(
    events: DataFrame, model: FactorModel, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that scores each rating event once and aggregates the errors by UTC date."""
    errors_table = _get_errors_table(events.sparkSession, folder).created(SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions = model.for_users(batch_df).predict(batch_df, keep_unscored=True)
        daily_errors = summarize_errors(predictions, "event_date")
        if batch_id:
            daily_errors = merge_error_summaries(
                daily_errors.unionByName(errors_table.read(batch_id - 1)), "event_date"
            )
        errors_table.replace(daily_errors, batch_id)

    ratings = filter_rate_events(events).select(
        "event_id", utc_date("event_at").alias("event_date"), *RATING_COLUMNS
    )
    return for_each_batch(
        deduplicate_stream(ratings), process_batch, [errors_table], folder, interval
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily error metrics as ``(event_date, n_ratings, n_scored, mse, rmse)``."""
    return _get_errors_table(spark, folder).read()


def _get_errors_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/errors")
