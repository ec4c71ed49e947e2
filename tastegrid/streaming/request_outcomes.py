"""Score prediction requests as they arrive and join each one to the user's subsequent rating.

An outer stream-stream join would require watermarks, drop late events, and delay a request until its attribution
window closes. Instead, each request is written immediately and upserted when its outcome arrives or changes.

Requests and events are stored by period, each one horizon long, so a micro-batch reads only its own and adjacent ones.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastegrid.columns import PAIR_COLUMNS, RATING_COLUMNS
from tastegrid.functions.calendar import period_number
from tastegrid.functions.ratings import filter_rate_events
from tastegrid.model import FactorModel
from tastegrid.operators.errors import with_residual
from tastegrid.operators.outcomes import ATTRIBUTION_WINDOW, with_outcomes
from tastegrid.operators.relational import select_distinct_keys
from tastegrid.sources.versioned import KeyedTable
from tastegrid.streaming.batches import for_each_batch

REQUEST_COLUMNS = ["request_id", *PAIR_COLUMNS, "requested_at"]
EVENT_COLUMNS = ["event_id", *RATING_COLUMNS, "event_at"]

EVENT_SCHEMA = "period bigint, event_id bigint, user_id bigint, item_id bigint, rating double, event_at timestamp"
OUTCOME_SCHEMA = (
    "period bigint, request_id bigint, user_id bigint, item_id bigint, requested_at timestamp, prediction double, "
    "event_id bigint, rating double, residual double"
)


def start(
    requests: DataFrame,
    events: DataFrame,
    model: FactorModel,
    folder: str,
    horizon: timedelta = ATTRIBUTION_WINDOW,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges both streams into an outcomes table with one row per request the model can score."""
    spark = requests.sparkSession
    outcomes_table = _get_outcomes_table(spark, folder).created(OUTCOME_SCHEMA)
    events_table = KeyedTable(
        spark, f"{folder}/events", ["period", *PAIR_COLUMNS, "event_id"]
    ).created(EVENT_SCHEMA)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn(
            "period", period_number("coalesce(requested_at, event_at)", horizon)
        )
        rating_events = (
            batch_df.filter("request_id IS NULL")
            .select("period", *EVENT_COLUMNS)
            .distinct()
        )
        predictions = model.predict(
            batch_df.filter("request_id IS NOT NULL").select("period", *REQUEST_COLUMNS)
        )
        events_table.upsert(rating_events, batch_id)
        if batch_id:
            affected_outcomes = outcomes_table.read(
                batch_id - 1, among=_expand_to_periods(rating_events, -1, 0)
            )
            predictions = predictions.unionByName(
                affected_outcomes.select(*predictions.columns)
            )
            rating_events = events_table.read(
                batch_id, among=_expand_to_periods(batch_df, -1, 1)
            )
        outcomes_table.upsert(
            with_residual(
                with_outcomes(predictions.dropDuplicates(), rating_events, horizon)
            ),
            batch_id,
        )

    combined_stream = requests.select(*REQUEST_COLUMNS).unionByName(
        filter_rate_events(events).select(*EVENT_COLUMNS), allowMissingColumns=True
    )
    return for_each_batch(
        combined_stream, upsert_batch, [outcomes_table, events_table], folder, interval
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the outcomes table as ``(request_id, user_id, item_id, prediction, event_id, rating, residual)``."""
    return _get_outcomes_table(spark, folder).read().drop("period", "requested_at")


def _expand_to_periods(rows: DataFrame, first: int, last: int) -> DataFrame:
    """Return distinct (period, user, item) keys for period offsets ``first`` through ``last`` from each row."""
    keys = rows.selectExpr(
        f"explode(sequence(period + {first}, period + {last})) AS period", *PAIR_COLUMNS
    )
    return select_distinct_keys(keys, keys.columns)


def _get_outcomes_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/outcomes", ["period", *PAIR_COLUMNS, "request_id"]
    )
