"""An as-of join that matches each prediction request with the rating that followed it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from tastegrid.columns import PAIR_COLUMNS
from tastegrid.functions.calendar import to_microseconds, period_number

ATTRIBUTION_WINDOW = timedelta(hours=24)

# Each user-item pair's rows are sorted per time bucket, which spreads a hot key across many tasks.
TIME_BUCKET_WIDTH = timedelta(minutes=1)


def with_outcomes(
    requests: DataFrame, events: DataFrame, horizon: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Add ``event_id`` and ``rating`` from the pair's first event in ``[requested_at, requested_at + horizon]``.

    Both bounds are inclusive, and ties are broken by lowest ``event_id``. Requests and events are unioned and
    scanned in reverse time order, so the cost per pair scales with the sum of their counts, not the product.
    """
    request_rows = requests.select(
        *PAIR_COLUMNS,
        col("requested_at").alias("at"),
        struct(*requests.columns).alias("request"),
    )
    event_rows = events.distinct().selectExpr(
        *PAIR_COLUMNS, "event_at AS at", "struct(event_at, event_id, rating) AS outcome"
    )
    timeline = request_rows.unionByName(
        event_rows, allowMissingColumns=True
    ).withColumn("slice", period_number("at", TIME_BUCKET_WIDTH))

    later_buckets_window = (
        Window.partitionBy(*PAIR_COLUMNS)
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_event_after_bucket = (
        timeline.groupBy(*PAIR_COLUMNS, "slice")
        .agg(F.min("outcome").alias("outcome"))
        .withColumn("outcome", F.min("outcome").over(later_buckets_window))
        .filter("outcome IS NOT NULL")
        .withColumn("at", col("outcome.event_at"))
    )
    lookahead_window = Window.partitionBy(*PAIR_COLUMNS, "slice").orderBy(desc("at"))
    is_within_horizon = (
        f"unix_micros(outcome.event_at) - unix_micros(at) <= {to_microseconds(horizon)}"
    )
    return (
        timeline.unionByName(first_event_after_bucket, allowMissingColumns=True)
        .withColumn("outcome", F.min("outcome").over(lookahead_window))
        .filter("request IS NOT NULL")
        .withColumn("outcome", expr(f"if({is_within_horizon}, outcome, NULL)"))
        .select("request.*", "outcome.event_id", "outcome.rating")
    )
