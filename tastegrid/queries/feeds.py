"""Queries that run a streaming job until all available input is processed, and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.queries.common_sql import DOT_PRODUCT_EXPR, RATING_LINES_CTE
from tastegrid.sources.models import load_model_from_tables
from tastegrid.sources.tables import read_table, stream_table
from tastegrid.sources.workspace import resolve_output_dir
from tastegrid.streaming import (
    current_ratings,
    daily_error,
    fresh_lists,
    learning,
    loading,
    request_outcomes,
    trending,
)

_VALID_EVENTS_CTE = """valid AS (
    SELECT DISTINCT * FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_at IS NOT NULL
      AND (event_kind = 'retract' OR event_kind = 'rate' AND isfinite(rating))),
rated AS (SELECT *, make_timestamp(epoch_us(event_at))::DATE AS event_date FROM valid WHERE event_kind = 'rate')"""

LOADED_LINES_SQL = f"""WITH {RATING_LINES_CTE}
SELECT line_id, file_name, user_id, item_id, rating FROM parsed_lines
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"""


def stream_load_rating_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest ratings from a stream of raw lines with exactly-once semantics."""
    folder = resolve_output_dir(spark, folder, "loading")
    loading.start(
        stream_table(spark, data_dir, "rating_lines"), folder
    ).awaitTermination()
    return loading.read(spark, folder)


CURRENT_RATINGS_SQL = f"""WITH {_VALID_EVENTS_CTE}
SELECT user_id, item_id, rating, event_at, event_id FROM valid
QUALIFY event_kind = 'rate'
    AND 1 = row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_at DESC, event_id DESC)"""


def stream_current_ratings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the current ratings after applying all rating and retraction events."""
    folder = resolve_output_dir(spark, folder, "current-ratings")
    current_ratings.start(
        stream_table(spark, data_dir, "rating_events"), folder
    ).awaitTermination()
    return current_ratings.read(spark, folder)


DAILY_ERRORS_SQL = f"""WITH {_VALID_EVENTS_CTE}
SELECT event_date, count(*) AS n_ratings, count({DOT_PRODUCT_EXPR}) AS n_scored, avg((rating - {DOT_PRODUCT_EXPR}) ** 2) AS mse, sqrt(mse) AS rmse
FROM rated LEFT JOIN user_vectors u USING (user_id) LEFT JOIN item_vectors i USING (item_id) GROUP BY event_date"""


def stream_daily_error(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute the stored model's error and coverage on each day's new ratings."""
    folder = resolve_output_dir(spark, folder, "daily-error")
    events = stream_table(spark, data_dir, "rating_events")
    daily_error.start(
        events, load_model_from_tables(spark, data_dir), folder
    ).awaitTermination()
    return daily_error.read(spark, folder)


TRENDING_ITEMS_SQL = f"""WITH {_VALID_EVENTS_CTE}
SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY n_users DESC, item_id)::INTEGER AS place,
       item_id, title, n_users
FROM (SELECT event_date, item_id, count(DISTINCT user_id) AS n_users FROM rated GROUP BY ALL)
LEFT JOIN movies USING (item_id) QUALIFY place <= 10"""


def stream_trending_items(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the 10 most-rated items per day, as recommendations for cold-start users."""
    folder = resolve_output_dir(spark, folder, "trending")
    events = stream_table(spark, data_dir, "rating_events")
    trending.start(
        events, read_table(spark, data_dir, "movies"), folder
    ).awaitTermination()
    return trending.read(spark, folder)


REQUEST_OUTCOMES_SQL = f"""WITH {_VALID_EVENTS_CTE},
scored AS (
    SELECT request_id, user_id, item_id, requested_at, {DOT_PRODUCT_EXPR} AS prediction
    FROM score_requests JOIN user_vectors u USING (user_id) JOIN item_vectors i USING (item_id))
SELECT request_id, s.user_id, s.item_id, prediction, event_id, rating, rating - prediction AS residual
FROM scored s LEFT JOIN rated r ON r.user_id = s.user_id AND r.item_id = s.item_id
                               AND event_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOURS
QUALIFY 1 = row_number() OVER (PARTITION BY request_id ORDER BY event_at, event_id)"""


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join each scored request to the user's first rating of the item within 24 hours, if any."""
    folder = resolve_output_dir(spark, folder, "request-outcomes")
    requests = stream_table(spark, data_dir, "score_requests")
    events = stream_table(spark, data_dir, "rating_events")
    request_outcomes.start(
        requests, events, load_model_from_tables(spark, data_dir), folder
    ).awaitTermination()
    return request_outcomes.read(spark, folder)


def stream_refresh_recommendations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Recommend 10 unrated items to each user with current ratings in the event stream, without retraining."""
    folder = resolve_output_dir(spark, folder, "fresh-lists")
    events = stream_table(spark, data_dir, "rating_events")
    fresh_lists.start(
        events, read_table(spark, data_dir, "item_vectors"), folder
    ).awaitTermination()
    return fresh_lists.read(spark, folder)


def stream_retrain_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Retrain the stored model on events in arrival order and return its version history."""
    folder = resolve_output_dir(spark, folder, "learning")
    events = stream_table(spark, data_dir, "rating_events")
    learning.start(
        events, load_model_from_tables(spark, data_dir), folder
    ).awaitTermination()
    return learning.read_history(spark, folder)
