"""Queries that load, validate and merge raw input data.

They read input files as tables of raw lines. :mod:`tastegrid.plans.ingest` runs the same steps on CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tastegrid.columns import RATING_COLUMNS
from tastegrid.plans import ingest
from tastegrid.queries.common_sql import (
    CATALOG_UPDATE_CTE,
    RATING_LINES_CTE,
    VALID_RATINGS_CTE,
)
from tastegrid.sources.rating_files import file_verdicts, parse_rating_lines
from tastegrid.sources.tables import read_table
from tastegrid.sources.versioned import overwrite_table
from tastegrid.sources.workspace import resolve_output_dir

ACCEPTED_RATINGS_SQL = f"WITH {RATING_LINES_CTE} SELECT user_id, item_id, rating FROM parsed_lines WHERE kind = 'good'"


def read_ratings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse the raw rating lines and write them to a typed table. Malformed lines are quarantined."""
    folder = resolve_output_dir(spark, folder, "read-ratings")
    ratings = ingest.screened_ratings(
        read_table(spark, data_dir, "rating_lines"), quarantine=f"{folder}/quarantine"
    )
    return overwrite_table(ratings, f"{folder}/ratings")


RATINGS_PREVIEW_SQL = f"""WITH {RATING_LINES_CTE}
SELECT line_id, user_id, item_id, rating FROM parsed_lines WHERE kind = 'good' ORDER BY line_id LIMIT 3"""


def preview_ratings(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the first ``n`` valid ratings, to check that the input parses as expected."""
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    return (
        parsed.filter("kind = 'good'")
        .select("line_id", *RATING_COLUMNS)
        .orderBy("line_id")
        .limit(n)
    )


FILE_VALIDATION_SQL = f"""WITH {RATING_LINES_CTE}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (kind = 'header') AS n_header, count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'short') AS n_short, count(*) FILTER (kind = 'bad_id') AS n_bad_id,
       count(*) FILTER (kind = 'bad_rating') AS n_bad_rating, count(*) FILTER (kind = 'good') AS n_good,
       min(line_id) FILTER (kind IN ('short', 'bad_id', 'bad_rating')) AS first_bad_line_id,
       first_bad_line_id IS NULL AS loadable
FROM parsed_lines GROUP BY file_name"""


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input file would pass a strict load, with error counts by type."""
    return file_verdicts(
        parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    )


ACCEPTED_TITLES_SQL = f"WITH {CATALOG_UPDATE_CTE} SELECT * FROM edition"


def read_catalog(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse the raw catalog lines and write a table with one title per item. Malformed lines are quarantined."""
    folder = resolve_output_dir(spark, folder, "read-catalog")
    titles = ingest.screened_catalog(
        read_table(spark, data_dir, "movie_lines"), quarantine=f"{folder}/quarantine"
    )
    return overwrite_table(titles, f"{folder}/catalog")


APPENDED_COUNTS_SQL = f"""WITH {VALID_RATINGS_CTE}, {RATING_LINES_CTE}
SELECT user_id, count(*) FILTER (NOT added) AS n_before, count(*) FILTER (added) AS n_added,
       count(*) AS n_after, avg(rating) AS mean_rating
FROM (SELECT user_id, rating, false AS added FROM usable
      UNION ALL SELECT user_id, rating, true FROM parsed_lines WHERE kind = 'good')
GROUP BY user_id"""


def append_rating_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append the input files to the stored ratings and summarize the changes per user."""
    folder = resolve_output_dir(spark, folder, "append-ratings")
    archive = ingest.RatingArchive(spark, f"{folder}/ratings")
    archive.start_with(read_table(spark, data_dir, "ratings"))
    archive.append_lines(
        read_table(spark, data_dir, "rating_lines"), quarantine=f"{folder}/quarantine"
    )
    return (
        archive.ratings()
        .groupBy("user_id")
        .agg(
            expr("count_if(file_name IS NULL) AS n_before"),
            expr("count(file_name) AS n_added"),
            expr("count(*) AS n_after"),
            expr("avg(rating) AS mean_rating"),
        )
    )


MERGED_RATINGS_SQL = f"""WITH {VALID_RATINGS_CTE},
candidates AS (
    SELECT *, 'stored' AS origin, NULL AS event_id, 'rate' AS event_kind FROM usable
    UNION ALL
    SELECT user_id, item_id, rating, event_at, 'event', event_id, event_kind FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_at IS NOT NULL
      AND (event_kind = 'retract' OR event_kind = 'rate' AND isfinite(rating)))
SELECT user_id, item_id, rating, rated_at, origin FROM candidates
QUALIFY event_kind = 'rate' AND 1 = row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC)"""


def merge_rating_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge rating and retraction events into the stored ratings and write one row per user-item pair."""
    folder = resolve_output_dir(spark, folder, "merge-events")
    events = read_table(spark, data_dir, "rating_events")
    ratings = read_table(spark, data_dir, "ratings")
    return ingest.merge_events(
        events, f"{folder}/ratings", ratings, f"{folder}/quarantine"
    )


MERGED_TITLES_SQL = f"""WITH {CATALOG_UPDATE_CTE}
SELECT item_id, CASE WHEN e.item_id IS NULL THEN m.title ELSE e.title END AS title, m.title AS previous_title,
       CASE WHEN m.item_id IS NULL THEN 'inserted' WHEN e.item_id IS NULL THEN 'retained'
            WHEN m.title = e.title THEN 'unchanged' ELSE 'updated' END AS outcome
FROM movies m FULL JOIN edition e USING (item_id)"""


def merge_catalog(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert incoming titles into a copy of the stored catalog and return the merge outcome per item."""
    folder = resolve_output_dir(spark, folder, "merge-catalog")
    updates = ingest.screened_catalog(
        read_table(spark, data_dir, "movie_lines"), quarantine=f"{folder}/quarantine"
    )
    return ingest.merge_edition(
        updates, f"{folder}/catalog", read_table(spark, data_dir, "movies")
    )
