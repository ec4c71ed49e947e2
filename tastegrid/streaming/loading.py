"""Ingest rating lines exactly once as their files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastegrid.columns import RATING_COLUMNS
from tastegrid.sources.lines import malformed
from tastegrid.sources.rating_files import parse_rating_lines
from tastegrid.sources.tables import SCHEMAS
from tastegrid.streaming.batches import create_stream_writer

TABLE_SCHEMA = f"{SCHEMAS['rating_lines']}, user_id bigint, item_id bigint, rating double, kind string, status string"


def stream_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw lines from the CSV files in ``folder``. ``line_id`` is null because a stream cannot number lines."""
    lines = spark.readStream.schema("value string").text(folder)
    return lines.selectExpr(
        "bigint(NULL) AS line_id", "_metadata.file_name", "value AS line_text"
    )


def start(lines: DataFrame, folder: str, interval: str | None = None) -> StreamingQuery:
    """Start a query that appends non-blank lines to ``<folder>/lines`` with status 'accepted' or 'quarantined'.

    A single file sink commits both status partitions atomically. Headers are quarantined like any line without IDs.
    """
    parsed_lines = parse_rating_lines(lines, header=False).filter("kind != 'blank'")
    parsed_lines = parsed_lines.selectExpr(
        "line_id",
        "file_name",
        "if(kind = 'good', NULL, line_text) AS line_text",
        *RATING_COLUMNS,
        "kind",
        "if(kind = 'good', 'accepted', 'quarantined') AS status",
    )
    return (
        create_stream_writer(parsed_lines, folder, interval)
        .partitionBy("status")
        .format("parquet")
        .start(f"{folder}/lines")
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ratings accepted so far, with their ``line_id`` and ``file_name``."""
    return _read_lines_by_status(spark, folder, "accepted").select(
        "line_id", "file_name", *RATING_COLUMNS
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines quarantined so far, with their rejection ``reason``."""
    return malformed(_read_lines_by_status(spark, folder, "quarantined"))


def _read_lines_by_status(spark: SparkSession, folder: str, status: str) -> DataFrame:
    return (
        spark.read.schema(TABLE_SCHEMA)
        .parquet(f"{folder}/lines")
        .filter(f"status = '{status}'")
    )
