"""Read the rating service's Parquet tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.session import core_count

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, rated_at timestamp",
    "rating_lines": "line_id bigint, file_name string, line_text string",
    "movies": "item_id bigint, title string, genres string",
    "movie_lines": "line_id bigint, line_text string",
    "rating_events": (
        "event_id bigint, user_id bigint, item_id bigint, event_kind string, rating double, "
        "event_at timestamp, received_at timestamp"
    ),
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp",
    "user_vectors": "user_id bigint, features array<float>",
    "item_vectors": "item_id bigint, features array<float>",
}

# Approximate input bytes per core in each micro-batch when processing a backlog.
STREAM_BYTES_PER_CORE = 128 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_folder(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the schema of ``table_name``."""
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        rate_limit = {"maxBytesPerTrigger": STREAM_BYTES_PER_CORE * core_count(spark)}
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**rate_limit)
        .parquet(folder)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the same table as :func:`read_table`, but as a stream."""
    # The streaming file source only accepts a single file path as a glob pattern, hence the braces.
    return stream_folder(spark, f"{data_dir}/{{{table_name}.parquet}}", table_name)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a local relation from a small set of rows, such as pairs to score or a parameter grid."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
