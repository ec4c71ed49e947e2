"""Helpers for running streaming jobs with exactly-once semantics.

Each job owns a directory that holds its ``checkpoint`` and its tables. A micro-batch reads the tables as
of the previous batch and writes them with its batch ID as the version. This makes writes idempotent:
a batch that Spark replays after a restart supersedes its first attempt.

No watermarks are used, because late events must always be processed. State therefore grows with the number
of distinct keys and should be stored in RocksDB (see :data:`tastegrid.session.RECOMMENDED_SETTINGS`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastegrid.kernels import arrays
from tastegrid.sources.versioned import VersionedTable
from tastegrid.sources.workspace import ScratchSpace


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first arrives.

    Each task deduplicates locally before the shuffle, so heavily duplicated rows do not skew a state partition.
    """

    def deduplicate_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches):
            yield from chunk.group_by(chunk.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(deduplicate_chunks, stream.schema).dropDuplicates()


def create_stream_writer(
    stream: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that triggers every ``interval`` (e.g. '1 minute'), or uses ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).trigger(**trigger)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    tables: Sequence[VersionedTable],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch's new or updated rows and its batch ID.

    The rows are materialized first, so state is updated only once however often ``handler`` reads them, and they
    are bound to the caller's session, where adaptive query execution is enabled. After each batch, versions of
    ``tables`` written by this run are expired unless a replay of the batch would need them.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(spark, "batch") as scratch:
            handler(scratch.table(batch_df), batch_id)
        for table in tables:
            table.expire(batch_id - 1)

    return (
        create_stream_writer(stream, folder, interval)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )
