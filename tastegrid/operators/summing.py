"""Sum fixed-size per-partition arrays without collecting all partial sums on a single node."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastegrid.kernels import arrays

CELLS_PER_CHUNK = 4096
CHUNK_SCHEMA = "strip bigint, cells binary"


def sum_over_partitions(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate ``df`` into a zero-initialized array by calling ``accumulate(total, batch)`` on every batch.

    Each partition's partial sum is split into chunks, which are shuffled and summed; only the result is collected.
    """
    n_cells = math.prod(shape)
    n_chunks = -(-n_cells // CELLS_PER_CHUNK)

    def to_record_batch(chunk_ids: np.ndarray, chunks: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "strip": chunk_ids,
                "cells": arrays.pack(chunks, np.ones(len(chunks), np.int64)),
            }
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = np.zeros((n_chunks, CELLS_PER_CHUNK))
        for batch in batches:
            accumulate(chunks.ravel()[:n_cells].reshape(shape), batch)
        nonzero_ids = np.flatnonzero(chunks.any(axis=1))
        yield to_record_batch(nonzero_ids, chunks[nonzero_ids])

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for chunk_id, cells in zip(batch["strip"].to_pylist(), batch["cells"]):
                sums[chunk_id] += np.frombuffer(cells.as_buffer())
        if sums:
            yield to_record_batch(np.array(list(sums)), np.stack(list(sums.values())))

    partial_sums = df.mapInArrow(sum_partition, CHUNK_SCHEMA)
    total = np.zeros((n_chunks, CELLS_PER_CHUNK))
    for chunk_id, cells in (
        partial_sums.repartition("strip").mapInArrow(sum_chunks, CHUNK_SCHEMA).collect()
    ):
        total[chunk_id] = np.frombuffer(cells)
    return total.ravel()[:n_cells].reshape(shape)
