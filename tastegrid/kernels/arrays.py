"""Conversions between Arrow columns and NumPy arrays.

A list column is represented as one flat array plus the length of each list, which avoids looping over rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

CHUNK_BYTES = 64 << 20


def numbers(column: ArrowColumn) -> np.ndarray:
    """Convert a numeric Arrow column to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, given the sizes of consecutive runs."""
    return np.cumsum(sizes) - sizes


def run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for every start and size."""
    return np.arange(sizes.sum()) + np.repeat(starts - run_offsets(sizes), sizes)


def runs(*sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and size of each run of equal keys."""
    is_run_start = np.ones(len(sorted_keys[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [key[1:] != key[:-1] for key in sorted_keys]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Compute an unsigned hash of each 64-bit integer using the SplitMix64 constants."""
    bits = values.view(np.uint64) + 0x9E3779B97F4A7C15
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return bits ^ (bits >> 31)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and inverse indices. Hashes first, which is faster with many duplicates."""
    encoded = pa.array(values).dictionary_encode()
    distinct, inverse = np.unique(numbers(encoded.dictionary), return_inverse=True)
    return distinct, inverse[numbers(encoded.indices)]


def first_occurrence_indices(matrix: np.ndarray) -> np.ndarray:
    """For each row, return the index of the first row with the same values."""
    if not matrix.size:
        return np.zeros(len(matrix), np.int64)
    row_keys = (
        np.ascontiguousarray(matrix + 0.0)
        .view(f"V{matrix.itemsize * matrix.shape[1]}")
        .ravel()
    )
    _, first_indices, inverse = np.unique(
        row_keys, return_index=True, return_inverse=True
    )
    return first_indices[inverse]


def split_runs(table: pa.Table, key_columns: Sequence[str]) -> list[pa.Table]:
    """Split a table into runs of consecutive rows with equal values in ``key_columns``."""
    if not key_columns:
        return [table]
    return [
        table.slice(start, size)
        for start, size in zip(*runs(*(numbers(table[name]) for name in key_columns)))
    ]


def from_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a list column. Null lists are treated as empty."""
    return numbers(pc.list_flatten(column)), numbers(
        pc.list_value_length(column).fill_null(0)
    )


def to_lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a list column from flat values and list lengths. The inverse of :func:`from_lists`."""
    return pa.ListArray.from_arrays(_offsets(sizes), values)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix."""
    values, sizes = from_lists(column)
    if (sizes != sizes[:1]).any():
        raise ValueError("All vectors must have the same length.")
    return values.astype(np.float64, copy=False).reshape(
        len(sizes), sizes.max(initial=0)
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack each run of rows into one binary value. Spark transfers these with a single copy, unlike arrays."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        _offsets(sizes * row_bytes).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def unpack(
    column: ArrowColumn, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and per-row value counts of a column created by :func:`pack`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        np.diff(offsets) // np.dtype(dtype).itemsize,
    )


def deflate(values: np.ndarray | bytes) -> bytes:
    """Losslessly compress 4- or 8-byte numbers with zstd. Applies a byte shuffle first, as exponents vary little."""
    byte_planes = np.ascontiguousarray(np.frombuffer(values, np.uint8).reshape(-1, 4).T)
    return byte_planes.size.to_bytes(8) + pa.compress(
        byte_planes.reshape(-1), "zstd", asbytes=True
    )


def inflate(packed: bytes | pa.Buffer) -> np.ndarray:
    """Decompress the output of :func:`deflate` and return the original bytes."""
    byte_planes = pa.decompress(packed[8:], int.from_bytes(bytes(packed[:8])), "zstd")
    return np.stack(
        np.frombuffer(byte_planes, np.uint8).reshape(4, -1), axis=1
    ).reshape(-1)


def to_fixed_point(matrix: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Quantise each row to multiples of its scale. Uses zigzag encoding so that small values compress well."""
    quantized = np.rint(matrix / scales[:, None]).astype(np.int32)
    return ((quantized << 1) ^ (quantized >> 31)).view(np.uint32)


def from_fixed_point(codes: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Dequantise the output of :func:`to_fixed_point`, accurate to within half of each row's scale."""
    return ((codes >> 1) ^ -(codes & 1)).view(np.int32) * scales[:, None]


def replace_columns(table: pa.Table, columns: dict[str, pa.Array]) -> pa.Table:
    """Return a new table with the given columns replaced."""
    return pa.table(
        {name: columns.get(name, table[name]) for name in table.column_names}
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int | None = None
) -> Iterator[pa.Table]:
    """Combine a partition's batches into non-empty tables of about ``n_bytes`` (default ``CHUNK_BYTES``)."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        if batch.num_rows:
            buffered.append(batch)
            buffered_bytes += batch.nbytes
        if buffered_bytes >= (n_bytes or CHUNK_BYTES):
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def iter_small_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield smaller chunks than :func:`iter_chunks`, for operations that need many times their input size in memory."""
    return iter_chunks(batches, CHUNK_BYTES // 8)


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
