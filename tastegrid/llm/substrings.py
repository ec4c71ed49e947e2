"""Deduplicate substrings across a corpus using recompression, keeping the first occurrence of each.

Comparing all word windows would shuffle several times the size of the corpus. Instead, the job runs in three passes:

1. Recompression assigns each window an anchor around its highest interior symbol, so identical windows get the same
   anchor. Only anchors are shuffled, and those that occur more than once identify candidate duplicates.
2. Candidate windows are verified by hashing their full content. All but the first window per hash are duplicates.
3. Words covered by duplicate windows are removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, collect_set, count, expr

from tastegrid.kernels import arrays
from tastegrid.llm.documents import DOCUMENT_KEY, null_safe_join, select_keyed_texts
from tastegrid.llm.kernels.recompression import MAX_WINDOW, anchor_starts
from tastegrid.llm.kernels.words import RollingHash, Words, covered, slices
from tastegrid.sources.workspace import checkpoint_table, releasing_shuffles

WINDOW_WORDS = 20

# Each task marks duplicates locally, in chunks of this many bytes of occurrences, before the shuffle.
CHUNK_BYTES = 24 << 20

# ``n_windows`` consecutive windows from word offset ``start`` in a document; ``(name, check)`` is a 96-bit content hash.
OCCURRENCE_SCHEMA = "name bigint, check int, doc_id bigint, text_hash bigint, start int, n_windows int, settled boolean, recurs boolean"
CONTENT_KEY = ("name", "check", "settled")


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, separator: str | None = None
) -> DataFrame:
    """Return ``(doc_id, n_words, n_removed, text)`` for every row, with the words in duplicate windows removed.

    A window of ``window`` words is a duplicate if the same sequence starts earlier in the input: in a document with a
    lower id, or earlier in the same document. The remaining words are joined with ``separator`` if given; otherwise
    they keep their original trailing whitespace.

    Null, empty and short texts have no windows, so nothing is removed; very long texts are scanned in full. Null ids
    sort last, and different texts with the same id are ordered by hash. Duplicate rows count as one document and get
    the same result. Other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be from 1 to {MAX_WINDOW}.")
    corpus = select_keyed_texts(docs)
    with releasing_shuffles(docs.sparkSession):
        candidates = checkpoint_table(
            _windows_with_shared_anchors(corpus, window), "suspects"
        )
    duplicates = _find_duplicate_windows(
        null_safe_join(corpus, candidates, DOCUMENT_KEY), window
    )

    def remove_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch["text"])
            remove_mask = _window_position_mask(batch["windows"], words, window - 1)
            n_removed = np.bincount(
                arrays.run_ids(words.counts)[remove_mask], minlength=len(batch)
            )
            columns = [
                batch["doc_id"],
                words.counts,
                n_removed,
                words.rejoin(~remove_mask, separator),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "text"])

    annotated_docs = null_safe_join(corpus, duplicates, DOCUMENT_KEY, "left")
    return annotated_docs.mapInArrow(
        remove_windows, "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )


def _windows_with_shared_anchors(corpus: DataFrame, window: int) -> DataFrame:
    # Half a window is long enough to exclude common phrases, yet short enough for adjacent windows to share an anchor.
    anchor_words = (window + 1) // 2

    def extract_anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch["text"])
        word_hashes = words.hashes()
        rolling_hash = RollingHash(word_hashes)
        starts = arrays.concat_ranges(
            arrays.run_offsets(words.counts), np.maximum(words.counts - window + 1, 0)
        )
        anchor_offsets = anchor_starts(word_hashes, rolling_hash, window, anchor_words)[
            starts
        ]
        order = np.argsort(anchor_offsets, kind="stable")
        run_starts, sizes = arrays.runs(anchor_offsets[order])
        first = order[run_starts]
        last = order[run_starts + sizes - 1]
        hashes = rolling_hash(anchor_offsets[first], anchor_words)
        return _build_occurrence_batch(
            batch, words, hashes, np.zeros_like(hashes), starts[first], last - first + 1
        )

    n_occurrences = count("*").over(Window.partitionBy(*CONTENT_KEY))
    return _windows_by_document(
        _scan_occurrences(corpus, extract_anchors), col("recurs") | (n_occurrences > 1)
    )


def _find_duplicate_windows(candidates: DataFrame, window: int) -> DataFrame:
    def hash_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch["text"])
        rolling_hash = RollingHash(words.hashes())
        starts = np.flatnonzero(_window_position_mask(batch["windows"], words, 0))
        hashes = rolling_hash(starts, window)
        checksums = rolling_hash(starts, window // 2)
        return _build_occurrence_batch(
            batch, words, hashes, checksums, starts, np.ones_like(starts)
        )

    rank = F.rank().over(
        Window.partitionBy(*CONTENT_KEY).orderBy(
            asc_nulls_last("doc_id"), "text_hash", "start"
        )
    )
    return _windows_by_document(_scan_occurrences(candidates, hash_windows), rank > 1)


def _scan_occurrences(
    corpus: DataFrame, extract: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(map(extract, slices(batches)), CHUNK_BYTES):
            yield from mark_local_duplicates(chunk).to_batches(1 << 16)

    # A row's shuffle key depends on its chunk, so sort the input to keep task retries deterministic.
    return corpus.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        scan_partition, OCCURRENCE_SCHEMA
    )


def mark_local_duplicates(occurrences: pa.Table) -> pa.Table:
    """Flag duplicates of an earlier occurrence in this table as ``settled`` and salt their shuffle keys.

    They need no further comparison, so they can be spread evenly across partitions. The first occurrence is flagged
    ``recurs``. Like a partial aggregation, this limits skew: a passage shared by a third of all documents contributes
    only one row per chunk to its group.
    """
    hashes = arrays.numbers(occurrences["name"]).copy()
    order = np.argsort(hashes)
    _, sizes = arrays.runs(hashes[order])
    shared_idx = order[np.repeat(sizes > 1, sizes)]

    rows = occurrences.take(shared_idx)
    content_keys = [hashes[shared_idx], arrays.numbers(rows["check"])]
    position_keys = [
        rows["doc_id"].is_null(),
        rows["doc_id"].fill_null(0),
        rows["text_hash"],
        rows["start"],
    ]
    keys = [*content_keys, *map(arrays.numbers, position_keys)]
    order = np.lexsort(keys[::-1])
    shared_idx, keys = shared_idx[order], [key[order] for key in keys]
    distinct_idx, _ = arrays.runs(*keys)
    first_idx, n_positions = arrays.runs(
        *(key[distinct_idx] for key in keys[: len(content_keys)])
    )

    # Duplicate input rows emit the same occurrence several times; keep only one copy.
    keep_mask = np.ones(len(hashes), bool)
    is_duplicate = np.zeros(len(hashes), bool)
    has_duplicates = np.zeros(len(hashes), bool)
    keep_mask[shared_idx], shared_idx = False, shared_idx[distinct_idx]
    keep_mask[shared_idx], is_duplicate[shared_idx] = True, True
    is_duplicate[shared_idx[first_idx]], has_duplicates[shared_idx[first_idx]] = (
        False,
        n_positions > 1,
    )
    salts = arrays.numbers(occurrences["text_hash"]) + arrays.numbers(
        occurrences["doc_id"].fill_null(0)
    )
    salted = {
        "name": np.where(is_duplicate, salts, hashes),
        "check": pc.if_else(is_duplicate, np.int32(0), occurrences["check"]),
    }
    occurrences = (
        arrays.replace_columns(occurrences, salted)
        .append_column("settled", [is_duplicate])
        .append_column("recurs", [has_duplicates])
    )
    return _merge_adjacent_windows(occurrences.filter(keep_mask))


def _merge_adjacent_windows(occurrences: pa.Table) -> pa.Table:
    """Merge each contiguous run of a document's ``settled`` (known duplicate) windows into one row."""
    starts, sizes, is_duplicate = (
        arrays.numbers(occurrences[name]) for name in ("start", "n_windows", "settled")
    )
    merge_keys = np.where(is_duplicate, -1, np.arange(len(occurrences)))
    run_starts, _ = arrays.runs(
        merge_keys,
        arrays.numbers(occurrences["name"]),
        starts - arrays.run_offsets(sizes),
    )
    return arrays.replace_columns(
        occurrences.take(run_starts),
        {"n_windows": np.add.reduceat(sizes, run_starts, dtype=np.int32)},
    )


def _build_occurrence_batch(
    batch: pa.RecordBatch,
    words: Words,
    hashes: np.ndarray,
    checksums: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> pa.RecordBatch:
    doc_indices = arrays.run_ids(words.counts)[starts]
    columns = {
        "name": hashes.view(np.int64),
        "check": checksums.astype(np.int32),
        **{key: batch[key].take(doc_indices) for key in DOCUMENT_KEY},
        "start": (starts - arrays.run_offsets(words.counts)[doc_indices]).astype(
            np.int32
        ),
        "n_windows": sizes.astype(np.int32),
    }
    return pa.record_batch(columns)


def _windows_by_document(occurrences: DataFrame, condition: Column) -> DataFrame:
    """Collect occurrences that are ``settled`` or match ``condition`` into ``(doc_id, text_hash, windows)``.

    The size of each ``windows`` array is bounded by the length of its text.
    """
    selected = occurrences.withColumn("wanted", condition).filter("settled OR wanted")
    packed = expr("shiftleft(bigint(n_windows), 32) + start")
    return selected.groupBy(*DOCUMENT_KEY).agg(collect_set(packed).alias("windows"))


def _window_position_mask(
    windows: pa.Array, words: Words, max_offset: int
) -> np.ndarray:
    """Return a mask of the words that start a listed window or follow such a start by at most ``max_offset`` words."""
    packed, sizes = arrays.from_lists(windows)
    n_windows, starts = np.divmod(packed, 1 << 32)
    return covered(
        starts + np.repeat(arrays.run_offsets(words.counts), sizes),
        n_windows + max_offset,
        len(words.starts),
    )
