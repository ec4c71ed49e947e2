"""TF-IDF vectors over word shingles, with document frequencies counted over all distinct texts.

Nearly every shingle in a corpus is unique, so one row per shingle would be many times larger than the text. Instead,
texts are hash-partitioned into blocks and shingles into hash ranges, both of bounded size. Each block pre-aggregates
its shingle counts and emits one packed row per range. Each range sums these counts and returns to each block only the
shingles that occur in more than one text. A hot shingle found in a third of all texts therefore costs one entry per
block. If that is still too much for one task, counts are first aggregated within groups of blocks (column ``team``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, pmod, xxhash64

from tastegrid.kernels import arrays
from tastegrid.llm.documents import DOCUMENT_KEY
from tastegrid.llm.kernels.words import RollingHash, Words, slices
from tastegrid.operators.relational import cogroup, repartition_round_robin
from tastegrid.session import get_task_count

# Target bytes of input text per block, and maximum bytes of input text per shingle hash range.
BLOCK_BYTES = 3 << 20
RANGE_BYTES = 8 << 20
MAX_BLOCKS_PER_TASK = 256

# Fan-in of the tree aggregation: the maximum number of blocks, or block groups, combined in one group.
TEAM_SIZE = 1 << 20

# Hash bytes that identify a shingle within its range. With about a million shingles per range, the collision rate
# is about one in a million, regardless of corpus size.
KEY_BYTES = 5

# Added to the numerator and denominator of the IDF. Near-duplicates inflate the frequency of the shingles they share;
# with smoothing, a shingle is down-weighted only when it occurs in far more texts than a few duplicates would explain.
SMOOTHING = 50

COUNT_SCHEMA = "range bigint, block bigint, keys binary, counts binary"
VECTOR_SCHEMA = (
    "node bigint, shingles binary, weights binary, total double, shared double"
)


@dataclass(frozen=True)
class _ShingleCounts:
    """Each text's sorted distinct shingles and their term frequencies, concatenated into flat arrays."""

    shingles: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray


def tf_idf_vectors(
    corpus: DataFrame,
    nodes: DataFrame,
    shingle_words: int,
    min_shared: float,
    core_share: float = 0.8,
) -> DataFrame:
    """Return ``(node, shingles, weights, total, shared)`` for the texts in ``nodes(node, doc_id, text_hash, n_bytes)``.

    Each weight is ``(1 + ln count) * min(1, idf / core idf)``. The IDF is ``1 + ln(texts / texts with the shingle)``,
    smoothed by ``SMOOTHING``. The core IDF is the mean IDF of the most common ``core_share`` of the text's shingles.
    Many near-duplicates lower the IDF of their shared content; normalizing keeps their edits from outweighing it.

    ``total`` is the sum of a text's weights, and ``shared`` is the sum over shingles that also occur in another text.
    Texts are dropped if they have no words or if ``shared / total`` is below ``min_shared``.
    """
    n_texts, n_bytes = nodes.agg(count("*"), coalesce(F.sum("n_bytes"), lit(0))).first()
    dropped_bits = max(0, 64 - 8 * KEY_BYTES - (n_bytes // RANGE_BYTES).bit_length())
    n_blocks = n_bytes // BLOCK_BYTES + 1
    n_tasks = max(
        min(n_blocks, get_task_count(corpus.sparkSession)),
        n_blocks // MAX_BLOCKS_PER_TASK,
    )
    block = pmod(xxhash64(*DOCUMENT_KEY), lit(n_blocks)).alias("block")
    blocks = corpus.select(block, "text_hash", "text")
    nodes = nodes.select(block, "text_hash", "node")

    def count_block_shingles(rows: pa.Table, block_nodes: pa.Table) -> pa.Table:
        keys = np.sort(
            _count_shingles(rows, block_nodes, shingle_words).shingles >> dropped_bits
        )
        key_starts, counts = arrays.runs(keys)
        ranges = (keys[key_starts] >> (8 * KEY_BYTES)).view(np.int64)
        starts, sizes = arrays.runs(ranges)
        return _pack_counts(
            ranges[starts],
            np.full(len(starts), rows["block"][0].as_py()),
            keys[key_starts],
            counts,
            sizes,
        )

    def vectorize_block(rows: pa.Table, metadata: pa.Table) -> pa.Table:
        block_nodes = metadata.filter(metadata["node"].is_valid())
        terms = _count_shingles(rows, block_nodes, shingle_words)
        frequencies = _lookup_document_frequencies(
            terms.shingles >> dropped_bits, metadata.filter(metadata["node"].is_null())
        )
        idf = 1 + np.log((SMOOTHING + n_texts) / (SMOOTHING + frequencies))
        weights = (
            (1 + np.log(terms.counts)) * _normalize_idf(idf, terms.sizes, core_share)
        ).astype(np.float32)
        doc_indices = arrays.run_ids(terms.sizes)
        total = np.bincount(doc_indices, weights, len(block_nodes)).astype(float)
        shared = np.bincount(
            doc_indices, weights * (frequencies > 1), len(block_nodes)
        ).astype(float)
        vectors = {
            "node": block_nodes["node"],
            "shingles": arrays.pack(terms.shingles, terms.sizes),
            "weights": arrays.pack(weights, terms.sizes),
            "total": total,
            "shared": shared,
        }
        return pa.table(vectors).filter((shared >= min_shared * total) & (shared > 0))

    def cogroup_with_blocks(metadata: DataFrame) -> PandasCogroupedOps:
        return cogroup(
            repartition_round_robin(blocks, "block", n_tasks),
            repartition_round_robin(metadata, "block", n_tasks),
            ["task", "block"],
        )

    shared_counts = _aggregate_shared_counts(
        cogroup_with_blocks(nodes).applyInArrow(count_block_shingles, COUNT_SCHEMA),
        n_blocks,
        n_tasks,
    )
    return cogroup_with_blocks(
        nodes.unionByName(shared_counts, allowMissingColumns=True)
    ).applyInArrow(vectorize_block, VECTOR_SCHEMA)


def _count_shingles(
    rows: pa.Table, block_nodes: pa.Table, shingle_words: int
) -> _ShingleCounts:
    """Count lowercased shingles per text in ``block_nodes``. A text shorter than ``shingle_words`` is one shingle."""
    texts = rows.select(["text"]).take(
        pc.index_in(block_nodes["text_hash"], rows["text_hash"].combine_chunks())
    )
    shingles = [np.zeros(0, np.uint64)]
    sizes = [np.zeros(0, np.int64)]
    for batch in slices(texts.to_batches()):
        words = Words(pc.utf8_lower(batch["text"]))
        widths = np.minimum(words.counts, shingle_words)
        sizes.append(np.where(words.counts > 0, words.counts - widths + 1, 0))
        starts = arrays.concat_ranges(arrays.run_offsets(words.counts), sizes[-1])
        hashes = RollingHash(words.hashes())(starts, np.repeat(widths, sizes[-1]))
        shingles.extend(map(np.sort, np.split(hashes, np.cumsum(sizes[-1]))))
    shingles = np.concatenate(shingles)
    doc_indices = arrays.run_ids(np.concatenate(sizes))
    run_starts, counts = arrays.runs(doc_indices, shingles)
    return _ShingleCounts(
        shingles[run_starts],
        counts,
        np.bincount(doc_indices[run_starts], minlength=len(block_nodes)),
    )


def _normalize_idf(idf: np.ndarray, sizes: np.ndarray, core_share: float) -> np.ndarray:
    """Divide each IDF by the mean of the lowest ``core_share`` of its text's IDFs, capping the result at 1."""
    doc_indices = arrays.run_ids(sizes)
    n_core = np.maximum(1, (core_share * sizes).astype(np.int64))
    in_core = arrays.concat_ranges(0, sizes) < n_core[doc_indices]
    core_idf = (
        np.bincount(
            doc_indices, idf[np.lexsort((idf, doc_indices))] * in_core, len(sizes)
        )
        / n_core
    )
    return np.minimum(1, idf / core_idf[doc_indices])


def _aggregate_shared_counts(
    counts: DataFrame, n_blocks: int, n_tasks: int
) -> DataFrame:
    """Replace per-block counts with global counts, dropping shingles that occur in only one text."""
    if n_blocks <= TEAM_SIZE:
        return (
            repartition_round_robin(counts, "range", n_tasks)
            .groupBy("task", "range")
            .applyInArrow(_aggregate_range_counts, COUNT_SCHEMA)
        )
    counts = counts.withColumn("team", expr(f"block DIV {TEAM_SIZE}"))
    group_counts = counts.groupBy("range", "team").applyInArrow(
        _combine_group_counts, COUNT_SCHEMA
    )
    shared_counts = _aggregate_shared_counts(
        group_counts, -(-n_blocks // TEAM_SIZE), n_tasks
    ).withColumnRenamed("block", "team")
    return cogroup(counts, shared_counts, ["range", "team"]).applyInArrow(
        _resolve_group_counts, COUNT_SCHEMA
    )


def _combine_group_counts(rows: pa.Table) -> pa.Table:
    keys, counts, _ = _unpack_counts(rows)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse, counts).astype(np.int64)
    return _pack_counts(
        rows["range"][:1],
        rows["team"][:1],
        unique_keys,
        totals,
        np.array([len(unique_keys)]),
    )


def _resolve_group_counts(rows: pa.Table, answers: pa.Table) -> pa.Table:
    keys, _, sizes = _unpack_counts(rows)
    return _pack_shared_counts(
        rows, keys, _lookup_document_frequencies(keys, answers), sizes
    )


def _aggregate_range_counts(rows: pa.Table) -> pa.Table:
    keys, counts, sizes = _unpack_counts(rows)
    order = np.argsort(keys)
    starts, n_blocks = arrays.runs(keys[order])
    totals = np.empty_like(counts)
    totals[order] = np.repeat(np.add.reduceat(counts[order], starts), n_blocks)
    return _pack_shared_counts(rows, keys, totals, sizes)


def _pack_shared_counts(
    rows: pa.Table, keys: np.ndarray, totals: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    is_shared = totals > 1
    sizes = np.bincount(arrays.run_ids(sizes)[is_shared], minlength=len(rows))
    return _pack_counts(
        rows["range"], rows["block"], keys[is_shared], totals[is_shared], sizes
    ).filter(sizes > 0)


def _lookup_document_frequencies(keys: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Look up each key's document frequency in ``answers``, defaulting to 1."""
    shared_keys, counts, _ = _unpack_counts(answers)
    return np.append(counts, 1)[
        arrays.numbers(pc.index_in(keys, pa.array(shared_keys)).fill_null(-1))
    ]


def _pack_counts(
    ranges, blocks, keys: np.ndarray, counts: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    truncated_keys = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
    packed = {
        "keys": arrays.pack(truncated_keys, sizes),
        "counts": arrays.pack(counts, sizes),
    }
    return pa.table({"range": ranges, "block": blocks, **packed})


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows produced by :func:`_pack_counts` into keys, counts and the number of entries per row."""
    counts, sizes = arrays.unpack(rows["counts"], np.int64)
    keys = np.repeat(arrays.numbers(rows["range"]) << (8 * KEY_BYTES), sizes).astype(
        "<u8"
    )
    keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES] = arrays.unpack(
        rows["keys"], np.uint8
    )[0].reshape(-1, KEY_BYTES)
    return keys, counts, sizes
