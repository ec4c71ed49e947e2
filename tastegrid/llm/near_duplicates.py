"""Near-duplicate detection with weighted MinHash over TF-IDF shingles, LSH banding and exact verification.

Signatures come from consistent weighted sampling. TF-IDF downweights boilerplate and is computed relative to the body
of each text, so near duplicates are as similar in a group of millions as in a group of two. Two texts are linked if
they share an LSH band and their exact weighted Jaccard similarity meets the threshold. Duplicate clusters are the
connected components of the resulting graph.

Exact duplicates are collapsed first, and texts whose unique shingles alone rule out the threshold are never sampled.
Buckets are neither capped nor expanded into all pairs. Members are first compared with the bucket centre, and only
those still in different clusters are then compared with each other, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from tastegrid.kernels import arrays
from tastegrid.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    select_keyed_texts,
    semi_join_documents,
    sanitize_text,
    anti_join_documents,
)
from tastegrid.llm.kernels.weighted_sets import WeightedSets, consistent_samples
from tastegrid.llm.shingles import BLOCK_BYTES, tf_idf_vectors
from tastegrid.operators.graph import EDGE_SCHEMA, label_components
from tastegrid.operators.relational import join_aggregate
from tastegrid.sources.workspace import (
    LARGE_ROW_OPTIONS,
    ScratchSpace,
    checkpoint_table,
)

# Target number of shingles on each side of a comparison task.
TILE_SHINGLES = 16_000

# Allows for rounding error in the weights, so that a pair exactly at the threshold is linked.
TOLERANCE = 1e-7

# Texts are keyed by two 64-bit hashes, which makes collisions negligible even across trillions of texts.
TEXT_KEY = ["text_hash", "text_check"]

# Per-row overhead, added to the text size so that blocks of very short texts also stay small.
ROW_BYTES = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. The default bands miss 1 in 14,000 pairs at similarity 0.8, and 1 in 10^9 at 0.9."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 24
    band_size: int = 5
    seed: int = 0

    def may_link(self, left_ratio: Column, right_ratio: Column) -> Column:
        """Check whether two texts could meet the threshold, given their total-to-shared weight ratios (``bulk``)."""
        return left_ratio + right_ratio <= 1 + 1 / (self.threshold - TOLERANCE)


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign every row to a cluster and return ``(doc_id, text_hash, class_id, class_size, is_first)``.

    ``class_id`` is the id of the cluster's first document, ordered by id (nulls last) and then by text hash. Texts are
    tokenised on whitespace and lowercased. A text shorter than a shingle counts as one shingle, long texts are never
    truncated, and all null, empty and blank texts form one cluster. Duplicate rows are each counted and get the same
    result. Other columns are ignored, and empty input returns no rows.
    """
    corpus = select_keyed_texts(docs)
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "text_hash")).alias("first")
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        n_bytes = when(
            col("text").rlike(WORD_PATTERN), octet_length("text") + ROW_BYTES
        ).alias("n_bytes")
        rows = corpus.select(
            *DOCUMENT_KEY, xxhash64(lit("check"), "text").alias("text_check"), n_bytes
        )
        rows = scratch.table(rows)
        nodes = rows.groupBy(*TEXT_KEY, "n_bytes").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n_rows")
        )
        nodes = scratch.table(
            nodes.withColumn(
                "node", expr("IF(n_bytes > 0, monotonically_increasing_id(), -1)")
            )
        )

        non_blank = _prefilter_documents(corpus, rows, scratch)
        min_shared = similarity.threshold - TOLERANCE
        non_blank_nodes = nodes.filter("node >= 0")
        vectors = tf_idf_vectors(
            non_blank,
            non_blank_nodes,
            similarity.shingle_words,
            min_shared,
            similarity.threshold,
        )
        roots = _find_connected_components(
            scratch.table(vectors, LARGE_ROW_OPTIONS), similarity, scratch
        )

        nodes = _with_roots(nodes, roots)
        nodes = join_aggregate(
            nodes,
            nodes.groupBy("root").agg(first_doc, F.sum("n_rows").alias("class_size")),
            "root",
        )
        clusters = rows.join(
            nodes.select(*TEXT_KEY, "first", "class_size"), TEXT_KEY
        ).selectExpr(
            *DOCUMENT_KEY,
            "first.doc_id AS class_id",
            "class_size",
            "doc_id <=> first.doc_id AND text_hash = first.text_hash AS is_first",
        )
        return checkpoint_table(clusters, "classes")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first document of each cluster from :func:`find_duplicate_clusters`, preserving all columns.

    If that document has duplicate rows, keep the one with the lowest hash over all columns.
    """
    duplicates = find_duplicate_clusters(docs, similarity).filter("class_size > 1")
    tied_keys = (
        duplicates.filter("is_first")
        .groupBy(*DOCUMENT_KEY)
        .count()
        .filter("count > 1")
        .select(*DOCUMENT_KEY)
    )
    keys_to_drop = duplicates.filter("NOT is_first").select(*DOCUMENT_KEY)
    if tied_keys.isEmpty():
        return anti_join_documents(docs, keys_to_drop)
    tied_rows = semi_join_documents(docs, tied_keys).select(
        "doc_id", sanitize_text(col("text")).alias("text"), struct("*").alias("row")
    )
    deduplicated = tied_rows.groupBy("doc_id", "text").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return anti_join_documents(docs, keys_to_drop.union(tied_keys)).union(
        deduplicated.select("row.*")
    )


def _prefilter_documents(
    corpus: DataFrame, rows: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Drop documents without words, and deduplicate those whose duplicate rows would exceed the block size."""
    non_blank = corpus.filter(col("text").rlike(WORD_PATTERN))
    duplicate_bytes = rows.groupBy(*DOCUMENT_KEY).agg(
        (F.sum("n_bytes") - F.max("n_bytes")).alias("n_bytes")
    )
    hot_keys = scratch.table(duplicate_bytes.filter(col("n_bytes") > BLOCK_BYTES))
    return (
        non_blank
        if hot_keys.isEmpty()
        else anti_join_documents(non_blank, hot_keys).union(
            semi_join_documents(non_blank, hot_keys).distinct()
        )
    )


def _find_connected_components(
    vectors: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(node, root)`` for every linked text, where ``root`` uniquely identifies its cluster."""
    members = scratch.table(
        _with_bucket_centres(
            scratch.table(_bucket_members(vectors, similarity)), similarity
        )
    )
    edges = scratch.table(
        _verify_candidate_pairs(_build_centre_tasks(members), vectors, similarity)
    )
    roots = scratch.table(label_components(edges))
    remaining_tasks = _build_remaining_tasks(_with_roots(members, roots), similarity)
    new_edges = scratch.table(
        _verify_candidate_pairs(remaining_tasks, vectors, similarity)
    )
    return (
        roots
        if new_edges.isEmpty()
        else scratch.table(label_components(roots.union(new_edges)))
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _bucket_members(vectors: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign texts to LSH buckets, returning one ``(node, bulk, n_shingles, bucket)`` row per text and band."""
    n_samples = similarity.n_bands * similarity.band_size

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, weights, sizes = _unpack_vectors(batch)
            signatures = consistent_samples(
                shingles, weights, sizes, n_samples, similarity.seed
            )
            sample_hashes = arrays.hash_int64(
                signatures + np.arange(n_samples, dtype=np.uint64)
            )
            buckets = (
                sample_hashes.reshape(len(batch), similarity.n_bands, -1)
                .sum(axis=2)
                .view(np.int64)
            )
            weight_ratios = arrays.numbers(batch["total"]) / arrays.numbers(
                batch["shared"]
            )
            columns = [batch["node"], weight_ratios, sizes, arrays.from_matrix(buckets)]
            yield pa.record_batch(columns, ["node", "bulk", "n_shingles", "bucket"])

    bucketed = vectors.mapInArrow(
        assign_buckets,
        "node bigint, bulk double, n_shingles bigint, bucket array<bigint>",
    )
    return bucketed.withColumn("bucket", explode("bucket"))


def _with_bucket_centres(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each bucket's non-centre members, joined with the bucket centre.

    The centre has the lowest total-to-shared weight ratio (``bulk``), so a member whose ratio is too high to match
    the centre cannot match any other member. Buckets with identical members are deduplicated.
    """
    buckets = members.groupBy("bucket").agg(
        F.min(struct("bulk", "node")).alias("centre"),
        bit_xor(xxhash64("node")).alias("line_up"),
        count("*").alias("n_members"),
    )
    buckets = (
        buckets.filter("n_members > 1")
        .groupBy("line_up", "centre")
        .agg(F.min("bucket").alias("bucket"))
    )
    members = join_aggregate(members, buckets.drop("line_up"), "bucket").filter(
        "node != centre.node"
    )
    return members.filter(similarity.may_link(col("bulk"), col("centre.bulk")))


def _build_centre_tasks(members: DataFrame) -> DataFrame:
    """Build tasks that compare each centre with a tile of its members, deduplicating pairs across buckets."""
    pairs = members.select(
        "node", col("centre.node").alias("centre"), "n_shingles"
    ).distinct()
    n_tiles = ceil(F.sum("n_shingles") / TILE_SHINGLES).alias("n_tiles")
    pairs = join_aggregate(pairs, pairs.groupBy("centre").agg(n_tiles), "centre")
    task_id = xxhash64("centre", pmod(xxhash64("node"), "n_tiles")).alias("task")
    task_nodes = pairs.select(
        task_id, expr("stack(2, centre, true, node, false) AS (node, is_probe)")
    ).distinct()
    return task_nodes.selectExpr(
        "task", "node", "node AS root", "is_probe", "NOT is_probe AS is_target"
    )


def _build_remaining_tasks(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tasks that compare the members of a bucket that are still in different clusters.

    Members outside the bucket's largest cluster go in the first ``n_stray`` tiles. Each of these tiles is compared
    with itself and all later tiles. Tiles of the largest cluster are never compared with each other.
    """
    clusters = members.groupBy("bucket", "root").agg(
        F.sum("n_shingles").alias("size"), F.min("bulk").alias("bulk")
    )
    buckets = clusters.groupBy("bucket").agg(
        F.max(struct("size", "root"))["root"].alias("largest"),
        ceil(F.max("size") / TILE_SHINGLES).alias("n_main"),
        ceil((F.sum("size") - F.max("size")) / TILE_SHINGLES).alias("n_stray"),
        F.min("bulk").alias("least_bulk"),
    )
    candidates = join_aggregate(members, buckets.filter("n_stray > 0"), "bucket")
    candidates = candidates.filter(similarity.may_link(col("bulk"), col("least_bulk")))
    tile = "IF(root = largest, n_stray + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_stray)) AS tile"
    other_tile = "explode(sequence(0L, IF(root = largest, n_stray, n_stray + n_main) - 1)) AS other"
    return candidates.selectExpr("bucket", "node", "root", tile, other_tile).selectExpr(
        "xxhash64(bucket, least(tile, other), greatest(tile, other)) AS task",
        "node",
        "root",
        "tile <= other AS is_probe",
        "tile >= other AS is_target",
    )


def _verify_candidate_pairs(
    tasks: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each task's probes with its targets, emitting an edge between roots when a match merges two clusters."""

    def verify_task(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("is_target", "ascending"), ("node", "ascending")])
        roots = arrays.numbers(rows["root"]).copy()
        edges = []
        first_target = len(rows) - arrays.numbers(rows["is_target"]).sum()
        sets = WeightedSets(*_unpack_vectors(rows), first_target)
        target_roots = roots[first_target:]
        for probe in np.flatnonzero(arrays.numbers(rows["is_probe"])):
            if (unmerged := target_roots != roots[probe]).any():
                matched = np.unique(
                    target_roots[
                        unmerged
                        & (sets.jaccard(probe) >= similarity.threshold - TOLERANCE)
                    ]
                )
                edges += [(root, roots[probe]) for root in matched]
                roots[np.isin(roots, matched)] = roots[probe]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"]
        )

    task_vectors = tasks.join(vectors.select("node", "shingles", "weights"), "node")
    return task_vectors.groupBy("task").applyInArrow(verify_task, EDGE_SCHEMA)


def _unpack_vectors(
    vectors: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return arrays.unpack(vectors["shingles"], np.uint64)[0], *arrays.unpack(
        vectors["weights"], np.float32
    )
