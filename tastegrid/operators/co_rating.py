"""Exact item-item co-occurrence similarity, without materializing the item pairs in each user's history.

Each user-item pair is assigned to one block. A block receives the *baskets* (distinct rated items) of its pairs'
users, counts its items' co-occurrences with all others in memory, and emits only each item's top neighbours.
A light item has all its pairs in one block. A heavy item (a hot key) is partitioned across all blocks by user; these
emit partial counts, which Spark sums. The block count scales with the catalogue and the cores, not the ratings, so
basket replication does not grow with the table. Item ids and rater counts are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tastegrid.columns import PAIR_COLUMNS
from tastegrid.functions.ratings import filter_valid_ratings
from tastegrid.functions.vectors import TIE_DECIMALS, rounded_sort_key
from tastegrid.kernels import arrays, baskets
from tastegrid.operators.history import DEFAULT_TOP_K
from tastegrid.operators.relational import top_k_per_group
from tastegrid.session import core_count
from tastegrid.sources.workspace import checkpoint_table

# Minimum work, measured in basket entries scanned, that justifies a separate block.
WORK_PER_BLOCK = 30_000_000
PAIRS_PER_SLICE = 500_000

# Number of counters a block holds for its light items; heavy items use at most the same number again.
COUNTS_PER_BLOCK = 32 << 20

BASKET_SCHEMA = ", ".join(
    ["block int", *(f"{name} binary" for name in baskets.PACKED_COLUMNS)]
)
OVERLAP_SCHEMA = "item_id bigint, neighbour_id bigint, n_common bigint, scale double"


def find_co_rated_items(ratings: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return ``(item_id, place, neighbour_id, n_common, similarity)``, ranked by cosine similarity of rater sets."""
    spark = ratings.sparkSession
    cores = core_count(ratings.sparkSession)
    pairs = checkpoint_table(
        filter_valid_ratings(ratings).select(*PAIR_COLUMNS).distinct(), "pairs"
    )
    basket_sizes = pairs.groupBy("user_id").agg(count("*").alias("n"))
    n_pairs, total_work = basket_sizes.selectExpr(
        "coalesce(sum(n), 1)", "coalesce(sum(pow(n, 2)), 1)"
    ).first()
    item_counts = (
        pairs.groupBy(col("item_id").cast("bigint"))
        .count()
        .toArrow()
        .sort_by("item_id")
    )
    layout = _plan_block_layout(
        *map(arrays.numbers, item_counts.columns), total_work, cores
    )
    n_slices = cores * ceil(n_pairs / PAIRS_PER_SLICE / cores)
    n_blocks = layout.n_blocks
    broadcast_layout = spark.sparkContext.broadcast(tuple(layout))

    def partition_baskets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return baskets.partition_baskets(
            pa.Table.from_batches(batches), baskets.ItemLayout(*broadcast_layout.value)
        )

    def count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        block = first_batch["block"][0].as_py()
        return baskets.overlaps(
            block,
            chain([first_batch], batches),
            baskets.ItemLayout(*broadcast_layout.value),
            k,
            TIE_DECIMALS,
        )

    overlaps = (
        pairs.withColumn("slice", expr(f"int(pmod(xxhash64(user_id), {n_slices}))"))
        .repartitionById(n_slices, "slice")
        .groupBy("slice")
        .applyInArrow(partition_baskets, BASKET_SCHEMA)
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(count_overlaps, OVERLAP_SCHEMA)
        .groupBy("item_id", "neighbour_id")
        .agg(
            expr("sum(n_common) AS n_common"),
            expr("sum(n_common) / max(scale) AS similarity"),
        )
    )
    top_neighbours = top_k_per_group(
        overlaps,
        ["item_id"],
        [rounded_sort_key("similarity").desc(), "neighbour_id"],
        k,
    )
    return top_neighbours.select(
        "item_id", "place", "neighbour_id", "n_common", "similarity"
    )


def _plan_block_layout(
    ids: np.ndarray, rater_counts: np.ndarray, total_work: float, cores: int
) -> baskets.ItemLayout:
    """Plan enough blocks to hold the counts. An item is heavy if its estimated work exceeds a quarter of a block's."""
    rows_per_block = max(1, COUNTS_PER_BLOCK // max(1, len(ids)))
    n_blocks = cores * ceil(
        max(len(ids) / rows_per_block, min(total_work / WORK_PER_BLOCK, 2 * cores))
        / cores
    )
    heavy_threshold = (
        max(WORK_PER_BLOCK, total_work / n_blocks) / 4 * rater_counts.sum() / total_work
    )
    n_heavy = min(int((rater_counts > heavy_threshold).sum()), rows_per_block)
    return baskets.ItemLayout(
        ids,
        rater_counts,
        np.argsort(np.argsort(-rater_counts, kind="stable")),
        n_heavy,
        n_blocks,
    )
