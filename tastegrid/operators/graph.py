"""K-core filtering and connected components on the bipartite user-item rating graph."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tastegrid.columns import PAIR_COLUMNS
from tastegrid.functions.ratings import filter_valid_ratings
from tastegrid.kernels import arrays
from tastegrid.operators.relational import join_aggregate
from tastegrid.sources.workspace import RollingCheckpoint, checkpoint, checkpoint_table

# The graph is contracted until at most this many edges remain (16 MB); a single task then labels the rest.
MAX_FINAL_LINKS = 1_000_000

# Real data converges within this many passes. After that, cascading removals are also propagated within tasks.
SIMPLE_PRUNING_PASSES = 3
CASCADE_DEGREE_MARGIN = 10

EDGE_SCHEMA = "node bigint, root bigint"


def filter_k_core(
    ratings: DataFrame, min_items: int = 5, min_users: int = 5
) -> DataFrame:
    """Return the valid ratings in the largest subgraph where every user and item has enough distinct neighbours.

    Removing a user can drop an item below its minimum degree, and vice versa, so pruning repeats until convergence.
    """
    with RollingCheckpoint(ratings.sparkSession, "core") as truncate_lineage:
        pairs = filter_valid_ratings(ratings).select(*PAIR_COLUMNS).distinct()
        for n_passes in count(1):
            pairs = truncate_lineage(pairs)
            users = pairs.groupBy("user_id").agg(
                expr(f"count(*) - {min_items} AS user_spare")
            )
            pairs = join_aggregate(pairs, users.filter("user_spare >= 0"), "user_id")
            items = pairs.groupBy("item_id").agg(
                expr(f"count(*) - {min_users} AS item_spare")
            )
            items = checkpoint_table(items, "core-items")
            items_to_remove = items.filter("item_spare < 0").select("item_id")
            if items_to_remove.isEmpty():
                break
            if n_passes >= SIMPLE_PRUNING_PASSES:
                items_to_remove = items_to_remove.unionByName(
                    _find_cascading_removals(pairs.join(items, "item_id"))
                )
            pairs = pairs.join(items_to_remove, "item_id", "left_anti").select(
                *PAIR_COLUMNS
            )
        users = checkpoint_table(users.filter("user_spare >= 0"), "core-users")
    core = (
        filter_valid_ratings(ratings)
        .join(items, "item_id", "left_semi")
        .join(users, "user_id", "left_semi")
    )
    return core.select(*ratings.columns)


def _find_cascading_removals(pairs: DataFrame) -> DataFrame:
    """Find items that later passes would prune by propagating removals among nodes near their minimum degree.

    A task may miss removals that depend on pairs it does not see, but it never produces false positives.
    """

    def propagate_removals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches):
            (_, user_idx), (item_ids, item_idx) = (
                arrays.factorize(arrays.numbers(chunk[key])) for key in PAIR_COLUMNS
            )
            endpoints = np.stack([item_idx, len(item_ids) + user_idx])
            degree_margin = np.empty(endpoints.max() + 1, np.int64)
            degree_margin[endpoints] = [
                arrays.numbers(chunk[name]) for name in ("item_spare", "user_spare")
            ]
            while (is_removed := (degree_margin[endpoints] < 0).any(axis=0)).any():
                np.subtract.at(degree_margin, endpoints[:, is_removed], 1)
                endpoints = endpoints[:, ~is_removed]
            yield pa.record_batch(
                {"item_id": item_ids[degree_margin[: len(item_ids)] < 0]}
            )

    low_degree_pairs = pairs.filter(
        f"greatest(user_spare, item_spare) <= {CASCADE_DEGREE_MARGIN}"
    )
    return low_degree_pairs.hint("rebalance").mapInArrow(
        propagate_removals, "item_id bigint"
    )


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return ``(component_id, n_users, n_items, n_ratings)`` per component, identified by its lowest item id.

    Each user is first contracted into their item with the lowest id, which leaves an item-only graph.
    """
    ratings = filter_valid_ratings(ratings)
    user_roots = ratings.groupBy("user_id").agg(
        F.min("item_id").alias("root"), F.count("*").alias("n")
    )
    user_roots = checkpoint_table(user_roots, "roots")
    labels = label_components(
        ratings.join(user_roots, "user_id").selectExpr("item_id AS node", "root")
    )
    root_counts = user_roots.groupBy(col("root").alias("node")).agg(
        F.count("*").alias("users"), F.sum("n").alias("n")
    )
    return (
        labels.join(root_counts, "node", "left")
        .groupBy("root")
        .agg(
            F.min("node").alias("component_id"),
            F.sum("users").alias("n_users"),
            F.count("*").alias("n_items"),
            F.sum("n").alias("n_ratings"),
        )
        .drop("root")
    )


def label_components(links: DataFrame) -> DataFrame:
    """Return one row per node of the edge list ``links(node, root)``, with ``root`` identifying its component.

    Each task first reduces its edges to one per node. While too many remain, every node is contracted into
    a random neighbour, which shrinks even a long chain by a constant factor (Boegeholz et al., 2020).
    """
    links, contractions = _compress_paths(links), []
    while links.count() > MAX_FINAL_LINKS:
        adjacency = links.selectExpr(
            "stack(3, node, root, root, node, node, node) AS (node, other)"
        )
        leaders = adjacency.groupBy("node").agg(
            expr(f"min_by(other, xxhash64(other, {len(contractions)})) AS leader")
        )
        contractions.append(checkpoint_table(leaders, "leaders"))
        merged = links.join(contractions[-1], "node").join(
            contractions[-1].toDF("root", "root_leader"), "root"
        )
        links = _compress_paths(
            merged.filter("leader != root_leader").selectExpr(
                "leader AS node", "root_leader AS root"
            )
        )

    labels = links.groupBy().applyInArrow(_stars, EDGE_SCHEMA)
    for leaders in reversed(contractions):
        leader_labels = leaders.join(labels.toDF("leader", "root"), "leader", "left")
        labels = leader_labels.selectExpr("node", "coalesce(root, leader) AS root")
    return labels


def _compress_paths(links: DataFrame) -> DataFrame:
    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_small_chunks(batches):
            yield from _stars(chunk).to_batches()

    # Checkpoint before shuffling: a retried task may emit different edges, and mixing attempts would be incorrect.
    return checkpoint(links.mapInArrow(compress_partition, EDGE_SCHEMA)).distinct()


def _stars(links: pa.Table) -> pa.Table:
    """Map every node directly to the lowest node id in its connected component within ``links``."""
    nodes, endpoints = arrays.factorize(
        np.concatenate([arrays.numbers(column) for column in links.columns])
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "root": nodes[parent]})
