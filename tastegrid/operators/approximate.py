"""Approximate nearest neighbour search: cluster users into cells and search only the candidates near each user's cell.

Scores are always exact; only candidate selection is approximate. The search breadth is not a fixed setting:
it is calibrated against exact results on a sample to reach the requested ``recall`` on the input data.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tastegrid.functions.hashing import draw
from tastegrid.functions.vectors import is_nonzero, normalize_vectors
from tastegrid.kernels import arrays, clusters
from tastegrid.kernels.scores import Targets
from tastegrid.model import FactorModel
from tastegrid.operators import clustering, search
from tastegrid.operators.history import DEFAULT_TOP_K
from tastegrid.operators.recommendations import (
    RECOMMENDATION_COLUMNS,
    build_item_search,
)
from tastegrid.operators.relational import int_array_literal
from tastegrid.session import get_task_count
from tastegrid.sources.tables import create_local_dataframe
from tastegrid.sources.workspace import checkpoint

# The target cell size is this factor times the square root of the user count. With a fixed cell size, assigning
# users to cells would become the quadratic step.
CELL_SIZE_FACTOR = 4

SAMPLE_PER_CELL = 64
KMEANS_PASSES = 4

# Number of users whose exact neighbours are computed to calibrate how many cells a search must probe.
N_CALIBRATION_USERS = 300


def nearest_users(
    users: DataFrame, k: int = DEFAULT_TOP_K, recall: float = 0.9, seed: int = 42
) -> DataFrame:
    """Return ``(user_id, place, neighbour_id, similarity)`` by cosine similarity, excluding all-zero user vectors.

    Each user's own cell is searched first. Its ``k``-th best score is the minimum score for the other cells,
    which keeps their output small.
    """
    columns = ["user_id", "place", "neighbour_id", "similarity"]
    queries = search.as_queries(users, "user_id").filter(is_nonzero("features"))
    sample, cells = _fit_cells(queries, seed)
    if cells is None:
        return create_local_dataframe(users.sparkSession, [], search.MATCH_SCHEMA).toDF(
            *columns
        )
    n_probes = _estimate_n_probes(queries, sample, cells, k, recall)
    queries = queries.repartition(get_task_count(users.sparkSession), "query_id")
    assigned = checkpoint(_assign_probe_cells(queries, cells.centres, n_probes))

    # Ties are broken by lowest id, so only the first k + 1 users with the same vector can be selected.
    primary_probes = assigned.selectExpr(
        "query_id", "features", "cells[0] AS cell", "n_earlier"
    )
    targets = primary_probes.filter(f"n_earlier <= {k}").withColumnRenamed(
        "query_id", "target_id"
    )
    primary_matches = checkpoint(_search_cells(primary_probes, targets, cells, k + 1))
    min_scores = (
        primary_matches.filter(f"place = {k + 1}")
        .groupBy("query_id")
        .agg(F.max("score").alias("floor"))
    )
    secondary_probes = assigned.join(min_scores, "query_id", "left").selectExpr(
        "query_id", "features", "floor", f"explode(slice(cells, 2, {n_probes})) AS cell"
    )
    matches = primary_matches.filter("query_id != target_id").unionByName(
        _search_cells(secondary_probes, targets, cells, k)
    )
    return search.merge_matches(matches, k).toDF(*columns)


def top_items(
    model: FactorModel, k: int = DEFAULT_TOP_K, recall: float = 0.97, seed: int = 42
) -> DataFrame:
    """Return ``(user_id, place, item_id, score)`` using per-cell shortlists of the sampled users' top items.

    The shortlist depth grows until leave-one-out recall on the sampled users' exact top items reaches ``recall``.
    If the shortlists are small enough to broadcast, users are never shuffled.
    """
    exact_search, queries = build_item_search(model)
    sample, cells = _fit_cells(queries, seed)
    if cells is None:
        return exact_search.best_targets(queries, k).toDF(*RECOMMENDATION_COLUMNS)
    assignments = sample.select(
        "query_id", clustering.assign_nearest_centroid(cells.centres).alias("cell")
    )
    depth = 4 * k
    while True:
        shortlists = checkpoint(
            exact_search.best_targets(sample, depth)
            .join(assignments, "query_id")
            .groupBy("cell", "target_id")
            .agg(
                expr("count(*) AS n"),
                expr(f"count_if(place <= {k}) AS n_top"),
                expr("max(place) AS last"),
            )
        )
        metrics = (
            "sum(if(n > 1, n_top, 0)) / sum(n_top)",
            "max(last)",
            "count(*)",
            "count(DISTINCT target_id)",
        )
        estimated_recall, max_place, n_entries, n_items = shortlists.selectExpr(
            *metrics
        ).first()
        if max_place != depth or estimated_recall >= recall:
            break
        depth *= 3

    shortlists = shortlists.select("cell", "target_id")
    items = search.as_targets(model.items, "item_id")
    if (
        n_items * search.estimate_target_bytes(cells.centres.shape[1]) + 4 * n_entries
        <= search.MAX_TARGET_BYTES
    ):
        candidates = (
            shortlists.groupBy("target_id")
            .agg(collect_list("cell").alias("cells"))
            .join(items, "target_id")
        )
        return _search_shortlists(queries, candidates.toArrow(), cells.centres, k).toDF(
            *RECOMMENDATION_COLUMNS
        )
    probes = queries.withColumn(
        "cell", clustering.assign_nearest_centroid(cells.centres, by_direction=True)
    )
    matches = _search_cells(probes, shortlists.join(items, "target_id"), cells, k)
    return search.merge_matches(matches, k).toDF(*RECOMMENDATION_COLUMNS)


def _fit_cells(
    queries: DataFrame, seed: int
) -> tuple[DataFrame, clustering.Clusters | None]:
    """Return a sample of distinct unit vectors and its k-means clusters (``None`` if all vectors are zero)."""
    if not (n_queries := queries.filter(is_nonzero("features")).count()):
        return queries, None
    n_cells = ceil(sqrt(n_queries) / CELL_SIZE_FACTOR)
    normalized = normalize_vectors(
        queries.filter(draw("query_id", seed) <= n_cells * SAMPLE_PER_CELL / n_queries)
    )
    sample = checkpoint(
        normalized.groupBy("features").agg(F.min("query_id").alias("query_id"))
    )
    return sample, clustering.fit_kmeans(
        sample, clustering.sample_distinct_vectors(sample, n_cells, seed), KMEANS_PASSES
    )


def _estimate_n_probes(
    queries: DataFrame,
    sample: DataFrame,
    cells: clustering.Clusters,
    k: int,
    recall: float,
) -> int:
    """Estimate how many cells to probe to reach ``recall`` and guarantee at least ``k`` other users as candidates."""
    calibration_users = search.as_targets(
        sample.orderBy(xxhash64("query_id")).limit(N_CALIBRATION_USERS), "query_id"
    )
    exact = (
        search.ExactSearch(calibration_users)
        .best_queries(normalize_vectors(queries), k + 1)
        .filter("query_id != target_id")
    )
    pairs = (
        exact.join(calibration_users.toDF("target_id", "own"), "target_id")
        .join(queries, "query_id")
        .toArrow()
    )
    if not len(pairs):
        return 1
    user_vectors, neighbour_vectors = (
        clusters.normalize_rows(arrays.to_matrix(pairs[name]))
        for name in ("own", "features")
    )
    probe_order = clusters.nearest_centroids(
        user_vectors, cells.centres, len(cells.centres)
    )
    hit_positions = (
        probe_order == clusters.nearest_centroids(neighbour_vectors, cells.centres)
    ).argmax(axis=1)
    min_probes = np.searchsorted(np.cumsum(np.sort(cells.sizes)), k + 1) + 1
    return int(
        min(
            len(cells.centres),
            max(min_probes, np.quantile(hit_positions, recall, method="higher") + 1),
        )
    )


def _assign_probe_cells(
    queries: DataFrame, centroids: np.ndarray, n_probes: int
) -> DataFrame:
    """Return ``query_id``, normalized ``features``, the ``n_probes`` nearest ``cells`` in order, and ``n_earlier``:
    a lower bound on the number of queries with a lower id and the same normalized vector.
    """

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches):
            chunk = chunk.sort_by("query_id")
            unit_vectors = clusters.normalize_rows(arrays.to_matrix(chunk["features"]))
            first_indices = arrays.first_occurrence_indices(unit_vectors)
            n_earlier = np.empty(len(chunk), np.int64)
            n_earlier[np.argsort(first_indices, kind="stable")] = arrays.concat_ranges(
                0, np.bincount(first_indices)
            )
            columns = {
                "query_id": chunk["query_id"],
                "features": arrays.from_matrix(unit_vectors),
                "cells": arrays.from_matrix(
                    clusters.nearest_centroids(unit_vectors, centroids, n_probes)
                ),
                "n_earlier": n_earlier,
            }
            yield from pa.table(columns).to_batches()

    schema = (
        "query_id bigint, features array<double>, cells array<int>, n_earlier bigint"
    )
    return queries.mapInArrow(assign_cells, schema)


def _search_cells(
    probes: DataFrame, targets: DataFrame, cells: clustering.Clusters, k: int
) -> DataFrame:
    """Return the top ``k`` targets for each probe in every shard of its ``cell``.

    Skewed cells are salted: probes are split into parts and targets into shards, bounding the number of each per task.
    """
    tagged = probes.selectExpr("cell", "1 AS visit", "0 AS target").union(
        targets.selectExpr("cell", "0", "1")
    )
    counts = np.ones((len(cells.centres), 2), np.int64)
    for cell, *sizes in tagged.groupBy("cell").sum("visit", "target").collect():
        counts[cell] = np.maximum(sizes, 1)
    n_splits = -(
        -counts
        // [search.MAX_QUERIES, search.max_targets_per_task(cells.centres.shape[1])]
    )
    n_parts, n_shards = (
        int_array_literal(column)[col("cell")] for column in n_splits.T
    )

    probes = probes.withColumn("part", pmod(xxhash64("query_id"), n_parts))
    probes = probes.withColumn("shard", explode(sequence(lit(0), n_shards - 1)))
    targets = targets.withColumn("shard", pmod(xxhash64("target_id"), n_shards))
    targets = targets.withColumn("part", explode(sequence(lit(0), n_parts - 1)))
    return search.reduce_cogroups(
        probes,
        targets,
        ["cell", "part", "shard"],
        search.make_top_k_reducer(k),
        search.MATCH_SCHEMA,
    )


def _search_shortlists(
    queries: DataFrame, candidates: pa.Table, centroids: np.ndarray, k: int
) -> DataFrame:
    """Assign each query to a cell and return its top ``k`` of that cell's ``candidates(target_id, features, cells)``."""
    broadcast = queries.sparkSession.sparkContext.broadcast(candidates.combine_chunks())
    reducer = search.make_top_k_reducer(k)
    schema = search.to_pyarrow_schema(search.MATCH_SCHEMA)

    def assign_and_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, (cells, sizes) = broadcast.value.drop_columns(
            "cells"
        ), arrays.from_lists(broadcast.value["cells"])
        order = np.argsort(cells)
        shortlists = np.split(
            arrays.run_ids(sizes)[order],
            np.searchsorted(cells[order], range(1, len(centroids))),
        )
        for chunk in arrays.iter_chunks(batches):
            query_cells = clusters.nearest_centroids(
                clusters.normalize_rows(arrays.to_matrix(chunk["features"])), centroids
            ).ravel()
            chunk = chunk.take(np.argsort(query_cells))
            query_cells = np.sort(query_cells)
            for offset, size in zip(*arrays.runs(query_cells)):
                targets = Targets.of(items.take(shortlists[query_cells[offset]]))
                yield from search.run_reducer(
                    reducer, chunk.slice(offset, size), targets, schema
                )

    return queries.mapInArrow(assign_and_score, search.MATCH_SCHEMA)
