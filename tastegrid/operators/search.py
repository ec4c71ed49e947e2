"""Exact inner product search that never materializes the query-by-target score matrix as rows.

Tasks score ``queries(query_id, features)`` against ``targets(target_id, features)`` and emit only a
reduction of the scores: the top k, a full ranking, or the ranks of selected targets. Targets within a size
limit are broadcast. Otherwise they are hash-partitioned into shards, each shard is cogrouped with each
query block, and the per-shard results are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.functions.vectors import (
    TIE_DECIMALS,
    rounded_sort_key,
    dot,
    normalize_vectors,
)
from tastegrid.kernels import arrays, clusters, scores
from tastegrid.kernels.scores import MatrixIndices, Targets
from tastegrid.operators.relational import cogroup, first_per_group, top_k_per_group
from tastegrid.session import get_task_count
from tastegrid.sources.workspace import checkpoint

# Per-task limits on target and query vectors; both amount to 100,000 vectors at rank 75.
MAX_TARGET_BYTES = 64 << 20
MAX_QUERIES = 100_000

MATCH_SCHEMA = "query_id bigint, place int, target_id bigint, score double"

# Yields batches of result columns for a batch of queries and a set of targets.
Reducer = Callable[[pa.Table, Targets], Iterator[Sequence[np.ndarray | pa.Array]]]


def estimate_target_bytes(rank: int) -> int:
    """Estimate the task memory needed per target: its vector as doubles, its id and a few scores."""
    return 8 * rank + 64


def max_targets_per_task(rank: int) -> int:
    """Return the number of targets of the given rank that fit in one task."""
    return max(1, MAX_TARGET_BYTES // estimate_target_bytes(rank))


def to_pyarrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to a PyArrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def as_queries(vectors: DataFrame, id_col: str) -> DataFrame:
    """Project ``vectors`` to the query schema ``(query_id, features)``."""
    return vectors.selectExpr(f"bigint({id_col}) AS query_id", "features")


def as_targets(vectors: DataFrame, id_col: str) -> DataFrame:
    """Project ``vectors`` to the target schema ``(target_id, features)``."""
    return vectors.selectExpr(f"bigint({id_col}) AS target_id", "features")


class ExactSearch:
    """Brute-force search over ``targets``. Ties are broken by the lower id.

    ``excluded`` and ``requested`` hold ``(query_id, target_id)`` pairs and may contain duplicates or unknown ids.
    """

    def __init__(self, targets: DataFrame):
        self._targets = targets
        self._ids = targets.select("target_id")
        first_row = targets.selectExpr("size(features)").first()
        max_targets = max_targets_per_task(first_row[0] if first_row else 0)
        head = targets.limit(max_targets + 1).toArrow()
        self._sharded = len(head) > max_targets
        if self._sharded:
            self._n_shards = ceil(targets.count() / max_targets)
        else:
            self._ids = F.broadcast(self._ids)
            self._broadcast = targets.sparkSession.sparkContext.broadcast(
                tuple(Targets.of(head))
            )

    def best_targets(
        self,
        queries: DataFrame,
        k: int,
        excluded: DataFrame | None = None,
        decimals: int | None = None,
    ) -> DataFrame:
        """Return each query's top ``k`` as ``(query_id, place, target_id, score)``, compared to ``decimals`` places."""
        matches = self._reduce(
            queries, make_top_k_reducer(k, decimals), MATCH_SCHEMA, excluded
        )
        return merge_matches(matches, k, decimals) if self._sharded else matches

    def best_with_reasons(
        self, queries: DataFrame, k: int, excluded: DataFrame, liked: DataFrame
    ) -> DataFrame:
        """Return each query's top ``k`` targets as ``(query_id, place, target_id, reason_id, similarity)``.

        ``reason_id`` is the query's ``liked`` target with the highest cosine ``similarity`` to the match. Both are
        null if no similarity is defined. Unknown targets are dropped from ``liked`` first, which bounds the likes
        per query by the number of targets.
        """
        if self._sharded:
            return self._joined_reasons(self.best_targets(queries, k, excluded), liked)

        def reducer(batch: pa.Table, targets: Targets):
            unit_vectors = clusters.normalize_rows(targets.vectors)
            liked_indices = targets.named_by(batch, "liked")
            for offset, score_chunk in _iter_score_chunks(batch, targets):
                indices, ranks = scores.select_top_k(score_chunk, k)
                top_indices = MatrixIndices(offset + indices.rows, indices.columns)
                nearest, cosines = scores.find_most_similar(
                    unit_vectors, top_indices, liked_indices, TIE_DECIMALS
                )
                reason_arrays = (
                    pa.array(values, mask=nearest < 0)
                    for values in (targets.ids[nearest], cosines)
                )
                yield _get_query_ids(batch)[top_indices.rows], ranks, targets.ids[
                    top_indices.columns
                ], *reason_arrays

        schema = "query_id bigint, place int, target_id bigint, reason_id bigint, similarity double"
        return self._reduce(
            queries,
            reducer,
            schema,
            excluded,
            self._lists(liked, "target_id", "liked"),
            "left",
        )

    def best_queries(
        self, queries: DataFrame, k: int, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return each target's top ``k`` queries as ``(target_id, place, query_id, score)``."""

        def reducer(batch: pa.Table, targets: Targets):
            batch = batch.sort_by("query_id")
            candidates = Targets.of(batch, "query_id")
            for offset, score_chunk in scores.iter_score_batches(
                targets.vectors,
                candidates,
                targets.named_by(batch, "excluded").transposed(),
            ):
                indices, _ = scores.select_top_k(score_chunk, k)
                yield targets.ids[offset + indices.rows], candidates.ids[
                    indices.columns
                ], score_chunk[indices]

        matches = self._reduce(
            queries,
            reducer,
            "target_id bigint, query_id bigint, score double",
            excluded,
        )
        top_matches = top_k_per_group(
            matches, ["target_id"], [desc("score"), "query_id"], k
        )
        return top_matches.select("target_id", "place", "query_id", "score")

    def rankings(self, queries: DataFrame) -> DataFrame:
        """Return ``(query_id, target_ids)`` with all targets sorted by descending score."""
        is_sharded = self._sharded

        def reducer(batch: pa.Table, targets: Targets):
            for offset, score_chunk in _iter_score_chunks(batch, targets):
                order = scores.argsort_descending(score_chunk)
                ranked = [targets.ids[order]]
                if is_sharded:
                    ranked.append(np.take_along_axis(-score_chunk, order, axis=1))
                yield _get_query_ids(batch)[offset : offset + len(score_chunk)], *map(
                    arrays.from_matrix, ranked
                )

        schema = "query_id bigint, target_ids array<bigint>"
        if not is_sharded:
            return self._reduce(queries, reducer, schema)
        merge_expr = "sort_array(flatten(collect_list(arrays_zip(costs, target_ids)))).target_ids AS target_ids"
        return (
            self._reduce(queries, reducer, f"{schema}, costs array<double>")
            .groupBy("query_id")
            .agg(expr(merge_expr))
        )

    def score_ranges(self, queries: DataFrame) -> DataFrame:
        """Compute ``n_targets``, ``min_score``, ``mean_score`` and ``max_score`` for each query."""

        def reducer(batch: pa.Table, targets: Targets):
            for offset, score_chunk in _iter_score_chunks(batch, targets):
                ids = _get_query_ids(batch)[offset : offset + len(score_chunk)]
                n_targets = np.full(len(score_chunk), len(targets.ids))
                yield ids, n_targets, score_chunk.min(axis=1), score_chunk.sum(
                    axis=1
                ), score_chunk.max(axis=1)

        partials = self._reduce(
            queries,
            reducer,
            "query_id bigint, n bigint, low double, total double, high double",
        )
        return partials.groupBy("query_id").agg(
            F.sum("n").alias("n_targets"),
            F.min("low").alias("min_score"),
            (F.sum("total") / F.sum("n")).alias("mean_score"),
            F.max("high").alias("max_score"),
        )

    def places(
        self,
        queries: DataFrame,
        requested: DataFrame,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Return each requested target's rank in its query's full ranking as ``(query_id, target_id, place)``.

        The rank is one plus the number of higher-ranked targets, summed across shards.
        It is null for an unknown or excluded target.
        """
        is_sharded = self._sharded

        def reducer(batch: pa.Table, targets: Targets):
            ids, sizes = arrays.from_lists(batch["wanted"])
            rows = arrays.run_ids(sizes)
            columns = np.searchsorted(targets.ids, ids)
            in_shard = targets.ids.take(columns, mode="clip") == ids
            pair_scores = (
                np.array(arrays.from_lists(batch["wanted_scores"])[0])
                if is_sharded
                else np.empty(len(ids))
            )
            for offset, score_chunk in _iter_score_chunks(batch, targets):
                span = slice(
                    *np.searchsorted(rows, [offset, offset + len(score_chunk)])
                )
                indices = MatrixIndices(rows[span] - offset, columns[span])
                is_local = in_shard[span]
                pair_scores[span][is_local] = score_chunk[
                    indices.rows[is_local], indices.columns[is_local]
                ]
                n_above = scores.count_ranked_above(
                    score_chunk, indices, pair_scores[span], is_local
                )
                yield _get_query_ids(batch)[rows[span]], ids[span], pa.array(
                    n_above, mask=pair_scores[span] == -np.inf
                )

        if is_sharded:
            # Each shard computes a count for every requested target, so it needs the scores of those in other shards.
            scored = requested.join(queries, "query_id").join(
                self._targets.toDF("target_id", "other"), "target_id"
            )
            scored = scored.select(
                "query_id", "target_id", dot("features", "other").alias("score")
            )
            target_lists = self._lists(scored, struct("target_id", "score"), "scored")
            target_lists = target_lists.selectExpr(
                "query_id",
                "scored.target_id AS wanted",
                "scored.score AS wanted_scores",
            )
        else:
            target_lists = self._lists(requested, "target_id", "wanted")
        counts = self._reduce(
            queries,
            reducer,
            "query_id bigint, target_id bigint, ahead bigint",
            excluded,
            target_lists,
        )
        if is_sharded:
            total_expr = "if(count(ahead) = count(*), sum(ahead), NULL) AS ahead"
            counts = counts.groupBy("query_id", "target_id").agg(expr(total_expr))

        unknown = (
            requested.join(self._ids, "target_id", "left_anti")
            .distinct()
            .join(queries, "query_id", "left_semi")
        )
        ranked = counts.selectExpr("query_id", "target_id", "ahead + 1 AS place")
        return ranked.unionByName(unknown, allowMissingColumns=True)

    def _joined_reasons(self, matches: DataFrame, liked: DataFrame) -> DataFrame:
        matches = checkpoint(matches.drop("score"))
        unit_vectors = normalize_vectors(self._targets)
        liked = (
            liked.distinct()
            .join(unit_vectors, "target_id")
            .toDF("reason_id", "query_id", "other")
        )
        pairs = liked.join(matches, "query_id").join(unit_vectors, "target_id")
        pairs = pairs.select(
            "query_id",
            "place",
            "reason_id",
            dot("features", "other").alias("similarity"),
        )
        reasons = first_per_group(
            pairs,
            ["query_id", "place"],
            [rounded_sort_key("similarity").desc(), "reason_id"],
        )
        return matches.join(reasons, ["query_id", "place"], "left")

    def _shard(self) -> Column:
        return expr(f"pmod(xxhash64(target_id), {self._n_shards}) AS shard")

    def _lists(self, pairs: DataFrame, element: Column | str, name: str) -> DataFrame:
        """Collect the distinct known targets in ``pairs`` per query and shard, so no list exceeds the shard size."""
        known_pairs = pairs.join(self._ids, "target_id", "left_semi")
        keys = [self._shard()] if self._sharded else []
        # A sort-merge join preserves the query partitioning, which is sized for the scoring step.
        return (
            known_pairs.groupBy("query_id", *keys)
            .agg(collect_set(element).alias(name))
            .hint("merge")
        )

    def _reduce(
        self,
        queries: DataFrame,
        reducer: Reducer,
        schema: str,
        excluded: DataFrame | None = None,
        side_input: DataFrame | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Apply ``reducer`` to each query-target pair once, or once per row of the query's join with ``side_input``."""
        rows = queries.repartition(get_task_count(queries.sparkSession), "query_id")
        if side_input is not None:
            rows = rows.join(side_input, "query_id", how)
        exclusion_lists = (
            None if excluded is None else self._lists(excluded, "target_id", "excluded")
        )
        if self._sharded:
            return self._reduce_by_shard(
                rows, queries.count(), exclusion_lists, reducer, schema
            )
        return self._reduce_by_broadcast(rows, exclusion_lists, reducer, schema)

    def _reduce_by_broadcast(
        self,
        rows: DataFrame,
        exclusion_lists: DataFrame | None,
        reducer: Reducer,
        schema: str,
    ) -> DataFrame:
        broadcast = self._broadcast
        arrow_schema = to_pyarrow_schema(schema)

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            targets = Targets(*broadcast.value)
            for chunk in arrays.iter_small_chunks(batches):
                for offset in range(0, len(chunk), MAX_QUERIES):
                    yield from run_reducer(
                        reducer, chunk.slice(offset, MAX_QUERIES), targets, arrow_schema
                    )

        if exclusion_lists is not None:
            rows = rows.join(exclusion_lists, "query_id", "left")
        return rows.mapInArrow(reduce_partition, schema)

    def _reduce_by_shard(
        self,
        rows: DataFrame,
        n_queries: int,
        exclusion_lists: DataFrame | None,
        reducer: Reducer,
        schema: str,
    ) -> DataFrame:
        n_blocks = max(
            ceil(get_task_count(rows.sparkSession) / self._n_shards),
            ceil(n_queries / MAX_QUERIES),
        )
        explode_shards_expr = f"explode(sequence(0L, {self._n_shards - 1})) AS shard"
        rows = rows.selectExpr(
            "*", explode_shards_expr, f"pmod(xxhash64(query_id), {n_blocks}) AS block"
        )
        if exclusion_lists is not None:
            rows = rows.join(exclusion_lists, ["query_id", "shard"], "left")
        targets = self._targets.select(
            "*", self._shard(), expr(f"explode(sequence(0L, {n_blocks - 1})) AS block")
        )
        return reduce_cogroups(rows, targets, ["shard", "block"], reducer, schema)


def reduce_cogroups(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    reducer: Reducer,
    schema: str,
) -> DataFrame:
    """Apply ``reducer`` to queries and targets cogrouped by ``keys``. The caller must bound the group sizes."""
    arrow_schema = to_pyarrow_schema(schema)

    def reduce_group(query_group: pa.Table, target_group: pa.Table) -> pa.Table:
        batches = run_reducer(
            reducer, query_group, Targets.of(target_group), arrow_schema
        )
        return pa.Table.from_batches(batches, arrow_schema)

    return cogroup(queries, targets, keys).applyInArrow(reduce_group, schema)


def make_top_k_reducer(k: int, decimals: int | None = None) -> Reducer:
    """Build a reducer that keeps each query's top ``k`` targets, using its optional ``floor`` as a minimum score."""

    def reducer(batch: pa.Table, targets: Targets):
        min_scores = np.full(len(batch), scores.LOWEST_SCORE)
        if "floor" in batch.column_names:
            min_scores = np.fmax(min_scores, arrays.numbers(batch["floor"]))
        for offset, score_chunk in _iter_score_chunks(batch, targets):
            indices, ranks = scores.select_top_k(
                score_chunk, k, decimals, min_scores[offset : offset + len(score_chunk)]
            )
            yield _get_query_ids(batch)[offset + indices.rows], ranks, targets.ids[
                indices.columns
            ], score_chunk[indices]

    return reducer


def merge_matches(matches: DataFrame, k: int, decimals: int | None = None) -> DataFrame:
    """Merge matches from separate target groups into each query's overall top ``k``."""
    sort_key = col("score") if decimals is None else rounded_sort_key("score", decimals)
    return top_k_per_group(matches, ["query_id"], [sort_key.desc(), "target_id"], k)


def run_reducer(
    reducer: Reducer, queries: pa.Table, targets: Targets, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the output of ``reducer`` as record batches, or nothing if either input is empty."""
    if len(queries) and len(targets.ids):
        for columns in reducer(queries.combine_chunks(), targets):
            yield pa.record_batch(list(columns), schema)


def _iter_score_chunks(
    queries: pa.Table, targets: Targets
) -> Iterator[tuple[int, np.ndarray]]:
    return scores.iter_score_batches(
        arrays.to_matrix(queries["features"]),
        targets,
        targets.named_by(queries, "excluded"),
    )


def _get_query_ids(queries: pa.Table) -> np.ndarray:
    return arrays.numbers(queries["query_id"])
