"""Distributed k-means over a DataFrame of vectors, and user segmentation by latent factors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, lit, xxhash64

from tastegrid.functions.vectors import TIE_DECIMALS, is_nonzero
from tastegrid.kernels import arrays, clusters
from tastegrid.model import FactorModel
from tastegrid.operators.history import DEFAULT_TOP_K
from tastegrid.operators.recommendations import recommend_top_items
from tastegrid.operators.summing import sum_over_partitions
from tastegrid.sources.tables import create_local_dataframe

# Number of distinct vectors sampled per segment to initialize the centroids.
CANDIDATES_PER_SEGMENT = 200

SEGMENT_SCHEMA = "user_id bigint, segment int, n_members bigint, distance double, item_ids array<bigint>"


class Clusters(NamedTuple):
    """The centroids (``centres``), point counts (``sizes``) and point ``means`` of the clusters. No cluster is empty."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray


def sample_distinct_vectors(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """Return up to ``count`` distinct ``features`` vectors, sampled by hash."""
    sample = (
        points.select("features")
        .distinct()
        .orderBy(xxhash64(lit(seed), "features"))
        .limit(count)
    )
    return arrays.to_matrix(sample.toArrow()["features"])


def fit_kmeans(
    points: DataFrame,
    centroids: np.ndarray,
    max_passes: int,
    max_moving: float = 0.0,
    spares: np.ndarray | None = None,
) -> Clusters:
    """Run Lloyd's algorithm on ``features`` until the fraction of reassigned points is at most ``max_moving``.

    Each pass shuffles only per-cluster sums. Empty clusters are dropped, or reseeded from ``spares`` if given.
    """
    result = None
    for _ in range(max_passes):
        totals = _totals(points, centroids, result.centres if result else centroids)
        sums = totals[:, :-2]
        sizes = totals[:, -2]
        n_reassigned = totals[:, -1].sum()
        if (
            result
            and len(result.centres) == len(centroids)
            and n_reassigned <= max_moving * sizes.sum()
        ):
            break
        non_empty = sizes > 0
        result = Clusters(
            centroids[non_empty],
            sizes[non_empty].astype(np.int64),
            sums[non_empty] / sizes[non_empty, None],
        )
        centroids = (
            result.means
            if spares is None
            else clusters.add_farthest_centroids(result.means, spares, len(centroids))
        )
    return result


def assign_nearest_centroid(
    centroids: np.ndarray, by_direction: bool = False
) -> Column:
    """Return the index of the centroid nearest to each row's ``features``, normalized first if ``by_direction``."""

    @arrow_udf("int")
    def find_nearest(features: pa.Array) -> pa.Array:
        points = arrays.to_matrix(features)
        return pa.array(
            clusters.nearest_centroids(
                clusters.normalize_rows(points) if by_direction else points, centroids
            ).ravel()
        )

    return find_nearest("features")


def segment_users(
    model: FactorModel, n_segments: int = 10, k: int = DEFAULT_TOP_K, seed: int = 42
) -> DataFrame:
    """Return ``(user_id, segment, n_members, distance, item_ids)`` for every user with a nonzero vector.

    Segments are numbered by descending size, with ties broken by lowest user id. There are fewer than ``n_segments``
    only if there are too few distinct vectors. ``distance`` is the Euclidean distance to the segment's mean vector,
    and ``item_ids`` are the top ``k`` items for that mean.
    """
    spark = model.users.sparkSession
    users = model.users.filter(is_nonzero("features")).select("user_id", "features")
    if not len(
        candidates := sample_distinct_vectors(
            users, CANDIDATES_PER_SEGMENT * n_segments, seed
        )
    ):
        return create_local_dataframe(spark, [], SEGMENT_SCHEMA)
    initial_centroids = clusters.add_farthest_centroids(
        clusters.kmeans(candidates, n_segments, seed), candidates, n_segments
    )
    fitted = fit_kmeans(
        users, initial_centroids, max_passes=300, max_moving=0.008, spares=candidates
    )

    members = users.withColumn("cluster", assign_nearest_centroid(fitted.centres))
    min_user_ids = dict(members.groupBy("cluster").agg(F.min("user_id")).collect())
    means = create_local_dataframe(
        spark,
        enumerate(fitted.means.tolist()),
        "user_id bigint, features array<double>",
    )
    top_items = sorted(
        recommend_top_items(
            FactorModel(means, model.items), k, decimals=TIE_DECIMALS
        ).collect()
    )
    segments = [
        (
            cluster,
            segment,
            fitted.sizes[cluster],
            fitted.means[cluster],
            [row.item_id for row in top_items if row.user_id == cluster],
        )
        for segment, cluster in enumerate(
            sorted(
                min_user_ids,
                key=lambda cluster: (-fitted.sizes[cluster], min_user_ids[cluster]),
            ),
            1,
        )
    ]
    schema = "cluster int, segment int, n_members bigint, mean array<double>, item_ids array<bigint>"
    distance = "sqrt(aggregate(zip_with(features, mean, (x, m) -> pow(x - m, 2)), 0d, (s, x) -> s + x)) AS distance"
    enriched = members.join(
        broadcast(create_local_dataframe(spark, segments, schema)), "cluster", "left"
    )
    return enriched.selectExpr("user_id", "segment", "n_members", distance, "item_ids")


def _totals(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> np.ndarray:
    """Return each centroid's vector sum, point count, and number of points reassigned since ``prev_centroids``."""

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        vectors = arrays.to_matrix(batch["features"])
        labels, prev_labels = (
            clusters.nearest_centroids(vectors, c).ravel()
            for c in (centroids, prev_centroids)
        )
        for column, values in enumerate([*vectors.T, None, labels != prev_labels]):
            totals[:, column] += np.bincount(labels, values, len(centroids))

    return sum_over_partitions(
        points.select("features"), (len(centroids), centroids.shape[1] + 2), accumulate
    )
