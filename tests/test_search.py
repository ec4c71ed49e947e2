"""Tests comparing exact and approximate vector search with brute-force results."""

import numpy as np
import pytest

from tastegrid.model import FactorModel
from tastegrid.operators import approximate, clustering, recommendations, search
from tastegrid.queries import measuring, recommending
from tastegrid.sources.tables import create_local_dataframe
from tests import naive
from tests.compare import assert_same_table, collect_sorted_rows, run_sql
from tests.made_up import TRIPLE_SCHEMA, read_rows, write_tables

REFERENCE_SQL_BY_QUERY = {
    recommending.recommend_unseen: recommending.TOP_UNSEEN_ITEMS_SQL,
    recommending.recommend_users_for_items: recommending.TOP_USERS_SQL,
    recommending.rank_items_per_user: recommending.FULL_RANKINGS_SQL,
    recommending.score_all_items: recommending.SCORE_RANGES_SQL,
    recommending.explain_recommendations: recommending.EXPLANATIONS_SQL,
    recommending.similar_items: recommending.NEAREST_ITEMS_SQL,
    measuring.rated_item_places: measuring.GROUND_TRUTH_RANKS_SQL,
    measuring.holdout_ranking_metrics: measuring.HOLDOUT_RANKING_SQL,
}


def make_model(spark, users: naive.Vectors, items: naive.Vectors) -> FactorModel:
    def make_factors_df(side, vectors):
        rows = [(key, vector.tolist()) for key, vector in vectors.items()]
        return create_local_dataframe(
            spark, rows, f"{side}_id bigint, features array<double>"
        )

    return FactorModel(make_factors_df("user", users), make_factors_df("item", items))


def validate_and_compute_recall(
    rows, queries: naive.Vectors, targets: naive.Vectors, skip_self: bool = False
) -> float:
    """Assert that each query's results are complete, sorted and correctly scored, and return recall@10."""
    ids = np.array(list(targets))
    matrix = np.array(list(targets.values()))
    k = min(10, len(ids) - skip_self)
    assert [row[:2] for row in rows] == [
        (query, rank + 1) for query in sorted(queries) for rank in range(k)
    ]
    n_hits = 0
    for start in range(0, len(rows), k):
        query, entries = rows[start][0], [row[2:] for row in rows[start : start + k]]
        assert entries == sorted(entries, key=lambda entry: (-entry[1], entry[0]))
        assert (
            len({target for target, _ in entries} - ({query} if skip_self else set()))
            == k
        )
        assert all(
            abs(score - queries[query] @ targets[target]) < 1e-9
            for target, score in entries
        )
        threshold = np.sort(
            (matrix @ queries[query])[(ids != query) | (not skip_self)]
        )[-k]
        n_hits += sum(score >= threshold - 1e-9 for _, score in entries)
    return n_hits / len(rows)


def compute_neighbour_recall(rows, users: naive.Vectors) -> float:
    unit_vectors = {
        user: vector / np.linalg.norm(vector)
        for user, vector in users.items()
        if vector.any()
    }
    return validate_and_compute_recall(rows, unit_vectors, unit_vectors, skip_self=True)


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_search_matches_reference_sql_when_targets_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(
        search, "MAX_TARGET_BYTES", 7 * search.estimate_target_bytes(16)
    )
    monkeypatch.setattr(search, "MAX_QUERIES", 15)
    assert_same_table(
        query(spark, awkward_dir).toArrow(),
        run_sql(REFERENCE_SQL_BY_QUERY[query], awkward_dir),
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approximate_queries_meet_recall_thresholds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    users, items = (
        naive.vectors(read_rows(data_dir, name))
        for name in ("user_vectors", "item_vectors")
    )
    assert (
        validate_and_compute_recall(
            collect_sorted_rows(recommending.recommend_approx(spark, data_dir)),
            users,
            items,
        )
        >= 0.95
    )
    assert (
        compute_neighbour_recall(
            collect_sorted_rows(recommending.similar_users_approx(spark, data_dir)),
            users,
        )
        >= 0.85
    )


@pytest.mark.parametrize(
    "n_targets", [10_000, 120], ids=["whole cells", "cells cut on both sides"]
)
def test_approximate_search_handles_random_and_duplicate_vectors(
    spark, monkeypatch, n_targets
):
    monkeypatch.setattr(search, "MAX_QUERIES", 300)
    monkeypatch.setattr(
        search, "MAX_TARGET_BYTES", n_targets * search.estimate_target_bytes(16)
    )
    rng = np.random.default_rng(2)
    users, items = (dict(enumerate(rng.normal(size=(n, 16)))) for n in (3000, 2000))
    users |= dict.fromkeys(range(0, 3000, 3), users[0])
    model = make_model(spark, users, items)
    assert (
        validate_and_compute_recall(
            collect_sorted_rows(approximate.top_items(model)), users, items
        )
        >= 0.95
    )
    assert (
        compute_neighbour_recall(
            collect_sorted_rows(approximate.nearest_users(model.users)), users
        )
        >= 0.85
    )


def test_approximate_search_returns_all_targets_when_fewer_than_k(spark):
    users = {
        1: np.array([1.0, 0]),
        2: np.array([1.0, 0]),
        3: np.array([-1.0, 1]),
        4: np.zeros(2),
    }
    model = make_model(spark, users, users)
    assert (
        validate_and_compute_recall(
            collect_sorted_rows(approximate.top_items(model)), users, users
        )
        == 1
    )
    assert (
        compute_neighbour_recall(
            collect_sorted_rows(approximate.nearest_users(model.users)), users
        )
        == 1
    )
    assert approximate.nearest_users(model.users.filter("user_id > 2")).isEmpty()
    assert approximate.top_items(
        FactorModel(model.users, model.items.limit(0))
    ).isEmpty()


@pytest.mark.parametrize("rank", [20, 75])
def test_scoring_uses_all_dimensions_of_stored_vectors(spark, tmp_path, rank):
    vectors = {
        "user_vectors": [(1, [1.0] * rank)],
        "item_vectors": [(2, list(range(rank)))],
    }
    data_dir = write_tables(tmp_path, vectors | {"ratings": [(1, 2, 3.0, None)]})
    predicted = measuring.join_actual_predicted(spark, data_dir).first().prediction
    assert (
        predicted
        == recommending.score_all_items(spark, data_dir).first().max_score
        == sum(range(rank))
    )


@pytest.mark.parametrize("user_rank, item_rank", [(17, 16), (16, 17), (76, 75)])
def test_scoring_rejects_mismatched_vector_lengths(spark, user_rank, item_rank):
    model = make_model(spark, {1: np.ones(user_rank)}, {2: np.ones(item_rank)})
    pair = create_local_dataframe(spark, [(1, 2, 3.0)], TRIPLE_SCHEMA)
    for scores in (
        model.predict(pair),
        recommendations.recommend_top_items_for_user(model, 1),
    ):
        with pytest.raises(Exception, match="lengths disagree"):
            scores.collect()


def test_explanations_filter_hot_user_likes_to_model_items(spark):
    items = {
        1: np.array([1.0, 0]),
        2: np.array([0.0, 1]),
        3: np.array([3.0, 4]),
        4: np.zeros(2),
    }
    model = make_model(spark, {7: np.array([1.0, 1])}, items)
    ratings = spark.range(300_000).selectExpr(
        "7L AS user_id", "id % 100000 AS item_id", "5d AS rating"
    )
    ratings = ratings.filter("item_id != 3")
    assert collect_sorted_rows(
        recommendations.recommend_with_explanations(model, ratings)
    ) == [(7, 1, 3, 2, pytest.approx(0.8))]
    likes = recommendations.build_item_search(model)[0]._lists(
        recommendations.to_search_pairs(ratings), "target_id", "liked"
    )
    assert [sorted(row.liked) for row in likes.collect()] == [[1, 2, 4]]


def assert_valid_segments(rows, users: naive.Vectors, items: naive.Vectors) -> None:
    users = {user: vector for user, vector in users.items() if vector.any()}
    assert [row[0] for row in rows] == sorted(users)
    vectors = np.array([users[row[0]] for row in rows])
    segments = np.array([row[1] for row in rows]) - 1
    assert set(segments) == set(range(min(10, len(np.unique(vectors, axis=0)))))
    centroids = np.array(
        [
            vectors[segments == segment].mean(axis=0)
            for segment in range(segments.max() + 1)
        ]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    sizes = np.bincount(segments)
    top_items = [
        naive.rank_items(centroid, items, decimals=9)[:10] for centroid in centroids
    ]
    assert [row[2:] for row in rows] == [
        (sizes[s], pytest.approx(d[s]), top_items[s])
        for s, d in zip(segments, distances)
    ]
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    sort_keys = [
        (-size, list(segments).index(segment)) for segment, size in enumerate(sizes)
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "tables, largest_share", [("medium_dir", 0.5), ("awkward_dir", 1)]
)
def test_segments_are_converged_clusters_with_top_items(
    spark, request, tables, largest_share
):
    data_dir = request.getfixturevalue(tables)
    users, items = (
        naive.vectors(read_rows(data_dir, name))
        for name in ("user_vectors", "item_vectors")
    )
    rows = collect_sorted_rows(recommending.taste_segments(spark, data_dir))
    assert_valid_segments(rows, users, items)
    total_variance = np.var([users[row[0]] for row in rows], axis=0).sum()
    assert np.mean([row[3] ** 2 for row in rows]) < largest_share * total_variance


@pytest.mark.parametrize("n_distinct", [1, 4, 12])
def test_duplicate_vectors_do_not_produce_empty_segments(spark, n_distinct):
    users = {
        user: np.array([1.0, min(user, n_distinct - 1) ** 3]) for user in range(500)
    }
    assert_valid_segments(
        collect_sorted_rows(clustering.segment_users(make_model(spark, users, {}))),
        users,
        {},
    )
