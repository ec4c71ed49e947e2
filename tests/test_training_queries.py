"""Test training queries with default settings: holdout accuracy on the sample tables and empty input handling."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from tastegrid.queries import (
    exploration,
    feeds,
    loading,
    measuring,
    preparation,
    recommending,
    training,
)
from tastegrid.sources.tables import read_table
from tests import naive
from tests.compare import run_sql, run_concurrently
from tests.made_up import read_rows

QUERIES = [
    training.tune_job,
    training.tune_adaptive,
    training.serve_saved_model,
    training.promote_model,
    training.als_until_converged,
    training.evaluate_job,
    training.recommend_job,
    training.train_als,
    training.train_nonnegative,
    training.predict_holdout,
    training.evaluate_holdout,
    training.publish_recommendations,
    training.recommend_implicit,
    training.cross_validate,
    training.backtest_by_year,
]


@pytest.fixture(scope="module")
def results(spark, small_dir):
    return run_concurrently(
        lambda query: sorted(query(spark, small_dir).collect()), QUERIES
    )


@pytest.fixture(scope="module")
def ratings(small_dir):
    return naive.filter_valid_ratings(read_rows(small_dir, "ratings"))


@pytest.fixture(scope="module")
def delivered(small_dir):
    return [
        tuple(row.values())
        for row in run_sql(loading.ACCEPTED_RATINGS_SQL, small_dir).to_pylist()
    ]


def get_scorable_rows_and_baseline(ratings):
    """Return the test rows whose user and item appear in training, and their RMSE when predicting the training mean."""
    train, test = naive.split(ratings)
    users, items, rating_values = map(list, zip(*train))
    scorable_rows = [row for row in test if row[0] in users and row[1] in items]
    return scorable_rows, naive.root_mean_square(
        [row[2] - np.mean(rating_values) for row in scorable_rows]
    )


def assert_ten_unseen_items_per_user(recommendations, rated_items):
    assert [row[:2] for row in recommendations] == [
        (user, rank) for user in sorted(rated_items) for rank in range(1, 11)
    ]
    assert len(
        {
            (row[0], row[2])
            for row in recommendations
            if row[2] not in rated_items[row[0]]
        }
    ) == len(recommendations)
    assert all(
        a[-1] >= b[-1]
        for a, b in zip(recommendations, recommendations[1:])
        if a[0] == b[0]
    )


@pytest.mark.parametrize("query", [training.train_als, training.train_nonnegative])
def test_trained_vectors_fit_ratings(results, ratings, query):
    user_vectors, item_vectors = (
        naive.vectors(row[1:] for row in results[query] if row.side == side)
        for side in ("user", "item")
    )
    residuals = naive.compute_residuals(ratings, user_vectors, item_vectors)
    factor_matrix = np.array([*user_vectors.values(), *item_vectors.values()])
    assert len(residuals) == len(ratings) and factor_matrix.shape == (
        len(results[query]),
        75,
    )
    assert naive.root_mean_square(residuals) < 0.6 * np.std([row[2] for row in ratings])
    assert (factor_matrix.min() >= 0) == (query is training.train_nonnegative)


def test_item_vectors_match_least_squares_solution_at_full_rank(results, ratings):
    rows = results[training.train_als]
    user_vectors, item_vectors = (
        naive.vectors(row[1:] for row in rows if row.side == side)
        for side in ("user", "item")
    )
    expected = naive.solve_side(ratings, user_vectors, naive.ITEM)
    assert all(
        np.linalg.norm(item_vectors[item] - vector) < 1e-4 * np.linalg.norm(vector)
        for item, vector in expected.items()
    )


def test_holdout_rmse_beats_mean_baseline_by_20_percent_on_medium_dataset(
    spark, medium_dir
):
    valid_ratings = naive.filter_valid_ratings(read_rows(medium_dir, "ratings"))
    *_, labels, predictions = np.array(
        training.predict_holdout(spark, medium_dir).collect()
    ).T
    baseline_rmse = naive.root_mean_square(
        labels - np.mean([row[2] for row in naive.split(valid_ratings)[0]])
    )
    assert (
        len(valid_ratings) >= 40_000
        and naive.root_mean_square(labels - predictions) < 0.8 * baseline_rmse
    )


def test_als_stops_when_relative_loss_improvement_falls_below_tolerance(results):
    loss_history = results[training.als_until_converged]
    loss_ratios = [
        current.loss / previous.loss for previous, current in pairwise(loss_history)
    ]
    assert [row.converged for row in loss_history] == [False] * len(loss_ratios) + [
        True
    ]
    assert max(loss_ratios[:-1]) < 0.9999 <= loss_ratios[-1] <= 1


def test_mean_average_precision_beats_random_rankings(results, delivered):
    train = naive.split(delivered)[0]
    rng = np.random.default_rng(0)
    items = sorted({row[1] for row in train})
    relevant_items = naive.items_by_user(delivered)
    users = [*naive.items_by_user(train)] * 20
    random_baseline = np.mean(
        [
            naive.average_precision(rng.permutation(items), relevant_items[user])
            for user in users
        ]
    )
    assert results[training.evaluate_job][0].mean_avg_precision > random_baseline


def test_saved_and_candidate_models_beat_mean_baseline(results, ratings):
    predictions_by_pair = {
        (row.user_id, row.item_id): row.prediction
        for row in results[training.serve_saved_model]
    }
    labels, predictions = np.array(
        [
            (row[2], predictions_by_pair[row[:2]])
            for row in ratings
            if row[:2] in predictions_by_pair
        ]
    ).T
    baseline_rmse = naive.root_mean_square(
        labels - np.mean([row[2] for row in ratings])
    )
    assert naive.root_mean_square(labels - predictions) < 0.6 * baseline_rmse
    (promotion_result,) = results[training.promote_model]
    assert promotion_result.candidate_rmse < promotion_result.baseline_rmse


def test_published_recommendations_are_unseen_and_sorted_by_score(results, ratings):
    assert_ten_unseen_items_per_user(
        results[training.publish_recommendations], naive.items_by_user(ratings)
    )


def test_implicit_recommendation_hits_exceed_random_baseline(results, ratings):
    train, test = map(naive.items_by_user, naive.split(ratings))
    recommendations = results[training.recommend_implicit]
    items = set().union(*train.values())
    assert_ten_unseen_items_per_user(recommendations, train)
    expected_random_hits = sum(
        10 * len(test[user] & items) / len(items - rated_items)
        for user, rated_items in train.items()
    )
    assert (
        sum(item in test[user] for user, _, item, _ in recommendations)
        > 5 * expected_random_hits
    )


def test_cross_validation_and_last_backtest_year_beat_mean_baseline(results, ratings):
    folds = results[training.cross_validate]
    last_year = results[training.backtest_by_year][-1]
    train, _ = naive.split(ratings)
    assert {row.fold: row.n_held_out for row in folds} == Counter(
        naive.hash_bucket("fold", row) for row in train
    )
    assert folds[0].mean_rmse == pytest.approx(np.mean([row.rmse for row in folds]))
    assert folds[0].mean_rmse < np.mean([row.baseline_rmse for row in folds])
    assert last_year.rmse < last_year.baseline_rmse


@pytest.mark.parametrize(
    "query, source, n_fits",
    [(training.tune_job, "delivered", 250), (training.tune_adaptive, "ratings", 45)],
)
def test_tuned_hyperparameters_beat_mean_baseline(
    results, request, query, source, n_fits
):
    scorable_rows, baseline_rmse = get_scorable_rows_and_baseline(
        request.getfixturevalue(source)
    )
    (best_trial,) = (trial for trial in results[query] if trial.is_best)
    assert (
        len(results[query]) == 25
        and sum(len(trial.fold_rmse) for trial in results[query]) == n_fits
    )
    assert (
        best_trial.reg_param < 10
        and best_trial.test_rmse < baseline_rmse
        and best_trial.n_scored == len(scorable_rows)
    )


@pytest.mark.parametrize("query", [training.evaluate_job, training.recommend_job])
def test_jobs_on_ingested_ratings_beat_mean_baseline(results, delivered, query):
    scorable_rows, baseline_rmse = get_scorable_rows_and_baseline(delivered)
    assert (
        results[query][0].n_scored == len(scorable_rows)
        and results[query][0].rmse < baseline_rmse
    )


EMPTY_INPUT_ROW_COUNTS = {
    exploration.matrix_growth_approx: 0,
    exploration.rating_components: 0,
    preparation.dense_rating_core: 0,
    recommending.recommend_approx: 0,
    recommending.similar_users_approx: 0,
    measuring.error_quantiles_approx: 4,
    measuring.estimate_map: 1,
    recommending.taste_segments: 0,
    training.tune_job: 25,
    training.tune_and_serve_job: 0,
    training.serve_saved_model: 0,
    training.promote_model: 1,
    training.evaluate_job: 1,
    training.recommend_job: 10,
    training.recommend_implicit: 0,
    training.publish_recommendations: 0,
    training.cross_validate: 10,
    training.backtest_by_year: 0,
    training.fold_in_users: 0,
    training.tune_fold_in: 5,
    training.warm_start_als: 0,
    training.als_until_converged: 0,
    feeds.stream_refresh_recommendations: 0,
    feeds.stream_retrain_model: 1,
}


def test_queries_handle_empty_tables(spark, empty_dir):
    assert (
        run_concurrently(
            lambda query: len(query(spark, empty_dir).collect()), EMPTY_INPUT_ROW_COUNTS
        )
        == EMPTY_INPUT_ROW_COUNTS
    )
