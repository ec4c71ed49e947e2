"""Test queries on small synthetic datasets against hand-computed results."""

from datetime import timedelta
from math import nan, sqrt

import pytest

from tastegrid.queries import exploration, feeds, measuring, preparation, recommending
from tests.compare import collect_sorted_rows
from tests.made_up import BASE_TIMESTAMP, write_tables

# For small IDs, the hash-based split assigns exactly these (user, item) pairs to the test set:
# (1, 2), (1, 3), (2, 1), (3, 1), (3, 2), (3, 6), (4, 5) and (5, 1).
TRAINING_RATINGS = [(1, 1, 5.0), (1, 4, 3.0), (2, 2, 2.0), (2, 4, 2.0)]


def timestamp_at(hours):
    return BASE_TIMESTAMP + timedelta(hours=hours)


def with_null_timestamps(ratings):
    return [(*row, None) for row in ratings]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def assert_rows(result_df, expected):
    assert collect_sorted_rows(result_df) == [pytest.approx(row) for row in expected]


def test_audit_counts_data_quality_violations(run):
    ratings = [
        (1, 1, 4.0, timestamp_at(0)),
        (1, 1, 4.25, timestamp_at(1)),
        (2, 9, nan, None),
        (2, 9, nan, None),
        (None, 1, 6.0, timestamp_at(0)),
    ]
    expected_counts = dict(
        no_rating=2,
        null_id=1,
        null_time=2,
        off_scale=2,
        repeated_pair=2,
        repeated_row=1,
        unknown_item=2,
    )
    result_df = run(
        exploration.audit_ratings, ratings=ratings, movies=[(1, "One", None)]
    )
    assert_rows(result_df, [(name, n, n / 5) for name, n in expected_counts.items()])


def test_leave_last_out(run):
    ratings = [
        (1, 1, 5.0, timestamp_at(1)),
        (1, 1, 2.0, timestamp_at(3)),
        (1, 1, 3.0, timestamp_at(3)),
        (1, 2, 4.0, timestamp_at(3)),
        (1, 3, 1.0, None),
    ]
    ratings += [(2, 1, 4.0, timestamp_at(0)), (2, 2, nan, timestamp_at(9))]
    result_df = run(preparation.leave_last_out_split, ratings=ratings).drop("rated_at")
    assert_rows(
        result_df,
        [
            (1, 1, 3.0, "test"),
            (1, 2, 4.0, "train"),
            (1, 3, 1.0, "train"),
            (2, 1, 4.0, "train"),
        ],
    )


def test_cold_start(run):
    test_ratings = [
        (*pair, 3.0)
        for pair in [(1, 2), (1, 2), (2, 1), (3, 1), (3, 2), (3, 6), (4, 5), (5, 1)]
    ]
    expected_counts = [
        ("cold_both", 2, 2, 2),
        ("cold_item", 0, 0, 0),
        ("cold_user", 3, 2, 2),
        ("warm", 3, 2, 2),
    ]
    result_df = run(
        preparation.cold_start_report,
        ratings=with_null_timestamps(TRAINING_RATINGS + test_ratings),
    )
    assert_rows(result_df, [(*row, row[1] / 8) for row in expected_counts])


def test_bias_baselines(run):
    # The global mean is 3. Items 1, 2 and 4 have biases 2, -1 and -0.5; users 1 and 2, fitted next, have 0.25 and -0.25.
    result_df = run(
        measuring.bias_baseline_error,
        ratings=with_null_timestamps(
            [*TRAINING_RATINGS, (1, 2, 3.0), (2, 1, 4.0), (3, 6, 5.0)]
        ),
    )
    sse_by_baseline = {
        "global_mean": 0 + 1 + 4,
        "item_and_user": 0.75**2 + 0.75**2 + 4,
        "item_mean": 1 + 1 + 4,
    }
    assert_rows(
        result_df,
        [(name, 3, sse / 3, sqrt(sse / 3)) for name, sse in sse_by_baseline.items()],
    )


def test_popularity_fallback(run):
    result_df = run(
        recommending.recommend_with_fallback,
        ratings=with_null_timestamps(
            [
                (1, 10, 4.0),
                (1, 30, 1.0),
                (1, 30, 1.0),
                (2, 20, 2.0),
                (3, 30, 5.0),
                (3, 40, None),
            ]
        ),
        score_requests=[
            (request_id, user, 10, timestamp_at(0))
            for request_id, user in enumerate([1, 2, 2, None])
        ],
        user_vectors=[(1, [1, 2]), (3, [1, 1])],
        item_vectors=[(10, [9, 9]), (20, [1, 0]), (50, [0, 1])],
    )
    model_recommendations = [(1, 1, 50, 2, "model"), (1, 2, 20, 1, "model")]
    assert_rows(
        result_df,
        [*model_recommendations, (2, 1, 30, 2, "popular"), (2, 2, 10, 1, "popular")],
    )


def test_recommendation_explanations(run):
    result_df = run(
        recommending.explain_recommendations,
        ratings=with_null_timestamps(
            [
                (1, 1, 4.0),
                (1, 2, 5.0),
                (1, 3, 3.5),
                *((2, item, 1.0) for item in (1, 2, 3)),
                (2, 5, 5.0),
            ]
        ),
        user_vectors=[(1, [1, 1]), (2, [1, 1])],
        item_vectors=[(1, [2, 0]), (2, [1, 0]), (3, [3, 4]), (4, [6, 8]), (5, [0, 0])],
    )
    assert_rows(
        result_df, [(1, 1, 4, 1, 0.6), (1, 2, 5, None, None), (2, 1, 4, None, None)]
    )


def test_co_rated_items(run):
    pairs = [(1, 1), (2, 1), (3, 1), (4, 1), (1, 2), (1, 2), (2, 2), (4, 3), (9, 4)]
    assert_rows(
        run(
            recommending.co_rated_items,
            ratings=with_null_timestamps((*pair, 3.0) for pair in pairs),
        ),
        [
            (1, 1, 2, 2, 2 / sqrt(8)),
            (1, 2, 3, 1, 0.5),
            (2, 1, 1, 2, 2 / sqrt(8)),
            (3, 1, 1, 1, 0.5),
        ],
    )


def test_request_outcomes(run):
    events = [(1, "rate", 1.0, -1), (3, "rate", 2.0, 24), (2, "rate", 4.5, 24)]
    events += [(4, "retract", None, 26), (5, "rate", 5.0, 50)]
    result_df = run(
        feeds.stream_request_outcomes,
        score_requests=[
            (1, 1, 1, timestamp_at(0)),
            (2, 1, 1, timestamp_at(24)),
            (3, 1, 1, timestamp_at(25)),
            (4, 2, 1, timestamp_at(0)),
        ],
        rating_events=[
            (event_id, 1, 1, event_type, rating, timestamp_at(hours), timestamp_at(0))
            for event_id, event_type, rating, hours in events
        ],
        user_vectors=[(1, [1, 2])],
        item_vectors=[(1, [2, 1])],
    )
    assert_rows(
        result_df,
        [
            (1, 1, 1, 4, 2, 4.5, 0.5),
            (2, 1, 1, 4, 2, 4.5, 0.5),
            (3, 1, 1, 4, None, None, None),
        ],
    )
