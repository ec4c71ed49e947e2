"""Tests for ALS training and fold-in against the reference implementation."""

import gc
from collections import Counter
from dataclasses import replace
from itertools import islice

import numpy as np
import pytest

from tastegrid.kernels import arrays, sums
from tastegrid.kernels.blocks import random_vectors
from tastegrid.model import AlsSettings
from tastegrid.operators import als, blocked, recommendations, spark_ml
from tastegrid.queries import training
from tastegrid.sources.tables import create_local_dataframe, read_table
from tastegrid.sources.workspace import ScratchSpace
from tests import naive
from tests.compare import (
    assert_same_vectors,
    collect_sorted_rows,
    sql_settings,
    vectors_of,
)
from tests.made_up import TRIPLE_SCHEMA, make_low_rank_ratings, read_rows, write_tables


@pytest.fixture
def ratings(spark, awkward_dir):
    return read_table(spark, awkward_dir, "ratings")


@pytest.fixture
def rows(awkward_dir):
    return naive.filter_valid_ratings(read_rows(awkward_dir, "ratings"))


LAYOUTS = {
    "one block": [],
    "many blocks": [(blocked, "PAIRS_PER_BLOCK", 56), (arrays, "CHUNK_BYTES", 1)],
    "too many items to broadcast": [(als, "MAX_ITEM_BYTES", 0)],
}


@pytest.fixture(params=LAYOUTS)
def any_layout(request, monkeypatch):
    for override in LAYOUTS[request.param]:
        monkeypatch.setattr(*override)


def test_fit_matches_reference(ratings, rows, any_layout):
    settings = AlsSettings(rank=6, max_iter=2)
    model = als.fit(ratings, settings)
    users, items = naive.fit(rows, settings)
    assert_same_vectors(vectors_of(model.users), users, 1e-5)
    assert_same_vectors(vectors_of(model.items), items, 1e-5)
    counts = {(row.side, row.id): row.n_ratings for row in model.vectors().collect()}
    assert counts == Counter(
        key for user, item, _ in rows for key in (("user", user), ("item", item))
    )


def test_fit_warm_starts_from_initial_vectors(
    spark, awkward_dir, ratings, rows, any_layout
):
    initial_items = read_table(spark, awkward_dir, "item_vectors")
    settings = AlsSettings(rank=16, max_iter=1)
    model, (users, items) = als.fit(ratings, settings, initial_items), naive.fit(
        rows, settings, vectors_of(initial_items)
    )
    assert_same_vectors(vectors_of(model.users), users)
    assert_same_vectors(vectors_of(model.items), items)


def test_block_size_is_bounded_with_hot_items_and_duplicate_pairs(spark, monkeypatch):
    monkeypatch.setattr(blocked, "PAIRS_PER_BLOCK", 1000)
    hot_pair = "0L, 0L"
    hot_item = "id, 0L"
    hot_user = "0L, id % 100"
    ratings = spark.range(6000).selectExpr(
        f"stack(3, {hot_pair}, {hot_item}, {hot_user}) AS (user_id, item_id)"
    )
    pairs = als.aggregate_pairs(
        ratings.selectExpr("*", "3d AS rating", "0 AS part"), implicit=False
    )
    with ScratchSpace(spark, "test") as scratch:
        matrix = blocked.BlockedMatrix(
            pairs, np.arange(100), ratings.count(), 1, scratch
        )
        block_sizes = [
            size for (size,) in matrix.blocks.selectExpr("length(rating) / 8").collect()
        ]
    assert max(block_sizes) <= 1000 and sum(block_sizes) == 6000 + 99


def test_blocks_are_aggregated_in_one_task_per_core(spark, monkeypatch):
    monkeypatch.setattr(blocked, "PAIRS_PER_BLOCK", 100)
    monkeypatch.setattr(blocked.BlockedMatrix, "busy_cores", lambda *_: 3)
    ratings = spark.range(1200).selectExpr(
        "id AS user_id", "id % 7 AS item_id", "3d AS rating", "0 AS part"
    )
    with ScratchSpace(spark, "test") as scratch:
        matrix = blocked.BlockedMatrix(
            als.aggregate_pairs(ratings, implicit=False), np.arange(7), 1200, 1, scratch
        )
        tasks = (
            matrix.work([als.TrainingRun(AlsSettings())])
            .selectExpr("spark_partition_id()")
            .collect()
        )
    assert list(Counter(tasks).values()) == [4, 4, 4]


def test_blocks_are_solved_in_slices_aligned_to_user_boundaries(spark, monkeypatch):
    monkeypatch.setattr(blocked, "PAIRS_PER_BLOCK", 300)
    monkeypatch.setattr(blocked, "PAIRS_PER_SLICE", 30)
    rows = [(n // 3, n % 7, 1.0 + n % 5) for n in range(600)]
    settings = AlsSettings(rank=3, max_iter=1)
    ratings = create_local_dataframe(spark, rows, TRIPLE_SCHEMA).selectExpr(
        "*", "0 AS part"
    )
    with ScratchSpace(spark, "test") as scratch:
        ((_, trainer),) = als.passes(ratings, [als.TrainingRun(settings)], scratch)
        trainer.iterate()
        user_counts = [
            n
            for (n,) in trainer._map_users(
                lambda users: [{"n": [len(users.ids)]}], "n bigint"
            ).collect()
        ]
        model = als.FactorModel.from_vectors(trainer.vectors().drop("run"))
        for actual, expected in zip(
            (model.users, model.items), naive.fit(rows, settings)
        ):
            assert_same_vectors(vectors_of(actual), expected, 1e-5)
    assert sum(user_counts) == 200 and max(user_counts) <= 11


def test_single_block_iteration_avoids_shuffle(ratings, monkeypatch, capsys):
    original_collect = blocked.collect_and_release
    monkeypatch.setattr(
        blocked, "collect_and_release", lambda df: df.explain() or original_collect(df)
    )
    als.fit(ratings, AlsSettings(rank=2, max_iter=1))
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Exchange" not in plan


def test_large_runs_share_one_pass_with_cores_allocated_by_rating_count(
    spark, monkeypatch
):
    monkeypatch.setattr(als, "PASS_RATINGS_PER_CORE", 1)
    monkeypatch.setattr(als, "core_count", lambda _: 6)
    monkeypatch.setattr(blocked, "PAIRS_PER_BLOCK", 100)
    monkeypatch.setattr(blocked.BlockedMatrix, "busy_cores", lambda *_: 6)
    ratings = spark.range(1200).selectExpr(
        "id AS user_id", "id % 7 AS item_id", "3d AS rating", "id % 2 AS part"
    )
    with ScratchSpace(spark, "test") as scratch:
        ((run_ids, trainer),) = als.passes(
            ratings,
            [als.TrainingRun(AlsSettings(), parts) for parts in ([0], [0, 1])],
            scratch,
        )
        tasks = trainer._work.selectExpr("runs[0]", "spark_partition_id()").collect()
    assert run_ids == [0, 1] and Counter(run for run, _ in tasks) == {0: 12, 1: 12}
    assert Counter(run for run, _ in set(tasks)) == {0: 2, 1: 4}


def test_higher_rank_run_gets_more_cores(spark, monkeypatch):
    monkeypatch.setattr(blocked, "PAIRS_PER_BLOCK", 100)
    monkeypatch.setattr(blocked.BlockedMatrix, "busy_cores", lambda *_: 6)
    ratings = spark.range(1200).selectExpr(
        "id AS user_id", "id % 7 AS item_id", "3d AS rating", "0 AS part"
    )
    with ScratchSpace(spark, "test") as scratch:
        ((_, trainer),) = als.passes(
            ratings, [als.TrainingRun(AlsSettings(rank)) for rank in (5, 75)], scratch
        )
        tasks = trainer._work.selectExpr("runs[0]", "spark_partition_id()").collect()
    assert Counter(run for run, _ in tasks) == {0: 12, 1: 12}
    assert Counter(run for run, _ in set(tasks)) == {0: 1, 1: 5}


def test_ratings_are_partitioned_into_blocks_with_one_shuffle(
    ratings, monkeypatch, capsys
):
    monkeypatch.setattr(blocked, "PAIRS_PER_BLOCK", 200)
    written_dfs = []
    original_table = ScratchSpace.table
    monkeypatch.setattr(
        ScratchSpace,
        "table",
        lambda *args: written_dfs.append(args[1]) or original_table(*args),
    )
    als.fit(ratings, AlsSettings(rank=2, max_iter=1))
    written_dfs[0].explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_iterations_do_not_rewrite_ratings(ratings, any_layout, monkeypatch):
    written_dfs = []
    original_table = ScratchSpace.table
    monkeypatch.setattr(
        ScratchSpace,
        "table",
        lambda *args, **kwargs: written_dfs.append(args[1])
        or original_table(*args, **kwargs),
    )
    als.fit(ratings, AlsSettings(rank=2, max_iter=2))
    assert ["rating" in df.columns for df in written_dfs] == [True] + [False] * (
        len(written_dfs) - 1
    )


def test_fit_handles_timestamp_sized_outlier_rating(spark, awkward_dir, rows, tmp_path):
    rows.append((1, 123, 1.7e12))
    data_dir = write_tables(tmp_path, {"ratings": [(*row, None) for row in rows]})
    model_df = training.train_als(spark, data_dir)
    users, items = (
        vectors_of(model_df.filter(model_df.side == side).drop("side"))
        for side in ("user", "item")
    )
    assert model_df.groupBy().sum("n_ratings").first()[0] == 2 * len(rows)
    for item, vector in items.items():
        # Average repeated ratings per user; as separate rows, their large residuals would make this check imprecise.
        user_ids, item_ratings = map(
            np.array,
            zip(*((user, rating) for user, item_id, rating in rows if item_id == item)),
        )
        user_ids, inverse, counts = np.unique(
            user_ids, return_inverse=True, return_counts=True
        )
        design = np.sqrt(counts)[:, None] * [users[user] for user in user_ids]
        targets = np.bincount(inverse, item_ratings)
        augmented = np.vstack([design, np.sqrt(0.1 * len(item_ratings)) * np.eye(75)])
        expected = np.linalg.lstsq(
            augmented, np.append(targets / np.sqrt(counts), np.zeros(75))
        )[0]
        assert np.linalg.norm(vector - expected) <= 0.01 * np.linalg.norm(expected)
    assert np.isfinite(
        [
            row.score
            for row in training.publish_recommendations(spark, data_dir).collect()
        ]
    ).all()


def test_ratings_outside_float32_range_produce_finite_vectors(spark, rows, any_layout):
    model = als.fit(
        create_local_dataframe(spark, [*rows, (1, 10, -1e60)], TRIPLE_SCHEMA),
        AlsSettings(rank=4, max_iter=2),
    )
    assert np.isfinite([row.features for row in model.vectors().collect()]).all()


def test_nonnegative_fit_satisfies_kkt_conditions_for_item_vectors(
    ratings, rows, any_layout
):
    model = als.fit(
        ratings, AlsSettings(rank=8, max_iter=1, reg_param=0.01, nonnegative=True)
    )
    users = vectors_of(model.users)
    items = vectors_of(model.items)
    assert min(vector.min() for vector in [*users.values(), *items.values()]) == 0
    for item, vector in items.items():
        gradient = (
            np.mean(
                [users[u] * (users[u] @ vector - r) for u, i, r in rows if i == item], 0
            )
            + 0.01 * vector
        )
        assert (gradient > -1e-4).all() and (abs(gradient[vector > 0]) < 1e-4).all()


def test_unsaved_model_survives_garbage_collection_and_matches_saved_model(
    spark, ratings, any_layout
):
    settings = AlsSettings(rank=6, max_iter=2, nonnegative=True)
    unsaved = als.fit(ratings, settings, save=None).vectors()
    saved = als.fit(ratings, settings).vectors()
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    assert unsaved.schema == saved.schema
    assert (
        collect_sorted_rows(unsaved)
        == collect_sorted_rows(unsaved.select("*"))
        == collect_sorted_rows(saved)
        != []
    )


def test_unsaved_model_reads_item_vectors_without_scanning_ratings(ratings):
    model = als.fit(ratings, AlsSettings(rank=2, max_iter=1), save=None)
    assert model.users.inputFiles() and not model.items.inputFiles()


def test_implicit_fit_solves_weighted_least_squares_over_all_pairs_in_first_iteration(
    ratings, rows, any_layout
):
    model = als.fit(
        ratings,
        AlsSettings(rank=5, max_iter=1, reg_param=0.05, implicit_confidence=4.0),
    )
    user_ids, item_ids = (
        sorted({row[side] for row in rows}) for side in (naive.USER, naive.ITEM)
    )
    rated_items = naive.items_by_user(rows)
    preferences = np.array(
        [[item in rated_items[user] for item in item_ids] for user in user_ids]
    )

    def solve(fixed_vectors, preference):
        weights = 1 + 4.0 * preference
        weighted = fixed_vectors.T * weights
        return np.linalg.solve(
            weighted @ fixed_vectors + 0.05 * weights.sum() * np.eye(5),
            weighted @ preference,
        )

    users = np.array(
        [
            solve(random_vectors(np.array(item_ids), 5, 42), preference)
            for preference in preferences
        ]
    )
    assert_same_vectors(vectors_of(model.users), dict(zip(user_ids, users)), 1e-5)
    assert_same_vectors(
        vectors_of(model.items),
        {i: solve(users, p) for i, p in zip(item_ids, preferences.T)},
        1e-5,
    )


@pytest.mark.parametrize(
    "settings",
    [
        AlsSettings(nonnegative=True),
        als.IMPLICIT_SETTINGS,
    ],
)
def test_packing_sums_along_principal_axes_matches_single_block_model(
    ratings, monkeypatch, settings
):
    settings = replace(settings, rank=8, max_iter=2)
    expected, calls = als.fit(ratings, settings), []
    monkeypatch.setattr(blocked, "PAIRS_PER_BLOCK", 150)
    monkeypatch.setattr(sums, "MAX_DOUBLE_BYTES", 0)
    monkeypatch.setattr(
        blocked,
        "principal_axes",
        lambda *args: calls.append(1) or sums.principal_axes(*args),
    )
    assert_same_vectors(
        vectors_of(als.fit(ratings, settings).items), vectors_of(expected.items), 1e-5
    )
    assert len(calls) == 2


@pytest.mark.parametrize(
    "settings, most_bytes",
    [
        (AlsSettings(), 0.9),
        (AlsSettings(nonnegative=True), 0.9),
        (als.IMPLICIT_SETTINGS, 0.8),
    ],
)
def test_later_iterations_transfer_fewer_bytes_for_same_vectors(
    spark, monkeypatch, settings, most_bytes
):
    monkeypatch.setattr(sums, "MAX_DOUBLE_BYTES", 0)
    monkeypatch.setattr(blocked, "MIN_FORECAST_RATINGS", 0)
    monkeypatch.setattr(blocked.BlockedMatrix, "busy_cores", lambda *_: 8)
    map_outputs = []
    original_map_tasks = blocked.BlockedAlsTrainer._map_tasks
    n_bytes = []
    items = []
    monkeypatch.setattr(
        blocked.BlockedAlsTrainer,
        "_map_tasks",
        lambda *args: map_outputs.append(original_map_tasks(*args)) or map_outputs[-1],
    )
    pairs = spark.range(20000).selectExpr(
        "id div 5 AS user_id", "if(id % 5 = 0, 0, pmod(hash(id), 40)) AS item_id"
    )
    ratings = pairs.selectExpr(
        "*", "3.5 + sin(user_id) * cos(item_id) AS rating", "0 AS part"
    )
    with ScratchSpace(spark, "test") as scratch:
        ((_, trainer),) = als.passes(
            ratings, [als.TrainingRun(replace(settings, rank=30))], scratch
        )
        for _ in range(4):
            trainer.iterate()
        latest_items = trainer._items
        for previous in ([], trainer._previous):
            trainer._items, trainer._previous = latest_items, previous
            trainer.iterate()
            n_bytes.append(
                sum(
                    len(value)
                    for row in map_outputs[-1].collect()
                    for value in row.equations
                )
            )
            items.append(trainer._items[0].vectors)
    np.testing.assert_allclose(*items, rtol=0, atol=1e-5)
    assert n_bytes[1] < most_bytes * n_bytes[0]


def test_implicit_als_outperforms_popularity_baseline_on_synthetic_user_clusters(spark):
    rng = np.random.default_rng(0)
    weights = 1 / np.arange(3, 33)
    user_items = {
        user: 30 * (user % 10) + rng.choice(30, 9, False, weights / weights.sum())
        for user in range(600)
    }
    train_df = create_local_dataframe(
        spark,
        [(user, item, 1.0) for user, items in user_items.items() for item in items[1:]],
        TRIPLE_SCHEMA,
    )
    personalized_df = recommendations.recommend_top_items(
        als.fit(train_df, als.IMPLICIT_SETTINGS), seen=train_df
    )
    popular_df = recommendations.recommend_popular_unseen(
        train_df.select("user_id").distinct(), train_df
    )
    hits = [
        sum(row.item_id == user_items[row.user_id][0] for row in df.collect())
        for df in (personalized_df, popular_df)
    ]
    assert hits[0] > 3 * hits[1] > 0


@pytest.mark.parametrize("item_bytes, max_iter", [(als.MAX_ITEM_BYTES, 50), (0, 2)])
def test_learning_curve_stops_at_convergence_or_max_iter(
    spark, awkward_dir, ratings, rows, monkeypatch, item_bytes, max_iter
):
    monkeypatch.setattr(als, "MAX_ITEM_BYTES", item_bytes)
    expected = []
    for users, items in islice(
        naive.iterate_als(rows, naive.vectors(read_rows(awkward_dir, "item_vectors"))),
        max_iter,
    ):
        rmse = naive.root_mean_square(naive.compute_residuals(rows, users, items))
        loss = rmse**2 + 0.1 * np.mean(
            [users[u] @ users[u] + items[i] @ items[i] for u, i, _ in rows]
        )
        expected.append(
            (
                len(expected) + 1,
                loss,
                rmse,
                bool(expected) and loss >= 0.997 * expected[-1][1],
            )
        )
        if expected[-1][3]:
            break
    initial_items = read_table(spark, awkward_dir, "item_vectors")
    curve_df = als.learning_curve(
        ratings, AlsSettings(rank=16, max_iter=max_iter), initial_items, min_gain=0.003
    )
    np.testing.assert_allclose(curve_df.collect(), expected, rtol=1e-10)


def test_learning_curve_scans_ratings_once_per_iteration(ratings, rows, monkeypatch):
    monkeypatch.setattr(blocked, "PAIRS_PER_BLOCK", 56)
    calls = []
    original_map_tasks = blocked.BlockedAlsTrainer._map_tasks
    monkeypatch.setattr(
        blocked.BlockedAlsTrainer,
        "_map_tasks",
        lambda *args: calls.append(1) or original_map_tasks(*args),
    )
    settings = AlsSettings(rank=3, max_iter=2)
    final_metrics, (users, items) = als.learning_curve(ratings, settings).collect()[
        -1
    ], naive.fit(rows, settings)
    rmse = naive.root_mean_square(naive.compute_residuals(rows, users, items))
    loss = rmse**2 + 0.1 * np.mean(
        [users[u] @ users[u] + items[i] @ items[i] for u, i, _ in rows]
    )
    assert (final_metrics.loss, final_metrics.rmse) == pytest.approx(
        (loss, rmse)
    ) and len(calls) == 2


def test_warm_start_query_matches_ten_reference_iterations(spark, awkward_dir, rows):
    result_df = training.warm_start_als(spark, awkward_dir)
    expected = naive.fit(
        rows,
        AlsSettings(max_iter=10),
        naive.vectors(read_rows(awkward_dir, "item_vectors")),
    )
    for side, vectors in zip(("user", "item"), expected):
        assert_same_vectors(
            vectors_of(result_df.filter(result_df.side == side).drop("side")), vectors
        )


@pytest.mark.parametrize("chunk_bytes", [arrays.CHUNK_BYTES, 1])
@pytest.mark.parametrize("side", [naive.USER, naive.ITEM])
def test_fold_in_matches_reference_when_keys_span_batches(
    spark, awkward_dir, rows, monkeypatch, side, chunk_bytes
):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", chunk_bytes)
    stored = [
        naive.vectors(read_rows(awkward_dir, name))
        for name in ("user_vectors", "item_vectors")
    ]
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        result_df = (training.fold_in_users, training.fold_in_items)[side](
            spark, awkward_dir
        )
    assert_same_vectors(
        vectors_of(result_df), naive.solve_side(rows, stored[1 - side], side)
    )
    counts = Counter(row[side] for row in rows if row[1 - side] in stored[1 - side])
    assert {row[:3] for row in result_df.collect()} == {
        (key, n, key not in stored[side]) for key, n in counts.items()
    }


def test_als_and_spark_ml_recover_low_rank_matrix_with_similar_rmse(spark):
    train, test = naive.split(make_low_rank_ratings())
    rmses = []
    for fit in (als.fit, spark_ml.fit):
        model = fit(
            create_local_dataframe(spark, train, TRIPLE_SCHEMA), AlsSettings(rank=5)
        )
        users = vectors_of(model.users)
        items = vectors_of(model.items)
        assert users.keys() == {row[0] for row in train} and items.keys() == {
            row[1] for row in train
        }
        rmses.append(
            naive.root_mean_square(naive.compute_residuals(test, users, items))
        )
    assert max(rmses) < 0.3 and rmses[0] == pytest.approx(rmses[1], abs=0.03)


@pytest.mark.parametrize(
    "change",
    [
        {"rank": 0},
        {"max_iter": 0},
        {"reg_param": 0},
        {"implicit_confidence": 1, "nonnegative": True},
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        replace(AlsSettings(), **change)
