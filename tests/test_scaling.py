"""Tests for query plan properties that affect scalability."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import broadcast, desc, spark_partition_id

from tastegrid.kernels import arrays
from tastegrid.model import AlsSettings, FactorModel
from tastegrid.operators import errors, least_squares, neighbours, profiling
from tastegrid.operators.relational import (
    join_aggregate,
    with_global_row_number,
    with_offsets,
)
from tastegrid.queries import (
    exploration,
    measuring,
    preparation,
    recommending,
    training,
)
from tastegrid.sources import workspace
from tastegrid.sources.tables import create_local_dataframe
from tests.compare import collect_sorted_rows, sql_settings
from tests.made_up import TRIPLE_SCHEMA

# Disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_user_ratings(spark):
    df = spark.range(0, 90000, 1, 8)
    return df.selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS user_id", "id AS item_id", "sin(id) AS rating"
    )


def test_single_user_query_pushes_down_filters_and_prunes_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(exploration.top_rated_for_user(spark, small_dir))
    assert "EqualTo(user_id,200000)" in plan and "LessThan(rating,Infinity)" in plan
    assert "rated_at" not in plan and "genres" not in plan


@pytest.mark.parametrize(
    "query",
    [
        exploration.top_rated_per_user,
        preparation.leave_last_out_split,
        recommending.recommend_users_for_items,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, plan_of, query):
    lines = plan_of(query(spark, small_dir), "simple").splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in lines
    )


@pytest.mark.parametrize(
    "query",
    [
        recommending.recommend_with_fallback,
        recommending.recommend_from_similar_users,
        recommending.explain_recommendations,
        recommending.similar_items,
        recommending.co_rated_items,
        measuring.holdout_ranking_metrics,
        measuring.bias_baseline_error,
    ],
)
def test_queries_use_only_equi_joins(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    assert not any(
        name in plan
        for name in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )


def test_join_aggregate_splits_skewed_key_unlike_plain_join(
    spark, hot_user_ratings, plan_of
):
    counts = hot_user_ratings.groupBy("user_id").count()
    with sql_settings(spark, SMALL_CLUSTER_CONF):
        joins = hot_user_ratings.join(counts, "user_id"), join_aggregate(
            hot_user_ratings, counts, "user_id"
        )
        assert [len(joined.toArrow()) for joined in joins] == [90000, 90000]
    assert ["skew=true" in plan_of(joined) for joined in joins] == [False, True]


def test_errors_by_activity_use_skew_join(spark, hot_user_ratings, plan_of):
    vectors = spark.range(999).selectExpr("id", "array(1f)")
    users = vectors.toDF("user_id", "features")
    items = vectors.toDF("item_id", "features")
    model = FactorModel(users, broadcast(items), AlsSettings(rank=1))
    with sql_settings(spark, SMALL_CLUSTER_CONF):
        errors_by_activity = errors.summarize_errors_by_activity(
            model.predict(hot_user_ratings, keep_unscored=True)
        )
        assert sum(row.n_ratings for row in errors_by_activity.collect()) == 90000
    assert "skew=true" in plan_of(errors_by_activity)


def test_rows_are_numbered_across_partitions(spark):
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_global_row_number(spark.range(1000), [desc("id")], "place")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert collect_sorted_rows(numbered_df) == [
        (value, 1000 - value) for value in range(1000)
    ]


def test_offsets_accumulate_across_partitions(spark):
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        offsets_df = with_offsets(spark.range(1000), ["id"], "id", "offset")
    assert collect_sorted_rows(offsets_df) == [
        (value, sum(range(value))) for value in range(1000)
    ]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
    )
    assert workspace.new_work_dir(configured_session, "job").startswith(
        "/shared/tastegrid/job-"
    )


def test_condense_rows_chunks_leave_memory_headroom(spark, monkeypatch):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 80_000)
    ratings = spark.range(0, 2000, 1, 1).selectExpr(
        "0L AS user_id", "3d AS rating", "array(1f) AS features"
    )
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        chunks = least_squares.condense_rows(
            least_squares.pack_features(ratings, "user_id", "rating"), ["user_id"]
        ).collect()
    assert (
        sum(chunk.n_ratings for chunk in chunks) == 2000
        and max(chunk.n_ratings for chunk in chunks) <= 300
    )


@pytest.mark.parametrize(
    "max_keys", [neighbours.MAX_BROADCAST_KEYS, 0], ids=["broadcast", "joined"]
)
def test_item_based_candidates_are_not_shuffled(spark, plan_of, monkeypatch, max_keys):
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_KEYS", max_keys)
    rating_rows = [(1, 1, 5.0), (1, 1, 1.0), (1, 2, 4.0), (1, 3, 1.0), (2, 9, 5.0)]
    neighbour_rows = [(1, 3, 0.9), (1, 4, 0.5), (2, 4, 0.25), (2, 5, 0.5), (3, 6, 1.0)]
    recommendations = neighbours.recommend_item_based(
        create_local_dataframe(spark, rating_rows, TRIPLE_SCHEMA),
        create_local_dataframe(
            spark,
            neighbour_rows,
            "item_id bigint, neighbour_id bigint, similarity double",
        ),
    )
    downstream_plan, generate_node, _ = plan_of(recommendations, "simple").partition(
        "Generate"
    )
    assert generate_node and "Exchange" not in downstream_plan
    assert collect_sorted_rows(recommendations) == [(1, 1, 4, 0.75), (1, 2, 5, 0.5)]


def test_audit_scales_partition_count_with_row_count(spark, plan_of, monkeypatch):
    monkeypatch.setattr(profiling, "ROWS_PER_TASK", 100)
    columns = (
        "id % 3 AS user_id",
        "id % 2 AS item_id",
        "3d AS rating",
        "timestamp_seconds(id % 600) AS rated_at",
    )
    report = profiling.audit(
        spark.range(1300).selectExpr(*columns), spark.range(1).toDF("item_id")
    )
    assert (
        sum(
            "Exchange" in line and ", 13)" in line
            for line in plan_of(report, "simple").splitlines()
        )
        == 2
    )
    violation_counts = {
        row.check_name: row.n_rows for row in report.collect() if row.n_rows
    }
    assert violation_counts == {
        "unknown_item": 650,
        "repeated_row": 700,
        "repeated_pair": 1294,
    }


@pytest.mark.parametrize("query", [training.predict_holdout, training.evaluate_holdout])
def test_holdout_rows_are_not_shuffled_after_joining_user_vectors(
    spark, awkward_dir, plan_of, query
):
    with sql_settings(spark, SMALL_CLUSTER_CONF):
        plan = plan_of(query(spark, awkward_dir))
    assert "hashpartitioning(user_id" in plan and "hashpartitioning(item_id" not in plan


def test_nonnegative_training_does_not_write_vectors_to_parquet(
    spark, awkward_dir, plan_of, monkeypatch
):
    written_dfs = []
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_dfs.append(writer._df)
        or write_parquet(writer, path),
    )
    plan = plan_of(training.train_nonnegative(spark, awkward_dir), "simple")
    assert len(written_dfs) == 1 and "features" not in written_dfs[0].columns
    assert (
        plan.count("MapInArrow") == 2 and "Exchange" not in plan and "Sort" not in plan
    )
