"""Tests for versioned tables, upserts, rolling checkpoints and model persistence."""

import os

import pytest

from tastegrid.model import AlsSettings, FactorModel
from tastegrid.sources import folders
from tastegrid.sources.models import (
    load_model,
    save_model,
    get_latest_model_version,
    load_model_from_tables,
)
from tastegrid.sources.tables import create_local_dataframe, read_table
from tastegrid.sources.versioned import KeyedTable, VersionedTable, overwrite_table
from tastegrid.sources.workspace import RollingCheckpoint
from tests.compare import collect_sorted_rows
from tests.faults import stop_before_commit


def test_replace_and_append_keep_earlier_versions_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.latest_version() is None
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(spark.range(2)) == 0
    assert table.append(spark.range(5, 6)) == 1
    assert table.replace(spark.range(9, 10)) == 2
    assert [collect_sorted_rows(table.read(version)) for version in (0, 1, None)] == [
        [(0,), (1,)],
        [(0,), (1,), (5,)],
        [(9,)],
    ]


def test_append_is_atomic_and_idempotent_per_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with stop_before_commit("table_version=1"):
        table.append(spark.range(5, 6))
    assert collect_sorted_rows(table.read()) == [(0,)]
    table.append(spark.range(7, 8), version=1)
    table.append(spark.range(7, 8), version=1)
    assert collect_sorted_rows(table.read()) == [(0,), (7,)]


def test_partition_can_be_read_independently(spark, tmp_path):
    input_df = create_local_dataframe(
        spark,
        [(1, "train", 3), (2, "train", 4), (3, "test", None)],
        "id int, split string, fold int",
    )
    written_df = overwrite_table(input_df, str(tmp_path), ["split", "fold"])
    assert collect_sorted_rows(written_df) == collect_sorted_rows(input_df)
    (partition_dir,) = tmp_path.glob("*/*/split=train/fold=3")
    assert collect_sorted_rows(spark.read.parquet(str(partition_dir))) == [(1,)]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], compact_every=3), {}
    for changes in [
        {1: 1, 2: 1, 3: None},
        {1: None, 3: 2},
        {1: 3, 3: None},
        {2: 4, 1: None},
        {4: 5},
    ]:
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.upsert(
            create_local_dataframe(spark, rows, "key int, value int, deleted boolean")
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert len(list(tmp_path.glob("*/*-full"))) == 2
    assert collect_sorted_rows(
        table.read(among=create_local_dataframe(spark, [(1,), (4,)], "key int"))
    ) == [(4, 5)]


def test_small_upserts_avoid_full_rewrite_and_key_filters_are_pushed_down(
    spark, tmp_path
):
    KeyedTable(spark, str(tmp_path), ["key"]).upsert(
        spark.range(0, 50_000, 1, 1).selectExpr("id AS key", "0 AS value")
    )
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for version in range(1, 10):
        changes = [(version, version, False), (version - 1, None, True)]
        table.upsert(
            create_local_dataframe(
                spark, changes, "key bigint, value int, deleted boolean"
            )
        )
        table.expire(version)
    assert sorted(
        path.name.partition("-")[2] for path in tmp_path.glob("*/attempt=*")
    ) == ["full", "since1"]
    matched_df = table.read(
        among=create_local_dataframe(spark, [(0,), (5,), (9,), (10,)], "key bigint")
    )
    assert (
        collect_sorted_rows(matched_df) == [(9, 9), (10, 0)]
        and table.read().count() == 50_000 - 9
    )
    assert "In(key, [" in matched_df._jdf.queryExecution().executedPlan().toString()


def test_expire_keeps_versions_written_by_other_runs(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(3):
        table.replace(spark.range(2))
    table.expire(2)
    assert sorted(os.listdir(tmp_path)) == [
        f"table_version={version}" for version in (0, 2, 3)
    ]


def test_rolling_checkpoint_keeps_only_latest_and_cleans_up_on_exit(spark):
    with RollingCheckpoint(spark, "test") as checkpoint:
        first = checkpoint(spark.range(3))
        second = checkpoint(first.selectExpr("id + 1 AS id"))
        assert collect_sorted_rows(second) == [(1,), (2,), (3,)]
        assert not folders.exists(spark, first.inputFiles()[0])
    assert not folders.exists(spark, second.inputFiles()[0])


def test_model_version_is_visible_only_after_settings_are_committed(
    spark, awkward_dir, tmp_path
):
    source_model = load_model_from_tables(spark, awkward_dir)
    model_dir = str(tmp_path)
    save_model(FactorModel(source_model.users, source_model.items), model_dir)
    with stop_before_commit("settings/"):
        save_model(
            FactorModel(source_model.users.limit(1), source_model.items), model_dir
        )
    loaded_model = load_model(spark, model_dir)
    assert (
        get_latest_model_version(spark, model_dir),
        loaded_model.settings,
        loaded_model.rank,
    ) == (0, None, 16)
    assert collect_sorted_rows(loaded_model.vectors()) == collect_sorted_rows(
        source_model.vectors()
    )

    settings = AlsSettings(
        rank=16, max_iter=3, reg_param=2, implicit_confidence=4.0, seed=2**40
    )
    save_model(
        FactorModel(source_model.users.limit(2), source_model.items, settings),
        model_dir,
    )
    assert (
        load_model(spark, model_dir).settings,
        load_model(spark, model_dir).users.count(),
    ) == (settings, 2)
