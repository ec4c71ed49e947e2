"""Tests for k-core filtering, connected components and item co-occurrence counts."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.kernels import arrays, baskets, scores
from tastegrid.operators import co_rating, graph
from tastegrid.queries import exploration, preparation, recommending
from tastegrid.sources.tables import create_local_dataframe
from tests import naive
from tests.compare import assert_same_table, collect_sorted_rows, run_sql, sql_settings
from tests.made_up import TRIPLE_SCHEMA, read_rows


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_k_core_and_components_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = naive.filter_valid_ratings(read_rows(data_dir, "ratings"))
    assert collect_sorted_rows(
        preparation.dense_rating_core(spark, data_dir)
    ) == naive.dense_core(rows)
    assert collect_sorted_rows(
        exploration.rating_components(spark, data_dir)
    ) == naive.components(rows)


def test_k_core_prunes_long_chain(spark):
    core = [(user, item, 1.0) for user in (-1, -2) for item in (0, -1, -1)]
    chain = [(user, item, 1.0) for user in range(300) for item in (user, user + 1)]
    ratings = create_local_dataframe(spark, core + chain, TRIPLE_SCHEMA)
    assert collect_sorted_rows(
        graph.filter_k_core(ratings, min_items=2, min_users=2)
    ) == sorted(core)
    assert graph.filter_k_core(ratings, min_items=3, min_users=2).isEmpty()


def test_distributed_contraction_finds_components_of_long_chains(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_FINAL_LINKS", 10)
    items = random.Random(0).sample(range(10**6), 600)
    rows = [
        (user, item, 1.0)
        for user in range(599)
        if user != 250
        for item in items[user : user + 2]
    ]
    rows += [(-1, -1, 1.0), (-2, -2, 1.0), (-2, -3, 1.0)]
    assert collect_sorted_rows(
        graph.find_connected_components(
            create_local_dataframe(spark, rows, TRIPLE_SCHEMA)
        )
    ) == naive.components(rows)


def test_path_compression_chunks_leave_memory_headroom(spark, monkeypatch):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 32_000)
    monkeypatch.setattr(
        graph, "_stars", lambda edges: pa.table({"node": [len(edges)], "root": [0]})
    )
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        chunk_sizes = graph._compress_paths(
            spark.range(0, 2000, 1, 1).selectExpr("id AS node", "0L AS root")
        )
    assert max(row.node for row in chunk_sizes.collect()) <= 250


def test_co_occurrence_counts_are_exact_when_skewed_keys_are_split(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(co_rating, "WORK_PER_BLOCK", 600)
    monkeypatch.setattr(baskets, "ENTRIES_PER_PASS", 20)
    monkeypatch.setattr(scores, "STRIP_SCORES", 70)
    expected = run_sql(recommending.CO_RATED_ITEMS_SQL, awkward_dir)
    assert_same_table(
        recommending.co_rated_items(spark, awkward_dir).toArrow(), expected
    )


def test_block_count_and_peak_memory_do_not_grow_with_basket_count():
    item_ids = np.arange(50)
    user_counts = np.full(50, 10**6)
    layout, high_load_layout = (
        co_rating._plan_block_layout(item_ids, user_counts, work, cores=2)
        for work in (1e9, 1e13)
    )
    assert layout.n_blocks == high_load_layout.n_blocks
    partitioned = next(
        baskets.partition_baskets(
            pa.table(
                {
                    "user_id": np.arange(200).repeat(50),
                    "item_id": np.tile(item_ids, 200),
                }
            ),
            layout,
        )
    )
    peak_bytes = []
    for n_slices in (2, 40):
        tracemalloc.start()
        (result,) = baskets.overlaps(0, [partitioned] * n_slices, layout, 3, 9)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert set(result["n_common"].to_pylist()) == {200 * n_slices}
    assert peak_bytes[1] < 1.1 * peak_bytes[0]
