import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tastegrid.llm import mixing
from tastegrid.sources.tables import create_local_dataframe
from tests.llm.corpora import sort_rows, make_edge_case_rows, table


def make_weights_df(spark, weights):
    return create_local_dataframe(
        spark, weights.items(), "source string, weight double"
    )


def index_by_source(plan):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_cyclic_weights_are_assigned_in_code_point_order_nulls_last(spark):
    docs = table(
        spark,
        [(1, "a", name) for name in [None, "b", "🙂", "Z", "￮", "b", ""]],
        "source string",
    )
    assert dict(mixing.cyclic_weights(docs).collect()) == {
        "": 1,
        "Z": 2,
        "b": 3,
        "￮": 1,
        "🙂": 2,
        None: 3,
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {
        "tiny": 10,
        "small": 80,
        "large": 500,
        "huge": 400,
        "unwanted": 10,
        "blank": 0,
    }
    docs = table(
        spark,
        [(n, "w " * size, name) for n, (name, size) in enumerate(sizes.items())],
        "source string",
    )
    weights = make_weights_df(
        spark, {"tiny": 1, "small": 1, "large": 1, "huge": 2, "blank": 5, "absent": 9}
    )
    # Capping "tiny" raises the target for "small" from 200 to 242.5, which exceeds its own cap of 240.
    expected = {
        "tiny": 30,
        "small": 240,
        "large": 730 / 3,
        "huge": 1460 / 3,
        "unwanted": 0,
        "blank": 0,
    }
    assert dict(
        mixing.plan_mix(docs, weights).select("source", "target").collect()
    ) == pytest.approx(expected)


def test_deep_tree_meets_targets_within_one_document_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rows = [
        (n, "w " * (1 + n * 7 % 40), "hot" if n % 3 else f"s{n % 4}")
        for n in range(3000)
    ]
    docs = table(spark, rows, "source string")
    weights = mixing.cyclic_weights(docs)
    plan = mixing.plan_mix(docs, weights)
    for source_rows in index_by_source(plan).values():
        rate = source_rows[0].target / source_rows[0].source_size
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            < 40
        )
        assert {row.copies for row in source_rows} <= {
            np.floor(rate),
            np.ceil(rate),
        } and rate <= 3
    assert sort_rows(mixing.plan_mix(docs.repartition(5), weights)) == sort_rows(plan)


def test_sampling_rate_is_independent_of_document_length(spark):
    sizes, n_sources = [1, 2, 5, 20, 100], 1500
    rows = [
        (5 * source + n, "w " * size, str(source))
        for source in range(n_sources)
        for n, size in enumerate(sizes)
    ]
    docs = table(spark, rows, "source string")
    mean_copies = (
        mixing.plan_mix(docs, mixing.cyclic_weights(docs, [1]), share=1.3)
        .groupBy("size")
        .avg("copies")
    )
    assert dict(mean_copies.collect()) == pytest.approx(
        dict.fromkeys(sizes, 1.3), abs=4 * (0.21 / n_sources) ** 0.5
    )


def test_apply_mix_follows_plan_for_edge_case_rows(spark):
    rows = [
        (doc_id, text, None if n % 4 else "a")
        for n, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    docs = table(spark, rows, "source string")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs), share=1.5)
    expected_sizes = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text, _ in rows
    ]
    assert sort_rows(plan.select("doc_id", "size")) == sort_rows(expected_sizes)
    assert plan.filter("size = 0 AND copies > 0").isEmpty()

    mixed = mixing.apply_mix(docs, plan)
    assert mixed.dtypes == docs.dtypes
    expected_counts = Counter(
        key for row in plan.collect() for key in [(row.doc_id, row.source)] * row.copies
    )
    assert Counter(sort_rows(mixed.select("doc_id", "source"))) == expected_counts


def test_handles_empty_input(spark):
    docs = table(spark, [], "source string")
    assert (
        mixing.apply_mix(
            docs, mixing.plan_mix(docs, mixing.cyclic_weights(docs))
        ).collect()
        == []
    )
