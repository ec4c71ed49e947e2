"""Tests for the built-in queries and the corpus pipeline, using sample tables and a synthetic corpus."""

import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from tastegrid.llm import __main__ as command_line
from tastegrid.llm import documents, queries, shards
from tastegrid.sources.tables import create_local_dataframe
from tastegrid.sources.workspace import checkpoint_table
from tests.compare import assert_same_table, run_sql, sql_settings
from tests.llm.corpora import make_edge_case_rows, generate_text, table
from tests.llm.test_personal_data import find_reference_rule_spans
from tests.llm.test_quality import labelled_text


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["benchmark_overlap", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    assert_same_table(
        query(spark, small_dir).toArrow(),
        run_sql(sql, small_dir, ["documents", "benchmark"]),
    )


def test_source_mix_approximately_preserves_total_word_count(spark, small_dir):
    mix_df = queries.source_mix(spark, small_dir)
    sampled_size, total_size, max_size = mix_df.selectExpr(
        "sum(taken)", "sum(size)", "max(size)"
    ).first()
    assert abs(sampled_size - total_size) < 2 * max_size


def test_personal_data_digests_match_reference_rule_spans(spark, small_dir):
    spans_df = queries.personal_data_spans(spark, small_dir).join(
        queries.read_documents(spark, small_dir), "doc_id"
    )
    for row in spans_df.collect():
        spans = sorted(find_reference_rule_spans(row.text), key=lambda span: span[1])
        expected = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans) and {
            *expected
        } <= {*row.spans.split(",")}


def test_quality_predictions_are_accurate_on_held_out_documents(spark, medium_dir):
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    rows = (
        queries.quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    assert sum(row.predicted == row.quality for row in rows) > 0.97 * len(rows)


def test_language_predictions_are_accurate_on_held_out_documents(spark, medium_dir):
    df = queries.predicted_languages(spark, medium_dir).join(
        queries.read_documents(spark, medium_dir), "doc_id"
    )
    assert (
        df.filter("held_out").agg(expr("avg(int(lang = lang_pred))")).first()[0] > 0.98
    )


@pytest.mark.parametrize(
    "query", ["document_fingerprints", "near_duplicate_classes", "token_counts"]
)
def test_cli_writes_same_result_for_duplicate_texts(
    spark, small_dir, tmp_path, vocabulary, monkeypatch, query
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main([query, small_dir, "--output", f"{tmp_path}/result"])
    docs = queries.read_documents(spark, small_dir)
    rows = spark.read.parquet(f"{tmp_path}/result").join(docs, "doc_id").collect()
    assert (
        len({(row.text, str(row[1])) for row in rows})
        == len({row.text for row in rows})
        < len(rows)
        == docs.count()
    )


def write_corpus(spark, data_dir, rows, labels, benchmark_items):
    table(spark, rows, "source string").write.parquet(f"{data_dir}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_dataframe(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_pipeline_stage_filters_expected_documents(
    spark, tmp_path, vocabulary, monkeypatch
):
    texts, labels = zip(*map(labelled_text, range(300)))
    injected = {
        300: texts[150],
        301: texts[149] + " Ka lo.",
        302: f"{generate_text('own', 60)} {generate_text('item', 20)}",
    }
    rows = [
        (n, text, f"s{n % 3}" if n else None)
        for n, text in [*enumerate(texts), *injected.items(), *make_edge_case_rows()]
    ]
    write_corpus(
        spark, tmp_path, rows, enumerate(labels), [(1, generate_text("item", 20))]
    )

    docs, stage_id_counts = queries.read_documents(spark, str(tmp_path)), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, checkpoint_table(
            stage(spark, docs, str(tmp_path)), "stage"
        )
        assert docs.dtypes == input_dtypes
        stage_id_counts.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    quality_ids = {n for n, label in enumerate(labels) if label}
    known_ids = set(range(303))
    assert [ids.keys() & known_ids for ids in stage_id_counts[:3]] == [
        quality_ids | {300, 301, 302},
        quality_ids | {302},
        quality_ids,
    ]
    assert (
        stage_id_counts[3].keys() <= stage_id_counts[2].keys()
        and max(stage_id_counts[3].values()) > 1
    )

    # The end-to-end run must match, even when no table that scales with the corpus is small enough to broadcast.
    monkeypatch.setattr(documents, "MAX_BROADCAST_ROWS", -1)
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        index = corpus_pipeline.run(
            spark, str(tmp_path), f"{tmp_path}/shards"
        ).collect()
    assert {doc_id for row in index for doc_id in row.doc_ids} == stage_id_counts[
        3
    ].keys()
    assert len(list(shards.read_sequences(f"{tmp_path}/shards"))) == len(index)


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    table(spark, enumerate("abcd")).write.parquet(f"{tmp_path}/documents.parquet")

    def run_with_filters(**filters):
        stages = [
            (name, lambda _, docs, *__, predicate=predicate: docs.filter(predicate))
            for name, predicate in filters.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(
            spark, str(tmp_path), stage_folder=f"{tmp_path}/stages"
        )

    failing_predicate = "isnull(assert_true(doc_id < 0, 'stopped by the test'))"
    with pytest.raises(Exception, match="stopped by the test"):
        run_with_filters(first="doc_id > 0", second=failing_predicate, last="true")
    resumed_df = run_with_filters(
        first=failing_predicate, second="doc_id < 3", last="true"
    )
    assert sorted(row.text for row in resumed_df.collect()) == ["b", "c"]


def test_pipeline_handles_empty_tables(spark, tmp_path, vocabulary):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
