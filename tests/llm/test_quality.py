import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm import quality
from tastegrid.llm.kernels.statistics import STATISTICS, text_statistics
from tastegrid.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    table,
)


def labelled_text(n):
    """Return a ``(text, label)`` pair. Every fourth text is deliberately corrupted in one of three ways."""
    words = generate_text(n, 30 + n % 170).split()
    corrupted_texts = [
        " | ".join(words),
        " ".join(f"{word}$$$" for word in words),
        " ".join(words[:5] * 20).upper(),
    ]
    return (corrupted_texts[n % 3], 0) if n % 4 == 0 else (" ".join(words), 1)


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


def test_text_statistics_match_hand_computed_values():
    actual = text_statistics(pa.array(["", "Go go go go go\n#1 now!", "go"]))
    char_ratios = [2 / 22, 12 / 22, 1 / 22, 1 / 22, 0, 0, 1 / 22]
    word_stats = [
        np.log(8),
        np.log(1 + 16 / 7),
        6 / 7,
        1 / 7,
        1 / 7,
        1 / 7,
        3 / 7,
        3 / 7,
        1 / 5,
    ]
    assert dict(zip(STATISTICS, actual[1])) == pytest.approx(
        dict(zip(STATISTICS, char_ratios + word_stats, strict=True))
    )
    assert not actual[0].any() and not actual[2, -3:].any()


def test_fourier_features_approximate_gaussian_kernel():
    features = quality.FourierFeatures.draw(np.zeros(6), np.ones(6), 20_000, seed=1)
    rows = np.random.default_rng(0).normal(size=(20, 6))
    points = features.standardised(rows)
    mapped = features(rows)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 6))
    np.testing.assert_allclose(mapped @ mapped.T, kernel, atol=0.03)


def test_isotonic_regression_pools_adjacent_violators():
    scores, rates = quality.fit_isotonic(
        np.arange(5.0), np.array([0, 0.8, 0.6, 0.1, 1]), np.array([1, 1, 1, 2, 1.0])
    )
    assert [*scores, *rates] == pytest.approx([0, 2.25, 4, 0, 0.4, 1])


def test_aggregated_normal_equations_give_full_ridge_solution(spark):
    texts, labels = zip(*map(labelled_text, range(200)))
    model = quality.fit(
        quality.document_statistics(table(spark, enumerate(texts))),
        make_labels_df(spark, enumerate(labels)),
    )
    design_matrix = model.features(text_statistics(pa.array(texts)).astype(np.float32))
    neg_gradient = design_matrix.T @ (labels - design_matrix @ model.weights)
    assert any(
        np.allclose(neg_gradient, [*(penalty * model.weights[:-1]), 0], atol=1e-6)
        for penalty in quality.PENALTIES
    )


def test_drops_held_out_low_quality_documents_and_keeps_clean_ones(spark):
    texts, labels = zip(*map(labelled_text, range(800)))
    docs = table(spark, enumerate(texts))
    filtered = quality.drop_low_quality(
        docs, make_labels_df(spark, enumerate(labels[:300]))
    )
    assert filtered.columns == docs.columns
    assert {row.doc_id for row in filtered.collect()} == {
        n for n, label in enumerate(labels) if label
    }


def test_filter_matches_score_threshold_without_shuffle(spark, tmp_path):
    texts, labels = zip(*map(labelled_text, range(100)))
    table(spark, [*enumerate(texts), *make_edge_case_rows()]).write.parquet(
        f"{tmp_path}/docs"
    )
    docs = spark.read.parquet(f"{tmp_path}/docs")
    labels_df = make_labels_df(spark, enumerate(labels))
    filtered = quality.drop_low_quality(docs, labels_df)
    assert sort_rows(filtered.select("doc_id")) == sort_rows(
        quality.score_quality(docs, labels_df).filter("score >= 0.3").select("doc_id")
    )
    assert "Exchange" not in get_physical_plan(filtered)


def test_filter_preserves_malformed_text_and_arbitrary_column_types(spark):
    features = quality.FourierFeatures.draw(
        np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), 2, seed=0
    )
    accept_all_model = quality.QualityModel(
        features, np.zeros(3), np.zeros(1), np.ones(1)
    )
    docs = table(spark, make_edge_case_rows()).selectExpr(
        # Deliberately replace this document's text with invalid UTF-8.
        "IF(doc_id = -5, string(X'61FF62'), text) AS text",
        "map('id', array(doc_id)) AS mended",
        "timestamp_micros(doc_id % 1000) AS `seen.at`",
        "NULL AS row",
        "1.25BD AS price",
    )
    filtered = accept_all_model.accepted(docs)
    select_exprs = ["md5(text)", "mended", "`seen.at`", "row", "price"]
    assert filtered.dtypes == docs.dtypes and sort_rows(
        filtered.selectExpr(*select_exprs)
    ) == sort_rows(docs.selectExpr(*select_exprs))


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    texts, labels = zip(*map(labelled_text, range(2400)))
    noisy_labels = [(n, label ^ (n % 5 == 0)) for n, label in enumerate(labels[:2000])]
    scores = quality.score_quality(
        table(spark, enumerate(texts)), make_labels_df(spark, noisy_labels)
    ).filter("doc_id >= 2000")
    mean_scores = scores.groupBy(scores.doc_id % 4 > 0).avg("score")
    assert dict(mean_scores.collect()) == pytest.approx(
        {False: 0.2, True: 0.8}, abs=0.05
    )


@pytest.mark.parametrize(
    ("labels", "constant"),
    [
        ([], 0.5),
        ([(-3, 1)], None),
        ([(-3, 1), (-3, 0), (-5, None), (None, 0), (-1, 0)], None),
    ],
)
def test_handles_edge_case_rows_and_labels(spark, labels, constant):
    rows = quality.score_quality(
        table(spark, make_edge_case_rows()), make_labels_df(spark, labels)
    ).collect()
    assert sort_rows([row.doc_id] for row in rows) == sort_rows(
        [doc_id] for doc_id, _ in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 and constant in (None, row.score) for row in rows)
    assert len({(row.text_hash, row.score) for row in rows}) == len(
        {row.text_hash for row in rows}
    )


def test_handles_empty_input(spark):
    assert (
        quality.drop_low_quality(
            table(spark, []), make_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )
