from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm import language
from tastegrid.llm.kernels.logistic import Ftrl, SparseRows, fit_temperature, softmax
from tests.llm.corpora import (
    SYLLABLES,
    sort_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    table,
)

# Synthetic languages; the first two share most of their syllables.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [*SYLLABLES[3:], "sch", "ü", "ung"],
    "cc": "да не ко ми ст ов".split(),
}


def rows(ids, n_words):
    return [
        (n, generate_text(n, n_words, LANGUAGES[lang]), lang)
        for n in ids
        for lang in [["aa", "aa", "bb", "cc"][n % 4]]
    ]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit(
        table(spark, rows(range(800), 60), "lang string"), max_examples=450
    )


def test_ngram_counts_match_substring_counts():
    texts = ["Abab, ÄB!", "", "🙂 ab"]
    counts = language.gram_counts(pa.array(texts))
    for row_index, padded in enumerate([" abab  äb  ", "  ", " 🙂 ab "]):
        expected = Counter(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
        assert sorted(counts.take(np.array([row_index])).values) == sorted(
            expected.values()
        )


def test_idf_uses_all_labelled_documents_not_just_training_sample(model):
    ngram_ids = language.gram_counts(
        pa.array([text for _, text, _ in rows(range(800), 60)])
    ).columns
    np.testing.assert_allclose(
        model.idf,
        1 + np.log(801 / (1 + np.bincount(ngram_ids, minlength=len(model.idf)))),
        1e-6,
    )


def test_classifies_held_out_documents_with_high_confidence(spark, model):
    held_out = rows(range(1000, 1400), 25)
    predictions = (
        model.predict(table(spark, held_out, "lang string")).orderBy("doc_id").collect()
    )
    assert (
        np.mean(
            [row.lang_pred == lang for row, (*_, lang) in zip(predictions, held_out)]
        )
        > 0.98
    )
    assert 0.9 < np.mean([row.score for row in predictions]) < 1
    assert "Exchange" not in get_physical_plan(
        model.predict(spark.range(1).selectExpr("id AS doc_id", "'a' AS text"))
    )


def test_prediction_uses_full_text_of_long_document(spark, model):
    text = (
        generate_text(1, 3000, LANGUAGES["aa"][:2])
        + " "
        + generate_text(2, 90_000, LANGUAGES["cc"])
    )
    assert model.predict(table(spark, [(1, text)])).first().lang_pred == "cc"


def test_l1_penalty_zeroes_uninformative_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 400)
    columns = np.column_stack([labels, rng.integers(2, 100, 400)]).ravel()
    examples = SparseRows(columns, np.ones(800, np.float32), np.full(400, 2))
    dense_model, sparse_model = (
        Ftrl(l1=l1).fit(examples, labels, 100, 2) for l1 in (0, 2)
    )
    assert sparse_model.by_class.shape[1] < 6 < 90 < dense_model.by_class.shape[1]
    assert (sparse_model.logits(examples).argmax(axis=1) == labels).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_fit_and_predict_handle_edge_case_rows(spark):
    edge_cases = [
        (doc_id, text, [None, "aa", "bb"][n % 3])
        for n, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    edge_cases += [(5, "12 + 3 = 15 🙂", "letterless")]
    docs = table(spark, edge_cases, "lang string")
    fitted_model = language.fit(docs)
    actual = fitted_model.predict(docs).selectExpr(
        "doc_id", "lang_pred = 'und'", "score = 0", "score <= 1"
    )
    expected_flags = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text, _ in edge_cases
    ]
    assert fitted_model.languages == ("aa", "bb")
    assert sort_rows(actual) == sort_rows(
        (doc_id, no_letters, no_letters, True) for doc_id, no_letters in expected_flags
    )


def test_fit_and_predict_handle_empty_input(spark):
    fitted_model = language.fit(table(spark, [], "lang string"))
    assert sort_rows(fitted_model.predict(table(spark, [(1, "text")]))) == [
        (1, "und", 0.0)
    ]
    assert fitted_model.predict(table(spark, [])).collect() == []
