import numpy as np
import pytest

from tastegrid.llm import language, personal_data, quality
from tastegrid.llm.kernels.semi_markov import SemiMarkovCrf
from tastegrid.llm.models import load_model, save_model
from tastegrid.llm.personal_examples import generate_synthetic_examples
from tests.llm.corpora import sort_rows, generate_text, table
from tests.llm.test_language import rows as language_rows
from tests.llm.test_quality import labelled_text, make_labels_df


def save_and_reload(spark, model, folder):
    save_model(spark, model, f"{folder}/model.json")
    return load_model(spark, f"{folder}/model.json", type(model))


def test_reloaded_quality_model_filters_streaming_documents(spark, tmp_path):
    texts, labels = zip(*map(labelled_text, range(400)))
    train_docs, new_docs = (
        table(spark, enumerate(texts)).filter(predicate)
        for predicate in ("doc_id < 300", "doc_id >= 300")
    )
    model = quality.fit(
        quality.document_statistics(train_docs),
        make_labels_df(spark, enumerate(labels)),
    )
    new_docs.write.parquet(f"{tmp_path}/inbox")

    filtered = save_and_reload(spark, model, tmp_path).accepted(
        spark.readStream.schema(new_docs.schema).parquet(f"{tmp_path}/inbox")
    )
    writer = filtered.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/kept").awaitTermination()
    assert sort_rows(spark.read.parquet(f"{tmp_path}/kept").select("doc_id")) == [
        (n,) for n in range(300, 400) if labels[n]
    ]


def test_reloaded_language_model_gives_same_predictions(spark, tmp_path):
    docs = table(spark, language_rows(range(60), 30), "lang string")
    model = language.fit(docs)
    loaded = save_and_reload(spark, model, tmp_path)
    assert loaded.languages == model.languages and sort_rows(
        loaded.predict(docs)
    ) == sort_rows(model.predict(docs))


def test_saved_crf_preserves_weights_and_rejects_overwrite_and_wrong_type(
    spark, tmp_path
):
    model = personal_data.fit(
        generate_synthetic_examples(generate_text(1, 100).split(), 50, 0)
    )
    np.testing.assert_equal(vars(save_and_reload(spark, model, tmp_path)), vars(model))
    with pytest.raises(FileExistsError):
        save_model(spark, model, f"{tmp_path}/model.json")
    with pytest.raises(ValueError, match=SemiMarkovCrf.__name__):
        load_model(spark, f"{tmp_path}/model.json", quality.QualityModel)
