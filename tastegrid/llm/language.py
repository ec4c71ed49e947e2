"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. Weights are trained with follow-the-regularised-leader
(FTRL) on a bounded sample balanced by language. A fifth of the sample is held out to calibrate probabilities by
temperature scaling. Prediction is a single pass over the full texts and needs no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from tastegrid.kernels import arrays
from tastegrid.llm.documents import select_texts
from tastegrid.llm.expressions import oversampling_fraction, deterministic_uniform
from tastegrid.llm.kernels.logistic import (
    Ftrl,
    SparseRows,
    SparseWeights,
    fit_temperature,
    softmax,
)
from tastegrid.llm.kernels.words import code_points, slices
from tastegrid.operators.relational import top_k_per_group
from tastegrid.operators.summing import sum_over_partitions

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

LONGEST_GRAM = 3
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

MAX_EXAMPLES = 4_000
CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Its size is bounded by ``N_FEATURES`` times the number of languages for any corpus."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: SparseWeights
    temperature: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, lang_pred, score)`` for every row, where ``score`` is the calibrated probability.

        Predictions depend only on the text, which is never truncated. Duplicate rows get the same result, and ids
        and other columns may hold any value. Ties resolve to the first language in code-point order. Null texts and
        texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Empty input
        returns no rows.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                preds = np.full(len(batch), len(self.languages))
                scores = np.zeros(len(batch))
                valid = arrays.numbers(
                    pc.match_substring_regex(batch["text"], LETTER_PATTERN)
                )
                if self.languages and valid.any():
                    logits = self.weights.logits(
                        tf_idf(batch["text"].filter(valid), self.idf)
                    )
                    preds[valid], scores[valid] = logits.argmax(axis=1), softmax(
                        logits / self.temperature
                    ).max(axis=1)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": labels.take(preds),
                        "score": scores,
                    }
                )

        return select_texts(docs).mapInArrow(
            predict_batches, "doc_id bigint, lang_pred string, score double"
        )


def fit(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, optimiser: Ftrl = Ftrl()
) -> LanguageModel:
    """Train on the rows of ``docs(doc_id, text, lang)`` that have a language label and at least one letter.

    At most ``max_examples`` rows, sampled by hash, are collected as sparse vectors to fit the weights.
    """
    labelled = select_texts(docs, col("lang").cast("string")).filter("lang IS NOT NULL")
    labelled = labelled.filter(col("text").rlike(LETTER_PATTERN))
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_examples + 1).collect()
    )
    if len(doc_counts) > max_examples:
        raise ValueError(f"There are more languages than max_examples={max_examples}.")
    languages = tuple(sorted(doc_counts))
    idf = _compute_idf(labelled, sum(doc_counts.values()))

    sample = _sample_vectors(
        labelled, doc_counts, max_examples // max(len(doc_counts), 1), idf
    )
    features = SparseRows(
        arrays.unpack(sample["grams"], np.int32)[0],
        *arrays.unpack(sample["weights"], np.float32),
    )
    labels = arrays.numbers(
        pc.index_in(sample["lang"], pa.array(languages, pa.string()))
    )
    is_holdout = arrays.numbers(sample["place"]) % CALIBRATION_STRIDE == 0
    weights = optimiser.fit(
        features.take(~is_holdout),
        labels[~is_holdout],
        N_FEATURES,
        max(len(languages), 1),
    )
    temperature = fit_temperature(
        weights.logits(features.take(is_holdout)), labels[is_holdout]
    )
    return LanguageModel(languages, idf, weights, temperature)


def gram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams in each text, after lowercasing and replacing ASCII non-letters with spaces."""
    lowered = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    byte_map = np.uint8(
        [
            byte if byte > 0x7F or chr(byte) in string.ascii_lowercase else 0x20
            for byte in range(256)
        ]
    )
    characters = code_points(byte_map[arrays.unpack(lowered, np.uint8)[0]])
    row_start_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    row_prefixes = np.repeat(
        row_start_keys[:-1], arrays.numbers(pc.utf8_length(lowered))
    )

    keys = []
    hashes = np.zeros(len(characters) + 1, np.uint32)
    for offset in range(LONGEST_GRAM):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + characters[offset:]) * np.uint32(
            0x9E3779B1
        )
        same_text = row_prefixes[: len(hashes)] == row_prefixes[offset:]
        keys.append(
            (row_prefixes[: len(hashes)] | hashes >> (32 - FEATURE_BITS))[same_text]
        )
    keys = np.sort(np.concatenate(keys))
    starts, counts = arrays.runs(keys)
    keys = keys[starts]
    return SparseRows(
        (keys % N_FEATURES).view(np.int32),
        counts,
        np.diff(np.searchsorted(keys, row_start_keys)),
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised vectors of ``(1 + log count) * idf``."""
    ngrams = gram_counts(texts)
    values = (1 + np.log(ngrams.values, dtype=np.float32)) * idf[ngrams.columns]
    norms = np.sqrt(np.bincount(arrays.run_ids(ngrams.sizes), values**2))
    return ngrams._replace(
        values=(values / np.repeat(norms, ngrams.sizes)).astype(np.float32)
    )


def _compute_idf(docs: DataFrame, n_docs: int) -> np.ndarray:
    def add_frequencies(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in slices([batch]):
            total += np.bincount(
                gram_counts(chunk["text"]).columns, minlength=N_FEATURES
            )

    doc_frequencies = sum_over_partitions(
        docs.select("text"), (N_FEATURES,), add_frequencies
    )
    return (1 + np.log((1 + n_docs) / (1 + doc_frequencies))).astype(np.float32)


def _sample_vectors(
    docs: DataFrame, doc_counts: dict[str, int], per_language: int, idf: np.ndarray
) -> pa.Table:
    """Collect ``(lang, place, grams, weights)`` for a stratified sample: each language's lowest-hash documents."""

    def vectorise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ngrams, weights, counts = tf_idf(batch["text"], idf)
            columns = [
                batch["lang"],
                batch["place"],
                arrays.pack(ngrams, counts),
                arrays.pack(weights, counts),
            ]
            yield pa.record_batch(columns, ["lang", "place", "grams", "weights"])

    fractions = create_map(
        *(
            lit(x)
            for lang, n in doc_counts.items()
            for x in (lang, oversampling_fraction(per_language, n))
        )
    )
    hashed = docs.withColumn("draw", deterministic_uniform("doc_id", "text"))
    candidates = hashed.filter(
        col("draw") < fractions.cast("map<string, double>")[col("lang")]
    )
    sample = top_k_per_group(candidates, ["lang"], ["draw"], per_language).select(
        "lang", "place", "text"
    )
    sample = sample.mapInArrow(
        vectorise_batches, "lang string, place int, grams binary, weights binary"
    ).toArrow()
    return sample.sort_by([("lang", "ascending"), ("place", "ascending")])
