"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-size linear model, so it can
be fitted to any number of labelled documents in one pass that sums normal equations per partition. The equations are
accumulated per fold, so the out-of-fold scores used for penalty selection and isotonic calibration need no extra
training pass.

Fitting and scoring scan the texts once and then use a table of sixteen statistics per document. Filtering rescans the
texts and scores them within each partition, since joining the scores back would shuffle the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    nullif,
    pmod,
    stddev_pop,
    struct,
)

from tastegrid.kernels import arrays
from tastegrid.llm.documents import DOCUMENT_KEY, select_keyed_texts, sanitize_text
from tastegrid.llm.kernels.statistics import STATISTICS, text_statistics
from tastegrid.llm.kernels.words import slices
from tastegrid.operators.summing import sum_over_partitions
from tastegrid.sources.workspace import ScratchSpace, checkpoint_table

# Below 0.5 because dropping a good document costs more than keeping a borderline one.
MIN_SCORE = 0.3

N_FOLDS = 4
PENALTIES = (0.003, 0.01, 0.03, 0.1, 0.3, 1.0, 3.0)

# Out-of-fold scores are clipped to [-1, 2] and grouped into bins of this width before the isotonic regression.
BIN_WIDTH = 0.005


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel between standardised statistics."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample a feature map. Squared bandwidth is the number of statistics, half the mean squared row distance."""
        frequencies = np.random.default_rng(seed).normal(
            0, len(mean) ** -0.5, (len(mean), n_features // 2)
        )
        return cls(mean, np.where(stddev > 1e-9, stddev, 1.0), frequencies)

    def standardised(self, statistics: np.ndarray) -> np.ndarray:
        """Return z-scores, soft-clipped to [-3, 3] to keep outliers close to the training data."""
        return 3 * np.tanh((statistics - self.centre) / (3 * self.scale))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the Fourier features of each row, followed by a 1 for the intercept."""
        angles = self.standardised(statistics) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over ``features``, with a monotonic calibration curve from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``(doc_id, text_hash, score)`` for each row of :func:`document_statistics`."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = self._probability(arrays.to_matrix(batch["statistics"]))
                yield batch.select(DOCUMENT_KEY).append_column(
                    "score", pa.array(scores)
                )

        return statistics.mapInArrow(
            score_batches, "doc_id bigint, text_hash bigint, score double"
        )

    def accepted(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter a batch or streaming DataFrame to rows whose text scores at least ``min_score``, keeping all columns.

        Whole rows pass through Python; if only the scores were returned, Spark would buffer the rows on the JVM heap.
        """

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, sanitized_text = batch.columns
                text = pc.coalesce(
                    sanitized_text,
                    row.field("text").cast(sanitized_text.type, safe=False),
                )
                for chunk in slices([pa.record_batch({"row": row, "text": text})]):
                    yield chunk.select(["row"]).filter(
                        self._probability(_batch_statistics(chunk)) >= min_score
                    )

        # Send a sanitized copy to Python only when the original text is null or malformed.
        sanitized_text = nullif(
            sanitize_text(col("text")), col("text").cast("string")
        ).alias("mended")
        rows = docs.select(struct("*").alias("row"), sanitized_text)
        return rows.mapInArrow(filter_batches, rows.select("row").schema).select(
            "row.*"
        )

    def _probability(self, statistics: np.ndarray) -> np.ndarray:
        raw_scores = self.features(statistics) @ self.weights
        return (
            np.interp(raw_scores, self.ridge_scores, self.probabilities)
            .clip(0, 1)
            .round(6)
        )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` and return ``(doc_id, text_hash, score)`` per row; the score is the probability of quality 1.

    Scores depend only on the text, so duplicate rows and identical texts score the same and other columns are ignored.
    Null text is scored as empty, and long text is not truncated. Rows with a null id are scored but never labelled.
    Null labels are dropped and duplicate labels are averaged. With no labels every score is 0.5, and empty input
    returns no rows.
    """
    statistics = checkpoint_table(document_statistics(docs), "statistics")
    return fit(statistics, labels).score(statistics)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`score_quality` score is at least ``min_score``, keeping all columns."""
    with ScratchSpace(docs.sparkSession, "quality") as scratch:
        return fit(scratch.table(document_statistics(docs)), labels).accepted(
            docs, min_score
        )


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text_hash, statistics)`` for every row."""

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.select(DOCUMENT_KEY).append_column(
                "statistics", arrays.from_matrix(_batch_statistics(batch))
            )

    return select_keyed_texts(docs).mapInArrow(
        compute_statistics, "doc_id bigint, text_hash bigint, statistics array<float>"
    )


def fit(
    statistics: DataFrame, labels: DataFrame, n_features: int = 256, seed: int = 0
) -> QualityModel:
    """Fit a model to all rows of :func:`document_statistics` labelled 0 or 1 in ``labels(doc_id, quality)``."""
    features = FourierFeatures.draw(*_compute_moments(statistics), n_features, seed)
    n_weights = 2 * features.frequencies.shape[1] + 1
    labels = labels.selectExpr("doc_id", "double(quality) AS label").filter(
        "label IN (0, 1)"
    )
    examples = statistics.join(
        labels.groupBy("doc_id").agg(avg("label").alias("label")), "doc_id"
    )
    # Assign folds by text hash so that duplicate texts cannot leak between training and validation.
    examples = examples.select(
        "statistics", "label", pmod("text_hash", lit(N_FOLDS)).alias("fold")
    )

    def accumulate_grams(total: np.ndarray, batch: pa.RecordBatch) -> None:
        design = np.column_stack(
            [
                features(arrays.to_matrix(batch["statistics"])),
                arrays.numbers(batch["label"]),
            ]
        )
        for fold in range(N_FOLDS):
            rows = design[arrays.numbers(batch["fold"]) == fold]
            total[fold] += rows.T @ rows

    fold_grams = sum_over_partitions(
        examples, (N_FOLDS, n_weights + 1, n_weights + 1), accumulate_grams
    )
    best_penalty = min(
        PENALTIES, key=lambda penalty: _out_of_fold_error(fold_grams, penalty)
    )
    curve = _calibration_curve(
        examples, features, _fit_fold_weights(fold_grams, best_penalty)
    )
    return QualityModel(
        features, solve_ridge(fold_grams.sum(axis=0), best_penalty), *curve
    )


def solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the weights given the Gram matrix of ``(features..., 1, label)``. The intercept is not penalised."""
    penalties = np.append(np.full(len(gram) - 2, penalty), 1e-9)
    return np.linalg.solve(gram[:-1, :-1] + np.diag(penalties), gram[:-1, -1])


def fit_isotonic(
    scores: np.ndarray, rates: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool-adjacent-violators on ascending scores; return the pools' mean scores and non-decreasing rates."""
    pools = []
    for pool in np.column_stack([scores * counts, rates * counts, counts]):
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, rate_sums, sizes = np.array(pools).T
    return score_sums / sizes, rate_sums / sizes


def _batch_statistics(batch: pa.RecordBatch) -> np.ndarray:
    return text_statistics(batch["text"]).astype(np.float32)


def _compute_moments(statistics: DataFrame) -> np.ndarray:
    columns = [col("statistics")[index] for index in range(len(STATISTICS))]
    moments = statistics.agg(
        array(*map(avg, columns)), array(*map(stddev_pop, columns))
    ).first()
    return np.nan_to_num(np.array(list(moments), float))


def _fit_fold_weights(fold_grams: np.ndarray, penalty: float) -> np.ndarray:
    """For each fold, return the weights fitted on all other folds."""
    return np.stack(
        [
            solve_ridge(train_gram, penalty)
            for train_gram in fold_grams.sum(axis=0) - fold_grams
        ]
    )


def _out_of_fold_error(fold_grams: np.ndarray, penalty: float) -> float:
    residual_weights = np.column_stack(
        [_fit_fold_weights(fold_grams, penalty), np.full(N_FOLDS, -1.0)]
    )
    return np.einsum("fi,fij,fj->", residual_weights, fold_grams, residual_weights)


def _calibration_curve(
    examples: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold_scores = (
                features(arrays.to_matrix(batch["statistics"])) @ fold_weights.T
            )
            raw_scores = fold_scores[
                np.arange(len(fold_scores)), arrays.numbers(batch["fold"])
            ]
            yield pa.record_batch(
                {"raw": raw_scores.clip(-1, 2), "label": batch["label"]}
            )

    scored = examples.mapInArrow(score_out_of_fold, "raw double, label double")
    bins = (
        scored.groupBy(F.round(col("raw") / BIN_WIDTH))
        .agg(avg("raw"), avg("label"), count("*"))
        .collect()
    )
    return (
        fit_isotonic(*np.array(sorted(bins), float).T[1:])
        if bins
        else (np.zeros(1), np.full(1, 0.5))
    )
