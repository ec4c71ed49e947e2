"""Predefined corpus queries over a directory containing the ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, sha2

from tastegrid.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    shards,
    tokens,
)
from tastegrid.llm.fingerprints import fingerprint_documents
from tastegrid.llm.personal_rules import RULES
from tastegrid.llm.substrings import remove_duplicate_substrings
from tastegrid.session import core_count
from tastegrid.sources import folders
from tastegrid.sources.workspace import resolve_output_dir

TOKEN_LIMIT = 512

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it is too small for the reader to split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    n_cores = core_count(spark)
    has_few_files = len(docs.inputFiles()) < n_cores
    if (
        has_few_files
        and folders.size(spark, f"{data_dir}/documents.parquet")
        < n_cores * MIN_SPLIT_BYTES
    ):
        return docs.repartition(n_cores, "doc_id")
    return docs


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels, excluding the 20% held out for testing."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out(5, 0))


def _is_held_out(n_buckets: int, bucket: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_buckets)
        .eqNullSafe(bucket)
        .alias("held_out")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with source weights 1, 2, 3, 1, 2, 3, ..."""
    docs = read_documents(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark passages, with a count and digest of the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    report = decontamination.detect_contamination(
        read_documents(spark, data_dir), benchmark
    )
    digest = "sha2(array_join(item_ids, ','), 256) AS items_sha256"
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        digest,
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), placed AS (
    SELECT is_item, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next
    FROM placed
), windows AS (
    SELECT id AS item_id, len(next) AS length, array_to_string(next, ' ') AS phrase
    FROM ahead WHERE is_item AND len(next) = least(n, 13)
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + length)) AS hit
    FROM (SELECT id, place, length, array_to_string(next[:length], ' ') AS phrase
          FROM ahead, (SELECT DISTINCT length FROM windows) WHERE NOT is_item)
    JOIN windows USING (length, phrase)
)
SELECT id AS doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's order-sensitive signature."""
    return fingerprint_documents(read_documents(spark, data_dir)).select(
        "doc_id", "signature"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the rule-based matches."""

    def format_spans(column: str) -> Column:
        return expr(
            f"array_join(transform({column}, s -> printf('%s:%d:%d', s.kind, s.start, s.end)), ',')"
        )

    docs = read_documents(spark, data_dir)
    detections = personal_data.find_personal_data(
        docs, personal_data.fit_to_corpus(docs)
    )
    counts = [
        expr(f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}")
        for kind in RULES
    ]
    return detections.withColumn("base", expr("filter(spans, s -> s.by_rule)")).select(
        "doc_id",
        *counts,
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted class, and whether its label was held out from training."""
    scores = quality.score_quality(
        read_documents(spark, data_dir), training_labels(spark, data_dir)
    )
    predicted = (col("score") >= quality.MIN_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out(5, 0), "score", predicted)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    return (
        language.fit(docs.filter(~held_out))
        .predict(docs)
        .select("doc_id", held_out, "lang_pred", "score")
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write all documents as token shards in training order and return an index of each sequence's location."""
    return write_training_shards(read_documents(spark, data_dir), folder, vocabulary)


def write_training_shards(
    docs: DataFrame, folder: str | None = None, vocabulary: str | None = None
) -> DataFrame:
    """Write shards to ``folder`` (a new directory by default) and return the index with a ``folder`` column added."""
    folder = resolve_output_dir(docs.sparkSession, folder, "shards")
    return shards.write_shards(
        docs, folder, tokens.load_encoder(vocabulary)
    ).withColumn("folder", lit(folder))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first; return words removed per document and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(
        read_documents(spark, data_dir), separator=" "
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


REPEATED_PASSAGES_SQL = r"""
WITH placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS phrase
    FROM placed
), judged AS (
    SELECT *, place + 19 <= n AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = tokens.count_tokens(
        read_documents(spark, data_dir), tokens.load_encoder(vocabulary)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, label each cluster with its lowest id, and flag the document to keep."""
    clusters = near_duplicates.find_duplicate_clusters(read_documents(spark, data_dir))
    return clusters.selectExpr("doc_id", "class_id", "class_size", "is_first AS keep")
