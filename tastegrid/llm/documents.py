"""Document keys, and helpers for joining per-document results back to the source rows.

A document is identified by its ``doc_id`` and text. Rows that match on both are duplicates and get the same result.
Rows that share only an id (including a null id) are different documents, distinguished by a hash of the text.
Null text is treated as empty, and malformed UTF-8 is converted to replacement characters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

DOCUMENT_KEY = ("doc_id", "text_hash")

# Words are delimited by ASCII whitespace, the only whitespace that Spark's regular expressions recognise.
WORD_PATTERN = r"\S+"

# With a few numeric columns per row, this limits the broadcast hash table to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def sanitize_text(text: Column) -> Column:
    """Convert text to the non-null, valid UTF-8 string that all operators work on."""
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any extra columns."""
    return docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text(col("text")).alias("text"),
        *extra_cols,
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and sanitized text as ``(doc_id, text_hash, text)``."""
    return select_texts(docs).select(
        "doc_id", xxhash64("text").alias("text_hash"), "text"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping one copy of each join key."""
    right = right.withColumnsRenamed({key: f"right_{key}" for key in keys})
    conditions = [col(key).eqNullSafe(col(f"right_{key}")) for key in keys]
    return left.join(right, conditions, how).drop(*(f"right_{key}" for key in keys))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if within the limit. Expects a materialised table of fixed-width rows."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def anti_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with no match in ``doc_keys(doc_id, text_hash)``, keeping all columns."""
    return _join_on_document_key(docs, doc_keys, "left_anti")


def semi_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with a match in ``doc_keys(doc_id, text_hash)``, keeping all columns."""
    return _join_on_document_key(docs, doc_keys, "left_semi")


def _join_on_document_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(
        doc_keys.select(*DOCUMENT_KEY).toDF("listed_id", "listed_hash")
    )
    same_text = xxhash64(sanitize_text(docs["text"])) == keys["listed_hash"]
    return docs.join(
        keys, docs["doc_id"].eqNullSafe(keys["listed_id"]) & same_text, how
    )
