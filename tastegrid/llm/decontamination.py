"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Winnowing keeps the minimum of every ``w`` consecutive ``k``-gram hashes. A span of ``k + w - 1`` words contains one
such window, so it yields the same fingerprint wherever it occurs: joining documents to the benchmark on fingerprint
finds every shared span of that length. Each candidate is then extended to a full window and verified by exact match.

Only Spark built-in functions are used. Words are runs of ASCII alphanumeric and non-ASCII characters,
with A to Z lower-cased.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
)

from tastegrid.llm.documents import (
    DOCUMENT_KEY,
    null_safe_join,
    select_keyed_texts,
    sanitize_text,
    anti_join_documents,
)
from tastegrid.llm.expressions import (
    unpack_hash,
    positional_gram_hashes,
    unpack_position,
    sliding_reduce,
)
from tastegrid.sources.workspace import ScratchSpace, checkpoint_table

# Matches both cases, so words can be counted without lower-casing the text.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

WINDOW_WORDS = 13

# A document is contaminated if at least one in this many of its words overlaps the benchmark.
CONTAMINATION_DENOMINATOR = 20

# Broadcast the benchmark windows up to this size to avoid shuffling the corpus.
MAX_BROADCAST_BYTES = 128 << 20
ROW_OVERHEAD_BYTES = 64


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_denominator: int = CONTAMINATION_DENOMINATOR,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, contaminated)`` for every row of ``docs``.

    A window is ``window`` consecutive words of an item in ``benchmark(item_id, text)``, or the entire item if it is
    shorter. ``n_hit`` counts the document's words covered by any matching window, and ``item_ids`` lists the matched
    items as sorted strings.

    Null and empty texts have no words and never match; very long texts are searched in full. Duplicate rows get the
    same result and duplicate items count once. An item with a null id counts towards ``n_hit`` but is not listed.
    Other columns are ignored. An empty corpus returns no rows, and an empty benchmark produces no matches.
    """
    word_counts = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, regexp_count("text", lit(WORD_PATTERN)).alias("n_words")
    )
    joined = null_safe_join(
        word_counts,
        find_overlaps(docs, benchmark, window).drop("n_words"),
        DOCUMENT_KEY,
        "left",
    )
    report = joined.selectExpr(
        "doc_id",
        "bigint(n_words)",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
    )
    return report.withColumn("contaminated", _is_contaminated(threshold_denominator))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_denominator: int = CONTAMINATION_DENOMINATOR,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`detect_contamination` flags, preserving all columns."""
    return anti_join_documents(
        docs,
        find_overlaps(docs, benchmark, window).filter(
            _is_contaminated(threshold_denominator)
        ),
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_words, n_hit, item_ids)`` for documents that contain any benchmark window."""
    with ScratchSpace(docs.sparkSession, "benchmark") as scratch:
        windows = scratch.table(_benchmark_windows(benchmark, window))
        row_bytes = (
            octet_length(concat_ws("", "phrase", "item_id")) + ROW_OVERHEAD_BYTES
        )
        spans, n_bytes = windows.agg(collect_set("span"), F.sum(row_bytes)).first()
        can_broadcast = (n_bytes or 0) <= MAX_BROADCAST_BYTES

        anchors = windows.select("fingerprint", "offset", "length")
        phrases = windows.select("phrase", "item_id")
        candidates = _find_candidate_matches(
            docs, anchors.distinct(), sorted(spans) or [window], can_broadcast
        )
        occurrences = candidates.join(
            F.broadcast(phrases) if can_broadcast else phrases, "phrase"
        )
        overlaps = occurrences.groupBy(*DOCUMENT_KEY, "n_words").agg(
            _count_covered_words(collect_set(struct("start", "length"))).alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        return checkpoint_table(overlaps, "overlaps")


def window_min_hashes(words: Column, span: int) -> Column:
    """Return the minimum positional k-gram hash in each sliding window of ``span`` words; the leftmost on ties."""
    k = min(span, (span + 3) // 2)
    return sliding_reduce(positional_gram_hashes(words, k), span - k + 1, least)


def _tokenize(text: Column) -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _is_contaminated(threshold_denominator: int) -> Column:
    return expr(f"n_hit > 0 AND {threshold_denominator} * n_hit >= n_words")


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct windows, with their fingerprint and its offset within the window.

    Short items need a shorter guaranteed ``span``. Those spans are powers of two, so a few cover all lengths.
    """
    items = benchmark.select(
        col("item_id").cast("string"),
        _tokenize(sanitize_text(col("text"))).alias("words"),
    )
    starts = explode(sequence(lit(1), greatest(size("words") - window + 1, lit(1))))
    windows = items.withColumn("start", starts).select(
        "item_id", F.slice("words", "start", window).alias("words")
    )
    windows = (
        windows.withColumn("length", size("words")).filter("length > 0").distinct()
    )

    spans = sorted(
        {window, *(1 << power for power in range(window.bit_length()))}, reverse=True
    )
    span = coalesce(*(when(col("length") >= n, n) for n in spans))
    anchor = coalesce(
        *(
            when(col("length") >= n, window_min_hashes(col("words"), n)[0])
            for n in spans
        )
    )
    return windows.withColumn("anchor", anchor).select(
        "item_id",
        "length",
        span.alias("span"),
        array_join("words", " ").alias("phrase"),
        unpack_hash(col("anchor")).alias("fingerprint"),
        unpack_position(col("anchor")).alias("offset"),
    )


def _find_candidate_matches(
    docs: DataFrame, anchors: DataFrame, spans: Sequence[int], broadcast: bool
) -> DataFrame:
    """Return a candidate window ``(doc_id, text_hash, n_words, start, length, phrase)`` for each fingerprint match."""
    tokenized = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, _tokenize(col("text")).alias("words")
    )
    min_hashes = concat(
        *(array_distinct(window_min_hashes(col("words"), span)) for span in spans)
    )
    # A plain explode would make Spark infer a filter that recomputes every fingerprint.
    fingerprints = tokenized.withColumn("mark", min_hashes).withColumn(
        "mark", explode_outer("mark")
    )
    fingerprints = fingerprints.withColumn("fingerprint", unpack_hash(col("mark")))
    start = unpack_position(col("mark")) - col("offset")
    if broadcast:
        matches = fingerprints.join(F.broadcast(anchors), "fingerprint").withColumn(
            "start", start
        )
    else:
        intervals = collect_set(struct(start.alias("start"), "length")).alias("places")
        matched_docs = (
            fingerprints.drop("words")
            .join(anchors.hint("rebalance"), "fingerprint")
            .groupBy(*DOCUMENT_KEY)
            .agg(intervals)
        )
        matched_docs = null_safe_join(
            select_keyed_texts(docs), matched_docs, DOCUMENT_KEY
        ).withColumn("words", _tokenize(col("text")))
        matches = matched_docs.select(*DOCUMENT_KEY, "words", inline("places"))
    phrase = array_join(F.slice("words", col("start") + 1, "length"), " ")
    return matches.select(
        *DOCUMENT_KEY,
        size("words").alias("n_words"),
        "start",
        "length",
        when(expr("start >= 0 AND start + length <= size(words)"), phrase).alias(
            "phrase"
        ),
    )


def _count_covered_words(intervals: Column) -> Column:
    """Count the words covered by the union of ``(start, length)`` intervals."""

    def merge_interval(acc: Column, interval: Column) -> Column:
        end = greatest(interval["start"] + interval["length"], acc["end"])
        covered = acc["covered"] + end - greatest(interval["start"], acc["end"])
        return struct(covered.alias("covered"), end.alias("end"))

    initial = struct(lit(0).cast("bigint").alias("covered"), lit(0).alias("end"))
    return aggregate(sort_array(intervals), initial, merge_interval)["covered"]
