"""Detect and mask personal data (PII) with rules and a semi-Markov conditional random field (CRF).

Rules match well-formed e-mail addresses, IPv4 addresses, card numbers and phone numbers. The CRF handles cases that
patterns cannot: it scores whole candidate segments on shape and context features, then jointly decodes each line's
entity boundaries and kinds with dynamic programming. It detects other formats of those four kinds, as well as bank
accounts, national ids, dates of birth, addresses, names and secrets. Entities never span multiple lines.

The model is trained on a bounded number of lines. Inference is a single pass over the full texts and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, substring

from tastegrid.kernels import arrays
from tastegrid.llm.documents import select_texts
from tastegrid.llm.expressions import oversampling_fraction, deterministic_uniform
from tastegrid.llm.kernels.semi_markov import Segments, SemiMarkovCrf
from tastegrid.llm.kernels.span_features import (
    PREFILTER_PATTERN,
    N_FEATURES,
    TokenisedLines,
)
from tastegrid.llm.kernels.words import covered, slices
from tastegrid.llm.personal_examples import (
    ENTITY_TEMPLATES,
    Example,
    Span,
    generate_synthetic_examples,
)
from tastegrid.llm.personal_rules import find_rule_spans

ENTITY_KINDS = tuple(ENTITY_TEMPLATES)

EXAMPLES_PER_STEP = 24
EXCERPT_CHARACTERS = 200

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>"
ARROW_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_rule": pa.bool_(),
        }
    )
)


def fit(examples: Sequence[Example]) -> SemiMarkovCrf:
    """Train the CRF on annotated lines. Spans that match no candidate segment are treated as non-entities."""
    batches = []
    for batch in batched(examples, EXAMPLES_PER_STEP):
        labels = {
            (i, s.start, s.end): ENTITY_KINDS.index(s.kind)
            for i, example in enumerate(batch)
            for s in example.spans
        }
        segment_chunks, starts, ends = zip(
            *TokenisedLines([example.line for example in batch]).candidates()
        )
        segments = Segments(*map(np.concatenate, zip(*segment_chunks)))
        span_keys = zip(
            segments.lines.tolist(),
            np.concatenate(starts).tolist(),
            np.concatenate(ends).tolist(),
        )
        if len(segments.lines):
            batches.append(
                (segments, np.array([labels.get(key, -1) for key in span_keys]))
            )
    return SemiMarkovCrf.fit(batches, N_FEATURES, len(ENTITY_KINDS))


def fit_to_corpus(
    docs: DataFrame, max_documents: int = 500, n_examples: int = 4_000, seed: int = 0
) -> SemiMarkovCrf:
    """Train the CRF on ``n_examples`` synthetic lines, so no annotations are required.

    Non-entity words come from short excerpts of at most ``max_documents`` documents, sampled by hash.
    """
    excerpt = substring(
        "text", (length("text") / 2).cast("int"), EXCERPT_CHARACTERS
    ).alias("excerpt")
    hashed = select_texts(docs).select(
        deterministic_uniform("doc_id", "text", lit(seed)).alias("draw"), excerpt
    )
    candidates = hashed.filter(
        col("draw") < oversampling_fraction(max_documents, docs.count())
    )
    sample = candidates.orderBy("draw").limit(max_documents).collect()
    words = [
        word
        for row in sample
        for word in row.excerpt.split()[1:-1]
        if word.rstrip(".,").isalpha()
    ]
    return fit(generate_synthetic_examples(words, n_examples, seed))


def find_personal_data(
    docs: DataFrame, model: SemiMarkovCrf, mask: bool = False
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row. With ``mask``, add ``text`` with each span replaced by ``[KIND]``.

    Each span has a kind, start and exclusive end offsets in code points, and a ``by_rule`` flag. Spans are sorted by
    start, then in ``ENTITY_KINDS`` order. Spans from different rules may overlap; model spans never overlap any span.

    Null and empty texts have no spans, and long texts are never truncated. Spans depend only on the text, so duplicate
    rows get the same result, and ids and other columns may hold any value. Empty input returns no rows.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = detect_spans(batch["text"], model)
            columns = {"doc_id": batch["doc_id"], "spans": pa.array(spans, ARROW_SPANS)}
            if mask:
                columns["text"] = pa.array(
                    map(_mask_spans, batch["text"].to_pylist(), spans), pa.string()
                )
            yield pa.record_batch(columns)

    return select_texts(docs).mapInArrow(
        scan_batches,
        f"doc_id bigint, spans {SPANS_TYPE}" + (", text string" if mask else ""),
    )


def detect_spans(
    texts: pa.Array, model: SemiMarkovCrf
) -> list[list[tuple[str, int, int, bool]]]:
    """Return each text's sorted ``(kind, start, end, by_rule)`` spans.

    Lines that do not match ``PREFILTER_PATTERN`` have no candidates and are skipped.
    """
    line_lists = pc.split_pattern(texts, "\n")
    lines, n_lines = line_lists.flatten(), arrays.numbers(
        pc.list_value_length(line_lists)
    )
    text_ids = arrays.run_ids(n_lines)
    offsets = arrays.run_offsets(arrays.numbers(pc.utf8_length(lines)) + 1)
    offsets -= offsets[arrays.run_offsets(n_lines)][text_ids]
    matched = np.flatnonzero(
        arrays.numbers(pc.match_substring_regex(lines, PREFILTER_PATTERN))
    )
    lines, text_ids, offsets = (
        lines.take(matched).to_pylist(),
        text_ids[matched].tolist(),
        offsets[matched].tolist(),
    )

    rule_spans = [
        (line_id, span)
        for line_id, line in enumerate(lines)
        for span in find_rule_spans(line)
    ]
    spans_by_text = [[] for _ in range(len(texts))]
    for by_rule, spans in (
        (True, rule_spans),
        (False, _predict_spans(lines, rule_spans, model)),
    ):
        for line_id, (kind, start, end) in spans:
            spans_by_text[text_ids[line_id]].append(
                (kind, offsets[line_id] + start, offsets[line_id] + end, by_rule)
            )
    return [
        sorted(spans, key=lambda span: (span[1], ENTITY_KINDS.index(span[0])))
        for spans in spans_by_text
    ]


def _predict_spans(
    lines: Sequence[str], rule_spans: Sequence[tuple[int, Span]], model: SemiMarkovCrf
) -> Iterator[tuple[int, Span]]:
    """Yield the entities in each line's highest-scoring labelling, skipping those that overlap a rule match."""
    candidates = []
    for segments, starts, ends in TokenisedLines(lines).candidates():
        scores = model.scores(segments)
        idx, kinds = np.nonzero(model.may_be_chosen(scores))
        token_bounds = segments.starts[idx], (segments.starts + segments.sizes)[idx]
        candidates.append(
            (
                segments.lines[idx],
                starts[idx],
                ends[idx],
                *token_bounds,
                kinds,
                scores[idx, kinds],
            )
        )
    line_ids, starts, ends, start_tokens, end_tokens, kinds, scores = map(
        np.concatenate, zip(*candidates)
    )

    offsets = np.cumsum([0, *map(len, lines)])
    rule_intervals = np.array(
        [(offsets[i] + span.start, span.end - span.start) for i, span in rule_spans],
        np.int64,
    )
    in_rule_span = covered(*rule_intervals.reshape(-1, 2).T, offsets[-1])
    for first, size in zip(*arrays.runs(line_ids)):
        rows = slice(first, first + size)
        line_id = int(line_ids[first])
        for index in model.best_path(
            start_tokens[rows], end_tokens[rows], kinds[rows], scores[rows]
        ):
            span = Span(
                ENTITY_KINDS[kinds[first + index]],
                int(starts[first + index]),
                int(ends[first + index]),
            )
            if not in_rule_span[
                offsets[line_id] + span.start : offsets[line_id] + span.end
            ].any():
                yield line_id, span


def _mask_spans(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    """Replace spans with ``[KIND]`` placeholders. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
