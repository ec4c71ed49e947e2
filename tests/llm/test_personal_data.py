"""All names, addresses, numbers and credentials in this file are synthetic test data."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm import personal_data
from tastegrid.llm.kernels.semi_markov import Segments, SemiMarkovCrf
from tastegrid.llm.personal_examples import generate_synthetic_examples
from tastegrid.llm.personal_rules import find_rule_spans
from tests.llm.corpora import sort_rows, make_edge_case_rows, generate_text, table


def is_luhn_valid(digits):
    return (
        sum(
            int(c)
            for n, d in enumerate(reversed(digits))
            for c in str(int(d) * (1 + n % 2))
        )
        % 10
        == 0
    )


def find_reference_rule_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match, digits: 9 <= len(digits) <= 15,
        ),
    }
    for kind, (pattern, is_valid) in rules.items():
        yield from (
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if is_valid(m[0], re.sub("[^0-9]", "", m[0]))
        )


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.fit_to_corpus(
        table(
            spark,
            [(n, generate_text(n, 80)) for n in range(100)] + make_edge_case_rows(),
        )
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- (é\n",
                "b.c",
                "0",
                "1.",
                "255.",
                "256",
                "0001",
                "4111",
                "1111",
                "000000",
            ]
        )
    )
)
def test_rule_spans_match_reference_regexes(fragments):
    assert list(find_rule_spans("".join(fragments))) == list(
        find_reference_rule_spans("".join(fragments))
    )


def test_rules_take_linear_time_on_long_character_runs():
    assert not list(
        find_rule_spans(
            "a" * 300_000 + " @ " + "1" * 300_000 + " " + "9" * 9000 + ".1.1.1"
        )
    )


def enumerate_labellings(segments, n_kinds, min_start=0):
    """Yield every labelling of non-overlapping candidate segments as a list of ``(index, kind)`` pairs."""
    yield []
    for index in np.flatnonzero(segments.starts >= min_start):
        for rest in enumerate_labellings(
            segments, n_kinds, segments.starts[index] + segments.sizes[index]
        ):
            yield from ([(index, kind), *rest] for kind in range(n_kinds))


@pytest.mark.parametrize("seed", range(8))
def test_crf_expectations_and_best_path_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    starts, sizes = np.array(
        [
            (start, size)
            for start in range(5)
            for size in (1, 2, 3)
            if rng.random() < 0.7
        ]
    ).T
    segments = Segments(0 * starts, starts, sizes, np.arange(len(starts))[:, None])
    crf = SemiMarkovCrf(rng.normal(size=(len(starts), 2)), rng.normal(size=(2, 2)))
    ends = starts + sizes

    labellings = list(enumerate_labellings(segments, 2))
    segment_counts = np.zeros((len(labellings), len(starts), 2))
    transition_counts = np.zeros((len(labellings), 2, 2))
    for i, labelling in enumerate(labellings):
        for (index, kind), (next_index, next_kind) in zip(
            labelling, [*labelling[1:], (None, None)]
        ):
            segment_counts[i, index, kind] = 1
            if next_index is not None and ends[index] == starts[next_index]:
                transition_counts[i, kind, next_kind] += 1
    scores = np.tensordot(segment_counts, crf.weights) + np.tensordot(
        transition_counts, crf.touching
    )
    probabilities = np.exp(scores) / np.exp(scores).sum()
    for actual, counts in zip(
        crf.expectations(segments), (segment_counts, transition_counts)
    ):
        np.testing.assert_allclose(
            actual, np.tensordot(probabilities, counts, 1), atol=1e-9
        )

    indices, kinds = np.nonzero(crf.may_be_chosen(crf.weights))
    path = crf.best_path(
        starts[indices], ends[indices], kinds, crf.weights[indices, kinds]
    )
    assert list(zip(indices[path], kinds[path])) == labellings[scores.argmax()]


def test_detects_exact_span_boundaries_and_kinds_on_held_out_lines(model):
    examples = generate_synthetic_examples(
        generate_text("held out", 3000).split(), 1000, seed=1
    )
    spans_by_line = personal_data.detect_spans(
        pa.array([example.line for example in examples]), model
    )
    predicted = {
        (n, *span[:3]) for n, spans in enumerate(spans_by_line) for span in spans
    }
    expected = {
        (n, *span) for n, example in enumerate(examples) for span in example.spans
    }
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))
    n_expected, n_correct = (
        Counter(kind for _, kind, *_ in spans)
        for spans in (expected, expected & predicted)
    )
    assert all(
        n_correct[kind] > 0.75 * n_expected[kind] for kind in personal_data.ENTITY_KINDS
    )


def test_masks_model_and_rule_matches_without_false_positives(spark, model):
    expected_by_text = {
        "🙂 ask Dr. Quilla Norvane first\nor ann@example.org": "🙂 ask Dr. [NAME] first\nor [EMAIL]",
        "ring (202) 555-0143 or +1 (202) 555-0199 today": "ring [PHONE] or [PHONE] today",
        "cards 4111 1111 1111 1111 and 4111111111111112 failed": "cards [CARD] and [CARD] failed",
        "she was born on 1984-03-17 and moved on 1999-05-02": "she was born on [BIRTH_DATE] and moved on 1999-05-02",
        "he lives at 12 Marlow Street with bob [at] example [dot] com": "he lives at [ADDRESS] with [EMAIL]",
        'set token = "0f1e2d3c4b5a69788796a5b4c3d2e1f0" on 192.0.2.7.': 'set token = "[SECRET]" on [IP].',
    }
    expected_by_text |= {
        text: text
        for text in [
            "Under the Open Data License, Version 2.0.",
            "it cost 19.99 in 2021, up 12%",
        ]
    }
    actual = personal_data.find_personal_data(
        table(spark, enumerate(expected_by_text)), model, mask=True
    )
    assert sort_rows(actual.select("doc_id", "text")) == sort_rows(
        enumerate(expected_by_text.values())
    )


def test_handles_edge_case_rows_and_span_at_end_of_long_text(spark, model):
    long_text = "7 " * 6000 + generate_text(1, 50_000) + " z@example.org"
    rows = personal_data.find_personal_data(
        table(spark, [*make_edge_case_rows(), (1, long_text)]), model
    ).collect()
    assert sort_rows(
        (row.doc_id, len(row.spans)) for row in rows if row.doc_id != 1
    ) == sort_rows((doc_id, 0) for doc_id, _ in make_edge_case_rows())
    assert [tuple(row.spans[-1]) for row in rows if row.spans] == [
        ("email", len(long_text) - 13, len(long_text), True)
    ]


def test_handles_empty_input(spark):
    docs = table(spark, [])
    assert (
        personal_data.find_personal_data(
            docs, personal_data.fit_to_corpus(docs, n_examples=50)
        ).collect()
        == []
    )
