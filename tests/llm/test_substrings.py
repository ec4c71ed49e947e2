import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm import substrings
from tastegrid.llm.kernels.recompression import anchor_starts, recompress
from tastegrid.llm.kernels.words import RollingHash, Words
from tests.llm.corpora import sort_rows, make_edge_case_rows, generate_text, table


def deduplicate_brute_force(rows, window):
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed = re.findall(r"[^\x20\x09-\x0D]+", row[1] or ""), set()
        for start in range(len(words) - window + 1):
            if (ngram := " ".join(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[row] = (
            row[0],
            len(words),
            len(removed),
            " ".join(w for n, w in enumerate(words) if n not in removed),
        )
    return [results[row] for row in rows]


def make_overlapping_texts(seed, alphabet, n_texts):
    """Generate texts from randomly overlapping slices of one source, mixed with runs and periodic sequences."""
    rng = Random(seed)
    source = rng.choices(alphabet, k=1500)

    def sample_segment():
        suffix = source[rng.randrange(len(source)) :]
        return suffix[: rng.randint(1, 40)] if rng.random() < 0.8 else suffix[:2] * 14

    return [
        " ".join(word for _ in range(rng.randint(0, 5)) for word in sample_segment())
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize(
    "alphabet",
    ["ab", "aaaab", generate_text(1, 500).split()],
    ids=["two words", "runs", "prose"],
)
@pytest.mark.parametrize("window", [1, 2, 7, 20, 50])
def test_identical_windows_have_same_anchor_offset(alphabet, window):
    offsets, anchor_words = {}, (window + 1) // 2
    for batch in np.array_split(make_overlapping_texts(1, alphabet, 300), 3):
        hashes = Words(pa.array(batch)).hashes()
        anchors = anchor_starts(hashes, RollingHash(hashes), window, anchor_words)
        for start in range(len(hashes) - window + 1):
            offset = offsets.setdefault(
                hashes[start : start + window].tobytes(), anchors[start] - start
            )
            assert (
                offset == anchors[start] - start
                and 0 <= offset <= window - anchor_words
            )


def test_recompression_merges_runs_and_pairs_and_yields_sparse_anchors():
    hashes = Words(pa.array(["x a a a y " + generate_text(1, 5000)])).hashes()
    runs, pairs, *higher_levels = recompress(hashes, RollingHash(hashes), 20)
    assert [field[0] for field in runs[1:]] == [1, 3, 0, 5]
    assert (
        len(pairs.names) == pytest.approx(len(hashes) / 4, rel=0.1)
        and higher_levels[3].sizes.max() > 4
    )
    assert len(set(anchor_starts(hashes, RollingHash(hashes), 20, 10))) < 0.3 * len(
        hashes
    )


@pytest.mark.parametrize(
    ("alphabet", "window"),
    [("aab", 20), (generate_text(1, 500).split(), 20), ("abcdefgh", 5)],
)
def test_deduplication_matches_brute_force_on_overlapping_texts(
    spark, alphabet, window
):
    rows = list(enumerate(make_overlapping_texts(2, alphabet, 200)))
    assert sort_rows(
        substrings.remove_duplicate_substrings(table(spark, rows), window, " ")
    ) == sort_rows(deduplicate_brute_force(rows, window))


def test_deduplication_matches_brute_force_on_edge_cases(spark):
    tail = " ".join(generate_text("long", 100_000).split()[-25:])
    rows = [
        *make_edge_case_rows(),
        (1, generate_text("no id", 30)),
        (2, tail),
        (3, generate_text("repeated", 19)),
        (4, generate_text("repeated", 20)),
    ]
    assert sort_rows(
        substrings.remove_duplicate_substrings(table(spark, rows), separator=" ")
    ) == sort_rows(deduplicate_brute_force(rows, 20))
    assert substrings.remove_duplicate_substrings(table(spark, [])).collect() == []


def test_deduplication_preserves_whitespace_and_keeps_one_occurrence_on_doc_id_tie(
    spark,
):
    rows = [(1, "a b c"), (2, "x\n\ny a  b c z\t!"), (3, "p q r 1"), (3, "p q r 2")]
    actual = sort_rows(substrings.remove_duplicate_substrings(table(spark, rows), 3))
    assert actual[:2] == [(1, 3, 0, "a b c"), (2, 7, 3, "x\n\ny z\t!")] and [
        row[2] for row in actual[2:]
    ] == [0, 3]


def test_local_deduplication_emits_hot_key_once_per_task():
    ids = np.arange(1000)
    zeros = np.zeros(1000, np.int32)
    locations = {
        "doc_id": ids,
        "text_hash": ids,
        "start": zeros,
        "n_windows": zeros + 1,
    }
    occurrences = pa.table({"name": 0 * ids - 5, "check": zeros, **locations})
    emitted = substrings.mark_local_duplicates(occurrences).to_pylist()
    assert [
        (row["doc_id"], row["recurs"]) for row in emitted if not row["settled"]
    ] == [(0, True)]
    assert (
        len(emitted) == 1000
        and max(Counter(row["name"] for row in emitted).values()) == 1
    )
