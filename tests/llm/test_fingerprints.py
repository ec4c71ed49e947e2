from collections import Counter
from itertools import combinations, zip_longest
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col

from tastegrid.llm.fingerprints import (
    CHARACTER_TOKEN_PATTERN,
    OrderMinHash,
    signature_to_hex,
    fingerprint_documents,
    signature_similarity,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    table,
)


def iter_numbered_kmers(text):
    occurrences, words = Counter(), text.split()
    for kmer in zip_longest(words, words[1:]):
        occurrences[kmer] += 1
        yield kmer, occurrences[kmer]


def collision_probability(text_a, text_b):
    """Return the fraction of pairs from the union of numbered k-mers that appear in both texts in the same order."""
    a, b = (
        {kmer: position for position, kmer in enumerate(iter_numbered_kmers(text))}
        for text in (text_a, text_b)
    )
    n_concordant = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    return n_concordant / comb(len(a.keys() | b.keys()), 2)


def compute_signatures(spark, texts, sketch):
    rows = (
        fingerprint_documents(table(spark, enumerate(texts)), sketch)
        .orderBy("doc_id")
        .collect()
    )
    return np.array([row.signature for row in rows])


@pytest.mark.parametrize("n_words", [24, 1600], ids=["sparse slices", "full slices"])
def test_signature_similarity_estimates_collision_probability(spark, n_words):
    words = generate_text(1, n_words).split()
    half = n_words // 2
    variants = [
        words,
        words[half:] + words[:half],
        words + words,
        words[:half] + generate_text(2, half).split(),
        words[:-1],
    ]
    texts = [" ".join(variant) for variant in variants] + [generate_text(3, n_words)]
    signatures = compute_signatures(spark, texts, OrderMinHash(n_hashes=500))
    expected = [collision_probability(texts[0], text) for text in texts]
    assert (signatures == signatures[0]).mean(axis=1) == pytest.approx(
        expected, abs=0.08
    )
    assert (
        expected[1] < 0.55
    ), "swapping the halves keeps the k-mers, but not their order"


def test_supports_character_kmers_and_unspaced_scripts(spark):
    char_sketch = OrderMinHash(k=3, token_pattern=CHARACTER_TOKEN_PATTERN)
    first, second = compute_signatures(
        spark, ["abcdefghijklmnop", "abcdefghijklmnoX"], char_sketch
    )
    assert 0.2 < (first == second).mean() < 1
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E64)))
    first, second = compute_signatures(
        spark, [cjk_text, cjk_text[:-10]], OrderMinHash()
    )
    assert 0.5 < (first == second).mean() < 1


def test_edge_case_rows_get_one_signature_per_distinct_text(spark):
    signature = col("signature")
    fingerprints = fingerprint_documents(table(spark, make_edge_case_rows()))
    rows = fingerprints.select(
        "text", signature_to_hex(signature), signature_similarity(signature, signature)
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and {
        (len(hex_digest), similarity) for _, hex_digest, similarity in rows
    } == {(512, 1.0)}
    pairs = {((text or "").strip(), hex_digest) for text, hex_digest, _ in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({hex_digest for _, hex_digest in pairs})
    )


def test_fingerprinting_avoids_python_udfs_and_shuffles(spark):
    plan = get_physical_plan(
        fingerprint_documents(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert (
        not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
        and plan.count("regexp_extract_all") == 1
    )
    assert fingerprint_documents(table(spark, [])).collect() == []
