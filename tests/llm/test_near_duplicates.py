import re
from collections import Counter
from itertools import combinations
from math import log
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, octet_length

from tastegrid.kernels import arrays
from tastegrid.llm import near_duplicates, shingles
from tastegrid.llm.documents import select_keyed_texts
from tastegrid.llm.kernels.weighted_sets import consistent_samples
from tests.llm.corpora import sort_rows, make_edge_case_rows, generate_text, table


def compute_tf_idf(texts):
    counts_by_text = {}
    for text in texts:
        if words := re.findall(r"[^\x20\x09-\x0D]+", text.lower()):
            counts_by_text[text] = Counter(
                tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))
            )
    doc_frequency = Counter(
        shingle for counts in counts_by_text.values() for shingle in counts
    )
    idf = {
        shingle: 1 + log((50 + len(counts_by_text)) / (50 + n))
        for shingle, n in doc_frequency.items()
    }
    trimmed_mean_idf = {
        text: fmean(sorted(map(idf.get, counts))[: max(1, int(0.8 * len(counts)))])
        for text, counts in counts_by_text.items()
    }
    return {
        text: {
            shingle: (1 + log(n)) * min(1, idf[shingle] / trimmed_mean_idf[text])
            for shingle, n in counts.items()
        }
        for text, counts in counts_by_text.items()
    }


def cluster_brute_force(texts):
    """Cluster texts by all-pairs similarity and return the lowest index in each text's cluster."""
    vectors, cluster_ids = compute_tf_idf(texts), [texts.index(text) for text in texts]
    for (i, a), (j, b) in combinations(
        ((texts.index(text), vector) for text, vector in vectors.items()), 2
    ):
        intersection = sum(
            min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys()
        )
        if intersection >= 0.8 * (sum(a.values()) + sum(b.values()) - intersection):
            low, high = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def make_near_duplicate_texts():
    """Generate duplicates, edited variants on both sides of the threshold, a chain, boilerplate and unique texts."""
    rng = Random(1)
    texts = (
        [generate_text(n, 80) for n in range(40)]
        + [generate_text(0, 80)] * 30
        + [generate_text(1, 80).upper()]
    )
    for group_id, size in enumerate([2, 3, 10, 60]):
        for _ in range(size):
            words = generate_text(f"family {group_id}", 300).split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(0, 300, 15)] = rng.choice(["one", "two"])
            texts.append(" ".join(words))
    texts += [
        " ".join(generate_text("chain", 600).split()[8 * step :][:150])
        for step in range(40)
    ]
    texts += [
        f"{generate_text('boilerplate', 100)} {generate_text(-n, 40)}"
        for n in range(1, 20)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [3, 40, 1500])
def test_sample_collision_rate_matches_weighted_jaccard_similarity(size):
    weights_a, weights_b = np.random.default_rng(size).gamma(2, 3, (2, size))
    elements = np.tile(arrays.hash_int64(np.arange(size)), 2)
    samples = consistent_samples(
        elements, np.append(weights_a, weights_b), np.array([size, size]), 4000
    )
    expected = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (samples[0] == samples[1]).mean() == pytest.approx(expected, abs=0.03)


@pytest.mark.parametrize(
    "team_size", [shingles.TEAM_SIZE, 3], ids=["no teams", "teams of teams"]
)
def test_tf_idf_weights_are_exact_across_blocks_and_ranges(
    spark, monkeypatch, team_size
):
    monkeypatch.setattr(shingles, "TEAM_SIZE", team_size)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(shingles, "RANGE_BYTES", 30_000)
    expected = compute_tf_idf([*make_near_duplicate_texts(), "too short", "echo " * 30])
    corpus = select_keyed_texts(table(spark, enumerate(expected)))
    nodes = corpus.withColumns({"node": col("doc_id"), "n_bytes": octet_length("text")})
    actual = sorted(shingles.tf_idf_vectors(corpus, nodes, 5, 0).collect())
    assert len(actual) > 100
    for row in actual:
        expected_weights = sorted(list(expected.values())[row.node].values())
        assert sorted(np.frombuffer(row.weights, np.float32)) == pytest.approx(
            expected_weights
        )


@pytest.mark.parametrize(
    "tile_shingles",
    [near_duplicates.TILE_SHINGLES, 1500],
    ids=["one tile", "many tiles"],
)
def test_clusters_match_brute_force(spark, monkeypatch, tile_shingles):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile_shingles)
    texts = make_near_duplicate_texts()
    expected = cluster_brute_force(texts)
    clusters = near_duplicates.find_duplicate_clusters(
        table(spark, enumerate(texts))
    ).drop("text_hash")
    assert sort_rows(clusters) == sort_rows(
        (n, cluster_id, expected.count(cluster_id), n == cluster_id)
        for n, cluster_id in enumerate(expected)
    )
    assert (
        40 in Counter(expected).values()
    ), "the chain must be one class, although its ends share nothing"


def test_large_group_of_near_duplicates_forms_one_cluster(spark):
    # Each synthetic copy has four words replaced, so 20 of its 196 shingles differ from the original's.
    rng, texts = Random(2), [generate_text("original", 200)]
    for copy_index in range(600):
        words = texts[0].split()
        for position in rng.sample(range(5, 195, 5), 4):
            words[position] = f"edit{copy_index}"
        texts.append(" ".join(words))
    texts += [
        f"{generate_text('boilerplate', 100)} {generate_text(n, 40)}"
        for n in range(300)
    ]
    clusters = near_duplicates.find_duplicate_clusters(table(spark, enumerate(texts)))
    assert sort_rows(clusters.select("doc_id", "class_id")) == sort_rows(
        (n, 0 if n <= 600 else n) for n in range(len(texts))
    )


def test_finds_duplicates_that_do_not_match_bucket_centre(spark, monkeypatch):
    original_bucket_members = near_duplicates._bucket_members

    def assign_to_single_bucket(vectors, similarity):
        return (
            original_bucket_members(vectors, similarity)
            .withColumn("bucket", lit(0))
            .distinct()
        )

    monkeypatch.setattr(near_duplicates, "_bucket_members", assign_to_single_bucket)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 3000)
    texts = make_near_duplicate_texts()
    clusters = near_duplicates.find_duplicate_clusters(table(spark, enumerate(texts)))
    assert sort_rows(clusters.select("doc_id", "class_id")) == sort_rows(
        enumerate(cluster_brute_force(texts))
    )


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (5, generate_text("no id", 50)),
        (6, "X"),
        (7, generate_text("long", 99_000)),
    ]
    docs = table(spark, rows)
    deduplicated = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.select("doc_id").collect()) == [
        -(2**63),
        -5,
        -4,
        -3,
        -2,
        -2,
        -1,
        5,
        7,
    ]


def test_heavily_duplicated_row_is_shingled_once(spark, monkeypatch):
    shingled_rows = []

    def spy_tf_idf_vectors(corpus, *args):
        shingled_rows.extend(corpus.select("doc_id", "text").collect())
        return shingles.tf_idf_vectors(corpus, *args)

    monkeypatch.setattr(near_duplicates, "tf_idf_vectors", spy_tf_idf_vectors)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
    hot_row = (None, generate_text("hot", 100))
    other_rows = [
        (0, generate_text("hot", 99)),
        *((n, generate_text(n, 20)) for n in range(1, 100)),
    ]
    clusters = near_duplicates.find_duplicate_clusters(
        table(spark, [hot_row, (None, None)] * 100 + other_rows)
    )
    assert sort_rows(shingled_rows) == sort_rows([hot_row, *other_rows])
    assert Counter(row.class_size for row in clusters.collect()) == {
        101: 101,
        100: 100,
        1: 99,
    }


def test_handles_empty_input(spark):
    assert near_duplicates.drop_near_duplicates(table(spark, [])).collect() == []
