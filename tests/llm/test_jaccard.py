"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm import jaccard, queries
from feedlake.llm.segments import ShingleSets, Signatures
from tests.llm.corpus import (
    generate_edge_case_rows,
    documents,
    mutate_text,
    random_text,
    with_duplicate_and_null_ids,
    split_words,
)
from tests.support import assert_same_rows, read_table_rows


def shingles(text, width=5):
    words = [word.lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def links(shingle_sets, threshold_pct=75):
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                yield a, b


def groups(rows):
    shingle_sets = [set(map(hash, shingles(text))) for _, text in rows]
    labels = [doc_id for doc_id, _ in rows]
    for a, b in links(shingle_sets):
        if None not in (pair := (labels[a], labels[b])):
            labels = [min(pair) if label in pair else label for label in labels]
    return [
        {"doc_id": doc_id, "n_shingles": len(shingle_set), "component_id": label}
        for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels)
    ]


def probe_and_index_keys(texts, width, threshold_pct):
    shingle_sets = ShingleSets.of(pa.array(texts), width)
    counts = Counter(shingle_sets.hashes.tolist())
    frequency = np.array(
        [counts[value] for value in shingle_sets.hashes.tolist()], np.uint16
    )
    signatures = Signatures.of(shingle_sets, frequency, threshold_pct)
    return (
        [
            set(signatures.key[(signatures.owner == n) & mask].tolist())
            for n in range(len(texts))
        ]
        for mask in (signatures.probes, ~signatures.probes)
    )


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
@pytest.mark.parametrize("universe", [4, 9, 30, 120])
def test_every_similar_pair_shares_a_signature(percent, universe):
    rng = Random(universe)
    samples = (
        rng.sample(range(universe), rng.randint(1, universe)) for _ in range(150)
    )
    texts = [" ".join(map(str, sample)) for sample in samples]
    texts += texts[:3]
    probe_keys, index_keys = probe_and_index_keys(texts, 1, percent)
    similar_pairs = list(links([shingles(text, 1) for text in texts], percent))
    assert similar_pairs
    assert all(
        probe_keys[a] & index_keys[b] or probe_keys[b] & index_keys[a]
        for a, b in similar_pairs
    )


def test_probe_allocation_avoids_boilerplate_candidates():
    rng = Random(5)
    boilerplate = random_text(rng, 100)
    texts = [f"{boilerplate} {random_text(rng, 150)}" for _ in range(30)] * 2
    probe_keys, index_keys = probe_and_index_keys(texts, 5, 75)
    candidate_pairs = [
        (a, b) for a, b in combinations(range(60), 2) if probe_keys[a] & index_keys[b]
    ]
    assert candidate_pairs == [(n, n + 30) for n in range(30)]


def test_clusters_match_brute_force_on_edge_cases(spark):
    rows = with_duplicate_and_null_ids(generate_edge_case_rows())
    assert_same_rows(
        jaccard.cluster_near_duplicates(documents(spark, rows)), groups(rows)
    )


def test_clusters_transitive_and_near_threshold_matches_with_small_shards_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 15_000)
    rng = Random(8)
    words = random_text(rng, 900).split()
    base_text = random_text(rng, 100)
    texts = [" ".join(words[start : start + 74]) for start in range(0, 400, 10)]
    texts += [" ".join(words[start : start + 74]) for start in range(411, 800, 11)]
    variants = [mutate_text(rng, base_text, rng.randrange(1, 6)) for _ in range(40)]
    texts += [
        mutate_text(rng, rng.choice(variants), rng.randrange(3)) for _ in range(150)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))

    clusters_df = jaccard.cluster_near_duplicates(
        documents(spark, rows), shard_bytes=20_000
    )

    expected = groups(rows)
    assert len({row["component_id"] for row in expected[:40]}) == 1
    assert len({row["component_id"] for row in expected[40:70]}) == 30
    assert_same_rows(clusters_df, expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = jaccard.deduplicate_by_cluster(
        docs_df, jaccard.cluster_near_duplicates(docs_df)
    )
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(rows[2:])


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(queries.near_copy_groups(spark, sample_dir), groups(rows))
