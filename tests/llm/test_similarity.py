"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tidemark.llm import cliques, minhash, similarity
from tidemark.llm.queries import near_duplicate_classes
from tidemark.llm.similarity import (
    SimilarityConfig,
    find_connected_components,
    drop_near_duplicates,
    cluster_by_similarity,
    prune_candidate_pairs,
)


def shingle_set(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def jaccard(left, right):
    overlap = len(left & right)
    return overlap and overlap / (len(left) + len(right) - overlap)


def brute_force_clusters(rows):
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for left_id, right_id in itertools.combinations(shingles, 2):
        if jaccard(shingles[left_id], shingles[right_id]) >= 0.8:
            degrees[left_id] += 1
            degrees[right_id] += 1
            if clusters[left_id] is not clusters[right_id]:
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingles
    )


def compute_signatures(texts):
    return minhash.signatures(*minhash.hash_shingles(pa.array(texts), 5), 240)


@pytest.mark.parametrize("block_bytes", [2**20, 20_000])
def test_clusters_and_link_counts_match_brute_force(spark, block_bytes):
    chain = itertools.accumulate(
        range(25),
        lambda text, seed: replace_random_words(text, seed, 3),
        initial=generate_text(1, 200),
    )
    near_duplicates = [
        replace_random_words(generate_text(2, 150), seed, 1 + seed % 3)
        for seed in range(150)
    ]
    boilerplate = [
        f"{generate_text(3, 100)} {generate_text(100 + seed, 5 + seed)}"
        for seed in range(40)
    ]
    threshold_cases = [generate_text(4, n) for n in (83, 84, 104)]
    duplicates = [generate_text(2, 150)] * 30 + [
        generate_text(2, 150).upper().replace(" ", "\n ")
    ]
    texts = [
        *chain,
        *near_duplicates,
        *boilerplate,
        *threshold_cases,
        *duplicates,
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    args = documents(spark, rows), SimilarityConfig(block_bytes=block_bytes)
    expected = brute_force_clusters(rows)
    assert sorted(cluster_by_similarity(*args).collect()) == expected
    assert sorted(find_connected_components(*args).collect()) == [
        row[:2] for row in expected
    ]


def test_single_edge_connects_two_clusters_or_attaches_an_outlier(spark):
    words = generate_text(1, 400).split()

    def make_excerpt(start, suffix=""):
        return " ".join([*words[start : start + 200], suffix])

    cluster_texts = [
        make_excerpt(start, f"end{n}") for start in (30, 70, 100) for n in range(60)
    ]
    bridges_and_outlier = [make_excerpt(start) for start in (40, 60, 20, 0)]
    rows = list(enumerate(cluster_texts + bridges_and_outlier))
    expected = [row[:2] for row in brute_force_clusters(rows)]
    assert {class_id for _, class_id in expected} == {0, 120}
    components_df = find_connected_components(
        documents(spark, rows), SimilarityConfig(block_bytes=15_000)
    )
    assert sorted(components_df.collect()) == expected


@pytest.fixture
def tiled_rows(monkeypatch):
    """Record the input row count of each tile comparison pass."""
    compare_tiles = similarity._compare_tiles
    row_counts = []

    def compare_tiles_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return compare_tiles(tiles_df, *args)

    monkeypatch.setattr(similarity, "_compare_tiles", compare_tiles_spy)
    return row_counts


def test_dense_cluster_uses_at_most_two_tiles_per_document(spark, tiled_rows):
    docs_df = documents(
        spark, [(n, f"{generate_text(1, 100)} end{n}") for n in range(2000)]
    )
    components_df = find_connected_components(
        docs_df, SimilarityConfig(block_bytes=30_000)
    )
    assert components_df.groupBy("class_id").count().collect() == [(0, 2000)]
    assert sum(tiled_rows) <= 2 * 2000


def test_clique_links_are_counted_without_tiling(spark, tiled_rows):
    texts = [
        replace_random_words(generate_text(1, 100), seed, 1) for seed in range(2000)
    ]
    docs_df = documents(spark, enumerate(texts + texts[:500]))
    clusters_df = cluster_by_similarity(docs_df, SimilarityConfig(block_bytes=30_000))
    assert clusters_df.groupBy("class_id", "n_links").count().collect() == [
        (0, 2499, 2500)
    ]
    assert sum(tiled_rows) == 0


@settings(max_examples=500, deadline=None)
@given(
    st.integers(0, 60),
    st.lists(st.sets(st.integers(0, 90), max_size=10), min_size=2, max_size=8),
    st.sampled_from([0.3, 0.5, 0.8, 0.9, 1.0]),
)
def test_sets_close_to_same_center_meet_pairwise_threshold(
    center_size, diffs, threshold
):
    candidates = [set(range(center_size)) ^ diff for diff in diffs]
    close_sets = [
        candidate
        for candidate in candidates
        if cliques.is_close(np.array([*candidate]), np.arange(center_size), threshold)
    ]
    assert all(
        jaccard(*pair) >= threshold for pair in itertools.combinations(close_sets, 2)
    )


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        near_duplicate_classes(spark, sample_dir).collect()
    ) == brute_force_clusters(rows)


def test_minhash_estimates_match_binomial_mean_and_variance():
    left = [generate_text(seed, 100) for seed in range(400)]
    right = [replace_random_words(text, seed, 2) for seed, text in enumerate(left)]
    exact = np.array([jaccard(*map(shingle_set, pair)) for pair in zip(left, right)])
    estimated = (compute_signatures(left) == compute_signatures(right)).mean(axis=1)
    z_scores = (estimated - exact) / np.sqrt(exact * (1 - exact) / 240)
    assert abs(z_scores.mean()) < 0.2 and 0.85 < z_scores.std() < 1.15


def test_pruning_drops_dissimilar_pairs_early_without_false_negatives():
    texts = [
        replace_random_words(generate_text(1, 200), seed, seed % 40)
        for seed in range(400)
    ]
    exact = np.array(
        [jaccard(shingle_set(texts[0]), shingle_set(text)) for text in texts]
    )
    signatures = compute_signatures(texts)
    steps = SimilarityConfig().pruning_steps()
    candidate_mask = np.ones((1, len(texts)), bool)
    _, after_first_step = prune_candidate_pairs(
        signatures[:1], signatures, candidate_mask, steps[:1]
    )
    _, after_all_steps = prune_candidate_pairs(
        signatures[:1], signatures, candidate_mask, steps
    )
    assert (
        set(np.flatnonzero(exact >= 0.8))
        <= set(after_all_steps)
        < set(after_first_step)
    )
    assert len(after_first_step) < 300 and exact[after_all_steps].min() > 0.55


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, long_text),
        (2, None),
        (3, None),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    docs_df = documents(spark, [*rows, (5, replace_random_words(long_text, 0, 50))])
    assert sorted(drop_near_duplicates(docs_df).collect()) == docs_df.collect()[:4]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_clustering_handles_empty_input_and_blank_text(spark, rows):
    assert sorted(
        cluster_by_similarity(documents(spark, rows)).collect()
    ) == brute_force_clusters(rows)
