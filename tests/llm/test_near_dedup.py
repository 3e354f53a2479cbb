import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from billfold.llm import confirmation, queries, strays
from billfold.llm.chosen_path import Forest
from billfold.llm.components import connected_components
from billfold.llm.cores import Block
from billfold.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_text,
    sample_rows,
    canonical_texts_by_id,
    split_words,
)


def brute_force_near_dedup(texts: dict[int, str], threshold_pct: int) -> list[tuple]:
    """Cluster documents by exact Jaccard similarity, comparing every pair that shares a shingle."""
    inverted_index, sizes, component = defaultdict(list), {}, {}
    for doc_id, text in texts.items():
        words = split_words(text.encode().lower().decode())
        shingles = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        sizes[doc_id], component[doc_id] = len(shingles), doc_id
        for other_id, overlap in Counter(
            d for shingle in shingles for d in inverted_index[shingle]
        ).items():
            low, high = sorted([component[doc_id], component[other_id]])
            if low < high and 100 * overlap >= threshold_pct * (
                len(shingles) + sizes[other_id] - overlap
            ):
                component = {
                    d: low if label == high else label for d, label in component.items()
                }
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [(d, sizes[d], component[d], component[d] == d) for d in texts]


def numbered_words(prefix: int, start: int, stop: int) -> str:
    return " ".join(f"{prefix}w{n}" for n in range(start, stop))


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_near_dedup(
        canonical_texts_by_id(sample_rows(sample_dir)), 85
    )
    assert rows(queries.near_duplicate_groups(spark, sample_dir)) == expected


def test_meets_target_recall_at_threshold_and_links_no_pairs_below(spark):
    # Each text has 100 shingles, of which its truncated copy keeps 85 or 84.
    corpus = [(2 * n, numbered_words(n, 0, 104)) for n in range(900)]
    corpus += [
        (2 * n + 1, numbered_words(n, 0, 89 if n < 800 else 88)) for n in range(900)
    ]
    result_df = find_near_duplicates(
        documents(spark, corpus), 0.85, recall=0.9, node_size=1
    )
    duplicate_ids = [
        doc_id for (doc_id,) in rows(result_df.filter("NOT kept"), "doc_id")
    ]
    assert max(duplicate_ids) < 1600 and 0.88 * 800 <= len(duplicate_ids) < 800


def test_cluster_spanning_many_blocks_stays_connected(spark):
    rng = random.Random(0)
    original = random_text(1, 150)
    texts = [
        replace_random_words(original, rng.randint(1, 6), seed) for seed in range(150)
    ]
    texts += [
        replace_random_words(text, 1, 1000 + n) for n, text in enumerate(texts[:100])
    ] + [original] * 50
    texts += [numbered_words(0, shift, shift + 104) for shift in range(0, 150, 5)]
    corpus = list(zip(rng.sample(range(9999), len(texts)), texts))
    result_df = find_near_duplicates(
        documents(spark, corpus), 0.85, node_size=8, block_size=16
    )
    assert rows(result_df) == brute_force_near_dedup(canonical_texts_by_id(corpus), 85)


def make_near_duplicates(n_docs: int) -> list[tuple[int, str]]:
    return [
        (seed, replace_random_words(numbered_words(0, 0, 150), 1, seed))
        for seed in range(n_docs)
    ]


def test_cluster_branching_is_not_repeated_and_scales_linearly(spark, branchings):
    branch_counts = []
    for corpus in (make_near_duplicates(100), make_near_duplicates(400)):
        branchings.value = []
        result_df = find_near_duplicates(documents(spark, corpus), 0.85, node_size=32)
        assert rows(result_df) == brute_force_near_dedup(
            canonical_texts_by_id(corpus), 85
        )
        assert set(Counter(branchings.value).values()) == {1}
        branch_counts.append(len(branchings.value))
    assert branch_counts[1] < 4.5 * branch_counts[0]


@pytest.fixture
def n_seated(monkeypatch) -> list[int]:
    """Record how many texts are shuffled to candidate buckets after the first comparison."""
    counts = []

    def seating_spy(buckets_df, block_size):
        counts.append(strays.seating(buckets_df, block_size).count())
        return strays.seating(buckets_df, block_size)

    monkeypatch.setattr(confirmation, "seating", seating_spy)
    return counts


def test_outliers_of_large_cluster_are_compared_only_with_candidates(spark, n_seated):
    original = numbered_words(0, 0, 150)
    texts = [
        original,
        *(replace_random_words(original, 1 + seed % 3, seed) for seed in range(300)),
    ]
    # These join the cluster only transitively, via a shared edit and a shorter text respectively.
    texts += [
        replace_random_words(text, 2, 1000 + n) for n, text in enumerate(texts[:30])
    ]
    texts += [numbered_words(0, 0, stop) for stop in (135, 125)]
    corpus = list(enumerate(reversed(texts)))
    result_df = find_near_duplicates(documents(spark, corpus), 0.85, block_size=8)
    assert rows(result_df) == brute_force_near_dedup(canonical_texts_by_id(corpus), 85)
    assert 0 < sum(n_seated) < 2 * len(corpus)


def test_clusters_just_below_threshold_are_not_compared_pairwise(spark, n_seated):
    originals = [numbered_words(0, shift, shift + 150) for shift in (0, 14, 28)]
    texts = [
        replace_random_words(originals[n % 3], 6 if n % 10 == 9 else 1, n)
        for n in range(600)
    ]
    # Only a shared suffix links the first two clusters; the third stays disconnected.
    texts += [
        f"{text} {numbered_words(1, 0, n)}"
        for text in originals[:2]
        for n in (0, 25, 55, 80)
    ]
    corpus = list(enumerate(texts))
    actual = rows(find_near_duplicates(documents(spark, corpus), 0.85, block_size=32))
    assert actual == brute_force_near_dedup(canonical_texts_by_id(corpus), 85)
    assert [component_id for _, _, component_id, _ in actual[:6]] == [0, 0, 2, 0, 0, 2]
    assert 0 < sum(n_seated) < len(corpus)


def test_similar_sets_share_a_cluster_or_candidate_bucket():
    rng = np.random.default_rng(0)
    for _ in range(150):
        threshold = Fraction(int(rng.integers(50, 96)), 100)
        originals = (rng.random(60) < 0.5) ^ (rng.random((3, 60)) < 0.1)
        noise = rng.random((30, 60)) < rng.uniform(0, 0.1)
        shingle_arrays = [
            np.flatnonzero(mask) + 10**6
            for mask in originals[np.arange(30) % 3] ^ noise
        ]
        cores = Block(shingle_arrays[:9], np.arange(9), threshold).find_cores(
            np.ones(9, bool)
        )
        block = Block(shingle_arrays, np.arange(30), threshold)
        clusters = block.crowds(cores)
        core_clusters = {core.crowd for core in cores}
        row_ids, keys, *role_masks = block.roles(cores, clusters)
        index_keys, probe_keys = (
            [set(keys[mask & (row_ids == n)]) for n in range(30)] for mask in role_masks
        )
        shingle_sets = [set(shingles.tolist()) for shingles in shingle_arrays]
        for a, b in combinations(range(30), 2):
            if len(shingle_sets[a] & shingle_sets[b]) < threshold * len(
                shingle_sets[a] | shingle_sets[b]
            ):
                assert clusters[b] != a and clusters[a] != b
            elif clusters[a] != clusters[b]:
                clusters_share_key = {
                    clusters[a],
                    clusters[b],
                } <= core_clusters and index_keys[a] & index_keys[b] & shingle_sets[a]
                assert (
                    clusters_share_key
                    or index_keys[a] & probe_keys[b]
                    or index_keys[b] & probe_keys[a]
                )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert rows(find_near_duplicates(odd_docs)) == brute_force_near_dedup(
        canonical_texts_by_id(EDGE_CASE_ROWS), 80
    )
    assert drop_near_duplicates(no_docs).count() == 0


def test_forest_depth_and_tree_count_grow_with_corpus_size_at_fixed_recall():
    small, large = (
        Forest.for_recall(0.9999, 0.85, n_docs, 256) for n_docs in (10**4, 10**10)
    )
    assert small.depth < large.depth <= 15 and small.trees < large.trees <= 50
    with pytest.raises(ValueError):
        Forest.for_recall(1.0, 0.85, 10, 256)


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(0).sample(range(10, 70), 60)
    edges = [*pairwise(chain), (2, 1), (1, 2), (3, 3)]
    edges_df = spark.createDataFrame(edges, "doc_id long, other long")
    assert rows(connected_components(edges_df)) == [
        (2, 1),
        *((n, 10) for n in range(11, 70)),
    ]
