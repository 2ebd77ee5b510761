"""Test MinHash signatures against exact weighted Jaccard and clusters against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random
from unittest import mock

import numpy as np
import pytest

from kilowatch.llm import near_duplicates
from kilowatch.llm.bag_minhash import WeightedBags, compute_signatures
from kilowatch.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from kilowatch.llm.prefix_join import find_cross_group_candidates
from kilowatch.llm.queries import assign_duplicate_classes
from kilowatch.llm.ragged import Ragged, mix64
from kilowatch.llm.tables import DOCUMENTS
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose
from tests.rows import make_df, collect_sorted


def jaccard(left: Counter, right: Counter) -> float:
    overlap = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return overlap / (left.total() + right.total() - overlap)


def brute_force_clusters(texts: list[str | None]) -> list[tuple[int, int]]:
    words = [(text or "").encode().lower().split() for text in texts]
    bags = [
        Counter(tuple(w[n : n + 5]) for n in range(max(1, len(w) - 4))) for w in words
    ]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if cluster_ids[i] != cluster_ids[j] and jaccard(bags[i], bags[j]) >= 0.8:
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


def make_bags(*weights: dict[int, int]) -> WeightedBags:
    elements = mix64(np.array([key + 1 for bag in weights for key in bag], np.uint64))
    rows = Ragged.of_lengths(elements, np.array([len(bag) for bag in weights]))
    return WeightedBags(
        rows, np.array([weight for bag in weights for weight in bag.values()])
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {1: 2}),
        ({1: 5}, {1: 7}),
        ({1: 700_000, 2: 3}, {1: 1_000_000}),
        ({1: 3, 2: 20, 3: 1}, {1: 13, 2: 6, 4: 2}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({n: 1 + n % 7 for n in range(50_000)}, {n: 1 + n % 4 for n in range(50_000)}),
        ({1: 4}, {2: 4}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    signatures = compute_signatures(make_bags(one, other), 4096)
    similarity = jaccard(Counter(one), Counter(other))
    std_error = np.sqrt(similarity * (1 - similarity) / 4096)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=4 * std_error
    )


def test_union_signature_is_elementwise_minimum_regardless_of_batching():
    rng = Random(18)
    samples = [rng.sample(range(30), 9) for _ in range(99)]
    bags = [
        Counter({element: rng.randint(1, 40) for element in sample})
        for sample in samples
    ]
    signatures = compute_signatures(make_bags(*bags), 64)
    for i, (left, right) in enumerate(zip(bags, bags[1:])):
        [union_signature] = compute_signatures(make_bags(left | right), 64)
        assert np.array_equal(union_signature, signatures[i : i + 2].min(axis=0))


@pytest.mark.parametrize(
    "nearness", [NearDuplicateConfig(), NearDuplicateConfig(bands=12, rows=1)], ids=repr
)
def test_clusters_match_brute_force(spark, nearness):
    rng = Random(19)
    base = prose(rng, 150)
    passage = prose(rng, 60)
    chain = [prose(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(50)),
        *(f"{passage} {prose(rng, rng.randint(5, 25))}" for _ in range(50)),
        *(" ".join([passage[:100]] * repeats) for repeats in (1, 2, 10, 11, 30)),
        *(prose(rng, 40) for _ in range(20)),
        *chain,
        *EDGE_CASE_TEXTS,
        *["Four words in here", "four  words\nin HERE", "four words in"] * 2,
    ]
    rng.shuffle(texts)
    clusters_df = near_duplicate_classes(make_documents(spark, texts), nearness)
    expected = brute_force_clusters(texts)
    sizes = Counter(cluster_id for _, cluster_id in expected)
    assert collect_sorted(clusters_df, "doc_id", "class_id", "class_size") == [
        (doc_id, cluster_id, sizes[cluster_id]) for doc_id, cluster_id in expected
    ]


def test_sample_clusters_match_brute_force(spark, tiny_dir):
    _, texts = zip(*collect_sorted(DOCUMENTS.read(spark, tiny_dir), "doc_id", "text"))
    assert collect_sorted(
        assign_duplicate_classes(spark, tiny_dir)
    ) == brute_force_clusters(texts)


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    def make_text(start: int, num_words: int) -> str:
        return " ".join(map(str, range(start, start + num_words)))

    rows = [
        (3, make_text(0, 12)),
        (2, make_text(0, 14)),
        (2, make_text(0, 14)),
        (None, make_text(0, 14)),
    ]
    rows += [
        (4, make_text(100, 11)),
        (4, make_text(100, 13)),
        (None, None),
        (None, ""),
        (None, "alone"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id BIGINT, text STRING", rows)
    ).fillna("")
    assert collect_sorted(deduplicated_df) == [
        (2, make_text(0, 14)),
        (4, make_text(100, 11)),
        (4, make_text(100, 13)),
        (None, ""),
        (None, "alone"),
    ]


def test_large_clusters_and_shared_passages_need_few_comparisons(spark):
    rng = Random(20)
    base, passage = prose(rng, 200), prose(rng, 80)
    texts = [base] * 500 + [apply_random_edits(rng, base, 3) for _ in range(1000)]
    texts += [f"{passage} own{n} {prose(rng, 20)}" for n in range(1000)]
    with mock.patch.object(
        near_duplicates, "_verified", wraps=near_duplicates._verified
    ) as verify_spy:
        clusters_df = near_duplicate_classes(make_documents(spark, texts))
    assert collect_sorted(clusters_df, "doc_id", "class_id") == [
        (n, n * (n >= 1500)) for n in range(2500)
    ]
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 10 * len(
        texts
    )


@pytest.mark.parametrize("ends", [("one", "other"), ("other", "one")])
def test_high_degree_node_keeps_each_edge_once_on_either_join_side(spark, ends):
    pairs = spark.range(1, 1000).selectExpr("0L", "id").toDF(*ends)
    tokens = spark.range(1000).selectExpr(
        "id AS node", "sequence(id % 4, id % 4 + 8) AS tokens"
    )
    bags = tokens.join(near_duplicates._count_pairs_per_node(pairs), "node")
    edges = near_duplicates._verified(pairs, bags, NearDuplicateConfig())
    assert collect_sorted(edges, *ends) == [
        (0, node) for node in range(1, 1000) if node % 4 < 2
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_prefix_join_finds_all_similar_cross_group_pairs(spark, threshold):
    rng = Random(21)
    token_sets = [rng.sample(range(12), rng.randint(1, 10)) for _ in range(150)]
    rows = [(node, node % 40, tokens) for node, tokens in enumerate(token_sets)]
    df = spark.createDataFrame(rows, "node BIGINT, group BIGINT, tokens ARRAY<BIGINT>")
    candidates = set(collect_sorted(find_cross_group_candidates(df, threshold)))
    cross_group_pairs = {(i, j) for i, j in combinations(range(150), 2) if (j - i) % 40}
    similar_pairs = {
        pair
        for pair in cross_group_pairs
        if jaccard(*(Counter(token_sets[node]) for node in pair)) >= threshold
    }
    assert similar_pairs and similar_pairs <= candidates < cross_group_pairs
