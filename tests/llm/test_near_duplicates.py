from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from drawledger.llm.alignment import banded_edit_distance, is_similar
from drawledger.llm.arrays import mix64, permutation_multipliers
from drawledger.llm.components import connected_components
from drawledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from drawledger.llm.order_minhash import order_minhash
from drawledger.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edit_distance,
    apply_random_edits,
    generate_text,
    make_shingles,
)
from tests.support import to_multiset, frame

SYMBOL_LIST_STRATEGY = st.lists(st.integers(0, 3), max_size=30)


def label_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for left, right in edges:
        endpoint_labels = labels[left], labels[right]
        labels = [
            min(endpoint_labels) if label in endpoint_labels else label
            for label in labels
        ]
    return labels


def cluster_brute_force(texts: list[str]) -> list[int]:
    def is_near_duplicate(left: list, right: list) -> bool:
        max_edits = max(len(left), len(right)) // 5
        return (
            len(set(left) - set(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    shingles = [make_shingles(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    return label_connected_components(
        len(texts),
        [(a, b) for a, b in pairs if is_near_duplicate(shingles[a], shingles[b])],
    )


@settings(deadline=None, max_examples=500)
@given(
    SYMBOL_LIST_STRATEGY, SYMBOL_LIST_STRATEGY, st.integers(0, 30), st.integers(1, 8)
)
def test_banded_distance_is_exact_within_the_band(left, right, band, strip_rows):
    actual = banded_edit_distance(left, right, band, strip_rows)
    exact = edit_distance(left, right)
    assert actual == exact if exact <= band else actual >= exact


def test_similarity_threshold_is_inclusive_and_band_widens_as_needed():
    tokens = np.arange(30_000)
    assert is_similar(tokens[:10], tokens[:8], 0.8) and not is_similar(
        tokens[:10], tokens[:7], 0.8
    )
    assert is_similar(tokens, np.roll(tokens, 3000), 0.8)
    assert not is_similar(tokens, np.roll(tokens, 3001), 0.8)


def test_order_minhash_is_sensitive_to_order_and_repetition():
    def collision_rate(left: np.ndarray, right: np.ndarray) -> float:
        multipliers = permutation_multipliers(2000)
        return np.mean(
            order_minhash(left, multipliers, 3) == order_minhash(right, multipliers, 3)
        )

    hashes = mix64(np.arange(1, 601))
    assert collision_rate(hashes[:500], hashes[100:]) == pytest.approx(
        (2 / 3) ** 3, abs=0.04
    )
    assert collision_rate(hashes, np.roll(hashes, 300)) == pytest.approx(
        1 / 4, abs=0.04
    )
    assert collision_rate(hashes, np.tile(hashes, 2)) == pytest.approx(1 / 8, abs=0.04)
    assert collision_rate(hashes, hashes[::-1]) == 0


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(30), 30)
    edges = [*zip(chain, chain[1:]), *((n, 59) for n in range(30, 60))]
    edges += [(rng.randrange(60, 120), rng.randrange(60, 120)) for _ in range(35)]
    expected = [
        (n, root)
        for n, root in enumerate(label_connected_components(120, edges))
        if n != root
    ]
    assert to_multiset(
        connected_components(frame(spark, "a long, b long", edges))
    ) == to_multiset(expected)


def test_clusters_match_brute_force(spark):
    passage = generate_text(1, 60)
    base_text = generate_text(2, 100)
    chain = [generate_text(3, 80)]
    for step in range(8):
        chain.append(apply_random_edits(chain[-1], 2, step))
    prefixed_texts = [f"{passage} {generate_text(100 + n, 8 + n)}" for n in range(30)]
    texts = [
        *prefixed_texts[::-1],
        *(apply_random_edits(text, 1, n) for n, text in enumerate(prefixed_texts[15:])),
        *chain,
    ]
    texts += [apply_random_edits(base_text, 5 - n // 16, n) for n in range(64)]
    texts += [" ".join(["again"] * count) for count in (40, 46, 100)]
    small_block_config = SimilarityConfig(block_shingles=4000)
    actual = cluster_near_duplicates(
        make_documents_df(spark, texts), small_block_config
    )
    expected = cluster_brute_force(texts)
    assert to_multiset(actual) == to_multiset(
        (n, root, expected.count(root)) for n, root in enumerate(expected)
    )


def test_keeps_one_row_per_cluster_including_edge_cases(spark):
    long_text = generate_text(1, 60_000)
    short_text = generate_text(2, 50)
    expected = [row for row in enumerate(EDGE_CASE_TEXTS) if row != (1, "")]
    expected += [
        (20, long_text),
        (30, short_text),
        (30, generate_text(3, 50)),
        (None, generate_text(4, 50)),
    ]
    duplicates = [
        (1, ""),
        (21, apply_random_edits(long_text, 500)),
        (None, short_text),
        (31, f"{short_text.upper()}!"),
    ]
    duplicates.append((40, "X."))
    docs_df = make_documents_df(
        spark,
        expected
        + duplicates
        + expected[-3:]
        + [(n, short_text) for n in range(100, 3100)],
    )
    actual = drop_near_duplicates(docs_df)
    assert actual.dtypes == docs_df.dtypes
    assert to_multiset(actual, "doc_id", "text") == to_multiset(expected)


def test_distinguishes_long_similar_documents_without_broadcast(spark, monkeypatch):
    first = generate_text(0, 100_000)
    second = apply_random_edits(first, 6500, seed=1)
    texts = [
        first,
        second,
        apply_random_edits(second, 9, seed=2),
        apply_random_edits(first, 6500, seed=3),
        second,
    ]
    monkeypatch.setattr("drawledger.operators.dimensions.BROADCAST_LIMIT_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = drop_near_duplicates(
            make_documents_df(spark, texts).withColumn("salt", lit("own"))
        )
        assert to_multiset(actual, "doc_id", "salt") == to_multiset(
            [(0, "own"), (1, "own"), (3, "own")]
        )


def test_large_near_duplicate_group_forms_one_cluster_with_salted_joins(
    spark, monkeypatch
):
    original = generate_text(0, 120)
    texts = [original, *(apply_random_edits(original, 1, seed) for seed in range(599))]
    texts += [generate_text(seed, 30) for seed in range(1, 1201)]
    monkeypatch.setattr("drawledger.operators.dimensions.BROADCAST_LIMIT_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = to_multiset(cluster_near_duplicates(make_documents_df(spark, texts)))
    assert actual == to_multiset(
        (n, 0, 600) if n < 600 else (n, n, 1) for n in range(1800)
    )


def test_connects_high_degree_nodes_with_salted_joins(spark, monkeypatch):
    edges = [
        (0, 1),
        (1, 2),
        *((2, n) for n in range(3, 300)),
        *((999, n) for n in range(299, 600)),
    ]
    monkeypatch.setattr("drawledger.operators.dimensions.BROADCAST_LIMIT_BYTES", 0)
    actual = connected_components(frame(spark, "a long, b long", edges))
    assert to_multiset(actual) == to_multiset((n, 0) for n in [*range(1, 600), 999])
