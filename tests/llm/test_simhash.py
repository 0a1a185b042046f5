"""Tests for SimHash fingerprints, the trie join and near-duplicate groups against an all-pairs reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from footfall.llm import queries
from footfall.llm.components import find_connected_components
from footfall.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from footfall.llm.trie_join import link_fingerprints
from footfall.runtime import ScratchSpace
from tests.llm.corpus import assert_same_rows, frame, edge_case_documents, prose, stored


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def least_reachable(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_pairs_within_distance(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def cluster_brute_force(documents):
    fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in documents
    ]
    values = {value for _, value in fingerprints}
    roots = least_reachable(values, find_pairs_within_distance(values, 4))
    group_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        group_ids.setdefault(roots[value], doc_id)
    return [
        (doc_id, value, group_ids.get(roots[value])) for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize("words", [0, 1, 3, 4, 5, 60_003, 60_004, 130_000])
def test_fingerprint_matches_reference(words):
    text = prose(words, words).title()
    assert fingerprint(text.encode()) == signed(compute_reference_simhash(text))


@pytest.mark.parametrize(
    ("distance", "capacity", "exact_blocks"),
    [(4, 1_000, None), (4, 60, None), (3, 1_000, 3)],
)
def test_trie_join_components_match_brute_force(
    spark, make, distance, capacity, exact_blocks
):
    rng = random.Random(capacity)
    values = [rng.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]
    while len(values) < 900:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        )
    values = set(map(signed, values))
    with ScratchSpace(spark, "test") as scratch:
        fingerprints_df = make.frame(
            [(value,) for value in values], fingerprint="bigint"
        )
        edges = link_fingerprints(
            fingerprints_df, distance, capacity, scratch, exact_blocks
        ).collect()
    assert least_reachable(values, edges) == least_reachable(
        values, find_pairs_within_distance(values, distance)
    )


def test_connected_components_maps_long_chain_to_min_node(spark, make):
    nodes = random.Random(0).sample(range(-100, 100), 60)
    edges_df = make.frame(
        [sorted(edge, reverse=True) for edge in zip(nodes, nodes[1:])],
        child="bigint",
        parent="bigint",
    )
    with ScratchSpace(spark, "test") as scratch:
        assert_same_rows(
            find_connected_components(edges_df, scratch),
            [(node, min(nodes)) for node in nodes if node != min(nodes)],
        )


def test_groups_match_brute_force_on_edge_cases(spark):
    documents = [
        *edge_case_documents(),
        (5, prose(903, 29_990).upper().replace("É", "é").replace("Ü", "ü")),
    ]
    expected = [
        (doc_id, signed(value), group_id)
        for doc_id, value, group_id in cluster_brute_force(documents)
    ]
    assert (903, signed(compute_reference_simhash(prose(903, 30_000))), 5) in expected
    assert_same_rows(find_near_duplicate_groups(frame(spark, documents)), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = frame(
        spark, [*edge_case_documents(), (None, prose(906, 120)), (7, prose(907, 120))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(i,) for i in (900, 903, 904, None, 906, 7, 908, -(2**63))],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(frame(spark, [])).isEmpty()


def test_near_duplicates_query_matches_brute_force(spark, medium_dir):
    expected = cluster_brute_force(stored(medium_dir, "documents", "doc_id", "text"))
    assert_same_rows(
        queries.near_duplicates(spark, medium_dir),
        [(i, f"{v:016x}", group_id) for i, v, group_id in expected],
    )
