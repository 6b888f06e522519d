"""Tests for SimHash fingerprints and the Hamming-distance join against an all-pairs comparison."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import plans
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.pigeonhole import (
    TileLimits,
    allocate_thresholds,
    choose_partition_count,
    group_correlated_bits,
    find_spanning_edges,
)
from tallyhouse.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.odd_documents import odd_rows
from tests.support import assert_rows


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def find_pairs_within_distance(values, distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def components(nodes, edges) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_dedup(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in rows]
    values = {value for _, value in fingerprints}
    clusters = components(values, find_pairs_within_distance(values, 4))
    for doc_id, value in fingerprints:
        member_ids = (
            m for m, other in fingerprints if m is not None and other in clusters[value]
        )
        yield doc_id, value, min(member_ids, default=None)


def test_edge_cases_match_brute_force(odd_docs):
    expected = list(brute_force_dedup(odd_rows()))
    assert_rows(
        find_near_duplicates(odd_docs),
        [
            (doc_id, to_signed_int64(value), min_id)
            for doc_id, value, min_id in expected
        ],
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert_rows(deduped_df.select("doc_id"), {(min_id,) for _, _, min_id in expected})


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(read_corpus(spark, str(sample_dir)).collect())
    result_df = plans.near_copies(spark, str(sample_dir))
    assert_rows(
        result_df,
        [(doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected],
    )


@pytest.mark.parametrize(
    ("distance", "partitions"), [(4, None), (4, 3), (4, 2), (3, 6), (1, 3), (6, 4)]
)
def test_spanning_edges_preserve_connected_components(frame, distance, partitions):
    rng, values = random.Random(distance), set()
    for _ in range(40):
        # Start every chain with the same low bits to skew the cell sizes.
        value = rng.getrandbits(64) | 0xFFFFF
        for _ in range(8):
            bits_to_flip = rng.sample(range(64), rng.randint(distance, distance + 1))
            value ^= sum(1 << bit for bit in bits_to_flip)
            values.add(to_signed_int64(value))
    nodes_df = frame("fingerprint long", [(value,) for value in values])
    edges = find_spanning_edges(
        nodes_df, distance, partitions, TileLimits(indexed=30, probes=2_000)
    ).collect()
    assert components(values, edges) == components(
        values, find_pairs_within_distance(values, distance)
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(frame):
    values = [1 << a | 1 << b for a, b in combinations(range(50), 2)]
    nodes_df = frame("fingerprint long", [(value,) for value in values])
    edges = find_spanning_edges(
        nodes_df, 4, tile=TileLimits(indexed=300, probes=500)
    ).collect()
    assert len(set(components(values, edges).values())) == 1
    assert len(edges) < len(find_pairs_within_distance(values, 4)) / 10


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 50, 6)).cumsum(axis=2)
    feasible = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for query, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            feasible, key=lambda a: costs[range(3), query, a].sum()
        )


def test_bit_partition_count_decreases_with_corpus_size():
    assert [
        choose_partition_count(size, 4) for size in (0, 10**5, 10**8, 10**11)
    ] == [5, 5, 3, 2]
    assert choose_partition_count(10**5, 0) == 2


def test_correlated_bits_share_a_partition():
    bits = np.tile(np.random.default_rng(0).integers(2, size=(500, 4)), 16)
    groups = group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(map(sorted, groups)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_handles_corpus_without_text(documents, rows):
    assert_rows(find_near_duplicates(documents(rows)), [(1, 0, 1)] * len(rows))
