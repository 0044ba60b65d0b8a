"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from scanwise.llm.pigeonring import ALL_BITS, Ring, to_signed_long, find_spanning_edges
from scanwise.llm.simhash import drop_near_duplicates, near_duplicate_groups
from scanwise.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    create_documents_df,
    prose,
    split_words,
)
from tests.support import make_df, sort_rows, collect_rows

BASE_TEXT = prose(1, 900)
DOCS = [
    *((n, f"{BASE_TEXT} {prose(n, n)}") for n in range(1, 40)),
    *((n, prose(2, 60)) for n in range(100, 160)),
    *((n, prose(n, 70)) for n in range(200, 230)),
    (300, prose(2, 60).replace("a", "A").replace(" ", "\t ")),
    (None, prose(200, 70)),
    *EDGE_CASE_ROWS,
]


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    hashes = [
        xxh64_intdigest(b" ".join(words[n : n + 3]), 42)
        for n in range(max(len(words) - 2, bool(words)))
    ]
    return to_signed_long(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def hamming_distance(left, right):
    return ((left ^ right) & ALL_BITS).bit_count()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def cluster_fingerprints(fingerprints, max_distance):
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


@pytest.fixture(scope="module")
def expected():
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in DOCS]
    components = cluster_fingerprints(
        {fingerprint for _, fingerprint in doc_fingerprints}, 3
    )
    assert max(map(len, components.values())) > 3
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    n
                    for n, fp in doc_fingerprints
                    if fp in components[fingerprint] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize("limit", range(7))
def test_some_ring_start_meets_all_chain_thresholds_and_matches_a_join_key(limit):
    ring, rng = Ring(limit), random.Random(limit)
    num_segments = len(ring.segments)
    assert sum(ring.segments) == ALL_BITS
    for _ in range(300):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), limit))
        viable_starts = [
            start
            for start in range(num_segments)
            if all(
                (diff_bits & ring.chain(start, n)).bit_count() <= ring.budget(n)
                for n in range(1, num_segments + 1)
            )
        ]
        assert viable_starts
        assert all(
            any(not diff_bits & mask for mask in ring.key_masks(start))
            for start in viable_starts
        )


@pytest.mark.parametrize(
    ("limit", "max_bucket"), [(3, 4096), (3, 60), (5, 4096), (0, 4096)]
)
def test_connected_components_match_brute_force_with_skewed_buckets(
    at_scale, limit, max_bucket
):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    neighbours = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        for _ in range(500)
    }
    skewed_bucket = {
        centre >> 14 << 14 ^ rng.getrandbits(14) ^ 255 << 40 for _ in range(70)
    }
    fingerprints = {
        to_signed_long(value)
        for value in (
            *neighbours,
            *skewed_bucket,
            *(rng.getrandbits(64) for _ in range(100)),
        )
    }
    fingerprints_df = materialize(
        make_df(at_scale, [(value,) for value in fingerprints], "fingerprint long")
    )
    edges = collect_rows(find_spanning_edges(fingerprints_df, limit, max_bucket))
    assert all(hamming_distance(*edge) <= limit for edge in edges)
    assert find_connected_components(fingerprints, edges) == cluster_fingerprints(
        fingerprints, limit
    )


def test_edge_count_is_bounded_for_dense_cluster(spark):
    fingerprints_df = materialize(spark.range(2048).toDF("fingerprint"))
    edges = np.array(collect_rows(find_spanning_edges(fingerprints_df, 3, 4096)))
    assert len(np.unique(edges)) == 2048
    assert len(edges) < 14 * 2048


def test_groups_match_brute_force(at_scale, expected):
    assert collect_rows(
        near_duplicate_groups(create_documents_df(at_scale, DOCS))
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(at_scale, expected):
    deduplicated_df = drop_near_duplicates(create_documents_df(at_scale, DOCS))
    plan_above_window = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Window")[0]
    )
    assert "Exchange" not in plan_above_window, "the texts are shuffled a second time"
    materialized_df = materialize(deduplicated_df)
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component in expected
        if doc_id == component
    }
    assert sort_rows(
        (doc_id, reference_fingerprint(text))
        for doc_id, text in collect_rows(materialized_df, "doc_id", "text")
    ) == (sort_rows(representatives))
    assert_conflicting_columns_unchanged(materialized_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
