"""Tests for SimHash fingerprints and pigeonhole search against brute-force references."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyline.llm import pigeonhole, queries, simhash
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.llm.made_up import generate_text

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count()
        <= max_distance
    ]
    return brute_force.connected_components(
        edges + [(node, node) for node in fingerprints]
    )


def test_corpus_near_duplicate_clusters_match_brute_force(
    spark, data_dir, corpus_texts
):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in corpus_texts.items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id, doc_id == component_id)
        for doc_id, component_id, _ in reference_components(fingerprints, 3)
    ]
    assert_rows_equal(queries.near_copies(spark, data_dir), expected)


@pytest.mark.parametrize("stretch", [1, 7, 1 << 20])
def test_fingerprints_are_independent_of_chunk_size(monkeypatch, stretch):
    monkeypatch.setattr(simhash, "_BYTES_AT_ONCE", stretch)
    for text in [
        "",
        " \n",
        "One",
        " a\x0bB ",
        "É\xa0b c\x1cd e",
        "a b c d",
        generate_text(1, 300),
    ]:
        assert simhash.fingerprint(
            text.encode()
        ) & UINT64_MASK == reference_fingerprint(text)


@pytest.mark.parametrize(
    "distance, partitions", [(3, 4), (3, 3), (3, 2), (2, 5), (6, None)]
)
def test_hamming_search_connects_chains_and_dense_clusters(build, distance, partitions):
    rng = random.Random(distance)

    def flip_random_bits(value, count):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), count))

    values = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(500):
        values.append(
            flip_random_bits(rng.choice(values), distance + rng.randint(0, 1))
        )
    values += [flip_random_bits(0, rng.randint(2, 6)) for _ in range(400)]
    nodes = np.array(list(set(values)), np.uint64).view(np.int64).tolist()
    edges_df = pigeonhole.find_hamming_links(
        build.table("node long", zip(nodes)), distance, partitions, 600
    )
    actual = brute_force.connected_components(
        [*map(tuple, edges_df.collect()), *zip(nodes, nodes)]
    )
    assert_rows_equal(actual, reference_components(dict(zip(nodes, nodes)), distance))


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    valid_allocations = [
        units for units in product(range(5), repeat=3) if sum(units) == 4
    ]
    for row, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        optimal = min(
            valid_allocations, key=lambda units: costs[range(3), units, row].sum()
        )
        assert tuple(thresholds + 1) == optimal


def test_search_plan_groups_correlated_bits_into_skipped_partition(build):
    correlated_bits = tuple(range(0, 64, 4))
    mask = sum(1 << bit for bit in correlated_bits)
    nodes = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    nodes = np.where(nodes & 1, nodes | mask, nodes & ~mask)
    plan = pigeonhole.SearchPlan.measure(
        build.table("node long", zip(nodes.tolist())), 3, 4
    )
    skewed_partition = [tuple(sorted(bits)) for bits in plan.partitions].index(
        correlated_bits
    )
    thresholds = plan.thresholds(nodes[:100])
    assert (thresholds[skewed_partition] == -1).all() and (
        thresholds.sum(axis=0) == 0
    ).all()


def test_larger_corpora_use_wider_bit_partitions():
    assert [
        pigeonhole.choose_partition_count(n, 3) for n in (10**6, 2 * 10**8, 10**10)
    ] == [4, 3, 2]


def test_deduplicates_edge_case_rows(odd_docs):
    expected = [(1, 1, True), (2, 1, False), (3, 1, False), (6, 5, False)]
    expected += [(doc_id, doc_id, True) for doc_id in (4, 5, 7, 7, 8, 8, None, -9)]
    result_df = simhash.find_near_duplicates(odd_docs)
    assert_rows_equal(result_df.select("doc_id", "component_id", "kept"), expected)
    expected_df = odd_docs.filter(
        "doc_id IS NULL OR doc_id NOT IN (2, 3, 6)"
    ).distinct()
    assert_rows_equal(simhash.drop_near_duplicates(odd_docs), expected_df)


def test_handles_empty_input(no_docs):
    assert simhash.drop_near_duplicates(no_docs).isEmpty()
