"""Tests for SimHash, pigeonhole search and connected components against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    collect_multiset,
    create_docs_df,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings, create_df
from treeframe.llm.buckets import assign_tiles
from treeframe.llm.components import connected_components
from treeframe.llm.pigeonhole import (
    allocate_thresholds,
    choose_partition_count,
    group_correlated_bits,
    find_hamming_edges,
)
from treeframe.llm.simhash import drop_near_duplicates, simhash_groups

NEAR_DUPLICATES = [
    (i, replace_random_words(generate_text(i % 5, 400), i, changes=i % 4))
    for i in range(80)
]


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark, any_scale):
    rows = [
        *NEAR_DUPLICATES,
        *EDGE_CASE_DOCS,
        (100, NEAR_DUPLICATES[0][1].replace("k", "K")),
    ]
    groups_df = simhash_groups(with_conflicting_columns(create_docs_df(spark, rows)))
    actual = collect_sorted_rows(groups_df, "doc_id", "fingerprint", "component_id")
    expected = brute_force.simhash_groups(rows)
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == Counter(expected)
    assert (
        len({component_id for _, _, component_id in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 10
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [*NEAR_DUPLICATES, *EDGE_CASE_DOCS, (None, generate_text("nameless"))]
    docs_df = with_conflicting_columns(create_docs_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    groups = brute_force.simhash_groups(rows)
    representatives = {
        row
        for row, (doc_id, _, component_id) in zip(rows, groups)
        if doc_id == component_id
    }
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(representatives)


def test_empty_input_returns_no_rows(spark):
    assert not collect_multiset(drop_near_duplicates(create_docs_df(spark, [])))


@pytest.mark.parametrize(("distance", "n_parts"), [(3, None), (3, 2), (4, 3), (2, 7)])
def test_finds_all_hamming_edges_for_skewed_fingerprints(spark, distance, n_parts):
    rng = random.Random(distance)
    # Half of the fingerprints share 32 bits. Each has a neighbour at or just beyond the threshold.
    bases = [rng.getrandbits(64) | 0x5555_5555_5555_5555 * (i % 2) for i in range(300)]
    bit_flips = (rng.sample(range(64), distance + (i % 3 == 0)) for i in range(300))
    neighbours = [
        base ^ sum(1 << bit for bit in bits) for base, bits in zip(bases, bit_flips)
    ]
    fingerprints = (
        np.array(sorted({*bases, *neighbours}), np.uint64).view(np.int64).tolist()
    )
    df = create_df(spark, zip(fingerprints), "fingerprint bigint")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        edges = find_hamming_edges(
            df, len(fingerprints), distance, n_parts, tile_rows=16
        ).collect()
    actual = {frozenset(map(fingerprints.index, edge)) for edge in edges}
    assert actual == set(
        map(frozenset, brute_force.hamming_pairs(fingerprints, distance))
    )


def test_threshold_allocation_minimises_cost():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 40)).cumsum(axis=1)
    allocations = allocate_thresholds(list(costs), max_distance=3)
    feasible = [
        option for option in product(range(-1, 4), repeat=3) if sum(option) == 3 - 3 + 1
    ]
    for item, thresholds in enumerate(allocations.T):
        total_costs = {
            option: costs[[0, 1, 2], np.add(option, 1), item].sum()
            for option in feasible
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    sample = np.random.default_rng(1).integers(-(2**63), 2**63, 500)
    mask = 0x1111_1111_1111_1111
    sample = np.where(np.arange(500) % 3, sample | mask, sample & ~mask)
    bit_partitions = group_correlated_bits(sample, 4)
    assert sorted(bit_partitions[0]) == list(range(0, 64, 4))
    assert sorted(sum(bit_partitions, [])) == list(range(64))


def test_larger_corpora_use_fewer_bit_partitions():
    assert [choose_partition_count(10**power, 3) for power in (5, 7, 10)] == [4, 3, 2]


def test_tiling_splits_skewed_bucket_and_covers_each_pair_once(spark):
    role_exprs = "id % 2 = 0 AS probes", "id % 3 > 0 AS stored"
    entries_df = spark.range(300).selectExpr("7L AS bucket", "id AS item", *role_exprs)
    tiles = {}
    for row in assign_tiles(entries_df, tile_rows=30).collect():
        tiles.setdefault(row.tile, []).append(row)
    assert max(map(len, tiles.values())) < 90
    pair_counts = Counter(
        (left.item, right.item)
        for tile in tiles.values()
        for left, right in product(tile, tile)
        if left.probes and right.stored
    )
    assert pair_counts == Counter(
        product(range(0, 300, 2), (i for i in range(300) if i % 3))
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(399)] + [
        (799, node) for node in range(400, 800)
    ]
    edges += [(rng.randrange(800, 1100), rng.randrange(800, 1100)) for _ in range(200)]
    edges_df = create_df(spark, edges, "node bigint, other bigint").repartition(8)
    nodes_by_root = {}
    for node, root in connected_components(edges_df).collect():
        nodes_by_root.setdefault(root, []).append(node)
    expected = {
        tuple(sorted(nodes))
        for nodes in brute_force.components(1100, edges)
        if len(nodes) > 1
    }
    assert {tuple(sorted(nodes)) for nodes in nodes_by_root.values()} == expected
