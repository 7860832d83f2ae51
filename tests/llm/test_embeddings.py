"""Tests for embedding deduplication and nearest-neighbour search, checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_VECTORS,
    create_embeddings_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from treeframe.llm import embedding_dedup
from treeframe.llm.buckets import TILE_ROWS
from treeframe.llm.embedding_dedup import embedding_groups, choose_lsh_params
from treeframe.llm.neighbours import (
    LEAF_SIZE,
    PRUNING_FACTOR,
    VectorIndex,
    build_index,
    nearest_neighbours,
    compute_recall,
)
from treeframe.llm.sketches import Sketcher
from treeframe.llm.vectors import normalise_rows
from treeframe.llm.vp_tree import TopKSearch, VantageTree

EMBEDDING_DIM = 16


def generate_clusters(seed, sizes, spread, dim=EMBEDDING_DIM):
    """Generate one Gaussian cluster with a random centre for each entry in `sizes`."""
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.normal(size=(len(sizes), dim)), sizes, axis=0)
    return centres + spread * rng.normal(size=centres.shape)


def shuffle_with_ids(*arrays):
    return list(
        enumerate(np.random.default_rng(0).permutation(np.vstack(arrays)).tolist())
    )


def test_links_and_components_match_brute_force(spark, any_scale):
    # Covers a tight cluster, a partially linked cluster, many exact duplicates, and singletons.
    rows = shuffle_with_ids(
        generate_clusters(1, [200, 5, 2], 0.03),
        generate_clusters(2, [120], 0.28),
        generate_clusters(3, [150, 2], 0),
        generate_clusters(3, [3, 3], 0.1),
        generate_clusters(4, [1] * 100, 0),
    )
    rows += EDGE_CASE_VECTORS
    df = with_conflicting_columns(create_embeddings_df(spark, rows))
    groups = embedding_groups(df, recall=1 - 1e-7, tile_rows=40)
    assert collect_sorted_rows(groups) == brute_force.embedding_groups(rows)


def test_links_pairs_just_above_threshold_but_not_below(spark):
    planes = np.linalg.qr(np.random.default_rng(5).normal(size=(400, 48, 2)))[0]
    angles = np.arccos(0.9 + 1e-9 * (-1) ** np.arange(400))[:, None]
    rotated = np.cos(angles) * planes[:, :, 0] + np.sin(angles) * planes[:, :, 1]
    rows = enumerate(np.vstack([planes[:, :, 0], rotated]).tolist())
    link_counts = dict(
        collect_sorted_rows(
            embedding_groups(create_embeddings_df(spark, rows)), "vec_id", "n_links"
        )
    )
    assert sum(link_counts[i] for i in range(0, 400, 2)) >= 198
    assert sum(link_counts[i] for i in range(1, 400, 2)) == 0


def generate_anisotropic_vectors(seed, count, mean_cosine, dim=64):
    """Generate unit vectors with a common component and pairwise cosine near `mean_cosine`."""
    noise = normalise_rows(np.random.default_rng(seed).normal(size=(count, dim)))
    return normalise_rows(
        math.sqrt(1 - mean_cosine) * noise + math.sqrt(mean_cosine / dim)
    )


def rotate_to_cosines(unit_vectors, cosines, seed=0):
    """Rotate each unit vector so it has exactly the given cosine similarity to the original."""
    orthogonal = np.random.default_rng(seed).normal(size=unit_vectors.shape)
    orthogonal = normalise_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return (
        cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal
    )


@pytest.mark.parametrize("total", [0, 10**4, 10**9])
def test_lsh_uses_longer_keys_for_dense_buckets_and_preserves_recall(total):
    lsh_params = [
        choose_lsh_params(generate_anisotropic_vectors(1, 500, mean), total, 0.9, 0.999)
        for mean in (0, 0.5)
    ]
    for key_bits, n_tables in lsh_params:
        assert 1 - (1 - (1 - math.acos(0.9) / math.pi) ** key_bits) ** n_tables >= 0.999
    assert total / 2 ** lsh_params[0][0] <= TILE_ROWS / 4
    assert lsh_params[0] < lsh_params[1] or not total


@pytest.mark.parametrize("width", [3, 64, 512])
def test_sketch_filter_accepts_similar_and_rejects_dissimilar_pairs(width):
    unit_vectors = generate_anisotropic_vectors(2, 2_000, 0.5, width)
    sketcher = Sketcher.draw(np.random.default_rng(3), width, 0.9)
    probes, _ = sketcher.open(sketcher.sketch(unit_vectors))
    for cosine, expected_pass_rate in ((0.9, 1), (0.3, 0)):
        _, candidates = sketcher.open(
            sketcher.sketch(
                rotate_to_cosines(unit_vectors, np.full(len(unit_vectors), cosine))
            )
        )
        assert np.mean((probes * candidates).sum(axis=1) >= 0) == expected_pass_rate


def test_anisotropic_vectors_preserve_recall_with_bounded_shuffle_size(
    spark, monkeypatch
):
    original_map_tiles = embedding_dedup.map_tiles
    shuffle_bytes = {}

    def spy_map_tiles(entries, *args):
        payload_size_sql = (
            "length(sketch)"
            if "sketch" in entries.columns
            else "8 * size(embedding || keys)"
        )
        shuffle_bytes[mean_cosine] += entries.selectExpr(
            f"sum(24 + {payload_size_sql})"
        ).first()[0]
        return original_map_tiles(entries, *args)

    monkeypatch.setattr(embedding_dedup, "map_tiles", spy_map_tiles)
    for mean_cosine in (0, 0.5):
        shuffle_bytes[mean_cosine], unit_vectors = 0, generate_anisotropic_vectors(
            4, 8_000, mean_cosine
        )
        vectors = np.vstack(
            [
                unit_vectors,
                rotate_to_cosines(
                    unit_vectors[:400], 0.9 + 1e-6 * (-1) ** np.arange(400)
                ),
            ]
        )
        groups = embedding_groups(
            create_embeddings_df(spark, enumerate(vectors.tolist()))
        )
        linked_ids = {
            vec_id
            for vec_id, _ in collect_sorted_rows(
                groups.filter("n_links > 0"), "vec_id", "n_links"
            )
        }
        expected_ids = {start + i for start in (0, 8_000) for i in range(0, 400, 2)}
        assert linked_ids <= expected_ids and len(linked_ids) >= 0.99 * len(
            expected_ids
        )
    assert shuffle_bytes[0.5] <= 3 * shuffle_bytes[0]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, [0.0])]], ids=["empty", "all unusable"]
)
def test_handles_input_without_valid_vectors(spark, rows):
    df = create_embeddings_df(spark, rows)
    assert collect_sorted_rows(embedding_groups(df)) == [
        (vec_id, 0, vec_id, True) for vec_id, _ in rows
    ]
    assert collect_sorted_rows(nearest_neighbours(build_index(df), df, k=3)) == []


def test_pruning_factor_one_is_exact_with_varying_norms_ties_and_edge_cases(spark):
    norms = np.random.default_rng(6).uniform(0.2, 3, (600, 1))
    rows = shuffle_with_ids(
        generate_clusters(7, [30] * 20, 0.3, 5) * norms,
        4 * generate_clusters(8, [300], 0, 5),
    )
    rows += EDGE_CASE_VECTORS
    df = with_conflicting_columns(create_embeddings_df(spark, rows))
    index = build_index(df, shard_values=500, leaf_size=4)
    result = nearest_neighbours(
        index, df.filter("vec_id % 4 = 0"), 7, 1, block_values=400
    )
    assert index.n_shards > 6
    assert collect_sorted_rows(result) == brute_force.find_nearest_neighbours(
        rows, lambda vec_id: vec_id % 4 == 0, 7
    )


def test_saved_index_returns_all_other_vectors_when_k_exceeds_index_size(
    spark, tmp_path
):
    df = create_embeddings_df(spark, [(1, [1.0]), (2, [-2.0]), (3, [-2.0])])
    build_index(df).save(spark, str(tmp_path))
    index = VectorIndex.load(spark, str(tmp_path))
    queries = create_embeddings_df(spark, [(1, [1.0, 5.0])])
    assert collect_sorted_rows(nearest_neighbours(index, queries, 20)) == [
        (1, 1, 2, -2.0),
        (1, 2, 3, -2.0),
    ]


def test_default_pruning_factor_has_high_recall_on_clustered_vectors(spark):
    df = create_embeddings_df(
        spark, shuffle_with_ids(generate_clusters(9, [60] * 100, 0.3, 8))
    )
    index = build_index(df, leaf_size=16)
    queries = df.filter("vec_id % 20 = 0")
    exact = nearest_neighbours(index, queries, 20, factor=1).checkpoint()
    assert compute_recall(nearest_neighbours(index, queries, 20), exact) >= 0.95
    assert compute_recall(exact.filter("rank <= 5"), exact) == 0.25


@pytest.mark.parametrize(
    "lengths",
    [
        pytest.param(np.random.default_rng(11).lognormal(0, 1, 4096), id="log-normal"),
        pytest.param(np.append(np.ones(4095), 4), id="one long outlier"),
        pytest.param(np.append(np.ones(4095), 100), id="one huge outlier"),
    ],
)
def test_default_pruning_factor_has_full_recall_with_varying_norms(lengths):
    vectors = np.random.default_rng(12).normal(size=(len(lengths), 64))
    vectors *= (lengths / np.linalg.norm(vectors, axis=1))[:, None]
    ids = np.arange(len(vectors))
    tree = VantageTree.build(ids, vectors, LEAF_SIZE)
    actual_ids = TopKSearch(tree, ids[:50], vectors[:50], 20, PRUNING_FACTOR).ids
    dot_products = vectors[:50] @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected_ids = np.argsort(-dot_products)[:, :20]
    assert (
        np.mean([np.isin(*id_lists) for id_lists in zip(expected_ids, actual_ids)]) == 1
    )


def test_larger_pruning_factor_compares_fewer_vectors():
    vectors = generate_clusters(10, [50] * 80, 0.1, 6)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    tree = VantageTree.build(ids, vectors, leaf_size=16)
    exact, approximate = (
        TopKSearch(tree, ids[::40], vectors[::40], 5, factor) for factor in (1, 3)
    )
    assert approximate.compared < exact.compared < 100 * len(vectors) / 10


@pytest.mark.parametrize(
    "lengths",
    [
        pytest.param(
            np.random.default_rng(13).lognormal(0, 0.5, 4096), id="log-normal"
        ),
        pytest.param(np.append(np.ones(4095), 0.998), id="one a little short"),
        pytest.param(np.append(np.ones(4095), 100), id="one huge outlier"),
    ],
)
def test_pruning_is_effective_with_varying_norms_and_default_preserves_recall(lengths):
    vectors = (
        normalise_rows(np.random.default_rng(14).normal(size=(4096, 8)))
        * lengths[:, None]
    )
    ids = np.arange(len(vectors))
    tree = VantageTree.build(ids, vectors, leaf_size=16)
    exact, default, aggressive = (
        TopKSearch(tree, ids[:100], vectors[:100], 20, factor)
        for factor in (1, PRUNING_FACTOR, 5)
    )
    assert 1.5 * aggressive.compared < default.compared < 0.9 * exact.compared
    assert (
        np.mean([np.isin(*id_lists) for id_lists in zip(exact.ids, default.ids)])
        >= 0.95
    )


def test_shuffles_each_tree_at_most_once_and_skips_low_norm_shards(spark, monkeypatch):
    norms = np.random.default_rng(15).lognormal(0, 0.5, (3_000, 1))
    rows = shuffle_with_ids(
        generate_anisotropic_vectors(16, 3_000, 0, EMBEDDING_DIM) * norms
    )
    df = create_embeddings_df(spark, rows)
    index = build_index(df, shard_values=100 * EMBEDDING_DIM, leaf_size=8)
    original_repartition = type(df).repartitionById
    shuffled_tree_hashes = []

    def spy_repartition(entries, *args):
        shuffled_tree_hashes.extend(
            collect_sorted_rows(
                entries.filter("tree IS NOT NULL").selectExpr("md5(tree)")
            )
        )
        return original_repartition(entries, *args)

    monkeypatch.setattr(type(df), "repartitionById", spy_repartition)
    queries = df.filter("vec_id % 20 = 0")
    result = nearest_neighbours(
        index, queries, 3, factor=1, block_values=5 * EMBEDDING_DIM
    )
    assert (
        1
        < len(shuffled_tree_hashes)
        == len(set(shuffled_tree_hashes))
        < 0.7 * index.n_shards
    )
    assert "Join" not in get_physical_plan(result)
    assert collect_sorted_rows(result) == brute_force.find_nearest_neighbours(
        rows, lambda vec_id: vec_id % 20 == 0, 3
    )
    assert compute_recall(nearest_neighbours(index, queries, 3), result) >= 0.95
