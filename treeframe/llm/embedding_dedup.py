"""Near-duplicate embedding detection with random-hyperplane LSH (Charikar 2002).

Each hash table keys a vector by the signs of its projections onto random hyperplanes, and only
vectors in the same bucket are compared. Compact sketches are shuffled first; a full vector is sent
only to the buckets where its sketch matched a candidate, and the match is then verified by exact
cosine similarity. A pair is counted only in the first table in which it collides.

Real embeddings share a common direction, which skews a few buckets in every table. The key length
is therefore chosen from the bucket sizes implied by the pairwise angles, not from the vector count
alone. Longer keys use more tables to maintain recall.

A dense cluster of near-duplicates would need quadratically many comparisons in its buckets.
However, vectors within half the threshold angle of a centroid (a *core*) are all linked to each
other, so links within a core are counted without being enumerated, and only links to vectors
outside it are searched for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, expr

from treeframe.llm.arrays import flat, to_list_array
from treeframe.llm.buckets import TILE_ROWS, map_tiles, assign_tiles
from treeframe.llm.components import (
    connected_components,
    assign_component_ids,
    build_star_edges,
)
from treeframe.llm.selection import hash_sample
from treeframe.llm.sketches import Sketcher
from treeframe.llm.vectors import to_padded_matrix, normalise_rows, clean_embeddings
from treeframe.operators.lookup import Lookup
from treeframe.operators.staging import materialize_with_metrics, release, written

MIN_COSINE = 0.9
RECALL = 0.999
# Approximate cost of adding a vector to one more hash table, measured in sketch comparisons.
ENTRY_COST = 2_000
KEY_BITS = range(4, 41)
# Sample size for estimating angles and finding cores, and the minimum sampled vectors per core.
SAMPLE_VECTORS = 2_000
CORE_VECTORS = 8
NO_CORE = -1
PROJECTION_BATCH_SIZE = 2**21

_HASHES_SCHEMA = "struct<keys: array<long>, sketch: binary, core: int>"
_CANDIDATE_COLUMNS = ["bucket", "tile", "item", "probes", "stored", "passive"]
_CANDIDATE_SCHEMA = (
    "bucket long, tile long, item long, probes boolean, stored boolean, passive boolean"
)


class SignHasher(NamedTuple):
    """LSH hasher holding hyperplanes for ``n_tables`` keys, a sketcher and the core centroids."""

    planes: np.ndarray
    n_tables: int
    sketcher: Sketcher
    centres: np.ndarray
    min_cosine: float

    def __call__(self, vectors: pa.Array) -> pa.Array:
        """Return a struct of ``keys``, ``sketch`` and ``core`` for each vector."""
        unit_vectors = normalise_rows(to_padded_matrix(vectors, len(self.planes)))
        signs = (unit_vectors @ self.planes > 0).reshape(
            len(unit_vectors), self.n_tables, -1
        )
        keys = signs @ (1 << np.arange(signs.shape[2]))
        in_core = unit_vectors @ self.centres.T >= core_cosine(self.min_cosine)
        core = np.where(in_core, np.arange(len(self.centres)), NO_CORE).max(
            axis=1, initial=NO_CORE
        )
        columns = (
            to_list_array(
                keys.ravel(), self.n_tables * np.arange(len(unit_vectors) + 1)
            ),
            self.sketcher.sketch(unit_vectors),
            pa.array(core, pa.int32()),
        )
        return pa.StructArray.from_arrays(columns, ["keys", "sketch", "core"])


def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    *,
    recall: float = RECALL,
    seed: int = 0,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``.
    Enough hash tables are used to find a pair exactly at the threshold with probability ``recall``;
    more similar pairs are found with higher probability. ``component_id`` is the smallest id in the
    connected component, and that vector is kept. Exact duplicates are hashed once, and each counts
    as a link.

    Invalid vectors have no links and are kept; see `clean_embeddings` for their definition and for
    the handling of missing and duplicate ids. Shorter vectors are zero-padded. Other columns are
    ignored, and empty input returns no rows.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("The cosine and the recall must lie between 0 and 1")
    vectors = written(clean_embeddings(embeddings))
    distinct, metrics = materialize_with_metrics(
        vectors.filter("embedding IS NOT NULL")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("item"), count("*").alias("copies")),
        written,
        total="count(*)",
        width="coalesce(max(size(embedding)), 1)",
    )
    sample_table = hash_sample(
        distinct, "item", SAMPLE_VECTORS, metrics["total"]
    ).toArrow()
    sample = normalise_rows(
        to_padded_matrix(sample_table["embedding"], metrics["width"])
    )
    key_bits, n_tables = choose_lsh_params(sample, metrics["total"], min_cosine, recall)
    rng = np.random.default_rng(seed)
    planes = rng.normal(size=(metrics["width"], key_bits * n_tables))
    sketcher = Sketcher.draw(rng, metrics["width"], min_cosine)
    hasher = SignHasher(
        planes,
        n_tables,
        sketcher,
        _find_dense_centroids(sample, min_cosine),
        min_cosine,
    )

    @arrow_udf(_HASHES_SCHEMA)
    def hash_udf(batch: pa.Array) -> pa.Array:
        chunk_size = max(PROJECTION_BATCH_SIZE // planes.shape[1], 1)
        chunks = (
            batch[start : start + chunk_size]
            for start in range(0, len(batch), chunk_size)
        )
        return pa.concat_arrays(list(map(hasher, chunks)))

    hashed = written(
        distinct.withColumn("hashes", hash_udf("embedding")).select(
            *distinct.columns, "hashes.*"
        )
    )
    links = written(
        _find_lsh_links(hashed, hasher, tile_rows).unionByName(_core_links(hashed))
    )
    release(hashed)
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = assign_component_ids(
        connected_components(links.select("node", "other")), "node"
    )
    node_lookup = Lookup.of(
        link_counts.join(components.drop("root"), "node", "left"), ["node"]
    )
    return (
        node_lookup.join(_with_representatives(vectors, distinct), "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(component_id, node) AS component_id",
        )
        .selectExpr("*", "vec_id = component_id AS kept")
    )


def choose_lsh_params(
    sample: np.ndarray, total: int, min_cosine: float, recall: float
) -> tuple[int, int]:
    """Return the lowest-cost key length and its table count for ``total`` distinct vectors.

    Pairwise angles in the sample estimate the number of false-positive collisions per vector.
    The estimate affects only cost: the recall target holds for any input.
    """
    cosines = (sample @ sample.T)[np.triu_indices(len(sample), 1)]
    pair_counts, bin_edges = np.histogram(cosines, 400, (-1, min_cosine))
    bit_match_probs = 1 - np.arccos((bin_edges[1:] + bin_edges[:-1]) / 2) / math.pi

    def count_tables(key_bits: int) -> int:
        collision_prob = (1 - math.acos(min_cosine) / math.pi) ** key_bits
        return max(math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)), 2)

    def estimate_cost(key_bits: int) -> float:
        collisions = (
            total * (pair_counts @ bit_match_probs**key_bits) / max(len(cosines), 1)
        )
        # Large buckets are also split into tiles, which replicates their entries.
        return count_tables(key_bits) * (
            ENTRY_COST + collisions * (1 + 2 * ENTRY_COST / TILE_ROWS)
        )

    key_bits = min(KEY_BITS, key=estimate_cost)
    return key_bits, count_tables(key_bits)


def core_cosine(min_cosine: float) -> float:
    """Return the cosine of half the threshold angle, plus a margin well above rounding error."""
    return math.sqrt((1 + min_cosine) / 2) + 1e-9


def _find_dense_centroids(unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return centroids of the densest sample clusters, which save work but add no false links."""
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    unassigned = np.ones(len(unit_vectors), bool)
    centroids = []
    for idx in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        if (
            unassigned[idx]
            and (cluster := adjacency[idx] & unassigned).sum() >= CORE_VECTORS
        ):
            centroids.append(unit_vectors[cluster].mean(axis=0))
            unassigned &= ~cluster
    return normalise_rows(np.array(centroids).reshape(-1, unit_vectors.shape[1]))


def _core_links(hashed: DataFrame) -> DataFrame:
    """Link each core member to the core's smallest id, and count its links within the core."""
    members = hashed.filter(col("core") != NO_CORE)
    # The sample size bounds the number of cores, so they are safe to broadcast.
    cores = members.groupBy("core").agg(
        F.min("item").alias("other"), F.sum("copies").alias("n")
    )
    return members.join(broadcast(cores), "core").selectExpr(
        "item AS node", "other", "n - copies AS n_links"
    )


def _find_lsh_links(hashed: DataFrame, hasher: SignHasher, tile_rows: int) -> DataFrame:
    """Return spanning edges for the links found by LSH, plus link counts as ``(v, v, n)`` rows."""
    entries = hashed.selectExpr("*", "posexplode(keys) AS (table, key)").selectExpr(
        "item",
        "sketch",
        "core",
        f"shiftleft(bigint(table), {KEY_BITS[-1]}) | key AS bucket",
    )
    # Keep each bucket's largest core off the probe side so it is never compared with itself.
    largest_cores = (
        entries.filter(col("core") != NO_CORE)
        .groupBy("bucket", "core")
        .count()
        .groupBy("bucket")
        .agg(expr("max(struct(count, core)).core AS largest"))
    )
    with_roles = (
        Lookup.of(largest_cores, ["bucket"])
        .join(entries, "left")
        .selectExpr(*entries.columns, "core <=> largest AS passive")
        .selectExpr("*", "NOT passive AS probes", "true AS stored")
    )
    width = len(hasher.planes)
    sketcher = hasher.sketcher
    min_cosine = hasher.min_cosine

    def filter_candidates(
        rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        yield rows.select(_CANDIDATE_COLUMNS).filter(
            _has_candidate_match(rows, offsets, sketcher)
        )

    def verify_candidates(
        rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        yield from _verified_links(rows, offsets, width, min_cosine)

    candidates = map_tiles(
        assign_tiles(with_roles, tile_rows), filter_candidates, _CANDIDATE_SCHEMA
    )
    with_embeddings = candidates.join(hashed.drop("sketch"), "item")
    return map_tiles(
        with_embeddings, verify_candidates, "node long, other long, n_links long"
    )


def _tile_pairs(
    rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each tile's probe row indices, stored row indices and mask of pairs to compare."""
    item, core, probes, stored, passive = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("item", "core", "probes", "stored", "passive")
    )
    group = np.where(core == NO_CORE, -1 - np.arange(len(rows)), core)
    for start, end in zip(offsets, offsets[1:]):
        left, right = (
            start + np.flatnonzero(role[start:end]) for role in (probes, stored)
        )
        unique_pairs = passive[right] | (item[left, None] < item[right])
        yield left, right, unique_pairs & (group[left, None] != group[right])


def _has_candidate_match(
    rows: pa.RecordBatch, offsets: np.ndarray, sketcher: Sketcher
) -> np.ndarray:
    probe_sketches, stored_sketches = sketcher.open(rows["sketch"])
    has_match = np.zeros(len(rows), bool)
    for left, right, pair_mask in _tile_pairs(rows, offsets):
        pair_mask &= probe_sketches[left] @ stored_sketches[right].T >= 0
        has_match[left[pair_mask.any(axis=1)]] = has_match[
            right[pair_mask.any(axis=0)]
        ] = True
    return has_match


def _verified_links(
    rows: pa.RecordBatch, offsets: np.ndarray, width: int, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    unit_vectors = normalise_rows(to_padded_matrix(rows["embedding"], width))
    keys = flat(rows["keys"])[0].reshape(len(rows), -1)
    item, copies, bucket = (
        rows[name].to_numpy() for name in ("item", "copies", "bucket")
    )
    counts, edges = np.zeros(len(rows), np.int64), []
    table_ids = bucket[offsets[:-1]] >> KEY_BITS[-1]
    for (left, right, pair_mask), table_id in zip(
        _tile_pairs(rows, offsets), table_ids
    ):
        src, dst = np.nonzero(
            pair_mask & (unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
        )
        src, dst = left[src], right[dst]
        for earlier_keys in keys.T[:table_id]:
            is_new = earlier_keys[src] != earlier_keys[dst]
            src, dst = src[is_new], dst[is_new]
        if len(src):
            np.add.at(counts, src, copies[dst])
            np.add.at(counts, dst, copies[src])
            edges.append(build_star_edges(item[src], item[dst]))
    if edges:
        star_edges = pa.concat_batches(edges)
        nodes = item[counts > 0]
        yield star_edges.append_column(
            "n_links", pa.array(np.zeros(len(star_edges), np.int64))
        )
        yield pa.record_batch(
            {"node": nodes, "other": nodes, "n_links": counts[counts > 0]}
        )


def _with_representatives(vectors: DataFrame, distinct: DataFrame) -> DataFrame:
    """Map each ``vec_id`` to its representative ``node`` and its number of exact ``copies``."""
    duplicates = distinct.filter("copies > 1").select("embedding", "item", "copies")
    valid = Lookup.of(duplicates, ["embedding"]).join(
        vectors.filter("embedding IS NOT NULL"), "left"
    )
    invalid = vectors.filter("embedding IS NULL")
    return valid.unionByName(invalid, allowMissingColumns=True).selectExpr(
        "vec_id", "coalesce(item, vec_id) AS node", "coalesce(copies, 1) AS copies"
    )
