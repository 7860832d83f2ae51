"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, when, xxhash64

from treeframe.operators.lookup import Lookup
from treeframe.operators.staging import materialize_with_metrics, release, written

EDGE_SCHEMA = "node long, other long"
TASK_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the ``(node, other)`` edges with a ``root`` unique to its component.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours, then
    continues on the contracted graph. Ranking by id collapses a star in one step; alternate
    iterations rank by hash, which shortens long chains by a constant factor. Nodes of any degree
    need only partial aggregation and lookups, so no task has to collect a whole component.
    """
    mappings: list[DataFrame] = []
    edges, n_edges = _materialize_edges(edges.filter("node != other"))
    while n_edges:
        n_tasks = max(
            edges.sparkSession.sparkContext.defaultParallelism, n_edges // TASK_EDGES
        )
        roots = _min_rank_neighbours(edges, step=len(mappings)).coalesce(n_tasks)
        root_lookup = Lookup.of(roots, ["node"], written)
        mappings.append(root_lookup.table)
        previous_edges = edges
        for _ in range(2):
            edges = root_lookup.join(edges).selectExpr("other AS node", "root AS other")
        contracted = edges.filter("node != other").coalesce(n_tasks)
        edges, n_edges = _materialize_edges(
            contracted.mapInArrow(_compact_edges, EDGE_SCHEMA)
        )
        release(previous_edges)
    if not mappings:
        return edges.selectExpr("node", "other AS root")
    return reduce(_propagate_roots, reversed(mappings))


def assign_component_ids(members: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the minimum value of ``id_column`` for each ``root``."""
    members = written(members)
    min_ids = members.groupBy("root").agg(F.min(id_column).alias("component_id"))
    return Lookup.of(min_ids, ["root"]).join(members)


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "other": nodes[parent[is_child]]})


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(edges, written, edges="count(*)")
    return materialized, metrics["edges"]


def _min_rank_neighbours(edges: DataFrame, step: int) -> DataFrame:
    rank = (lambda column: xxhash64(column, lit(step))) if step % 2 else col
    root = when(rank("node") < rank("other"), col("node")).otherwise(col("other"))
    candidates = edges.select(
        root.alias("root"), explode(array("node", "other")).alias("node")
    )
    return candidates.groupBy("node").agg(min_by("root", rank("root")).alias("root"))


def _compact_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with star edges, working in bounded-size chunks."""
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()]))
        n_edges += len(batch)
        if n_edges >= TASK_EDGES:
            yield build_star_edges(*np.hstack(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield build_star_edges(*np.hstack(buffer))


def _propagate_roots(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose one iteration's node-to-root mapping with the result of all later iterations."""
    final_roots = Lookup.of(
        later.selectExpr("node AS root", "root AS last"), ["root"], written
    )
    return final_roots.join(earlier, "left").selectExpr(
        "node", "coalesce(last, root) AS root"
    )
