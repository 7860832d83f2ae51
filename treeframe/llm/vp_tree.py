"""Per-shard vantage-point tree (Yianilos 1993) with batched top-k inner product search.

The inner product is not a metric, but the distance between unit vectors is. The tree therefore
partitions the normalized vectors, and the triangle inequality bounds a query's cosine similarity
within a subtree. That cosine times the subtree's maximum norm bounds the inner product. The pruning
factor applies only to the normalized vectors, so it is scale-invariant.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from treeframe.llm.vectors import directions_and_norms

# Bounds are relaxed by more than their rounding error so that ties are never pruned.
DISTANCE_TOLERANCE = 1e-6
COSINE_TOLERANCE = 1e-11


class VantageTree(NamedTuple):
    """A complete binary tree whose vectors are stored in leaf order.

    Node 1 is the root and node n has children 2n and 2n + 1. The left child holds the half of n's
    vectors closest in direction to row ``vantage[n]``, all within ``radius[n]``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantage: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
        """Split at the median until no leaf exceeds ``leaf_size``. Input order does not matter."""
        (points, _), order = directions_and_norms(vectors), np.argsort(ids)
        n_leaves = 2 ** ((len(ids) - 1) // leaf_size).bit_length()
        vantage = np.zeros(n_leaves, np.int64)
        radius = np.zeros(n_leaves)
        for node in range(1, n_leaves):
            rows = order[_node_row_slice(node, len(ids))]
            # Pick an extreme point: the last row is the farthest from the parent's vantage point.
            vantage[node] = rows[-1]
            distances = _distances(points[rows], points[rows[-1]])
            nearest_first = np.argsort(distances, kind="stable")
            radius[node] = distances[
                nearest_first[len(order[_node_row_slice(2 * node, len(ids))])]
            ]
            rows[:] = rows[nearest_first]
        return cls(ids[order], vectors[order], np.argsort(order)[vantage], radius)


class TopKSearch:
    """Find the top ``k`` vectors per query, stored in ``ids`` and ``scores`` by descending score.

    A subtree is pruned if even its largest-norm vector, at ``factor`` times the minimum distance
    allowed by the triangle inequality, would score below the current k-th best. ``min_scores`` are
    per-query lower bounds from other searches; lower scores are not searched for. Unfilled slots
    score negative infinity. ``compared`` counts the query-vector pairs evaluated.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
        min_scores: np.ndarray | None = None,
    ) -> None:
        self.tree = tree
        self.query_ids = query_ids
        self.queries = queries
        self.factor = factor
        self.points, self.lengths = directions_and_norms(tree.vectors)
        self.directions, self.query_lengths = directions_and_norms(queries)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)
        self.bars = (
            self.scores[:, -1].copy() if min_scores is None else min_scores.copy()
        )
        self.compared = 0

        # Scan each query's own leaf first to tighten the pruning threshold for the other leaves.
        query_idx = np.arange(len(queries))
        min_dists = np.zeros(len(queries))
        self.home, is_active = self._home_leaves(), self._may_reach(
            1, query_idx, min_dists
        )
        for leaf in np.unique(self.home[is_active]).tolist():
            self._scan(leaf, np.flatnonzero(is_active & (self.home == leaf)))
        self._visit(1, query_idx, min_dists)

    def _home_leaves(self) -> np.ndarray:
        nodes = np.ones(len(self.queries), np.int64)
        for _ in range(len(self.tree.radius).bit_length() - 1):
            distances = _distances(
                self.directions, self.points[self.tree.vantage[nodes]]
            )
            nodes = 2 * nodes + (distances >= self.tree.radius[nodes])
        return nodes

    def _may_reach(
        self, node: int, query_idx: np.ndarray, min_dists: np.ndarray
    ) -> np.ndarray:
        norms = self.lengths[_node_row_slice(node, len(self.lengths))]
        cosines = 1 - np.minimum(self.factor * min_dists, 2) ** 2 / 2 + COSINE_TOLERANCE
        upper_bounds = cosines * np.where(cosines > 0, norms.max(), norms.min())
        return upper_bounds * self.query_lengths[query_idx] >= self.bars[query_idx]

    def _visit(self, node: int, query_idx: np.ndarray, min_dists: np.ndarray) -> None:
        is_active = self._may_reach(node, query_idx, min_dists)
        query_idx = query_idx[is_active]
        min_dists = min_dists[is_active]
        if node >= len(self.tree.radius):
            self._scan(node, query_idx[self.home[query_idx] != node])
        elif len(query_idx):
            vantage = self.points[self.tree.vantage[node]]
            signed_dists = (
                _distances(self.directions[query_idx], vantage) - self.tree.radius[node]
            )
            for child, bound in (
                (2 * node, signed_dists),
                (2 * node + 1, -signed_dists),
            ):
                self._visit(
                    child, query_idx, np.maximum(min_dists, bound - DISTANCE_TOLERANCE)
                )

    def _scan(self, leaf: int, query_idx: np.ndarray) -> None:
        rows = _node_row_slice(leaf, len(self.points))
        k = self.ids.shape[1]
        scores = self.queries[query_idx] @ self.tree.vectors[rows].T
        self.compared += scores.size
        scores[self.query_ids[query_idx, None] == self.tree.ids[rows]] = -np.inf
        thresholds = self.bars[query_idx]
        if scores.shape[1] > k and len(unset := np.flatnonzero(thresholds == -np.inf)):
            thresholds[unset] = np.partition(scores[unset], -k)[:, -k]
        tolerance = (
            COSINE_TOLERANCE * self.lengths[rows].max() * self.query_lengths[query_idx]
        )
        query, row = np.nonzero(
            (scores >= (thresholds - tolerance)[:, None]) & (scores > -np.inf)
        )
        if len(row):
            self._admit(query_idx[query], row + rows.start)

    def _admit(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        """Rescore candidates exactly and merge them into each query's top-k results."""
        # Unlike a matrix product, a fixed summation order gives identical vectors identical scores.
        scores = np.zeros(len(row_idx))
        for query_col, vector_col in zip(self.queries.T, self.tree.vectors.T):
            scores += query_col[query_idx] * vector_col[row_idx]
        affected = np.unique(query_idx)
        k = self.ids.shape[1]
        query_idx = np.concatenate([np.repeat(affected, k), query_idx])
        ids = np.append(self.ids[affected], self.tree.ids[row_idx])
        scores = np.append(self.scores[affected], scores)
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)
        ]
        self.ids[affected], self.scores[affected] = ids[top_k], scores[top_k]
        self.bars[affected] = np.maximum(self.bars[affected], self.scores[affected, -1])


def _node_row_slice(node: int, n_rows: int) -> slice:
    depth = node.bit_length() - 1
    level_offset = node - 2**depth
    return slice(n_rows * level_offset >> depth, n_rows * (level_offset + 1) >> depth)


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * np.einsum("...i,...i->...", points, others), 0))
