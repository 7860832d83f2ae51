"""Compute each tree's vote in an ensemble and collect the votes within each row."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from treeframe.functions.sql import (
    Sql,
    typed_literal,
    derive,
    comma_separated,
    literal,
    evaluate_once,
)
from treeframe.operators.routing import Router
from treeframe.operators.schema import Schema
from treeframe.session import Limit

# A flattened node is a run of integers: its split attribute (-1 for a leaf), its label index, and
# the offset of the next node, first for an undeclared value and then for each declared value.
_LABEL, _FIRST_BRANCH = 1, 3
# An unrolled traversal is much faster than a loop, but triples in size with every level. This caps
# the number of integers it may add to the query plan.
UNROLLED_INTEGERS = 10_000


class FlatTree(NamedTuple):
    """A tree encoded as SQL constants: ``runs``, an array of ``size`` integers, and ``labels``."""

    runs: Sql
    size: int
    labels: Sql
    depth: int


@dataclass(frozen=True)
class ReweightedExamples:
    """Examples whose ``weight`` is scaled according to whether each tree classifies them correctly.

    Small trees are traversed by a single loop over a constant. The query plan and generated code
    therefore stay the same for any number of trees, and the JVM compiles that code only once.
    """

    given: DataFrame
    schema: Schema
    judges: tuple[tuple[FlatTree, Sql], ...] = ()

    @property
    def rows(self) -> DataFrame:
        """The examples with their current weights."""
        if not self.judges:
            return self.given
        trees = comma_separated(
            f"struct({tree.runs} AS runs, {tree.labels} AS labels, {factors} AS factors)"
            for tree, factors in self.judges
        )
        final_offset = _traversal_loop_sql(
            "tree.runs", max(tree.depth for tree, _ in self.judges)
        )
        factor = f"tree.factors[int(tree.labels[tree.runs[{final_offset} + {_LABEL}]] <> label)]"
        weight_expr = (
            f"aggregate(array({trees}), weight, (so_far, tree) -> so_far * {factor})"
        )
        return derive(self.given, weight=weight_expr)

    def after(
        self, nodes: DataFrame, if_right: float, if_wrong: float
    ) -> ReweightedExamples:
        """Reweight the examples with one more tree, using a join if it is too large to inline."""
        nodes = derive(nodes, tree_no="0")
        factors = literal([if_right, if_wrong])
        used_size = sum(tree.size for tree, _ in self.judges)
        trees = _collect_flat_trees(
            nodes, self.schema, Limit.BLOCK_NODES.of(nodes.sparkSession) - used_size
        )
        if trees is not None:
            return replace(
                self, judges=(*self.judges, *((tree, factors) for tree in trees))
            )
        with_votes = _join_tree_votes(self.rows, nodes, self.schema, 1)
        reweighted = derive(
            with_votes, weight=f"weight * {factors}[int(ballots[0] <> label)]"
        )
        return ReweightedExamples(reweighted.drop("ballots"), self.schema)


def with_tree_votes(
    rows: DataFrame, nodes: DataFrame, schema: Schema, n_trees: int
) -> DataFrame:
    """Add ``ballots``: for each ``tree_no``, the label of the last stored node the row reaches.

    If all the trees fit in one block, they are inlined into the query plan to avoid joins.
    Otherwise they are joined one at a time.
    """
    trees = _collect_flat_trees(nodes, schema, Limit.BLOCK_NODES.of(rows.sparkSession))
    if trees is None:
        return _join_tree_votes(rows, nodes, schema, n_trees)
    return derive(rows, ballots=f"array({comma_separated(map(_tree_vote_sql, trees))})")


def _join_tree_votes(
    rows: DataFrame, nodes: DataFrame, schema: Schema, n_trees: int
) -> DataFrame:
    router = Router(nodes, schema, ["tree_no"])
    previous_votes = "array()"
    for tree_no in range(n_trees):
        routed = router.route(derive(rows, tree_no=evaluate_once(str(tree_no))))
        with_votes = derive(
            routed, ballots=f"concat({previous_votes}, array(node.label))"
        )
        rows = with_votes.drop("tree_no", "node")
        previous_votes = "ballots"
    return rows


def _collect_flat_trees(
    nodes: DataFrame, schema: Schema, limit: int
) -> list[FlatTree] | None:
    """Return flat trees in ``tree_no`` order, or None if nodes or branches exceed ``limit``."""
    if limit <= 0:
        return None
    projected = nodes.select("tree_no", "depth", "path", "split_attr_idx", "label")
    node_rows = projected.coalesce(1).limit(limit + 1).collect()
    split_attrs = (
        node.split_attr_idx for node in node_rows if node.split_attr_idx is not None
    )
    if max(len(node_rows), sum(schema.sizes[attr] for attr in split_attrs)) > limit:
        return None
    trees = groupby(sorted(node_rows, key=itemgetter(0, 1, 2)), itemgetter(0))
    return [_flatten_tree(tree, schema) for _, tree in trees]


def _flatten_tree(nodes: Iterable[Row], schema: Schema) -> FlatTree:
    """Flatten a single tree. ``nodes`` must be sorted by depth."""
    runs = []
    offset_by_path = {}
    labels = {}
    depth = 0
    for _, depth, path, split_attr, label in nodes:
        offset = offset_by_path[path] = len(runs)
        runs += [
            -1 if split_attr is None else split_attr,
            labels.setdefault(label, len(labels)),
        ]
        if split_attr is not None:
            runs += [offset] * (1 + schema.sizes[split_attr])
        if depth:
            parent, _, branch_idx = path.rpartition(".")
            runs[offset_by_path[parent] + _FIRST_BRANCH + int(branch_idx)] = offset

    # Spark parses a single string much faster than this many separate literals.
    runs_sql = f"CAST(split('{','.join(map(str, runs))}', ',') AS array<int>)"
    return FlatTree(
        runs_sql, len(runs), typed_literal(list(labels), "array<string>"), depth
    )


def _tree_vote_sql(tree: FlatTree) -> Sql:
    if tree.size * 3**tree.depth <= UNROLLED_INTEGERS:
        final_offset = reduce(
            lambda at, _: _step(tree.runs, at), range(tree.depth), "0"
        )
        return f"{tree.labels}[{tree.runs}[{final_offset} + {_LABEL}]]"
    label_idx = f"runs[{_traversal_loop_sql('runs', tree.depth)} + {_LABEL}]"
    return f"{tree.labels}[transform(array({tree.runs}), runs -> {label_idx})[0]]"


def _traversal_loop_sql(runs: Sql, depth: int) -> Sql:
    return f"aggregate({literal(range(depth))}, 0, (at, level) -> {_step(runs, 'at')})"


def _step(runs: Sql, at: Sql) -> Sql:
    return (
        f"coalesce({runs}[{at} + {_FIRST_BRANCH} + get(features, {runs}[{at}])], {at})"
    )
