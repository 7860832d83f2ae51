"""Finishing small subtrees inside tasks.

Deep in a tree there are as many count cells as rows, and counting by shuffle stops paying. Once a
node is known to fit a task, its examples are shuffled one last time and the remaining levels are
counted in place, for all nodes of a batch together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from treeframe.functions import paths
from treeframe.functions.entropy import TIE_TOLERANCE
from treeframe.functions.sql import derive, quoted
from treeframe.operators.rules import GrowthRules, random_attribute_priority
from treeframe.operators.splits import tree_seed
from treeframe.session import Limit, estimate_partitions

# What a task gives for each node, after the keys and the path of its subtree's root.
_NODE_TYPES = {
    "steps": "array<int>",
    "depth": "int",
    "edge_attr_idx": "int",
    "split_attr_idx": "int",
    "branches": "array<int>",
    "gain": "double",
    "n": "bigint",
    "weight": "double",
    "label": "string",
    "n_label": "bigint",
    "label_weight": "double",
}
# Whole nodes are gathered until a batch has this many examples.
BATCH_EXAMPLES = 50_000


def finish_subtrees(
    rows: DataFrame, keys: Sequence[str], rules: GrowthRules, cells: int
) -> DataFrame:
    """Grow to the end the subtree under each row's node. Every node must fit a task.

    The rows' number of ``cells`` sets the number of tasks, so that their size does not grow.
    """
    node = [*keys, "path"]
    columns = [*map(quoted, node), "used", "features", "label", "n"]
    if "weight" in rows.columns:
        columns.append("weight")
    if rules.attributes_per_split is not None:
        columns.append(f"{tree_seed(keys, rules)} AS tree_seed")
    own = StructType.fromDDL(
        ", ".join(f"{name} {kind}" for name, kind in _NODE_TYPES.items())
    )

    def grow_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_node(batches, node):
            widths = pc.list_value_length(table["features"])
            for width in pc.unique(widths):
                yield from _grow_levels(
                    table.filter(pc.equal(widths, width)), node, rules
                )

    nodes = (
        rows.selectExpr(*columns)
        .repartition(
            estimate_partitions(rows.sparkSession, cells, Limit.TASK_CELLS), *node
        )
        .sortWithinPartitions(*node)
        .mapInArrow(
            grow_partition, StructType([*(rows.schema[name] for name in node), *own])
        )
    )
    kind = "if(split_attr_idx IS NULL, 'leaf', 'inner')"
    return derive(nodes, path=paths.descendant_path("path", "steps"), kind=kind)


def _find_node_offsets(table: pa.Table, node: Sequence[str]) -> np.ndarray:
    starts = np.zeros(len(table), bool)
    starts[0] = True
    for name in node:
        starts[1:] |= (
            _to_numpy(pc.not_equal(table[name][1:], table[name][:-1]).cast(pa.int8()))
            > 0
        )
    return np.flatnonzero(starts)


def _rebatch_by_node(
    batches: Iterator[pa.RecordBatch], node: Sequence[str]
) -> Iterator[pa.Table]:
    """Recut a sorted stream so that no node's examples are divided."""
    held, fresh = [], 0
    for batch in batches:
        held.append(batch)
        fresh += len(batch)
        if fresh >= BATCH_EXAMPLES:
            table = pa.Table.from_batches(held)
            last = _find_node_offsets(table, node)[-1]
            if last > 0:
                yield table[:last]
            held, fresh = table[last:].to_batches(), 0
    if held:
        yield pa.Table.from_batches(held)


def _grow_levels(
    table: pa.Table, node: Sequence[str], rules: GrowthRules
) -> Iterator[pa.RecordBatch]:
    """Yield, level by level, the subtrees of whole nodes that have equally many attributes."""
    first = _find_node_offsets(table, node)
    features = (
        _to_numpy(pc.list_flatten(table["features"])).reshape(len(table), -1).T.copy()
    )
    labels = pc.unique(table["label"]).sort()
    weighted = "weight" in table.column_names
    level = _Level.of_roots(table.take(_to_arrow(first)), len(features))
    examples = _Examples(
        row=np.arange(len(table)),
        node=np.repeat(np.arange(len(first)), np.diff(first, append=len(table))),
        label=_to_numpy(pc.index_in(table["label"], labels)),
        n=_to_numpy(table["n"]).astype(float),
        weight=_to_numpy(table["weight" if weighted else "n"]).astype(float),
    )

    while len(level.root):
        classes = _ClassTotals(
            examples, len(labels), TIE_TOLERANCE if weighted else 0.0
        )
        split_attr, gain = _choose_splits(level, examples, features, classes, rules)
        splits = split_attr >= 0
        examples, parent, position = _route_to_children(examples, features, split_attr)
        n_nodes, n_steps = level.steps.shape
        roots = level.roots.select(node).take(_to_arrow(level.root))
        yield pa.record_batch(
            {
                **{name: roots[name].combine_chunks() for name in node},
                "steps": _to_arrow_lists(
                    level.steps.ravel(), np.full(n_nodes, n_steps)
                ),
                "depth": _to_arrow(level.depth, np.int32),
                "edge_attr_idx": _to_arrow(
                    level.edge_attr, np.int32, level.edge_attr >= 0
                ),
                "split_attr_idx": _to_arrow(split_attr, np.int32, splits),
                "branches": _to_arrow_lists(
                    position, np.bincount(parent, minlength=n_nodes)
                ),
                "gain": _to_arrow(gain, np.float64, splits),
                "n": _to_arrow(classes.n),
                "weight": _to_arrow(classes.weight, np.float64),
                "label": labels.take(_to_arrow(classes.label)),
                "n_label": _to_arrow(classes.n_label),
                "label_weight": _to_arrow(classes.label_weight, np.float64),
            }
        )
        level = level.children(parent, position, split_attr[parent])


class _Examples(NamedTuple):
    """Per example still in play: its row of the table, its node of the level, class and amounts."""

    row: np.ndarray
    node: np.ndarray
    label: np.ndarray
    n: np.ndarray
    weight: np.ndarray


class _Level(NamedTuple):
    """Per node of a level: which of the subtrees' ``roots`` it lies under, by which steps."""

    roots: pa.Table
    root: np.ndarray
    steps: np.ndarray
    depth: np.ndarray
    edge_attr: np.ndarray
    unused: np.ndarray

    @classmethod
    def of_roots(cls, roots: pa.Table, width: int) -> _Level:
        used = roots["used"].to_pylist()
        root_paths = roots["path"].to_pylist()
        return cls(
            roots,
            root=np.arange(len(roots)),
            steps=np.empty((len(roots), 0), int),
            depth=np.array([path.count(".") + bool(path) for path in root_paths]),
            edge_attr=np.array([own[-1] if own else -1 for own in used]),
            unused=np.array(
                [[attr not in own for attr in range(width)] for own in used]
            ),
        )

    def children(
        self, parent: np.ndarray, position: np.ndarray, edge_attr: np.ndarray
    ) -> _Level:
        steps = np.column_stack([self.steps[parent], position])
        unused = self.unused[parent]
        unused[np.arange(len(parent)), edge_attr] = False
        depth = self.depth[parent] + 1
        return _Level(self.roots, self.root[parent], steps, depth, edge_attr, unused)

    def full_paths(self) -> Iterator[str]:
        root_paths = self.roots["path"].to_pylist()
        for root, steps in zip(self.root, self.steps.tolist()):
            yield ".".join([root_paths[root], *map(str, steps)]).removeprefix(".")


class _ClassTotals:
    """The class totals of a level's nodes. A margin is one class of one node."""

    def __init__(self, examples: _Examples, n_labels: int, slack: float) -> None:
        margins, self.margin_of_example = _factorize(
            examples.node * n_labels + examples.label
        )
        self.node_of_margin, label = np.divmod(margins, n_labels)
        n = np.bincount(self.margin_of_example, examples.n)
        weight = np.bincount(self.margin_of_example, examples.weight)
        first = np.flatnonzero(np.diff(self.node_of_margin, prepend=-1))
        heavy = weight >= np.maximum.reduceat(weight, first)[self.node_of_margin] * (
            1 - slack
        )
        # Labels are numbered in text order, so the last heavy margin has the greatest text.
        top = np.maximum.reduceat(np.where(heavy, np.arange(len(margins)), 0), first)

        self.mixed = np.diff(first, append=len(margins)) > 1
        self.n = np.add.reduceat(n, first)
        self.weight = np.add.reduceat(weight, first)
        self.label = label[top]
        self.n_label = n[top]
        self.label_weight = weight[top]
        self.entropy = (
            _xlog2(self.weight) - np.add.reduceat(_xlog2(weight), first)
        ) / self.weight


def _choose_splits(
    level: _Level,
    examples: _Examples,
    features: np.ndarray,
    classes: _ClassTotals,
    rules: GrowthRules,
) -> tuple[np.ndarray, np.ndarray]:
    """Per node, the attribute to split on, or -1 for a leaf, and its gain."""
    may_split = classes.mixed & rules.allows(level.depth, classes.n, np.inf)
    offered = level.unused & may_split[:, None]
    if rules.attributes_per_split is not None:
        offered &= _random_attribute_ranks(level, offered) < rules.attributes_per_split
    left = (
        _compute_split_scores(examples, features, classes, offered)
        / classes.weight[:, None]
    )
    best = np.argmax(left <= left.min(axis=1, keepdims=True) + TIE_TOLERANCE, axis=1)
    gain = classes.entropy - left[np.arange(len(best)), best]
    splits = offered.any(axis=1) & rules.allows(level.depth, classes.n, gain)
    return np.where(splits, best, -1), gain


def _route_to_children(
    examples: _Examples, features: np.ndarray, split_attr: np.ndarray
) -> tuple[_Examples, np.ndarray, np.ndarray]:
    """The examples at the next level, and the parent and position of each of its nodes."""
    goes_on = split_attr[examples.node] >= 0
    examples = _Examples(*(column[goes_on] for column in examples))
    taken = features[split_attr[examples.node], examples.row]
    fanout = int(taken.max(initial=0)) + 1
    children, child_of_example = _factorize(examples.node * fanout + taken)
    parent, position = np.divmod(children, fanout)
    return examples._replace(node=child_of_example), parent, position


def _compute_split_scores(
    examples: _Examples,
    features: np.ndarray,
    classes: _ClassTotals,
    offered: np.ndarray,
) -> np.ndarray:
    """Per node and attribute, weight times the entropy left; infinite where not offered."""
    scores = np.full(offered.shape, np.inf)
    for attr in np.flatnonzero(offered.any(axis=0)):
        wanted = offered[:, attr]
        members = np.flatnonzero(wanted[examples.node])
        value = features[attr][examples.row[members]]
        weight = examples.weight[members]
        size = int(value.max()) + 1
        cells, cell_weight = _sum_by_key(
            classes.margin_of_example[members] * size + value, weight
        )
        cell_node = classes.node_of_margin[cells // size]
        branches, branch_weight = _sum_by_key(
            cell_node * size + cells % size, cell_weight
        )
        bits = np.bincount(branches // size, _xlog2(branch_weight), len(wanted))
        bits -= np.bincount(cell_node, _xlog2(cell_weight), len(wanted))
        scores[wanted, attr] = bits[wanted]
    return scores


def _random_attribute_ranks(level: _Level, offered: np.ndarray) -> np.ndarray:
    """Per node, each attribute's place in a random order that has the offered ones first."""
    seeds = _to_numpy(level.roots["tree_seed"])[level.root]
    crc = np.array([zlib.crc32(path.encode()) for path in level.full_paths()], np.int64)
    order = random_attribute_priority(
        seeds[:, None], crc[:, None], np.arange(offered.shape[1])
    )
    return (
        np.where(offered, order, np.inf).argsort(axis=1, kind="stable").argsort(axis=1)
    )


# PyArrow's usual conversions load pandas, which takes a new worker longer than most tasks do.
def _to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return np.from_dlpack(column.combine_chunks())


def _to_arrow(
    values: np.ndarray, dtype: type = np.int64, valid: np.ndarray | None = None
) -> pa.Array:
    bitmap = (
        None if valid is None else pa.py_buffer(np.packbits(valid, bitorder="little"))
    )
    buffers = [bitmap, pa.py_buffer(np.ascontiguousarray(values, dtype))]
    return pa.Array.from_buffers(pa.from_numpy_dtype(dtype), len(values), buffers)


def _to_arrow_lists(items: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(
        _to_arrow(offsets, np.int32), _to_arrow(items, np.int32)
    )


def _is_dense(keys: np.ndarray) -> bool:
    return keys.max(initial=0) < 8 * len(keys)


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and each key's index among them."""
    if not _is_dense(keys):
        return np.unique(keys, return_inverse=True)
    present = np.bincount(keys) > 0
    return np.flatnonzero(present), (np.cumsum(present) - 1)[keys]


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and the sum of each one's positive weights."""
    if not _is_dense(keys):
        distinct, index = np.unique(keys, return_inverse=True)
        return distinct, np.bincount(index, weights)
    sums = np.bincount(keys, weights)
    distinct = np.flatnonzero(sums)
    return distinct, sums[distinct]


def _xlog2(amounts: np.ndarray) -> np.ndarray:
    return amounts * np.log2(amounts)
