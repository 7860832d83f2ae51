"""Operators on node tables, which store trees with one row per node.

A node table has the tree keys, ``path``, ``depth``, ``kind`` (``inner``, ``leaf``, or ``open``
for a node not yet evaluated), ``split_attr_idx`` and ``label``. These operators enrich that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from treeframe.functions import paths
from treeframe.functions.sql import (
    Sql,
    aggregate,
    derive,
    comma_separated,
    over,
    quoted,
)
from treeframe.operators.schema import ATTACHED_COLUMNS, AnySchema, Schema
from treeframe.operators.staging import checkpointed

# Default values for a node with no rows. Only columns present in the node table are set.
_EMPTY_LEAF = {
    "kind": "'leaf'",
    "split_attr_idx": "NULL",
    "gain": "NULL",
    "n": "0",
    "weight": "0",
    "label": "NULL",
    "n_label": "0",
    "label_weight": "0",
}


def add_empty_roots(nodes: DataFrame, tree_keys_df: DataFrame) -> DataFrame:
    """Add a tree consisting of a single empty leaf for each row of ``tree_keys_df``."""
    roots = derive(tree_keys_df, path="''", depth="0", **_empty_leaf_columns(nodes))
    return nodes.unionByName(roots, allowMissingColumns=True)


def complete_trees(nodes: DataFrame, schema: AnySchema) -> DataFrame:
    """Add node IDs, attribute names and an empty leaf for each declared value with no rows."""
    leaf_exprs = {
        **_empty_leaf_columns(nodes),
        "path": paths.child_path("path", "position"),
        "depth": "depth + 1",
        "edge_attr_idx": "split_attr_idx",
        "parent_id": "node_id",
        "node_id": paths.child_id("node_id", "position", "array_max(sizes)"),
    }
    missing_branches = (
        "array_except(sequence(0, get(sizes, split_attr_idx) - 1), branches)"
    )
    # A null position marks the original node's row.
    exploded_df = derive(
        with_node_ids(schema.attach(nodes), "array_max(sizes)"),
        position=f"explode(concat(array(NULL), coalesce({missing_branches}, array())))",
    )
    column_exprs = {
        name: f"if(position IS NULL, {name}, {expr})"
        for name, expr in leaf_exprs.items()
    }
    return _decode_node_names(derive(exploded_df, **column_exprs), schema).drop(
        "position", "branches"
    )


def with_attribute_names(nodes: DataFrame, schema: AnySchema) -> DataFrame:
    """Add ``edge_attr``, ``edge_value`` and ``split_attr`` to nodes with an ``edge_attr_idx``."""
    return _decode_node_names(schema.attach(nodes), schema)


def with_node_ids(nodes: DataFrame, branch_factor: Sql | int) -> DataFrame:
    """Add ``node_id`` and ``parent_id``. The root has ID 0 and parent ID -1."""
    parent_id = paths.node_id(paths.ancestor_path("path", "depth - 1"), branch_factor)
    node_id = paths.child_id("parent_id", paths.last_position("path"), branch_factor)
    with_parent_df = derive(nodes, parent_id=f"if(depth = 0, -1, {parent_id})")
    return derive(with_parent_df, node_id=f"if(depth = 0, 0, {node_id})")


def compute_depth_ranges(nodes: DataFrame, schema: Schema) -> list[tuple[int, int]]:
    """Return the (start, end) depth ranges that split the trees into subtrees of bounded size."""
    block_levels = schema.block_levels(nodes.sparkSession)
    max_depth = schema.width
    if block_levels < max_depth:
        # Trees with many attributes are usually far shallower than the theoretical maximum.
        max_depth = nodes.selectExpr("max(depth)").first()[0] or 1
    return [
        (start, min(start + block_levels, max_depth))
        for start in range(0, max_depth, block_levels)
    ]


def with_ancestor_values(
    nodes: DataFrame,
    schema: Schema,
    keys: Sequence[str],
    value_expr: Sql,
    output_col: str,
) -> DataFrame:
    """Add an array of ``value_expr`` evaluated at each of the node's ancestors, root first.

    In depth-first order, a node's ancestor at a given depth is the last preceding node at that
    depth, so a window function can find it. Trees that could be too large for one window partition
    are split by depth range into bounded subtrees, and each range extends the ancestor arrays of
    the previous one. ``value_expr`` must not be null on inner nodes.
    """
    result_df = None
    for start, end in compute_depth_ranges(nodes, schema):
        range_df = derive(
            nodes.filter(f"depth BETWEEN {start} AND {end}"),
            _block=paths.ancestor_path("path", start),
            _order=paths.path_positions("path"),
        )
        block_keys = [*keys, "_block"] if start or not keys else keys
        window = over(block_keys, "_order", "UNBOUNDED PRECEDING AND CURRENT ROW")
        ancestor_exprs = comma_separated(
            f"last(if(depth = {level}, {value_expr}, NULL)) IGNORE NULLS {window}"
            for level in range(start, end)
        )
        range_df = derive(
            range_df,
            **{output_col: f"slice(array({ancestor_exprs}), 1, depth - {start})"},
        )
        if result_df is not None:
            result_df = checkpointed(result_df)
            block_roots = result_df.filter(f"depth = {start}").selectExpr(
                *map(quoted, keys), "path AS _block", f"{output_col} AS _above"
            )
            range_df = range_df.filter(f"depth > {start}").join(block_roots, block_keys)
            range_df = derive(range_df, **{output_col: f"concat(_above, {output_col})"})
        range_df = range_df.drop("_block", "_order", "_above")
        result_df = range_df if result_df is None else result_df.unionByName(range_df)
    return result_df


def with_used_attributes(
    nodes: DataFrame, schema: Schema, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``used`` (the ancestors' split attributes) and ``edge_attr_idx`` (the parent's)."""
    with_used_df = with_ancestor_values(nodes, schema, keys, "split_attr_idx", "used")
    return derive(with_used_df, edge_attr_idx="try_element_at(used, -1)")


def with_fallback(
    nodes: DataFrame, schema: Schema, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``fallback``: ``path`` and ``label`` of the deepest labelled node on the path, if any."""
    node_struct = "struct(path, label)"
    labelled_expr = (
        f"filter(concat(_trail, array({node_struct})), node -> node.label IS NOT NULL)"
    )
    with_ancestors_df = with_ancestor_values(nodes, schema, keys, node_struct, "_trail")
    return derive(
        with_ancestors_df, fallback=f"try_element_at({labelled_expr}, -1)"
    ).drop("_trail")


def summarize_trees(nodes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each completed tree's training row, node and leaf counts, depth and root split."""
    return aggregate(
        nodes,
        keys,
        n_train="max(n)",
        n_nodes="count(*)",
        n_leaves="count_if(kind <> 'inner')",
        max_depth="max(depth)",
        root_attr_idx="max(if(depth = 0, split_attr_idx, NULL))",
    )


def audit(nodes: DataFrame, schema: Schema, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``n_nodes``, ``n_open``, ``max_depth`` and structural error counts for each tree.

    A well-formed tree has one root, and one child per declared value under each inner node.
    ``n_missing`` counts missing nodes and ``n_surplus`` counts duplicate or orphaned nodes.
    """
    fanout = schema.size_of("split_attr_idx")
    child_paths = (
        f"transform(sequence(0, {fanout} - 1), at -> {paths.child_path('path', 'at')})"
    )
    expected_paths = f"concat(array(''), coalesce({child_paths}, array()))"
    expected_df = derive(nodes, path=f"explode({expected_paths})").select(*keys, "path")
    path_counts = aggregate(
        nodes.unionByName(expected_df, allowMissingColumns=True),
        [*keys, "path"],
        wanted="int(bool_or(kind IS NULL))",
        found="count(kind)",
        n_open="count_if(kind = 'open')",
        depth="max(depth)",
    )
    return aggregate(
        path_counts,
        keys,
        n_nodes="sum(found)",
        n_open="sum(n_open)",
        max_depth="max(depth)",
        n_missing="count_if(found < wanted)",
        n_surplus="sum(greatest(found - wanted, 0))",
    )


def _empty_leaf_columns(nodes: DataFrame) -> dict[str, Sql]:
    return {name: expr for name, expr in _EMPTY_LEAF.items() if name in nodes.columns}


def _decode_node_names(with_schema_df: DataFrame, schema: AnySchema) -> DataFrame:
    decoded_df = schema.decode(
        with_schema_df, "edge_attr_idx", paths.last_position("path"), "edge_value"
    )
    name_exprs = {
        "edge_attr": "get(names, edge_attr_idx)",
        "split_attr": "get(names, split_attr_idx)",
    }
    return derive(decoded_df, **name_exprs).drop(*ATTACHED_COLUMNS)
