"""Route rows through decision trees.

Joining rows to a node table once per level would cost a shuffle per level once the trees are too
large to broadcast. Instead, trees are packed into *blocks*: arrays that each hold a subtree with as
many levels as are guaranteed to fit given the attribute domains. Rows traverse a block by array
lookups in generated code. Most trees fit in one block, so traversal takes a single join.

Generated code reads a block in place, but a row with more fields than
``spark.sql.codegen.maxFields`` would copy it. The columns of such rows are bundled into arrays first.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from treeframe.errors import MalformedTreeError
from treeframe.functions import paths
from treeframe.functions.categories import index_of
from treeframe.functions.sql import (
    Sql,
    aggregate,
    derive,
    comma_separated,
    evaluate_once,
    over,
    quoted,
    total,
)
from treeframe.operators.gathering import KeyPartitioning
from treeframe.operators.lookup import Lookup
from treeframe.operators.schema import Schema
from treeframe.operators.staging import estimate_row_bytes

_IS_TOP: Sql = "_block = ''"
# The JVM does not JIT-compile methods over 8,000 bytes, and traversing a deep block hits that limit.
# Spark starts a new method at a generator that reads every column.
STEPS_PER_METHOD = 4
_CODEGEN_BOUNDARY: Sql = "inline(array(struct(*)))"


class Router:
    """Packs trees once to route any number of batch or streaming DataFrames.

    Input rows need the tree keys and a feature array. An inner node has a child for every declared
    position unless the table has a ``branches`` column, which lists the feature value for each
    child in order. Pass ``None`` for ``schema`` only if every tree is known to fit in one row.
    ``extra_cols`` names additional node columns to include in the output node struct.
    """

    def __init__(
        self,
        nodes: DataFrame,
        schema: Schema | None,
        keys: Sequence[str] = (),
        extra_cols: Sequence[str] = (),
    ) -> None:
        self._keys = keys
        self._lists_branches = "branches" in nodes.columns
        fields = ["path", "depth", "kind", "label", "split_attr_idx", *extra_cols]
        if self._lists_branches:
            fields.append("branches")
            fanout = "array_size(branches)"
        else:
            fanout = schema.size_of("split_attr_idx")
        levels = None if schema is None else schema.block_levels(nodes.sparkSession)
        blocks = _pack_node_blocks(nodes, keys, levels, fields, fanout)
        lookup = Lookup.of(
            blocks,
            [*keys, "_block"],
            depth="max(element_at(_nodes, -1).depth)",
            lower_bytes=total(estimate_row_bytes(blocks.columns), f"NOT {_IS_TOP}"),
            malformed="bool_or(NOT _sound)",
        )
        if lookup.measures["malformed"]:
            raise MalformedTreeError(
                "A tree lacks nodes or has surplus ones for its domains"
            )
        # The root blocks may be small enough to broadcast even if the full trees are not.
        root_blocks = lookup.narrowed("_nodes", where=_IS_TOP)
        self._tops = replace(
            root_blocks, size_bytes=lookup.size_bytes - lookup.measures["lower_bytes"]
        )
        self._blocks = lookup.narrowed("_nodes", where=f"NOT {_IS_TOP}")
        self._depth = lookup.measures["depth"] or 1
        self._levels = levels or self._depth
        self._whole_trees = levels is None

    def beside(self, partitioning: KeyPartitioning) -> Router:
        """Return a router whose trees are co-partitioned with the input, so rows are not shuffled.

        Trees that each fit in one row may have more keys than ``partitioning``. A row then traverses
        every tree matching its keys, and ``extra_cols`` must include the rest to identify each tree.
        """
        router = copy(self)
        root_blocks = replace(self._tops, keys=partitioning.keys).narrowed("_nodes")
        router._keys, router._tops = partitioning.keys, partitioning.beside(root_blocks)
        return router

    def route(
        self, df: DataFrame, node_col: str = "node", features: Sql = "features"
    ) -> DataFrame:
        """Add a struct column with the last node each row reaches, or null if it has no tree.

        That node is a leaf, an open node, or an inner node without a branch for the row's value.
        ``features`` is evaluated after the join to avoid increasing the shuffle size.
        """
        # During traversal, each row also holds a block, its current node and the features.
        n_fields = (
            _count_fields(df.schema) + 2 * _count_fields(self._tops.table.schema) + 4
        )
        if n_fields <= int(df.sparkSession.conf.get("spark.sql.codegen.maxFields")):
            return self._walk(df, node_col, features)
        bundle_exprs, unbundle_exprs = _bundle_by_type(df.drop(node_col).schema)
        bundled = df.selectExpr(
            *map(quoted, self._keys), f"{features} AS _walker", *bundle_exprs
        )
        return self._walk(bundled, node_col, "_walker").selectExpr(
            *unbundle_exprs, node_col
        )

    def paths(self, df: DataFrame) -> DataFrame:
        """Add the ``path`` of the last node each row reaches, dropping rows that have no tree."""
        return derive(self.route(df).filter("node IS NOT NULL"), path="node.path").drop(
            "node"
        )

    def _walk(self, df: DataFrame, node_col: str, features: Sql) -> DataFrame:
        # A plain literal would be constant-folded, leaving no join key.
        df = self._tops.join(derive(df, _block=evaluate_once("''")), "left")
        df = derive(df, _walker=evaluate_once(features), **{node_col: "get(_nodes, 0)"})
        df = self._cross_block(df, node_col, 0)
        for start_depth in range(self._levels, self._depth, self._levels):
            block_path = f"if({node_col}.depth = {start_depth}, {node_col}.path, NULL)"
            df = self._blocks.join(derive(df, _block=block_path), "left")
            df = derive(df, **{node_col: f"coalesce(get(_nodes, 0), {node_col})"})
            df = self._cross_block(df, node_col, start_depth)
        return df.drop("_walker")

    def _cross_block(self, df: DataFrame, node_col: str, start_depth: int) -> DataFrame:
        """Traverse a block level by level. A row with no matching child keeps its current node."""
        position = f"get(_walker, {node_col}.split_attr_idx)"
        if self._lists_branches:
            position = index_of(f"{node_col}.branches", position)
        child = f"if({position} >= 0, get(_nodes, {node_col}.first_child + {position}), NULL)"
        next_node = f"coalesce({child}, {node_col})"
        for step in range(1, min(self._levels, self._depth - start_depth)):
            df = derive(df, **{node_col: next_node})
            if self._whole_trees and step % STEPS_PER_METHOD == 0:
                df = _with_codegen_boundary(df, self._keys)
        return derive(df, **{node_col: evaluate_once(next_node)}).drop(
            "_block", "_nodes"
        )


def leaf_label(node_col: str = "node") -> Sql:
    """Return SQL for a routed row's leaf label, which is null if the row did not reach a leaf."""
    return f"if({node_col}.kind = 'leaf', {node_col}.label, NULL)"


def outcome(node_col: str = "node") -> Sql:
    """Return SQL for a row's traversal outcome: ``leaf``, ``open``, ``stuck`` or ``no_tree``."""
    return (
        f"if({node_col}.kind = 'inner', 'stuck', coalesce({node_col}.kind, 'no_tree'))"
    )


def frontier_rows(
    df: DataFrame,
    nodes: DataFrame,
    schema: Schema,
    keys: Sequence[str] = (),
    partitioning: KeyPartitioning | None = None,
) -> DataFrame:
    """Return the rows that reach an open node, with its ``path`` and, if present, ``used``.

    If the input's ``partitioning`` is given, rows stay in their existing partitions.
    """
    extra_cols = ["used"] if "used" in nodes.columns else []
    router = Router(nodes, schema, keys, extra_cols)
    if partitioning is not None:
        router = router.beside(partitioning)
    routed = router.route(df).filter("node.kind = 'open'")
    return derive(
        routed, **{name: f"node.{name}" for name in ("path", *extra_cols)}
    ).drop("node")


def _pack_node_blocks(
    nodes: DataFrame,
    keys: Sequence[str],
    levels: int | None,
    fields: Sequence[str],
    fanout: Sql,
) -> DataFrame:
    """Pack nodes into one row per block, in breadth-first order so that siblings are adjacent.

    ``_sound`` is true if every array slot holds the node that traversal expects at that index.
    """
    block_paths = "array('')"
    children_in_block = "true"
    positions = f"sequence(0, {fanout} - 1)"
    if (
        "branches" in fields
        and nodes.schema["branches"].dataType.elementType != StringType()
    ):
        positions = "branches"
    child_paths = f"transform({positions}, at -> {paths.child_path('path', 'at')})"
    if levels is not None:
        # A node on a tier boundary ends one block and, if it splits, is also the root of another.
        parent_block = paths.ancestor_path(
            "path", f"depth - 1 - (depth - 1) % {levels}"
        )
        block_paths = f"""CASE WHEN depth = 0 THEN array(path)
                         WHEN depth % {levels} = 0 AND kind = 'inner' THEN array({parent_block}, path)
                         ELSE array({parent_block}) END"""
        children_in_block = f"depth % {levels} > 0 OR path = _block"
    block_keys = [*keys, "_block"]
    preceding_window = over(
        block_keys, "depth, _order", "UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    indexed = derive(
        derive(
            nodes, _block=f"explode({block_paths})", _order=paths.path_positions("path")
        ),
        slot=f"int(count(*) {preceding_window})",
        first_child=f"int(coalesce(sum({fanout}) {preceding_window}, 0) + 1)",
    )
    parent = f"if({fanout} > 0 AND ({children_in_block}), struct(slot, {child_paths} AS children), NULL)"
    packed = aggregate(
        indexed,
        block_keys,
        _nodes=f"sort_array(collect_list(struct(slot, first_child, {comma_separated(fields)})))",
        _below=f"flatten(sort_array(collect_list({parent})).children)",
    )
    return derive(packed, _sound="_nodes.path = array_prepend(_below, _block)").drop(
        "_below"
    )


def _with_codegen_boundary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split generated code with a no-op generator. The keys bypass it to preserve partitioning."""
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    copied = df.selectExpr(
        *(f"{quoted(key)} AS {alias}" for key, alias in key_aliases.items()),
        _CODEGEN_BOUNDARY,
    )
    return derive(copied, **key_aliases).drop(*key_aliases.values())


def _count_fields(data_type: DataType) -> int:
    """Count nested fields the way Spark does for ``spark.sql.codegen.maxFields``."""
    if isinstance(data_type, StructType):
        return sum(_count_fields(field.dataType) for field in data_type)
    if isinstance(data_type, MapType):
        return _count_fields(data_type.keyType) + _count_fields(data_type.valueType)
    return (
        _count_fields(data_type.elementType) if isinstance(data_type, ArrayType) else 1
    )


def _bundle_by_type(schema: StructType) -> tuple[list[Sql], list[Sql]]:
    """Return expressions to bundle columns into one array per data type, and to restore them."""
    columns_by_type: dict[DataType, list[Sql]] = {}
    unbundle_exprs = []
    for field in schema:
        group = columns_by_type.setdefault(field.dataType, [])
        bundle_idx = list(columns_by_type).index(field.dataType)
        unbundle_exprs.append(
            f"_bundle_{bundle_idx}[{len(group)}] AS {quoted(field.name)}"
        )
        group.append(quoted(field.name))
    bundle_exprs = [
        f"array({comma_separated(cols)}) AS _bundle_{i}"
        for i, cols in enumerate(columns_by_type.values())
    ]
    return bundle_exprs, unbundle_exprs
