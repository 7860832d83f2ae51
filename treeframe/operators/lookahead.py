"""Training a two-level tree in a single scan of its examples.

Pairwise attribute counts contain the contingency tables of the root and of its children under every
candidate split. Splits for all of these nodes are therefore chosen at once, and the children of
the root's unselected candidates are dropped.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from treeframe.functions.sql import Sql, aggregate, derive, literal, evaluate_once
from treeframe.operators.examples import Examples
from treeframe.operators.growth import GROWN_COLUMNS, grow, with_resolved_leaves
from treeframe.operators.rules import GrowthRules
from treeframe.operators.schema import Schema
from treeframe.operators.splits import decide_splits
from treeframe.session import Limit

# Above this many attributes, counting all pairs costs more than a second scan.
MAX_PAIRED_ATTRIBUTES = 16


def grow_shallow(examples: Examples, schema: Schema, rules: GrowthRules) -> DataFrame:
    """Train the same single tree as `grow` on weighted examples, in one scan when possible."""
    if (
        rules.max_depth != 2
        or rules.attributes_per_split is not None
        or not 2 <= schema.width <= MAX_PAIRED_ATTRIBUTES
        or not 0 < schema.node_cells <= Limit.GROUP_ROWS.of(examples.rows.sparkSession)
    ):
        return grow(examples, rules=rules)
    counts = _count_top_two_levels(examples.rows, schema)
    splits = derive(
        decide_splits(None, counts, rules=rules, node_cells=schema.node_cells),
        # There is at most one node per declared value, so an unpartitioned window is safe.
        root_attr="max(if(depth = 0, split_attr_idx, NULL)) OVER ()",
        branches="children.value",
        settled="if(depth = 1, children, NULL)",
    )
    nodes = with_resolved_leaves(
        splits.filter("depth = 0 OR edge_attr_idx = root_attr")
    )
    return nodes.select(*GROWN_COLUMNS, "weight", "label_weight")


def _count_top_two_levels(rows: DataFrame, schema: Schema) -> DataFrame:
    """Build contingency tables for the root and its children under every candidate split."""
    pairs = list(combinations_with_replacement(range(schema.width), 2))
    radix = max(schema.sizes)
    # Codegen would otherwise defer an expensive weight until the sum and recompute it per pair.
    weighted_df = rows.selectExpr(
        "features", "label", "n", f"{evaluate_once('weight')} AS weight"
    )
    # Explode the pairs: one expression per pair would generate a method too large for the JIT.
    pairs_df = derive(
        weighted_df.selectExpr("*", f"posexplode({literal(pairs)}) AS (pair, attrs)"),
        code=f"features[attrs[0]] * {radix}L + features[attrs[1]]",
    )
    pair_counts = aggregate(
        pairs_df, ["pair", "code", "label"], n="sum(n)", weight="sum(weight)"
    )

    def cell_expr(edge_attr: Sql, path: Sql, attr: Sql, value: Sql) -> Sql:
        node_fields = f"{edge_attr} AS edge_attr_idx, string({path}) AS path"
        return f"struct({node_fields}, {attr} AS attr_idx, int({value}) AS value)"

    first = ("attrs[0]", f"code DIV {radix}")
    second = ("attrs[1]", f"code % {radix}")
    root_cell = cell_expr("int(NULL)", "''", *first)
    child_cells = f"{cell_expr(*first, *second)}, {cell_expr(*second, *first)}"
    return derive(pair_counts, attrs=f"{literal(pairs)}[pair]").selectExpr(
        "label",
        "n",
        "weight",
        f"inline(if(attrs[0] = attrs[1], array({root_cell}), array({child_cells})))",
    )
