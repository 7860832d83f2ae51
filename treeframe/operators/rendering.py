"""Render trees as text: indented outlines, reports and rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from treeframe.functions import paths
from treeframe.functions.sql import Sql, aggregate, derive, quoted, total
from treeframe.operators.ordering import number_rows
from treeframe.operators.schema import Schema
from treeframe.operators.trees import with_ancestor_values

# Report format tokens.
OPENING_BANNER = "---new tree---"
CLOSING_BANNER = "---end tree---"
INDENT = "|----"
TEST_SEPARATOR = " = "
LABEL_SEPARATOR = " : "
EMPTY_LABEL = "null"
OPEN_LABEL = "?"

_EDGE_TEST: Sql = f"edge_attr || '{TEST_SEPARATOR}' || edge_value"
_NODE_LINE: Sql = f"""struct(
    {paths.path_positions("path")} AS _order,
    concat_ws('{LABEL_SEPARATOR}',
              repeat('{INDENT}', depth - 1) || {_EDGE_TEST},
              CASE kind WHEN 'leaf' THEN coalesce(label, '{EMPTY_LABEL}')
                        WHEN 'open' THEN '{OPEN_LABEL}' END) AS line)"""
# Report header and footer lines, with sort keys that place them before and after every branch.
_BANNER_LINES: Sql = f"""
    struct(array(-2) AS _order, '{OPENING_BANNER}' AS line),
    struct(array(-1) AS _order, '' AS line),
    struct(array({2**31 - 2}) AS _order, '' AS line),
    struct(array({2**31 - 1}) AS _order, '{CLOSING_BANNER}' AS line)"""


def render(
    nodes: DataFrame, keys: Sequence[str] = (), max_nodes: int | None = None
) -> DataFrame:
    """Return ``line_no`` and ``line`` for each described non-root node, numbered depth-first.

    ``max_nodes`` is an upper bound on the size of any tree; if omitted, sizes are computed first.
    """
    return _number_lines(
        nodes.filter("depth > 0"), keys, f"array({_NODE_LINE})", max_nodes
    )


def report_lines(
    nodes: DataFrame, keys: Sequence[str] = (), max_nodes: int | None = None
) -> DataFrame:
    """Render each tree as in `render`, wrapped in the opening and closing banners."""
    lines_expr = f"if(depth = 0, array({_BANNER_LINES}), array({_NODE_LINE}))"
    return _number_lines(nodes, keys, lines_expr, max_nodes)


def extract_rules(
    nodes: DataFrame, counts: DataFrame, schema: Schema, keys: Sequence[str] = ()
) -> DataFrame:
    """Extract a ``rule`` per labelled leaf of described nodes, scored on its class ``counts``."""
    node_keys = [*keys, "path"]
    with_conditions = with_ancestor_values(
        nodes, schema, keys, f"coalesce({_EDGE_TEST}, '')", "tests"
    )
    conditions = f"slice(concat(tests, array({_EDGE_TEST})), 2, depth)"
    rules = with_conditions.filter("kind = 'leaf' AND label IS NOT NULL").selectExpr(
        *map(quoted, node_keys), f"array_join({conditions}, ' AND ') AS rule", "label"
    )
    rule_stats = aggregate(
        rules.join(counts.withColumnRenamed("label", "actual"), node_keys, "left"),
        rules.columns,
        support=total("n"),
        n_correct=total("n", "actual = label"),
    )
    return derive(rule_stats, confidence="try_divide(n_correct, support)")


def _number_lines(
    nodes: DataFrame, keys: Sequence[str], lines_expr: Sql, max_nodes: int | None
) -> DataFrame:
    unordered = nodes.selectExpr(*map(quoted, keys), f"inline({lines_expr})")
    numbered = number_rows(unordered, keys, ["_order"], "line_no", max_nodes)
    return numbered.select(*keys, "line_no", "line")
