"""Parse rendered tree reports into node tables and rules.

Each report is parsed within a single row, so parsing never requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from treeframe.functions.sql import Sql, derive, evaluate_once, quoted
from treeframe.operators.rendering import (
    CLOSING_BANNER,
    EMPTY_LABEL,
    INDENT,
    LABEL_SEPARATOR,
    OPENING_BANNER,
    TEST_SEPARATOR,
)

# Matches a line that contains a number but, unlike a tree line, no split condition.
_TIMING_LINE = rf"^(?!.*{TEST_SEPARATOR}).*\d"
_INDENT_WIDTH: Sql = rf"length(regexp_extract(line, r'^(?:\Q{INDENT}\E)*+', 0))"
_LABEL_POSITION: Sql = f"instr(line, '{LABEL_SEPARATOR}')"
# Parses each body line into its depth, "name = value" condition and label (leaves only).
_ENTRIES: Sql = f"""
zip_with(body, transform(body, line -> {_INDENT_WIDTH}), (line, margin) -> struct(
    int(margin DIV {len(INDENT)}) + 1 AS depth,
    substr(substring_index(line, '{LABEL_SEPARATOR}', 1), margin + 1) AS test,
    if({_LABEL_POSITION} > 0, substr(line, {_LABEL_POSITION} + {len(LABEL_SEPARATOR)}), NULL) AS label))"""

_OUTLINE_TYPE = "array<struct<path: string, trail: array<int>, children: array<int>>>"
_LINE_INDEXES_TYPE = pa.list_(pa.int32())
_OUTLINE_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "path": pa.string(),
            "trail": _LINE_INDEXES_TYPE,
            "children": _LINE_INDEXES_TYPE,
        }
    )
)


def extract_report_bodies(files_df: DataFrame, timed: bool = True) -> DataFrame:
    """Replace ``file_text`` with ``body``, the lines between the opening and closing banners.

    The body is null for a missing or truncated report. A leading training-time line is required
    if ``timed`` is true and optional otherwise. Reports written by this library do not have one.
    """
    untimed_pos = "NULL" if timed else "1"
    banner_pos = (
        f"if(try_element_at(_lines, 1) RLIKE r'{_TIMING_LINE}', 2, {untimed_pos})"
    )
    is_complete = f"""try_element_at(_lines, {banner_pos}) = '{OPENING_BANNER}'
                   AND try_element_at(_lines, -1) = '{CLOSING_BANNER}'"""
    body_expr = f"if({is_complete}, slice(_lines, {banner_pos} + 1, size(_lines) - {banner_pos} - 1), NULL)"
    lines_df = derive(
        files_df, _lines=evaluate_once(r"array_remove(split(file_text, '\n'), '')")
    )
    return derive(lines_df, body=body_expr).drop("file_text", "_lines")


def parse_report_nodes(
    reports_df: DataFrame, keys: Sequence[str], with_trail: bool = False
) -> DataFrame:
    """Parse extracted report bodies into a node table, skipping incomplete reports.

    Reports contain names rather than indexes, so an inner node has ``split_attr`` and
    ``branches``, the values that lead to its children. Only leaves have a label. ``with_trail``
    adds ``trail``, the split attribute names of the node's ancestors, starting at the root.
    """
    trail_expr = f"transform(place.trail, at -> {_extract_condition_attribute('entries[at].test')})"
    nodes_expr = f"""transform(outline, (place, i) -> struct(
        place.path AS path,
        size(place.trail) AS depth,
        if(i = 0, size(entries) = 0, get(entries, i - 1).label IS NOT NULL) AS is_leaf,
        get(entries, i - 1) AS own,
        {trail_expr if with_trail else 'NULL'} AS trail,
        transform(place.children, child -> entries[child].test) AS child_tests))"""
    key_columns = [quoted(key) for key in keys]
    nodes_df = _with_outline(reports_df).selectExpr(
        *key_columns, f"inline({nodes_expr})"
    )
    return nodes_df.selectExpr(
        *key_columns,
        "path",
        "depth",
        "if(is_leaf, 'leaf', 'inner') AS kind",
        f"{_extract_condition_attribute('own.test')} AS edge_attr",
        f"{_extract_condition_value('own.test')} AS edge_value",
        f"nullif(own.label, '{EMPTY_LABEL}') AS label",
        f"{_extract_condition_attribute('get(child_tests, 0)')} AS split_attr",
        f"transform(child_tests, test -> {_extract_condition_value('test')}) AS branches",
        *(["trail"] if with_trail else []),
    )


def parse_report_rules(reports_df: DataFrame) -> DataFrame:
    """Replace the body of each complete report with ``root_attr`` and its distinct ``rules``.

    A rule is a canonical string of a leaf's rendered label and the set of conditions on its path.
    """
    conditions_expr = "sort_array(array_distinct(transform(outline[i + 1].trail, at -> entries[at].test)))"
    rule_expr = rf"if(entry.label IS NULL, NULL, concat_ws('\n', entry.label, {conditions_expr}))"
    return derive(
        _with_outline(reports_df),
        root_attr=_extract_condition_attribute("get(entries, 0).test"),
        rules=f"array_distinct(array_compact(transform(entries, (entry, i) -> {rule_expr})))",
    ).drop("body", "entries", "outline")


def _with_outline(reports_df: DataFrame) -> DataFrame:
    """Add ``entries`` (parsed body lines) and ``outline`` (the root, then one node per entry)."""

    def build_outlines(depths: pa.Array) -> pa.Array:
        return pa.array(
            [_build_outline(line_depths) for line_depths in depths.to_pylist()],
            _OUTLINE_ARROW_TYPE,
        )

    parsed_df = derive(
        reports_df.filter("body IS NOT NULL"), entries=evaluate_once(_ENTRIES)
    )
    return parsed_df.withColumn(
        "outline", arrow_udf(build_outlines, _OUTLINE_TYPE)("entries.depth")
    )


def _build_outline(depths: list[int]) -> list[dict]:
    """Build a tree in which each line's parent is the nearest preceding line of smaller depth.

    This needs a stack, which column expressions could only emulate in quadratic time. ``trail``
    holds the line indexes from the root to the node, and ``children`` those of its direct children.
    """
    nodes = [{"path": "", "trail": [], "children": []}]
    stack = [(0, nodes[0])]
    for line_idx, depth in enumerate(depths):
        while stack[-1][0] >= depth:
            stack.pop()
        parent = stack[-1][1]
        path = f"{parent['path']}.{len(parent['children'])}".removeprefix(".")
        parent["children"].append(line_idx)
        nodes.append(
            {"path": path, "trail": [*parent["trail"], line_idx], "children": []}
        )
        stack.append((depth, nodes[-1]))
    return nodes


def _extract_condition_value(condition: Sql) -> Sql:
    # Values never contain spaces, whereas a name may contain anything, including the separator.
    return f"substring_index({condition}, ' ', -1)"


def _extract_condition_attribute(condition: Sql) -> Sql:
    return f"left({condition}, length({condition}) - length({_extract_condition_value(condition)}) - {len(TEST_SEPARATOR)})"
