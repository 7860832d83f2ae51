"""Parallel training of any number of multiway entropy trees (Quinlan 1986).

The work is divided as in PLANET (Panda et al. 2009). Splits are chosen from contingency tables for
the top levels of every tree, and for any deeper node with too many examples for one task. These
are the *distributed* nodes, flagged by the ``crowded`` column. All distributed nodes of a level,
across all trees, share one scan that shuffles only counts. When none remain, one shuffle partitions
the examples by node and the remaining subtrees are built in parallel. No task ever processes a
whole tree, so even one with a third of the data is spread across the cluster like any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from treeframe.functions import paths
from treeframe.functions.sql import (
    typed_literal,
    derive,
    evaluate_once,
    single_row_df,
    quoted,
    total,
)
from treeframe.operators.counts import build_contingency_table
from treeframe.operators.examples import CELL_COUNT_SQL, Examples
from treeframe.operators.lookup import Lookup
from treeframe.operators.rules import FULL_GROWTH, GrowthRules
from treeframe.operators.splits import EDGE_ATTR, decide_splits, route_to_children
from treeframe.operators.staging import written
from treeframe.operators.subtrees import finish_subtrees
from treeframe.operators.trees import add_empty_roots
from treeframe.session import Limit

# Number of top levels that are always split by distributed aggregation, regardless of data size.
TOP_LEVELS = 2
# Stage the examples of distributed nodes in their own partition once a pass would scan more than
# IDLE_FACTOR times their size, or recompute JOINS_PER_STAGING broadcast joins.
IDLE_FACTOR = 3
JOINS_PER_STAGING = 3

GROWN_COLUMNS = (
    "path",
    "depth",
    "kind",
    "edge_attr_idx",
    "split_attr_idx",
    "branches",
    "gain",
    "n",
    "label",
    "n_label",
)
# Plain literals would be constant-folded, leaving the per-node joins and shuffles without a key.
_ROOT_PATH = evaluate_once("''")
_NONE_USED = evaluate_once(typed_literal([], "array<int>"))


def grow(
    examples: Examples,
    keys: Sequence[str] = (),
    rules: GrowthRules = FULL_GROWTH,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Train a tree for each non-null value of ``keys`` and return the nodes that examples reach.

    The examples may have a positive ``weight``, which replaces ``n`` in entropies and labels.
    Keyed examples may also have ``used``, the attributes their tree must not split on. An inner
    node lists its children in ``branches``; `treeframe.operators.trees.complete_trees` adds the
    empty ones. Keys in ``wanted``, and an unkeyed tree, get an empty root if they have no examples.
    """
    keyed_df = examples.rows.dropna(subset=list(keys)) if keys else examples.rows
    spark = keyed_df.sparkSession
    used_expr = "used" if "used" in keyed_df.columns else _NONE_USED
    df = derive(keyed_df, path=_ROOT_PATH, used=used_expr)
    levels, subtree_rows = _split_crowded(replace(examples, rows=df), keys, rules)
    node_dfs = [with_resolved_leaves(reduce(DataFrame.union, levels))]
    if subtree_rows is not None:
        node_dfs.append(finish_subtrees(subtree_rows, keys, rules, examples.cells))

    columns = [*map(quoted, keys), *GROWN_COLUMNS]
    if "weight" in keyed_df.columns:
        columns += ["weight", "label_weight"]
    nodes = reduce(
        DataFrame.union, (node_df.selectExpr(*columns) for node_df in node_dfs)
    )
    if wanted is not None:
        roots = levels[0].select(*keys)
        return add_empty_roots(
            nodes, wanted.select(*keys).join(roots, list(keys), "left_anti")
        )
    if not keys and not examples.cells:
        return add_empty_roots(nodes, single_row_df(spark))
    return nodes


def _task_cells(spark: SparkSession, cells: int) -> int:
    """Return the per-task cell limit: an even share, at most half, capped by the memory limit."""
    cells_per_task = cells // max(spark.sparkContext.defaultParallelism, 2)
    return min(cells_per_task, Limit.TASK_CELLS.of(spark))


def _split_crowded(
    examples: Examples, keys: Sequence[str], rules: GrowthRules
) -> tuple[list[DataFrame], DataFrame | None]:
    """Split distributed nodes level by level; return the levels and any rows left for subtrees."""
    spark = examples.rows.sparkSession
    node_keys = [*keys, "path"]
    max_task_cells = _task_cells(spark, examples.cells)
    df = derive(examples.rows, crowded="true")
    active_cells = examples.cells
    columns, needs_subtrees = df.columns, False
    levels = []
    deferred_dfs = []
    scanned_cells = examples.cells
    chained_joins = 0
    while active_cells or not levels:
        mostly_inactive = scanned_cells > max(
            IDLE_FACTOR * active_cells, Limit.GROUP_ROWS.of(spark)
        )
        if mostly_inactive or chained_joins >= JOINS_PER_STAGING:
            staged_df = written(df, partition_by="crowded")
            deferred_dfs.append(staged_df.filter("NOT crowded"))
            df = staged_df.filter("crowded")
            scanned_cells = active_cells
            chained_joins = 0

        active_df = derive(df.filter("crowded"), edge_attr_idx=EDGE_ATTR)
        counts = build_contingency_table(
            active_df, [*node_keys, "edge_attr_idx"], cells=CELL_COUNT_SQL
        )
        splits = decide_splits(
            None, counts, keys, rules, node_cells=examples.node_cells
        )
        split_lookup = Lookup.of(
            _with_child_status(splits, rules, max_task_cells),
            node_keys,
            crowded_cells=total("crowded_cells"),
            needs_tasks="bool_or(array_contains(fates, false))",
        )
        levels.append(split_lookup.table)
        active_cells = split_lookup.measures["crowded_cells"]
        needs_subtrees = needs_subtrees or split_lookup.measures["needs_tasks"]

        routed_df = route_to_children(
            split_lookup.narrowed("split_attr_idx", "fates").join(df, "left")
        )
        flagged_df = derive(
            routed_df, crowded="if(crowded, get(fates, position), false)"
        )
        df = flagged_df.select(*columns).filter("crowded IS NOT NULL")
        chained_joins += 1 if split_lookup.fits_broadcast else JOINS_PER_STAGING
    return levels, (
        reduce(DataFrame.unionByName, deferred_dfs, df) if needs_subtrees else None
    )


def _with_child_status(
    splits: DataFrame, rules: GrowthRules, max_task_cells: int
) -> DataFrame:
    """Classify each split's children as leaves, distributed nodes or single-task subtrees.

    ``settled`` lists the children that the counts already identify as leaves, saving a pass.
    ``fates`` holds, at each other child's position, whether it stays distributed. That always
    applies on the top levels and on the last splittable level, where one contingency table
    finishes the nodes without shuffling any rows.
    """

    def mark_splittable(child: Column) -> Column:
        allowed = rules.allows(col("depth") + 1, child["n"], math.inf)
        return child.withField(
            "open", (child["n_classes"] > 1) & ~col("last_attr") & allowed
        )

    is_last_level = (
        "false" if rules.max_depth is None else f"depth + 2 = {rules.max_depth}"
    )
    is_distributed = (
        f"child.cells > {max_task_cells} OR depth + 1 < {TOP_LEVELS} OR {is_last_level}"
    )
    status = f"if(child.open, {is_distributed}, NULL)"
    # Positions without a child are never looked up, so backfill them with the next child's status.
    n_repeats = "child.value - coalesce(get(children, slot - 1).value, -1)"
    return derive(
        splits.withColumn("children", transform("children", mark_splittable)),
        branches="children.value",
        settled="filter(children, child -> NOT child.open)",
        fates=f"flatten(transform(children, (child, slot) -> array_repeat({status}, {n_repeats})))",
        crowded_cells=f"aggregate(children, 0L, (sum, child) -> sum + if({status}, child.cells, 0))",
    ).drop("children")


def with_resolved_leaves(splits: DataFrame) -> DataFrame:
    """Return the input nodes plus a leaf row for each child listed in ``settled``."""
    leaf_exprs = {
        "path": paths.child_path("path", "child.value"),
        "depth": "depth + 1",
        "kind": "'leaf'",
        "edge_attr_idx": "split_attr_idx",
        "split_attr_idx": "NULL",
        "branches": "NULL",
        "gain": "NULL",
        "n": "child.n",
        "weight": "child.weight",
        "label": "child.top.label",
        "n_label": "child.top.n",
        "label_weight": "child.top.weight",
    }
    # The null child is a placeholder for the parent node's own row.
    return derive(
        derive(
            splits, child="explode(concat(array(NULL), coalesce(settled, array())))"
        ),
        **{
            name: f"if(child IS NULL, {name}, {expr})"
            for name, expr in leaf_exprs.items()
        },
    )
