"""Attribute scoring from count tables, split selection and child node creation.

Each operator handles all nodes of all trees at once, so the number of Spark jobs depends on the
depth of the trees and never on their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from treeframe.functions import paths
from treeframe.functions.entropy import TIE_TOLERANCE, xlog2
from treeframe.functions.sql import (
    Sql,
    aggregate,
    derive,
    comma_separated,
    over,
    quoted,
)
from treeframe.operators.lookup import Lookup
from treeframe.operators.rules import (
    RANDOM_MODULUS,
    FULL_GROWTH,
    GrowthRules,
    random_attribute_priority,
)
from treeframe.operators.schema import Schema
from treeframe.operators.staging import written
from treeframe.session import Limit, get_shuffle_partitions

SCORE_COLUMNS = (
    "attr_idx",
    "n",
    "n_values",
    "score",
    "cond_entropy",
    "gain",
    "split_info",
)
# The attributes used on the path to any child of a split node.
CHILD_USED_ATTRS: Sql = "concat(used, array(split_attr_idx))"
# The attribute that a node's parent splits on.
EDGE_ATTR: Sql = "try_element_at(used, -1)"

# Aggregates over the marginals of each (node, attribute) pair.
_CANDIDATE_AGGREGATES = {
    "n": "sum(if(of_value, part_n, 0))",
    "weight": "sum(if(of_value, part_weight, 0))",
    "n_values": "count_if(of_value AND part_n > 0)",
    "score": "sum(if(of_value, part_bits - cell_bits, 0))",
    "value_bits": "sum(if(of_value, part_bits, 0))",
    "class_bits": "sum(if(of_value, 0, part_bits))",
}


def scores(
    counts_df: DataFrame, by: Sequence[str] = (), max_cells: int | None = None
) -> DataFrame:
    """Compute entropy-based split scores, in bits, for each attribute of each group.

    ``cond_entropy`` is the class entropy conditional on the attribute, ``score`` is that times the
    group size, ``gain`` is the information gain, and ``split_info`` is the attribute's own entropy.
    ``max_cells`` is an upper bound on the cells per group; a low bound saves shuffles.
    """
    candidates_df = aggregate(
        _compute_marginals(counts_df, by, max_cells),
        [*by, "attr_idx"],
        **_CANDIDATE_AGGREGATES,
    )
    return _with_entropies(candidates_df).selectExpr(*map(quoted, by), *SCORE_COLUMNS)


def mark_best(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``is_best`` and ``n_tied``, ranking by lowest conditional entropy, then lowest index."""
    window = over(by)
    is_tied = f"cond_entropy <= min(cond_entropy) {window} + {TIE_TOLERANCE}"
    return derive(
        derive(scores_df, _tied_idx=f"if({is_tied}, attr_idx, NULL)"),
        is_best=f"attr_idx = min(_tied_idx) {window}",
        n_tied=f"int(count(_tied_idx) {window})",
    ).drop("_tied_idx")


def best_split(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row of the best attribute in each group."""
    return mark_best(scores_df, by).filter("is_best")


def decide_splits(
    frontier_df: DataFrame | None,
    counts_df: DataFrame,
    keys: Sequence[str] = (),
    rules: GrowthRules = FULL_GROWTH,
    ready: Sql = "true",
    node_cells: int | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Decide whether to split each frontier node, based on its counts.

    ``frontier_df`` has ``keys, path, used`` and any passthrough columns. If it is None, the nodes
    are taken from ``counts_df``, which must then include ``edge_attr_idx``. ``node_cells`` is an
    upper bound on the cells per node. ``gathered`` indicates that each node's counts are already
    in a single partition, which avoids shuffling them.

    ``decision`` is the first that applies of ``empty``, ``pure``, ``exhausted``, ``limited`` (by
    ``rules``, or because ``ready`` is false) and ``split``. ``ready`` may reference ``n``,
    ``n_classes``, ``gain`` and ``margin``, the difference in gain between the top two attributes.
    ``children`` summarises the non-empty branches of a split, and ``last_attr`` indicates whether
    the split uses the last remaining attribute.
    """
    if frontier_df is None:
        node_columns = [*keys, "path", "edge_attr_idx"]
        nodes_df = _select_best_splits(
            counts_df, node_columns, keys, rules, node_cells, gathered
        )
    else:
        node_keys = [*keys, "path"]
        with_edge_df = derive(frontier_df, edge_attr_idx=EDGE_ATTR)
        node_columns = with_edge_df.columns
        splits_df = _select_best_splits(
            counts_df, node_keys, keys, rules, node_cells, gathered
        )
        nodes_df = with_edge_df.join(splits_df, node_keys, "left")
    is_allowed = rules.allows(F.expr(paths.depth("path")), col("n"), col("gain"))
    # A node that has used every attribute is counted under the one it used last.
    decisions_df = derive(
        nodes_df.withColumn("allowed", is_allowed),
        decision=f"""CASE WHEN n IS NULL THEN 'empty'
                          WHEN n_classes = 1 THEN 'pure'
                          WHEN attr_idx = edge_attr_idx THEN 'exhausted'
                          WHEN allowed AND ({ready}) THEN 'split'
                          ELSE 'limited' END""",
    )
    return decisions_df.selectExpr(
        *map(quoted, node_columns),
        "decision",
        f"{paths.depth('path')} AS depth",
        "if(decision = 'split', 'inner', 'leaf') AS kind",
        "if(decision = 'split', attr_idx, NULL) AS split_attr_idx",
        "if(decision = 'split', sort_array(children), NULL) AS children",
        "if(decision = 'split', gain, NULL) AS gain",
        "last_attr",
        "coalesce(n, 0) AS n",
        "coalesce(weight, 0) AS weight",
        "top.label AS label",
        "coalesce(top.n, 0) AS n_label",
        "coalesce(top.weight, 0) AS label_weight",
    )


def expand(
    decisions_df: DataFrame,
    schema: Schema,
    keys: Sequence[str] = (),
    with_parents: bool = False,
) -> DataFrame:
    """Create one open child per declared value of every split, including empty branches.

    A child's ``n``, ``label`` and ``n_classes`` come from its parent's counts. ``with_parents``
    also returns the input nodes, so that they are computed only once.
    """
    declared_positions = f"sequence(0, {schema.size_of('split_attr_idx')} - 1)"
    positions = f"array_union(children.value, {declared_positions})"
    if with_parents:
        # A null position represents the parent.
        positions = f"concat(coalesce({positions}, array()), array(NULL))"
    child_exprs = {
        "depth": "depth + 1",
        "kind": "'open'",
        "used": CHILD_USED_ATTRS,
        "edge_attr_idx": "split_attr_idx",
        "split_attr_idx": "NULL",
        "n": "coalesce(get(children, slot).n, 0)",
        "label": "get(children, slot).top.label",
    }
    return decisions_df.selectExpr(
        "*", f"posexplode({positions}) AS (slot, position)"
    ).selectExpr(
        *map(quoted, keys),
        f"{paths.child_path('path', 'position')} AS path",
        *(
            f"if(position IS NULL, {name}, {expr}) AS {name}"
            for name, expr in child_exprs.items()
        ),
        "if(position IS NULL, NULL, coalesce(get(children, slot).n_classes, 0)) AS n_classes",
    )


def route_to_children(df: DataFrame) -> DataFrame:
    """Route rows with a non-null ``split_attr_idx`` to a child node; others stay at their node.

    Adds ``position``, the branch taken.
    """
    position = "get(features, split_attr_idx)"
    used_attrs = f"if(split_attr_idx IS NULL, used, {CHILD_USED_ATTRS})"
    return derive(
        df, position=position, path=paths.child_path("path", position), used=used_attrs
    )


def tree_seed(keys: Sequence[str], rules: GrowthRules) -> Sql:
    """Return SQL for the per-tree seed used in random attribute sampling."""
    return f"pmod(xxhash64({comma_separated([str(rules.seed), *map(quoted, keys)])}), {RANDOM_MODULUS})"


def _fits_in_task(counts_df: DataFrame, max_cells: int | None) -> bool:
    """Return whether a group of at most ``max_cells`` cells is known to fit in one task."""
    return max_cells is not None and max_cells <= Limit.GROUP_ROWS.of(
        counts_df.sparkSession
    )


def _compute_marginals(
    counts_df: DataFrame, by: Sequence[str], max_cells: int | None
) -> DataFrame:
    """Aggregate the cells into per-value and per-class marginals for each attribute.

    Computing both at once avoids rescanning the counts for the class entropy. If groups fit in one
    task, the counts are repartitioned by group first and need no further shuffle. Catalyst prunes
    ``classes`` when it is unused.
    """
    if _fits_in_task(counts_df, max_cells):
        counts_df = counts_df.repartition(
            get_shuffle_partitions(counts_df.sparkSession), *by
        )
    weight = "weight" if "weight" in counts_df.columns else "double(n)"
    marginal_keys = """array(named_struct('of_value', true, 'branch', value, 'class', string(NULL)),
                     named_struct('of_value', false, 'branch', NULL, 'class', label))"""
    return aggregate(
        counts_df.selectExpr("*", f"inline({marginal_keys})"),
        [*by, "attr_idx", "of_value", "branch", "class"],
        part_n="sum(n)",
        part_weight=f"sum({weight})",
        part_bits=xlog2(f"sum({weight})"),
        cell_bits=f"sum({xlog2(weight)})",
        cells="sum(cells)" if "cells" in counts_df.columns else "0L",
        classes=f"collect_list(if(of_value, struct(label, n, {weight} AS weight), NULL))",
    )


def _with_entropies(candidates_df: DataFrame) -> DataFrame:
    totals = {
        "cond_entropy": "score",
        "gain": f"{xlog2('weight')} - class_bits - score",
        "split_info": f"{xlog2('weight')} - value_bits",
    }
    means = {
        name: f"coalesce(try_divide({total}, weight), 0)"
        for name, total in totals.items()
    }
    return derive(candidates_df, **means)


def _select_best_splits(
    counts_df: DataFrame,
    node_keys: Sequence[str],
    keys: Sequence[str],
    rules: GrowthRules,
    node_cells: int | None,
    gathered: bool,
) -> DataFrame:
    """Return one row per node with its best attribute, majority class ``top`` and ``children``.

    Each attribute is aggregated to one row for comparison. A node that might not fit in one task is
    scored by partial aggregation and only its best attribute's marginals are collected into lists,
    so that high-cardinality attributes stay distributed across the cluster.
    """
    candidate_keys = [*node_keys, "attr_idx"]
    marginals_df = _compute_marginals(
        counts_df, node_keys, None if gathered else node_cells
    )
    total_fields = "part_n AS n, part_weight AS weight"
    branch_struct = f"struct(branch AS value, {total_fields}, classes, cells)"
    list_aggs = {
        "children": f"collect_list(if(of_value, {branch_struct}, NULL))",
        "classes": f"collect_list(if(of_value, NULL, struct(class AS label, {total_fields})))",
    }
    if _fits_in_task(counts_df, node_cells):
        candidates_df = aggregate(
            marginals_df, candidate_keys, **_CANDIDATE_AGGREGATES, **list_aggs
        )
        splits_df = _filter_to_best_attribute(candidates_df, node_keys, keys, rules)
    else:
        marginals_df = written(marginals_df)
        best_df = _filter_to_best_attribute(
            aggregate(marginals_df, candidate_keys, **_CANDIDATE_AGGREGATES),
            node_keys,
            keys,
            rules,
        )
        best_marginals_df = Lookup.of(
            best_df.drop("edge_attr_idx"), [*keys, "path", "attr_idx"]
        ).join(marginals_df)
        passthrough_aggs = {
            name: f"max({name})"
            for name in ("n", "weight", "gain", "margin", "last_attr")
        }
        splits_df = aggregate(
            best_marginals_df, candidate_keys, **passthrough_aggs, **list_aggs
        )
    child_struct = f"""struct(child.value AS value, child.n AS n, child.weight AS weight,
                       {_majority_class('child.classes', counts_df)} AS top,
                       size(child.classes) AS n_classes, child.cells AS cells)"""
    return derive(
        splits_df,
        children=f"transform(children, child -> {child_struct})",
        top=_majority_class("classes", counts_df),
        n_classes="size(classes)",
    )


def _filter_to_best_attribute(
    totals_df: DataFrame,
    node_keys: Sequence[str],
    keys: Sequence[str],
    rules: GrowthRules,
) -> DataFrame:
    """Filter per-attribute totals to the best candidate attribute of each node."""
    window = over(node_keys)
    is_last_attr = f"min(attr_idx) {window} = max(attr_idx) {window}"
    candidates_df = derive(_with_entropies(totals_df), last_attr=is_last_attr)
    if rules.attributes_per_split is not None:
        priority = random_attribute_priority(
            F.expr(tree_seed(keys, rules)), crc32("path"), col("attr_idx")
        )
        rank = f"dense_rank() {over(node_keys, 'draw, attr_idx')}"
        candidates_df = derive(candidates_df.withColumn("draw", priority), place=rank)
        candidates_df = candidates_df.filter(f"place <= {rules.attributes_per_split}")
    margin = f"gain - coalesce(max(if(is_best, NULL, gain)) {window}, 0)"
    return derive(mark_best(candidates_df, node_keys), margin=margin).filter("is_best")


def _majority_class(classes: Sql, counts_df: DataFrame) -> Sql:
    """Return SQL for the class with the highest weight, breaking ties by the greatest label.

    Weight sums are compared with a tolerance, whereas unweighted counts are compared exactly.
    """
    tolerance = TIE_TOLERANCE if "weight" in counts_df.columns else 0
    top_classes = f"filter({classes}, own -> own.weight >= array_max({classes}.weight) * (1 - {tolerance}))"
    return f"array_max({top_classes})"
