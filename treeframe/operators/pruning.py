"""Reduced-error and cost-complexity pruning.

Both methods score every node as if it were a leaf and find the smallest pruned tree that
maximizes the total leaf score. They share one bottom-up pass over the splits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from treeframe.functions import paths
from treeframe.functions.sql import (
    Sql,
    aggregate,
    derive,
    comma_separated,
    literal,
    quoted,
)
from treeframe.operators.lookup import Lookup
from treeframe.operators.schema import Schema
from treeframe.operators.staging import checkpointed
from treeframe.operators.trees import compute_depth_ranges

_SPLIT_COLUMNS = ("split_attr_idx", "split_attr", "gain")
# The root is treated as its own parent.
_PARENT: Sql = paths.ancestor_path("path", "greatest(depth - 1, 0)")


def prune_reduced_error(
    nodes: DataFrame, schema: Schema, keys: Sequence[str] = ()
) -> DataFrame:
    """Collapse every subtree that does no better than a leaf on holdout data (Quinlan 1987).

    ``nodes`` is the output of `treeframe.operators.evaluation.with_holdout_counts`.
    """
    return prune(checkpointed(nodes), schema, keys, "n_held_label")


def prune_cost_complexity(
    nodes: DataFrame, schema: Schema, divisors: Sequence[int], keys: Sequence[str] = ()
) -> DataFrame:
    """Prune optimally for each ``divisor``, with an error-rate penalty of ``1 / divisor`` per leaf.

    This is the criterion of Breiman et al. (1984), scaled to integers so that ties are exact.
    """
    tree_keys = [*keys, "divisor"]
    per_divisor = derive(checkpointed(nodes), divisor=f"explode({literal(divisors)})")
    roots = per_divisor.filter("depth = 0").selectExpr(
        *map(quoted, tree_keys), "n AS _n_root"
    )
    leaf_score = "-(CAST(n - n_label AS decimal(18, 0)) * divisor + _n_root)"
    return prune(
        Lookup.of(roots, tree_keys).join(per_divisor), schema, tree_keys, leaf_score
    ).drop("_n_root")


def prune(
    nodes: DataFrame, schema: Schema, keys: Sequence[str], leaf_score: Sql
) -> DataFrame:
    """Prune each completed tree to the smallest one that maximizes the total ``leaf_score``."""
    quoted_keys = [quoted(key) for key in keys]
    # A split's benefit is the total score of its children minus the score of the parent.
    contribution_expr = f"""array(
        if(depth > 0, struct({_PARENT} AS path, depth - 1 AS depth, {leaf_score} AS benefit), NULL),
        if(kind = 'inner', struct(path, depth, -({leaf_score}) AS benefit), NULL))"""
    contributions = nodes.selectExpr(
        *quoted_keys, f"inline({contribution_expr})"
    ).filter("path IS NOT NULL")
    splits = aggregate(contributions, [*keys, "path", "depth"], benefit="sum(benefit)")
    retained_splits = checkpointed(
        _keep_beneficial_splits(splits, compute_depth_ranges(nodes, schema), keys)
    )

    def flag_retained(df: DataFrame, path: Sql, flag_col: str) -> DataFrame:
        flags = retained_splits.selectExpr(
            *quoted_keys, "path AS _kept", f"true AS {flag_col}"
        )
        return derive(df, _kept=path).join(flags, [*keys, "_kept"], "left")

    reachable = flag_retained(nodes, _PARENT, "_reached").filter(
        "depth = 0 OR _reached"
    )
    overrides = {name: f"if(_splits, {name}, NULL)" for name in _SPLIT_COLUMNS}
    overrides["kind"] = "if(_splits, 'inner', 'leaf')"
    return flag_retained(reachable, "path", "_splits").selectExpr(
        *(
            f"{overrides.get(name, quoted(name))} AS {quoted(name)}"
            for name in nodes.columns
        )
    )


def _keep_beneficial_splits(
    splits: DataFrame, depth_ranges: Sequence[tuple[int, int]], keys: Sequence[str]
) -> DataFrame:
    """Drop subtrees with non-positive total benefit, bottom-up, and return the remaining splits.

    Trees are divided into tiers of bounded-size blocks. All levels of a block share one shuffle,
    and each retained block is aggregated into a single row for the tier above.
    """
    block_keys = [*keys, "_block"]
    pruned_tiers, child_totals = [], None
    for start_depth, end_depth in reversed(depth_ranges):
        tier = splits.filter(f"depth >= {start_depth} AND depth < {end_depth}")
        if child_totals is not None:
            tier = tier.unionByName(child_totals)
        tier = derive(
            tier, _block=paths.ancestor_path("path", start_depth)
        ).repartition(*block_keys)
        for level in reversed(range(start_depth, end_depth)):
            subtree_keys = comma_separated(
                [*map(quoted, block_keys), paths.ancestor_path("path", level)]
            )
            keep_condition = f"depth < {level} OR sum(benefit) OVER (PARTITION BY {subtree_keys}) > 0"
            tier = derive(tier, _pays=keep_condition).filter("_pays")
        if start_depth > 0:
            tier = checkpointed(tier)
            totals = aggregate(
                tier, block_keys, depth=str(start_depth), benefit="sum(benefit)"
            )
            child_totals = totals.withColumnRenamed("_block", "path")
        pruned_tiers.append((tier, end_depth))

    retained_splits, reachable_blocks = [], None
    for tier, end_depth in reversed(pruned_tiers):
        if reachable_blocks is not None:
            tier = tier.join(reachable_blocks, block_keys, "left_semi")
        retained_splits.append(
            tier.filter(f"depth < {end_depth}").select(*keys, "path")
        )
        reachable_blocks = derive(
            tier.filter(f"depth = {end_depth}"), _block="path"
        ).select(*block_keys)
    return reduce(DataFrame.union, retained_splits)
