"""Contingency tables: row counts per group, attribute, value and class.

These counts are the sufficient statistics for training. They are built with map-side partial
aggregation, so a skewed group that holds most of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from treeframe.functions import paths
from treeframe.functions.entropy import majority_label, entropy
from treeframe.functions.sql import (
    Sql,
    aggregate,
    derive,
    comma_separated,
    literal,
    over,
    quoted,
    row_weight,
)
from treeframe.operators.lookup import count_joined
from treeframe.operators.schema import AnySchema, Schema


def text_features(
    df: DataFrame, attributes: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Select ``keep_cols`` and ``features`` as raw strings, for statistics that need no domain."""
    features = f"array({comma_separated(map(quoted, attributes))}) AS features"
    return df.selectExpr(*map(quoted, keep_cols), features)


def explode_split_candidates(df: DataFrame) -> DataFrame:
    """Explode each row into one ``attr_idx, value`` row per attribute its node could split on.

    Attributes in the optional ``used`` column are excluded. A row that has used every attribute is
    kept under the last one, to preserve its node's class totals.
    """
    exploded = df.selectExpr("*", "posexplode(features) AS (attr_idx, value)")
    if "used" not in df.columns:
        return exploded
    is_last_used = "attr_idx = get(used, size(features) - 1)"
    return exploded.filter(f"NOT array_contains(used, attr_idx) OR {is_last_used}")


def build_contingency_table(
    df: DataFrame, by: Sequence[str] = (), **aggs: Sql
) -> DataFrame:
    """Compute each cell's row count ``n``, total ``weight`` if present, and any extra ``aggs``."""
    if "weight" in df.columns:
        aggs["weight"] = "sum(weight)"
    cell_keys = [*by, "attr_idx", "value", "label"]
    return aggregate(
        explode_split_candidates(df), cell_keys, n=f"sum({row_weight(df)})", **aggs
    )


def merge_counts(
    existing: DataFrame | None, batch: DataFrame, amounts: Sequence[str] = ("n",)
) -> DataFrame:
    """Sum two tables cell by cell, using every column except ``amounts`` as the key."""
    return (
        batch if existing is None else sum_cells(batch.unionByName(existing), amounts)
    )


def sum_cells(counts: DataFrame, amounts: Sequence[str] = ("n",)) -> DataFrame:
    """Sum ``amounts`` over duplicate cells, returning one row per cell."""
    cell_keys = [name for name in counts.columns if name not in amounts]
    return aggregate(counts, cell_keys, **{name: f"sum({name})" for name in amounts})


def densify(
    groups: DataFrame, counts: DataFrame, by: Sequence[str], schema: Schema
) -> DataFrame:
    """Expand counts to every declared attribute, value and class per group, filling gaps with 0.

    ``groups`` and the sparse counts are combined in one aggregation before the zeros are generated.
    Unlike a join, this needs no shuffle if both are partitioned by a subset of the ``by`` columns.
    A group with a null key matches no counts.
    """
    cell_idx = f"bigint(value) * {schema.n_classes} + class_idx"
    attr_keys = [*by, "attr_idx"]
    sizes = f"posexplode({literal(schema.sizes[:-1])}) AS (attr_idx, size)"
    group_attrs = groups.select(*by).selectExpr("*", sizes)
    non_null = counts.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in attr_keys)
    )
    entries = derive(
        schema.with_declared_class(non_null), entry=f"struct({cell_idx} AS cell, n)"
    )
    grouped = aggregate(
        group_attrs.unionByName(
            entries.select(*attr_keys, "entry"), allowMissingColumns=True
        ),
        attr_keys,
        sizes="collect_list(size)",
        seen="map_from_entries(collect_list(entry))",
    )
    grid = schema.for_each_class(
        derive(
            derive(grouped, size="explode(sizes)"),
            value="explode(sequence(0, size - 1))",
        )
    )
    filled = derive(grid, n=f"coalesce(try_element_at(seen, {cell_idx}), 0)")
    return filled.select(*by, "attr_idx", "value", "label", "n")


def branch_totals(df: DataFrame, by: Sequence[str], schema: AnySchema) -> DataFrame:
    """Return the row count and ``share`` per group, attribute and declared value, seen or not."""
    attr_keys = [*by, "attr_idx"]
    counts = count_joined(
        explode_split_candidates(df), attr_keys, ["value"], f"sum({row_weight(df)})"
    )
    grouped = aggregate(
        counts, attr_keys, seen="collect_list(struct(value, n))", n_rows="sum(n)"
    )
    values_expr = "array_union(seen.value, sequence(0, sizes[attr_idx] - 1))"
    with_schema = schema.attach(grouped, few_per_key=True)
    branches = with_schema.selectExpr(
        "*", f"posexplode({values_expr}) AS (slot, value_idx)"
    )
    return schema.decode(branches, "attr_idx", "value_idx", "value").selectExpr(
        *map(quoted, attr_keys),
        "value_idx",
        "value",
        "coalesce(get(seen, slot).n, 0) AS n",
        "n / n_rows AS share",
    )


def class_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows per group and ``label``."""
    return aggregate(df, [*by, "label"], n=f"sum({row_weight(df)})")


def class_counts_along_paths(routed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows per node and ``label``, including each row at every node on its ``path``."""
    node_keys = [*keys, "path"]
    levels = derive(
        class_counts(routed, node_keys),
        _at=f"explode(sequence(0, {paths.depth('path')}))",
    )
    return class_counts(
        derive(levels, path=paths.ancestor_path("path", "_at")), node_keys
    )


def class_maps(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate class counts per group into the total ``n_reaching`` and the map ``n_by_class``."""
    by_class = "map_from_entries(collect_list(struct(label, n)))"
    return aggregate(counts, by, n_reaching="sum(n)", n_by_class=by_class)


def class_shares(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each class's ``share`` of its group total to the class counts."""
    return derive(counts, share=f"n / sum(n) {over(by)}")


def class_summary(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, majority ``label``, ``n_label``, ``n_classes`` and ``entropy`` per group."""
    return aggregate(
        counts,
        by,
        n="sum(n)",
        label=majority_label(),
        n_label="max(n)",
        n_classes="int(count(*))",
        entropy=entropy("n"),
    )


def summarise_nodes(
    nodes: DataFrame, counts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `class_summary` and ``is_pure`` for every node, including nodes with no rows.

    The node's existing label becomes ``stored_label``; ``changed`` is true if the new one differs.
    """
    node_keys = [*keys, "path"]
    summary = (
        nodes.selectExpr(*map(quoted, node_keys), "label AS stored_label")
        .join(class_summary(counts, node_keys), node_keys, "left")
        .fillna(0, ["n", "n_label", "n_classes", "entropy"])
    )
    return derive(
        summary, is_pure="n_classes <= 1", changed="NOT label <=> stored_label"
    )


def find_label_conflicts(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Find identical ``features`` with conflicting labels, and their unavoidable ``n_errors``."""
    group_keys = [*keys, "features"]
    conflicts = class_summary(class_counts(df, group_keys), group_keys).filter(
        "n_classes > 1"
    )
    return conflicts.selectExpr(
        *map(quoted, group_keys), "n", "n_classes", "label", "n - n_label AS n_errors"
    )
