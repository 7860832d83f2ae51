"""Example tables: encoded training rows with duplicates aggregated into counts.

An example table has the tree keys, ``features`` (each attribute value's index in its domain),
``label`` and ``n``, the number of input rows that the example represents. Training depends only on
counts, so the aggregation is lossless. Regardless of input size, the number of examples per tree is
bounded by the product of its domain sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from treeframe.functions.sql import (
    Sql,
    aggregate,
    derive,
    comma_separated,
    quoted,
    row_weight,
    total,
)
from treeframe.operators.lookup import Lookup
from treeframe.operators.schema import Schema
from treeframe.operators.staging import (
    checkpointed,
    materialize_with_metrics,
    repartition_if_small,
)

# Aggregate that counts the attribute values in a group of examples, used to estimate workload.
CELL_COUNT_SQL: Sql = total("array_size(features)")
_SIZE_AGGREGATES = {
    "cells": CELL_COUNT_SQL,
    "node_cells": f"""least({CELL_COUNT_SQL}, approx_count_distinct(label, 0.1)
                      * max(array_size(features)) * (max(array_max(features)) + 1))""",
}


@dataclass(frozen=True)
class Examples:
    """An example table that is cheap to rescan, with its size in ``cells``.

    An upper bound is sufficient when the examples span several trees. ``node_cells`` estimates
    the maximum number of cells in one node's contingency table.
    """

    rows: DataFrame
    cells: int
    node_cells: int

    @classmethod
    def store(cls, df: DataFrame) -> Examples:
        """Checkpoint an example table and compute its size metrics."""
        materialized_df, metrics = materialize_with_metrics(df, **_SIZE_AGGREGATES)
        return cls(materialized_df, **metrics)

    @classmethod
    def of(cls, materialized_df: DataFrame) -> Examples:
        """Compute size metrics for an already materialized example table."""
        return cls(
            materialized_df,
            *materialized_df.selectExpr(*_SIZE_AGGREGATES.values()).first(),
        )

    def for_each(self, key: str, values: Sql, max_copies: int) -> Examples:
        """Replicate each example per element of ``values``, for trees that share examples."""
        exploded_df = derive(self.rows, **{key: f"explode({values})"})
        return replace(self, rows=exploded_df, cells=self.cells * max_copies)


@dataclass(frozen=True)
class ValidationSplit:
    """Validated rows split into examples and rejected rows to quarantine."""

    examples: Examples
    rejected: DataFrame
    n_rejected: int


def aggregate_examples(df: DataFrame, keys: Sequence[str] = ()) -> Examples:
    """Aggregate rows by ``keys``, ``features`` and ``label``, and materialize them as examples."""
    aggregated_df = aggregate(
        df, [*keys, "features", "label"], n=f"sum({row_weight(df)})"
    )
    return Examples.store(aggregated_df)


def split_valid_and_rejected(
    validated_df: DataFrame, keys: Sequence[str] = (), evidence: Sequence[str] = ()
) -> ValidationSplit:
    """Aggregate valid rows into examples and separate rejected rows in a single input scan.

    A rejected row keeps its keys and ``evidence`` columns, ``status`` and ``bad_idx``. Rejected
    rows are deduplicated and counted in ``copies``.
    """
    rejected_fields = comma_separated(map(quoted, [*evidence, "status", "bad_idx"]))
    tagged_df = derive(
        validated_df,
        features="if(valid, features, NULL)",
        label="if(valid, label, NULL)",
        rejected=f"if(valid, NULL, struct({rejected_fields}))",
    )
    materialized_df, metrics = materialize_with_metrics(
        aggregate(tagged_df, [*keys, "features", "label", "rejected"], n="count(*)"),
        n_rejected=total("n", "rejected IS NOT NULL"),
        **_SIZE_AGGREGATES,
    )
    rejected_df = materialized_df.filter("rejected IS NOT NULL")
    n_rejected = metrics.pop("n_rejected")
    return ValidationSplit(
        Examples(
            materialized_df.filter("rejected IS NULL").drop("rejected"), **metrics
        ),
        rejected_df.selectExpr(*map(quoted, keys), "rejected.*", "n AS copies"),
        n_rejected,
    )


def derive_examples(
    df: DataFrame,
    attributes: Sequence[str],
    keys: Sequence[str] = (),
    merge: bool = True,
) -> tuple[Examples, Schema]:
    """Infer a schema from labelled categorical rows and encode them once as examples.

    With ``merge``, duplicates are aggregated first, in a single input scan. Otherwise the input
    is scanned twice and shuffled only if very small, which is cheaper when duplicates are rare.
    """
    if merge:
        df = checkpointed(aggregate(df, [*keys, *attributes, "label"], _n="count(*)"))
    else:
        df = derive(df, _n="1L")
    schema = replace(Schema.derive(df, attributes), nulls_as_category=True)
    encoded_df = schema.encode(df).selectExpr(
        *map(quoted, keys), "features", "label", "_n AS n"
    )
    return (
        Examples.store(encoded_df if merge else repartition_if_small(encoded_df)),
        schema,
    )


def balance_classes(examples: Examples, keys: Sequence[str] = ()) -> Examples:
    """Add a ``weight`` column that sums to 1 for each class within each tree."""
    group_cols = [*keys, "label"]
    class_totals = Lookup.of(
        aggregate(examples.rows, group_cols, _n_class="sum(n)"), group_cols
    )
    weighted_df = derive(class_totals.join(examples.rows), weight="n / _n_class").drop(
        "_n_class"
    )
    return replace(examples, rows=weighted_df)
