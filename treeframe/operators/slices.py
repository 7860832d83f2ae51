"""Detection of data slices on which a model has an unusually high error rate.

A slice is a set of ``dimension = value`` predicates. The slices that meet a minimum row count form
an iceberg cube, which is built bottom-up (Beyer and Ramakrishnan 1999). Rows with equal dimension
values are aggregated into *cells*, which are grouped by the highest-cardinality dimension, with an
extra group for its rollup. A group that fits in one task is shuffled once, and all its descendant
slices are counted locally. Only oversized groups are split again, by the next dimension, so no
shuffle replicates a cell for every subset of its dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from treeframe.functions.categories import as_text
from treeframe.functions.sql import (
    Sql,
    aggregate,
    derive,
    comma_separated,
    literal,
    quoted,
)
from treeframe.operators.lookup import Lookup
from treeframe.operators.staging import materialize_with_metrics, release, written
from treeframe.session import Limit, estimate_partitions

_SUMS = {"n": "sum(n)", "n_errors": "sum(n_errors)"}
_COUNTS = (*_SUMS, "rival_n", "rival_errors")
# The `tests` column holds a slice's predicates as an array with a value or null per dimension.
_SUBSETS_OF_TESTS: Sql = """
aggregate(tests, array(CAST(array() AS array<string>)), (sets, test) -> flatten(transform(
    array_distinct(array(NULL, test)), choice -> transform(sets, own -> own || array(choice)))))"""


def weak_slices(
    df: DataFrame,
    dimensions: Sequence[str],
    is_error: Sql,
    min_rows: int = 50,
    margin: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Find slices whose error rate exceeds that of every ancestor slice by at least ``margin``.

    Only slices with at least ``min_rows`` rows are considered. An ancestor has a proper subset of
    the predicates, possibly empty, so a weakness is reported where it arises and not repeated for
    each descendant. Rates are compared exactly, and null matches no predicate.
    Returns ``slice``, ``n_tests``, ``n``, ``n_errors``, ``error_rate`` and ``broader_rate``, the
    highest error rate of any ancestor.
    """
    cube = Lookup.of(
        iceberg_cube(df, dimensions, is_error, min_rows),
        ["tests"],
        written,
        n="coalesce(max(n), 0)",
        n_errors="coalesce(max(n_errors), 0)",
    )

    def exceeds_by_margin(other_errors: Sql | int, other_n: Sql | int) -> Sql:
        n = "CAST(n AS decimal(19))"
        errors = "CAST(n_errors AS decimal(19))"
        scaled_diff = (
            f"({errors} * {other_n} - {n} * {other_errors}) * {margin.denominator}"
        )
        return f"{scaled_diff} >= {n} * {other_n} * {margin.numerator}"

    # Prune early: most slices already fail against the overall rate or their recorded ancestor's.
    candidates_df = (
        cube.table.where(
            exceeds_by_margin(cube.measures["n_errors"], cube.measures["n"])
        )
        .where(exceeds_by_margin("rival_errors", "rival_n"))
        .select("tests", *_SUMS)
    )
    subsets_df = derive(candidates_df, broader=f"explode({_SUBSETS_OF_TESTS})").where(
        "broader <> tests"
    )
    ancestors_df = cube.table.selectExpr(
        "tests AS broader", "struct(n, n_errors) AS other"
    )
    compared_df = aggregate(
        Lookup(ancestors_df, ["broader"], cube.size_bytes).join(subsets_df),
        ["tests", "n", "n_errors"],
        stands_out=f"bool_and({exceeds_by_margin('other.n_errors', 'other.n')})",
        broader_rate="max(other.n_errors / other.n)",
    )
    predicates = (
        f"{literal(f'{name} = ')} || tests[{i}]" for i, name in enumerate(dimensions)
    )
    return compared_df.where("stands_out").selectExpr(
        f"concat_ws(' AND ', {comma_separated(predicates)}) AS slice",
        "size(array_compact(tests)) AS n_tests",
        "n",
        "n_errors",
        "n_errors / n AS error_rate",
        "broader_rate",
    )


def iceberg_cube(
    df: DataFrame, dimensions: Sequence[str], is_error: Sql, min_rows: int
) -> DataFrame:
    """Return ``tests``, ``n`` and ``n_errors`` for every slice with at least ``min_rows`` rows.

    ``rival_errors / rival_n`` is the highest error rate among the ancestors that the slice was
    computed from, or 0 / 1 if there are none.
    """
    spark = df.sparkSession
    dim_exprs = {
        f"value_{i}": as_text(quoted(name)) for i, name in enumerate(dimensions)
    }
    projections = (f"{expr} AS {name}" for name, expr in dim_exprs.items())
    counts_df = df.selectExpr(
        *projections, "1L AS n", f"bigint(({is_error}) IS TRUE) AS n_errors"
    )
    cells_df, metrics = materialize_with_metrics(
        aggregate(counts_df, list(dim_exprs), **_SUMS),
        written,
        n_cells="count(*)",
        **{name: f"approx_count_distinct({name}, 0.2)" for name in dim_exprs},
    )
    dim_order = sorted(dim_exprs, key=metrics.get, reverse=True)
    parts = []
    for depth, name in enumerate(dim_order, start=1):
        rollup_df = written(
            aggregate(derive(cells_df, **{name: "string(NULL)"}), dim_order, **_SUMS)
        )
        combined_df = cells_df.where(f"{name} IS NOT NULL").unionByName(rollup_df)
        keyed_df = derive(combined_df, so_far=_group_key(dim_order[:depth]))
        sizes_df = aggregate(keyed_df, ["so_far"], n_cells="count(*)")
        oversized_df = sizes_df.where(f"n_cells > {max(Limit.GROUP_ROWS.of(spark), 1)}")
        oversized_keys = Lookup.of(
            oversized_df.select("so_far"), ["so_far"], n_groups="count(*)"
        )
        has_oversized = oversized_keys.measures["n_groups"] > 0
        small_groups_df = (
            oversized_keys.join(keyed_df, "left_anti") if has_oversized else keyed_df
        )
        partitioned_df = small_groups_df.repartition(
            estimate_partitions(spark, 2 * metrics["n_cells"]), "so_far"
        )
        parts.append(
            written(
                _cube_within_groups(
                    partitioned_df, dim_order[:depth], dim_order[depth:], min_rows
                )
            )
        )
        intermediate_dfs = cells_df, rollup_df
        if has_oversized:
            cells_df, metrics = materialize_with_metrics(
                oversized_keys.join(keyed_df, "left_semi").drop("so_far"),
                written,
                n_cells="count(*)",
            )
        release(*intermediate_dfs)
        if not has_oversized:
            break
    return reduce(DataFrame.union, parts).selectExpr(
        f"array({comma_separated(dim_exprs)}) AS tests", *_COUNTS
    )


def _group_key(columns: Sequence[str]) -> Sql:
    """Return SQL for a null-safe, collision-free composite string key over the columns."""
    parts = (
        f"coalesce(octet_length({name}) || ':' || {name}, '-')" for name in columns
    )
    return f"concat({comma_separated(parts)})"


def _cube_within_groups(
    cells_df: DataFrame,
    group_dims: Sequence[str],
    cube_dims: Sequence[str],
    min_rows: int,
) -> DataFrame:
    """Compute each group's slices over ``cube_dims``; a group must not span partitions."""

    def cube_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffer := list(batches):
            yield from _count_slices(
                pa.Table.from_batches(buffer), group_dims, cube_dims, min_rows
            )

    schema_fields = [f"{name} string" for name in (*group_dims, *cube_dims)]
    schema_fields += [f"{name} bigint" for name in _COUNTS]
    return cells_df.mapInArrow(cube_partition, comma_separated(schema_fields))


def _count_slices(
    table: pa.Table, group_dims: Sequence[str], cube_dims: Sequence[str], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at least ``min_rows`` rows, one batch per set of constrained dimensions.

    ``table`` must contain only complete groups.
    """
    values = {name: table[name].combine_chunks() for name in (*group_dims, *cube_dims)}
    codes_by_column = {
        name: _dictionary_encode(table[name]) for name in ("so_far", *cube_dims)
    }
    measures = [table[name].to_numpy() for name in _SUMS]

    def drill_down(
        fixed_dims: Sequence[str],
        remaining_dims: Sequence[str],
        cell_ids: np.ndarray,
        parent_ids: np.ndarray,
        codes: np.ndarray,
        baselines: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Split each parent slice by ``codes`` and recurse into children that meet ``min_rows``."""
        n_codes = int(codes.max(initial=0)) + 1
        slice_ids, keys = pd.factorize(parent_ids * n_codes + codes)
        sums = np.array(
            [
                np.bincount(slice_ids, measure[cell_ids], len(keys))
                for measure in measures
            ],
            np.int64,
        )
        slice_mask = (sums[0] >= min_rows) & (keys % n_codes > 0)
        if not slice_mask.any():
            return
        cell_mask = slice_mask[slice_ids]
        cell_ids, slice_ids = (
            cell_ids[cell_mask],
            (np.cumsum(slice_mask) - 1)[slice_ids[cell_mask]],
        )
        sums = sums[:, slice_mask]
        baselines = baselines[:, keys[slice_mask] // n_codes]
        representatives = np.empty(sums.shape[1], np.int64)
        representatives[slice_ids] = cell_ids
        null_ids = pa.nulls(len(representatives), pa.int64())
        predicates = {
            name: values[name].take(representatives if name in fixed_dims else null_ids)
            for name in values
        }
        yield pa.record_batch({**predicates, **dict(zip(_COUNTS, (*sums, *baselines)))})

        baselines = np.where(
            sums[1] / sums[0] > baselines[1] / baselines[0], sums, baselines
        )
        for i, name in enumerate(remaining_dims, start=1):
            codes = codes_by_column[name][cell_ids]
            yield from drill_down(
                (*fixed_dims, name),
                remaining_dims[i:],
                cell_ids,
                slice_ids,
                codes,
                baselines,
            )

    cell_ids = np.arange(len(table))
    zero_baseline = np.array([[1], [0]])
    yield from drill_down(
        group_dims,
        cube_dims,
        cell_ids,
        np.zeros_like(cell_ids),
        codes_by_column["so_far"],
        zero_baseline,
    )


def _dictionary_encode(values: pa.ChunkedArray) -> np.ndarray:
    """Encode each distinct string as an integer starting from 1, and null as 0."""
    return (
        values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
