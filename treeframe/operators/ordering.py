"""Row numbers and running sums within groups of any size.

A plain window sorts each group in one task. Groups too large for that are split into ordered
chunks: each chunk is summed independently, then offset by the total of the preceding chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from treeframe.functions.sql import (
    Sql,
    aggregate,
    derive,
    comma_separated,
    over,
    quoted,
)
from treeframe.operators.lookup import Lookup
from treeframe.operators.staging import checkpointed
from treeframe.session import Limit, get_shuffle_partitions


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Sql],
    max_group_size: int | None = None,
) -> DataFrame:
    """Add an inclusive running sum per group for each column name and expression in ``amounts``.

    ``order_by`` must be unique within a group. ``max_group_size`` is an upper bound on the row
    count of any group; if omitted, group sizes are computed first.
    """
    spark = df.sparkSession
    if max_group_size is None:
        group_sizes = aggregate(df, keys, _rows="count(*)")
        max_group_size = group_sizes.selectExpr("max(_rows)").first()[0] or 0
    if max_group_size <= Limit.GROUP_ROWS.of(spark):
        return _windowed_sums(df, keys, order_by, amounts)
    # Range boundaries are sampled, so checkpoint the chunks before reading them twice.
    partitioned = df.repartitionByRange(get_shuffle_partitions(spark), *keys, *order_by)
    chunked = checkpointed(derive(partitioned, _chunk="spark_partition_id()"))
    return chunked_sums(chunked, keys, "_chunk", order_by, amounts).drop("_chunk")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. See `running_sums` for the arguments."""
    return running_sums(df, keys, order_by, {output_col: "1"}, max_group_size)


def chunked_sums(
    df: DataFrame,
    keys: Sequence[str],
    chunk_col: str,
    order_by: Sequence[str],
    amounts: Mapping[str, Sql],
) -> DataFrame:
    """Compute `running_sums` over existing bounded, contiguous chunks ordered by ``chunk_col``."""
    chunk_keys = [*keys, chunk_col]
    preceding_window = over(keys, chunk_col, "UNBOUNDED PRECEDING AND 1 PRECEDING")
    # A struct makes the join key null-safe, since null struct fields compare equal.
    join_key = f"struct({comma_separated(map(quoted, chunk_keys))})"
    # Only a chunk's first group can start in an earlier chunk, so each has at most one offset row.
    offsets = (
        aggregate(
            df, chunk_keys, **{name: f"sum({expr})" for name, expr in amounts.items()}
        )
        .selectExpr(
            f"{join_key} AS _piece",
            *(f"sum({name}) {preceding_window} AS _before_{name}" for name in amounts),
        )
        .dropna(subset=[f"_before_{name}" for name in amounts])
    )
    local_sums = derive(
        _windowed_sums(df, chunk_keys, order_by, amounts), _piece=join_key
    )
    joined = Lookup.of(offsets, ["_piece"]).join(local_sums, "left", few_per_key=True)
    total_exprs = {name: f"{name} + coalesce(_before_{name}, 0)" for name in amounts}
    return derive(joined, **total_exprs).drop(*offsets.columns)


def _windowed_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Sql],
) -> DataFrame:
    window = over(
        keys,
        comma_separated(map(quoted, order_by)),
        "UNBOUNDED PRECEDING AND CURRENT ROW",
    )
    return derive(
        df, **{name: f"sum({expr}) {window}" for name, expr in amounts.items()}
    )
