"""Skew-resistant joins against lookup tables of any size with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from treeframe.functions.sql import Sql, aggregate, derive, evaluate_once, quoted
from treeframe.operators.staging import (
    Store,
    checkpointed,
    repartition_by_keys,
    materialize_with_metrics,
    materialize_if_expensive,
    estimate_row_bytes,
    written,
)
from treeframe.session import (
    Limit,
    estimate_partitions,
    get_shuffle_partitions,
    estimate_bypass_partitions,
)

# Maximum number of hot keys to salt. Any key beyond the limit has under 1/HOT_KEYS of the rows.
HOT_KEYS = 20_000
# Key counts are not known up front for a stream, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 8
# Column holding the salt bucket that a row was joined in.
SALT_COLUMN = "_slice"


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a known size and few rows per join key."""

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int
    measures: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        table: DataFrame,
        keys: Sequence[str],
        store: Store = checkpointed,
        /,
        **extra_metrics: Sql,
    ) -> Lookup:
        """Materialize ``table``, estimate its size and collect ``extra_metrics`` in ``measures``."""
        materialized, metrics = materialize_with_metrics(
            table,
            store,
            size=f"sum({estimate_row_bytes(table.columns)})",
            **extra_metrics,
        )
        return cls(materialized, keys, metrics["size"] or 0, metrics)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= Limit.BROADCAST_BYTES.of(self.table.sparkSession)

    def narrowed(self, *columns: str, where: Sql = "true") -> Lookup:
        """Filter and select the keys and ``columns``, keeping the old size as an upper bound."""
        table = self.table.filter(where).select(*self.keys, *columns)
        return Lookup(table, self.keys, self.size_bytes)

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        few_per_key: bool = False,
        keep_salt: bool = False,
    ) -> DataFrame:
        """Join ``df`` to the table, broadcasting it if it fits and salting hot keys otherwise.

        Detecting hot keys takes an extra pass over ``df``, so it is materialized first if it costs
        more than a scan. Set ``few_per_key`` when there are no hot keys to skip both steps.
        Otherwise batch input is also counted. If it has more rows than one task should sort, a
        shuffle hash join is used, with enough partitions to keep both sides small in each task.

        With ``keep_salt``, the shuffle hash join retains `SALT_COLUMN`. A later aggregation that
        groups by it and the join keys then reuses the join's partitioning and avoids a shuffle.
        """
        if self.fits_broadcast:
            return df.join(broadcast(self.table), list(self.keys), how)
        spark = df.sparkSession
        table_partitions = estimate_partitions(spark, self.size_bytes, Limit.TASK_BYTES)
        if few_per_key:
            return self._merge_join(df, how, table_partitions)
        if df.isStreaming:
            sides = (
                derive(side, _slices=str(STREAM_SALT_BUCKETS))
                for side in (df, self.table)
            )
            return self._salted_join(*sides, how)
        df = materialize_if_expensive(df)
        n_rows = df.count()
        n_partitions = max(estimate_bypass_partitions(spark, n_rows), table_partitions)
        hot_keys = self._hot_keys(df, n_partitions)
        sides = (self._with_slices(side, hot_keys) for side in (df, self.table))
        if n_rows <= Limit.TASK_ROWS.of(spark):
            return self._salted_join(*sides, how)
        return self._salted_join(*sides, how, n_partitions, keep_salt)

    def _merge_join(self, df: DataFrame, how: str, n_partitions: int) -> DataFrame:
        table, join_keys = self.table, list(self.keys)
        if n_partitions > get_shuffle_partitions(df.sparkSession):
            df, table = (
                side.repartition(n_partitions, *map(quoted, join_keys))
                for side in (df, table)
            )
        return df.join(table.hint("merge"), join_keys, how)

    def _salted_join(
        self,
        df: DataFrame,
        table: DataFrame,
        how: str,
        n_partitions: int | None = None,
        keep_salt: bool = False,
    ) -> DataFrame:
        # Salting by input partition ID, unlike a row hash, also spreads exact duplicates. A retried
        # task reads the same partition, so it assigns the same salts.
        left = derive(df, _slice="spark_partition_id() % _slices")
        right = derive(table, _slice="explode(sequence(0, _slices - 1))")
        join_keys = [*self.keys, SALT_COLUMN]
        join_hint = "merge"
        if n_partitions is not None:
            # Salt buckets are uneven and can share a partition, so the sort size is unbounded. A hash
            # join holds only the lookup side in memory but cannot spill, so fix the partition count.
            join_hint = "shuffle_hash"
            left, right = (
                side.repartition(n_partitions, *map(quoted, join_keys))
                for side in (left, right)
            )
        joined = left.join(right.drop("_slices").hint(join_hint), join_keys, how).drop(
            "_slices"
        )
        return joined if keep_salt else joined.drop(SALT_COLUMN)

    def _hot_keys(self, df: DataFrame, n_partitions: int | None = None) -> DataFrame:
        n_partitions = n_partitions or get_shuffle_partitions(df.sparkSession)
        max_group_rows = Limit.GROUP_ROWS.of(df.sparkSession)
        return checkpointed(
            aggregate(df, self.keys, _rows="count(*)")
            .filter(f"_rows > {max_group_rows}")
            .orderBy(desc("_rows"))
            .limit(HOT_KEYS)
            .selectExpr(
                *(
                    f"{quoted(key)} AS _hot_{index}"
                    for index, key in enumerate(self.keys)
                ),
                f"int(least(ceil(_rows / {max_group_rows}), {n_partitions})) AS _slices",
            )
        )

    def _with_slices(self, df: DataFrame, hot_keys: DataFrame) -> DataFrame:
        # Use null-safe equality, or an outer join would send all null keys to one partition.
        conditions = (
            f"{quoted(key)} <=> _hot_{index}" for index, key in enumerate(self.keys)
        )
        joined = df.join(broadcast(hot_keys), expr(" AND ".join(conditions)), "left")
        return joined.selectExpr(
            *map(quoted, df.columns), "coalesce(_slices, 1) AS _slices"
        )


def count_joined(
    df: DataFrame,
    group_cols: Sequence[str],
    subgroup_cols: Sequence[str] = (),
    agg_expr: Sql = "count(*)",
) -> DataFrame:
    """Compute the additive ``agg_expr`` as ``n``, grouped by ``group_cols`` and ``subgroup_cols``.

    Input that kept its salt column in `Lookup.join` is pre-aggregated in the join's partitions. The
    partial counts are materialized, repartitioned according to their size, and summed. A later
    aggregation on ``group_cols`` alone reuses that partitioning.
    """
    all_group_cols = [*group_cols, *subgroup_cols]
    if SALT_COLUMN not in df.columns:
        return aggregate(df, all_group_cols, n=agg_expr)
    partial_counts = written(
        aggregate(df, [*all_group_cols, SALT_COLUMN], n=agg_expr).drop(SALT_COLUMN)
    )
    return aggregate(
        repartition_by_keys(partial_counts, group_cols), all_group_cols, n="sum(n)"
    )


class Summary:
    """A materialized row of global aggregates that can be joined without collecting it."""

    def __init__(self, table: DataFrame, /, **aggregates: Sql) -> None:
        self._lookup = Lookup.of(
            aggregate(table, [], _all="''", **aggregates), ["_all"]
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the aggregates to every row."""
        # A plain literal would be constant-folded, leaving no join key.
        return self._lookup.join(derive(df, _all=evaluate_once("''")), "left").drop(
            "_all"
        )
