"""Co-partitioning by key, so that a chain of joins and aggregations shuffles only once.

Spark shuffles on all grouping columns for each aggregation unless the data is already partitioned
by a subset of them. A key with more than one task's share of the load is *skewed*. Its rows are
separated out for steps that distribute them across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from treeframe.functions.sql import Sql, aggregate, quoted, total
from treeframe.operators.lookup import HOT_KEYS, Lookup
from treeframe.operators.staging import materialize_with_metrics
from treeframe.session import Limit, estimate_partitions


class KeyPartitioning:
    """Estimates a table's partition count (``tasks``) and detects key skew (``has_busy_keys``).

    ``load`` is an aggregate expression estimating the rows that downstream steps process per key.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], load: Sql) -> None:
        key_loads, metrics = materialize_with_metrics(
            aggregate(table, keys, _load=load),
            load=total("_load"),
            heaviest="coalesce(max(_load), 0)",
        )
        self.keys = list(keys)
        self.tasks = estimate_partitions(table.sparkSession, metrics["load"])
        # Fewer than HOT_KEYS keys can exceed this threshold, so they are always safe to broadcast.
        skew_threshold = metrics["load"] // min(self.tasks, HOT_KEYS)
        self.has_busy_keys = metrics["heaviest"] > skew_threshold
        self._busy_keys = key_loads.filter(f"_load > {skew_threshold}").selectExpr(
            *(f"{quoted(key)} AS _busy_{index}" for index, key in enumerate(keys))
        )

    def busy(self, table: DataFrame) -> DataFrame:
        """Return the rows with skewed keys, using null-safe key matching."""
        return self._against_busy_keys(table, "left_semi")

    def ordinary(self, table: DataFrame) -> DataFrame:
        """Return the rows with non-skewed keys."""
        return (
            self._against_busy_keys(table, "left_anti") if self.has_busy_keys else table
        )

    def gather(self, table: DataFrame) -> DataFrame:
        """Repartition by key, so that all tables passed to this method are co-partitioned."""
        return table.repartition(self.tasks, *map(quoted, self.keys))

    def beside(self, lookup: Lookup) -> Lookup:
        """Co-partition a lookup to join `gather` output on the same keys without reshuffling it."""
        spark = lookup.table.sparkSession
        # A hash join avoids sorting the rows, but its build side cannot spill to disk.
        fits_in_memory = lookup.size_bytes <= self.tasks * Limit.TASK_BYTES.of(spark)
        table = self.gather(lookup.table).hint(
            "shuffle_hash" if fits_in_memory else "merge"
        )
        return _CopartitionedLookup(
            table, self.keys, lookup.size_bytes, lookup.measures
        )

    def _against_busy_keys(self, table: DataFrame, how: str) -> DataFrame:
        conditions = (
            f"{quoted(key)} <=> _busy_{index}" for index, key in enumerate(self.keys)
        )
        return table.join(
            broadcast(self._busy_keys), expr(" AND ".join(conditions)), how
        )


@dataclass(frozen=True)
class _CopartitionedLookup(Lookup):
    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        few_per_key: bool = False,
        keep_slices: bool = False,
    ) -> DataFrame:
        """Join ``df`` to the co-partitioned table. No key is skewed, so the flags are ignored."""
        return df.join(self.table, list(self.keys), how)
