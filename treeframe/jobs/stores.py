"""Incrementally updated tables of counts, domains and predictions.

Each batch writes only its changes. They are merged on read, and merged permanently when the
table's owner calls ``compact``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from treeframe.functions.sql import (
    aggregate,
    derive,
    comma_separated,
    period_start,
    quoted,
)
from treeframe.operators.counts import build_contingency_table, sum_cells
from treeframe.operators.domains import extend_domains
from treeframe.operators.lookup import SALT_COLUMN
from treeframe.operators.prediction import Predictor
from treeframe.operators.staging import (
    repartition_by_keys,
    materialize_with_metrics,
    release,
    written,
)
from treeframe.sources.batches import AppendTable


class CountStore:
    """A contingency table that is updated incrementally, without rescanning earlier batches.

    ``partition_by`` may name a low-cardinality, non-null column from ``by``, such as a week.
    Filters on that column then benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> None:
        merge_counts = partial(sum_cells, amounts=["n", "n_batches"])
        self._table = AppendTable(spark, path, merge_counts, partition_by)
        self._by = by
        self._cell = [*by, "attr_idx", "value", "label"]
        self._partition_by = partition_by

    def add(self, batch_id: str, rows: DataFrame) -> None:
        """Add counts for rows with ``features`` and ``label``, unless the batch already exists."""
        self._merge(batch_id, build_contingency_table(rows, self._by))

    def backfill(self, rows: DataFrame, timestamp_col: str) -> None:
        """Backfill historical rows as one batch per calendar month, scanning the input once.

        Rows that retain the salt column from `Lookup.join` are counted in that join's tasks, whose
        number scales with the input. The partial counts per salt are then summed for each month.
        """
        with_month_df = derive(rows, month=period_start(quoted(timestamp_col), "month"))
        salt_cols = [SALT_COLUMN] if SALT_COLUMN in rows.columns else []
        for month, counts in _monthly_batches(
            build_contingency_table(with_month_df, [*self._by, *salt_cols, "month"])
        ):
            if salt_cols:
                counts = sum_cells(
                    repartition_by_keys(counts.drop(SALT_COLUMN), self._cell)
                )
            self._merge(month, counts)

    def compact(self) -> None:
        """Permanently merge the per-batch counts so they need not be summed on read."""
        self._table.compact(self._cell)

    def read(self) -> DataFrame:
        """Return the counts, with ``n_batches``, the number of batches that added to each cell."""
        return self._table.read()

    def read_touched(self) -> DataFrame:
        """Return the total counts for only the partitions updated by the latest batch."""
        updated_partitions = (
            self._table.read_newest().select(self._partition_by).distinct().collect()
        )
        return self.read().filter(
            col(self._partition_by).isin([value for (value,) in updated_partitions])
        )

    def _merge(self, batch_id: str, counts: DataFrame) -> None:
        self._table.append(batch_id, derive(counts, n_batches="1L"))


class DomainStore:
    """A domain table that is append-only, so the branch indices of stored trees remain valid."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = ()
    ) -> None:
        self._table = AppendTable(spark, path)
        self._keys = keys

    def declare(self, domains: DataFrame) -> None:
        """Store the declared domains, unless they are already stored."""
        self._table.append("declared", derive(domains, is_new="false"))

    def extend(self, validated_df: DataFrame, min_rows: int = 3) -> None:
        """Append the distinct undeclared values found in at least ``min_rows`` validated lines."""
        new_values = extend_domains(self.read(), validated_df, self._keys, min_rows)
        batch_id = f"extension-{len(self._table.batches())}"
        self._table.append(batch_id, derive(new_values, is_new="true"))

    def read(self) -> DataFrame:
        """Return the domain table. ``is_new`` flags values that no header declares."""
        return self._table.read()


class PredictionStore:
    """The current prediction for each entity of a change feed.

    Feed rows have the entity's ``key``, a ``revision`` and a ``withdrawn`` flag. The highest
    revision wins regardless of arrival order. A withdrawal is stored as a tombstone, so a
    late-arriving older revision cannot restore the entity.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: Predictor,
        key: str,
        passthrough_cols: Sequence[str] = (),
    ) -> None:
        self._newest = partial(newest_rows, keys=[key], version="revision")
        self._table = AppendTable(spark, path, self._newest)
        self._model = model
        self._key = key
        self._state = ["revision", "withdrawn", *passthrough_cols, "prediction"]

    def apply(self, batch_id: str, changes: DataFrame) -> None:
        """Score a batch of changes and apply its upserts and withdrawals idempotently."""
        self._merge(
            batch_id, self._model.predict(changes).select(self._key, *self._state)
        )

    def backfill(self, changes: DataFrame, timestamp_col: str) -> None:
        """Backfill historical changes as one batch per calendar month, scanning the input once."""
        with_month_df = derive(
            self._model.predict(changes),
            month=period_start(quoted(timestamp_col), "month"),
        )
        for month, scored_df in _monthly_batches(
            with_month_df.select(self._key, *self._state, "month")
        ):
            self._merge(month, scored_df)

    def compact(self) -> None:
        """Keep only each entity's highest revision, so rows need not be deduplicated on read."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the latest row for each entity that is not withdrawn."""
        return self._table.read().filter("NOT withdrawn").drop("withdrawn")

    def _merge(self, batch_id: str, scored_df: DataFrame) -> None:
        self._table.append(batch_id, self._newest(scored_df))


def newest_rows(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest ``version`` for each key."""
    value_cols = comma_separated(
        quoted(name) for name in rows.columns if name not in keys
    )
    latest_df = aggregate(
        rows, keys, newest=f"max_by(struct({value_cols}), {quoted(version)})"
    )
    return latest_df.select(*map(quoted, keys), "newest.*")


def _monthly_batches(rows: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield a batch id and its rows for each ``month``, oldest first.

    Empty input yields one empty batch, so the target store is still created. Only the distinct
    months are collected to the driver, and there are few enough for that to be safe.
    """
    write_by_month = partial(written, partition_by="month")
    materialized_df, metrics = materialize_with_metrics(
        rows, write_by_month, months="collect_set(struct(month))"
    )
    for month in sorted((row.month for row in metrics["months"]), key=str) or [None]:
        yield str(month), materialized_df.filter(
            materialized_df.month.eqNullSafe(month)
        ).drop("month")
    release(materialized_df)
