"""Streaming training jobs that store counts instead of raw rows and read each row once."""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from treeframe.functions.entropy import zero_float_noise
from treeframe.functions.sql import (
    Sql,
    constant_table,
    derive,
    literal,
    period_start,
    quoted,
)
from treeframe.jobs.stores import CountStore, newest_rows
from treeframe.model import Model
from treeframe.operators.counts import build_contingency_table, merge_counts
from treeframe.operators.examples import (
    Examples,
    aggregate_examples,
    split_valid_and_rejected,
)
from treeframe.operators.lookup import Lookup
from treeframe.operators.routing import frontier_rows
from treeframe.operators.schema import Schema
from treeframe.operators.splits import (
    decide_splits,
    route_to_children,
    expand,
    mark_best,
    scores,
)
from treeframe.operators.staging import checkpointed, written
from treeframe.operators.trees import with_attribute_names
from treeframe.operators.validation import validate_lines, validate_rows
from treeframe.session import run_concurrently
from treeframe.sources.batches import AppendTable, SnapshotTable
from treeframe.streaming.runtime import AVAILABLE_NOW, Trigger, start_foreach_batch

_NODE_TYPES = {
    "path": "string",
    "depth": "int",
    "kind": "string",
    "used": "array<int>",
    "edge_attr_idx": "int",
    "split_attr_idx": "int",
    "n": "bigint",
    "label": "string",
}
_CELL_COLUMNS = ("path", "attr_idx", "value", "label", "n")


class WeeklyGains:
    """Maintains each attribute's weekly information gain in ``gains``, updating it for late data.

    Each batch reads and rescores only the weeks for which it has rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: Schema, timestamp_col: str
    ) -> None:
        # A week's row count only increases, so the result with the highest count is the latest.
        deduplicate = partial(newest_rows, keys=["week_start", "attr"], version="n")
        self.gains = AppendTable(spark, f"{folder}/gains", deduplicate)
        self._counts = CountStore(
            spark, f"{folder}/counts", ["week_start"], "week_start"
        )
        self._folder = folder
        self._schema = schema
        self._timestamp = timestamp_col

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the query on a stream of labelled rows, using only valid rows with a timestamp."""
        return start_foreach_batch(stream_df, self.take, self._folder, trigger)

    def take(self, batch_name: str, batch_df: DataFrame) -> None:
        """Process one micro-batch idempotently."""
        with_week_df = derive(
            batch_df, week_start=period_start(quoted(self._timestamp), "week")
        )
        valid_df = validate_rows(
            with_week_df.dropna(subset="week_start"), self._schema
        ).filter("valid")
        self._counts.add(batch_name, valid_df)
        self.gains.append(batch_name, self._revised_gains())

    def compact(self) -> None:
        """Compact the counts and gains tables. Call this only while the query is stopped."""
        self._counts.compact()
        self.gains.compact()

    def _revised_gains(self) -> DataFrame:
        keys = ["week_start"]
        ranked_df = mark_best(
            scores(self._counts.read_touched(), keys, self._schema.node_cells), keys
        )
        gains_df = derive(
            ranked_df, attr=self._schema.name_of("attr_idx"), **zero_float_noise("gain")
        )
        return gains_df.select(*keys, "attr", "n", "gain", "is_best")


class RetrainedTree:
    """Retrains and publishes the exact ``tree`` for all valid lines seen, after each batch.

    Lines are stored as a table of distinct examples and their counts, so no file is read twice.
    Invalid lines are written to the ``quarantine`` table.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: Schema) -> None:
        self.tree = SnapshotTable(spark, f"{folder}/tree")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")
        self._examples = SnapshotTable(spark, f"{folder}/examples")
        self._folder = folder
        self._schema = schema

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the query on a stream with a ``line`` column."""
        return start_foreach_batch(stream_df, self.take, self._folder, trigger)

    def take(self, batch_name: str, batch_df: DataFrame) -> None:
        """Process one micro-batch idempotently."""
        validated = split_valid_and_rejected(
            validate_lines(batch_df, self._schema), evidence=batch_df.columns
        )
        new_examples_df = validated.examples.rows
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.quarantine.append(batch_name, validated.rejected),
            lambda: self._examples.update(
                batch_name, lambda stored_df: merge_counts(stored_df, new_examples_df)
            ),
        )
        self.tree.update(batch_name, lambda _: self._current_tree())

    def _current_tree(self) -> DataFrame:
        return Model.grow(Examples.of(self._examples.read()), self._schema).nodes


class HoeffdingTree:
    """Trains a Hoeffding tree (Domingos and Hulten 2000) on an unbounded stream.

    Only the contingency tables of the current leaves are stored. A leaf splits if, with confidence
    ``1 - delta``, its best attribute would remain the best given infinitely many rows, or if the
    top attributes are known to be within ``tie_threshold`` bits and the gain is significant.

    After each split, the current batch is routed to the new children, which may split in turn.
    Tree depth is therefore limited by the statistical evidence, not by the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        delta: float = 0.01,
        tie_threshold: float = 0.1,
    ) -> None:
        self._spark = spark
        # Nodes and leaf counts (rows with a null kind) share a table so they commit atomically.
        self._state = SnapshotTable(spark, f"{folder}/state")
        self._folder = folder
        self._schema = schema
        self._risk = delta
        self._tie_bits = tie_threshold

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the query on a stream of labelled rows, using only valid rows."""
        return start_foreach_batch(stream_df, self.take, self._folder, trigger)

    def take(self, batch_name: str, batch_df: DataFrame) -> None:
        """Add one micro-batch to the counts and split leaves until none qualifies. Idempotent."""
        self._state.update(batch_name, lambda state_df: self._learn(state_df, batch_df))

    def model(self) -> Model:
        """Return the current tree. A node's ``n`` is the number of rows its label is based on."""
        nodes_df = (
            self._state.read()
            .filter("kind IS NOT NULL")
            .select(*_NODE_TYPES)
            .drop("used")
        )
        tree_df = derive(nodes_df, kind="if(kind = 'open', 'leaf', kind)")
        return Model(with_attribute_names(tree_df, self._schema), self._schema)

    def _learn(self, state_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
        nodes_df, prev_counts_df = self._seedling(), None
        if state_df is not None:
            nodes_df = state_df.filter("kind IS NOT NULL").select(*_NODE_TYPES)
            prev_counts_df = state_df.filter("kind IS NULL").select(*_CELL_COLUMNS)
        examples_df = aggregate_examples(
            validate_rows(batch_df, self._schema).filter("valid")
        ).rows
        routed_df = frontier_rows(examples_df, nodes_df, self._schema)
        leaves_df = nodes_df.filter("kind = 'open'")
        node_dfs = [nodes_df.filter("kind = 'inner'")]
        count_dfs = []
        while True:
            count_dfs.append(
                checkpointed(
                    merge_counts(
                        prev_counts_df, build_contingency_table(routed_df, ["path"])
                    )
                )
            )
            decisions_df = self._decide(leaves_df, count_dfs[-1])
            level = Lookup.of(
                decisions_df, ["path"], written, n_splits="count(split_attr_idx)"
            )
            node_dfs.append(level.table.select(*_NODE_TYPES))
            if not level.measures["n_splits"]:
                break
            splits = level.narrowed("split_attr_idx", where="kind = 'inner'")
            routed_df = route_to_children(splits.join(routed_df)).select(
                *routed_df.columns
            )
            leaves_df = expand(level.table, self._schema)
            prev_counts_df = None
        tree_df = reduce(DataFrame.union, node_dfs)
        leaf_counts_df = reduce(DataFrame.union, count_dfs).join(
            tree_df.filter("kind = 'open'"), "path", "left_semi"
        )
        return tree_df.unionByName(leaf_counts_df, allowMissingColumns=True).hint(
            "rebalance"
        )

    def _seedling(self) -> DataFrame:
        ddl = ", ".join(
            f"{name}: {data_type}" for name, data_type in _NODE_TYPES.items()
        )
        return constant_table(
            self._spark, [("", 0, "open", [], None, None, 0, None)], ddl
        )

    def _decide(self, leaves_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        frontier_df = leaves_df.selectExpr(
            "path", "used", "struct(n, label) AS inherited"
        )
        should_split = self._is_ready()
        node_cells = self._schema.node_cells
        # A new leaf keeps the label from its parent's counts until it has seen as many rows.
        best_supported = "greatest(struct(n, label), inherited)"
        return derive(
            decide_splits(
                frontier_df, counts_df, ready=should_split, node_cells=node_cells
            ),
            kind="if(kind = 'inner', 'inner', 'open')",
            n=f"{best_supported}.n",
            label=f"{best_supported}.label",
        )

    def _is_ready(self) -> Sql:
        hoeffding_bound = (
            f"log2(n_classes) * sqrt({literal(math.log(1 / self._risk))} / (2 * n))"
        )
        return f"margin > {hoeffding_bound} OR ({hoeffding_bound} < {literal(self._tie_bits)} AND gain > {hoeffding_bound})"
