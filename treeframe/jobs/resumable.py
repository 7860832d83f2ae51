"""Training that checkpoints every tree level, so an interrupted run loses at most one level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from treeframe.functions.sql import derive
from treeframe.operators.counts import build_contingency_table
from treeframe.operators.lookup import Lookup
from treeframe.operators.routing import frontier_rows
from treeframe.operators.schema import Schema
from treeframe.operators.splits import decide_splits, route_to_children, expand
from treeframe.operators.staging import checkpointed
from treeframe.operators.trees import with_used_attributes
from treeframe.sources.batches import AppendTable

_CHECKPOINT_COLUMNS = ("path", "depth", "kind", "split_attr_idx", "label", "used")
_ROUTED_EXAMPLE_COLUMNS = ("path", "used", "features", "label", "n")


class ResumableTraining:
    """Trains trees one level at a time, committing each level to a checkpoint directory.

    Each level evaluates splits for all open nodes and saves those nodes with their children. The
    current trees are therefore the closed nodes of all levels plus the open nodes of the latest.
    An uncommitted level is recomputed on resume.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str] = ()
    ) -> None:
        self._levels = AppendTable(spark, path)
        self._schema = schema
        self._keys = keys

    def begin(self, nodes: DataFrame) -> None:
        """Save the initial trees, unless a checkpoint already exists."""
        initial_nodes = with_used_attributes(nodes, self._schema, self._keys)
        self._levels.append(
            "start", initial_nodes.select(*self._keys, *_CHECKPOINT_COLUMNS)
        )

    def levels_done(self) -> int:
        """Return the number of levels committed since `begin`."""
        return len(self._levels.batches()) - 1

    def nodes(self) -> DataFrame:
        """Return the tree nodes as of the latest checkpoint."""
        return self._levels.read().filter("kind <> 'open'").union(self._frontier())

    def run(self, examples: DataFrame, max_levels: int | None = None) -> bool:
        """Resume training from the latest checkpoint, for at most ``max_levels`` levels if given.

        Returns whether training is complete.
        """
        frontier = self._frontier()
        if frontier.isEmpty():
            return True
        routed_df = frontier_rows(examples, self.nodes(), self._schema, self._keys)
        # The number of attributes bounds the remaining depth of any node.
        for _ in range(self._schema.width if max_levels is None else max_levels):
            checkpointed_df = checkpointed(
                routed_df.select(*self._keys, *_ROUTED_EXAMPLE_COLUMNS)
            )
            level = self._commit(self._next_level(frontier, checkpointed_df))
            if not level.measures["n_open"]:
                return True
            splits = level.narrowed("split_attr_idx", where="kind = 'inner'")
            routed_df = level.narrowed(where="kind = 'open'").join(
                route_to_children(splits.join(checkpointed_df))
            )
            frontier = level.table.filter("kind = 'open'")
        return False

    def _frontier(self) -> DataFrame:
        return self._levels.read_newest().filter("kind = 'open'")

    def _next_level(self, frontier: DataFrame, routed_df: DataFrame) -> DataFrame:
        """Return the evaluated frontier and its children. Only splittable children stay open."""
        schema = self._schema
        node_key = [*self._keys, "path"]
        open_nodes = frontier.select(*node_key, "used")
        counts = build_contingency_table(routed_df, node_key)
        decisions = decide_splits(
            open_nodes, counts, self._keys, node_cells=schema.node_cells
        )
        is_terminal = f"kind = 'open' AND (n_classes < 2 OR depth = {schema.width})"
        return derive(
            expand(decisions, schema, self._keys, with_parents=True),
            kind=f"if({is_terminal}, 'leaf', kind)",
        ).select(*self._keys, *_CHECKPOINT_COLUMNS)

    def _commit(self, level_nodes: DataFrame) -> Lookup:
        batch_id = f"level-{self.levels_done() + 1}"

        def append_and_reload(df: DataFrame) -> DataFrame:
            self._levels.append(batch_id, df)
            return self._levels.read_newest()

        return Lookup.of(
            level_nodes,
            [*self._keys, "path"],
            append_and_reload,
            n_open="count_if(kind = 'open')",
        )
