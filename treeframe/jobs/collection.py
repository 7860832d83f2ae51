"""Batch training and incremental retraining for multiple datasets, each with its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treeframe.functions.sql import Sql, aggregate, derive
from treeframe.operators.examples import aggregate_examples, split_valid_and_rejected
from treeframe.operators.growth import grow
from treeframe.operators.lookup import Lookup
from treeframe.operators.rendering import report_lines
from treeframe.operators.schema import Schemas
from treeframe.operators.trees import complete_trees
from treeframe.operators.validation import validate_lines
from treeframe.session import run_concurrently
from treeframe.sources.batches import AppendTable
from treeframe.sources.tables import save_table


def train_collection(
    lines_df: DataFrame, schemas: Schemas, output_path: str
) -> DataFrame:
    """Train a tree for every dataset with a valid header, and return the saved node table.

    Writes four tables under ``output_path``: ``nodes``; ``reports``, each tree's numbered lines;
    ``quarantine``, the rejected lines; and ``skipped``, the datasets whose header is
    missing or invalid.
    """
    keys = schemas.keys
    validation_result = split_valid_and_rejected(
        validate_lines(lines_df, schemas), keys, lines_df.drop(*keys).columns
    )

    def train_and_save_trees() -> DataFrame:
        trees_df = grow(
            validation_result.examples, keys, wanted=schemas.headers.filter("sound")
        )
        nodes_df = save_table(complete_trees(trees_df, schemas), f"{output_path}/nodes")
        save_table(report_lines(nodes_df, keys), f"{output_path}/reports")
        return nodes_df

    def save_rejections() -> None:
        quarantine_df = save_table(
            validation_result.rejected, f"{output_path}/quarantine"
        )
        missing_headers_df = (
            quarantine_df.filter("status = 'no_header'")
            .select(*keys, "status")
            .distinct()
        )
        invalid_headers_df = derive(
            schemas.headers.filter("NOT sound").select(*keys), status="'bad_header'"
        )
        save_table(
            missing_headers_df.union(invalid_headers_df), f"{output_path}/skipped"
        )

    return run_concurrently(
        lines_df.sparkSession, train_and_save_trees, save_rejections
    )[0]


class TreeStore:
    """Store of one current tree per dataset, retrained only when the dataset has new valid lines.

    Each run appends only the trees it trained, in one commit, and a dataset's current tree comes
    from its latest run. Trees are replaced atomically, and unchanged trees are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, schemas: Schemas) -> None:
        self._runs = AppendTable(spark, path)
        self._schemas = schemas

    def retrain(
        self, run_no: int, lines_df: DataFrame, is_new: Sql | None = None
    ) -> None:
        """Retrain each dataset that has a valid line matching ``is_new``, using its full history.

        If ``is_new`` is omitted, every dataset is trained. Idempotent for a given ``run_no``.
        """
        batch_id = f"run-{run_no}"
        if batch_id in self._runs:
            return
        schemas, keys = self._schemas, self._schemas.keys
        if is_new is not None:
            # Keep only the changed datasets' headers so one join both filters and validates lines.
            new_lines_df = validate_lines(lines_df.filter(is_new), schemas).filter(
                "valid"
            )
            changed_keys_df = new_lines_df.select(*keys).distinct()
            schemas = Schemas(
                schemas.headers.join(changed_keys_df, keys, "left_semi"), keys
            )
        examples_df = aggregate_examples(
            validate_lines(lines_df, schemas).filter("sound AND valid"), keys
        )
        nodes_df = complete_trees(grow(examples_df, keys), schemas)
        self._runs.append(batch_id, derive(nodes_df, run_no=str(run_no)))

    def nodes(self) -> DataFrame:
        """Return the nodes of each dataset's latest tree, with the ``run_no`` that wrote it."""
        keys = self._schemas.keys
        history_df = self._runs.read()
        latest_runs_df = aggregate(
            history_df.filter("depth = 0"), keys, run_no="max(run_no)"
        )
        return Lookup.of(latest_runs_df, [*keys, "run_no"]).join(
            history_df, "left_semi"
        )
