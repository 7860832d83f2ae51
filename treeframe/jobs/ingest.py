"""Ingest raw data lines once so that training does not have to reparse the text."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from treeframe.functions.sql import aggregate, literal
from treeframe.operators.gathering import KeyPartitioning
from treeframe.operators.schema import Schemas
from treeframe.operators.staging import release, materialize_if_expensive, written
from treeframe.operators.validation import ATTRIBUTE_TEXT, validate_lines
from treeframe.session import run_concurrently
from treeframe.sources.batches import AppendTable

LINE_KEY = ["file_id", "line_no"]


class ExampleStore:
    """Tables of validated examples and quarantined lines, with each line stored exactly once.

    Examples include ``features`` and ``label``, so they are ready for aggregation and training.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.examples = AppendTable(spark, f"{path}/examples")
        self.quarantine = AppendTable(spark, f"{path}/quarantine")

    def load(self, lines: DataFrame, schemas: Schemas) -> None:
        """Validate and append the lines that are not already in either table.

        Idempotent: repeating, overlapping or retrying a load appends only the missing lines.
        """
        lineage_cols = [*LINE_KEY, *schemas.keys]
        new_lines = self._unseen(lines.select(*schemas.keys, *LINE_KEY, "line"))
        # Write both tables from one materialized result so the lines are shuffled only once.
        validated_df = written(
            _deduplicate_and_validate(
                materialize_if_expensive(new_lines), schemas
            ).selectExpr(
                *lineage_cols,
                "valid",
                "features",
                f"{ATTRIBUTE_TEXT} AS feature_text",
                "label",
                "if(valid, NULL, line) AS line",
                "status",
                "bad_idx",
            )
        )
        valid_df = validated_df.filter("valid").select(
            *lineage_cols, "features", "feature_text", "label"
        )
        rejected_df = validated_df.filter("NOT valid").select(
            *lineage_cols, "line", "status", "bad_idx"
        )
        if _has_duplicate_headers(schemas):
            rejected_df = rejected_df.distinct()
        batch_id = uuid.uuid4().hex
        run_concurrently(
            lines.sparkSession,
            lambda: self.examples.append(batch_id, valid_df),
            lambda: self.quarantine.append(batch_id, rejected_df),
        )
        release(validated_df)

    def outcomes(self) -> DataFrame:
        """Return the union of both tables. ``status`` is ``loaded`` or the quarantine reason."""
        loaded_df = self.examples.read().selectExpr("*", "'loaded' AS status")
        return loaded_df.unionByName(self.quarantine.read(), allowMissingColumns=True)

    def _unseen(self, lines: DataFrame) -> DataFrame:
        existing_tables = [
            table for table in (self.examples, self.quarantine) if table.batches()
        ]
        if not existing_tables:
            return lines
        # Filter on the file_id range so Parquet statistics can skip files that cannot match.
        min_id, max_id = map(
            literal, lines.selectExpr("min(file_id)", "max(file_id)").first()
        )
        # Deduplicate first to avoid skew: all copies of a line would land in the same join task.
        lines = lines.distinct()
        for table in existing_tables:
            existing_df = table.read().filter(f"file_id BETWEEN {min_id} AND {max_id}")
            lines = lines.join(existing_df, LINE_KEY, "left_anti")
        return lines


def _deduplicate_and_validate(lines: DataFrame, schemas: Schemas) -> DataFrame:
    """Deduplicate lines and run `validate_lines`, sharing one shuffle with the header join.

    Lines of skewed datasets are spread across all tasks, and their few headers are broadcast.
    """
    # Deduplication holds each line in two hash tables within a task.
    partitioning = KeyPartitioning(lines, schemas.keys, "2 * count(*)")
    partitioned_df = partitioning.gather(partitioning.ordinary(lines))
    validated_df = validate_lines(
        partitioned_df.distinct(), schemas.beside(partitioning)
    )
    if not partitioning.has_busy_keys:
        return validated_df
    skewed_schemas = Schemas(partitioning.busy(schemas.headers), schemas.keys)
    return validated_df.unionByName(
        validate_lines(partitioning.busy(lines).distinct(), skewed_schemas)
    )


def _has_duplicate_headers(schemas: Schemas) -> bool:
    """Return whether any dataset has multiple headers, which would duplicate rejected lines."""
    return (
        not aggregate(schemas.headers, schemas.keys, n="count(*)")
        .filter("n > 1")
        .isEmpty()
    )
