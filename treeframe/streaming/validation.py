"""Streaming validation of data lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from treeframe.functions.sql import (
    aggregate,
    derive,
    comma_separated,
    over,
    quoted,
    total,
)
from treeframe.operators.schema import Schemas
from treeframe.operators.staging import checkpointed, release, written
from treeframe.operators.validation import validate_lines
from treeframe.session import Limit, run_concurrently, estimate_partitions
from treeframe.sources.batches import AppendTable
from treeframe.streaming.runtime import AVAILABLE_NOW, Trigger, start_foreach_batch

# Each line maps to one bit in a 64-bit bitmap, keyed by file and block.
_BLOCK_KEYS = ["file_id", "_block"]
_BITMAP_COLUMNS = {
    "_block": "shiftright(line_no, 6)",
    "_bits": "shiftleft(1L, int(coalesce(line_no & 63, 0)))",
}
_VALIDATION_AGGREGATES = {
    "n_lines": total("n"),
    "n_valid": total("n", "rejected IS NULL"),
    "n_invalid": total("n", "sound AND rejected IS NOT NULL"),
    "n_unchecked": total("n", "sound IS NOT TRUE"),
}


class LineQualityMonitor:
    """Tracks daily validation counts per dataset and writes rejected lines to ``quarantine``.

    Redelivered lines are counted once, and late lines are counted under their event date. Since a
    duplicate may arrive at any time, every line is tracked indefinitely in a per-file bitmap.
    """

    def __init__(self, spark: SparkSession, folder: str, schemas: Schemas) -> None:
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")
        self._tallies = AppendTable(spark, f"{folder}/tallies")
        self._seen = AppendTable(spark, f"{folder}/seen")
        self._folder = folder
        self._schemas = schemas

    def start(
        self, lines: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start validating a stream of ``dataset_id, file_id, line_no, written_at, line``."""
        return start_foreach_batch(lines, self._take, self._folder, trigger)

    def daily(self) -> DataFrame:
        """Return valid, invalid and unchecked (no header) line counts per dataset and ``day``."""
        sum_exprs = {name: f"sum({name})" for name in _VALIDATION_AGGREGATES}
        return aggregate(
            self._tallies.read(), [*self._schemas.keys, "day"], **sum_exprs
        )

    def compact(self) -> None:
        """Compact the small files from previous batches. Call only while the query is stopped."""
        self._tallies.compact()
        self.quarantine.compact()
        self._seen.compact()

    def _take(self, batch_id: str, batch_df: DataFrame) -> None:
        if batch_id in self._seen:
            return
        lines = written(self._first_deliveries(batch_df))
        self._tally(batch_id, lines)
        # Write the deduplication state last, so a replay after a crash sees the same lines as new.
        self._seen.append(
            batch_id,
            aggregate(
                derive(lines, **_BITMAP_COLUMNS), _BLOCK_KEYS, _bits="bit_or(_bits)"
            ),
        )
        release(lines)

    def _first_deliveries(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate lines within this batch and against the bitmaps of earlier batches."""
        n_rows, min_file_id, max_file_id = batch_df.selectExpr(
            "count(*)", "min(file_id)", "max(file_id)"
        ).first()
        with_bits = derive(batch_df, **_BITMAP_COLUMNS, _arrives="true")
        if self._seen.batches():
            file_id = col("file_id")
            seen_bitmaps = self._seen.read().filter(
                file_id.between(min_file_id, max_file_id) | file_id.isNull()
            )
            with_bits = with_bits.unionByName(
                derive(seen_bitmaps, _arrives="false"), allowMissingColumns=True
            )
        preceding_window = over(
            _BLOCK_KEYS, "_arrives", "UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        if n_rows > Limit.TASK_ROWS.of(batch_df.sparkSession):
            with_bits = with_bits.repartition(
                estimate_partitions(batch_df.sparkSession, n_rows), *_BLOCK_KEYS
            )
        with_seen_bits = derive(
            with_bits, _taken=f"coalesce(bit_or(_bits) {preceding_window}, 0)"
        )
        new_lines = with_seen_bits.filter("_arrives AND (_taken & _bits) = 0")
        return new_lines.select(*map(quoted, batch_df.columns))

    def _tally(self, batch_id: str, lines: DataFrame) -> None:
        group_keys = [*self._schemas.keys, "day"]
        quarantine_fields = comma_separated(
            map(quoted, [*lines.columns, "status", "bad_idx"])
        )
        validated = derive(
            validate_lines(lines, self._schemas),
            day="date(written_at)",
            rejected=f"if(valid, NULL, struct({quarantine_fields}))",
        )
        # Checkpoint so that validation runs once rather than once per output table.
        counts = checkpointed(
            aggregate(validated, [*group_keys, "sound", "rejected"], n="count(*)")
        )
        rejected = counts.filter("rejected IS NOT NULL").select("rejected.*")
        run_concurrently(
            lines.sparkSession,
            lambda: self.quarantine.append(batch_id, rejected),
            lambda: self._tallies.append(
                batch_id, aggregate(counts, group_keys, **_VALIDATION_AGGREGATES)
            ),
        )
