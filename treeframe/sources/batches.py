"""Partitioned Parquet tables with atomic, idempotent writes of named batches.

Each batch is written to its own partition and then committed with an empty marker file::

    counts/_batch=0000000007.batch-7.3f9a.../week_start=2025-03-03/part-00000-....parquet
    counts/_done/0000000007.batch-7.3f9a...

Readers scan only committed partitions, so partial writes are never visible, and a replayed batch
is detected by name. Nothing is overwritten or deleted. Concurrent writers to the same table are
not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from treeframe.functions.sql import quoted
from treeframe.operators.staging import repartition_by_keys
from treeframe.sources.folders import Folder

_BATCH_NAME = re.compile(r"[^\W_][\w-]*")
# Reserved name for compaction output. It cannot collide with a valid batch name.
_COMPACTED = "_compacted"


class _BatchTable:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._markers = Folder(spark, f"{path}/_done")
        self._schema: StructType | None = None

    def __contains__(self, batch_name: str) -> bool:
        if not _BATCH_NAME.fullmatch(batch_name):
            raise ValueError(
                f"A batch name is a letter or digit, then those, _ or -: {batch_name!r}"
            )
        return batch_name in self.batches()

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [
            name
            for name in map(_parse_batch_name, self._markers.names())
            if name != _COMPACTED
        ]

    def _store(
        self, df: DataFrame, batch_name: str, partition_by: str | None = None
    ) -> None:
        # The UUID keeps a retry from colliding with files left by a failed attempt.
        marker = f"{len(self._markers.names()):010d}.{batch_name}.{uuid.uuid4().hex}"
        df.write.parquet(self._folder_of(marker), partitionBy=partition_by)
        self._markers.create_marker(marker)
        self._schema = df.schema

    def _scan(self, markers: Sequence[str]) -> DataFrame:
        if not markers:
            raise FileNotFoundError(f"No batch has been written to {self._path}")
        folders = [self._folder_of(marker) for marker in markers]
        self._schema = self._schema or self._stored_schema(folders[-1])
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*folders).select(*map(quoted, self._schema.names))

    def _stored_schema(self, folder: str) -> StructType:
        return self._spark.read.parquet(folder).schema

    def _folder_of(self, marker: str) -> str:
        return f"{self._path}/_batch={marker}"


class AppendTable(_BatchTable):
    """An append-only table in which each batch writes only its own rows.

    ``merge_fn`` merges rows that share a key across batches, for example by summing counts. It is
    applied on read and during compaction. Each batch is further partitioned by the
    ``partition_by`` column, which enables partition pruning for filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: str | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._combine = merge_fn
        self._partition_by = partition_by

    def append(self, batch_name: str, df: DataFrame) -> None:
        """Append ``df``, which must be pre-merged by key, unless the batch is already committed."""
        if batch_name not in self:
            self._add(df, batch_name)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches, merged by ``merge_fn`` if one is set."""
        active_markers = self._current()
        df = self._scan(active_markers)
        return self._combine(df) if self._combine and len(active_markers) > 1 else df

    def read_newest(self) -> DataFrame:
        """Return the rows of the latest committed batch."""
        markers = [
            marker
            for marker in self._markers.names()
            if _parse_batch_name(marker) != _COMPACTED
        ]
        return self._scan(markers[-1:])

    def compact(self, keys: Sequence[str] = ()) -> None:
        """Compact all rows into a single batch partition that supersedes the earlier ones.

        If the grouping ``keys`` of ``merge_fn`` are given, a large table is first repartitioned
        evenly by them. Keys are unique within a batch, so map-side aggregation would save little.
        """
        active_markers = self._current()
        if len(active_markers) > 1:
            df = (
                repartition_by_keys(self._scan(active_markers), keys)
                if keys
                else self._scan(active_markers)
            )
            self._add(self._combine(df) if self._combine else df, _COMPACTED)

    def _add(self, df: DataFrame, batch_name: str) -> None:
        if self._partition_by is not None:
            if not self.batches():
                # Store the schema separately: a partitioned write loses the partition column's
                # type and produces no data files for empty input.
                df.limit(0).write.parquet(f"{self._path}/_columns", mode="append")
            df = df.hint("rebalance", self._partition_by)
        self._store(df, batch_name, self._partition_by)

    def _current(self) -> list[str]:
        markers = self._markers.names()
        compaction_indexes = (
            i
            for i, marker in enumerate(markers)
            if _parse_batch_name(marker) == _COMPACTED
        )
        return markers[max(compaction_indexes, default=0) :]

    def _stored_schema(self, folder: str) -> StructType:
        schema_path = f"{self._path}/_columns/*.parquet"
        return super()._stored_schema(schema_path if self._partition_by else folder)


class SnapshotTable(_BatchTable):
    """A table where each batch writes a full snapshot. Readers of older ones are unaffected."""

    def update(
        self, batch_name: str, update_fn: Callable[[DataFrame | None], DataFrame]
    ) -> None:
        """Write the result of ``update_fn`` as a snapshot, unless the batch is already committed.

        ``update_fn`` receives the current snapshot, or None for the first batch.
        """
        if batch_name not in self:
            self._store(update_fn(self.read() if self.batches() else None), batch_name)

    def read(self) -> DataFrame:
        """Return the latest snapshot."""
        return self._scan(self._markers.names()[-1:])


def _parse_batch_name(marker: str) -> str:
    return marker.split(".")[1]
