"""Read landing directories as streams and start streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from treeframe.session import get_shuffle_partitions
from treeframe.sources.tables import TABLE_SCHEMAS

# Keyword arguments for DataStreamWriter.trigger, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# Process a backlog in bounded micro-batches, which also limits the data per key in a task.
MAX_FILES_PER_TRIGGER = 1_000

# Duplicates and late rows can arrive at any time, so state never expires and must be off-heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream the Parquet files under ``path`` using the declared schema of ``table_name``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(path)
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream the text files under ``path`` as ``file_name`` and ``line`` columns."""
    lines_df = _create_stream_reader(spark, files_per_batch).text(path)
    return lines_df.selectExpr("_metadata.file_name", "value AS line")


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[str, DataFrame], None],
    folder: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch's name and rows. Names are stable across replays."""
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: handler(f"batch-{batch_id}", df)
    )
    return _start_query(stream_df.sparkSession, writer, folder, trigger)


def start_parquet_append(
    stream_df: DataFrame, path: str, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Append each row exactly once to the Parquet table at ``path``."""
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return _start_query(stream_df.sparkSession, writer, folder, trigger)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, trigger: Trigger
) -> StreamingQuery:
    # A query copies the session config on start, so the caller's config can be restored afterwards.
    defaults = {
        **STATE_STORE_CONFIG,
        "spark.sql.shuffle.partitions": get_shuffle_partitions(spark),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        return (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
