"""Spark session defaults, the shared directory, and size thresholds for plan selection."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from enum import Enum
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Encoded examples compress so well that even a 1 MB partition makes a long-running task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    # Generated code is reused across tree levels and batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The arrays derived from a batch of text are roughly 20x the size of the batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(3 * 2**20),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Maximum multiple of the target rows per task allowed to stay within the shuffle bypass threshold.
BYPASS_MAX_LOAD_FACTOR = 8


class Limit(Enum):
    """A size threshold above which an operator switches to a more distributed plan.

    Limits never affect results. Each can be overridden through its ``setting`` Spark config key.
    """

    # Maximum size of a broadcast lookup table; larger tables use a salted shuffle join.
    BROADCAST_BYTES = ("spark.treeframe.broadcastBytes", 32 * 2**20)
    # Maximum rows per key that a single task sorts or joins; larger groups are split.
    GROUP_ROWS = ("spark.treeframe.groupRows", 500_000)
    # Target rows per task for a shuffle whose size is known in advance.
    TASK_ROWS = ("spark.treeframe.taskRows", 500_000)
    # Target in-memory bytes per task for a lookup table that is too large to broadcast.
    TASK_BYTES = ("spark.treeframe.taskBytes", 16 * 2**20)
    # Maximum attribute values under a node for its subtree to be built in a single task.
    TASK_CELLS = ("spark.treeframe.taskCells", 16_000_000)
    # Maximum tree nodes packed into one row or one window partition.
    BLOCK_NODES = ("spark.treeframe.blockNodes", 150_000)
    # Maximum domain values inlined as plan literals; higher-cardinality columns use a join.
    LISTED_VALUES = ("spark.treeframe.listedValues", 1_000)

    def __init__(self, setting: str, default: int) -> None:
        self.setting = setting
        self.default = default

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("treeframe")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if unset."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def estimate_partitions(
    spark: SparkSession, size: int, task_limit: Limit = Limit.TASK_ROWS
) -> int:
    """Return `get_shuffle_partitions`, raised to keep ``size`` per task within ``task_limit``."""
    return max(
        get_shuffle_partitions(spark), math.ceil(size / max(task_limit.of(spark), 1))
    )


def estimate_bypass_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return `estimate_partitions`, capped at the shuffle bypass threshold where practical.

    Up to Spark's bypass merge threshold, a shuffle writes rows directly to files. Above it, each
    map task buffers its entire decompressed input split. Somewhat longer tasks are cheaper than
    that buffering. The result is never below the session's shuffle partition count.
    """
    n_partitions = estimate_partitions(spark, n_rows)
    threshold = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    if (
        get_shuffle_partitions(spark) <= threshold
        and n_partitions <= BYPASS_MAX_LOAD_FACTOR * threshold
    ):
        return min(n_partitions, threshold)
    return n_partitions


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="treeframe-")
    if checkpoint_dir is None or urlparse(folder).path not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory for the output of one run."""
    return f"{get_shared_folder(spark)}/treeframe/{name}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
