"""Staging of intermediate tables in the shared folder, where they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from treeframe.functions.sql import Sql, comma_separated, quoted
from treeframe.session import (
    Limit,
    new_run_folder,
    get_shared_folder,
    estimate_bypass_partitions,
)
from treeframe.sources.folders import Folder

Store = Callable[[DataFrame], DataFrame]

_NARROW_PLAN_NODES = frozenset({"Project", "Filter", "Generate", "Union"})
_SMALL_ROW_GROUPS = {"parquet.block.size": 2**21, "parquet.page.size.row.check.min": 2}
_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def checkpointed(table: DataFrame) -> DataFrame:
    """Checkpoint the table to compute it once and truncate its lineage."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def written(
    table: DataFrame, partition_by: str | None = None, long_rows: bool = False
) -> DataFrame:
    """Materialize the table by writing it to Parquet and reading it back.

    Use this instead of `checkpointed` when a loop joins a table back to its own source. A
    checkpoint inherits its plan's size estimate. Joins multiply these estimates, so their digit
    count doubles with each iteration until planning stalls, whereas files report their actual
    size. The scratch folder is deleted on `release`, or otherwise when the application exits.

    Spark reads batches of thousands of rows, but a batch never spans row groups. Set ``long_rows``
    to write small row groups when rows are large, such as those holding a large array.
    """
    spark = table.sparkSession
    path = new_run_folder(spark, "step")
    writer = table.write.options(**(_SMALL_ROW_GROUPS if long_rows else {}))
    writer.parquet(path, partitionBy=partition_by)
    staged_df = spark.read.schema(table.schema).parquet(path)
    _SCRATCH_FOLDERS[staged_df] = Folder(spark, path)
    _SCRATCH_FOLDERS[staged_df].release_on_exit()
    return staged_df


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by `written`; they must not be read afterwards.

    Any other table is ignored, including one derived from a staged table.
    """
    for table in tables:
        if table in _SCRATCH_FOLDERS:
            _SCRATCH_FOLDERS.pop(table).release()


def materialize_if_expensive(table: DataFrame) -> DataFrame:
    """Checkpoint the table if reading it twice would repeat a join, a shuffle or Python code."""

    def is_narrow_plan(plan: Any) -> bool:
        children = [
            plan.children().apply(index) for index in range(plan.children().size())
        ]
        return (
            not children
            or plan.nodeName() in _NARROW_PLAN_NODES
            and all(map(is_narrow_plan, children))
        )

    return (
        table
        if is_narrow_plan(table._jdf.queryExecution().optimizedPlan())
        else checkpointed(table)
    )


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a small table across all cores, since its input splits would leave some idle."""
    spark = table.sparkSession
    size_bytes = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    is_small = size_bytes <= Limit.BROADCAST_BYTES.of(spark)
    return (
        table.repartition(spark.sparkContext.defaultParallelism) if is_small else table
    )


def repartition_by_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` if needed to bound the task size of a subsequent group-by.

    Expects a materialized table with few rows per key.
    """
    spark, n_rows = table.sparkSession, table.count()
    if n_rows <= Limit.TASK_ROWS.of(spark):
        return table
    return table.repartition(
        estimate_bypass_partitions(spark, n_rows), *map(quoted, keys)
    )


def materialize_with_metrics(
    table: DataFrame, materialize: Store = checkpointed, /, **aggregates: Sql
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the table and evaluate the named aggregates in the same pass."""
    observation = Observation()
    metrics = (
        expr(f"{expression} AS {name}") for name, expression in aggregates.items()
    )
    return materialize(table.observe(observation, *metrics)), observation.get


def estimate_row_bytes(columns: Sequence[str]) -> Sql:
    """Return SQL estimating row size in bytes: the columns' string length plus a word for each."""
    row_string = f"CAST(struct({comma_separated(map(quoted, columns))}) AS string)"
    return f"(octet_length({row_string}) + {8 * (len(columns) + 1)})"
