"""Shared test helpers, including DuckDB comparisons and Spark configs with low size limits."""

from __future__ import annotations

import itertools
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from treeframe import Limit
from treeframe.operators import growth
from treeframe.sources.folders import Folder

# Low limits force small tables to use the execution plans intended for very large ones.
CLUSTER_PLAN_SETTINGS = {
    Limit.BROADCAST_BYTES.setting: "0",
    Limit.GROUP_ROWS.setting: "20",
    Limit.TASK_CELLS.setting: "600",
    Limit.BLOCK_NODES.setting: "400",
    Limit.LISTED_VALUES.setting: "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor, such as ``sf0.01``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            row_idx = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(row_idx, 1).to_pylist()} != {expected.slice(row_idx, 1).to_pylist()}"
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = (tuple(row) for row in df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_written_rows(directory: Path) -> int:
    """Count the rows in all Parquet part files under ``directory``, recursively."""
    return sum(
        pq.read_metadata(file).num_rows for file in directory.rglob("part-*.parquet")
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from rows and a DDL schema string (``name type, ...``)."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_string_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Iterable[str]
) -> DataFrame:
    """Create a small DataFrame with only string columns."""
    return create_df(spark, rows, ", ".join(f"`{name}` string" for name in columns))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watched_actions(watch: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``watch`` on each DataFrame before the block writes, checkpoints or collects it."""

    def wrap_action(action: Callable) -> Callable:
        def wrapper(instance, *args, **kwargs):
            watch(instance._df if isinstance(instance, DataFrameWriter) else instance)
            return action(instance, *args, **kwargs)

        return wrapper

    actions = {
        DataFrameWriter: ("parquet", "text"),
        ClassicDataFrame: ("checkpoint", "collect", "toArrow"),
    }
    with ExitStack() as patches:
        for cls, method_names in actions.items():
            for name in method_names:
                patches.enter_context(
                    patch.object(cls, name, wrap_action(getattr(cls, name)))
                )
        yield


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of each DataFrame that the block writes, checkpoints or collects."""
    plans: list[str] = []
    with watched_actions(lambda df: plans.append(get_physical_plan(df))):
        yield plans


@contextmanager
def subtrees_stay_small() -> Iterator[None]:
    """Assert that each subtree built within a single task has at most half of its tree's cells."""
    original_split, calls = growth._split_crowded, []

    def split_and_check(examples, *args):
        levels, remaining_df = original_split(examples, *args)
        assert collect_sorted_rows(levels[0], "path") == [("",)]
        if remaining_df is not None:
            sizes_df = (
                remaining_df.selectExpr("path", "size(features) AS cells")
                .groupBy("path")
                .sum("cells")
            )
            assert all(
                path and cells <= examples.cells / 2
                for path, cells in sizes_df.collect()
            )
        calls.append(examples)
        return levels, remaining_df

    with patch.object(growth, "_split_crowded", split_and_check):
        yield
    assert calls


@contextmanager
def tops_stay_on_spark() -> Iterator[None]:
    """Assert that no subtree built within a single task is rooted in a tree's top two levels."""
    original_finish = growth.finish_subtrees

    def check_and_finish(df, *args):
        assert df.where("NOT contains(path, '.')").isEmpty()
        return original_finish(df, *args)

    with patch.object(growth, "finish_subtrees", check_and_finish):
        yield


def count_files_read(df: DataFrame) -> int:
    """Count the files read by the DataFrame's Parquet scans after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    parquet_scans = (
        node for node in nodes if node.nodeName().startswith("Scan parquet")
    )
    return sum(scan.selectedPartitions().totalNumberOfFiles() for scan in parquet_scans)


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@contextmanager
def crashing_commit(after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits, then inject and expect a crash between batch write and commit."""
    commit_counter = itertools.count()
    original_create_marker = Folder.create_marker

    def create_marker_or_fail(folder: Folder, name: str) -> None:
        if next(commit_counter) >= after:
            raise OSError("simulated crash")
        original_create_marker(folder, name)

    with patch.object(Folder, "create_marker", create_marker_or_fail):
        with pytest.raises(Exception, match="simulated crash"):
            yield
