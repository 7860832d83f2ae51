"""Tests for the utilities that distribute large or skewed inputs across tasks."""

from __future__ import annotations

from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tests.support import get_physical_plan, collect_sorted_rows, settings, create_df
from treeframe import Limit
from treeframe.functions.sql import typed_literal, single_row_df
from treeframe.operators.lookup import Lookup
from treeframe.operators.ordering import running_sums
from treeframe.operators.staging import repartition_by_keys, release, written
from treeframe.session import get_shared_folder
from treeframe.sources.tables import save_table

NO_BROADCAST = {
    Limit.BROADCAST_BYTES.setting: 0,
    Limit.GROUP_ROWS.setting: 100,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have null keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    return spark.range(0, 6_000, numPartitions=8).selectExpr(key_expr)


@pytest.fixture(scope="module")
def names(spark):
    return spark.range(400).selectExpr("id AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, names, how):
    with settings(spark, NO_BROADCAST):
        joined_df = Lookup.of(names, ["key"]).join(skewed, how)
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed.join(names, "key", how)
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_input_is_joined_without_sort(spark, skewed, names, how):
    with settings(spark, {**NO_BROADCAST, Limit.TASK_ROWS.setting: 1_000}):
        joined_df = Lookup.of(names, ["key"]).join(skewed, how)
        assert "Sort" not in get_physical_plan(
            joined_df
        ) and "BuildLeft" not in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed.join(names, "key", how)
        )


def test_hash_join_partition_count_scales_with_lookup_size(spark, skewed, names):
    lookup = Lookup(names, ["key"], 20 * Limit.TASK_BYTES.of(spark))
    with settings(spark, {**NO_BROADCAST, Limit.TASK_ROWS.setting: 1_000}):
        assert lookup.join(skewed).rdd.getNumPartitions() == 20


@pytest.mark.parametrize(
    ("task_rows", "session_tasks", "table_tasks", "expected"),
    [
        (20, 8, 1, 200),
        (4, 200, 1, 200),
        (3, 8, 1, 2_000),
        (20, 250, 1, 300),
        (20, 8, 220, 220),
    ],
)
def test_join_stays_within_shuffle_bypass_threshold_unless_more_partitions_are_needed(
    spark, skewed, names, task_rows, session_tasks, table_tasks, expected
):
    lookup = Lookup(names, ["key"], table_tasks * Limit.TASK_BYTES.of(spark))
    partition_conf = {
        Limit.TASK_ROWS.setting: task_rows,
        "spark.sql.shuffle.partitions": session_tasks,
    }
    with settings(spark, {**NO_BROADCAST, **partition_conf}):
        assert lookup.join(skewed).rdd.getNumPartitions() == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sort_merge_join_partition_count_scales_with_lookup_size(spark, names, how):
    lookup = Lookup(names, ["key"], 20 * Limit.TASK_BYTES.of(spark))
    df = spark.range(1_000).selectExpr("nullif(id DIV 2, 3) AS key")
    with settings(spark, NO_BROADCAST):
        joined_df = lookup.join(df, how, few_per_key=True)
        assert joined_df.rdd.getNumPartitions() == 20
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(names, "key", how)
        )


@pytest.mark.parametrize(
    ("n_rows", "expected"), [(1_000, 100), (3_000, 200), (20_000, 2_000)]
)
def test_repartition_stays_within_shuffle_bypass_threshold_unless_more_partitions_are_needed(
    spark, n_rows, expected
):
    with settings(spark, {**NO_BROADCAST, Limit.TASK_ROWS.setting: 10}):
        assert (
            repartition_by_keys(spark.range(n_rows), ["id"]).rdd.getNumPartitions()
            == expected
        )


def test_salted_join_distributes_hot_and_null_keys(spark, skewed, names):
    with settings(spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": 64}):
        joined_df = Lookup.of(names, ["key"]).join(skewed, "left")
        partition_sizes_df = (
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert max(count for _, count in partition_sizes_df.collect()) < 6_000 / 6


def test_lookup_is_broadcast_only_within_size_limit(spark, names):
    lookup = Lookup.of(names, ["key"])
    assert lookup.fits_broadcast
    with settings(spark, {Limit.BROADCAST_BYTES.setting: lookup.size_bytes - 1}):
        assert not lookup.fits_broadcast


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums(spark, any_scale, keys):
    groups = {None: range(30), "hot": range(30, 400), "lone": range(400, 401)}
    rows = [
        (key, position) for key, positions in groups.items() for position in positions
    ]
    df = create_df(spark, rows[::-1], "key string, at int")
    partitions = groups.values() if keys else [range(401)]
    expected = [
        pair
        for partition in partitions
        for pair in zip(partition, accumulate(partition))
    ]
    sums_df = running_sums(df, keys, ["at"], {"so_far": "at"})
    assert collect_sorted_rows(sums_df, "at", "so_far") == expected


def test_release_deletes_only_staged_table_files(spark, tmp_path):
    source_df = save_table(spark.range(3), str(tmp_path / "given"))
    staged_df = written(source_df)
    other_staged_df = written(source_df)
    files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
    release(source_df, other_staged_df.filter("id > 0"), staged_df, staged_df)
    assert files and not any(file.exists() for file in files)
    assert (
        collect_sorted_rows(source_df)
        == collect_sorted_rows(other_staged_df)
        == [(0,), (1,), (2,)]
    )


def create_stub_session(master, conf):
    context = Mock(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(create_stub_session("yarn", {}))
    session = create_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_local_session_falls_back_to_temp_checkpoint_dir():
    session = create_stub_session("local[2]", {})
    checkpoint_dir = get_shared_folder(session)
    assert Path(checkpoint_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_typed_literal_preserves_special_characters(spark):
    values = [
        "",
        "it's",
        '"',
        "\\",
        "\\u0041",
        "\\n",
        "\n\t\0",
        "${env:HOME}",
        "%_/*",
        "𝒵",
        None,
    ]
    assert (
        single_row_df(spark)
        .selectExpr(typed_literal(values, "array<string>"))
        .first()[0]
        == values
    )
