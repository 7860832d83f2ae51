"""Task count scales with row count, while task size and per-row work stay bounded."""

from __future__ import annotations

import re
from itertools import product

import pytest

from tests import brute_force
from tests.support import (
    get_physical_plan,
    recorded_plans,
    collect_sorted_rows,
    settings,
    create_df,
)
from treeframe import Limit
from treeframe.jobs.report_archive import verify_reports
from treeframe.jobs.stores import CountStore
from treeframe.operators.examples import aggregate_examples
from treeframe.operators.growth import grow
from treeframe.operators.schema import Schemas
from treeframe.operators.slices import weak_slices
from treeframe.plans import datasets
from treeframe.sources.headers import parse_headers


def create_schemas(spark, headers):
    files_df = create_df(
        spark, enumerate(headers), "dataset_id bigint, file_text string"
    )
    return Schemas(parse_headers(files_df))


def create_report_archive(spark, body):
    """Create an archive containing one synthetic report for dataset 0."""
    text = "\n".join(["Elapsed time: 1", "---new tree---", *body, "---end tree---"])
    return create_df(
        spark, [(1, 0, text)], "report_id bigint, dataset_id bigint, file_text string"
    )


@pytest.mark.parametrize("group_rows", [Limit.GROUP_ROWS.default, 20])
def test_weak_slices_avoids_explode(spark, group_rows):
    cells = product(
        ["x", "y", "", "-", None], ["u", "1:u", "", None], ["s", "t", None], "pq"
    )
    rows = [
        (*cell, cell[1:3] == ("u", "s") or i % 7 == 0) for i, cell in enumerate(cells)
    ] * 2
    df = create_df(spark, rows, "a string, b string, c string, d string, wrong boolean")
    with settings(
        spark, {Limit.GROUP_ROWS.setting: group_rows}
    ), recorded_plans() as plans:
        slices_df = weak_slices(df, "abcd", "wrong", min_rows=4)
    expected = brute_force.find_weak_slices(rows, "abcd", 4)
    assert expected and collect_sorted_rows(slices_df) == expected
    assert not any("explode" in plan for plan in plans)


def test_subtree_partitions_scale_with_example_count(spark):
    features_expr = "transform(sequence(0, 4), at -> int(getbit(id, at))) AS features"
    df = spark.range(320).selectExpr(
        "id DIV 32 AS tree", features_expr, "string(id % 3) AS label"
    )
    examples_df = aggregate_examples(df, ["tree"])
    columns = ("tree", "path", "split_attr_idx", "n", "label")
    with settings(
        spark, {Limit.TASK_CELLS.setting: 100, "spark.sql.shuffle.partitions": 2}
    ):
        nodes_df = grow(examples_df, ["tree"])
        partition_counts = re.findall(
            r"path#\d+, (\d+)\), REPARTITION_BY_NUM", get_physical_plan(nodes_df)
        )
    assert partition_counts == ["16"]
    assert collect_sorted_rows(nodes_df, *columns) == collect_sorted_rows(
        grow(examples_df, ["tree"]), *columns
    )


def test_node_size_estimate_ignores_classes_from_other_datasets(spark):
    schemas = create_schemas(
        spark, [f"a: x, y\nClass values: p{i}, q{i}" for i in range(30)]
    )
    rows = [(i, line) for i in range(30) for line in (f"x,p{i}", f"y,q{i}")]
    lines_df = create_df(spark, rows, "dataset_id bigint, line string")
    with settings(spark, {Limit.GROUP_ROWS.setting: 4}), recorded_plans() as plans:
        verified_df = verify_reports(
            lines_df, create_report_archive(spark, []), schemas
        )
    assert not any("posexplode(features" in plan for plan in plans)
    assert collect_sorted_rows(verified_df) == [(1, "", 2, "q0", 0, "should_split")]


def test_deep_report_codegen_stays_under_jit_method_size_limit(spark, capsys):
    schemas = create_schemas(spark, ["a: x\nClass values: p"])
    lines_df = create_df(spark, [(0, "x,p")], "dataset_id bigint, line string")
    body = ["|----" * depth + "a = x" + " : p" * (depth == 23) for depth in range(24)]
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        verified_df = verify_reports(
            lines_df, create_report_archive(spark, body), schemas
        )
        verified_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )
    assert (
        collect_sorted_rows(verified_df, "n", "finding")
        == [(1, "ok")] + [(1, "should_stop")] * 24
    )


def run_with_shuffled_headers(spark, data_dir, query, n_lines):
    """Return the query's rows, asserting that the header join uses one partition per 100 lines."""
    header = [(1, "header.txt", "a: x, y\nClass values: p, q")]
    files_df = create_df(
        spark, header, "dataset_id bigint, file_name string, file_text string"
    )
    files_df.write.parquet(f"{data_dir}/header_files.parquet")
    spark.range(n_lines).selectExpr(
        "1L AS dataset_id",
        "TIMESTAMP_NTZ '2025-03-03' AS written_at",
        "array('x,p', 'x,p', 'x,q', 'z,p')[id % 4] AS line",
    ).write.parquet(f"{data_dir}/data_lines.parquet")
    limits = {Limit.BROADCAST_BYTES.setting: 0, Limit.TASK_ROWS.setting: 100}
    with settings(spark, limits), recorded_plans() as plans:
        rows = collect_sorted_rows(query(spark, str(data_dir)))
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*_slice#\d+, (\d+)\)", "".join(plans)
    )
    assert partition_counts == [str(n_lines // 100)] * 2
    return rows


@pytest.mark.parametrize("n", [300, 600])
def test_conflicting_examples_uses_fixed_task_size(spark, tmp_path, n):
    rows = run_with_shuffled_headers(
        spark, tmp_path, datasets.conflicting_examples, 4 * n
    )
    assert rows == [(1, "x", 3 * n, 2, "p", n)]


def test_merge_counts_uses_fixed_task_size(spark, tmp_path):
    rows = run_with_shuffled_headers(spark, tmp_path, datasets.merge_counts, 1_200)
    assert rows == [(1, 0, "x", "p", 600, 1), (1, 0, "x", "q", 300, 1)]


def test_branch_totals_uses_fixed_task_size(spark, tmp_path):
    rows = run_with_shuffled_headers(spark, tmp_path, datasets.branch_totals, 1_200)
    assert rows == [(1, 0, 0, "x", 900, 1), (1, 0, 1, "y", 0, 0)]


def test_domain_violations_uses_fixed_task_size(spark, tmp_path):
    rows = run_with_shuffled_headers(spark, tmp_path, datasets.domain_violations, 1_200)
    assert rows == [(1, 0, "z", "a", 300)]


def run_without_sorting_lines(spark, data_dir, query):
    """Return the query's rows and plans, asserting a shuffled hash join built on the headers.

    Dataset 1 is a hot key, 2 is small, 3 has an invalid header and 4 has none. All span two months.
    """
    valid_header = "a: x, y\nClass values: p, q"
    headers = [
        (1, "1.txt", valid_header),
        (2, "2.txt", valid_header),
        (3, "3.txt", "a: x, y"),
    ]
    files_df = create_df(
        spark, headers, "dataset_id bigint, file_name string, file_text string"
    )
    files_df.write.parquet(f"{data_dir}/header_files.parquet")
    spark.range(0, 1_200, numPartitions=8).selectExpr(
        "if(id < 120, 2 + id DIV 40, 1) AS dataset_id",
        "make_timestamp_ntz(2025, int(3 + id DIV 4 % 2), 3, 0, 0, 0) AS written_at",
        "array('x,p', 'x,q', 'z,p', NULL)[id % 4] AS line",
    ).write.parquet(f"{data_dir}/data_lines.parquet")
    limits = {
        Limit.BROADCAST_BYTES.setting: 0,
        Limit.GROUP_ROWS.setting: 100,
        Limit.TASK_ROWS.setting: 100,
    }
    with settings(spark, limits), recorded_plans() as plans:
        rows = collect_sorted_rows(query(spark, str(data_dir)))
    (join,) = re.findall(r"\w+Join \[.*_slice#.*", "".join(plans))
    assert join.startswith("ShuffledHashJoin") and "BuildRight" in join
    return rows, plans


def test_merge_counts_aggregates_in_same_stage_as_header_join(spark, tmp_path):
    rows, plans = run_without_sorting_lines(spark, tmp_path, datasets.merge_counts)
    (count_plan,) = (plan for plan in plans if "ShuffledHashJoin" in plan)
    after_join = count_plan.partition("ShuffledHashJoin")[0]
    assert "HashAggregate" in after_join and "Exchange" not in after_join
    assert rows == [
        (key, 0, "x", label, n, 2) for key, n in [(1, 270), (2, 10)] for label in "pq"
    ]


@pytest.mark.parametrize("n", [600, 1_200])
def test_count_store_compaction_uses_fixed_task_size(spark, tmp_path, n):
    store = CountStore(spark, str(tmp_path))
    for batch_id in ("first", "second"):
        store.add(
            batch_id, spark.range(n).selectExpr("array(id) AS features", "'p' AS label")
        )
    with settings(spark, {Limit.TASK_ROWS.setting: 100}), recorded_plans() as plans:
        store.compact()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", "".join(plans)
    )
    assert partition_counts == [str(2 * n // 100)]
    assert collect_sorted_rows(store.read()) == [
        (0, value, "p", 2, 2) for value in range(n)
    ]


def test_branch_totals_avoids_sorting_lines(spark, tmp_path):
    rows, _ = run_without_sorting_lines(spark, tmp_path, datasets.branch_totals)
    assert rows == [
        (1, 0, 0, "x", 540, 1),
        (1, 0, 1, "y", 0, 0),
        (2, 0, 0, "x", 20, 1),
        (2, 0, 1, "y", 0, 0),
    ]


def test_domain_violations_avoids_sorting_lines(spark, tmp_path):
    rows, _ = run_without_sorting_lines(spark, tmp_path, datasets.domain_violations)
    violations = [(0, None, "a"), (0, "z", "a"), (1, None, None)]
    assert rows == [
        (key, *field, n) for key, n in [(1, 270), (2, 10)] for field in violations
    ]


def run_with_many_counts(spark, data_dir, query, n_datasets, lines_df):
    """Return the query's rows and the partition count of each shuffle keyed by attribute.

    The query runs with a limit of 100 count rows per task.
    """
    spark.range(n_datasets).selectExpr(
        "id AS dataset_id",
        "'header.txt' AS file_name",
        r"'a: x, y\nClass values: p' AS file_text",
    ).write.parquet(f"{data_dir}/header_files.parquet")
    lines_df.write.parquet(f"{data_dir}/data_lines.parquet")
    limits = {
        Limit.BROADCAST_BYTES.setting: 0,
        Limit.GROUP_ROWS.setting: 100,
        Limit.TASK_ROWS.setting: 100,
    }
    with settings(spark, limits), recorded_plans() as plans:
        rows = collect_sorted_rows(query(spark, str(data_dir)))
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*attr_idx#.*, (\d+)\)", "".join(plans)
    )
    return rows, list(map(int, partition_counts))


@pytest.mark.parametrize(("n", "n_tasks"), [(950, 10), (1_950, 20)])
def test_branch_totals_partitions_scale_with_branch_count(spark, tmp_path, n, n_tasks):
    lines_df = spark.range(0, 2 * n, numPartitions=8).selectExpr(
        "if(id % 2 = 0, id DIV 2, 0) AS dataset_id", "'x,p' AS line"
    )
    rows, partition_counts = run_with_many_counts(
        spark, tmp_path, datasets.branch_totals, n, lines_df
    )
    assert rows == [
        (key, 0, *branch)
        for key in range(n)
        for branch in [(0, "x", 1 if key else n + 1, 1), (1, "y", 0, 0)]
    ]
    assert partition_counts == [n_tasks]


@pytest.mark.parametrize(("n", "n_tasks"), [(950, 10), (1_950, 20)])
def test_domain_violations_partitions_scale_with_distinct_values(
    spark, tmp_path, n, n_tasks
):
    # Synthetic data: every other line is null, and the rest each have a distinct undeclared value.
    lines_df = spark.range(0, 2 * n, numPartitions=8).selectExpr(
        "0L AS dataset_id",
        "if(id % 2 = 0, format_string('v%04d,p', id DIV 2), NULL) AS line",
    )
    rows, partition_counts = run_with_many_counts(
        spark, tmp_path, datasets.domain_violations, 1, lines_df
    )
    undeclared = [(0, 0, f"v{i:04d}", "a", 1) for i in range(n)]
    assert rows == [(0, 0, None, "a", n), *undeclared, (0, 1, None, None, n)]
    assert partition_counts == [n_tasks]
