"""Tests that rows are shuffled by key once for all downstream steps, except for hot keys.

All headers, lines and reports in this module are synthetic test data.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.awkward_tables import copy_tables
from tests.support import (
    assert_same_table,
    get_physical_plan,
    recorded_plans,
    collect_sorted_rows,
    run_sql,
    settings,
    create_df,
)
from treeframe import Limit, Schema
from treeframe.errors import MalformedTreeError
from treeframe.jobs.ingest import ExampleStore
from treeframe.jobs.report_archive import verify_reports
from treeframe.operators.counts import densify
from treeframe.operators.gathering import KeyPartitioning
from treeframe.operators.lookup import Lookup
from treeframe.operators.schema import Schemas
from treeframe.plans import dealers, dealers_sql
from treeframe.sources.headers import parse_headers

HEADER = "a: x, y\nb: u, v\nClass values: p, q"
DOMAINS = [["x", "y"], ["u", "v"], ["p", "q"]]
VALID_LINES = ["x,u,p", "x,u,p", "x,v,q", "y,u,q"]
# Deep enough that the tree traversal is split into two methods.
CHAIN_REPORT = ["|----" * depth + "a = x" + " : p" * (depth == 5) for depth in range(6)]
STUMP_REPORT = ["b = u : p", "b = v : p"]
LINE_COLUMNS = "dataset_id bigint, file_id bigint, line_no bigint, line string"


def get_shuffle_keys(*plans):
    """Return the partitioning columns of each hash shuffle in the physical plans."""
    matches = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", "\n".join(plans))
    return [re.findall(r"(\w+)#", columns) for columns in matches]


def create_schemas(spark, headers):
    files_df = create_df(spark, headers, "dataset_id bigint, file_text string")
    return Schemas(parse_headers(files_df))


def run_verify_reports(spark, lines, reports):
    template = "Elapsed time: 1\n---new tree---\n{}\n---end tree---"
    report_rows = [
        (*ids, body and template.format("\n".join(body))) for *ids, body in reports
    ]
    return verify_reports(
        create_df(spark, lines, "dataset_id bigint, line string"),
        create_df(
            spark, report_rows, "report_id bigint, dataset_id bigint, file_text string"
        ),
        create_schemas(spark, [(key, HEADER) for key in range(20)]),
    )


def test_hot_and_null_keys_are_excluded_from_key_partitioning(spark):
    df = spark.range(3_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    partitioning = KeyPartitioning(df, ["key"], "count(*)")
    assert collect_sorted_rows(partitioning.busy(df).groupBy("key").count()) == [
        (None, 1_000),
        (-1, 1_000),
    ]
    assert collect_sorted_rows(partitioning.ordinary(df)) == [
        (key,) for key in range(1, 3_000, 3)
    ]


@pytest.mark.parametrize(("n_rows", "n_tasks"), [(0, 8), (1_000, 10), (3_000, 30)])
def test_partition_count_scales_with_row_count(spark, n_rows, n_tasks):
    with settings(spark, {Limit.TASK_ROWS.setting: 100}):
        partitioning = KeyPartitioning(spark.range(n_rows), ["id"], "count(*)")
    assert partitioning.tasks == n_tasks and not partitioning.has_busy_keys


@pytest.mark.parametrize(
    ("shares", "join"), [(8, "ShuffledHashJoin"), (9, "SortMergeJoin")]
)
def test_oversized_lookup_uses_sort_merge_join_to_allow_spill(spark, shares, join):
    df = spark.range(100)
    names_df = spark.range(50).selectExpr("id", "string(id) AS name")
    partitioning = KeyPartitioning(df, ["id"], "count(*)")
    lookup = partitioning.beside(
        Lookup(names_df, ["id"], shares * Limit.TASK_BYTES.of(spark))
    )
    joined_df = lookup.join(partitioning.gather(df).distinct(), "left")
    assert (
        join in get_physical_plan(joined_df)
        and get_shuffle_keys(get_physical_plan(joined_df)) == [["id"]] * 2
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(names_df, "id", "left")
    )


def test_report_verification_does_not_shuffle_counts(spark):
    lines = [(key, line) for key in range(20) for line in VALID_LINES]
    with recorded_plans() as plans:
        assert (
            len(
                collect_sorted_rows(
                    run_verify_reports(
                        spark, lines, [(key, key, CHAIN_REPORT) for key in range(20)]
                    )
                )
            )
            == 140
        )
    assert not any("attr_idx" in keys for keys in get_shuffle_keys(*plans))
    # Only the join between report nodes and their decisions shuffles by node path.
    assert sum("path" in keys for keys in get_shuffle_keys(*plans)) == 2


def test_verification_handles_skewed_regular_and_edge_case_datasets(spark, any_scale):
    # Dataset 0 is a hot key, 17 has no lines, 18 has no complete report, 19 has no report at all
    # and 20 has no header.
    lines_by_dataset = {
        key: VALID_LINES * (1 if key else 30) for key in [*range(17), 18, 19]
    }
    lines = [
        (key, line)
        for key, group in lines_by_dataset.items()
        for line in [*group, None, "", "z,u,p"]
    ]
    lines += [(20, "x,u,p"), (None, "x,u,p")]
    dataset_ids = [0] * 10 + [*range(1, 18)] * 2
    reports = [
        (idx, key, (CHAIN_REPORT, STUMP_REPORT)[idx % 2])
        for idx, key in enumerate(dataset_ids)
    ]
    rows_by_dataset = {
        key: [line.split(",") for line in group]
        for key, group in lines_by_dataset.items()
    }
    expected = [
        (report_id, *node)
        for report_id, key, body in reports
        for node in brute_force.verify_subtree(
            body, ["a", "b"], DOMAINS, rows_by_dataset.get(key, [])
        )
    ]
    reports += [(-1, 18, None), (-2, 20, STUMP_REPORT), (-3, None, STUMP_REPORT)]
    with settings(spark, {Limit.TASK_ROWS.setting: 100}), recorded_plans() as plans:
        assert collect_sorted_rows(run_verify_reports(spark, lines, reports)) == sorted(
            expected
        )
    assert any("value" in keys for keys in get_shuffle_keys(*plans))


@pytest.mark.parametrize("other_dataset", [0, 1])
def test_duplicate_report_ids_are_rejected(spark, other_dataset):
    with pytest.raises(MalformedTreeError):
        run_verify_reports(
            spark,
            [(0, "x,u,p")],
            [(1, 0, STUMP_REPORT), (1, other_dataset, STUMP_REPORT)],
        )


def test_load_shuffles_lines_once(spark, tmp_path, any_scale):
    rows = [
        (key, key, line_no, line)
        for key in range(20)
        for line_no, line in enumerate([*VALID_LINES, "z"])
    ]
    schemas = create_schemas(spark, [(key, HEADER) for key in range(20)])
    store = ExampleStore(spark, str(tmp_path))
    with recorded_plans() as plans:
        store.load(create_df(spark, rows * 2, LINE_COLUMNS), schemas)
    (validation_plan,) = (plan for plan in plans if "split(" in plan)
    assert get_shuffle_keys(validation_plan) == [["dataset_id"]] * 2
    assert not any("line" in keys for keys in get_shuffle_keys(*plans))
    assert (store.examples.read().count(), store.quarantine.read().count()) == (80, 20)


def test_load_handles_skewed_regular_and_edge_case_datasets(spark, tmp_path, any_scale):
    outcomes = {
        (1, "x,u,p"): ("loaded", None, "x,u", "p", None),
        (1, "y,v,q,more"): ("loaded", None, "y,v", "q", None),
        (None, "x,v,q"): ("loaded", None, "x,v", "q", None),
        (2, "x,w,p"): ("undeclared", 1, None, None, "x,w,p"),
        (3, "x"): ("short", None, None, None, "x"),
        (4, ""): ("blank", None, None, None, ""),
        (4, None): ("blank", None, None, None, None),
    }
    # Dataset IDs 0 and null are hot keys, 10 has an invalid header and 11 has no header.
    rows = [(key, key, *line) for key in [*range(10), *[0] * 30] for line in outcomes]
    rows += [(None, None, 1, "x")] * 200 + [(10, 10, 1, "x"), (11, 11, 1, "x")]
    headers = [*((key, HEADER) for key in range(10)), (10, None)]
    store = ExampleStore(spark, str(tmp_path))
    store.load(create_df(spark, rows * 2, LINE_COLUMNS), create_schemas(spark, headers))

    expected = [
        (key, line_no, *outcome)
        for key in range(10)
        for (line_no, _), outcome in outcomes.items()
    ]
    for key, status in [(None, "no_header"), (10, "bad_header"), (11, "no_header")]:
        expected.append((key, 1, status, None, None, None, "x"))
    columns = (
        "file_id",
        "line_no",
        "status",
        "bad_idx",
        "feature_text",
        "label",
        "line",
    )
    assert Counter(collect_sorted_rows(store.outcomes(), *columns)) == Counter(expected)


def test_line_is_quarantined_once_with_duplicate_headers(spark, tmp_path):
    store = ExampleStore(spark, str(tmp_path))
    schemas = create_schemas(spark, [(1, HEADER)] * 2)
    store.load(create_df(spark, [], LINE_COLUMNS), schemas)
    assert collect_sorted_rows(store.outcomes()) == []
    store.load(create_df(spark, [(1, 1, 1, "x")], LINE_COLUMNS), schemas)
    assert collect_sorted_rows(store.outcomes(), "line", "status") == [("x", "short")]


def test_dense_counts_reuses_dealer_partitioning(spark, data_dir):
    shuffle_keys = get_shuffle_keys(
        get_physical_plan(dealers.dense_counts(spark, data_dir))
    )
    # One shuffle each for the open nodes, the ratings and the trees.
    assert shuffle_keys.count(["dealer_id"]) == 3
    assert not any("path" in columns for columns in shuffle_keys)


def test_dealer_partitioning_is_skipped_when_domains_exceed_group_limit(
    spark, data_dir
):
    with settings(spark, {Limit.GROUP_ROWS.setting: 100}):
        plan = get_physical_plan(dealers.dense_counts(spark, data_dir))
    assert ["dealer_id"] not in get_shuffle_keys(plan)


def test_dense_counts_includes_duplicate_ratings_for_hot_keys(
    spark, data_dir, tmp_path
):
    skewed_dir = copy_tables(data_dir, tmp_path)
    ratings_path = tmp_path / "car_ratings.parquet"
    ratings = pq.read_table(ratings_path)
    column_idx = ratings.column_names.index("dealer_id")
    # Duplicate every rating twice for the dealer whose tree is only an open root, and once with a
    # null dealer ID.
    dealer_columns = (
        pa.array([key] * len(ratings), pa.int64()) for key in (-1, -1, None)
    )
    copies = (
        ratings.set_column(column_idx, "dealer_id", column) for column in dealer_columns
    )
    pq.write_table(pa.concat_tables([ratings, *copies]), ratings_path)
    dense_df = dealers.dense_counts(spark, skewed_dir)
    assert ["dealer_id", "features", "label"] in get_shuffle_keys(
        get_physical_plan(dense_df)
    )
    assert_same_table(dense_df.toArrow(), run_sql(dealers_sql.DENSE_COUNTS, skewed_dir))


def test_densify_matches_left_join_for_null_duplicate_and_unmatched_keys(spark):
    groups_df = create_df(spark, [(None,), (1,), (1,), (2,)], "key int")
    rows = [
        (None, 0, 0, "p", 3),
        (1, 0, 1, "p", 4),
        (1, 0, 0, None, 5),
        (3, 0, 0, "p", 6),
    ]
    counts_df = create_df(
        spark, rows, "key int, attr_idx int, value int, label string, n bigint"
    )
    dense_df = densify(
        groups_df, counts_df, ["key"], Schema.declare({"a": "xy", "label": "p"})
    )
    assert collect_sorted_rows(dense_df, "key", "value", "n") == [
        (None, 0, 0),
        (None, 1, 0),
        *[(1, 0, 0)] * 2,
        *[(1, 1, 4)] * 2,
        (2, 0, 0),
        (2, 1, 0),
    ]
