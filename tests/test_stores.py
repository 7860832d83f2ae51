"""Tests for jobs with file-backed state: output, idempotency and crash recovery."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame

from tests import brute_force
from tests.samples import NOISY_DOMAINS, generate_noisy_rows
from tests.support import (
    crashing_commit,
    count_files_read,
    get_physical_plan,
    collect_sorted_rows,
    count_written_rows,
    create_df,
    create_string_df,
)
from treeframe import Schema, fit
from treeframe.jobs.collection import TreeStore, train_collection
from treeframe.jobs.ingest import ExampleStore
from treeframe.jobs.report_archive import (
    diff_reports,
    import_reports,
    score_from_reports,
)
from treeframe.jobs.resumable import ResumableTraining
from treeframe.jobs.stores import CountStore, DomainStore, PredictionStore
from treeframe.operators.examples import aggregate_examples
from treeframe.operators.growth import grow
from treeframe.operators.prediction import Predictor
from treeframe.operators.schema import Schemas
from treeframe.operators.validation import validate_lines, validate_rows
from treeframe.sources.batches import AppendTable, SnapshotTable
from treeframe.sources.headers import extract_header_domains, parse_headers
from treeframe.sources.tables import TABLE_SCHEMAS
from treeframe.sources.textfiles import write_ordered_lines

HEADER = "a: x, y\nb: u, v\nClass values: p, q"


@pytest.fixture(scope="module")
def schemas(spark):
    files = [(1, HEADER), (2, HEADER), (3, HEADER), (4, "a: x")]
    return Schemas(
        parse_headers(create_df(spark, files, "dataset_id bigint, file_text string"))
    )


def data_lines(spark, lines):
    rows = [
        (dataset_id, dataset_id, line_no, line)
        for line_no, (dataset_id, line) in enumerate(lines, start=1)
    ]
    return create_df(
        spark, rows, "dataset_id bigint, file_id bigint, line_no bigint, line string"
    )


def test_append_is_idempotent_and_visible_only_after_commit(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append("first", spark.range(2))
    with crashing_commit():
        table.append("second", spark.range(2, 4))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]

    reopened = AppendTable(spark, str(tmp_path))
    for batch_name in ("first", "second", "second"):
        reopened.append(batch_name, spark.range(2, 4))
    assert reopened.batches() == ["first", "second"]
    assert collect_sorted_rows(reopened.read()) == [(0,), (1,), (2,), (3,)]
    with pytest.raises(ValueError, match="batch name"):
        reopened.append("../elsewhere", spark.range(1))


def test_snapshot_update_does_not_affect_existing_readers(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.update("first", lambda _: spark.range(1))
    previous_df = table.read()
    table.update("second", lambda df: df.selectExpr("id + 5 AS id"))
    assert (collect_sorted_rows(previous_df), collect_sorted_rows(table.read())) == (
        [(0,)],
        [(5,)],
    )
    assert table.batches() == ["first", "second"]


def test_append_avoids_rewrites_and_compaction_preserves_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), DataFrame.distinct)
    batch_names = [f"batch-{i}" for i in range(12)]
    for i, batch_name in enumerate(batch_names):
        table.append(batch_name, spark.range(i, i + 2, numPartitions=1))
    assert count_written_rows(tmp_path) == 2 * len(batch_names)
    expected = [(i,) for i in range(len(batch_names) + 1)]
    with crashing_commit():
        table.compact()
    assert collect_sorted_rows(table.read()) == expected
    for _ in range(2):
        table.compact()
    assert len(list(tmp_path.glob("_done/[0-9]*"))) == len(batch_names) + 1

    reopened = AppendTable(spark, str(tmp_path), DataFrame.distinct)
    reopened.append(batch_names[0], spark.range(99))
    assert (
        collect_sorted_rows(reopened.read()),
        count_files_read(reopened.read()),
    ) == (expected, 1)
    assert collect_sorted_rows(reopened.read_newest()) == expected[-2:]
    reopened.append("later", spark.range(-1, 1))
    assert reopened.batches() == [*batch_names, "later"]
    assert collect_sorted_rows(reopened.read()) == [(-1,), *expected]


def test_filter_on_partition_column_prunes_partitions(spark, tmp_path):
    def open_table():
        return AppendTable(spark, str(tmp_path), partition_by="key")

    def create_keyed_df(*bounds):
        return spark.range(*bounds).selectExpr("concat('0', id) AS key", "id")

    open_table().append("empty", create_keyed_df(0))
    assert collect_sorted_rows(open_table().read().filter("key = '01'")) == []
    open_table().append("first", create_keyed_df(3))
    open_table().append("second", create_keyed_df(2, 4))
    filtered_df = open_table().read().filter("key IN ('02', '09')")
    assert re.search(r"PartitionFilters: \[key#\d+ IN", get_physical_plan(filtered_df))
    assert (collect_sorted_rows(filtered_df), count_files_read(filtered_df)) == (
        [("02", 2)] * 2,
        2,
    )


def test_read_touched_aggregates_only_partitions_in_latest_batch(spark, tmp_path):
    store = CountStore(spark, str(tmp_path), ["week"], partition_by="week")
    weeks = [date(2025, 3, day) for day in (3, 10, 17, 24)]
    schema_ddl = "week date, features array<string>, label string"
    for batch_name, batch_weeks in (("all", weeks), ("late", weeks[1:2])):
        store.add(
            batch_name,
            create_df(spark, [(week, ["x"], "p") for week in batch_weeks], schema_ddl),
        )
    updated_df = store.read_touched()
    assert re.search(r"PartitionFilters: \[[^]]*week#", get_physical_plan(updated_df))
    assert (
        collect_sorted_rows(updated_df, "week", "n"),
        count_files_read(updated_df),
    ) == ([(weeks[1], 2)], 2)
    store.compact()
    updated_df = store.read_touched()
    assert (
        collect_sorted_rows(updated_df, "week", "n"),
        count_files_read(updated_df),
    ) == ([(weeks[1], 2)], 1)


def test_single_key_batch_writes_one_row(spark, tmp_path):
    schema = Schema.declare({"a": "xy", "class": "pq"})
    predictor = Predictor(
        fit(create_string_df(spark, ["xp", "yq"], schema.columns), schema).nodes, schema
    )
    count_store = CountStore(spark, str(tmp_path / "counts"), ["id"])
    prediction_store = PredictionStore(
        spark, str(tmp_path / "predictions"), predictor, "id"
    )
    for revision, n_keys in enumerate([500, 1]):
        df = spark.range(n_keys).selectExpr("id", "'x' AS a")
        count_store.add(
            str(revision), df.selectExpr("id", "array(a) AS features", "'p' AS label")
        )
        changes_df = df.selectExpr("*", f"{revision} AS revision", "false AS withdrawn")
        prediction_store.apply(str(revision), changes_df)
    assert (
        count_written_rows(tmp_path / "counts")
        == count_written_rows(tmp_path / "predictions")
        == 501
    )
    assert collect_sorted_rows(count_store.read().filter("id < 2"), "id", "n") == [
        (0, 2),
        (1, 1),
    ]
    assert collect_sorted_rows(prediction_store.read().filter("id < 2")) == [
        (0, 1, "p"),
        (1, 0, "p"),
    ]


def test_train_collection_writes_trees_reports_and_rejected_inputs(
    spark, tmp_path, schemas
):
    lines = [(1, "x,u,p"), (1, "y,u,q"), (1, "z,u,q"), (4, "x"), (5, "x"), (5, "y")]
    nodes_df = train_collection(data_lines(spark, lines), schemas, str(tmp_path))

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    assert collect_sorted_rows(nodes_df.filter("depth = 0"), "dataset_id", "n") == [
        (1, 2),
        (2, 0),
        (3, 0),
    ]
    assert collect_sorted_rows(read_output("skipped")) == [
        (4, "bad_header"),
        (5, "no_header"),
    ]
    assert collect_sorted_rows(read_output("quarantine"), "line_no") == [
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    assert [
        line
        for _, _, line in collect_sorted_rows(
            read_output("reports").filter("dataset_id < 3")
        )
    ] == [
        *("---new tree---", "", "a = x : p", "a = y : q", "", "---end tree---"),
        *("---new tree---", "", "", "---end tree---"),
    ]


def test_retraining_fully_replaces_only_changed_trees(spark, tmp_path, schemas):
    old_lines = [(1, "x,u,p"), (1, "y,v,q"), (1, "y,u,p"), (1, "y,u,q"), (2, "x,u,p")]
    new_lines = [*[(1, "x,v,q")] * 9, (2, "not valid"), (3, "y,v,q")]
    lines_df = data_lines(spark, old_lines + new_lines)
    store = TreeStore(spark, str(tmp_path / "kept"), schemas)
    store.retrain(1, lines_df.filter(f"line_no <= {len(old_lines)}"))
    for _ in range(2):
        store.retrain(2, lines_df, f"line_no > {len(old_lines)}")
    full_refresh_store = TreeStore(spark, str(tmp_path / "at-once"), schemas)
    full_refresh_store.retrain(1, lines_df)

    nodes_df = store.nodes()
    assert collect_sorted_rows(nodes_df.select("dataset_id", "run_no").distinct()) == [
        (1, 2),
        (2, 1),
        (3, 2),
    ]
    assert collect_sorted_rows(nodes_df.drop("run_no", "gain")) == collect_sorted_rows(
        full_refresh_store.nodes().drop("run_no", "gain")
    )


def test_overlapping_and_interrupted_loads_add_each_line_once(spark, tmp_path, schemas):
    lines_df = data_lines(
        spark, [(1, "x,u,p"), (1, "x,w,p"), (1, "y,v,q,more"), (1, None), (9, "x")]
    )
    store = ExampleStore(spark, str(tmp_path))
    store.load(lines_df.filter("line_no <= 2"), schemas)
    with crashing_commit(after=1):
        store.load(lines_df, schemas)
    ExampleStore(spark, str(tmp_path)).load(lines_df.union(lines_df), schemas)

    assert collect_sorted_rows(
        store.outcomes(), "line_no", "status", "bad_idx", "feature_text", "line"
    ) == [
        (1, "loaded", None, "x,u", None),
        (2, "undeclared", 1, None, "x,w,p"),
        (3, "loaded", None, "y,v", None),
        (4, "blank", None, None, None),
        (5, "no_header", None, None, "x"),
    ]
    nodes_df = grow(
        aggregate_examples(store.examples.read(), ["dataset_id"]), ["dataset_id"]
    )
    assert collect_sorted_rows(nodes_df, "path", "label") == [
        ("", "q"),
        ("0", "p"),
        ("1", "q"),
    ]


def test_count_store_is_idempotent_across_restarts(spark, tmp_path):
    schema_ddl = "features array<string>, label string"
    batches = {
        "may": [(["x"], "p"), (["x"], "p")],
        "june": [(["x"], "p"), (["y"], "q")],
    }
    for batch_name in ("may", "june", "may"):
        CountStore(spark, str(tmp_path)).add(
            batch_name, create_df(spark, batches[batch_name], schema_ddl)
        )
    expected = [(0, "x", "p", 3, 2), (0, "y", "q", 1, 1)]
    assert collect_sorted_rows(CountStore(spark, str(tmp_path)).read()) == expected


def test_resumed_backfill_adds_only_missing_months(spark, tmp_path):
    rows = [
        (["x"], "p", event_time)
        for event_time in (datetime(2025, 1, 31, 23), datetime(2025, 2, 1), None)
    ]
    history_df = create_df(
        spark, rows, "features array<string>, label string, at timestamp_ntz"
    )
    store = CountStore(spark, str(tmp_path))
    with crashing_commit(after=1):
        store.backfill(history_df, "at")
    assert collect_sorted_rows(store.read(), "n", "n_batches") == [(1, 1)]
    store.backfill(history_df, "at")
    assert collect_sorted_rows(store.read(), "n", "n_batches") == [(3, 3)]


def test_domain_store_appends_new_values_without_duplicates(spark, tmp_path, schemas):
    store = DomainStore(spark, str(tmp_path), schemas.keys)
    store.declare(extract_header_domains(schemas.headers, schemas.keys))
    first_batch = ["m,u,p", "k,u,p", "has space,u,p", "short"] * 3 + ["rare,u,p"] * 2
    for lines in (first_batch, first_batch + ["a,u,p"] * 3):
        store.extend(
            validate_lines(data_lines(spark, [(1, line) for line in lines]), schemas)
        )
    domain_df = store.read().filter("dataset_id = 1 AND attr_idx = 0")
    assert collect_sorted_rows(domain_df, "value_idx", "value") == list(
        enumerate("xykma")
    )


def test_upsert_keeps_highest_revision_regardless_of_arrival_order(spark, tmp_path):
    schema = Schema.declare({"a": "xy", "class": "pq"})
    model = fit(create_string_df(spark, ["xp", "yq"], schema.columns), schema)
    store = PredictionStore(spark, str(tmp_path), Predictor(model.nodes, schema), "id")
    early_rows = [
        (1, 1, False, "x"),
        (2, 2, True, "x"),
        (3, 2, False, "y"),
        (4, 1, True, "x"),
    ]
    late_rows = [
        (1, 2, False, "y"),
        (2, 1, False, "x"),
        (3, 1, False, "x"),
        (4, 2, False, None),
    ] * 2
    schema_ddl = "id int, revision int, withdrawn boolean, a string"
    for batch_name, rows in (
        ("early", early_rows),
        ("late", late_rows),
        ("early-again", early_rows),
    ):
        store.apply(batch_name, create_df(spark, rows, schema_ddl))
    assert collect_sorted_rows(store.read()) == [(1, 2, "q"), (3, 2, "q"), (4, 2, None)]


def test_training_resumes_after_stop_and_uncommitted_level(spark, tmp_path, any_scale):
    rows = generate_noisy_rows(120, 13)
    schema = Schema.declare(NOISY_DOMAINS)
    examples_df = aggregate_examples(
        validate_rows(create_string_df(spark, rows, NOISY_DOMAINS), schema)
    ).rows
    schema_ddl = "path string, depth int, kind string, split_attr_idx int, label string"
    open_root_df = create_df(spark, [("", 0, "open", None, None)], schema_ddl)

    initial_job = ResumableTraining(spark, str(tmp_path), schema)
    initial_job.begin(open_root_df)
    assert not initial_job.run(examples_df, max_levels=1)
    with crashing_commit():
        initial_job.run(examples_df)

    resumed_job = ResumableTraining(spark, str(tmp_path), schema)
    resumed_job.begin(open_root_df)
    assert resumed_job.levels_done() == 1
    assert resumed_job.run(examples_df)
    assert len(list(tmp_path.glob("*.level-1.*"))) == 1
    expected = brute_force.grow(rows, list(NOISY_DOMAINS.values()))
    assert collect_sorted_rows(
        resumed_job.nodes(), "path", "split_attr_idx", "label"
    ) == [(path, split, label) for path, split, _, label in expected]


def test_import_records_incomplete_reports_as_rejected(spark, tmp_path):
    # Synthetic reports: two are deliberately truncated and one has no valid elapsed time.
    valid_text = "Elapsed time: 1.5\n\n---new tree---\n\na = x : null\n\n---end tree---"
    texts = [
        valid_text,
        valid_text[:-1],
        valid_text[:35],
        None,
        valid_text.replace("1.5", "unknown"),
    ]
    rows = [
        (report_id, 1, datetime(2025, 1, 1), text)
        for report_id, text in enumerate(texts)
    ]
    nodes_df = import_reports(
        create_df(spark, rows, TABLE_SCHEMAS["report_files"]), str(tmp_path)
    )
    assert collect_sorted_rows(nodes_df, "report_id", "path", "label") == [
        (0, "", None),
        (0, "0", None),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    assert collect_sorted_rows(rejected_df, "report_id") == [(1,), (2,), (3,), (4,)]


def test_exported_reports_support_import_scoring_and_diff(spark, tmp_path, schemas):
    schema = Schema.declare({"a": "xy", "b": "uv", "class": "pq"})
    reports = []
    for day, examples in enumerate((["xup", "yuq"], ["xup", "xvq"]), start=1):
        model = fit(create_string_df(spark, examples, schema.columns), schema)
        write_ordered_lines(model.report(), str(tmp_path / str(day)))
        text = "".join(
            part.read_text() for part in sorted(tmp_path.glob(f"{day}/part-*"))
        )
        reports.append((day, 1, datetime(2025, 1, day), text))
    archive_df = create_df(spark, reports, TABLE_SCHEMAS["report_files"])

    assert import_reports(archive_df, str(tmp_path / "timed")).isEmpty()
    nodes_df = import_reports(archive_df, str(tmp_path / "any"), timed=False).filter(
        "report_id = 1"
    )
    assert collect_sorted_rows(nodes_df, "edge_value", "label") == [
        (None, None),
        ("x", "p"),
        ("y", "q"),
    ]
    scored_df = score_from_reports(
        data_lines(spark, [(1, "x,v")]), archive_df, schemas, timed=False
    )
    assert collect_sorted_rows(scored_df, "report_id", "prediction") == [(2, "q")]
    changes_df = diff_reports(archive_df, timed=False)
    assert collect_sorted_rows(changes_df, "n_kept", "n_added", "root_changed") == [
        (0, 2, True)
    ]
