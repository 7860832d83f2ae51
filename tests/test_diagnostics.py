"""Tests for explanations, counterfactuals, weak slices, data repair and report verification.

Expected results come from hand-computed examples and brute-force references.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from fractions import Fraction
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.awkward_tables import copy_tables
from tests.support import (
    recorded_plans,
    collect_sorted_rows,
    create_df,
    create_string_df,
)
from treeframe import Schema, SchemaError
from treeframe.jobs.repair import repair_table
from treeframe.jobs.report_archive import verify_reports
from treeframe.operators.explanation import Explainer
from treeframe.operators.schema import Schemas
from treeframe.operators.slices import weak_slices
from treeframe.plans import datasets, models, ratings
from treeframe.sources.headers import parse_headers
from treeframe.sources.tables import TABLE_SCHEMAS, load_table

NODE_COLUMNS = "path string, depth int, kind string, split_attr_idx int, label string"
SCHEMA = Schema.declare({"a": "xyz", "b": "uv", "c": "st", "class": "pq"})
# Predicts q when a = y and b = v. The tree has no label for a = z and never splits on c.
TWO_SPLIT_TREE = [
    ("", 0, "inner", 0, "p"),
    ("0", 1, "leaf", None, "p"),
    ("1", 1, "inner", 1, "p"),
    ("1.0", 2, "leaf", None, "p"),
    ("1.1", 2, "leaf", None, "q"),
    ("2", 1, "leaf", None, None),
]


@pytest.fixture(scope="module")
def awkward_dir(data_dir, tmp_path_factory):
    return copy_tables(data_dir, tmp_path_factory.mktemp("awkward"))


def read(directory, table_name):
    return pq.read_table(f"{directory}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def cars(awkward_dir):
    """Load the car tables into plain Python collections."""
    columns = sorted(
        read(awkward_dir, "car_domains"), key=lambda column: column["attr_idx"]
    )
    *names, target = (column["attr"] for column in columns)
    domains = [column["declared"] for column in columns]
    nodes = [
        (
            node["node_path"],
            None if node["attr_idx"] < 0 else node["attr_idx"],
            0,
            node["node_label"],
        )
        for node in read(awkward_dir, "car_trees")
        if node["model_name"] == "live"
    ]
    rating_rows = read(awkward_dir, "car_ratings")
    for row in rating_rows:
        row["car"] = tuple(row[name] for name in names)
        row["valid"] = all(
            row[name] in domain for name, domain in zip([*names, target], domains)
        )
    offers = read(awkward_dir, "car_offers")
    return SimpleNamespace(
        names=names,
        domains=domains,
        nodes=nodes,
        predict=brute_force.make_predictor(nodes, domains),
        ratings=rating_rows,
        offers={
            (row["offer_id"], row["revision"]): tuple(map(row.get, names))
            for row in offers
        },
    )


def test_contributions_and_counterfactuals_match_worked_example(spark, any_scale):
    explainer = Explainer(create_df(spark, TWO_SPLIT_TREE, NODE_COLUMNS), SCHEMA)
    background_df = SCHEMA.encode(
        create_string_df(spark, ["xus", "xut", "xvs", "yvs"], "abc")
    )
    df = create_string_df(spark, ["yvt", ("x", None, None), "y?s", "zus"], "abc")
    with recorded_plans() as plans:
        contributions = collect_sorted_rows(
            explainer.contributions(df, background_df).drop("b", "c")
        )
        counterfactuals = collect_sorted_rows(explainer.counterfactuals(df).drop("c"))
    # Coalition values for (y, v): {} = 1/4, {a} = 1/2, {b} = 1/4, {a, b} = 1.
    # For (x, null): {} = 3/4, {a} = 1, and {b} = 3/4 because the null only removes the prediction
    # of a background row that was not predicted as p anyway.
    assert contributions == [
        ("x", "a", "p", 0.75, 0.25),
        ("x", "b", "p", 0.75, 0),
        ("x", "c", "p", 0.75, 0),
        ("y", "a", "q", 0.25, 0.5),
        ("y", "b", "q", 0.25, 0.25),
        ("y", "c", "q", 0.25, 0),
    ]
    assert counterfactuals == [
        ("x", None, "q", "p", "1.1", 2, "a = y AND b = v"),
        ("y", "?", "p", None, "0", 1, "a = x"),
        ("y", "?", "q", None, "1.1", 1, "b = v"),
        ("y", "v", "p", "q", "0", 1, "a = x"),
        ("z", "u", "p", None, "0", 1, "a = x"),
        ("z", "u", "q", None, "1.1", 2, "a = y AND b = v"),
    ]
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Cartesian", "NestedLoop", "Python")
    )


def test_explainer_with_single_leaf_empty_background_and_column_conflict(spark):
    explainer = Explainer(
        create_df(spark, [("", 0, "leaf", None, "p")], NODE_COLUMNS), SCHEMA
    )
    df = create_string_df(spark, ["xus"], "abc")
    background_df = SCHEMA.encode(df)
    contributions_df = explainer.contributions(df, background_df)
    assert collect_sorted_rows(contributions_df, "base", "contribution") == [(1, 0)] * 3
    assert explainer.contributions(df, background_df.filter("a = 'y'")).isEmpty()
    assert explainer.counterfactuals(df).isEmpty()
    with pytest.raises(SchemaError, match="'base'"):
        explainer.contributions(df.selectExpr("*", "1 AS base"), background_df)


def test_offer_contributions_match_brute_force_shapley_values(spark, awkward_dir, cars):
    contributions_df = models.explain_predictions(spark, awkward_dir)
    actual = defaultdict(dict)
    for offer_id, revision, attr, *values in contributions_df.collect():
        assert attr not in actual[offer_id, revision]
        actual[offer_id, revision][attr] = values
    assert set(actual) == {key for key, car in cars.offers.items() if cars.predict(car)}
    for explanation in actual.values():
        assert explanation["safety"][1] + sum(
            value for _, _, value in explanation.values()
        ) == pytest.approx(1)

    background = [row["car"] for row in cars.ratings if row["valid"]]
    offers_with_nulls = [key for key in sorted(actual) if None in cars.offers[key]]
    assert offers_with_nulls
    for key in [*sorted(actual)[::100], *offers_with_nulls[:3]]:
        car = cars.offers[key]
        base, values = brute_force.shapley_values(cars.predict, background, car)
        for name, value in zip(cars.names, values):
            assert actual[key][name] == pytest.approx(
                [cars.predict(car), base, value], abs=1e-9
            )


def test_counterfactuals_select_nearest_leaves(spark, awkward_dir, cars):
    leaves = brute_force.extract_leaf_rules(cars.nodes, cars.domains)
    expected = []
    for key, car in cars.offers.items():
        candidates_by_label = defaultdict(list)
        for path, label, conditions in leaves:
            changes = [
                f"{cars.names[attr_idx]} = {value}"
                for attr_idx, value in conditions
                if car[attr_idx] != value
            ]
            candidates_by_label[label].append(
                (path, len(changes), " AND ".join(changes))
            )
        for target in set(candidates_by_label) - {None, cars.predict(car)}:
            nearest = min(candidates_by_label[target], key=lambda leaf: leaf[1])
            expected.append((*key, target, cars.predict(car), *nearest))
    assert collect_sorted_rows(
        models.counterfactual_changes(spark, awkward_dir)
    ) == sorted(expected)


def test_reports_only_the_most_general_weak_slice(spark, any_scale):
    # Error rates of 3/10 and 4/20 differ by exactly 0.1, which a float comparison would miss.
    rows = [("x", "u", None, 7, i < 3) for i in range(10)]
    rows += [("y", "u", None, 7 if i else None, i < 1) for i in range(10)]
    df = create_df(spark, rows, "a string, `n` string, c string, d int, wrong boolean")
    slices_df = weak_slices(df, "ancd", "wrong", min_rows=10)
    assert collect_sorted_rows(slices_df) == [("a = x", 1, 10, 3, 0.3, 0.2)]
    assert weak_slices(df, "an", "wrong", 10, Fraction(101, 1000)).isEmpty()


def test_live_model_weak_slices_match_brute_force(spark, awkward_dir, cars):
    rows = [
        (*row["car"], row["dealer_id"], row["rated_at"] and f"{row['rated_at']:%Y-%m}")
        + (cars.predict(row["car"]) != row["class_label"],)
        for row in cars.ratings
        if row["valid"]
    ]
    expected = brute_force.find_weak_slices(
        rows, [*cars.names, "dealer_id", "month"], 50
    )
    assert (
        expected
        and collect_sorted_rows(models.find_weak_slices(spark, awkward_dir)) == expected
    )


def test_pruning_preserves_slices_with_many_conditions(spark, cars):
    rows = [(*row["car"], row["rating_id"] % 3 == 0) for row in cars.ratings[:400]]
    features_ddl = ", ".join(f"{name} string" for name in cars.names)
    slices_df = weak_slices(
        create_df(spark, rows, f"{features_ddl}, wrong boolean"), cars.names, "wrong", 2
    )
    expected = brute_force.find_weak_slices(rows, cars.names, 2)
    assert (
        collect_sorted_rows(slices_df) == expected
        and max(n_conditions for _, n_conditions, *_ in expected) > 3
    )


def test_repair_imputes_from_valid_values_only(spark, tmp_path, any_scale):
    # Attribute a is determined by b, and b is determined by the class.
    valid_rows = ["xusp"] * 3 + ["yvsq"] * 2
    invalid_rows = [
        (None, "v", "s", "p"),
        ("X", None, "s", "q"),
        "xus?",
        ("x", "u", "s", None),
    ]
    df = create_string_df(spark, valid_rows + invalid_rows, SCHEMA.columns)
    repaired_df = repair_table(df, SCHEMA, str(tmp_path))
    assert collect_sorted_rows(repaired_df.filter("n_bad = 0").drop("n_bad")) == [
        tuple(row) for row in valid_rows
    ]
    assert collect_sorted_rows(repaired_df.filter("n_bad > 0")) == [
        (*"xusq", 2),
        (*"yvsp", 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")), "class"
    ) == [(None,), ("?",)]


def test_repair_sets_invalid_values_to_null_when_no_rows_are_valid(spark, tmp_path):
    repaired_df = repair_table(
        create_string_df(spark, ["?usp"], SCHEMA.columns), SCHEMA, str(tmp_path)
    )
    assert collect_sorted_rows(repaired_df) == [(None, *"usp", 1)]


def test_repaired_ratings_match_brute_force(spark, awkward_dir, cars):
    labelled_ratings = [
        row for row in cars.ratings if row["class_label"] in cars.domains[-1]
    ]
    raw_rows = [(*row["car"], row["class_label"]) for row in labelled_ratings]
    repaired_rows = brute_force.repair_rows(raw_rows, cars.domains)
    expected = Counter(
        (rating["rating_id"], *row)
        for rating, row in zip(labelled_ratings, repaired_rows)
    )
    assert any(row[-1] for row in repaired_rows)
    assert (
        Counter(collect_sorted_rows(ratings.repair_training_rows(spark, awkward_dir)))
        == expected
    )


def test_report_verification_matches_worked_example_for_each_status(spark, any_scale):
    header_rows = [(1, "a: x, y, z\nb: u, v\nClass values: p, q"), (2, "a: x")]
    schemas = Schemas(
        parse_headers(
            create_df(spark, header_rows, "dataset_id bigint, file_text string")
        )
    )
    # Total entropy is 2 bits after splitting on a, versus 2.75 on b. The last line is invalid.
    lines = ["x,u,p", "x,v,p", "x,v,p", "y,u,p", "y,v,q", "w,v,q"]
    lines_df = create_df(
        spark, [(1, line) for line in lines], "dataset_id bigint, line string"
    )
    # Synthetic reports; only the first matches the output of training.
    bodies = [
        "a = x : p\na = y\n|----b = u : p\n|----b = v : q\na = z : null",
        "",
        "a = x\n|----b = u : q\na = y : q\na = x : null",
        "gone = x : p",
    ]
    template = "Elapsed time: 1\n---new tree---\n{}\n---end tree---"
    reports = [
        (i, 1, datetime(2025, 1, 1), template.format(body))
        for i, body in enumerate(bodies)
    ]
    reports += [(8, 2, *reports[0][2:]), (9, 1, datetime(2025, 1, 1), template[:-1])]
    reports_df = create_df(spark, reports, TABLE_SCHEMAS["report_files"])
    assert collect_sorted_rows(verify_reports(lines_df, reports_df, schemas)) == [
        (0, "", 5, "p", 0, "ok"),
        (0, "0", 3, "p", None, "ok"),
        (0, "1", 2, "q", 1, "ok"),
        (0, "1.0", 1, "p", None, "ok"),
        (0, "1.1", 1, "q", None, "ok"),
        (0, "2", 0, None, None, "ok"),
        (1, "", 5, "p", 0, "should_split"),
        (2, "", 5, "p", 0, "other_branches"),
        (2, "0", 3, "p", None, "should_stop"),
        (2, "0.0", 1, "p", None, "other_label"),
        (2, "1", 2, "q", 1, "should_split"),
        (2, "2", 0, None, None, "ok"),
        (3, "", 5, "p", 0, "other_attr"),
        (3, "0", 0, None, None, "other_label"),
    ]


def test_report_verification_matches_recursive_traversal(spark, awkward_dir):
    headers_df = parse_headers(load_table(spark, awkward_dir, "header_files")).filter(
        "sound"
    )
    valid_schemas = {
        row.dataset_id: (row.names, row.declared) for row in headers_df.collect()
    }
    valid_rows, expected = defaultdict(list), []
    for row in read(awkward_dir, "data_lines"):
        _, domains = valid_schemas.get(row["dataset_id"], (None, [[]]))
        text = (row["line"] or "").rstrip(",")
        fields = text.split(",")[: len(domains)] if text else []
        if sum(value in domain for value, domain in zip(fields, domains)) == len(
            domains
        ):
            valid_rows[row["dataset_id"]].append(fields)
    for report in read(awkward_dir, "report_files"):
        lines = [line for line in (report["file_text"] or "").split("\n") if line]
        dataset_id = report["dataset_id"]
        if dataset_id in valid_schemas and lines[1:2] + lines[-1:] == [
            "---new tree---",
            "---end tree---",
        ]:
            nodes = brute_force.verify_subtree(
                lines[2:-1], *valid_schemas[dataset_id], valid_rows[dataset_id]
            )
            expected += [(report["report_id"], *node) for node in nodes]
    assert len({node[-1] for node in expected}) == 6
    assert collect_sorted_rows(
        datasets.verify_tree_reports(spark, awkward_dir)
    ) == sorted(expected)


@pytest.mark.parametrize(
    "plan",
    [
        datasets.verify_tree_reports,
        models.counterfactual_changes,
        models.explain_predictions,
        models.find_weak_slices,
        ratings.repair_training_rows,
    ],
)
def test_empty_input_returns_no_rows(spark, data_dir, tmp_path, plan):
    assert (
        collect_sorted_rows(plan(spark, copy_tables(data_dir, tmp_path, empty=True)))
        == []
    )
