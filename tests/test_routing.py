"""Tests for tree traversal, ancestor lookup and pruning against brute force, across block sizes."""

from __future__ import annotations

import random
import re

import pytest

from tests import brute_force
from tests.samples import NOISY_DOMAINS, generate_noisy_rows
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    settings,
    create_df,
    create_string_df,
)
from treeframe import (
    Limit,
    MalformedTreeError,
    Model,
    Schema,
    SchemaError,
    fit,
    fit_table,
)
from treeframe.operators.pruning import prune
from treeframe.operators.trees import audit, with_used_attributes

SCHEMA = Schema.declare(NOISY_DOMAINS)
DOMAIN_VALUES = list(NOISY_DOMAINS.values())
TREE = brute_force.grow(generate_noisy_rows(300, 7), DOMAIN_VALUES)
SPLITS = {path: split for path, split, _, _ in TREE}
LABELS = {path: label for path, _, _, label in TREE}
NODE_COLUMNS = "path string, depth int, kind string, split_attr_idx int, label string"


@pytest.fixture(scope="module")
def nodes(spark):
    rows = [
        (
            path,
            path.count(".") + bool(path),
            "leaf" if split is None else "inner",
            split,
            label,
        )
        for path, split, _, label in TREE
    ]
    return create_df(spark, rows, NODE_COLUMNS)


@pytest.fixture(
    params=[Limit.BLOCK_NODES.default, 50], ids=["one block", "three tiers"]
)
def any_block_size(request, spark):
    with settings(spark, {Limit.BLOCK_NODES.setting: request.param}):
        yield


def test_traversal_matches_brute_force(spark, nodes, any_block_size):
    rng = random.Random(8)
    rows = [
        (
            str(index),
            *(rng.choice([value] * 12 + [None, "new", "unseen"]) for value in row[:-1]),
        )
        for index, row in enumerate(generate_noisy_rows(400, 9))
    ] * 2
    expected = []
    for index, *values in rows:
        path = brute_force.trace_decision_path(TREE, DOMAIN_VALUES, values)[-1]
        result = ("leaf", LABELS[path]) if SPLITS[path] is None else ("stuck", None)
        expected.append((index, path, *result))
    df = create_string_df(spark, rows, ["features", *SCHEMA.attributes])
    predictions_df = Model(nodes, SCHEMA).predict(df)
    assert collect_sorted_rows(
        predictions_df, "features", "path", "outcome", "prediction"
    ) == sorted(expected)


def test_prediction_uses_one_broadcast_join_without_shuffle(spark, nodes):
    df = create_string_df(spark, generate_noisy_rows(5, 1), NOISY_DOMAINS)
    plan = get_physical_plan(Model(nodes, SCHEMA).predict(df))
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1
    assert "hashpartitioning" not in plan


def test_malformed_tree_is_detected_and_rejected(spark, nodes, any_block_size):
    leaves = [path for path, split in SPLITS.items() if split is None]
    duplicate_df = nodes.filter(f"path = '{leaves[0]}'")
    malformed_df = nodes.filter(f"path NOT IN ('{leaves[1]}', '{leaves[-1]}')").union(
        duplicate_df
    )
    assert collect_sorted_rows(
        audit(nodes, SCHEMA), "n_nodes", "n_missing", "n_surplus"
    ) == [(len(TREE), 0, 0)]
    assert collect_sorted_rows(
        audit(malformed_df, SCHEMA), "n_missing", "n_surplus"
    ) == [(2, 1)]
    with pytest.raises(MalformedTreeError):
        Model(malformed_df, SCHEMA).predict(create_string_df(spark, [], NOISY_DOMAINS))


def test_duplicate_node_does_not_mask_missing_sibling(spark):
    rows = [
        ("", 0, "inner", 0, "p"),
        ("0", 1, "leaf", None, "p"),
        ("0", 1, "leaf", None, "p"),
    ]
    model = Model(
        create_df(spark, rows, NODE_COLUMNS), Schema.declare({"a": "xy", "class": "pq"})
    )
    with pytest.raises(MalformedTreeError):
        model.predict(create_string_df(spark, ["y"], ["a"]))


def test_prediction_never_overwrites_a_column(spark):
    df = create_string_df(spark, [("x", "won"), ("y", "lost")], ["a", "Outcome"])
    model = fit_table(df, ["a"], "Outcome")
    with pytest.raises(SchemaError, match="'outcome'"):
        model.predict(df)
    predictions_df = model.predict(df, outcome="walk")
    assert predictions_df.columns == ["a", "Outcome", "path", "walk", "prediction"]
    expected = [("x", "won", "0", "leaf", "won"), ("y", "lost", "1", "leaf", "lost")]
    assert collect_sorted_rows(predictions_df) == expected


def test_saved_model_preserves_null_category_handling(spark, tmp_path):
    df = create_string_df(spark, [(None, "p"), ("x", "q")], ["a", "class"])
    fit_table(df, ["a"], "class").save(str(tmp_path / "derived"))
    declared_schema = Schema.declare({"a": "?x", "class": "pq"})
    fit(df.fillna("?"), declared_schema).save(str(tmp_path / "declared"))
    for name, expected_for_null in (("derived", "p"), ("declared", None)):
        predictions_df = Model.load(spark, str(tmp_path / name)).predict(df)
        assert collect_sorted_rows(predictions_df, "a", "prediction") == [
            (None, expected_for_null),
            ("x", "q"),
        ]


def test_wide_row_prediction_uses_whole_stage_codegen_and_preserves_columns(
    spark, nodes
):
    templates = (
        "length(b) + {}",
        "nullif(a, 'z') || {}",
        "map(d, {})",
        "struct(a, {})",
        "NULL",
    )
    extra_exprs = [f"{templates[i % 5].format(i)} AS `extra.{i}`" for i in range(150)]
    narrow_df = create_string_df(
        spark, generate_noisy_rows(20, 21), NOISY_DOMAINS
    ).checkpoint()
    model = Model(nodes, SCHEMA)
    predictions_df = model.predict(narrow_df.selectExpr(*extra_exprs, "*"))
    assert (
        predictions_df.collect()
        == model.predict(narrow_df).selectExpr(*extra_exprs, "*").collect()
    )
    final_plan = get_physical_plan(predictions_df).split("Initial Plan")[0]
    assert re.search(r"\*\(\d+\) BroadcastHashJoin", final_plan)
    assert all(
        "*(" in line for line in final_plan.splitlines() if "first_child" in line
    )


def test_used_attributes_match_ancestor_splits(nodes, any_block_size):
    def get_ancestor_splits(path):
        segments = path.split(".") if path else []
        return [SPLITS[".".join(segments[:depth])] for depth in range(len(segments))]

    assert collect_sorted_rows(with_used_attributes(nodes, SCHEMA), "path", "used") == [
        (p, get_ancestor_splits(p)) for p in SPLITS
    ]


def test_pruning_matches_brute_force(spark, nodes, any_block_size):
    correct_counts = dict.fromkeys(SPLITS, 0)
    for row in generate_noisy_rows(300, 7)[:200] + generate_noisy_rows(150, 10):
        for path in brute_force.trace_decision_path(TREE, DOMAIN_VALUES, row):
            correct_counts[path] += LABELS[path] == row[-1]
    _, retained_paths = brute_force.prune(TREE, DOMAIN_VALUES, correct_counts)
    assert (
        len(retained_paths) < len(TREE)
        and max(path.count(".") for path in retained_paths) >= 3
    )

    scored_nodes_df = nodes.join(
        create_df(spark, correct_counts.items(), "path string, merit bigint"), "path"
    )
    assert collect_sorted_rows(
        prune(scored_nodes_df, SCHEMA, [], "merit"), "path", "kind"
    ) == [
        (path, "inner" if brute_force.child_path(path, 0) in retained_paths else "leaf")
        for path in sorted(retained_paths)
    ]


def test_save_and_load_preserves_predictions(spark, tmp_path, any_scale):
    rows = [("north", *row) for row in generate_noisy_rows(40, 11)] + [
        ("south", *generate_noisy_rows(1, 12)[0])
    ]
    df = create_string_df(spark, rows, ["region", *NOISY_DOMAINS])
    model = fit(df, SCHEMA, by=["region"]).save(str(tmp_path))
    loaded_model = Model.load(spark, str(tmp_path))
    assert loaded_model.keys == ("region",)
    assert collect_sorted_rows(
        loaded_model.schema.domains(spark)
    ) == collect_sorted_rows(SCHEMA.domains(spark))
    assert collect_sorted_rows(loaded_model.predict(df)) == collect_sorted_rows(
        model.predict(df)
    )
