"""Tests for forests and boosting: holdout accuracy, reproducibility, and degenerate inputs."""

from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction

import pytest

from tests import brute_force
from tests.samples import NOISY_DOMAINS, generate_noisy_rows
from tests.support import (
    get_data_dir,
    get_physical_plan,
    recorded_plans,
    collect_sorted_rows,
    run_sql,
    settings,
    create_df,
    create_string_df,
    watched_actions,
)
from treeframe import GrowthRules, Limit, Schema
from treeframe.operators import ballots as committee
from treeframe.operators import lookahead
from treeframe.operators.ensembles import boost, grow_forest
from treeframe.operators.examples import balance_classes, aggregate_examples
from treeframe.operators.lookahead import grow_shallow
from treeframe.operators.staging import checkpointed
from treeframe.operators.trees import complete_trees
from treeframe.operators.validation import validate_rows
from treeframe.plans import inspections

ATTRIBUTES = list(NOISY_DOMAINS)[:-1]


def create_df_with_ids(spark, rows, attributes):
    rows_with_ids = [(str(index), *row) for index, row in enumerate(rows)]
    return create_string_df(spark, rows_with_ids, ["id", *attributes, "label"])


@pytest.mark.parametrize(
    ("plan", "lead", "most_support"),
    [(inspections.bagged_forest, 0.25, 20), (inspections.boosted_trees, 0.22, 1)],
)
def test_holdout_accuracy_exceeds_majority_class_baseline(
    spark, plan, lead, most_support
):
    data_dir = get_data_dir("sf0.01")
    holdout_sql = "FROM inspections WHERE verdict IS NOT NULL AND inspection_id % 5 = 0"
    rows = run_sql(holdout_sql, data_dir).to_pylist()
    labels = {row["inspection_id"]: row["verdict"] for row in rows}
    predictions = collect_sorted_rows(plan(spark, data_dir))

    assert [row_id for row_id, _, _ in predictions] == sorted(labels)
    assert all(0 < support <= most_support for _, _, support in predictions)
    n_correct = sum(
        labels[row_id] == prediction for row_id, prediction, _ in predictions
    )
    assert (n_correct - max(Counter(labels.values()).values())) / len(labels) > lead


def test_forest_depends_on_seed_but_not_on_partitioning(spark):
    train_df = create_df_with_ids(spark, generate_noisy_rows(400, 14), ATTRIBUTES)

    def train_forest(df, seed):
        rules = GrowthRules(max_depth=2, attributes_per_split=2, seed=seed)
        nodes_df = grow_forest(df, ATTRIBUTES, "id", 6, rules).nodes
        return collect_sorted_rows(
            nodes_df, "path", "tree_no", "split_attr_idx", "n", "label"
        )

    nodes = train_forest(train_df, 1)
    assert (
        train_forest(train_df.repartition(7), 1) == nodes != train_forest(train_df, 2)
    )
    roots = nodes[:6]
    assert all(320 < n < 480 for _, _, _, n, _ in roots)
    assert (
        len({n for _, _, _, n, _ in roots})
        > 1
        < len({split for _, _, split, _, _ in roots})
    )


@pytest.mark.parametrize(
    ("block_nodes", "unrolled"),
    [(Limit.BLOCK_NODES.default, 10**6), (Limit.BLOCK_NODES.default, 2), (60, 2)],
    ids=["written out", "looped", "joined"],
)
def test_votes_match_brute_force_with_unseen_values(
    spark, monkeypatch, block_nodes, unrolled
):
    monkeypatch.setattr(committee, "UNROLLED_INTEGERS", unrolled)
    train_df = create_df_with_ids(spark, generate_noisy_rows(80, 18), ATTRIBUTES)
    rules = GrowthRules(max_depth=3, attributes_per_split=2)
    forest = grow_forest(train_df, ATTRIBUTES, "id", 4, rules)
    trees = {}
    for tree_no, *node in collect_sorted_rows(
        forest.nodes, "tree_no", "path", "split_attr_idx", "label"
    ):
        trees.setdefault(tree_no, {})[node[0]] = node

    def predict_label(tree, row):
        path, split, label = tree[""]
        while split is not None and row[split] in forest.schema.values[split]:
            child = brute_force.child_path(
                path, forest.schema.values[split].index(row[split])
            )
            if child not in tree:
                break
            path, split, label = tree[child]
        return label

    rows = [*generate_noisy_rows(60, 19), ("new",) * 6]
    expected = []
    for index, row in enumerate(rows):
        vote_counts = Counter(predict_label(tree, row) for tree in trees.values())
        votes, prediction = max((votes, label) for label, votes in vote_counts.items())
        expected.append((str(index), prediction, votes, votes / 4))
    unlabelled_df = create_df_with_ids(spark, rows, ATTRIBUTES).drop("label")
    with settings(spark, {Limit.BLOCK_NODES.setting: block_nodes}):
        predictions_df = forest.vote(unlabelled_df, "id")
    assert "hashpartitioning" not in get_physical_plan(predictions_df)
    assert collect_sorted_rows(predictions_df) == sorted(expected)


def test_boosting_weights_match_hand_computed_values(spark):
    # The first stump splits on b and misclassifies 3 of 10 rows. After reweighting, those rows
    # carry 7 of the total weight of 14, and the stump on a misclassifies two of the other rows.
    data = ["xup"] * 2 + ["xvp"] * 3 + ["yvq"] * 3 + ["yup", "xvq"]
    data = create_df_with_ids(spark, data, "ab")
    ensemble = boost(data, "ab", 2, GrowthRules(max_depth=1))
    roots = collect_sorted_rows(
        ensemble.nodes.filter("depth = 0"), "tree_no", "split_attr_idx", "vote_weight"
    )
    assert [split for _, split, _ in roots] == [1, 0]
    assert [weight for _, _, weight in roots] == pytest.approx(
        [math.log(7 / 3), math.log(6)]
    )


def test_boosting_materializes_examples_once_and_is_independent_of_limits(spark):
    train_df = create_df_with_ids(spark, generate_noisy_rows(150, 15), ATTRIBUTES)

    def train_ensemble():
        nodes_df = boost(train_df, ATTRIBUTES, 4, GrowthRules(max_depth=1)).nodes
        return collect_sorted_rows(
            nodes_df, "tree_no", "path", "split_attr_idx", "label", "vote_weight"
        )

    materialized_columns = []
    with watched_actions(lambda df: materialized_columns.extend(df.columns)):
        baseline = train_ensemble()
    assert materialized_columns.count("features") == 1 and baseline[-1][0] == 3
    with settings(
        spark, {Limit.TASK_CELLS.setting: 400, Limit.BLOCK_NODES.setting: 10}
    ):
        assert train_ensemble() == baseline


@pytest.mark.parametrize(
    ("width", "rules"),
    [
        (5, GrowthRules(2)),
        (2, GrowthRules(2)),
        (5, GrowthRules(2, min_rows=40, min_gain=0.05)),
    ],
    ids=["plain", "two attributes", "limited"],
)
def test_two_levels_from_one_scan_match_brute_force(spark, width, rules):
    domains = {
        name: NOISY_DOMAINS[name]
        for name in [*ATTRIBUTES[:width], list(NOISY_DOMAINS)[-1]]
    }
    rows = [(*row[:width], row[-1]) for row in generate_noisy_rows(150, 21)]
    schema = Schema.declare(domains)
    examples = balance_classes(
        aggregate_examples(
            validate_rows(create_string_df(spark, rows, domains), schema)
        )
    )
    nodes_df = grow_shallow(examples, schema, rules)
    assert get_physical_plan(nodes_df).count("Generate posexplode") == 1

    def can_split(depth, n, gain):
        return depth < 2 and n >= rules.min_rows and gain >= (rules.min_gain or -1)

    class_weights = {
        label: Fraction(1, n) for label, n in Counter(row[-1] for row in rows).items()
    }
    expected = brute_force.grow(rows, list(domains.values()), can_split, class_weights)
    assert (
        collect_sorted_rows(
            complete_trees(nodes_df, schema), "path", "split_attr_idx", "n", "label"
        )
        == expected
    )


def test_codegen_for_max_attribute_pairs_stays_within_jit_limit(spark, capsys):
    jit_limit_bytes = 8_000
    domains = {
        f"a{index}": ["x", "y"] for index in range(lookahead.MAX_PAIRED_ATTRIBUTES + 1)
    }
    rows = [(value,) * len(domains) for value in "xy"]
    schema = Schema.declare(domains)
    examples = balance_classes(
        aggregate_examples(
            validate_rows(create_string_df(spark, rows, domains), schema)
        )
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        grow_shallow(examples, schema, GrowthRules(2)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) <= jit_limit_bytes


def test_additional_trees_rescale_weights_without_growing_the_plan(spark):
    schema = Schema.declare({"a": ["x", "y"], "label": ["p", "q"]})
    node_schema = (
        "depth int, path string, kind string, split_attr_idx int, label string"
    )
    children = [(1, "0", "leaf", None, "p"), (1, "1", "leaf", None, "q")]
    stump_df = create_df(spark, [(0, "", "inner", 0, "p"), *children], node_schema)
    leaf_df = create_df(spark, [(0, "", "leaf", None, "q")], node_schema)
    examples = [([position], label, 1.0) for position in (0, 1) for label in "pq"]
    df = create_df(spark, examples, "features array<int>, label string, weight double")
    first_round = committee.ReweightedExamples(checkpointed(df), schema).after(
        stump_df, 1.0, 2.0
    )
    third_round = first_round.after(leaf_df, 1.0, 3.0).after(stump_df, 5.0, 7.0)
    assert [weight for _, _, weight in collect_sorted_rows(third_round.rows)] == [
        15,
        14,
        42,
        5,
    ]
    assert get_physical_plan(third_round.rows).count("\n") == get_physical_plan(
        first_round.rows
    ).count("\n")
    with settings(spark, {Limit.BLOCK_NODES.setting: 8}):
        partly_joined = first_round.after(leaf_df, 1.0, 3.0).after(stump_df, 5.0, 7.0)
    # The first stump fills the block, so the leaf falls back to a join and the last stump starts
    # a new loop.
    assert len(third_round.judges) == 3 and len(partly_joined.judges) == 1
    assert collect_sorted_rows(partly_joined.rows, *df.columns) == collect_sorted_rows(
        third_round.rows
    )


def test_each_boosting_round_scans_examples_once(spark, monkeypatch):
    train_df = create_df_with_ids(spark, generate_noisy_rows(300, 16), ATTRIBUTES)

    def train_ensemble():
        nodes_df = boost(train_df, ATTRIBUTES, 3, GrowthRules(max_depth=2)).nodes
        return collect_sorted_rows(
            nodes_df, "tree_no", "path", "split_attr_idx", "n", "label", "vote_weight"
        )

    with recorded_plans() as plans:
        lookahead_nodes = train_ensemble()
    assert sum("features" in plan and "weight" in plan for plan in plans) == 3
    monkeypatch.setattr(lookahead, "MAX_PAIRED_ATTRIBUTES", 0)
    assert lookahead_nodes == train_ensemble() and lookahead_nodes[-1][0] == 2


@pytest.mark.parametrize(
    "rows", [["xp", "yp"], ["xp", "xq"]], ids=["one class", "pure noise"]
)
def test_boosting_stops_early_on_degenerate_data(spark, rows):
    ensemble = boost(
        create_df_with_ids(spark, rows, "a"), "a", 10, GrowthRules(max_depth=2)
    )
    assert ensemble.n_trees == 1
    unseen_df = create_df_with_ids(spark, ["zp"], "a")
    assert collect_sorted_rows(
        ensemble.vote(unseen_df, "id"), "prediction", "vote_share"
    ) == [(rows[1][1], 1.0)]
