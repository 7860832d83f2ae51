"""Tests for tree growth: known trees, rule edge cases, and parity with a brute-force learner."""

from __future__ import annotations

import hashlib
from collections import Counter
from fractions import Fraction
from unittest.mock import patch

import pytest

from tests import brute_force
from tests.samples import (
    CAR_DOMAINS,
    NOISY_DOMAINS,
    TENNIS_DOMAINS,
    TENNIS_ROWS,
    TENNIS_TREE,
    generate_car_rows,
    generate_noisy_rows,
)
from tests.support import (
    count_jobs,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    create_df,
    create_string_df,
)
from treeframe import GrowthRules, Limit, Model, Schema, fit, fit_table
from treeframe.errors import InvalidRowsError, SchemaError
from treeframe.operators import growth, subtrees
from treeframe.operators.examples import balance_classes, aggregate_examples
from treeframe.operators.validation import validate_rows

NODE_FIELDS = ("path", "split_attr_idx", "n", "label")
NOISY_SCHEMA = Schema.declare(NOISY_DOMAINS)
NOISY_DOMAIN_VALUES = list(NOISY_DOMAINS.values())
XOR = "0,0,n; 0,1,y; 1,0,y; 1,1,n"


@pytest.fixture(
    params=[Limit.TASK_CELLS.default, 0], ids=["in tasks", "by aggregation"]
)
def either_method(request, spark):
    with settings(spark, {Limit.TASK_CELLS.setting: request.param}):
        yield


def fit_text(spark, domains, text):
    rows = [row.split(",") for row in text.split("; ") if row]
    return fit(create_string_df(spark, rows, domains), Schema.declare(domains))


def render_tree_lines(model):
    return [line for _, line in collect_sorted_rows(model.render())]


def test_tennis_tree(spark, either_method):
    model = fit(
        create_string_df(spark, TENNIS_ROWS, TENNIS_DOMAINS),
        Schema.declare(TENNIS_DOMAINS),
    )
    assert render_tree_lines(model) == TENNIS_TREE
    nodes = collect_sorted_rows(model.nodes, "path", "node_id", "gain")
    assert [node_id for _, node_id, _ in nodes] == [0, 1, 4, 5, 2, 3, 10, 11]
    assert nodes[0][2] == pytest.approx(0.246750, abs=1e-6)


def test_car_tree(spark, either_method):
    model = fit(
        create_string_df(spark, generate_car_rows(), CAR_DOMAINS),
        Schema.declare(CAR_DOMAINS),
    )
    lines = render_tree_lines(model)
    assert (len(lines), sum(" : " in line for line in lines)) == (407, 296)
    digest = hashlib.sha256("".join(f"{line}\n" for line in lines).encode()).hexdigest()
    assert digest == "26407c491de71f6216372a9def457d86a019e6cdd4afb40a935286bf36957fc0"


@pytest.mark.parametrize(
    ("values", "classes", "rows", "expected"),
    [
        pytest.param(
            "zx", "pq", "x,p; z,q", ["a = z : q", "a = x : p"], id="declared order"
        ),
        pytest.param(
            "x", ["9", "10"], "x,9; x,10", ["a = x : 9"], id="tie to greatest text"
        ),
        pytest.param("x", "pq", "x,p; x,p; x,q", ["a = x : p"], id="out of attributes"),
        pytest.param(
            "xy", "pq", "x,p; x,q", ["a = x : q", "a = y : null"], id="empty branch"
        ),
        pytest.param("xy", "pq", "x,p; y,p", [], id="pure root"),
    ],
)
def test_small_trees(spark, either_method, values, classes, rows, expected):
    assert (
        render_tree_lines(fit_text(spark, {"a": values, "class": classes}, rows))
        == expected
    )


def test_empty_input_produces_empty_root(spark):
    nodes_df = fit_text(spark, {"a": "x", "class": "p"}, "").nodes
    assert collect_sorted_rows(nodes_df, *NODE_FIELDS, "node_id", "parent_id") == [
        ("", None, 0, None, 0, -1)
    ]


def test_splits_on_zero_gain_and_node_ids_account_for_class_count(spark, either_method):
    nodes_df = fit_text(spark, {"a": "01", "b": "01", "class": "nym"}, XOR).nodes
    assert collect_sorted_rows(
        nodes_df, "node_id", "parent_id", "split_attr", "n", "label"
    ) == [
        (0, -1, "a", 4, "y"),
        (1, 0, "b", 2, "y"),
        (2, 0, "b", 2, "y"),
        (4, 1, None, 1, "n"),
        (5, 1, None, 1, "y"),
        (7, 2, None, 1, "y"),
        (8, 2, None, 1, "n"),
    ]


def test_skewed_segments_match_brute_force(spark, any_scale):
    segments = {
        "hot": generate_noisy_rows(900, 1),
        "warm": generate_noisy_rows(60, 2),
        "lone": generate_noisy_rows(1, 3),
    }
    rows = [
        (name, *row) for name, segment_rows in segments.items() for row in segment_rows
    ]
    rows.append((None, *rows[0][1:]))
    df = create_string_df(spark, rows, ["segment", *NOISY_DOMAINS]).repartition(5)
    nodes_df = fit(df, NOISY_SCHEMA, by=["segment"]).nodes
    assert collect_sorted_rows(nodes_df, "segment", *NODE_FIELDS) == [
        (name, *node)
        for name in sorted(segments)
        for node in brute_force.grow(segments[name], NOISY_DOMAIN_VALUES)
    ]


def test_nodes_spanning_arrow_batches_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(subtrees, "BATCH_EXAMPLES", 10)
    segments = {str(seed): generate_noisy_rows(4 + 9 * seed, seed) for seed in range(8)}
    rows = [
        (name, *row) for name, segment_rows in segments.items() for row in segment_rows
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        model = fit(
            create_string_df(spark, rows, ["segment", *NOISY_DOMAINS]),
            NOISY_SCHEMA,
            ["segment"],
        )
        assert collect_sorted_rows(model.nodes, "segment", *NODE_FIELDS) == [
            (name, *node)
            for name, segment_rows in segments.items()
            for node in brute_force.grow(segment_rows, NOISY_DOMAIN_VALUES)
        ]


def test_stopping_criteria_match_brute_force(spark, either_method):
    rows = generate_noisy_rows(500, 4)
    rules = GrowthRules(max_depth=3, min_rows=40, min_gain=0.05)
    nodes_df = fit(
        create_string_df(spark, rows, NOISY_DOMAINS), NOISY_SCHEMA, rules=rules
    ).nodes
    expected = brute_force.grow(
        rows,
        NOISY_DOMAIN_VALUES,
        lambda depth, n, gain: depth < 3 and n >= 40 and gain >= 0.05,
    )
    assert len(expected) > 20
    assert collect_sorted_rows(nodes_df, *NODE_FIELDS) == expected


def test_last_level_uses_aggregation_even_when_node_fits_in_one_task(spark):
    rows = generate_noisy_rows(500, 4)
    expected = brute_force.grow(
        rows, NOISY_DOMAIN_VALUES, lambda depth, n, gain: depth < 2
    )
    df = create_string_df(spark, rows, NOISY_DOMAINS)
    with patch.object(growth, "_task_cells", lambda spark, cells: cells - 1):
        nodes_df = fit(df, NOISY_SCHEMA, rules=GrowthRules(max_depth=2)).nodes
    assert "MapInArrow" not in get_physical_plan(nodes_df)
    assert collect_sorted_rows(nodes_df, *NODE_FIELDS) == expected


def test_class_weights_match_brute_force(spark, either_method):
    rows = generate_noisy_rows(200, 5)
    class_counts = Counter(row[-1] for row in rows)
    class_weights = {label: Fraction(1, count) for label, count in class_counts.items()}
    examples = aggregate_examples(
        validate_rows(create_string_df(spark, rows, NOISY_DOMAINS), NOISY_SCHEMA)
    )
    nodes_df = Model.grow(balance_classes(examples), NOISY_SCHEMA).nodes
    assert collect_sorted_rows(nodes_df, *NODE_FIELDS) == brute_force.grow(
        rows, NOISY_DOMAIN_VALUES, weight_of=class_weights
    )


def test_attribute_sampling_depends_on_seed_but_not_on_growth_method(spark):
    df = create_string_df(spark, generate_noisy_rows(300, 6), NOISY_DOMAINS)

    def train_tree(seed):
        rules = GrowthRules(max_depth=3, attributes_per_split=2, seed=seed)
        return collect_sorted_rows(
            fit(df, NOISY_SCHEMA, rules=rules).nodes, *NODE_FIELDS
        )

    task_local_nodes = train_tree(1)
    assert train_tree(2) != task_local_nodes
    with settings(spark, {Limit.TASK_CELLS.setting: 0}):
        assert train_tree(1) == task_local_nodes


def test_job_count_is_independent_of_node_count(spark):
    def count_training_jobs(n_trees):
        rows = [
            (str(tree), *row.split(","))
            for tree in range(n_trees)
            for row in XOR.split("; ")
        ]
        df = create_string_df(spark, rows, ["tree", "a", "b", "class"])
        schema = Schema.declare({"a": "01", "b": "01", "class": "ny"})
        return count_jobs(spark, lambda: fit(df, schema, ["tree"]).nodes.collect())

    static_plan_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, {Limit.TASK_CELLS.setting: 2, **static_plan_conf}):
        assert count_training_jobs(200) == count_training_jobs(2)


def test_typed_columns_are_cast_to_string_regardless_of_name(spark, any_scale):
    rows = [
        (size, size % 2 == 0, "big" if size > 8 else "small") for size in range(1, 12)
    ]
    rows += [(None, True, "small"), (3, None, None)]
    df = create_df(spark, rows, "`size. cm` int, n boolean, status string")
    model = fit_table(df, ["n", "size. cm"], "status")
    assert render_tree_lines(model)[:4] == [
        "size. cm = 1 : small",
        "size. cm = 10 : big",
        "size. cm = 11 : big",
        "size. cm = 2 : small",
    ]
    predictions_df = model.predict(df.dropna(subset="status"))
    assert all(
        status == prediction
        for status, prediction in collect_sorted_rows(
            predictions_df, "status", "prediction"
        )
    )


def test_aggregating_duplicate_rows_does_not_change_tree(spark):
    df = create_string_df(spark, TENNIS_ROWS * 3, TENNIS_DOMAINS)
    *attributes, target = TENNIS_DOMAINS
    merged, unmerged = (
        collect_sorted_rows(
            fit_table(df, attributes, target, merge_equal_rows=merge).nodes,
            *NODE_FIELDS,
        )
        for merge in (True, False)
    )
    assert merged == unmerged and len(merged) == 8


def test_grouping_key_cannot_shadow_node_column(spark):
    with pytest.raises(SchemaError, match="'depth'"):
        fit_table(
            create_string_df(spark, [], ["depth", "a", "class"]),
            ["a"],
            "class",
            by=["depth"],
        )


def test_invalid_rows_raise_or_are_quarantined(spark, tmp_path):
    rows = [("x", "p"), ("w", "p"), ("w", "p"), ("x", None)]
    df = create_string_df(spark, rows, ["status", "class"])
    schema = Schema.declare({"status": "x", "class": "p"})
    with pytest.raises(
        InvalidRowsError, match="3 invalid.*'w' in 2; the class is missing in 1"
    ):
        fit(df, schema)
    model = fit(df, schema, quarantine=str(tmp_path / "bad"))
    assert collect_sorted_rows(model.nodes, "n", "label") == [(1, "p")]
    quarantine_df = spark.read.parquet(str(tmp_path / "bad"))
    assert collect_sorted_rows(quarantine_df, "record.*", "bad_idx", "copies") == [
        ("w", "p", 0, 2),
        ("x", None, 1, 1),
    ]


@pytest.mark.parametrize("domains", [{"class": "pq"}, {"a": "xx", "class": "p"}])
def test_invalid_schemas_are_rejected(domains):
    with pytest.raises(SchemaError):
        Schema.declare(domains)
