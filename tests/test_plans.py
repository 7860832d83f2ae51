"""Tests that compare each deterministic built-in query with its DuckDB reference SQL."""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import copy_tables
from tests.support import (
    CLUSTER_PLAN_SETTINGS,
    assert_same_table,
    get_physical_plan,
    recorded_plans,
    collect_sorted_rows,
    run_sql,
    settings,
    subtrees_stay_small,
    tops_stay_on_spark,
    watched_actions,
)
from treeframe import Model
from treeframe.cli import main
from treeframe.plans import (
    datasets_sql,
    dealers_sql,
    inspections_sql,
    models_sql,
    ratings_sql,
    sales_sql,
    weather_sql,
)
from treeframe.plans.catalog import get_all_plans
from treeframe.session import get_shared_folder
from treeframe.sources.tables import load_table

REFERENCE_SQL = {
    "branch_totals": datasets_sql.BRANCH_TOTALS,
    "conflicting_examples": datasets_sql.CONFLICTING_EXAMPLES,
    "diff_tree_reports": datasets_sql.REPORT_CHANGES,
    "domain_cardinality": datasets_sql.DOMAIN_CARDINALITY,
    "domain_violations": datasets_sql.DOMAIN_VIOLATIONS,
    "extend_domains": datasets_sql.EXTENDED_DOMAINS,
    "header_faults": datasets_sql.HEADER_FAULTS,
    "import_tree_reports": datasets_sql.IMPORTED_NODES,
    "ingest_data_files": datasets_sql.LINE_OUTCOMES,
    "merge_counts": datasets_sql.MERGED_COUNTS,
    "rank_attributes": datasets_sql.ATTRIBUTE_RANKS,
    "retrain_changed_datasets": datasets_sql.RETRAINED_TREE_SIZES,
    "scan_domains": datasets_sql.DECLARED_VALUES,
    "score_from_reports": datasets_sql.REPORT_PREDICTIONS,
    "train_all_datasets": datasets_sql.DATASET_TREES,
    "validate_datasets": datasets_sql.DATASET_VERDICTS,
    "audit_trees": dealers_sql.TREE_AUDITS,
    "best_split": dealers_sql.BEST_SPLITS,
    "contingency_counts": dealers_sql.CONTINGENCY_COUNTS,
    "decide_nodes": dealers_sql.NODE_DECISIONS,
    "dense_counts": dealers_sql.DENSE_COUNTS,
    "expand_children": dealers_sql.NEXT_FRONTIER,
    "extract_rules": dealers_sql.LEAF_RULES,
    "frontier_rows": dealers_sql.FRONTIER_ROWS,
    "majority_label": dealers_sql.MAJORITY_LABELS,
    "node_purity": dealers_sql.NODE_PURITY,
    "predict_with_fallback": dealers_sql.FALLBACK_PREDICTIONS,
    "render_tree": dealers_sql.TREE_LINES,
    "resume_training": dealers_sql.FINISHED_TREES,
    "route_rows": dealers_sql.OFFER_ROUTES,
    "split_scores": dealers_sql.SPLIT_SCORES,
    "unpivot_candidates": dealers_sql.CANDIDATE_ROWS,
    "attribute_pair_gains": inspections_sql.PAIR_GAINS,
    "depth_sweep": inspections_sql.ACCURACY_BY_DEPTH,
    "derive_domains": inspections_sql.DERIVED_DOMAINS,
    "export_dataset_files": inspections_sql.EXPORTED_LINES,
    "fit_tree_limited": inspections_sql.LIMITED_TREE,
    "fit_tree_wide": inspections_sql.WIDE_TREE,
    "naive_bayes_baseline": inspections_sql.NAIVE_BAYES_PREDICTIONS,
    "numeric_cut_points": inspections_sql.CUT_POINTS,
    "prune_reduced_error": inspections_sql.REDUCED_ERROR_PRUNING,
    "rank_by_gain_ratio": inspections_sql.GAIN_RATIOS,
    "select_attributes_forward": inspections_sql.FORWARD_SELECTION,
    "select_roles": inspections_sql.CATEGORY_ROWS,
    "class_distribution": models_sql.CLASS_DISTRIBUTION,
    "compare_models": models_sql.MODEL_COMPARISON,
    "confusion_matrix": models_sql.CONFUSION_MATRIX,
    "leaf_drift": models_sql.LEAF_DRIFT,
    "predict": models_sql.PREDICTIONS,
    "predict_probabilities": models_sql.CLASS_PROBABILITIES,
    "upsert_predictions": models_sql.CURRENT_PREDICTIONS,
    "write_tree_report": models_sql.REPORT_LINES,
    "attribute_importance": ratings_sql.ATTRIBUTE_IMPORTANCE,
    "cross_validate": ratings_sql.FOLD_ACCURACY,
    "encode_values": ratings_sql.VALUE_POSITIONS,
    "fit_tree": ratings_sql.FULL_TREE,
    "fit_tree_class_weights": ratings_sql.CLASS_WEIGHTED_TREE,
    "fit_tree_per_dealer": ratings_sql.TREE_PER_DEALER,
    "monthly_backtest": ratings_sql.MONTHLY_ACCURACY,
    "prune_cost_complexity": ratings_sql.COST_COMPLEXITY_PRUNINGS,
    "train_and_score": ratings_sql.OFFER_SCORES,
    "fit_tree_joined_orders": sales_sql.ORDER_STATUS_TREE,
    "rank_bucketed_lineitems": sales_sql.LINEITEM_GAINS,
    "holdout_class_metrics": weather_sql.HOLDOUT_CLASS_METRICS,
}
# These results are random or approximate; test_ensembles and test_sketches check their guarantees.
QUERIES_WITHOUT_SQL = {
    "approx_domain_cardinality",
    "approx_frequent_values",
    "approx_quantile_buckets",
    "approx_split_scores",
    "bagged_forest",
    "boosted_trees",
}
# These queries are compared with brute-force implementations in test_diagnostics instead.
BRUTE_FORCE_QUERIES = {
    "counterfactual_changes",
    "explain_predictions",
    "find_weak_slices",
    "repair_training_rows",
    "verify_tree_reports",
}
PLAN_SETTINGS = {"small-data plans": {}, "cluster plans": CLUSTER_PLAN_SETTINGS}
MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module")
def awkward_dir(data_dir, tmp_path_factory):
    return copy_tables(data_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    return copy_tables(data_dir, tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="module")
def runs(request, spark, awkward_dir):
    """Return futures with the result and physical plans of each query the selected tests need.

    Planning time dominates small queries, so they run concurrently, each in its own session.
    """
    plans_by_session = defaultdict(list)

    def run_query(name, scale):
        session = spark.newSession()
        with settings(session, PLAN_SETTINGS[scale]):
            return (
                get_all_plans()[name](session, awkward_dir).toArrow(),
                plans_by_session[session],
            )

    get_shared_folder(spark)
    callspecs = (
        item.callspec for item in request.session.items if "runs" in item.fixturenames
    )
    run_keys = sorted(
        {(spec.params["name"], spec.params["scale"]) for spec in callspecs}
    )
    with watched_actions(
        lambda df: plans_by_session[df.sparkSession].append(get_physical_plan(df))
    ):
        with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
            return {key: pool.submit(run_query, *key) for key in run_keys}


def test_every_plan_has_test_coverage():
    assert (
        set(get_all_plans())
        == set(REFERENCE_SQL) | QUERIES_WITHOUT_SQL | BRUTE_FORCE_QUERIES
    )


@pytest.mark.parametrize("scale", PLAN_SETTINGS)
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_plan_matches_sql_without_cross_joins_or_row_udfs(
    runs, awkward_dir, name, scale
):
    result, plans = runs[name, scale].result()
    assert_same_table(result, run_sql(REFERENCE_SQL[name], awkward_dir))
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in "".join(plans)


@pytest.mark.parametrize("scale", PLAN_SETTINGS)
@pytest.mark.parametrize(
    ("name", "costly_step", "times"),
    [
        ("train_all_datasets", "grow_partition", 1),
        ("retrain_changed_datasets", "grow_partition", 2),
        ("rank_attributes", "posexplode(features", 1),
        ("branch_totals", "posexplode(features", 1),
        ("score_from_reports", "outlines(", 1),
    ],
)
def test_lookups_do_not_recompute_expensive_steps(
    runs, name, scale, costly_step, times
):
    assert "".join(runs[name, scale].result()[1]).count(costly_step) == times


@pytest.mark.parametrize(
    "name",
    [
        "attribute_importance",
        "fit_tree",
        "fit_tree_class_weights",
        "fit_tree_joined_orders",
        "holdout_class_metrics",
        "prune_cost_complexity",
        "train_and_score",
    ],
)
def test_single_tree_training_is_not_concentrated_in_one_task(spark, data_dir, name):
    with subtrees_stay_small():
        get_all_plans()[name](spark, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "bagged_forest",
        "cross_validate",
        "fit_tree_per_dealer",
        "monthly_backtest",
        "resume_training",
        "retrain_changed_datasets",
        "train_all_datasets",
    ],
)
def test_top_levels_of_keyed_trees_use_count_aggregations(spark, data_dir, name):
    with recorded_plans() as plans, tops_stay_on_spark():
        get_all_plans()[name](spark, data_dir)
    aggregation_plans = [plan for plan in plans if "posexplode(features" in plan]
    assert len(aggregation_plans) >= 2 and not any(
        "MapInArrow" in plan for plan in aggregation_plans
    )


def test_downstream_job_loads_model_from_output_dir(spark, data_dir, tmp_path):
    cli_args = [
        data_dir,
        str(tmp_path / "result"),
        "--output-dir",
        str(tmp_path / "cars"),
    ]
    assert main(["query", "predict", *cli_args]) == 1
    assert main(["query", "fit_tree", *cli_args]) == 0
    model = Model.load(spark, str(tmp_path / "cars" / "model"))
    predictions_df = model.predict(load_table(spark, data_dir, "car_offers"))
    expected = run_sql(REFERENCE_SQL["train_and_score"], data_dir).drop_columns("path")
    assert_same_table(predictions_df.select(expected.column_names).toArrow(), expected)


@pytest.mark.parametrize(
    ("name", "n_rows", "zeros"),
    [
        ("approx_domain_cardinality", 15, ["n_null", "n_values"]),
        ("approx_split_scores", 12, ["n_sample", "gain"]),
        ("attribute_pair_gains", 66, ["joint_gain", "interaction", "mutual_info"]),
        ("rank_bucketed_lineitems", 4, ["n", "cond_entropy", "gain"]),
        ("rank_by_gain_ratio", 15, ["n_values", "gain", "split_info", "gain_ratio"]),
    ],
)
def test_plan_returns_zero_filled_rows_for_empty_tables(
    spark, empty_dir, name, n_rows, zeros
):
    assert (
        collect_sorted_rows(get_all_plans()[name](spark, empty_dir), *zeros)
        == [(0,) * len(zeros)] * n_rows
    )


@pytest.mark.parametrize(
    "name",
    [
        "cross_validate",
        "depth_sweep",
        "export_dataset_files",
        "merge_counts",
        "numeric_cut_points",
        "resume_training",
        "train_all_datasets",
    ],
)
def test_plan_matches_sql_on_empty_tables(spark, empty_dir, name):
    result_df = get_all_plans()[name](spark, empty_dir)
    assert_same_table(result_df.toArrow(), run_sql(REFERENCE_SQL[name], empty_dir))


@pytest.mark.parametrize(
    ("name", "n_columns"),
    [("predict", 8), ("rank_by_gain_ratio", 16), ("validate_datasets", 2)],
)
def test_plan_scans_table_once_with_column_pruning(spark, data_dir, name, n_columns):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = get_physical_plan(get_all_plans()[name](spark, data_dir))
    assert [scan.count(":") for scan in re.findall("ReadSchema: (.*)", plan)] == [
        n_columns
    ]
