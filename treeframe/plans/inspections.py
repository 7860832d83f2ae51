"""Queries over ``inspections``, a wide typed table with no declared domains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from treeframe.functions.sampling import assign_fold
from treeframe.model import Model, fit_table
from treeframe.operators import domains, evaluation, pruning, ranking, sketches
from treeframe.operators.bayes import naive_bayes
from treeframe.operators.ensembles import Ensemble, boost, grow_forest
from treeframe.operators.rules import FULL_GROWTH, GrowthRules
from treeframe.operators.staging import checkpointed
from treeframe.session import new_run_folder
from treeframe.sources.delimited import export_dataset
from treeframe.sources.tables import load_table
from treeframe.sources.textfiles import read_lines, read_ordered_lines

ID_COLUMN = "inspection_id"
TARGET_COLUMN = "verdict"
CHECK_COLUMNS = (
    "engine",
    "gearbox",
    "brakes",
    "tyres",
    "rust",
    "underside",
    "fuel",
    "shape",
    "owners",
    "key_count",
    "imported",
    "converted",
)
CODE_COLUMNS = ("workshop", "model_code", "defect_code")
NUMERIC_COLUMNS = ("mileage_km", "age_months", "exhaust")
# One in every HOLDOUT_MODULUS inspections is held out from training for evaluation.
HOLDOUT_MODULUS = 5


def select_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the twelve categorical features and the label of every inspection."""
    return domains.select_roles(
        _load_inspections(spark, data_dir), CHECK_COLUMNS, TARGET_COLUMN, [ID_COLUMN]
    )


def derive_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the ordered domains of the check, code and verdict columns, at any cardinality."""
    attributes = [*CHECK_COLUMNS, *CODE_COLUMNS]
    inspections_df = domains.select_roles(
        _load_inspections(spark, data_dir), attributes, TARGET_COLUMN
    )
    return domains.derive_domains(
        inspections_df.withColumnRenamed("label", TARGET_COLUMN),
        attributes,
        TARGET_COLUMN,
    )


def export_dataset_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labelled inspections as header and data files, and read them back."""
    run_dir = output_dir or new_run_folder(spark, "export")
    header_path = f"{run_dir}/header"
    data_path = f"{run_dir}/data"
    export_dataset(
        _load_inspections(spark, data_dir),
        CHECK_COLUMNS,
        TARGET_COLUMN,
        header_path,
        data_path,
    )
    header_df = read_ordered_lines(spark, header_path).selectExpr(
        "'header' AS file", "CAST(line_no AS INT) AS line_no", "line"
    )
    return header_df.union(
        read_lines(spark, data_path).selectExpr("'data'", "NULL", "line")
    )


def rank_by_gain_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the check and code columns by gain ratio, which corrects for high cardinality."""
    attributes = [*CHECK_COLUMNS, *CODE_COLUMNS]
    scores_df = ranking.attribute_scores(
        _load_labelled_inspections(spark, data_dir, attributes), attributes
    )
    return ranking.rank_by_gain_ratio(scores_df).select(
        "attr", "n_values", "gain", "split_info", "gain_ratio", "ratio_rank"
    )


def attribute_pair_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise gains of the check columns to reveal interactions and redundancy."""
    return ranking.pair_gains(
        _load_labelled_inspections(spark, data_dir), CHECK_COLUMNS
    )


def select_attributes_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six check columns chosen by forward feature selection, in selection order."""
    return ranking.select_forward(
        _load_labelled_inspections(spark, data_dir), CHECK_COLUMNS, steps=6
    )


def numeric_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cut point with the highest information gain for each numeric column."""
    inspections_df = _load_inspections(spark, data_dir).withColumnRenamed(
        TARGET_COLUMN, "label"
    )
    return ranking.find_best_cut_points(
        inspections_df.filter("label IS NOT NULL"), NUMERIC_COLUMNS
    )


def fit_tree_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a full tree on the twelve check columns and save it with its derived domains."""
    model = _fit(_load_labelled_inspections(spark, data_dir))
    nodes_df = model.save(output_dir or new_run_folder(spark, "wide")).nodes
    return nodes_df.select("path", "depth", "edge_value", "split_attr", "n", "label")


def fit_tree_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree of manageable size using a maximum depth, minimum node size and minimum gain."""
    rules = GrowthRules(max_depth=6, min_rows=50, min_gain=0.01)
    model = _fit(_load_labelled_inspections(spark, data_dir), rules)
    return model.nodes.select("path", "edge_value", "split_attr", "n", "label")


def depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout accuracy per depth limit to show where overfitting begins."""
    model = _fit_tree_with_holdout(spark, data_dir)
    return evaluation.depth_sweep(model.nodes, model.schema)


def prune_reduced_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the full tree wherever doing so does not increase the holdout error."""
    model = _fit_tree_with_holdout(spark, data_dir)
    pruned_df = pruning.prune_reduced_error(model.nodes, model.schema)
    return pruned_df.select("path", "split_attr", "n", "label", "n_held")


def bagged_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Train and save a 20-tree random forest, then classify the holdout set by majority vote."""
    train_df, holdout_df = _split(spark, data_dir)
    rules = GrowthRules(max_depth=5, attributes_per_split=4, seed=seed)
    forest = grow_forest(train_df, CHECK_COLUMNS, ID_COLUMN, n_trees=20, rules=rules)
    saved_forest = _save_ensemble(forest, output_dir or new_run_folder(spark, "forest"))
    return saved_forest.vote(holdout_df, ID_COLUMN).selectExpr(
        ID_COLUMN, "prediction", "int(votes) AS votes"
    )


def boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save up to ten boosted depth-2 trees; classify the holdout set by weighted vote."""
    train_df, holdout_df = _split(spark, data_dir)
    rules = GrowthRules(max_depth=2)
    ensemble = boost(
        train_df, CHECK_COLUMNS, max_trees=10, rules=rules, merge_equal_rows=False
    )
    saved_ensemble = _save_ensemble(
        ensemble, output_dir or new_run_folder(spark, "boosted")
    )
    return saved_ensemble.vote(holdout_df, ID_COLUMN).select(
        ID_COLUMN, "prediction", "vote_share"
    )


def naive_bayes_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the holdout set with naive Bayes, the baseline that a tree should beat."""
    return naive_bayes(*_split(spark, data_dir), CHECK_COLUMNS, ID_COLUMN)


def approx_domain_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate check and code column cardinality to find those with too many values to split on."""
    return sketches.approx_cardinality(
        _load_inspections(spark, data_dir), [*CHECK_COLUMNS, *CODE_COLUMNS]
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each code column's frequent values (at least 0.5% of rows) as branch candidates."""
    return sketches.frequent_values(
        _load_inspections(spark, data_dir), CODE_COLUMNS, min_share=0.005
    )


def approx_quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate decile boundaries for equal-frequency binning of each numeric column."""
    return sketches.quantile_cuts(
        _load_inspections(spark, data_dir), NUMERIC_COLUMNS, buckets=10
    )


def approx_split_scores(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Estimate each check column's gain on a 10% random sample, or 20,000 rows if that is more."""
    return sketches.sampled_gains(
        _load_labelled_inspections(spark, data_dir),
        CHECK_COLUMNS,
        ID_COLUMN,
        fraction=0.1,
        min_sample=20_000,
        seed=seed,
    )


def _load_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "inspections")


def _load_labelled_inspections(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = CHECK_COLUMNS
) -> DataFrame:
    inspections_df = domains.select_roles(
        _load_inspections(spark, data_dir), attributes, TARGET_COLUMN, [ID_COLUMN]
    )
    return inspections_df.filter("label IS NOT NULL")


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    labelled_df = _load_labelled_inspections(spark, data_dir)
    fold_expr = assign_fold(ID_COLUMN, HOLDOUT_MODULUS)
    return labelled_df.filter(f"{fold_expr} <> 0"), labelled_df.filter(
        f"{fold_expr} = 0"
    )


def _fit(rows: DataFrame, rules: GrowthRules = FULL_GROWTH) -> Model:
    # Few inspections match on all twelve checks, so aggregating duplicates would waste a shuffle.
    return fit_table(rows, CHECK_COLUMNS, "label", rules=rules, merge_equal_rows=False)


def _fit_tree_with_holdout(spark: SparkSession, data_dir: str) -> Model:
    train_df, holdout_df = _split(spark, data_dir)
    model = _fit(train_df)
    schema = model.schema
    nodes_df = evaluation.with_holdout_counts(
        checkpointed(model.nodes), schema.encode(holdout_df), schema
    )
    return Model(nodes_df, schema)


def _save_ensemble(ensemble: Ensemble, path: str) -> Ensemble:
    model = Model(ensemble.nodes, ensemble.schema, ["tree_no"])
    return replace(ensemble, nodes=model.save(path).nodes)
