"""Tree training on ``car_ratings``, a typed table with declared domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treeframe.functions.categories import UNDECLARED
from treeframe.functions.sampling import assign_fold
from treeframe.functions.sql import derive
from treeframe.jobs.repair import repair_table
from treeframe.model import Model, fit
from treeframe.operators import evaluation, pruning
from treeframe.operators.examples import balance_classes, aggregate_examples
from treeframe.operators.growth import grow
from treeframe.operators.validation import validate_rows
from treeframe.plans.car_tables import DEALER_KEYS, CarTables
from treeframe.session import new_run_folder
from treeframe.sources.tables import save_table

NUM_FOLDS = 5
LEAF_PENALTY_DIVISORS = (100, 1_000, 10_000)


def encode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each rating's values as domain indices, using null for null or undeclared values."""
    cars = CarTables(spark, data_dir)
    index_exprs = (
        f"nullif(positions[{index}], {UNDECLARED}) AS {name}_idx"
        for index, name in enumerate([*cars.schema.attributes, "label"])
    )
    return validate_rows(cars.ratings(), cars.schema).selectExpr(
        "rating_id", *index_exprs
    )


def repair_training_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute null and undeclared attribute values with trees and save the repaired ratings."""
    cars = CarTables(spark, data_dir)
    ratings = cars.ratings().select("rating_id", *cars.schema.columns)
    return repair_table(
        ratings, cars.schema, output_dir or new_run_folder(spark, "repair")
    )


def fit_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a full tree on the valid ratings, quarantining invalid rows."""
    cars = CarTables(spark, data_dir)
    folder = output_dir or new_run_folder(spark, "tree")
    model = fit(cars.ratings(), cars.schema, quarantine=f"{folder}/quarantine")
    return model.save(f"{folder}/model").nodes.selectExpr(
        "path",
        "depth",
        "node_id",
        "parent_id",
        "edge_attr",
        "edge_value",
        "split_attr",
        "kind = 'leaf' AS is_leaf",
        "n",
        "label",
    )


def fit_tree_per_dealer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one tree per dealer and save them in a single node table."""
    cars = CarTables(spark, data_dir)
    model = Model.grow(
        aggregate_examples(cars.valid_ratings(), DEALER_KEYS), cars.schema, DEALER_KEYS
    )
    nodes = model.save(output_dir or new_run_folder(spark, "dealer-trees")).nodes
    return nodes.select("dealer_id", "path", "split_attr", "n", "label")


def fit_tree_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree with balanced class weights, giving every class the same total weight."""
    cars = CarTables(spark, data_dir)
    model = Model.grow(
        balance_classes(aggregate_examples(cars.valid_ratings())), cars.schema
    )
    return model.nodes.select("path", "split_attr", "n", "weight", "label")


def train_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload a tree, then score every offer row and save the predictions."""
    cars = CarTables(spark, data_dir)
    folder = output_dir or new_run_folder(spark, "scoring")
    Model.grow(aggregate_examples(cars.valid_ratings()), cars.schema).save(
        f"{folder}/model"
    )
    scored = Model.load(spark, f"{folder}/model").predict(cars.offers())
    leaf_path = "if(outcome = 'leaf', path, NULL) AS path"
    predictions = scored.selectExpr("offer_id", "revision", leaf_path, "prediction")
    return save_table(predictions, f"{folder}/predictions")


def attribute_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribute's importance across all splits of the full tree."""
    cars = CarTables(spark, data_dir)
    return evaluation.attribute_importance(
        grow(aggregate_examples(cars.valid_ratings())), cars.schema
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the full tree's accuracy with five-fold cross-validation."""
    cars = CarTables(spark, data_dir)
    rows = derive(cars.valid_ratings(), fold=assign_fold("rating_id", NUM_FOLDS))
    return evaluation.cross_validate(rows, cars.schema, NUM_FOLDS).select(
        "fold", "n_train", "n_nodes", "n_test", "n_correct", "n_unanswered", "accuracy"
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining: train on ratings known before each month, test on that month."""
    cars = CarTables(spark, data_dir)
    metrics = evaluation.monthly_backtest(
        cars.valid_ratings(), cars.schema, happened="rated_at", arrived="arrived_at"
    )
    root_attr = f"{cars.schema.name_of('root_attr_idx')} AS root_attr"
    return metrics.selectExpr(
        "month", "n_train", root_attr, "n_test", "n_correct", "accuracy"
    )


def prune_cost_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply cost-complexity pruning to the full tree for each of three leaf penalties."""
    cars = CarTables(spark, data_dir)
    nodes = Model.grow(aggregate_examples(cars.valid_ratings()), cars.schema).nodes
    pruned = pruning.prune_cost_complexity(nodes, cars.schema, LEAF_PENALTY_DIVISORS)
    return pruned.select("divisor", "path", "split_attr", "n", "label")
