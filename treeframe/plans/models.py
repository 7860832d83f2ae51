"""Scoring, explanation and monitoring for the trained models in ``car_trees``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treeframe.functions.sql import derive, period_start, quoted
from treeframe.jobs.stores import PredictionStore
from treeframe.model import Model
from treeframe.operators import evaluation
from treeframe.operators.counts import (
    class_counts,
    class_counts_along_paths,
    class_shares,
)
from treeframe.operators.explanation import Explainer
from treeframe.operators.lookup import Summary
from treeframe.operators.routing import Router, leaf_label
from treeframe.operators.slices import weak_slices
from treeframe.operators.trees import with_attribute_names, with_used_attributes
from treeframe.plans.car_tables import (
    DEALER_KEYS,
    LIVE_MODEL,
    MODEL_KEYS,
    TRIAL_MODEL,
    CarTables,
)
from treeframe.session import new_run_folder
from treeframe.sources.textfiles import read_ordered_lines, write_ordered_lines


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every offer row with the live model, returning null where it has no prediction."""
    cars = CarTables(spark, data_dir)
    return (
        cars.live_predictor()
        .predict(cars.offers())
        .select("offer_id", "revision", "prediction")
    )


def predict_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate class probabilities for each offer revision from the ratings at its node."""
    cars = CarTables(spark, data_dir)
    predictor = cars.live_predictor()
    routed = (
        predictor.predict(cars.offers())
        .select("offer_id", "revision", "path")
        .distinct()
    )
    return predictor.probabilities(routed, cars.valid_ratings()).select(
        "offer_id", "revision", "label", "support", "probability"
    )


def upsert_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each offer's current prediction, processing the feed in monthly batches."""
    cars = CarTables(spark, data_dir)
    folder = output_dir or new_run_folder(spark, "predictions")
    store = PredictionStore(
        spark, folder, cars.live_predictor(), "offer_id", DEALER_KEYS
    )
    store.backfill(cars.offers(), "arrived_at")
    store.compact()
    return store.read()


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the valid ratings at every node of every model."""
    cars = CarTables(spark, data_dir)
    routed = Router(cars.models(), cars.schema, MODEL_KEYS).paths(
        _replicate_per_model(cars, cars.valid_ratings())
    )
    return class_shares(
        class_counts_along_paths(routed, MODEL_KEYS), [*MODEL_KEYS, "path"]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix over all ratings with a declared class."""
    cars = CarTables(spark, data_dir)
    labelled = derive(cars.ratings(), label=quoted(cars.schema.target))
    declared_class_rows = cars.schema.with_declared_class(labelled)
    rows = cars.schema.encode(declared_class_rows)
    routed = Router(cars.models(), cars.schema, MODEL_KEYS).route(
        _replicate_per_model(cars, rows)
    )
    return evaluation.confusion(routed, MODEL_KEYS)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired comparison of the trial and live models on each dealer's valid ratings."""
    cars = CarTables(spark, data_dir)
    live, trial = (
        Router(cars.model(name), cars.schema) for name in (LIVE_MODEL, TRIAL_MODEL)
    )
    return evaluation.compare_models(cars.valid_ratings(), live, trial, DEALER_KEYS)


def leaf_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift between the live tree's leaf distributions of offers and ratings."""
    cars = CarTables(spark, data_dir)
    dated_offers = cars.offers().filter("offered_at IS NOT NULL")
    offers = cars.schema.encode(
        derive(dated_offers, month=period_start("offered_at", "month"))
    )
    return evaluation.leaf_drift(
        cars.model(LIVE_MODEL), cars.schema, cars.valid_ratings(), offers
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribute's contribution to an offer's predicted class.

    The valid ratings serve as the background dataset.
    """
    cars = CarTables(spark, data_dir)
    explainer = Explainer(cars.model(LIVE_MODEL), cars.schema)
    return explainer.contributions(cars.revisions(), cars.valid_ratings()).select(
        "offer_id", "revision", "attr", "prediction", "base", "contribution"
    )


def counterfactual_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest changes to each offer that make the live model predict each other class."""
    cars = CarTables(spark, data_dir)
    explainer = Explainer(cars.model(LIVE_MODEL), cars.schema)
    return explainer.counterfactuals(cars.revisions()).select(
        "offer_id", "revision", "target", "prediction", "path", "n_changes", "changes"
    )


def find_weak_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slices by attribute value, dealer and month where the live model underperforms."""
    cars = CarTables(spark, data_dir)
    routed = Router(cars.model(LIVE_MODEL), cars.schema).route(cars.valid_ratings())
    with_month = derive(routed, month="date_format(date(rated_at), 'yyyy-MM')")
    dimensions = [*cars.schema.attributes, *DEALER_KEYS, "month"]
    return weak_slices(with_month, dimensions, is_error=f"NOT {leaf_label()} <=> label")


def write_tree_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's text report to a separate folder and read the lines back."""
    cars = CarTables(spark, data_dir)
    nodes = with_attribute_names(
        with_used_attributes(cars.models(), cars.schema, MODEL_KEYS), cars.schema
    )
    folder = output_dir or new_run_folder(spark, "reports")
    write_ordered_lines(
        Model(nodes, cars.schema, MODEL_KEYS).report(), folder, "model_name"
    )
    return read_ordered_lines(spark, folder, "model_name")


def _replicate_per_model(cars: CarTables, rows: DataFrame) -> DataFrame:
    """Replicate the rows per model, aggregating first so only distinct examples are copied."""
    registry = Summary(
        cars.models().filter("path = ''"), model_name="collect_list(model_name)"
    )
    examples = registry.attach(class_counts(rows, ["features"]))
    return derive(examples, model_name="explode(model_name)")
