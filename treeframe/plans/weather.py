"""Queries over one raw dataset: ``weather_header`` and ``weather_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treeframe.functions.sampling import assign_fold
from treeframe.functions.sql import derive
from treeframe.operators.evaluation import class_metrics, confusion
from treeframe.operators.examples import Examples, aggregate_examples
from treeframe.operators.growth import grow
from treeframe.operators.routing import Router
from treeframe.operators.validation import validate_lines
from treeframe.sources.headers import schema_from_header
from treeframe.sources.tables import load_table

# Hold out every Nth line from training for evaluation.
HOLDOUT_MODULUS = 5


def holdout_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on raw lines and compute per-class precision, recall and F1 on the holdout set."""
    schema = schema_from_header(load_table(spark, data_dir, "weather_header"))
    valid_rows = validate_lines(
        load_table(spark, data_dir, "weather_lines"), schema
    ).filter("valid")
    with_holdout = derive(
        valid_rows, held_out=f"{assign_fold('line_no', HOLDOUT_MODULUS)} = 0"
    )
    examples = aggregate_examples(with_holdout, ["held_out"]).rows
    router = Router(grow(Examples.of(examples.filter("NOT held_out"))), schema)
    return class_metrics(confusion(router.route(examples.filter("held_out"))), schema)
