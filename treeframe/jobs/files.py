"""Train a model from a header file and data files, and run batch prediction on data files."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from treeframe.model import Model
from treeframe.operators.examples import split_valid_and_rejected
from treeframe.operators.routing import Router, leaf_label, outcome
from treeframe.operators.rules import FULL_GROWTH, GrowthRules
from treeframe.operators.validation import validate_lines, build_invalid_rows_error
from treeframe.session import run_concurrently
from treeframe.sources.headers import schema_from_header
from treeframe.sources.tables import save_table
from treeframe.sources.textfiles import read_files, read_lines, write_ordered_lines


@dataclass(frozen=True)
class TrainingRun:
    """Output paths and metrics from `train_from_files`. Training time includes reading the data."""

    report_path: str
    model_path: str
    quarantine_path: str
    n_quarantined: int
    training_seconds: float


def train_from_files(
    spark: SparkSession,
    header_path: str,
    data_path: str,
    output_path: str,
    strict: bool = False,
    rules: GrowthRules = FULL_GROWTH,
) -> TrainingRun:
    """Train a tree from a data file or directory, and write it as an indented report.

    The data is read once. The report overwrites ``<output_path>/report``, while the model and
    the invalid lines go to a new sibling ``run-...`` directory. An invalid header raises
    `SchemaError`, and with ``strict`` an invalid line raises `InvalidRowsError`; in both cases
    nothing is written.
    """
    schema = schema_from_header(read_files(spark, header_path))
    timestamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
    run_path = f"{output_path}/run-{timestamp}-{uuid.uuid4().hex[:8]}"

    start_time = time.perf_counter()
    validated_df = validate_lines(read_lines(spark, data_path), schema)
    validation_result = split_valid_and_rejected(
        validated_df, evidence=["file_name", "line"]
    )
    if strict and validation_result.n_rejected:
        raise build_invalid_rows_error(validated_df, validation_result.n_rejected)
    model, _ = run_concurrently(
        spark,
        lambda: Model.grow(validation_result.examples, schema, rules=rules).save(
            f"{run_path}/model"
        ),
        lambda: save_table(validation_result.rejected, f"{run_path}/quarantine"),
    )
    run = TrainingRun(
        report_path=f"{output_path}/report",
        model_path=f"{run_path}/model",
        quarantine_path=f"{run_path}/quarantine",
        n_quarantined=validation_result.n_rejected,
        training_seconds=time.perf_counter() - start_time,
    )
    write_ordered_lines(model.report(), run.report_path)
    return run


def predict_from_files(spark: SparkSession, model: Model, data_path: str) -> DataFrame:
    """Return each input line with its ``outcome`` and ``prediction``. Class labels are optional."""
    lines_df = validate_lines(read_lines(spark, data_path), model.schema)
    routed_df = Router(model.nodes, model.schema).route(lines_df)
    return routed_df.selectExpr(
        "file_name",
        "line",
        "node.path",
        f"{outcome()} AS outcome",
        f"{leaf_label()} AS prediction",
    )
