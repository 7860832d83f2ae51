"""Command-line interface: ``python -m treeframe train | predict | export | query``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from treeframe.errors import InputError
from treeframe.jobs.files import predict_from_files, train_from_files
from treeframe.model import Model
from treeframe.operators.rules import GrowthRules
from treeframe.plans.catalog import get_all_plans
from treeframe.session import build_session
from treeframe.sources.delimited import export_dataset


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 0 on success, 1 on invalid input."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.run(build_session(), arguments)
    except InputError as error:
        print(f"treeframe: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "treeframe", description="Multiway decision trees on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    train = subparsers.add_parser(
        "train", help="learn a tree from a header file and data files"
    )
    train.add_argument("header", help="the header file")
    train.add_argument("data", help="a data file, or a folder of them")
    train.add_argument(
        "output", help="the folder for the report, the model and the quarantine"
    )
    train.add_argument(
        "--strict", action="store_true", help="stop if any line is invalid"
    )
    train.add_argument("--max-depth", type=int, help="split no node at this depth")
    train.add_argument(
        "--min-rows", type=int, default=0, help="split no node with fewer rows"
    )
    train.add_argument(
        "--min-gain", type=float, help="take no split that gains fewer bits"
    )
    train.set_defaults(run=_train)

    predict = subparsers.add_parser(
        "predict", help="label data files with a saved model"
    )
    predict.add_argument("model", help="a model folder written by train")
    predict.add_argument("data", help="a data file, or a folder of them")
    predict.add_argument("output", help="the Parquet table to create")
    predict.set_defaults(run=_predict)

    export = subparsers.add_parser(
        "export", help="turn a Parquet table into header and data files"
    )
    export.add_argument("table", help="the Parquet table to read")
    export.add_argument("output", help="the folder in which to create header and data")
    export.add_argument(
        "--attributes", nargs="+", required=True, help="the attribute columns"
    )
    export.add_argument("--target", required=True, help="the class column")
    export.set_defaults(run=_export)

    query = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of tables"
    )
    query.add_argument(
        "name", choices=sorted(get_all_plans()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir", help="the folder of Parquet tables")
    query.add_argument("output", help="the Parquet table to create")
    query.add_argument(
        "--output-dir", help="the folder for the models or tables that it stores"
    )
    query.set_defaults(run=_query)
    return parser


def _train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    rules = GrowthRules(arguments.max_depth, arguments.min_rows, arguments.min_gain)
    run = train_from_files(
        spark,
        arguments.header,
        arguments.data,
        arguments.output,
        arguments.strict,
        rules,
    )
    print(f"Training time: {run.training_seconds:.3f} s")
    print(f"Report: {run.report_path}")
    print(f"Model: {run.model_path}")
    print(f"Quarantine: {run.quarantine_path} ({run.n_quarantined} lines)")


def _predict(spark: SparkSession, arguments: argparse.Namespace) -> None:
    model = Model.load(spark, arguments.model)
    predict_from_files(spark, model, arguments.data).write.parquet(arguments.output)


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    header_path = f"{arguments.output}/header"
    data_path = f"{arguments.output}/data"
    df = spark.read.parquet(arguments.table)
    export_dataset(df, arguments.attributes, arguments.target, header_path, data_path)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    plan = get_all_plans()[arguments.name]
    options = {"output_dir": arguments.output_dir} if arguments.output_dir else {}
    if options and "output_dir" not in inspect.signature(plan).parameters:
        raise InputError(
            f"{arguments.name} stores nothing, so it takes no --output-dir"
        )
    plan(spark, arguments.data_dir, **options).write.parquet(arguments.output)
