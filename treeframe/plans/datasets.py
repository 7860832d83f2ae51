"""Queries over a collection of datasets: ``header_files``, ``data_lines`` and ``report_files``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from treeframe.functions.entropy import zero_float_noise
from treeframe.functions.sql import derive
from treeframe.jobs import report_archive
from treeframe.jobs.collection import TreeStore, train_collection
from treeframe.jobs.ingest import ExampleStore
from treeframe.jobs.stores import CountStore, DomainStore
from treeframe.operators import counts, domains, validation
from treeframe.operators.ranking import rank_by_gain
from treeframe.operators.schema import Schemas
from treeframe.operators.splits import scores
from treeframe.operators.trees import summarize_trees
from treeframe.session import new_run_folder
from treeframe.sources import headers
from treeframe.sources.tables import load_table

DATASET_KEYS = ["dataset_id"]
SECOND_RUN_START_DATE = date(2025, 6, 1)


def scan_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of every valid header, with their declared values in order."""
    return headers.extract_header_domains(_load_headers(spark, data_dir), DATASET_KEYS)


def header_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation errors of each header that cannot be used for training."""
    faults = headers.header_faults(
        _load_headers(spark, data_dir), [*DATASET_KEYS, "file_name"]
    )
    return faults.select("dataset_id", "fault", "file_name")


def validate_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which datasets strict training would accept and why the others fail validation."""
    return validation.validate_datasets(
        _lines(spark, data_dir), _schemas(spark, data_dir)
    )


def domain_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's declared and observed cardinality, and each dataset's branch factor."""
    schemas = _schemas(spark, data_dir)
    validated_df = validation.validate_lines(_lines(spark, data_dir), schemas)
    return domains.cardinality(
        headers.extract_header_domains(schemas.headers, DATASET_KEYS),
        validated_df,
        DATASET_KEYS,
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the undeclared and missing values that would make strict training fail."""
    lines = _lines(spark, data_dir)
    schemas = _schemas(spark, data_dir)
    validated_df = validation.validate_lines(lines, schemas, keep_slices=True)
    return domains.count_violations(validated_df, DATASET_KEYS)


def extend_domains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the declared domains, then append new values that occur in at least three lines."""
    schemas = _schemas(spark, data_dir)
    store = DomainStore(
        spark, output_dir or new_run_folder(spark, "domains"), DATASET_KEYS
    )
    store.declare(headers.extract_header_domains(schemas.headers, DATASET_KEYS))
    store.extend(
        validation.validate_lines(_lines(spark, data_dir), schemas), min_rows=3
    )
    return store.read().select("dataset_id", "attr_idx", "value_idx", "value", "is_new")


def ingest_data_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each line once into the examples or quarantine table and return its status."""
    store = ExampleStore(spark, output_dir or new_run_folder(spark, "examples"))
    store.load(_lines(spark, data_dir), _schemas(spark, data_dir))
    return derive(store.outcomes(), features="feature_text").select(
        "file_id", "line_no", "dataset_id", "status", "bad_idx", "features", "label"
    )


def merge_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a stored count table from the valid lines in monthly batches."""
    lines = _lines(spark, data_dir)
    schemas = _schemas(spark, data_dir)
    valid_df = validation.validate_lines(lines, schemas, keep_slices=True).filter(
        "valid"
    )
    store = CountStore(
        spark, output_dir or new_run_folder(spark, "counts"), DATASET_KEYS
    )
    store.backfill(derive(valid_df, features=validation.ATTRIBUTE_FIELDS), "written_at")
    store.compact()
    return derive(store.read(), n_batches="int(n_batches)")


def branch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's line counts per branch for a root split on each attribute."""
    schemas = _schemas(spark, data_dir)
    valid_df = _load_valid_lines(spark, data_dir, schemas, keep_slices=True)
    return counts.branch_totals(valid_df, DATASET_KEYS, schemas)


def rank_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each dataset's attributes by information gain."""
    schemas = _schemas(spark, data_dir)
    scored_df = scores(
        counts.build_contingency_table(
            _load_valid_lines(spark, data_dir, schemas), DATASET_KEYS
        ),
        DATASET_KEYS,
    )
    ranked_df = schemas.attach(rank_by_gain(scored_df, DATASET_KEYS), few_per_key=True)
    result_df = derive(
        ranked_df, attr="names[attr_idx]", **zero_float_noise("cond_entropy", "gain")
    )
    return result_df.select(
        "dataset_id", "attr_idx", "attr", "n", "cond_entropy", "gain", "gain_rank"
    )


def conflicting_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with identical features but different labels, which no tree can separate."""
    valid_df = _load_valid_lines(spark, data_dir, _schemas(spark, data_dir))
    return counts.find_label_conflicts(
        derive(valid_df, features=validation.ATTRIBUTE_TEXT), DATASET_KEYS
    )


def train_all_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a tree for every dataset with a valid header and store it with its report."""
    run_dir = output_dir or new_run_folder(spark, "collection")
    nodes = train_collection(
        _lines(spark, data_dir), _schemas(spark, data_dir), run_dir
    )
    return nodes.select(
        "dataset_id", "path", "node_id", "edge_value", "split_attr_idx", "n", "label"
    )


def retrain_changed_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_run_from: date = SECOND_RUN_START_DATE,
) -> DataFrame:
    """Train on lines before ``second_run_from``, then retrain only the datasets with new lines."""
    lines = _lines(spark, data_dir)
    is_new = f"written_at >= DATE '{second_run_from}'"
    store = TreeStore(
        spark, output_dir or new_run_folder(spark, "trees"), _schemas(spark, data_dir)
    )
    store.retrain(1, lines.filter(f"NOT {is_new}"))
    store.retrain(2, lines, is_new)
    return summarize_trees(store.nodes(), [*DATASET_KEYS, "run_no"]).withColumnRenamed(
        "n_train", "n_lines"
    )


def import_tree_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the complete text reports into a stored node table."""
    reports = load_table(spark, data_dir, "report_files")
    nodes = report_archive.import_reports(
        reports, output_dir or new_run_folder(spark, "imported")
    )
    return nodes.selectExpr(
        "report_id",
        "path",
        "depth",
        "edge_attr",
        "edge_value",
        "kind = 'leaf' AS is_leaf",
        "label",
    )


def score_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each dataset's lines with the tree from its latest complete report and deduplicate."""
    scored_df = report_archive.score_from_reports(
        _lines(spark, data_dir),
        load_table(spark, data_dir, "report_files"),
        _schemas(spark, data_dir),
    )
    return scored_df.select("file_id", "line_no", "report_id", "prediction").distinct()


def diff_tree_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes to each dataset's tree between consecutive reports."""
    return report_archive.diff_reports(load_table(spark, data_dir, "report_files"))


def verify_tree_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each report's tree differs from what training on current data would produce."""
    return report_archive.verify_reports(
        _lines(spark, data_dir),
        load_table(spark, data_dir, "report_files"),
        _schemas(spark, data_dir),
    )


def _load_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return headers.parse_headers(load_table(spark, data_dir, "header_files"))


def _schemas(spark: SparkSession, data_dir: str) -> Schemas:
    return Schemas(_load_headers(spark, data_dir), DATASET_KEYS)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "data_lines")


def _load_valid_lines(
    spark: SparkSession, data_dir: str, schemas: Schemas, keep_slices: bool = False
) -> DataFrame:
    return validation.validate_lines(
        _lines(spark, data_dir), schemas, keep_slices
    ).filter("valid")
