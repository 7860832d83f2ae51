"""High-level API for fitting, applying, saving and loading decision tree models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from treeframe.errors import SchemaError
from treeframe.functions.categories import MISSING
from treeframe.functions.sql import derive, literal, quoted
from treeframe.operators.domains import select_roles
from treeframe.operators.examples import (
    Examples,
    derive_examples,
    split_valid_and_rejected,
)
from treeframe.operators.growth import grow
from treeframe.operators.prediction import Predictor
from treeframe.operators.rendering import render, report_lines
from treeframe.operators.rules import FULL_GROWTH, GrowthRules
from treeframe.operators.schema import Schema
from treeframe.operators.trees import complete_trees
from treeframe.operators.validation import validate_rows, build_invalid_rows_error
from treeframe.session import run_concurrently
from treeframe.sources.tables import save_table

# Tree keys must not collide with the internal columns of the example, count and node tables.
_RESERVED_NAMES = frozenset("""
    allowed attr_idx bad_idx branch branches cells child children class classes copies crowded
    decision declared depth draw fates features fields gain kind label margin n names node node_id
    origin outcome parent_id path place position positions prediction record rejected score settled
    sizes slot sound status top used valid value weight
    """.split())


@dataclass(frozen=True)
class Model:
    """A decision tree, or one per ``keys`` group, with the schema of its attribute domains."""

    nodes: DataFrame
    schema: Schema
    keys: Sequence[str] = ()

    @classmethod
    def grow(
        cls,
        examples: Examples,
        schema: Schema,
        keys: Sequence[str] = (),
        rules: GrowthRules = FULL_GROWTH,
    ) -> Model:
        """Train a model on the given examples, excluding those with a null key."""
        return cls(
            complete_trees(grow(examples, keys, rules), schema), schema, tuple(keys)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a model written to ``path`` by `save`."""
        nodes_df = spark.read.parquet(f"{path}/nodes")
        keys = tuple(nodes_df.columns[: nodes_df.columns.index("path")])
        domains_df = spark.read.parquet(f"{path}/domains")
        schema = replace(
            Schema.of(domains_df), nulls_as_category="null_value" in domains_df.columns
        )
        return cls(nodes_df, schema, keys)

    def save(self, path: str) -> Model:
        """Write ``domains`` and ``nodes`` to a new directory and return a model backed by them.

        If null attributes are treated as a category, ``domains`` stores its name in ``null_value``.
        """
        spark = self.nodes.sparkSession
        domains_df = self.schema.domains(spark)
        if self.schema.nulls_as_category:
            domains_df = derive(domains_df, null_value=literal(MISSING))
        ordered_cols = dict.fromkeys([*self.keys, "path", *self.nodes.columns])
        nodes_df, _ = run_concurrently(
            spark,
            lambda: save_table(
                self.nodes.selectExpr(*map(quoted, ordered_cols)), f"{path}/nodes"
            ),
            lambda: save_table(domains_df, f"{path}/domains"),
        )
        return Model(nodes_df, self.schema, self.keys)

    def predict(self, rows: DataFrame, **names: str) -> DataFrame:
        """Add ``path``, ``outcome`` and ``prediction`` columns, preprocessing rows as in training.

        Rename the outputs by keyword, e.g. ``outcome="walk"``. No column is ever overwritten.
        """
        return Predictor(self.nodes, self.schema, self.keys).predict(rows, **names)

    def render(self) -> DataFrame:
        """Render the trees as numbered, indented lines."""
        return render(self.nodes, self.keys, self.schema.node_bounds[-1])

    def report(self) -> DataFrame:
        """Return the output of `render` wrapped in the report's header and footer."""
        return report_lines(self.nodes, self.keys, self.schema.node_bounds[-1])


def fit(
    rows: DataFrame,
    schema: Schema,
    by: Sequence[str] = (),
    rules: GrowthRules = FULL_GROWTH,
    quarantine: str | None = None,
) -> Model:
    """Fit a decision tree, or one per ``by`` group, on a table with declared domains.

    Rows with a null or undeclared value raise `InvalidRowsError`. If ``quarantine`` is set, they
    are instead written to a new table there, each as a ``record`` with its rejection reason.
    """
    _check_keys(by)
    validated_df = validate_rows(derive(rows, _record="struct(*)"), schema)
    quarantine_cols = [] if quarantine is None else ["record"]
    split = split_valid_and_rejected(
        derive(validated_df, record="_record"), by, quarantine_cols
    )
    if quarantine is not None:
        save_table(split.rejected, quarantine)
    elif split.n_rejected:
        raise build_invalid_rows_error(validated_df, split.n_rejected)
    return Model.grow(split.examples, schema, by, rules)


def fit_table(
    df: DataFrame,
    attributes: Sequence[str],
    target: str,
    by: Sequence[str] = (),
    rules: GrowthRules = FULL_GROWTH,
    merge_equal_rows: bool = True,
) -> Model:
    """Fit a model on a typed table, inferring the domains from the observed values.

    Attributes are cast to strings with nulls replaced by ``?``, in both training and prediction.
    Rows with a null target are dropped. Disabling ``merge_equal_rows`` avoids a shuffle, which
    helps on tables with few duplicate rows.
    """
    _check_keys(by)
    labeled_df = select_roles(df, attributes, target, by).filter("label IS NOT NULL")
    examples, schema = derive_examples(labeled_df, attributes, by, merge_equal_rows)
    return Model.grow(examples, schema, by, rules)


def _check_keys(keys: Sequence[str]) -> None:
    for key in keys:
        if key.lower() in _RESERVED_NAMES or not key.isidentifier():
            raise SchemaError(f"Rename column {key!r} to use it as a tree key")
