"""Impute the null and undeclared values that would make strict training fail.

Each attribute gets a tree that predicts it from the other attributes and the class (Quinlan 1986).
All trees are trained together, and each distinct invalid row is imputed only once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from treeframe.functions.categories import UNDECLARED, as_text
from treeframe.functions.sql import aggregate, derive, literal, quoted
from treeframe.operators.examples import Examples
from treeframe.operators.growth import grow
from treeframe.operators.lookup import Lookup
from treeframe.operators.prediction import check_column_conflicts
from treeframe.operators.routing import Router
from treeframe.operators.schema import Schema
from treeframe.operators.staging import checkpointed, materialize_if_expensive
from treeframe.session import run_concurrently
from treeframe.sources.tables import save_table


def repair_table(df: DataFrame, schema: Schema, output_path: str) -> DataFrame:
    """Write imputed rows to ``repaired`` and rows without a declared class to ``quarantine``.

    An invalid value is replaced with the label of the deepest node with training rows that its row
    reaches in that attribute's tree. Traversal stops at a split on another invalid value, so one
    imputation never depends on another. With no valid rows to train on, invalid values become null.

    Returns the saved repaired table: all input columns plus ``n_bad``, the count of imputed values.
    """
    check_column_conflicts(df, ["n_bad"])
    input_cols = [quoted(name) for name in df.columns]
    text_exprs = [as_text(quoted(name)) for name in (*schema.attributes, schema.target)]
    encoded_df = schema.with_positions(
        materialize_if_expensive(df), text_exprs, "_features"
    )
    has_class = f"_features[{schema.width}] <> {UNDECLARED}"

    def write_repaired() -> DataFrame:
        labelled_df = encoded_df.filter(has_class)
        joined_df = Lookup.of(
            _compute_imputations(labelled_df, schema), ["_features"]
        ).join(labelled_df, "left")
        impute_exprs = {
            name: f"if(_features[{idx}] = {UNDECLARED}, _answers[{idx}], {text_exprs[idx]})"
            for idx, name in enumerate(schema.attributes)
        }
        imputed_df = derive(
            joined_df,
            **impute_exprs,
            n_bad="coalesce(array_size(map_keys(_answers)), 0)",
        )
        return save_table(
            imputed_df.selectExpr(*input_cols, "n_bad"), f"{output_path}/repaired"
        )

    def write_quarantine() -> None:
        save_table(
            encoded_df.filter(f"NOT {has_class}").selectExpr(*input_cols),
            f"{output_path}/quarantine",
        )

    return run_concurrently(df.sparkSession, write_repaired, write_quarantine)[0]


def _compute_imputations(labelled_df: DataFrame, schema: Schema) -> DataFrame:
    """Return each distinct invalid row with ``_answers``, its imputed values by attribute index."""
    row_counts = aggregate(
        labelled_df.selectExpr("_features AS features"), ["features"], n="count(*)"
    )
    distinct_df = checkpointed(row_counts)
    exploded_df = derive(distinct_df, target=f"explode({literal(range(schema.width))})")
    valid_df = derive(
        exploded_df.filter(f"NOT array_contains(features, {UNDECLARED})"),
        used="array(target)",
    )
    examples = Examples.store(
        schema.decode(valid_df, "target", "features[target]", "label")
    )
    # The imputation trees treat the class as an additional attribute.
    extended_schema = replace(
        schema, columns=(*schema.columns, None), sizes=(*schema.sizes, 1)
    )
    router = Router(grow(examples, ["target"]), extended_schema, ["target"])
    routed_df = router.route(exploded_df.filter(f"features[target] = {UNDECLARED}"))
    imputations_expr = "map_from_entries(collect_list(struct(target, node.label)))"
    return aggregate(routed_df, ["features"], _answers=imputations_expr).toDF(
        "_features", "_answers"
    )
