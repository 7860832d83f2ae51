"""Data files: one example per line, comma-separated, with no quoting and no header row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from treeframe.functions.categories import as_field, split_fields
from treeframe.functions.sql import (
    aggregate,
    derive,
    comma_separated,
    literal,
    evaluate_once,
    single_row_df,
    quoted,
)
from treeframe.operators.domains import distinct_values, select_roles
from treeframe.session import run_concurrently
from treeframe.sources.headers import CLASS_PREFIX
from treeframe.sources.textfiles import read_lines


def read_delimited(spark: SparkSession, path: str, n_attributes: int) -> DataFrame:
    """Read data files as ``n_fields, f0, f1, ..., label``, with null for missing fields.

    Blank and malformed lines are kept, and values are not validated.
    """
    columns = [*(f"f{index}" for index in range(n_attributes)), "label"]
    return derive(
        read_lines(spark, path), fields=evaluate_once(split_fields("line"))
    ).selectExpr(
        "size(fields) AS n_fields",
        *(f"get(fields, {index}) AS {name}" for index, name in enumerate(columns)),
    )


def export_dataset(
    df: DataFrame,
    attributes: Sequence[str],
    target: str,
    header_path: str,
    data_path: str,
) -> None:
    """Export rows with a non-null target as data files, with a header declaring all their values.

    The format has no quoting, so each space, comma, colon and line break in a value becomes ``_``,
    as does an empty value. The header lists each column's values in code point order. It is a
    single file, so it only suits columns whose cardinality is low enough to split on.
    """
    spark = df.sparkSession
    labelled_df = select_roles(df, attributes, target).filter("label IS NOT NULL")
    columns = [quoted(name) for name in labelled_df.columns]
    data_df = labelled_df.selectExpr(
        f"concat_ws(',', {comma_separated(map(as_field, columns))})"
    )

    line_prefixes = literal([*(f"{name}: " for name in attributes), CLASS_PREFIX])
    attr_idx_df = derive(
        single_row_df(spark), attr_idx=f"explode({literal(range(len(columns)))})"
    )
    values_df = distinct_values(labelled_df, labelled_df.columns).unionByName(
        attr_idx_df, allowMissingColumns=True
    )
    header_df = (
        aggregate(
            values_df,
            ["attr_idx"],
            declared=f"sort_array(collect_set({as_field('value')}))",
        )
        .repartition(1)
        .sortWithinPartitions("attr_idx")
        .selectExpr(f"{line_prefixes}[attr_idx] || array_join(declared, ', ')")
    )
    run_concurrently(
        spark,
        lambda: data_df.write.text(data_path),
        lambda: header_df.write.text(header_path),
    )
