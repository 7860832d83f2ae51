"""Helpers for building column expressions as Spark SQL strings.

A SQL string reaches the JVM in one Py4J call, whereas a Column needs several per operator. Training
builds a plan for each tree level, so that overhead would dominate the runtime on small inputs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

Sql = str

# Also escape "$", because Spark substitutes "${...}" variables even inside string literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> Sql:
    """Quote a column name with backticks so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def comma_separated(expressions: Iterable[Sql]) -> Sql:
    """Join the expressions with commas."""
    return ", ".join(expressions)


def literal(value: object) -> Sql:
    """Render None, a string, a number or a nested sequence of them as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, int):
        return str(value)
    return f"array({comma_separated(map(literal, value))})"


def typed_literal(value: object, data_type: str) -> Sql:
    """Cast a `literal` to the given type, which Spark cannot infer for nulls or empty arrays."""
    return f"CAST({literal(value)} AS {data_type})"


def evaluate_once(expression: Sql) -> Sql:
    """Wrap an expression so it is evaluated once per row, regardless of downstream references.

    Catalyst pushes filters below a projection by inlining the projected expression at every
    reference. It does not inline generator output, and this generator yields exactly one row.
    """
    return f"explode(array({expression}))"


def total(expression: Sql, condition: Sql = "true") -> Sql:
    """Sum ``expression`` over rows matching ``condition``, returning 0 if none match."""
    return f"coalesce(sum(if({condition}, {expression}, NULL)), 0)"


def over(by: Sequence[str], order: Sql = "", frame: Sql = "") -> Sql:
    """Build a window clause partitioned by the ``by`` columns."""
    partition = f"PARTITION BY {comma_separated(map(quoted, by))}" if by else ""
    return f"OVER ({partition} {order and 'ORDER BY ' + order} {frame and 'ROWS BETWEEN ' + frame})"


def period_start(timestamp: Sql, period: str) -> Sql:
    """Truncate a timestamp to the first day of its ``month`` or ``week`` (starting on Monday)."""
    return f"trunc(CAST({timestamp} AS DATE), {literal(period)})"


def row_weight(rows: DataFrame) -> Sql:
    """Return the number of input rows each row represents: column ``n`` if present, else 1."""
    return "n" if "n" in rows.columns else "1L"


def derive(rows: DataFrame, /, **columns: Sql) -> DataFrame:
    """Add or replace the named columns."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )


def aggregate(rows: DataFrame, by: Sequence[str], /, **aggregates: Sql) -> DataFrame:
    """Group by the ``by`` columns and compute the named aggregates."""
    agg_exprs = (
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in aggregates.items()
    )
    return rows.groupBy(*map(quoted, by)).agg(*agg_exprs)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame from literal rows; ``columns`` is a ``name: type, ...`` schema."""
    structs = comma_separated(
        f"struct({comma_separated(map(literal, row))})" for row in rows
    )
    return single_row_df(spark).selectExpr(
        f"inline(CAST(array({structs}) AS array<struct<{columns}>>))"
    )
