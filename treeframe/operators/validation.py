"""Validate raw lines and typed rows against their declared domains."""

from __future__ import annotations

from pyspark.sql import DataFrame

from treeframe.errors import InvalidRowsError
from treeframe.functions.categories import UNDECLARED, as_text, split_fields
from treeframe.functions.sql import (
    Sql,
    aggregate,
    derive,
    comma_separated,
    evaluate_once,
    quoted,
)
from treeframe.operators.domains import count_violations
from treeframe.operators.schema import AnySchema, Schema, Schemas

# The attribute values of a line that passed validation, as an array and as comma-separated text.
ATTRIBUTE_FIELDS: Sql = "slice(fields, 1, array_size(names))"
ATTRIBUTE_TEXT: Sql = "substring_index(line, ',', array_size(names))"

MAX_REPORTED_VIOLATIONS = 10


def validate_lines(
    lines: DataFrame, schema: AnySchema, keep_slices: bool = False
) -> DataFrame:
    """Split each ``line`` and validate it against its schema, without dropping any rows.

    Adds ``fields``, their ``positions`` and ``valid``, plus ``features`` and ``label`` for valid
    lines. ``status`` is the first match among ``no_header``, ``bad_header``, ``blank``, ``short``,
    ``undeclared`` (with ``bad_idx``, the index of the first invalid field) and ``valid``.
    ``keep_slices`` is passed to `Schemas.attach`.
    """
    with_schema_df = schema.attach(lines, keep_slices=keep_slices)
    parsed_df = derive(with_schema_df, fields=evaluate_once(split_fields("line")))
    return _with_validation_status(
        schema.locate(parsed_df), label="get(fields, array_size(names))"
    )


def validate_rows(df: DataFrame, schema: Schema) -> DataFrame:
    """Apply the checks of `validate_lines` to a DataFrame with one column per schema field."""
    field_exprs = comma_separated(
        as_text(quoted(name)) for name in (*schema.attributes, schema.target)
    )
    encoded_df = schema.locate(
        schema.attach(derive(df, fields=f"array({field_exprs})"))
    )
    return _with_validation_status(encoded_df, label=f"get(fields, {schema.width})")


def build_invalid_rows_error(
    validated_df: DataFrame, n_invalid: int
) -> InvalidRowsError:
    """Build the error raised by strict training, listing the most frequent invalid values."""
    violations = count_violations(validated_df).orderBy(
        ["n", "attr_idx", "value"], ascending=[0, 1, 1]
    )
    details = (
        f"{'the class' if row.attr is None else repr(row.attr)} is "
        f"{'missing' if row.value is None else repr(row.value)} in {row.n}"
        for row in violations.take(MAX_REPORTED_VIOLATIONS)
    )
    return InvalidRowsError(f"{n_invalid} invalid rows: " + "; ".join(details))


def validate_datasets(lines: DataFrame, schemas: Schemas) -> DataFrame:
    """Report whether strict training would accept each dataset, and if not, why.

    Includes every dataset that has a header or at least one line.
    """
    metrics = {
        "n_short": "count_if(size(fields) < size(positions))",
        "n_undeclared": "count(bad_idx)",
        "n_valid": "count_if(valid)",
        "n_extra": "count_if(valid AND size(fields) > size(positions))",
    }
    line_counts = aggregate(
        validate_lines(lines, schemas), schemas.keys, n_lines="count(*)", **metrics
    )
    return line_counts.join(schemas.headers, schemas.keys, "full").selectExpr(
        *map(quoted, schemas.keys),
        """CASE WHEN sound IS NULL THEN 'no_header'
                WHEN NOT sound THEN 'bad_header'
                WHEN n_lines IS NULL THEN 'no_lines'
                WHEN n_valid < n_lines THEN 'bad_lines'
                ELSE 'ok' END AS status""",
        "coalesce(n_lines, 0) AS n_lines",
        *(f"if(sound, coalesce({name}, 0), NULL) AS {name}" for name in metrics),
    )


def _with_validation_status(encoded_df: DataFrame, label: Sql) -> DataFrame:
    first_invalid = f"int(array_position(positions, {UNDECLARED}))"
    return derive(
        encoded_df,
        valid=f"{first_invalid} <=> 0",
        status=f"""CASE WHEN sound IS NULL THEN 'no_header'
                        WHEN NOT sound THEN 'bad_header'
                        WHEN size(fields) = 0 THEN 'blank'
                        WHEN size(fields) < size(positions) THEN 'short'
                        WHEN {first_invalid} > 0 THEN 'undeclared'
                        ELSE 'valid' END""",
        bad_idx=f"if({first_invalid} > 0 AND size(fields) >= size(positions), {first_invalid} - 1, NULL)",
        features="slice(positions, 1, array_size(names))",
        label=label,
    )
