"""Parse header files, which declare a dataset's attributes, their values and its classes.

    Name File: tennis
    Outlook: Sunny, Overcast, Rain
    Wind: Weak, Strong
    Class values: Yes, No

Each header is parsed within a single row, so parsing never requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from treeframe.errors import SchemaError
from treeframe.functions.categories import split_fields
from treeframe.functions.sql import Sql, derive, comma_separated, evaluate_once, quoted
from treeframe.operators.domains import DOMAIN_COLUMNS
from treeframe.operators.schema import Schema
from treeframe.session import Limit
from treeframe.sources.textfiles import read_files

# Line prefixes of the header format. The trailing space is significant.
NAME_PREFIX = "Name File: "
ATTRIBUTES_PREFIX = "Attributes values: "
CLASS_PREFIX = "Class values: "

# Parses each column declaration into its name (null for the class column) and value list.
_COLUMNS: Sql = rf"""
transform(
    filter(split(coalesce(file_text, ''), '\r\n|\r|\n'),
           line -> line <> '' AND NOT startswith(line, '{NAME_PREFIX}')
                              AND NOT startswith(line, '{ATTRIBUTES_PREFIX}')),
    line -> if(startswith(line, '{CLASS_PREFIX}'),
               struct(NULL AS name, substr(line, {len(CLASS_PREFIX) + 1}) AS list),
               struct(split_part(line, ':', 1) AS name, split_part(line, ':', 2) AS list)))"""

_FAULTS: dict[str, Sql] = {
    "no_attribute": "size(names) = 0",
    "no_class": "size(names) = size(_columns)",
    "class_not_last": "exists(slice(reverse(_columns.name), 2, size(_columns)), n -> n IS NULL)",
    "no_values": "exists(declared, known -> size(known) = 0)",
    "repeated_value": "exists(declared, known -> size(array_distinct(known)) < size(known))",
}


def parse_headers(files_df: DataFrame) -> DataFrame:
    """Parse and validate each header, replacing ``file_text`` with the parsed columns.

    Adds ``names`` (attribute names), ``declared`` (each column's values, with the classes last),
    ``faults`` (validation errors) and ``sound`` (true if there are no errors).
    """
    values_expr = f"transform({split_fields('list')}, piece -> replace(piece, ' '))"
    parsed_df = derive(
        derive(files_df, _columns=evaluate_once(_COLUMNS)),
        names="array_compact(_columns.name)",
        declared=f"transform(_columns.list, list -> {values_expr})",
    )
    error_exprs = comma_separated(
        f"if({condition}, '{error}', NULL)" for error, condition in _FAULTS.items()
    )
    validated_df = derive(
        parsed_df, faults=evaluate_once(f"array_compact(array({error_exprs}))")
    )
    return derive(validated_df, sound="size(faults) = 0").drop("file_text", "_columns")


def header_faults(headers_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per parsed header and validation error (``fault``)."""
    return headers_df.selectExpr(*map(quoted, keys), "explode(faults) AS fault")


def extract_header_domains(
    headers_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Build the domain table from the valid parsed headers. The class column has a null name."""
    columns_df = headers_df.filter("sound").selectExpr(
        "*", "posexplode(declared) AS (attr_idx, known)"
    )
    values_df = columns_df.selectExpr(
        *map(quoted, keys),
        "attr_idx",
        "get(names, attr_idx) AS attr",
        "attr_idx = size(names) AS is_target",
        "posexplode(known) AS (value_idx, value)",
    )
    return values_df.select(*keys, *DOMAIN_COLUMNS)


def read_domains(spark: SparkSession, path: str) -> DataFrame:
    """Read a header file or directory into a domain table keyed by ``file_name``."""
    return extract_header_domains(parse_headers(read_files(spark, path)), ["file_name"])


def schema_from_header(files_df: DataFrame) -> Schema:
    """Build a schema from exactly one header file, raising `SchemaError` if it is invalid."""
    headers_df = parse_headers(files_df)
    can_inline = (
        f"size(flatten(declared)) <= {Limit.LISTED_VALUES.of(files_df.sparkSession)}"
    )
    header_rows = derive(headers_df, declared=f"if({can_inline}, declared, NULL)").take(
        2
    )
    if len(header_rows) != 1:
        raise SchemaError("Expected exactly one non-empty header file")
    header = header_rows[0]
    if header.faults:
        raise SchemaError(
            f"Header {header.file_name} is unsound: {', '.join(header.faults)}"
        )
    if header.declared is None:
        return Schema.of(extract_header_domains(headers_df))
    return Schema.from_lists([*header.names, None], header.declared)
