"""Domain tables: the ordered list of allowed values for each column.

A domain table has the columns ``attr_idx, value_idx, attr, is_target, value``, preceded by the key
columns if it covers multiple datasets. A value's index is also its branch index in a tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from treeframe.errors import SchemaError
from treeframe.functions.categories import UNDECLARED, as_category, as_text, name_at
from treeframe.functions.sql import aggregate, derive, comma_separated, over, quoted
from treeframe.operators.lookup import count_joined
from treeframe.operators.ordering import number_rows, running_sums
from treeframe.operators.staging import materialize_with_metrics

DOMAIN_COLUMNS = ("attr_idx", "value_idx", "attr", "is_target", "value")


def select_roles(
    df: DataFrame, attributes: Sequence[str], target: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep_cols``, the attributes as categories, and the target as ``label``.

    A null attribute becomes the category ``?``, while a null target stays null.
    """
    if not attributes or {target, "label"} & set(attributes):
        raise SchemaError(
            "Give at least one attribute, and none that is the target or 'label'"
        )
    return df.selectExpr(
        *map(quoted, keep_cols),
        *(f"{as_category(quoted(name))} AS {quoted(name)}" for name in attributes),
        f"{as_text(quoted(target))} AS label",
    )


def declared_domains(schema_df: DataFrame) -> DataFrame:
    """Build a domain table from a schema stored as one row per column with a ``declared`` list."""
    values = schema_df.selectExpr("*", "posexplode(declared) AS (value_idx, value)")
    return values.select(*DOMAIN_COLUMNS)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``attr_idx, value`` for each distinct non-null value of the columns, in one scan."""
    string_exprs = comma_separated(as_text(quoted(name)) for name in columns)
    values = df.selectExpr(f"posexplode(array({string_exprs})) AS (attr_idx, value)")
    return values.filter("value IS NOT NULL").distinct()


def derive_domains(
    df: DataFrame, attributes: Sequence[str], target: str = "label"
) -> DataFrame:
    """Infer a domain table from headerless data, sorting each column's values by code point."""
    columns = [*attributes, target]
    values, metrics = materialize_with_metrics(
        distinct_values(df, columns), size="count(*)"
    )
    return number_rows(
        values, ["attr_idx"], ["value"], "place", metrics["size"]
    ).selectExpr(
        "attr_idx",
        "int(place - 1) AS value_idx",
        f"{name_at(columns)} AS attr",
        f"attr_idx = {len(attributes)} AS is_target",
        "value",
    )


def cardinality(
    domains: DataFrame, validated: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Count each column's declared values and those seen in valid rows; add the branch factor."""
    attr_keys = [*keys, "attr_idx"]
    quoted_keys = [quoted(key) for key in keys]
    occurrences = domains.selectExpr(
        *quoted_keys, "attr_idx", "value_idx", "false AS seen"
    ).union(
        validated.filter("valid").selectExpr(
            *quoted_keys, "posexplode(positions)", "true"
        )
    )
    values = aggregate(occurrences, [*attr_keys, "value_idx"], seen="bool_or(seen)")
    counts = aggregate(
        values, attr_keys, n_declared="int(count(*))", n_seen="int(count_if(seen))"
    )
    return derive(counts, branch_factor=f"max(n_declared) {over(keys)}")


def find_undeclared_fields(validated: DataFrame) -> DataFrame:
    """Return one row, with ``attr_idx, value, attr``, per missing or undeclared field."""
    violations = (
        validated.filter("NOT valid")
        .selectExpr("*", "posexplode(positions) AS (attr_idx, _position)")
        .filter(f"_position = {UNDECLARED}")
    )
    return derive(
        violations, value="get(fields, attr_idx)", attr="get(names, attr_idx)"
    )


def count_violations(validated: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count each value that would fail strict training. Missing fields are reported as null."""
    return count_joined(
        find_undeclared_fields(validated), [*keys, "attr_idx", "value", "attr"]
    )


def extend_domains(
    domains: DataFrame,
    validated: DataFrame,
    keys: Sequence[str] = (),
    min_rows: int = 3,
) -> DataFrame:
    """Return the rows to append to ``domains`` for frequent undeclared values in complete records.

    A value qualifies if it occurs in at least ``min_rows`` records and would be valid in a header:
    non-empty, with no space or colon. New values are appended after the existing ones in code point
    order, so no existing branch is renumbered.
    """
    attr_keys = [*keys, "attr_idx"]
    value_keys = [*attr_keys, "value"]
    candidates = find_undeclared_fields(
        validated.filter("status = 'undeclared'")
    ).filter("value <> '' AND NOT value RLIKE '[ :]'")
    frequent = aggregate(
        derive(candidates, is_target="attr_idx = size(names)"),
        [*value_keys, "attr", "is_target"],
        n="count(*)",
    ).filter(f"n >= {min_rows}")
    # A placeholder row with a null value sorts first and holds the column's existing value count.
    group_keys = [*attr_keys, "attr", "is_target"]
    existing = aggregate(domains, group_keys, value="string(NULL)", places="count(*)")
    new = derive(frequent.join(domains, value_keys, "left_anti"), places="1").select(
        *existing.columns
    )
    combined, metrics = materialize_with_metrics(existing.union(new), size="count(*)")
    numbered = running_sums(
        combined, attr_keys, ["value"], {"places": "places"}, metrics["size"]
    )
    added = derive(numbered.filter("value IS NOT NULL"), value_idx="int(places - 1)")
    return added.select(*keys, *DOMAIN_COLUMNS)
