"""SQL expressions for converting typed values and comma-separated text to categorical values."""

from __future__ import annotations

from collections.abc import Sequence

from treeframe.functions.sql import Sql, typed_literal, literal

MISSING = "?"
UNDECLARED = -1


def as_text(value: Sql) -> Sql:
    """Cast an atomic value to a string (decimal digits, ``true``/``false``), preserving nulls."""
    return f"CAST({value} AS string)"


def as_category(value: Sql) -> Sql:
    """Cast a value with `as_text`, mapping null to the category ``?``."""
    return f"coalesce({as_text(value)}, {literal(MISSING)})"


def index_of(values: Sql, value: Sql) -> Sql:
    """Return the value's zero-based array index, or ``UNDECLARED`` if it is null or not found."""
    return f"coalesce(CAST(array_position({values}, {value}) AS int) - 1, {UNDECLARED})"


def name_at(names: Sequence[str | None], index: Sql = "attr_idx") -> Sql:
    """Look up the name at the given zero-based index."""
    return f"get({typed_literal(names, 'array<string>')}, {index})"


def split_fields(text: Sql) -> Sql:
    """Split on commas and drop trailing empty fields. Quotes and whitespace are preserved."""
    # Trimming scans the whole string, so skip it in the common case of no trailing comma.
    trimmed = f"trim(TRAILING ',' FROM {text})"
    return f"""CASE WHEN {text} <> '' AND NOT endswith({text}, ',') THEN split({text}, ',')
                    WHEN {trimmed} <> '' THEN split({trimmed}, ',')
                    ELSE array() END"""


def as_field(text: Sql) -> Sql:
    """Sanitize text for the unquoted file format: delimiters and empty strings become ``_``."""
    return rf"if({text} = '', '_', translate({text}, ' ,:\r\n', '_____'))"


def finite(number: Sql) -> Sql:
    """Cast a value to double, returning null if it is NaN or infinite."""
    return f"if(abs(double({number})) < double('Infinity'), double({number}), NULL)"
