"""Entropy expressions and tie-breaking rules shared by all learners."""

from __future__ import annotations

from treeframe.functions.sql import Sql

# Scores within this tolerance are tied, so floating-point summation order never decides a split.
TIE_TOLERANCE = 1e-10
# Reported values below this magnitude are treated as floating-point noise.
NOISE_FLOOR = 1e-9


def xlog2(x: Sql) -> Sql:
    """Compute ``x * log2(x)``, defined as 0 when ``x`` is 0."""
    return f"coalesce(({x}) * log2({x}), 0D)"


def entropy(weight: Sql) -> Sql:
    """Build an aggregate for a group's entropy in bits, given one weighted row per outcome."""
    total_weight = f"sum({weight})"
    return f"({xlog2(total_weight)} - sum({xlog2(weight)})) / {total_weight}"


def zero_float_noise(*columns: str) -> dict[str, Sql]:
    """Map each column name to an expression that replaces floating-point noise with 0."""
    return {name: f"if(abs({name}) < {NOISE_FLOOR}, 0D, {name})" for name in columns}


def majority_label(label: Sql = "label", weight: Sql = "n") -> Sql:
    """Build an aggregate for the highest-weight label; ties go to the label that sorts last."""
    return f"max(struct({weight} AS amount, {label} AS winner)).winner"
