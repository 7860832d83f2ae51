"""Deterministic sampling based only on a seed and the row, so task retries are reproducible."""

from __future__ import annotations

import math
from itertools import accumulate

from treeframe.functions.sql import Sql, comma_separated, literal

_HASH_RANGE = 2**32
# Poisson(1) CDF, truncated where the remaining tail probability nears the hash resolution.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def uniform_draw(seed: int, *keys: Sql) -> Sql:
    """Hash the seed and keys to a deterministic uniform value in [0, 1)."""
    return f"(pmod(xxhash64({seed}, {comma_separated(keys)}), {_HASH_RANGE}) / {_HASH_RANGE})"


def bootstrap_count(uniform: Sql) -> Sql:
    """Convert a uniform draw to a row's Poisson(1) count for sampling with replacement."""
    cases = (
        f"WHEN {uniform} < {literal(bound)} THEN {k}"
        for k, bound in enumerate(_POISSON_CDF)
    )
    return f"CASE {' '.join(cases)} ELSE {len(_POISSON_CDF)} END"


def assign_fold(row_id: Sql, n_folds: int) -> Sql:
    """Assign a zero-based fold by row id. Duplicate rows share an id, so they share a fold."""
    return f"CAST(pmod({row_id}, {n_folds}) AS int)"
