"""Stopping criteria and attribute sampling for node splits.

These use only operators supported by both Spark columns and NumPy arrays, so a node gets the same
result whether it is evaluated by a Spark aggregation or locally within a task.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

# A prime small enough for the product of two residues to fit a signed 64-bit integer.
RANDOM_MODULUS = 2**31 - 1

Values = TypeVar("Values")


@dataclass(frozen=True)
class GrowthRules:
    """Limits on tree growth. The defaults grow the full tree, including zero-gain splits.

    ``attributes_per_split`` limits each node to a random sample of that many unused attributes,
    determined by ``seed``, the tree's keys and the node's path.
    """

    max_depth: int | None = None
    min_rows: int = 0
    min_gain: float | None = None
    attributes_per_split: int | None = None
    seed: int = 0

    def allows(self, depth: Values, n_rows: Values, gain: Values) -> Values:
        """Return whether nodes with the given depth, row count and gain may split."""
        allowed = n_rows >= self.min_rows
        if self.max_depth is not None:
            allowed = allowed & (depth < self.max_depth)
        if self.min_gain is not None:
            allowed = allowed & (gain >= self.min_gain)
        return allowed


FULL_GROWTH = GrowthRules()


def random_attribute_priority(
    tree_seed: Values, path_crc: Values, attr_idx: Values
) -> Values:
    """Return a pseudo-random priority per node and attribute; the lowest are split candidates."""
    state = (tree_seed + path_crc) % RANDOM_MODULUS
    for _ in range(3):
        state = (state + attr_idx) * (state + 48_271) % RANDOM_MODULUS
    return state
