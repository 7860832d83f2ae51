"""SQL expressions for node paths: dot-separated branch positions from the root, such as ``2.0.1``.

The path is a node's key within its tree. Unlike a numeric id it cannot overflow, and every
ancestor's key is a prefix of it. The root's path is the empty string.
"""

from __future__ import annotations

from treeframe.functions.sql import Sql


def path_positions(path: Sql) -> Sql:
    """Parse the path into an array of integers. Sorting by the array gives depth-first order."""
    return rf"if({path} = '', array(), CAST(split({path}, r'\.') AS array<int>))"


def depth(path: Sql) -> Sql:
    """Return the number of edges between the root and the node."""
    return f"if({path} = '', 0, length({path}) - length(replace({path}, '.')) + 1)"


def child_path(path: Sql, position: Sql) -> Sql:
    """Return the path of the child at ``position``, or ``path`` itself if the position is null."""
    return f"concat_ws('.', if({path} = '', NULL, {path}), CAST({position} AS string))"


def descendant_path(path: Sql, positions: Sql) -> Sql:
    """Return a descendant's path by appending an array of branch positions to ``path``."""
    return f"concat_ws('.', if({path} = '', NULL, {path}), CAST({positions} AS array<string>))"


def ancestor_path(path: Sql, ancestor_depth: Sql | int) -> Sql:
    """Return the ancestor's path at the given depth, or ``path`` if the node is shallower."""
    return f"substring_index({path}, '.', {ancestor_depth})"


def last_position(path: Sql) -> Sql:
    """Return the node's position among its siblings, or null for the root."""
    return f"if({path} = '', NULL, CAST(substring_index({path}, '.', -1) AS int))"


def child_id(parent_id: Sql, position: Sql, branch_factor: Sql | int) -> Sql:
    """Compute ``parent_id * branch_factor + position + 1``, or null on signed 64-bit overflow."""
    return f"try_add(try_multiply({parent_id}, {branch_factor}), {position} + 1)"


def node_id(path: Sql, branch_factor: Sql | int) -> Sql:
    """Return the node's zero-based breadth-first index in a full tree with this branch factor."""
    child_id_expr = child_id("above", "branch", branch_factor)
    return f"aggregate({path_positions(path)}, 0L, (above, branch) -> {child_id_expr})"
