"""Recursive reference implementations of the learners, to verify the Spark jobs on small inputs."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations, permutations


def class_weights(rows, weight_of=None):
    weights = Counter()
    for row in rows:
        weights[row[-1]] += 1 if weight_of is None else weight_of[row[-1]]
    return weights


def entropy(rows, weight_of=None):
    weights = class_weights(rows, weight_of)
    total = weights.total()
    return -sum(
        weight / total * math.log2(weight / total) for weight in weights.values()
    )


def conditional_entropy(rows, columns, weight_of=None):
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[column] for column in columns), []).append(row)
    terms = (
        class_weights(g, weight_of).total() * entropy(g, weight_of)
        for g in groups.values()
    )
    return sum(terms) / class_weights(rows, weight_of).total()


def grow(
    rows,
    domains,
    can_split=lambda depth, n, gain: True,
    weight_of=None,
    path=(),
    used=(),
):
    """Build a decision tree and return its nodes as sorted ``(path, split_attr_idx, n, label)``."""
    weights = class_weights(rows, weight_of)
    label = max(weights, key=lambda label: (weights[label], label), default=None)
    unused = [column for column in range(len(domains) - 1) if column not in used]
    split = None
    if len(weights) > 1 and unused:
        entropies = {
            column: conditional_entropy(rows, [column], weight_of) for column in unused
        }
        best = min(
            col for col in unused if entropies[col] <= min(entropies.values()) + 1e-10
        )
        if can_split(len(path), len(rows), entropy(rows, weight_of) - entropies[best]):
            split = best
    nodes = [(".".join(map(str, path)), split, len(rows), label)]
    for position, value in enumerate([] if split is None else domains[split]):
        child_rows = [row for row in rows if row[split] == value]
        nodes += grow(
            child_rows, domains, can_split, weight_of, (*path, position), (*used, split)
        )
    return sorted(nodes)


def child_path(path, position):
    return f"{path}.{position}".lstrip(".")


def trace_decision_path(nodes, domains, row):
    """Return the paths of the nodes the row visits, starting at the root."""
    splits = {path: split for path, split, *_ in nodes}
    visited = [""]
    while (split := splits[visited[-1]]) is not None and row[split] in domains[split]:
        visited.append(child_path(visited[-1], domains[split].index(row[split])))
    return visited


def prune(nodes, domains, scores, path=""):
    """Return the maximum total leaf score and the paths of the smallest tree that achieves it."""
    split = next(node[1] for node in nodes if node[0] == path)
    positions = range(0 if split is None else len(domains[split]))
    subtrees = [
        prune(nodes, domains, scores, child_path(path, position))
        for position in positions
    ]
    if not subtrees or sum(score for score, _ in subtrees) <= scores[path]:
        return scores[path], [path]
    return sum(score for score, _ in subtrees), [
        path,
        *(p for _, paths in subtrees for p in paths),
    ]


def make_predictor(nodes, domains):
    """Return a function that maps a row to its leaf label, or None for an out-of-domain value."""
    tree = {path: (split, label) for path, split, _, label in nodes}

    @cache
    def predict(row):
        path = ""
        while (split := tree[path][0]) is not None:
            if row[split] not in domains[split]:
                return None
            path = child_path(path, domains[split].index(row[split]))
        return tree[path][1]

    return predict


def shapley_values(predict, background, row):
    """Return the base value and each attribute's mean marginal contribution over all orderings."""
    columns = range(len(row))
    samples = Counter(background)

    @cache
    def coalition_value(subset):
        masked = (
            tuple(row[i] if i in subset else sample[i] for i in columns)
            for sample in samples
        )
        match_counts = (
            n for x, n in zip(masked, samples.values()) if predict(x) == predict(row)
        )
        return sum(match_counts) / len(background)

    marginals = [[] for _ in columns]
    for order in permutations(columns):
        for position, column in enumerate(order):
            prefix = frozenset(order[:position])
            marginals[column].append(
                coalition_value(prefix | {column}) - coalition_value(prefix)
            )
    return coalition_value(frozenset()), [
        math.fsum(values) / len(values) for values in marginals
    ]


def extract_leaf_rules(nodes, domains, path="", conditions=()):
    """Return ``(path, label, [(column, value), ...])`` for every leaf, in depth-first order."""
    _, split, _, label = next(node for node in nodes if node[0] == path)
    if split is None:
        return [(path, label, sorted(conditions))]
    return [
        leaf
        for position, value in enumerate(domains[split])
        for leaf in extract_leaf_rules(
            nodes, domains, child_path(path, position), (*conditions, (split, value))
        )
    ]


def subsets(items):
    return [
        subset for size in range(len(items) + 1) for subset in combinations(items, size)
    ]


def find_weak_slices(rows, names, min_rows, margin=Fraction(1, 10)):
    """Return slices whose error rate exceeds that of every broader slice by at least ``margin``.

    Each row holds one value per attribute in ``names``, followed by an error flag.
    """
    sizes, errors = Counter(), Counter()
    for *values, is_error in rows:
        slices = subsets(
            [f"{name} = {val}" for name, val in zip(names, values) if val is not None]
        )
        sizes.update(slices)
        errors.update(slices if is_error else [])
    weak_slices = []
    for conditions, n in sizes.items():
        if conditions and n >= min_rows:
            baseline = max(
                Fraction(errors[key], sizes[key]) for key in subsets(conditions)[:-1]
            )
            if Fraction(errors[conditions], n) - baseline >= margin:
                counts = len(conditions), n, errors[conditions]
                weak_slices.append(
                    (
                        " AND ".join(conditions),
                        *counts,
                        errors[conditions] / n,
                        float(baseline),
                    )
                )
    return sorted(weak_slices)


def repair_rows(rows, domains):
    """Impute each row's out-of-domain values and append the number of such values."""
    valid_rows = [
        row for row in rows if all(val in domain for val, domain in zip(row, domains))
    ]
    trees = [
        grow(
            [(*row, row[column]) for row in valid_rows],
            [*domains, None],
            used=(column,),
        )
        for column in range(len(domains) - 1)
    ]

    def impute(row, column):
        labels = {path: label for path, _, n, label in trees[column] if n}
        path_labels = (
            labels[path]
            for path in trace_decision_path(trees[column], domains, row)
            if path in labels
        )
        return [None, *path_labels][-1]

    results = []
    for row in rows:
        invalid_columns = [
            col for col, domain in enumerate(domains) if row[col] not in domain
        ]
        values = (
            impute(row, col) if col in invalid_columns else val
            for col, val in enumerate(row)
        )
        results.append((*values, len(invalid_columns)))
    return results


def verify_subtree(lines, names, domains, rows, path="", used=(), reported_label=None):
    """Return ``(path, n, label, best_attr_idx, finding)`` for each node of a reported subtree."""
    weights = class_weights(rows)
    label = max(weights, key=lambda label: (weights[label], label), default=None)
    unused = [
        column
        for column in range(len(names))
        if column not in used and len(weights) > 1
    ]
    entropies = {column: conditional_entropy(rows, [column]) for column in unused}
    best = min(
        (col for col in unused if entropies[col] <= min(entropies.values()) + 1e-10),
        default=None,
    )
    if not lines:
        label_matches = not path or reported_label == (
            "null" if label is None else label
        )
        finding = (
            "should_split"
            if best is not None
            else "ok" if label_matches else "other_label"
        )
        return [(path, len(rows), label, best, finding)]

    starts = [i for i, line in enumerate(lines) if not line.startswith("|----")]
    nodes, values = [], []
    for position, (start, stop) in enumerate(zip(starts, [*starts[1:], len(lines)])):
        condition, _, reported_label = lines[start].partition(" : ")
        name, _, value = condition.rpartition(" = ")
        column = names.index(name) if name in names else None
        is_reachable = column is not None and value not in values
        child_rows = [row for row in rows if is_reachable and row[column] == value]
        child_lines = [line.removeprefix("|----") for line in lines[start + 1 : stop]]
        child_args = child_path(path, position), (*used, column)
        nodes += verify_subtree(
            child_lines, names, domains, child_rows, *child_args, reported_label
        )
        values.append(value)
    if best is None:
        finding = "should_stop"
    elif column != best:
        finding = "other_attr"
    else:
        finding = "ok" if values == domains[best] else "other_branches"
    return [(path, len(rows), label, best, finding), *nodes]
