"""Naive Bayes baseline for decision trees, computed from the root node's contingency table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from treeframe.functions.entropy import TIE_TOLERANCE
from treeframe.functions.sql import aggregate, derive, quoted, total
from treeframe.operators.counts import (
    class_counts,
    build_contingency_table,
    text_features,
)
from treeframe.operators.lookup import Lookup, Summary
from treeframe.operators.staging import (
    checkpointed,
    materialize_with_metrics,
    estimate_row_bytes,
)


def naive_bayes(
    train_df: DataFrame, test_df: DataFrame, attributes: Sequence[str], id_column: str
) -> DataFrame:
    """Return the most probable class of each row as ``prediction``, with its ``probability``.

    Both tables hold categorical columns. Laplace (add-one) smoothing handles values not seen in
    training. Ties go to the lexicographically greatest label. Each row is scored in place, with
    one lookup per attribute. If the training set is empty, the prediction is null.
    """
    counts = checkpointed(
        build_contingency_table(text_features(train_df, attributes, "label"))
    )
    class_sizes = class_counts(counts.filter("attr_idx = 0"), [])
    classes = Summary(class_sizes, classes="sort_array(collect_list(struct(label, n)))")

    # For each attribute value, build an array with one smoothed log count per class.
    value_counts = aggregate(
        counts, ["attr_idx", "value"], seen="collect_list(struct(label, n))"
    )
    log_counts = """map_values(map_zip_with(map_from_entries(classes), map_from_entries(seen),
                                            (label, size, n) -> log1p(coalesce(n, 0))))"""
    aggs = {}
    for i in range(len(attributes)):
        aggs[f"values_{i}"] = f"count_if(attr_idx = {i})"
        aggs[f"bytes_{i}"] = total(
            estimate_row_bytes(["value", "terms"]), f"attr_idx = {i}"
        )
    log_terms, metrics = materialize_with_metrics(
        classes.attach(value_counts).selectExpr(
            "attr_idx", "value", f"{log_counts} AS terms"
        ),
        **aggs,
    )

    features_df = text_features(test_df, attributes, id_column)
    log_score = "ln(class.n)"
    for i in range(len(attributes)):
        attr_terms = log_terms.filter(f"attr_idx = {i}").selectExpr(
            "value", f"terms AS terms_{i}"
        )
        lookup = Lookup(attr_terms, ["value"], metrics[f"bytes_{i}"])
        features_df = lookup.join(derive(features_df, value=f"features[{i}]"), "left")
        log_score += (
            f" + coalesce(terms_{i}[at], 0) - ln(class.n + {metrics[f'values_{i}']})"
        )

    # Subtract the maximum log score before exponentiating to avoid underflow.
    scored = classes.attach(features_df).selectExpr(
        quoted(id_column),
        "classes.label AS labels",
        f"transform(classes, (class, at) -> {log_score}) AS log_scores",
        "array_repeat(array_max(log_scores), size(log_scores)) AS best_scores",
        "zip_with(log_scores, best_scores, (own, best) -> exp(own - best)) AS odds",
        "aggregate(odds, 0D, (so_far, own) -> so_far + own) AS all_odds",
    )
    candidates = "zip_with(labels, odds, (label, own) -> struct(label, own))"
    tied = f"filter({candidates}, entry -> 1 - entry.own <= {TIE_TOLERANCE} * all_odds)"
    return derive(scored, best=f"array_max({tied})").selectExpr(
        quoted(id_column),
        "best.label AS prediction",
        "best.own / all_odds AS probability",
    )
