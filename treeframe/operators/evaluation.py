"""Tree evaluation: holdout accuracy, model comparison, drift and attribute importance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from treeframe.functions.entropy import zero_float_noise
from treeframe.functions.sql import (
    Sql,
    aggregate,
    typed_literal,
    derive,
    literal,
    single_row_df,
    period_start,
    quoted,
    row_weight,
    total,
)
from treeframe.operators.counts import class_counts_along_paths, class_maps
from treeframe.operators.examples import Examples, aggregate_examples
from treeframe.operators.growth import grow
from treeframe.operators.routing import Router, leaf_label
from treeframe.operators.schema import Schema
from treeframe.operators.staging import checkpointed
from treeframe.operators.trees import complete_trees, summarize_trees


def confusion(routed_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count routed rows by ``actual`` and ``predicted`` class (null if there is no prediction)."""
    predictions = derive(routed_df, actual="label", predicted=leaf_label())
    return aggregate(
        predictions,
        [*group_cols, "actual", "predicted"],
        n=f"sum({row_weight(routed_df)})",
    )


def class_metrics(matrix: DataFrame, schema: Schema) -> DataFrame:
    """Compute per-class precision, recall and F1 from a `confusion` matrix, null if undefined."""
    label_expr = "explode(array_distinct(array(actual, coalesce(predicted, actual))))"
    all_classes = schema.for_each_class(single_row_df(matrix.sparkSession)).select(
        "label"
    )
    counts = aggregate(
        derive(matrix, label=label_expr).unionByName(
            all_classes, allowMissingColumns=True
        ),
        ["label"],
        n_actual=total("n", "actual = label"),
        n_predicted=total("n", "predicted = label"),
        n_correct=total("n", "actual = predicted"),
    )
    return derive(
        counts,
        precision="try_divide(n_correct, n_predicted)",
        recall="try_divide(n_correct, n_actual)",
        f1="try_divide(2 * n_correct, n_actual + n_predicted)",
    )


def train_and_test(
    training: Examples, test: Examples, schema: Schema, tree_keys_df: DataFrame
) -> DataFrame:
    """Train a tree for each row of ``tree_keys_df`` and evaluate it on its test examples.

    Returns `treeframe.operators.trees.summarize_trees` with ``n_test``, ``n_correct``,
    ``n_unanswered`` and ``accuracy``. An empty leaf gives no prediction, which counts as an error.
    """
    keys = tree_keys_df.columns
    nodes = checkpointed(grow(training, keys, wanted=tree_keys_df))
    agg_exprs = {
        "n_test": "sum(n)",
        "n_correct": total("n", f"{leaf_label()} = label"),
        "n_unanswered": total("n", f"{leaf_label()} IS NULL"),
    }
    results = aggregate(Router(nodes, schema, keys).route(test.rows), keys, **agg_exprs)
    summary = summarize_trees(complete_trees(nodes, schema), keys)
    evaluated_df = summary.join(results, keys, "left").fillna(0, list(agg_exprs))
    return derive(evaluated_df, accuracy="try_divide(n_correct, n_test)")


def cross_validate(df: DataFrame, schema: Schema, n_folds: int) -> DataFrame:
    """For each ``fold`` of the encoded rows, evaluate a tree trained on the remaining folds.

    The input is scanned once, and all trees are trained together from the aggregated examples.
    """
    examples = aggregate_examples(df, ["fold"])
    all_folds = literal(range(n_folds))
    training = examples.for_each(
        "fold", f"array_remove({all_folds}, fold)", n_folds - 1
    )
    tree_keys_df = derive(single_row_df(df.sparkSession), fold=f"explode({all_folds})")
    return train_and_test(training, examples, schema, tree_keys_df)


def monthly_backtest(
    df: DataFrame, schema: Schema, happened: str, arrived: str
) -> DataFrame:
    """Run a point-in-time backtest for each ``month``.

    Each tree is trained on rows whose event time (``happened``) and arrival time (``arrived``)
    both precede its test month.
    """
    dated_df = derive(
        df.dropna(subset=happened),
        month=period_start(quoted(happened), "month"),
        known_in=period_start(
            f"greatest({quoted(happened)}, {quoted(arrived)})", "month"
        ),
    )
    examples = aggregate_examples(dated_df, ["month", "known_in"])
    months = _collect_distinct_months(examples.rows)
    all_months = typed_literal(months, "array<date>")
    later_months = f"filter({all_months}, start -> known_in < start)"
    training = examples.for_each("month", later_months, len(months))
    tree_keys_df = derive(
        single_row_df(df.sparkSession), month=f"explode({all_months})"
    )
    return train_and_test(training, examples, schema, tree_keys_df).filter(
        "n_train > 0"
    )


def with_holdout_counts(
    nodes: DataFrame, holdout_df: DataFrame, schema: Schema, keys: Sequence[str] = ()
) -> DataFrame:
    """Add per-node counts of the encoded holdout rows.

    ``n_held`` counts the rows that reach the node, and ``n_held_label`` those matching its label.
    """
    node_keys = [*keys, "path"]
    counts = class_counts_along_paths(
        Router(nodes, schema, keys).paths(holdout_df), keys
    )
    return derive(
        nodes.join(class_maps(counts, node_keys), node_keys, "left"),
        n_held="coalesce(n_reaching, 0)",
        n_held_label="coalesce(try_element_at(n_by_class, label), 0)",
    ).drop("n_reaching", "n_by_class")


def depth_sweep(
    nodes: DataFrame, schema: Schema, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute tree size and accuracy at every ``max_depth`` from `with_holdout_counts` nodes.

    Truncating a greedy tree is equivalent to training with that depth limit, so one tree and one
    traversal with the holdout rows cover all depths.
    """

    def accuracy_expr(correct_col: str, total_col: str) -> Sql:
        n_correct = total(correct_col, "kind <> 'inner' OR depth = max_depth")
        return f"try_divide({n_correct}, {total(total_col, 'depth = 0')})"

    agg_exprs = {
        name: f"sum({name})" for name in ("n", "n_label", "n_held", "n_held_label")
    }
    levels = aggregate(nodes, [*keys, "depth", "kind"], n_nodes="count(*)", **agg_exprs)
    return aggregate(
        derive(levels, max_depth=f"explode(sequence(depth, {schema.width}))"),
        [*keys, "max_depth"],
        n_nodes="sum(n_nodes)",
        train_accuracy=accuracy_expr("n_label", "n"),
        test_accuracy=accuracy_expr("n_held_label", "n_held"),
    )


def compare_models(
    df: DataFrame, champion: Router, challenger: Router, group_cols: Sequence[str]
) -> DataFrame:
    """Compute two models' paired outcomes and McNemar's statistic per group of encoded rows."""
    routed_df = challenger.route(champion.route(df, "live"), "trial")
    conditions = {
        "n": "true",
        "n_disagree": "NOT live <=> trial",
        "both_right": "live <=> label AND trial <=> label",
        "only_live": "live <=> label AND NOT trial <=> label",
        "only_trial": "trial <=> label AND NOT live <=> label",
        "both_wrong": "NOT (live <=> label OR trial <=> label)",
    }
    counts = aggregate(
        derive(routed_df, live=leaf_label("live"), trial=leaf_label("trial")),
        group_cols,
        **{
            name: total(row_weight(df), condition)
            for name, condition in conditions.items()
        },
    )
    mcnemar = "try_divide(pow(only_live - only_trial, 2), only_live + only_trial)"
    return derive(counts, mcnemar=mcnemar)


def leaf_drift(
    nodes: DataFrame, schema: Schema, baseline: DataFrame, df: DataFrame
) -> DataFrame:
    """Measure one tree's leaf distribution drift from the baseline, per ``month`` of encoded rows.

    ``psi`` is the population stability index with add-one smoothing, over one bin per leaf and
    one for rows that reach no leaf.
    """
    router = Router(nodes, schema)
    bin_expr = "if(node.kind = 'leaf', node.path, 'stuck') AS bin"
    binned_df = router.route(df).selectExpr("month", bin_expr)
    monthly_counts = checkpointed(aggregate(binned_df, ["month", "bin"], n="count(*)"))
    smoothing_df = nodes.filter("kind = 'leaf'").selectExpr("path AS bin")
    smoothing_df = smoothing_df.union(
        single_row_df(nodes.sparkSession).selectExpr("'stuck'")
    )
    baseline_counts = aggregate(
        smoothing_df.union(router.route(baseline).selectExpr(bin_expr)),
        ["bin"],
        usual="count(*)",
    )
    grid = derive(
        baseline_counts,
        month=f"explode({typed_literal(_collect_distinct_months(monthly_counts), 'array<date>')})",
    )
    # Both distributions sum to 1, so their normalizing constants cancel out of the log term.
    log_ratio = "ln(found / usual)"
    psi = (
        f"sum(found * {log_ratio}) / sum(found) - sum(usual * {log_ratio}) / sum(usual)"
    )
    return aggregate(
        derive(
            grid.join(monthly_counts, ["month", "bin"], "left"),
            found="coalesce(n, 0) + 1",
        ),
        ["month"],
        n="sum(n)",
        n_stuck=total("n", "bin = 'stuck'"),
        psi=f"greatest({psi}, 0)",
    )


def attribute_importance(nodes: DataFrame, schema: Schema) -> DataFrame:
    """Return each attribute's split count, minimum depth and gain per training row in one tree."""
    # Include the root under every attribute to supply the row total and retain unused attributes.
    attr_indices = (
        f"if(depth = 0, {literal(range(schema.width))}, array(split_attr_idx))"
    )
    splits_on_attr = "split_attr_idx = attr_idx"
    agg_exprs = {
        "n_splits": f"count_if({splits_on_attr})",
        "min_depth": f"min(if({splits_on_attr}, depth, NULL))",
        "importance": f"coalesce(try_divide({total('gain * n', splits_on_attr)}, max(n)), 0)",
    }
    splits = derive(
        nodes.filter("depth = 0 OR kind = 'inner'"), attr_idx=f"explode({attr_indices})"
    )
    summary = derive(
        aggregate(splits, ["attr_idx"], **agg_exprs), **zero_float_noise("importance")
    )
    return summary.selectExpr(f"{schema.name_of('attr_idx')} AS attr", *agg_exprs)


def _collect_distinct_months(df: DataFrame) -> list[str]:
    """Return the sorted distinct ``month`` values. Low cardinality makes them safe to collect."""
    return sorted(row[0] for row in df.selectExpr("string(month)").distinct().collect())
