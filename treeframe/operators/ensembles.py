"""Ensembles of multiway decision trees: random forest and boosting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from treeframe.functions.sampling import bootstrap_count, uniform_draw
from treeframe.functions.sql import derive, literal, evaluate_once, quoted, total
from treeframe.operators.ballots import ReweightedExamples, with_tree_votes
from treeframe.operators.examples import derive_examples
from treeframe.operators.growth import grow
from treeframe.operators.lookahead import grow_shallow
from treeframe.operators.rules import GrowthRules
from treeframe.operators.schema import Schema
from treeframe.operators.staging import checkpointed, materialize_with_metrics, written

# Lower bound on the error rate. A tree with zero error would get an infinite vote weight.
MIN_ERROR = 1e-10


@dataclass(frozen=True)
class Ensemble:
    """Trees in one materialized node table, each with a ``vote_weight`` and zero-based ``tree_no``.

    Empty leaves are omitted, so traversal stops at the deepest node that had training rows.
    """

    nodes: DataFrame
    schema: Schema
    n_trees: int

    def vote(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return each row's weighted-vote ``prediction``, with its ``votes`` and ``vote_share``."""
        roots = self.nodes.filter("depth = 0").select("tree_no", "vote_weight")
        tree_weights = literal([weight for _, weight in sorted(roots.collect())])
        votes_df = with_tree_votes(
            self.schema.encode(df), self.nodes, self.schema, self.n_trees
        )
        sum_args = "0D, (so_far, say) -> so_far + say"
        class_votes = f"zip_with(ballots, {tree_weights}, (ballot, say) -> if(ballot <=> choice, say, 0D))"
        class_score = (
            f"struct(aggregate({class_votes}, {sum_args}) AS votes, choice AS label)"
        )
        best = f"array_max(transform(array_distinct(ballots), choice -> {class_score}))"
        return derive(votes_df, best=best).selectExpr(
            quoted(id_column),
            "best.label AS prediction",
            "best.votes",
            f"best.votes / aggregate({tree_weights}, {sum_args}) AS vote_share",
        )


def grow_forest(
    df: DataFrame,
    attributes: Sequence[str],
    id_column: str,
    n_trees: int,
    rules: GrowthRules,
) -> Ensemble:
    """Train trees in parallel, each on a bootstrap sample of the categorical rows (Breiman 2001).

    A sample is represented as a count per row and tree, computed on demand from the row ID, so
    the rows are materialized only once.
    """
    examples, schema = derive_examples(df, attributes, [id_column], merge=False)
    per_tree = examples.for_each("tree_no", literal(range(n_trees)), n_trees)
    draw = evaluate_once(uniform_draw(rules.seed, "tree_no", quoted(id_column)))
    bootstrap_df = derive(
        derive(per_tree.rows, _draw=draw), n=f"bigint({bootstrap_count('_draw')})"
    )
    sampled_df = bootstrap_df.filter("n > 0").select(
        "tree_no", "features", "label", "n"
    )
    nodes = grow(replace(per_tree, rows=sampled_df), ["tree_no"], rules)
    return Ensemble(checkpointed(derive(nodes, vote_weight="1D")), schema, n_trees)


def boost(
    df: DataFrame,
    attributes: Sequence[str],
    max_trees: int,
    rules: GrowthRules,
    merge_equal_rows: bool = True,
) -> Ensemble:
    """Train trees sequentially on categorical rows, upweighting misclassified rows each round.

    Weights follow SAMME (Zhu et al. 2009). Boosting stops early when a tree makes no errors or
    does no better than chance. The examples are materialized once: a row's weight is an expression
    over the earlier trees' predictions. A two-level tree needs one scan of the examples.
    """
    examples, schema = derive_examples(df, attributes, merge=merge_equal_rows)
    weighted = ReweightedExamples(derive(examples.rows, weight="double(n)"), schema)
    n_other_classes = max(schema.n_classes - 1, 1)
    is_leaf = "kind = 'leaf'"
    error_rate = f"try_divide({total('weight - label_weight', is_leaf)}, max(weight))"
    trees = []
    while True:
        tree_df = grow_shallow(replace(examples, rows=weighted.rows), schema, rules)
        nodes, metrics = materialize_with_metrics(tree_df, written, error=error_rate)
        error = max(metrics["error"] or 0.0, MIN_ERROR)
        # Round to nine decimals so that floating-point summation order cannot change a vote.
        vote_weight = round(math.log(n_other_classes * (1 - error) / error), 9)
        better_than_chance = vote_weight > 0
        if better_than_chance or not trees:
            weight_expr = literal(vote_weight if better_than_chance else 1.0)
            trees.append(
                derive(nodes, tree_no=str(len(trees)), vote_weight=weight_expr)
            )
        if not better_than_chance or error == MIN_ERROR or len(trees) >= max_trees:
            return Ensemble(reduce(DataFrame.union, trees), schema, len(trees))

        # Upweight misclassified rows and normalize to keep the total weight unchanged.
        boost_factor = math.exp(vote_weight)
        scale = 1 / (1 - error + error * boost_factor)
        weighted = weighted.after(nodes, if_right=scale, if_wrong=scale * boost_factor)
