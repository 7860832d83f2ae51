"""Shapley values and counterfactual explanations for tree predictions.

Both compare a row with every leaf, and Shapley values also compare it with every row of a
background table. Patterns avoid a cross join in both cases. A *pattern* is a row with values for
only a subset of the attributes. Each leaf emits a pattern for every subset of the attributes in its
split conditions, each distinct row emits its own pattern for those subsets, and the two are matched
with an equi-join. An input of any size therefore needs only one deduplication and one lookup join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from treeframe.errors import SchemaError
from treeframe.functions import paths
from treeframe.functions.categories import index_of
from treeframe.functions.entropy import zero_float_noise
from treeframe.functions.sql import (
    Sql,
    aggregate,
    derive,
    comma_separated,
    literal,
    quoted,
    row_weight,
    total,
)
from treeframe.operators.lookup import Lookup, Summary
from treeframe.operators.prediction import check_column_conflicts
from treeframe.operators.routing import Router, leaf_label
from treeframe.operators.schema import Schema
from treeframe.operators.staging import (
    materialize_with_metrics,
    materialize_if_expensive,
)
from treeframe.operators.trees import with_used_attributes

# Wildcard for an attribute that a pattern does not constrain. Never occurs in encoded rows.
ANY = -2
# Attribute subsets are stored as bitmasks, and a leaf at depth d has 2 ** d patterns.
MAX_ATTRIBUTES, MAX_DEPTH = 63, 16

_SUBSETS_OF_USED: Sql = """
aggregate(used, array(0L), (sets, at) -> sets || transform(sets, own -> own | shiftleft(1L, at)))
"""


class Explainer:
    """Explains one tree's predictions using its labelled leaves' patterns. Reusable across inputs.

    Inputs must contain the attribute columns, and all input columns are preserved. Raises
    `SchemaError` if the tree exceeds `MAX_DEPTH` levels or `MAX_ATTRIBUTES` attributes.
    """

    def __init__(self, nodes: DataFrame, schema: Schema) -> None:
        self._schema = schema
        self._router = Router(nodes, schema)
        labelled_leaves = with_used_attributes(nodes, schema).filter(
            "kind = 'leaf' AND label IS NOT NULL"
        )
        conditions = self._each(
            lambda attr_idx: f"coalesce(get(steps, {index_of('used', attr_idx)}), {ANY})"
        )
        leaves, metrics = materialize_with_metrics(
            derive(
                derive(labelled_leaves, steps=paths.path_positions("path")),
                tests=conditions,
            ).select("path", "steps", "depth", "label", "used", "tests"),
            depth="coalesce(max(depth), 0)",
        )
        if schema.width > MAX_ATTRIBUTES or metrics["depth"] > MAX_DEPTH:
            limits = f"{MAX_ATTRIBUTES} attributes and {MAX_DEPTH} levels"
            raise SchemaError(f"Only trees of up to {limits} can be explained")
        subsets = derive(leaves, subset=f"explode({_SUBSETS_OF_USED})")
        self._leaves = derive(subsets, pattern=self._pattern("tests", "subset"))
        self._subsets = Summary(subsets, subsets="collect_set(subset)")

    def contributions(self, df: DataFrame, background: DataFrame) -> DataFrame:
        """Return each row's ``prediction`` and the exact Shapley ``contribution`` of each ``attr``.

        The value of an attribute coalition is the fraction of the encoded ``background`` rows that
        get the same prediction when those attributes are set to the row's values. ``base`` is the
        value of the empty coalition, and ``base`` plus a row's contributions equals 1. Rows
        without a prediction are dropped, and an empty background gives an empty result.
        """
        check_column_conflicts(df, ["attr", "prediction", "base", "contribution"])
        df = self._schema.encode(materialize_if_expensive(df), "_features")
        terms = Lookup.of(self._terms(background), ["pattern", "prediction"])
        shapley_df = aggregate(
            terms.join(self._with_patterns(self._cases(df))),
            ["features", "prediction"],
            base="sum(base)",
            shares=self._each(lambda attr_idx: f"sum(shares[{attr_idx}])"),
        )
        output_fields = f"{self._schema.name_of('at')} AS attr, prediction, base, share AS contribution"
        results_expr = f"transform(shares, (share, at) -> struct({output_fields}))"
        return derive(
            self._answered(df, shapley_df, results_expr),
            **zero_float_noise("contribution"),
        )

    def counterfactuals(self, df: DataFrame) -> DataFrame:
        """Return the fewest changes that move each row to each alternative ``target`` class.

        ``path`` is the target-class leaf with the fewest unmet split conditions, ``n_changes``
        counts them and ``changes`` describes them. Ties go to the first leaf in print order. Null
        and undeclared values fail every condition. A row without a ``prediction`` gets all classes.
        """
        check_column_conflicts(
            df, ["target", "prediction", "path", "n_changes", "changes"]
        )
        df = self._schema.encode(materialize_if_expensive(df), "_features")
        # A row that matches a pattern can fail only the leaf's remaining conditions. This upper
        # bound is exact for the largest matching pattern.
        leaf_expr = "struct(depth - bit_count(subset) AS n_changes, steps, path, tests)"
        nearest_leaves = aggregate(
            self._leaves, ["pattern", "label"], leaf=f"min({leaf_expr})"
        )
        by_pattern = aggregate(
            nearest_leaves, ["pattern"], leaves="collect_list(struct(label, leaf))"
        )
        matched_df = Lookup.of(by_pattern, ["pattern"]).join(
            self._with_patterns(self._cases(df))
        )
        candidates = matched_df.selectExpr("*", "inline(leaves)").filter(
            "NOT label <=> prediction"
        )
        best = aggregate(
            candidates, ["features", "prediction", "label"], leaf="min(leaf)"
        )

        changes = []
        for attr_idx, name in enumerate(self._schema.attributes):
            required_value = f"nullif(leaf.tests[{attr_idx}], features[{attr_idx}])"
            best = self._schema.decode(
                best, str(attr_idx), required_value, f"value_{attr_idx}"
            )
            changes.append(f"{literal(f'{name} = ')} || value_{attr_idx}")
        counterfactual_expr = f"""struct(label AS target, prediction, leaf.path, leaf.n_changes,
                            concat_ws(' AND ', {comma_separated(changes)}) AS changes)"""
        results_df = aggregate(
            best, ["features"], advice=f"collect_list({counterfactual_expr})"
        )
        return self._answered(df, results_df, "advice")

    def _terms(self, background: DataFrame) -> DataFrame:
        """Compute the additive ``base`` and ``shares`` terms per ``pattern`` and ``prediction``.

        If a row meets a leaf's conditions within a coalition, the leaf adds to the coalition's
        value the fraction of background rows that meet its remaining conditions. Only attributes
        on the leaf's path matter, so the Shapley weights are computed over those alone.
        """
        background_counts, metrics = materialize_with_metrics(
            aggregate(background, ["features"], n=f"sum({row_weight(background)})"),
            n=total("n"),
        )
        support_expr = f"sum(n) / {metrics['n']}"
        support_df = aggregate(
            self._with_patterns(background_counts), ["pattern"], worth=support_expr
        )
        leaves = derive(
            self._leaves, rest=self._pattern("tests", "~subset"), k="bit_count(subset)"
        )
        weighted_df = derive(
            Lookup.of(support_df.withColumnRenamed("pattern", "rest"), ["rest"]).join(
                leaves
            ),
            inside="worth * factorial(k - 1) * factorial(depth - k) / factorial(depth)",
            outside="worth * factorial(k) * factorial(depth - k - 1) / factorial(depth)",
            prediction="label",
        )

        def contribution_expr(attr_idx: Sql) -> Sql:
            return f"""sum(CASE WHEN tests[{attr_idx}] = {ANY} THEN 0
                                WHEN pattern[{attr_idx}] = {ANY} THEN -outside ELSE inside END)"""

        agg_exprs = {
            "base": total("worth", "k = 0"),
            "shares": self._each(contribution_expr),
        }
        return aggregate(weighted_df, ["pattern", "prediction"], **agg_exprs)

    def _cases(self, df: DataFrame) -> DataFrame:
        """Return the distinct ``features`` of the encoded rows, with their ``prediction``."""
        routed_df = self._router.route(
            df.selectExpr("_features AS features").distinct()
        )
        return routed_df.selectExpr("features", f"{leaf_label()} AS prediction")

    def _answered(
        self, df: DataFrame, results_df: DataFrame, results_expr: Sql
    ) -> DataFrame:
        """Join results to encoded rows on features and explode the structs in ``results_expr``."""
        lookup_df = results_df.selectExpr(
            "features AS _features", f"{results_expr} AS _answers"
        )
        input_cols = map(quoted, df.drop("_features").columns)
        return (
            Lookup.of(lookup_df, ["_features"])
            .join(df)
            .selectExpr(*input_cols, "inline(_answers)")
        )

    def _with_patterns(self, df: DataFrame) -> DataFrame:
        exploded_df = derive(self._subsets.attach(df), subset="explode(subsets)").drop(
            "subsets"
        )
        return derive(exploded_df, pattern=self._pattern("features", "subset")).drop(
            "subset"
        )

    def _pattern(self, values: Sql, mask: Sql) -> Sql:
        return self._each(
            lambda attr_idx: f"if(bit_get({mask}, {attr_idx}) = 1, {values}[{attr_idx}], {ANY})"
        )

    def _each(self, build_expr: Callable[[Sql], Sql]) -> Sql:
        return f"array({comma_separated(build_expr(str(attr_idx)) for attr_idx in range(self._schema.width))})"
