"""Predict labels and class probabilities for new rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from treeframe.errors import SchemaError
from treeframe.functions.sql import derive, comma_separated, literal, quoted
from treeframe.operators import routing
from treeframe.operators.counts import class_counts_along_paths, class_maps
from treeframe.operators.lookup import Lookup
from treeframe.operators.routing import Router
from treeframe.operators.schema import Schema
from treeframe.operators.trees import with_fallback

_WORKING_COLUMNS = """
    _answers _block _features _node _nodes _position _slice _slices _value _walker
""".split()


class Predictor:
    """Packs trees once to score any number of batch or streaming DataFrames of attributes."""

    def __init__(
        self, nodes: DataFrame, schema: Schema, keys: Sequence[str] = ()
    ) -> None:
        self.schema = schema
        self._keys = keys
        self._router = Router(nodes, schema, keys)

    def predict(
        self,
        rows: DataFrame,
        *,
        path: str = "path",
        outcome: str = "outcome",
        prediction: str = "prediction",
    ) -> DataFrame:
        """Return every row with its traversal ``path``, ``outcome`` and ``prediction`` added.

        The prediction is null unless the row reaches a labelled leaf. Values not tested during
        traversal may be null or undeclared. The keyword arguments name the output columns; a name
        that conflicts with an input column raises `SchemaError`.
        """
        check_column_conflicts(rows, [path, outcome, prediction])
        routed = self._router.route(
            self.schema.encode(rows, "_features"), "_node", "_features"
        )
        output_exprs = {
            path: "_node.path",
            outcome: routing.outcome("_node"),
            prediction: routing.leaf_label("_node"),
        }
        return derive(routed, **output_exprs).drop("_features", "_node")

    def probabilities(self, rows: DataFrame, examples: DataFrame) -> DataFrame:
        """Return one row per input row and class. ``rows`` must have the ``path`` from `predict`.

        ``support`` is the number of ``examples`` that reach the row's node, and ``probability`` is
        the class's relative frequency among them with add-one (Laplace) smoothing.
        """
        node_keys = [*self._keys, "path"]
        counts = class_counts_along_paths(self._router.paths(examples), self._keys)
        with_counts = Lookup.of(class_maps(counts, node_keys), node_keys).join(
            rows, "left"
        )
        per_class = derive(
            self.schema.for_each_class(with_counts), support="coalesce(n_reaching, 0)"
        )
        class_count = "coalesce(try_element_at(n_by_class, label), 0)"
        probability = f"({class_count} + 1) / (support + {self.schema.n_classes})"
        return derive(per_class, probability=probability).drop(
            "n_reaching", "n_by_class", "class_idx"
        )


def predict_with_fallback(
    rows: DataFrame,
    schema: Schema,
    sources: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Predict from the deepest labelled node each row reaches, using the first source with one.

    ``sources`` maps a name to a node table and its keys, in priority order. Adds ``source``,
    ``path`` and ``prediction``, all null if no source has a prediction. Raises `SchemaError` if
    the input already has one of these columns.
    """
    check_column_conflicts(rows, ["source", "path", "prediction"])
    routed = schema.encode(rows, "_features")
    fallback_exprs = {}
    for index, (source, (nodes, keys)) in enumerate(sources.items()):
        router = Router(with_fallback(nodes, schema, keys), schema, keys, ["fallback"])
        routed = router.route(routed, f"_node_{index}", "_features")
        fallback_exprs[literal(source)] = f"_node_{index}.fallback"
    cases = " ".join(
        f"WHEN {expr} IS NOT NULL THEN {name}" for name, expr in fallback_exprs.items()
    )
    first_match = f"coalesce({comma_separated(fallback_exprs.values())})"
    return routed.selectExpr(
        *map(quoted, rows.columns),
        f"CASE {cases} END AS source",
        f"{first_match}.path AS path",
        f"{first_match}.label AS prediction",
    )


def check_column_conflicts(rows: DataFrame, output_cols: Sequence[str]) -> None:
    """Raise `SchemaError` if an output or internal column name is already in use, ignoring case."""
    used_names = {name.lower() for name in rows.columns}
    for name in (*output_cols, *_WORKING_COLUMNS):
        if name.lower() in used_names:
            raise SchemaError(
                f"Prediction would overwrite the column {name!r}; rename one of them"
            )
        used_names.add(name.lower())
