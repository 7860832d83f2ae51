"""Encoding and decoding between category strings and branch positions.

`Schema` describes one dataset and `Schemas` a table of datasets. Both add the same columns to
a DataFrame, so the operators that validate lines and name nodes work with either.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession

from treeframe.errors import SchemaError
from treeframe.functions.categories import (
    UNDECLARED,
    as_category,
    as_text,
    name_at,
    index_of,
)
from treeframe.functions.sql import (
    Sql,
    aggregate,
    typed_literal,
    derive,
    comma_separated,
    literal,
    evaluate_once,
    single_row_df,
    quoted,
)
from treeframe.operators.domains import DOMAIN_COLUMNS, derive_domains, distinct_values
from treeframe.operators.gathering import KeyPartitioning
from treeframe.operators.lookup import Lookup, Summary
from treeframe.operators.staging import checkpointed, estimate_row_bytes
from treeframe.session import Limit

ATTACHED_COLUMNS = ("sound", "names", "sizes", "declared")
# Headers of up to this many columns are checked by generated code rather than by a lambda.
_UNROLLED_COLUMNS = 24


@dataclass(frozen=True)
class Schema:
    """The columns of one dataset, attributes first and the class last.

    The ``values`` of low-cardinality columns are inlined in query plans as literals. A
    high-cardinality column has an empty entry there and is encoded by joining its lookup table in
    ``wide``. A null attribute is encoded as ``?`` with ``nulls_as_category``, else as undeclared.
    """

    columns: tuple[str | None, ...]
    sizes: tuple[int, ...]
    values: tuple[tuple[str, ...], ...]
    wide: Mapping[int, Lookup] = field(default_factory=dict)
    nulls_as_category: bool = False

    def __post_init__(self) -> None:
        if len(self.columns) < 2:
            raise SchemaError("A dataset needs at least one attribute and a class")
        for name, values in zip(self.columns, self.values):
            if len(set(values)) < len(values):
                raise SchemaError(f"Column {name!r} declares a value twice")

    @classmethod
    def declare(cls, columns: Mapping[str, Sequence[str]]) -> Schema:
        """Build a schema from each column's values in branch order, with the class column last."""
        return cls.from_lists(list(columns), columns.values())

    @classmethod
    def from_lists(
        cls, names: Sequence[str | None], domains: Iterable[Sequence[str]]
    ) -> Schema:
        """Build a schema like `declare`, allowing duplicate or missing column names."""
        values = tuple(map(tuple, domains))
        return cls(tuple(names), tuple(map(len, values)), values)

    @classmethod
    def of(cls, domains: DataFrame) -> Schema:
        """Build a schema from a domain table."""
        limit = Limit.LISTED_VALUES.of(domains.sparkSession)
        rows = sorted(domains.select(*DOMAIN_COLUMNS).limit(limit + 1).collect())
        if len(rows) > limit:
            return cls._of_many_values(domains, limit)
        names = {row.attr_idx: row.attr for row in rows}
        return cls.from_lists(
            list(names.values()), _group_domain_values(rows, len(names))
        )

    @classmethod
    def derive(
        cls, rows: DataFrame, attributes: Sequence[str], target: str = "label"
    ) -> Schema:
        """Infer a schema from headerless rows, sorting each column's values by code point."""
        limit = Limit.LISTED_VALUES.of(rows.sparkSession)
        columns = (*attributes, target)
        values = sorted(distinct_values(rows, columns).limit(limit + 1).collect())
        if len(values) > limit:
            return cls._of_many_values(derive_domains(rows, attributes, target), limit)
        return cls.from_lists(columns, _group_domain_values(values, len(columns)))

    @classmethod
    def _of_many_values(cls, domains: DataFrame, limit: int) -> Schema:
        domains = checkpointed(domains.select(*DOMAIN_COLUMNS))
        size_bytes = f"sum({estimate_row_bytes(['value_idx', 'value'])})"
        column_stats = sorted(
            aggregate(
                domains, ["attr_idx", "attr"], size="count(*)", bytes=size_bytes
            ).collect()
        )
        lookups = {}
        for column in column_stats:
            if column.size > limit:
                domain_df = domains.filter(f"attr_idx = {column.attr_idx}")
                positions_df = domain_df.selectExpr(
                    "value AS _value", "value_idx AS _position"
                )
                lookups[column.attr_idx] = Lookup(
                    positions_df, ["_value"], column.bytes
                )
        inlined_rows = sorted(
            domains.filter(~domains.attr_idx.isin(list(lookups))).collect()
        )
        return cls(
            tuple(column.attr for column in column_stats),
            tuple(column.size for column in column_stats),
            _group_domain_values(inlined_rows, len(column_stats)),
            lookups,
        )

    @property
    def attributes(self) -> tuple[str, ...]:
        """The attribute names in column order."""
        return self.columns[:-1]

    @property
    def target(self) -> str:
        """The class column's name, defaulting to ``label`` as header files do not name it."""
        return self.columns[-1] or "label"

    @property
    def width(self) -> int:
        """The number of attributes, which is also the maximum tree depth."""
        return len(self.attributes)

    @property
    def n_classes(self) -> int:
        """The number of declared classes."""
        return self.sizes[-1]

    @property
    def node_cells(self) -> int:
        """The maximum number of cells in one node's count table."""
        return sum(self.sizes[:-1]) * self.n_classes

    @property
    def node_bounds(self) -> list[int]:
        """The maximum node count of a subtree, indexed by the number of levels below its root."""
        fanouts = sorted(self.sizes[:-1], reverse=True)
        return list(accumulate(accumulate(fanouts, operator.mul, initial=1)))

    def block_levels(self, spark: SparkSession) -> int:
        """Return how many tree levels are guaranteed to fit in one block, with a minimum of one."""
        limit = Limit.BLOCK_NODES.of(spark)
        return max(1, sum(bound <= limit for bound in self.node_bounds[1:]))

    def domains(self, spark: SparkSession) -> DataFrame:
        """Return the schema as a domain table."""
        values_df = (
            single_row_df(spark)
            .selectExpr(f"posexplode({self._declared()}) AS (attr_idx, declared)")
            .selectExpr("attr_idx", "posexplode(declared) AS (value_idx, value)")
        )
        for index, lookup in self.wide.items():
            values_df = values_df.union(
                lookup.table.selectExpr(str(index), "_position", "_value")
            )
        domains_df = derive(
            values_df, attr=name_at(self.columns), is_target=f"attr_idx = {self.width}"
        )
        return domains_df.select(*DOMAIN_COLUMNS)

    def name_of(self, attr_idx: Sql) -> Sql:
        """Return SQL for the name of the attribute at ``attr_idx``."""
        return name_at(self.attributes, attr_idx)

    def size_of(self, attr_idx: Sql) -> Sql:
        """Return SQL for the cardinality of the attribute at ``attr_idx``."""
        return f"get({literal(self.sizes)}, {attr_idx})"

    def with_declared_class(self, rows: DataFrame) -> DataFrame:
        """Keep rows whose ``label`` is a declared class and add its position as ``class_idx``."""
        if self.width in self.wide:
            matched_df = self.wide[self.width].join(derive(rows, _value="label"))
            return matched_df.drop("_value").withColumnRenamed("_position", "class_idx")
        position = index_of(typed_literal(self.values[-1], "array<string>"), "label")
        return derive(rows, class_idx=position).filter(f"class_idx <> {UNDECLARED}")

    def for_each_class(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one per declared class, adding ``class_idx`` and ``label``."""
        if self.width in self.wide:
            sorted_classes = (
                "sort_array(collect_list(struct(_position, _value)))._value"
            )
            rows = Summary(self.wide[self.width].table, _classes=sorted_classes).attach(
                rows
            )
        else:
            rows = derive(
                rows, _classes=typed_literal(self.values[-1], "array<string>")
            )
        return rows.selectExpr("*", "posexplode(_classes) AS (class_idx, label)").drop(
            "_classes"
        )

    def attach(
        self, rows: DataFrame, few_per_key: bool = False, keep_slices: bool = False
    ) -> DataFrame:
        """Add the validity flag ``sound``, the attribute ``names`` and all column ``sizes``.

        These are literals here, so the two options only affect `Schemas.attach`.
        """
        return derive(
            rows,
            sound="true",
            names=literal(self.attributes),
            sizes=literal(self.sizes),
        )

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add ``positions``, the index of each of the row's ``fields`` in its column's domain."""
        fields = [f"get(fields, {index})" for index in range(len(self.columns))]
        return self.with_positions(rows, fields, "positions")

    def encode(self, rows: DataFrame, name: str = "features") -> DataFrame:
        """Encode the attribute columns, selected by name, into an array of domain positions."""
        convert = as_category if self.nulls_as_category else as_text
        value_exprs = [convert(quoted(attribute)) for attribute in self.attributes]
        return self.with_positions(rows, value_exprs, name)

    def with_positions(
        self, rows: DataFrame, value_exprs: Sequence[Sql], name: str
    ) -> DataFrame:
        """Add an array with the position of the i-th value in the i-th column's domain."""
        positions, temp_columns = [], []
        for index, expr in enumerate(value_exprs):
            if index in self.wide:
                temp_columns.append(f"_position_{index}")
                rows = (
                    self.wide[index]
                    .join(derive(rows, _value=expr), "left")
                    .drop("_value")
                )
                rows = rows.withColumnRenamed("_position", temp_columns[-1])
                positions.append(f"coalesce({temp_columns[-1]}, {UNDECLARED})")
            else:
                positions.append(
                    index_of(typed_literal(self.values[index], "array<string>"), expr)
                )
        encoded_df = derive(
            rows, **{name: evaluate_once(f"array({comma_separated(positions)})")}
        )
        return encoded_df.drop(*temp_columns) if temp_columns else encoded_df

    def decode(
        self, rows: DataFrame, attr_idx: Sql, position: Sql, name: str
    ) -> DataFrame:
        """Set column ``name`` to the value at ``position`` in the domain of column ``attr_idx``."""
        temp_columns = []
        for index, lookup in self.wide.items():
            temp_columns.append(f"_value_{index}")
            keyed_df = derive(
                rows, _position=f"if({attr_idx} = {index}, {position}, NULL)"
            )
            rows = Lookup(lookup.table, ["_position"], lookup.size_bytes).join(
                keyed_df, "left"
            )
            rows = rows.drop("_position").withColumnRenamed("_value", temp_columns[-1])
        value_exprs = [
            f"get(get({self._declared()}, {attr_idx}), {position})",
            *temp_columns,
        ]
        decoded_df = derive(rows, **{name: f"coalesce({comma_separated(value_exprs)})"})
        return decoded_df.drop(*temp_columns) if temp_columns else decoded_df

    def _declared(self) -> Sql:
        return typed_literal(self.values, "array<array<string>>")


class Schemas:
    """The schemas of any number of datasets, stored in a DataFrame with one row per dataset.

    ``headers`` holds the parsed header files returned by `treeframe.sources.headers.parse_headers`.
    """

    def __init__(
        self, headers: DataFrame, keys: Sequence[str] = ("dataset_id",)
    ) -> None:
        self.keys = list(keys)
        schemas_df = headers.selectExpr(
            *map(quoted, keys),
            "sound",
            "if(sound, names, NULL) AS names",
            "if(sound, transform(declared, known -> size(known)), NULL) AS sizes",
            "if(sound, declared, NULL) AS declared",
        )
        n_classes = "bigint(try_element_at(sizes, -1))"
        n_values = f"aggregate(sizes, 0L, (sum, own) -> sum + own) - {n_classes}"
        self._lookup = Lookup.of(
            schemas_df,
            keys,
            widest="max(array_size(declared))",
            node_cells=f"max(({n_values}) * {n_classes})",
        )

    @property
    def node_cells(self) -> int:
        """The maximum number of cells in one node's count table, across all datasets."""
        return self._lookup.measures["node_cells"] or 0

    @property
    def headers(self) -> DataFrame:
        """One row per dataset that has a header, valid or not."""
        return self._lookup.table

    def beside(self, partitioning: KeyPartitioning) -> Schemas:
        """Return a copy that joins to rows partitioned by dataset without reshuffling them."""
        schemas = copy(self)
        schemas._lookup = partitioning.beside(self._lookup)
        return schemas

    def attach(
        self, rows: DataFrame, few_per_key: bool = False, keep_slices: bool = False
    ) -> DataFrame:
        """Add the columns of `Schema.attach`; ``sound`` is null for a dataset without a header.

        As in `Lookup.join`, ``few_per_key`` indicates that no dataset has many rows, and
        ``keep_slices`` lets a subsequent aggregation avoid a shuffle.
        """
        return self._lookup.join(rows, "left", few_per_key, keep_slices)

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add ``positions`` to attached rows like `Schema.locate`; null without a valid header."""
        max_columns = self._lookup.measures["widest"] or 1
        unrolled_indices = range(min(max_columns, _UNROLLED_COLUMNS))
        exprs = (
            index_of(f"get(declared, {i})", f"get(fields, {i})")
            for i in unrolled_indices
        )
        positions = f"slice(array({comma_separated(exprs)}), 1, array_size(declared))"
        if max_columns > _UNROLLED_COLUMNS:
            fallback = f"transform(declared, (known, i) -> {index_of('known', 'get(fields, i)')})"
            positions = f"if(array_size(declared) > {_UNROLLED_COLUMNS}, {fallback}, {positions})"
        return derive(
            derive(rows, positions=positions), positions=evaluate_once("positions")
        )

    def decode(
        self, rows: DataFrame, attr_idx: Sql, position: Sql, name: str
    ) -> DataFrame:
        """Decode a position like `Schema.decode`, for rows returned by `attach`."""
        return derive(rows, **{name: f"get(get(declared, {attr_idx}), {position})"})


AnySchema = Schema | Schemas


def _group_domain_values(
    sorted_rows: Iterable[Row], n_columns: int
) -> tuple[tuple[str, ...], ...]:
    domains = [[] for _ in range(n_columns)]
    for row in sorted_rows:
        domains[row.attr_idx].append(row.value)
    return tuple(map(tuple, domains))
