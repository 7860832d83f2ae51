"""Allocate a document budget across sources according to their target weights.

Each source's quota is proportional to its target weight and capped at its size; any surplus is
redistributed to the other sources (water-filling; compare Chung et al. 2023). The quotas sum to
exactly the budget, so the caller alone controls how much of the corpus is dropped, regardless of
how its documents are distributed across sources.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from treeframe.functions.sql import Sql, aggregate, derive, literal, total
from treeframe.operators.ordering import running_sums
from treeframe.operators.staging import materialize_with_metrics

# Weights are scaled so the largest equals this value, then rounded up to keep their sums exact.
TARGET_PARTS = 10**9


class SourceSizes:
    """The materialized document count (``size``) per ``source``, including the null source.

    Duplicate rows are counted, no other column is read, and empty input has no sources.
    """

    def __init__(self, docs: DataFrame) -> None:
        sizes = aggregate(
            docs.selectExpr("string(source) AS source"), ["source"], size="count(*)"
        )
        self.table, metrics = materialize_with_metrics(
            sizes, sources="count(*)", documents=total("size")
        )
        self.n_sources = metrics["sources"]
        self.n_documents = metrics["documents"]

    def apportion(
        self, budget: int | None = None, targets: DataFrame | float = 0.5
    ) -> DataFrame:
        """Return the ``size`` and document ``quota`` of each ``source``.

        The default budget is the whole corpus. ``targets`` is a table of ``source`` and ``weight``,
        or an exponent that turns sizes into weights: 1 is proportional and 0 is uniform. Sources
        without a positive weight are excluded. Each quota is within one document of its exact
        value, and the total falls short of the budget only if all sources are exhausted.
        """
        budget = self.n_documents if budget is None else min(budget, self.n_documents)
        if budget < 0:
            raise ValueError("The budget cannot be negative")
        eligible_df, total_parts = self._with_parts(targets)
        # Sorting by size-to-weight ratio gives the order in which sources are exhausted.
        running_sum_cols = {"sizes_so_far": "size", "parts_so_far": "parts"}
        cumulative_df = running_sums(
            eligible_df, [], ["level", "source"], running_sum_cols, self.n_sources
        )
        remaining_demand = f"CAST(size AS decimal(19)) * ({total_parts} - parts_so_far)"
        is_exhausted = f"{remaining_demand} <= CAST(parts AS decimal(19)) * ({budget} - sizes_so_far)"
        flagged_df, exhausted_totals = materialize_with_metrics(
            derive(cumulative_df, is_whole=is_exhausted),
            size=total("size", "is_whole"),
            parts=total("parts", "is_whole"),
        )
        remaining_budget = budget - exhausted_totals["size"]
        remaining_parts = max(total_parts - exhausted_totals["parts"], 1)

        def build_cumulative_quota(parts: Sql) -> Sql:
            numerator = f"CAST({parts} - {exhausted_totals['parts']} AS decimal(19)) * {remaining_budget}"
            return f"({numerator} + {remaining_parts // 2}) DIV {remaining_parts}"

        # Round the running total rather than each quota, so the quotas sum to exactly the budget.
        quota_expr = f"{build_cumulative_quota('parts_so_far')} - {build_cumulative_quota('parts_so_far - parts')}"
        return flagged_df.selectExpr(
            "source", "size", f"if(is_whole, size, {quota_expr}) AS quota"
        )

    def budget_without_excess(self, max_share: float, min_retention: float) -> int:
        """Return the document count after capping each source at ``max_share`` of the corpus.

        The cap is never below an equal share per source, and the result is at least the fraction
        ``min_retention`` of the corpus.
        """
        cap = math.ceil(self.n_documents * max(max_share, 1 / max(self.n_sources, 1)))
        capped_total = self.table.selectExpr(total(f"least(size, {cap})")).first()[0]
        return max(capped_total, math.ceil(min_retention * self.n_documents))

    def _with_parts(self, targets: DataFrame | float) -> tuple[DataFrame, int]:
        """Return positive-weight sources with weights scaled to integer ``parts``, and their sum."""
        if isinstance(targets, DataFrame):
            target_weights = targets.selectExpr(
                "string(source) AS named", "double(weight) AS weight"
            )
            source_weights = aggregate(target_weights, ["named"], weight="sum(weight)")
            weighted_df = self.table.join(source_weights, expr("source <=> named"))
        else:
            weighted_df = derive(
                self.table, weight=f"pow(size, {literal(float(targets))})"
            )
        min_weight, max_weight = weighted_df.selectExpr(
            "min(weight)", "max(weight)"
        ).first()
        if min_weight is not None and not 0 <= min_weight <= max_weight < math.inf:
            raise ValueError("Target weights must be finite, and not negative")
        parts_expr = f"ceil(weight / {literal(max_weight or 1.0)} * {TARGET_PARTS})"
        eligible_df = derive(
            derive(weighted_df.filter("weight > 0"), parts=parts_expr),
            level="size / parts",
        )
        return eligible_df, eligible_df.selectExpr(total("parts")).first()[0]
