"""Approximate data profiling before training, using fixed-size sketches or a sample.

The sketches merge across partitions, so each result takes one scan and shuffles no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from treeframe.functions.categories import as_category, as_text, finite
from treeframe.functions.sampling import uniform_draw
from treeframe.functions.sql import Sql, aggregate, comma_separated, literal, quoted
from treeframe.operators.ranking import attribute_scores


def approx_cardinality(
    df: DataFrame, columns: Sequence[str], precision: int = 14
) -> DataFrame:
    """Return each column's exact null count ``n_null`` and approximate distinct count ``n_values``.

    The relative standard error is about ``1.04 / sqrt(2 ** precision)``, by default 0.8%.
    """
    # Prefix each value because the sketch skips empty strings, which are valid values here.
    estimate = f"hll_sketch_estimate(hll_sketch_agg('=' || {{}}, {precision}))"
    return _aggregate_per_column(
        df, columns, as_text, n_null="count_if({} IS NULL)", n_values=estimate
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return every category found in at least ``min_share`` of the rows, and none below half that.

    ``n`` is an estimate whose error is less than ``min_share / 4`` of the row count.
    """
    threshold = 0.75 * min_share
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
    top_k = (
        f"approx_top_k({{}}, {math.ceil(2 / min_share)}, {math.ceil(16 / min_share)})"
    )
    return (
        _aggregate_per_column(df, columns, as_category, n_rows="count(*)", top=top_k)
        .selectExpr("attr", "n_rows", "inline(top) AS (value, n)")
        .filter(f"n >= {literal(threshold)} * n_rows")
        .drop("n_rows")
    )


def quantile_cuts(
    df: DataFrame, columns: Sequence[str], buckets: int, rank_error: float = 0.001
) -> DataFrame:
    """Return approximate equal-frequency bucket boundaries of each column's ``n`` finite values."""
    probabilities = literal([cut_no / buckets for cut_no in range(1, buckets)])
    cuts = f"percentile_approx({{}}, {probabilities}, {math.ceil(1 / rank_error)})"
    return (
        _aggregate_per_column(df, columns, finite, n="count({})", cuts=cuts)
        .selectExpr("attr", "n", "posexplode(cuts) AS (place, cut)")
        .selectExpr("attr", "place + 1 AS cut_no", "n", "cut")
    )


def sampled_gains(
    df: DataFrame,
    attributes: Sequence[str],
    id_column: str,
    fraction: float,
    min_sample: int,
    seed: int = 0,
) -> DataFrame:
    """Estimate each attribute's information ``gain`` from a sample.

    The sample is a ``fraction`` of the rows or about ``min_sample`` rows, whichever is larger.
    Rows are sampled by a hash of their unique id, so the sample does not depend on partitioning.
    """
    sample_rate = max(fraction, min_sample / max(df.count(), 1))
    sample_df = df.filter(
        f"{uniform_draw(seed, quoted(id_column))} < {literal(sample_rate)}"
    )
    scores_df = attribute_scores(sample_df, attributes)
    return scores_df.selectExpr("attr", "n AS n_sample", "greatest(gain, 0) AS gain")


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    convert: Callable[[Sql], Sql],
    **aggregates: Sql,
) -> DataFrame:
    """Return one row per column with ``attr`` and its aggregates, even if the input is empty.

    Each aggregate is a SQL template in which ``{}`` is replaced by the converted column.
    """

    def build_summary(column: str) -> Sql:
        value = convert(quoted(column))
        fields = (
            f"{template.format(value)} AS {name}"
            for name, template in aggregates.items()
        )
        return f"struct({literal(column)} AS attr, {comma_separated(fields)})"

    summary_df = aggregate(
        df, [], columns=f"array({comma_separated(map(build_summary, columns))})"
    )
    return summary_df.selectExpr("inline(columns)")
