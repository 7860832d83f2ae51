"""Attribute ranking and selection before training a tree.

Unless stated otherwise, ``df`` must have a non-null string column per attribute and a non-null
``label``, as returned by `treeframe.operators.domains.select_roles`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations, combinations_with_replacement, cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from treeframe.functions.categories import finite, name_at
from treeframe.functions.entropy import TIE_TOLERANCE, zero_float_noise, xlog2
from treeframe.functions.sql import (
    Sql,
    aggregate,
    typed_literal,
    constant_table,
    derive,
    comma_separated,
    literal,
    over,
    quoted,
)
from treeframe.operators.counts import (
    class_counts,
    build_contingency_table,
    text_features,
)
from treeframe.operators.lookup import Lookup
from treeframe.operators.ordering import running_sums
from treeframe.operators.splits import scores
from treeframe.operators.staging import checkpointed, materialize_with_metrics


def attribute_scores(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute `treeframe.operators.splits.scores` over all rows, adding each name as ``attr``.

    Returns one row per attribute. Scores are zero if the input is empty.
    """
    counts = build_contingency_table(text_features(df, attributes, "label"))
    scored = scores(
        _with_zero_count_cells(counts, zip(range(len(attributes))), "attr_idx: int")
    )
    return derive(scored, attr=name_at(attributes))


def rank_by_gain(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``gain_rank`` within each group; ties share a rank."""
    return _with_rank(scored, group_cols, "cond_entropy", "gain_rank")


def rank_by_gain_ratio(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``gain_ratio`` and ``ratio_rank``, which do not favour high-cardinality attributes."""
    denoised = derive(scored, **zero_float_noise("gain", "split_info"))
    with_ratio = derive(
        denoised, gain_ratio="coalesce(try_divide(gain, split_info), 0)"
    )
    return _with_rank(with_ratio, group_cols, "-gain_ratio", "ratio_rank")


def pair_gains(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute ``joint_gain``, ``interaction`` and ``mutual_info`` for each attribute pair.

    Interaction is the joint gain minus the two individual gains, which greedy splitting cannot
    detect. High mutual information indicates redundant attributes.
    """

    def sum_marginals(metric: str) -> Sql:
        marginal = f"max(if(attr_idx = partner_idx, {metric}, NULL))"
        return f"({marginal} {over(['attr_idx'])} + {marginal} {over(['partner_idx'])})"

    metrics = {
        "joint_gain": "gain",
        "interaction": f"gain - {sum_marginals('gain')}",
        "mutual_info": f"{sum_marginals('split_info')} - split_info",
    }
    all_pairs = combinations_with_replacement(range(len(attributes)), 2)
    counts = _pair_counts(df, attributes)
    counts = _with_zero_count_cells(
        counts, all_pairs, "attr_idx: int, partner_idx: int"
    )
    pairs = derive(scores(counts, ["partner_idx"]), **metrics)
    return derive(
        pairs.filter("attr_idx < partner_idx"), **zero_float_noise(*metrics)
    ).selectExpr(
        f"{name_at(attributes)} AS attr_a",
        f"{name_at(attributes, 'partner_idx')} AS attr_b",
        *metrics,
    )


def select_forward(df: DataFrame, attributes: Sequence[str], steps: int) -> DataFrame:
    """Run greedy forward selection, minimizing entropy conditional on the selected attributes.

    Returns one row per ``step`` with the ``attr`` added, the remaining ``cond_entropy`` and the
    number of distinct value combinations (``n_groups``). Each step scores all candidates in one scan.
    """
    weighted_examples = class_counts(
        text_features(df, attributes, "label"), ["features"]
    )
    examples, metrics = materialize_with_metrics(weighted_examples, size="count(*)")
    selected, results = [], []
    while metrics["size"] and len(selected) < min(steps, len(attributes)):
        selected_exprs = {f"chosen_{index}": f"features[{index}]" for index in selected}
        counts = build_contingency_table(
            derive(
                examples, used=typed_literal(selected, "array<int>"), **selected_exprs
            ),
            list(selected_exprs),
        )
        bits = f"{xlog2('sum(n)')} - sum({xlog2('n')})"
        groups = aggregate(
            counts, [*selected_exprs, "attr_idx", "value"], n="sum(n)", bits=bits
        )
        candidate_scores = aggregate(
            groups, ["attr_idx"], entropy="sum(bits) / sum(n)", size="count(*)"
        )
        # Collects only one row per remaining attribute.
        candidates = candidate_scores.collect()
        min_entropy = min(row.entropy for row in candidates)
        best = min(
            row for row in candidates if row.entropy <= min_entropy + TIE_TOLERANCE
        )
        selected.append(best.attr_idx)
        results.append(
            (len(selected), attributes[best.attr_idx], best.entropy, best.size)
        )
    schema = "step: int, attr: string, cond_entropy: double, n_groups: bigint"
    return derive(
        constant_table(df.sparkSession, results, schema),
        **zero_float_noise("cond_entropy"),
    )


def find_best_cut_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find the exact best binary ``cut`` for each numeric column, with ``n_low, n_high, gain``.

    Every distinct finite value except the maximum is a candidate; ties go to the smallest.
    Cumulative class counts use `running_sums`, so no task has to sort a whole column.
    """
    finite_values = comma_separated(finite(quoted(name)) for name in columns)
    unpivoted = df.selectExpr(
        "label", f"posexplode(array({finite_values})) AS (attr_idx, cut)"
    )
    cut_keys = ["attr_idx", "cut"]
    counts, metrics = materialize_with_metrics(
        class_counts(unpivoted.filter("cut IS NOT NULL"), cut_keys), size="count(*)"
    )
    class_keys = ["attr_idx", "label"]
    class_totals = Lookup.of(
        aggregate(counts, class_keys, n_class="sum(n)"), class_keys
    )
    # Moving one class's rows below the cut changes only that class's term in the two entropies,
    # so running sums of these deltas score every cut regardless of the number of classes.
    cumulative_counts = running_sums(
        class_totals.join(counts), class_keys, ["cut"], {"low": "n"}, metrics["size"]
    )
    delta_expr = f"{_side_bits('low', 'n_class')} - {_side_bits('low - n', 'n_class')}"
    deltas = aggregate(
        cumulative_counts, cut_keys, n="sum(n)", change=f"sum({delta_expr})"
    )
    amounts = {"n_low": "n", "bits": "change"}
    cut_stats = running_sums(deltas, ["attr_idx"], ["cut"], amounts, metrics["size"])
    # Both broadcast tables have only one row per input column.
    attr_totals = broadcast(
        aggregate(class_totals.table, ["attr_idx"], n_all="sum(n_class)")
    )
    gain = f"({xlog2('n_all')} - {_side_bits('n_low', 'n_all')} + bits) / n_all"
    cuts = checkpointed(
        cut_stats.join(attr_totals, "attr_idx")
        .selectExpr(*cut_keys, "n_low", "n_all - n_low AS n_high", f"{gain} AS gain")
        .filter("n_high > 0")
    )
    max_gains = broadcast(aggregate(cuts, ["attr_idx"], top="max(gain)"))
    top_cuts = cuts.join(max_gains, "attr_idx").filter(f"gain >= top - {TIE_TOLERANCE}")
    best = aggregate(
        top_cuts, ["attr_idx"], best="min(struct(cut, n_low, n_high, gain))"
    )
    return derive(
        best.selectExpr(f"{name_at(columns)} AS attr", "best.*"),
        **zero_float_noise("gain"),
    )


def _with_zero_count_cells(
    counts: DataFrame, groups: Iterable[Sequence], schema: str
) -> DataFrame:
    """Add a zero-count cell to each group so that empty groups are still scored."""
    zero_counts = derive(constant_table(counts.sparkSession, groups, schema), n="0L")
    return counts.unionByName(zero_counts, allowMissingColumns=True)


def _with_rank(
    scored: DataFrame, group_cols: Sequence[str], loss: Sql, output_col: str
) -> DataFrame:
    rank = f"1 + size(filter(_losses, other -> {loss} - other > {TIE_TOLERANCE}))"
    with_losses = derive(scored, _losses=f"collect_list({loss}) {over(group_cols)}")
    return derive(with_losses, **{output_col: rank}).drop("_losses")


def _pair_counts(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Build the contingency table for every unordered attribute pair, including self-pairs.

    Rows are pre-aggregated by subsets of four attributes that together cover all pairs. This
    explodes the input into about a fifth as many rows as counting the pairs directly.
    """
    indexes = range(len(attributes))
    index_chunks = [tuple(indexes[start : start + 2]) for start in indexes[::2]]
    subsets = [
        first + second for first, second in combinations(index_chunks, 2)
    ] or index_chunks
    unassigned = set(combinations_with_replacement(indexes, 2))
    pairs_by_subset = []
    for subset in subsets:
        pairs = sorted(
            unassigned.intersection(combinations_with_replacement(subset, 2))
        )
        unassigned.difference_update(pairs)
        pairs_by_subset.append(
            [[a, b, subset.index(a), subset.index(b)] for a, b in pairs]
        )

    value_cols = [f"value_{i}" for i in range(4)]

    def build_struct(subset: Sequence[int]) -> Sql:
        fields = (
            f"{quoted(attributes[i])} AS {alias}"
            for alias, i in zip(value_cols, cycle(subset))
        )
        return f"struct({comma_separated(fields)})"

    explode_expr = f"posexplode(array({comma_separated(map(build_struct, subsets))})) AS (cover, entry)"
    exploded = df.selectExpr("label", explode_expr).select("label", "cover", "entry.*")
    values = f"array({comma_separated(value_cols)})"
    paired = derive(
        class_counts(exploded, ["cover", *value_cols]),
        pair=f"explode({literal(pairs_by_subset)}[cover])",
    )
    cells = derive(
        paired,
        attr_idx="pair[0]",
        partner_idx="pair[1]",
        value=f"array({values}[pair[2]], {values}[pair[3]])",
    )
    return class_counts(cells, ["attr_idx", "partner_idx", "value"])


def _side_bits(n_low: Sql, n_total: Sql) -> Sql:
    return f"({xlog2(n_low)} + {xlog2(f'{n_total} - ({n_low})')})"
