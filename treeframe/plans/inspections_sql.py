"""DuckDB reference queries for the fixed results of `treeframe.plans.inspections`."""

from treeframe.plans.inspections import CHECK_COLUMNS, CODE_COLUMNS
from treeframe.plans.shared_sql import (
    GROWN_TREES,
    ONE_ROOT,
    PRUNED,
    ROOT_CELLS,
    ROOT_SEEDS,
    SCORES,
    TREE_TRAVERSAL,
    snap_to_zero,
    training_examples_ctes,
    encode_values_sql,
    tree_growth_ctes,
    build_query,
)


def _string_list_sql(columns: tuple[str, ...]) -> str:
    return "[" + ", ".join(f"coalesce({name}::VARCHAR, '?')" for name in columns) + "]"


_LABELLED_INSPECTIONS = f"""
judged AS (
    SELECT inspection_id, {_string_list_sql(CHECK_COLUMNS)} AS texts, verdict AS label
    FROM inspections WHERE verdict IS NOT NULL)"""
_TRAIN_TEST_SPLIT = """
training AS (FROM judged WHERE inspection_id % 5 <> 0),
held_out AS (FROM judged WHERE inspection_id % 5 = 0)"""
_SEEDS = (training_examples_ctes(CHECK_COLUMNS), ROOT_SEEDS, ONE_ROOT)

CATEGORY_ROWS = (
    "SELECT inspection_id, "
    + "".join(f"coalesce({name}::VARCHAR, '?') AS {name}, " for name in CHECK_COLUMNS)
    + "verdict AS label FROM inspections"
)

DERIVED_DOMAINS = f"""
SELECT attr_idx, (row_number() OVER (PARTITION BY attr_idx ORDER BY value) - 1)::INT AS value_idx,
       {[*CHECK_COLUMNS, *CODE_COLUMNS, "verdict"]}[attr_idx + 1] AS attr, attr_idx = 15 AS is_target, value
FROM (SELECT DISTINCT unnest(range(16))::INT AS attr_idx,
             unnest(list_append({_string_list_sql(CHECK_COLUMNS + CODE_COLUMNS)}, verdict)) AS value
      FROM inspections)
WHERE value IS NOT NULL"""

EXPORTED_LINES = build_query(
    _LABELLED_INSPECTIONS,
    r"""
exported AS (
    SELECT list_transform(
               list_append(texts, label),
               lambda text: coalesce(nullif(regexp_replace(text, '[ ,:\r\n]', '_', 'g'), ''), '_'))
               AS fields
    FROM judged)""",
    f"""
SELECT 'header' AS file, place::INT AS line_no,
       {[*CHECK_COLUMNS, "Class values"]}[place] || ': '
       || coalesce(string_agg(DISTINCT fields[place], ', ' ORDER BY fields[place]), '') AS line
FROM range(1, 14) header(place) LEFT JOIN exported ON true GROUP BY place
UNION ALL
SELECT 'data', NULL, array_to_string(fields, ',') FROM exported""",
)

GAIN_RATIOS = build_query(
    f"""
examples AS (
    SELECT 0 AS tree, {_string_list_sql(CHECK_COLUMNS + CODE_COLUMNS)} AS x, verdict AS label
    FROM inspections WHERE verdict IS NOT NULL)""",
    ROOT_CELLS,
    SCORES,
    f"""
rated AS (
    SELECT {[*CHECK_COLUMNS, *CODE_COLUMNS]}[attr_idx + 1] AS attr, n_values, {snap_to_zero("gain")} AS gain,
           {snap_to_zero("split_info")} AS split_info,
           coalesce(({snap_to_zero("gain")}) / nullif({snap_to_zero("split_info")}, 0), 0) AS gain_ratio
    FROM scores)""",
    """
SELECT *, (SELECT 1 + count(*) FROM rated other
           WHERE other.gain_ratio - own.gain_ratio > 1e-10)::INT AS ratio_rank
FROM rated own""",
)

PAIR_GAINS = build_query(
    _LABELLED_INSPECTIONS,
    """
cells AS (
    SELECT a AS grp, b AS attr_idx, [texts[a], texts[b]] AS value, label, count(*) AS n
    FROM judged, range(1, 13) firsts(a), range(1, 13) seconds(b) WHERE a <= b GROUP BY ALL)""",
    SCORES,
    "singles AS (FROM scores WHERE grp = attr_idx)",
    f"""
SELECT {list(CHECK_COLUMNS)}[p.grp] AS attr_a, {list(CHECK_COLUMNS)}[p.attr_idx] AS attr_b,
       {snap_to_zero("p.gain")} AS joint_gain, {snap_to_zero("p.gain - a.gain - b.gain")} AS interaction,
       {snap_to_zero("a.split_info + b.split_info - p.split_info")} AS mutual_info
FROM scores p JOIN singles a ON a.grp = p.grp JOIN singles b ON b.grp = p.attr_idx
WHERE p.grp < p.attr_idx""",
)

FORWARD_SELECTION = build_query(
    _LABELLED_INSPECTIONS,
    """
steps AS (
    SELECT []::BIGINT[] AS chosen, 0::DOUBLE AS remainder, 0::BIGINT AS n_groups
    UNION ALL (
        WITH trials AS (
            SELECT list_append(chosen, a) AS chosen FROM steps, range(1, 13) checks(a)
            WHERE len(chosen) < 6 AND NOT list_contains(chosen, a)),
        tallies AS (
            SELECT chosen, list_select(texts, chosen) AS value, label, count(*) AS n
            FROM trials, judged GROUP BY ALL),
        parts AS (
            SELECT chosen, value, sum(n) AS size, sum(n) * log2(sum(n)) - sum(n * log2(n)) AS bits
            FROM tallies GROUP BY ALL),
        leaders AS (
            FROM (SELECT chosen, sum(bits) / sum(size) AS remainder, count(*) AS n_groups
                  FROM parts GROUP BY ALL)
            QUALIFY remainder <= min(remainder) OVER () + 1e-10)
        FROM leaders QUALIFY chosen = min(chosen) OVER ()))""",
    f"""
SELECT len(chosen)::INT AS step, {list(CHECK_COLUMNS)}[chosen[-1]] AS attr,
       {snap_to_zero("remainder")} AS cond_entropy, n_groups
FROM steps WHERE len(chosen) > 0""",
)

CUT_POINTS = build_query(
    """
readings AS (
    SELECT attr, cut, label, count(*) AS n
    FROM (SELECT unnest(['mileage_km', 'age_months', 'exhaust']) AS attr,
                 unnest([mileage_km, age_months, exhaust]::DOUBLE[]) AS cut, verdict AS label
          FROM inspections)
    WHERE label IS NOT NULL AND isfinite(cut) GROUP BY ALL),
sides AS (
    SELECT attr, cut, sum(coalesce(n, 0)) OVER (PARTITION BY attr, label ORDER BY cut) AS low,
           sum(n) OVER (PARTITION BY attr, label) AS whole, whole - low AS high
    FROM (SELECT DISTINCT attr, cut FROM readings)
    JOIN (SELECT DISTINCT attr, label FROM readings) USING (attr)
    LEFT JOIN readings USING (attr, cut, label)),
cuts AS (
    SELECT attr, cut, sum(low)::BIGINT AS n_low, sum(high)::BIGINT AS n_high,
           (sum(whole) * log2(sum(whole)) - sum(whole * log2(whole))
            - sum(low) * log2(sum(low)) + sum(low * log2(greatest(low, 1)))
            - sum(high) * log2(greatest(sum(high), 1)) + sum(high * log2(greatest(high, 1))))
           / sum(whole) AS gain
    FROM sides GROUP BY attr, cut HAVING sum(high) > 0),
leaders AS (FROM cuts QUALIFY gain >= max(gain) OVER (PARTITION BY attr) - 1e-10)""",
    f"""
SELECT attr, cut, n_low, n_high, {snap_to_zero("gain")} AS gain
FROM leaders QUALIFY cut = min(cut) OVER (PARTITION BY attr)""",
)

WIDE_TREE = build_query(
    _LABELLED_INSPECTIONS,
    "training AS (FROM judged)",
    *_SEEDS,
    tree_growth_ctes(),
    "SELECT path, depth, edge_value, split_attr, n, label FROM nodes",
)

LIMITED_TREE = build_query(
    _LABELLED_INSPECTIONS,
    "training AS (FROM judged)",
    *_SEEDS,
    tree_growth_ctes("depth < 6 AND n >= 50 AND gain >= 0.01"),
    "SELECT path, edge_value, split_attr, n, label FROM nodes",
)

_EVALUATED_TREE = (
    _LABELLED_INSPECTIONS,
    _TRAIN_TEST_SPLIT,
    *_SEEDS,
    tree_growth_ctes(),
    GROWN_TREES,
    f"walkers AS (SELECT 0 AS tree, {encode_values_sql('texts')} AS x, label FROM held_out, lists)",
    TREE_TRAVERSAL,
    """
tested AS (
    SELECT nodes.*, coalesce(reaching, 0) AS n_held, coalesce(agreeing, 0) AS n_right
    FROM nodes
    LEFT JOIN (SELECT path, count(*) AS reaching, count(*) FILTER (label = node_label) AS agreeing
               FROM walk GROUP BY path) USING (path))""",
)

ACCURACY_BY_DEPTH = build_query(
    *_EVALUATED_TREE,
    """
SELECT max_depth::INT AS max_depth, count(*) AS n_nodes,
       sum(n_label) FILTER (is_leaf OR depth = max_depth)
           / (SELECT nullif(count(*), 0) FROM training) AS train_accuracy,
       sum(n_right) FILTER (is_leaf OR depth = max_depth)
           / (SELECT nullif(count(*), 0) FROM held_out) AS test_accuracy
FROM tested JOIN range(13) limits(max_depth) ON depth <= max_depth GROUP BY max_depth""",
)

REDUCED_ERROR_PRUNING = build_query(
    *_EVALUATED_TREE,
    "merits AS (SELECT tree, path, parent, depth, n_right::HUGEINT AS merit FROM tested)",
    PRUNED,
    """
SELECT path, CASE WHEN p.splits THEN split_attr END AS split_attr, n, label, n_held
FROM pruned p JOIN tested USING (path)""",
)

NAIVE_BAYES_PREDICTIONS = build_query(
    _LABELLED_INSPECTIONS,
    _TRAIN_TEST_SPLIT,
    "examples AS (SELECT 0 AS tree, texts AS x, label FROM training)",
    ROOT_CELLS,
    """
priors AS (SELECT label, count(*) AS size FROM training GROUP BY label),
widths AS (SELECT attr_idx, count(DISTINCT value) AS n_values FROM cells GROUP BY attr_idx),
likelihoods AS (
    SELECT inspection_id, label,
           any_value(size) * product((coalesce(n, 0) + 1) / (size + n_values)) AS score
    FROM (SELECT inspection_id, unnest(range(12)) AS attr_idx, unnest(texts) AS value, priors.*
          FROM held_out, priors)
    JOIN widths USING (attr_idx) LEFT JOIN cells USING (attr_idx, value, label)
    GROUP BY inspection_id, label),
leaders AS (
    FROM (SELECT *, score / sum(score) OVER (PARTITION BY inspection_id) AS chance FROM likelihoods)
    QUALIFY chance >= max(chance) OVER (PARTITION BY inspection_id) - 1e-10)""",
    """
SELECT inspection_id, max(label) AS prediction, arg_max(chance, label) AS probability
FROM leaders GROUP BY inspection_id""",
)
