"""DuckDB common table expressions (CTEs) shared by the plans' reference queries.

They implement the definitions directly, one tree level per recursion step, and are independent of
the Spark implementation. Rows contain ``tree``, the feature list ``x`` (domain indices or raw
values), and ``label``.
"""


def build_query(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def snap_to_zero(expression: str) -> str:
    """Return SQL that replaces near-zero floating-point noise in the expression with 0."""
    return f"CASE WHEN abs({expression}) < 1e-9 THEN 0 ELSE {expression} END"


# Compute split scores per group and attribute from cells(grp, attr_idx, value, label, n).
SCORES = """
by_value AS (
    SELECT grp, attr_idx, value, sum(n) AS size,
           sum(n) * log2(sum(n)) - sum(n * log2(n)) AS bits
    FROM cells GROUP BY ALL),
by_class AS (SELECT grp, attr_idx, label, sum(n) AS size FROM cells GROUP BY ALL),
class_entropy AS (
    SELECT grp, attr_idx, log2(sum(size)) - sum(size * log2(size)) / sum(size) AS entropy
    FROM by_class GROUP BY ALL),
left_entropy AS (
    SELECT grp, attr_idx, sum(size)::BIGINT AS n, count(*) AS n_values, sum(bits) AS score,
           sum(bits) / sum(size) AS cond_entropy,
           log2(sum(size)) - sum(size * log2(size)) / sum(size) AS split_info
    FROM by_value GROUP BY ALL),
tied AS (
    SELECT *, entropy - cond_entropy AS gain,
           cond_entropy <= min(cond_entropy) OVER (PARTITION BY grp) + 1e-10 AS is_tied
    FROM left_entropy JOIN class_entropy USING (grp, attr_idx)),
scores AS (
    SELECT *, attr_idx = min(attr_idx) FILTER (is_tied) OVER (PARTITION BY grp) AS is_best,
           (count(*) FILTER (is_tied) OVER (PARTITION BY grp))::INT AS n_tied
    FROM tied)"""

# Build the contingency table at each tree's root from examples(tree, x, label).
ROOT_CELLS = """
cells AS (
    SELECT grp, attr_idx, value, label, count(*) AS n
    FROM (SELECT tree AS grp, unnest(range(len(x)))::INT AS attr_idx, unnest(x) AS value, label
          FROM examples)
    GROUP BY ALL)"""

# Aggregate examples(tree, x, label) into the initial weighted rows at each tree's root.
ROOT_SEEDS = """
seeds AS (
    SELECT tree, '' AS path, []::INT[] AS used, x, label, count(*) AS n, count(*)::DOUBLE AS weight
    FROM examples GROUP BY ALL)"""


def tree_growth_ctes(split_condition: str = "true") -> str:
    """Return CTEs that grow trees and output their ``nodes``.

    The inputs are ``seeds``, ``roots(tree, path, depth)`` and per-tree ``domains``.
    ``split_condition`` is a SQL predicate on a node's ``depth``, ``n`` and best ``gain`` that must
    hold for the node to split.
    """
    return f"""
placed AS (
    SELECT tree, NULL::VARCHAR AS parent, path, used, x, label, n, weight FROM seeds
    UNION ALL (
        WITH classes AS (
            SELECT tree, path, len(used) AS depth, label, sum(n) AS size, sum(weight) AS w
            FROM placed GROUP BY ALL),
        mixed AS (
            SELECT tree, path, depth, sum(size) AS n,
                   log2(sum(w)) - sum(w * log2(w)) / sum(w) AS entropy
            FROM classes GROUP BY ALL HAVING count(*) > 1),
        tallies AS (
            SELECT tree, path, a, v, label, sum(weight) AS w
            FROM (SELECT *, unnest(range(len(x)))::INT AS a, unnest(x) AS v FROM placed)
            WHERE NOT list_contains(used, a) GROUP BY ALL),
        branches AS (
            SELECT tree, path, a, v, sum(w) AS size,
                   sum(w) * log2(sum(w)) - sum(w * log2(w)) AS bits
            FROM tallies GROUP BY ALL),
        options AS (
            SELECT tree, path, a, sum(bits) / sum(size) AS remainder FROM branches GROUP BY ALL),
        leaders AS (
            SELECT * FROM options
            QUALIFY remainder <= min(remainder) OVER (PARTITION BY tree, path) + 1e-10),
        winners AS (
            SELECT tree, path, depth, n, min(a) AS a, arg_min(entropy - remainder, a) AS gain
            FROM leaders JOIN mixed USING (tree, path) GROUP BY ALL)
        SELECT tree, path, ltrim(path || '.' || x[a + 1], '.'), list_append(used, a), x, label,
               n, weight
        FROM placed JOIN (SELECT tree, path, a FROM winners WHERE {split_condition}) USING (tree, path))),
splits AS (
    SELECT DISTINCT tree, parent AS path, used[-1] AS split_attr_idx, len(used)::INT AS child_depth
    FROM placed WHERE parent IS NOT NULL),
node_classes AS (
    SELECT tree, path, label, sum(n) AS size, sum(weight) AS w,
           sum(weight) >= max(sum(weight)) OVER (PARTITION BY tree, path) * (1 - 1e-10) AS heaviest
    FROM placed GROUP BY tree, path, label),
node_totals AS (
    SELECT tree, path, sum(size) AS n, sum(w) AS weight, max(label) FILTER (heaviest) AS label,
           max(size) AS n_label, sum(w) * log2(sum(w)) - sum(w * log2(w)) AS bits
    FROM node_classes GROUP BY ALL),
outline AS (
    SELECT tree, path, depth, NULL::VARCHAR AS parent, NULL::VARCHAR AS edge_attr,
           NULL::VARCHAR AS edge_value
    FROM roots
    UNION ALL
    SELECT s.tree, ltrim(s.path || '.' || d.value_idx, '.'), s.child_depth, s.path, d.attr, d.value
    FROM splits s JOIN domains d ON d.tree = s.tree AND d.attr_idx = s.split_attr_idx),
nodes AS (
    SELECT o.*, split_attr_idx, d.attr AS split_attr, split_attr_idx IS NULL AS is_leaf,
           coalesce(n, 0)::BIGINT AS n, coalesce(weight, 0) AS weight, label,
           coalesce(n_label, 0)::BIGINT AS n_label, coalesce(bits, 0) AS bits
    FROM outline o
    LEFT JOIN splits USING (tree, path)
    LEFT JOIN node_totals USING (tree, path)
    LEFT JOIN domains d ON d.tree = o.tree AND d.attr_idx = split_attr_idx AND d.value_idx = 0)"""


ONE_ROOT = "roots AS (SELECT 0 AS tree, '' AS path, 0 AS depth)"
EXAMPLE_ROOTS = "roots AS (SELECT DISTINCT tree, '' AS path, 0 AS depth FROM examples)"

# Project the grown nodes to the schema that TREE_TRAVERSAL expects.
GROWN_TREES = """
trees AS (
    SELECT tree, path AS node_path, CASE WHEN is_leaf THEN 'leaf' ELSE 'inner' END AS kind,
           split_attr_idx AS attr_idx, label AS node_label
    FROM nodes)"""

# Route each row of walkers(tree, x, ...) through its tree. `walk` holds every visited node and
# `ends` holds the last one.
TREE_TRAVERSAL = """
walk AS (
    SELECT w.*, t.node_path AS path, t.kind, t.attr_idx, t.node_label, []::INT[] AS used
    FROM walkers w JOIN trees t ON t.tree = w.tree AND t.node_path = ''
    UNION ALL
    SELECT w.* EXCLUDE (path, kind, attr_idx, node_label, used),
           t.node_path, t.kind, t.attr_idx, t.node_label, list_append(w.used, w.attr_idx)
    FROM walk w
    JOIN trees t
      ON t.tree = w.tree AND t.node_path = ltrim(w.path || '.' || w.x[w.attr_idx + 1], '.')
    WHERE w.kind = 'inner'),
ends AS (
    SELECT *, CASE WHEN kind = 'leaf' THEN node_label END AS prediction
    FROM walk WHERE kind <> 'inner' OR x[attr_idx + 1] IS NULL)"""


def path_positions_sql(path: str) -> str:
    """Return SQL that parses a node path into a list of integers."""
    return f"CASE WHEN {path} = '' THEN []::INT[] ELSE string_split({path}, '.')::INT[] END"


def node_id(path: str, branch_factor: str) -> str:
    """Return SQL for the breadth-first ID of the node at ``path``, null on BIGINT overflow."""
    positions = f"list_prepend(0::HUGEINT, ({path_positions_sql(path)})::HUGEINT[])"
    child_id = f"least(id * {branch_factor} + p + 1, {2**63})"
    return f"TRY_CAST(list_reduce({positions}, lambda id, p: {child_id}) AS BIGINT)"


def training_examples_ctes(attribute_names: tuple[str, ...]) -> str:
    """Return CTEs that infer domains from ``training(texts, label)`` and encode its rows.

    The outputs are ``domains``, ``lists`` and ``examples`` for a single tree.
    """
    return f"""
domains AS (
    SELECT 0 AS tree, attr_idx, {list(attribute_names)}[attr_idx + 1] AS attr, value,
           row_number() OVER (PARTITION BY attr_idx ORDER BY value) - 1 AS value_idx
    FROM (SELECT DISTINCT unnest(range(len(texts))) AS attr_idx, unnest(texts) AS value
          FROM training)),
lists AS (
    SELECT list(known ORDER BY attr_idx) AS declared
    FROM (SELECT attr_idx, list(value ORDER BY value) AS known FROM domains GROUP BY ALL)),
examples AS (SELECT 0 AS tree, {encode_values_sql("texts")} AS x, label FROM training, lists)"""


def encode_values_sql(values: str) -> str:
    """Return SQL that encodes a list of strings as indices in ``declared``, null if undeclared."""
    return f"list_transform({values}, lambda text, i: list_position(declared[i], text) - 1)"


# Select the nodes of the smallest optimal subtree from
# merits(tree, path, parent, depth, is_leaf, merit).
PRUNED = """
best AS (
    SELECT tree, NULL::VARCHAR AS path, NULL::VARCHAR AS parent, max(depth) + 1 AS depth,
           0::HUGEINT AS merit, false AS splits
    FROM merits GROUP BY tree
    UNION ALL
    SELECT m.tree, m.path, m.parent, m.depth, greatest(m.merit, below.merit),
           coalesce(below.merit > m.merit, false)
    FROM merits m
    JOIN (SELECT DISTINCT tree, depth - 1 AS depth FROM best) USING (tree, depth)
    LEFT JOIN (SELECT tree, parent AS path, sum(merit) AS merit FROM best GROUP BY ALL) below
      USING (tree, path)),
pruned AS (
    SELECT tree, path, splits FROM best WHERE path = ''
    UNION ALL
    SELECT b.tree, b.path, b.splits
    FROM pruned p JOIN best b ON b.tree = p.tree AND b.parent = p.path WHERE p.splits)"""
