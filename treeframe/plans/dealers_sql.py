"""DuckDB SQL equivalents of the queries in `treeframe.plans.dealers`."""

from treeframe.plans.car_tables_sql import CAR_DOMAINS, CARS, DEALER_TREES, OUTLINES
from treeframe.plans.shared_sql import (
    SCORES,
    TREE_TRAVERSAL,
    snap_to_zero,
    tree_growth_ctes,
    node_id,
    path_positions_sql,
    build_query,
)

_ROUTED_RATINGS = (
    CARS,
    DEALER_TREES,
    "walkers AS (SELECT dealer_id AS tree, * FROM valid)",
    TREE_TRAVERSAL,
)

_CANDIDATES = """
candidates AS (
    SELECT rating_id, dealer_id, path, used, a AS attr_idx, declared[a + 1][x[a + 1] + 1] AS value,
           label
    FROM (SELECT *, unnest(range(6))::INT AS a FROM ends WHERE kind = 'open'), lists
    WHERE NOT list_contains(used, a) OR (len(used) = 6 AND a = used[-1]))"""

_SCORED = (
    *_ROUTED_RATINGS,
    _CANDIDATES,
    """
cells AS (
    SELECT {'dealer_id': dealer_id, 'path': path, 'used': used} AS grp, attr_idx, value, label,
           count(*) AS n
    FROM candidates WHERE len(used) < 6 GROUP BY ALL)""",
    SCORES,
    "node_scores AS (SELECT grp.*, scores.*, names[attr_idx + 1] AS attr FROM scores, lists)",
)

_NODE_SUMMARIES = """
summaries AS (
    SELECT t.dealer_id, t.node_path AS path, t.kind, t.node_label,
           coalesce(sum(size), 0)::BIGINT AS n, coalesce(max(size), 0) AS n_label,
           first(label ORDER BY size DESC, label DESC) AS label, count(label)::INT AS n_classes,
           coalesce(sum(size) FILTER (label = t.node_label), 0)::BIGINT AS n_correct,
           CASE WHEN count(label) > 1 THEN log2(sum(size)) - sum(size * log2(size)) / sum(size)
                ELSE 0 END AS entropy
    FROM trees t
    LEFT JOIN (SELECT tree, path AS node_path, label, count(*) AS size FROM walk GROUP BY ALL)
      USING (tree, node_path)
    GROUP BY ALL)"""

FRONTIER_ROWS = build_query(
    *_ROUTED_RATINGS,
    "SELECT rating_id, dealer_id, path, label FROM ends WHERE kind = 'open'",
)

CANDIDATE_ROWS = build_query(
    *_ROUTED_RATINGS, _CANDIDATES, "SELECT * EXCLUDE (used) FROM candidates"
)

CONTINGENCY_COUNTS = build_query(
    *_ROUTED_RATINGS,
    _CANDIDATES,
    "SELECT dealer_id, path, attr_idx, value, label, count(*) AS n FROM candidates GROUP BY ALL",
)

DENSE_COUNTS = build_query(
    *_ROUTED_RATINGS,
    _CANDIDATES,
    """
grid AS (
    SELECT dealer_id, node_path AS path, v.attr_idx, v.value, c.value AS label
    FROM trees, car_values v, car_values c
    WHERE kind = 'open' AND NOT v.is_target AND c.is_target)""",
    """
SELECT dealer_id, path, attr_idx, value, label, count(rating_id) AS n
FROM grid LEFT JOIN candidates USING (dealer_id, path, attr_idx, value, label) GROUP BY ALL""",
)

SPLIT_SCORES = build_query(
    *_SCORED,
    f"""
SELECT dealer_id, path, attr_idx, n, {snap_to_zero("score")} AS score,
       {snap_to_zero("cond_entropy")} AS cond_entropy, {snap_to_zero("gain")} AS gain
FROM node_scores""",
)

BEST_SPLITS = build_query(
    *_SCORED,
    f"""
SELECT dealer_id, path, attr_idx, attr, {snap_to_zero("cond_entropy")} AS cond_entropy, n_tied
FROM node_scores WHERE is_best""",
)

_SPLIT_DECISIONS = """
decided AS (
    SELECT dealer_id, path, s.n, label, used, attr_idx, attr,
           CASE WHEN s.n = 0 THEN 'empty' WHEN n_classes = 1 THEN 'pure'
                WHEN attr IS NULL THEN 'exhausted' ELSE 'split' END AS decision
    FROM summaries s LEFT JOIN (FROM node_scores WHERE is_best) USING (dealer_id, path)
    WHERE kind = 'open')"""

NODE_DECISIONS = build_query(
    *_SCORED,
    _NODE_SUMMARIES,
    _SPLIT_DECISIONS,
    """
SELECT dealer_id, path, n, label, decision, CASE WHEN decision = 'split' THEN attr END AS split_attr
FROM decided""",
)

NEXT_FRONTIER = build_query(
    *_SCORED,
    _NODE_SUMMARIES,
    _SPLIT_DECISIONS,
    """
children AS (
    SELECT dealer_id, path AS parent_path, ltrim(path || '.' || value_idx, '.') AS child_path,
           d.attr, value, list_append(d.used, attr_idx) AS tested, count(rating_id) AS n
    FROM decided d
    JOIN car_values USING (attr_idx)
    LEFT JOIN candidates USING (dealer_id, path, attr_idx, value)
    WHERE decision = 'split' GROUP BY ALL)""",
    f"""
SELECT dealer_id, child_path AS path, parent_path,
       {node_id("child_path", "branch_factor")} AS node_id, attr AS edge_attr, value AS edge_value,
       coalesce(array_to_string(list_filter(range(6), lambda a: NOT list_contains(tested, a)), ','),
                '') AS unused,
       n
FROM children, lists""",
)

FINISHED_TREES = build_query(
    *_ROUTED_RATINGS,
    """
seeds AS (
    SELECT tree, path, used, x, label, count(*) AS n, count(*)::DOUBLE AS weight
    FROM ends WHERE kind = 'open' GROUP BY ALL)""",
    "roots AS (SELECT tree, node_path AS path, NULL::INT AS depth FROM trees WHERE kind = 'open')",
    CAR_DOMAINS,
    tree_growth_ctes(),
    """
SELECT dealer_id, node_path AS path, kind, nullif(attr_idx, -1) AS split_attr_idx,
       node_label AS label
FROM trees WHERE kind <> 'open'
UNION ALL
SELECT tree, path, CASE WHEN is_leaf THEN 'leaf' ELSE 'inner' END, split_attr_idx, label
FROM nodes""",
)

MAJORITY_LABELS = build_query(
    *_ROUTED_RATINGS,
    _NODE_SUMMARIES,
    """
SELECT dealer_id, path, n, label, n_label, label IS DISTINCT FROM node_label AS changed
FROM summaries""",
)

NODE_PURITY = build_query(
    *_ROUTED_RATINGS,
    _NODE_SUMMARIES,
    """
SELECT dealer_id, path, n, n_classes, n_classes <= 1 AS is_pure, entropy
FROM summaries WHERE kind <> 'inner'""",
)

LEAF_RULES = build_query(
    *_ROUTED_RATINGS,
    _NODE_SUMMARIES,
    OUTLINES,
    """
SELECT dealer_id, path, coalesce(array_to_string(tests, ' AND '), '') AS rule,
       s.node_label AS label, n AS support, n_correct, n_correct / nullif(n, 0) AS confidence
FROM summaries s JOIN tested ON tree = dealer_id AND node_path = path
WHERE s.kind = 'leaf' AND s.node_label IS NOT NULL""",
)

TREE_LINES = build_query(
    CARS,
    DEALER_TREES,
    OUTLINES,
    "SELECT tree AS dealer_id, line_no, line FROM outlines",
)

TREE_AUDITS = build_query(
    CARS,
    """
needed AS (
    SELECT DISTINCT dealer_id, '' AS node_path, true AS is_needed FROM dealer_trees
    UNION
    SELECT dealer_id, ltrim(node_path || '.' || value_idx, '.'), true
    FROM dealer_trees JOIN car_values USING (attr_idx) WHERE kind = 'inner')""",
    f"""
SELECT dealer_id, count(kind) AS n_nodes, count(*) FILTER (kind = 'open') AS n_open,
       (max(len({path_positions_sql("node_path")})) FILTER (kind IS NOT NULL))::INT AS max_depth,
       count(*) FILTER (kind IS NULL) AS n_missing,
       count(kind) - count(DISTINCT node_path) FILTER (is_needed AND kind IS NOT NULL) AS n_surplus
FROM dealer_trees FULL JOIN needed USING (dealer_id, node_path) GROUP BY dealer_id""",
)

OFFER_ROUTES = build_query(
    CARS,
    DEALER_TREES,
    "walkers AS (SELECT dealer_id AS tree, row_id, x FROM offers)",
    TREE_TRAVERSAL,
    """
SELECT offer_id, revision, path,
       CASE WHEN kind = 'inner' THEN 'stuck' ELSE coalesce(kind, 'no_tree') END AS outcome
FROM offers LEFT JOIN ends USING (row_id)""",
)

FALLBACK_PREDICTIONS = build_query(
    CARS,
    """
trees AS (
    SELECT dealer_id::VARCHAR AS tree, node_path, kind, attr_idx, node_label FROM dealer_trees
    UNION ALL
    SELECT model_name, node_path, kind, attr_idx, node_label FROM car_trees
    WHERE model_name = 'live'),
walkers AS (
    SELECT unnest([dealer_id::VARCHAR, 'live']) AS tree, unnest(['dealer', 'live']) AS source,
           row_id, x
    FROM offers)""",
    TREE_TRAVERSAL,
    """
answers AS (
    FROM walk WHERE node_label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY source, len(used) DESC) = 1)""",
    """
SELECT offer_id, revision, source, path, node_label AS prediction
FROM offers LEFT JOIN answers USING (row_id)""",
)
