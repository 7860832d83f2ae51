"""DuckDB reference queries for `treeframe.plans.ratings`."""

from treeframe.plans.car_tables_sql import CAR_DOMAINS, CARS
from treeframe.plans.shared_sql import (
    EXAMPLE_ROOTS,
    GROWN_TREES,
    ONE_ROOT,
    PRUNED,
    ROOT_SEEDS,
    TREE_TRAVERSAL,
    snap_to_zero,
    tree_growth_ctes,
    node_id,
    build_query,
)

_TREE_GROWTH = (ROOT_SEEDS, CAR_DOMAINS, tree_growth_ctes())
_FULL_TREE = (
    CARS,
    "examples AS (SELECT 0 AS tree, x, label FROM valid)",
    ONE_ROOT,
    *_TREE_GROWTH,
)

VALUE_POSITIONS = build_query(
    CARS,
    """
SELECT rating_id, x[1] AS buying_idx, x[2] AS maint_idx, x[3] AS doors_idx, x[4] AS persons_idx,
       x[5] AS lug_boot_idx, x[6] AS safety_idx, label_idx
FROM ratings""",
)

FULL_TREE = build_query(
    *_FULL_TREE,
    f"""
SELECT path, depth, {node_id("path", "branch_factor")} AS node_id,
       CASE WHEN depth = 0 THEN -1 ELSE {node_id("parent", "branch_factor")} END AS parent_id,
       edge_attr, edge_value, split_attr, is_leaf, n, label
FROM nodes, lists""",
)

TREE_PER_DEALER = build_query(
    CARS,
    "examples AS (SELECT dealer_id AS tree, x, label FROM valid WHERE dealer_id IS NOT NULL)",
    EXAMPLE_ROOTS,
    *_TREE_GROWTH,
    "SELECT tree AS dealer_id, path, split_attr, n, label FROM nodes",
)

CLASS_WEIGHTED_TREE = build_query(
    CARS,
    """
seeds AS (
    SELECT 0 AS tree, '' AS path, []::INT[] AS used, x, label, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY label) AS weight
    FROM valid GROUP BY x, label)""",
    ONE_ROOT,
    CAR_DOMAINS,
    tree_growth_ctes(),
    "SELECT path, split_attr, n, weight, label FROM nodes",
)

OFFER_SCORES = build_query(
    *_FULL_TREE,
    GROWN_TREES,
    "walkers AS (SELECT 0 AS tree, * FROM offers)",
    TREE_TRAVERSAL,
    """
SELECT offer_id, revision, CASE WHEN kind = 'leaf' THEN path END AS path, prediction FROM ends""",
)

ATTRIBUTE_IMPORTANCE = build_query(
    *_FULL_TREE,
    """
gains AS (
    SELECT p.split_attr AS attr, p.path, p.depth,
           (p.bits - sum(c.bits)) / (SELECT count(*) FROM valid) AS gain
    FROM nodes p JOIN nodes c ON c.parent = p.path
    GROUP BY p.split_attr, p.path, p.depth, p.bits)""",
    f"""
SELECT attr, count(path) AS n_splits, min(depth) AS min_depth,
       {snap_to_zero("coalesce(sum(gain), 0)")} AS importance
FROM car_domains LEFT JOIN gains USING (attr) WHERE NOT is_target GROUP BY attr""",
)

_EVALUATION_RESULTS = """
trials AS (
    SELECT tree, n_train, n_nodes, root_attr, count(path) AS n_test,
           count(*) FILTER (prediction = label) AS n_correct,
           count(path) - count(prediction) AS n_unanswered
    FROM (SELECT tree, max(n) AS n_train, count(*) AS n_nodes,
                 max(split_attr) FILTER (depth = 0) AS root_attr
          FROM nodes GROUP BY ALL)
    LEFT JOIN ends USING (tree) GROUP BY ALL)"""

FOLD_ACCURACY = build_query(
    CARS,
    "walkers AS (SELECT ((rating_id % 5 + 5) % 5)::INT AS tree, x, label FROM valid)",
    "roots AS (SELECT unnest(range(5))::INT AS tree, '' AS path, 0 AS depth)",
    "examples AS (SELECT r.tree, x, label FROM roots r JOIN walkers w ON w.tree <> r.tree)",
    *_TREE_GROWTH,
    GROWN_TREES,
    TREE_TRAVERSAL,
    _EVALUATION_RESULTS,
    """
SELECT tree AS fold, n_train, n_nodes, n_test, n_correct, n_unanswered,
       n_correct / nullif(n_test, 0) AS accuracy
FROM trials""",
)

MONTHLY_ACCURACY = build_query(
    CARS,
    "walkers AS (SELECT date_trunc('month', rated_at)::DATE AS tree, x, label FROM valid)",
    """
examples AS (
    SELECT tree, x, label
    FROM (SELECT DISTINCT tree FROM walkers)
    JOIN valid ON rated_at < tree AND arrived_at < tree)""",
    EXAMPLE_ROOTS,
    *_TREE_GROWTH,
    GROWN_TREES,
    TREE_TRAVERSAL,
    _EVALUATION_RESULTS,
    """
SELECT tree AS month, n_train, root_attr, n_test, n_correct, n_correct / n_test AS accuracy
FROM trials""",
)

COST_COMPLEXITY_PRUNINGS = build_query(
    *_FULL_TREE,
    """
merits AS (
    SELECT divisor AS tree, path, parent, depth,
           -(divisor * (n - n_label) + (SELECT count(*) FROM valid))::HUGEINT AS merit
    FROM nodes, (VALUES (100), (1000), (10000)) prices(divisor))""",
    PRUNED,
    """
SELECT p.tree AS divisor, path, CASE WHEN p.splits THEN split_attr END AS split_attr, n, label
FROM pruned p JOIN nodes USING (path)""",
)
