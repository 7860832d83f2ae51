"""The tables of `treeframe.plans.car_tables` as DuckDB common table expressions."""

from treeframe.plans.shared_sql import encode_values_sql, path_positions_sql

_ATTRIBUTES = "[buying, maint, doors, persons, lug_boot, safety]"

CARS = f"""
lists AS (
    SELECT list(declared ORDER BY attr_idx) AS declared, list(attr ORDER BY attr_idx) AS names,
           max(len(declared)) AS branch_factor
    FROM car_domains),
car_values AS (
    SELECT attr_idx, attr, is_target, unnest(range(len(declared))) AS value_idx,
           unnest(declared) AS value
    FROM car_domains),
ratings AS (
    SELECT rating_id, offer_id, dealer_id, rated_at, arrived_at, {encode_values_sql(_ATTRIBUTES)} AS x,
           class_label AS label, list_position(declared[7], class_label) - 1 AS label_idx
    FROM car_ratings, lists),
valid AS (FROM ratings WHERE list_count(x) = 6 AND label_idx IS NOT NULL),
offers AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, offer_id, revision, dealer_id, offered_at, withdrawn,
           {encode_values_sql(_ATTRIBUTES)} AS x
    FROM car_offers, lists)"""

# Cross join the car domains with every tree in roots.
CAR_DOMAINS = "domains AS (FROM (SELECT DISTINCT tree FROM roots), car_values)"

DEALER_TREES = "trees AS (SELECT dealer_id AS tree, * FROM dealer_trees)"
MODEL_TREES = "trees AS (SELECT model_name AS tree, * FROM car_trees)"

# Collect the split conditions on each node's path and render its line of the tree outline.
OUTLINES = f"""
tested AS (
    SELECT tree, node_path, kind, attr_idx, node_label, []::VARCHAR[] AS tests
    FROM trees WHERE node_path = ''
    UNION ALL
    SELECT t.tree, t.node_path, t.kind, t.attr_idx, t.node_label,
           list_append(p.tests, v.attr || ' = ' || v.value)
    FROM tested p
    JOIN car_values v ON v.attr_idx = p.attr_idx
    JOIN trees t
      ON t.tree = p.tree AND t.node_path = ltrim(p.node_path || '.' || v.value_idx, '.')),
outlines AS (
    SELECT tree, row_number() OVER (PARTITION BY tree ORDER BY {path_positions_sql("node_path")}) AS line_no,
           repeat('|----', len(tests) - 1) || tests[-1]
           || CASE kind WHEN 'leaf' THEN ' : ' || coalesce(node_label, 'null')
                        WHEN 'open' THEN ' : ?' ELSE '' END AS line
    FROM tested WHERE node_path <> '')"""
