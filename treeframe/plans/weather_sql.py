"""DuckDB reference queries for `treeframe.plans.weather`."""

from treeframe.plans.datasets_sql import validated_lines_ctes
from treeframe.plans.shared_sql import (
    GROWN_TREES,
    ONE_ROOT,
    ROOT_SEEDS,
    TREE_TRAVERSAL,
    tree_growth_ctes,
    build_query,
)

WEATHER_LINES = validated_lines_ctes(
    lines="(SELECT 0 AS dataset_id, * FROM weather_lines)",
    files="(SELECT 0 AS dataset_id, * FROM weather_header)",
)

HOLDOUT_CLASS_METRICS = build_query(
    WEATHER_LINES,
    "examples AS (SELECT 0 AS tree, x, label FROM valid WHERE line_no % 5 <> 0)",
    "walkers AS (SELECT 0 AS tree, x, label FROM valid WHERE line_no % 5 = 0)",
    ROOT_SEEDS,
    ONE_ROOT,
    tree_growth_ctes(),
    GROWN_TREES,
    TREE_TRAVERSAL,
    """
tallies AS (
    SELECT value AS label, (SELECT count(*) FROM ends WHERE ends.label = value) AS n_actual,
           (SELECT count(*) FROM ends WHERE prediction = value) AS n_predicted,
           (SELECT count(*) FROM ends WHERE ends.label = value AND prediction = value) AS n_correct
    FROM domains WHERE is_target)""",
    """
SELECT *, n_correct / nullif(n_predicted, 0) AS "precision",
       n_correct / nullif(n_actual, 0) AS recall,
       2 * n_correct / nullif(n_actual + n_predicted, 0) AS f1
FROM tallies""",
)
