"""DuckDB reference queries for `treeframe.plans.models`."""

from treeframe.plans.car_tables_sql import CARS, MODEL_TREES, OUTLINES
from treeframe.plans.shared_sql import TREE_TRAVERSAL, build_query

OFFERS_IN_LIVE_MODEL = (
    CARS,
    MODEL_TREES,
    "walkers AS (SELECT 'live' AS tree, * FROM offers)",
    TREE_TRAVERSAL,
)
_OFFERS_AND_RATINGS_IN_LIVE_MODEL = (
    CARS,
    MODEL_TREES,
    """
walkers AS (
    SELECT 'live' AS tree, x, false AS is_rating, offer_id, revision, offered_at FROM offers
    UNION ALL BY NAME
    SELECT 'live' AS tree, x, true AS is_rating, label FROM valid)""",
    TREE_TRAVERSAL,
)

PREDICTIONS = build_query(
    *OFFERS_IN_LIVE_MODEL, "SELECT offer_id, revision, prediction FROM ends"
)

CURRENT_PREDICTIONS = build_query(
    *OFFERS_IN_LIVE_MODEL,
    """
SELECT DISTINCT offer_id, revision, dealer_id, prediction FROM ends
QUALIFY revision = max(revision) OVER (PARTITION BY offer_id) AND NOT withdrawn""",
)

CLASS_PROBABILITIES = build_query(
    *_OFFERS_AND_RATINGS_IN_LIVE_MODEL,
    "classes AS (SELECT path, label, count(*) AS n FROM walk WHERE is_rating GROUP BY ALL)",
    "reached AS (SELECT path, sum(n) AS size FROM classes GROUP BY ALL)",
    """
asked AS (
    SELECT DISTINCT offer_id, revision, path, unnest(declared[7]) AS label,
           len(declared[7]) AS n_classes
    FROM ends, lists WHERE NOT is_rating)""",
    """
SELECT offer_id, revision, label, coalesce(size, 0)::BIGINT AS support,
       (coalesce(n, 0) + 1) / (coalesce(size, 0) + n_classes) AS probability
FROM asked LEFT JOIN reached USING (path) LEFT JOIN classes USING (path, label)""",
)

CLASS_DISTRIBUTION = build_query(
    CARS,
    MODEL_TREES,
    "walkers AS (SELECT tree, x, label FROM valid, (SELECT DISTINCT tree FROM trees))",
    TREE_TRAVERSAL,
    """
SELECT tree AS model_name, path, label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY tree, path) AS share
FROM walk GROUP BY tree, path, label""",
)

CONFUSION_MATRIX = build_query(
    CARS,
    MODEL_TREES,
    """
walkers AS (
    SELECT tree, x, label FROM ratings, (SELECT DISTINCT tree FROM trees)
    WHERE label_idx IS NOT NULL)""",
    TREE_TRAVERSAL,
    """
SELECT tree AS model_name, label AS actual, prediction AS predicted, count(*) AS n
FROM ends GROUP BY ALL""",
)

MODEL_COMPARISON = build_query(
    CARS,
    MODEL_TREES,
    "walkers AS (SELECT DISTINCT unnest(['live', 'trial']) AS tree, x FROM valid)",
    TREE_TRAVERSAL,
    """
answers AS (
    SELECT x, max(prediction) FILTER (tree = 'live') AS live,
           max(prediction) FILTER (tree = 'trial') AS trial
    FROM ends GROUP BY x),
judged AS (
    SELECT *, live IS NOT DISTINCT FROM label AS live_right,
           trial IS NOT DISTINCT FROM label AS trial_right
    FROM valid JOIN answers USING (x))""",
    """
SELECT dealer_id, count(*) AS n, count(*) FILTER (live IS DISTINCT FROM trial) AS n_disagree,
       count(*) FILTER (live_right AND trial_right) AS both_right,
       count(*) FILTER (live_right AND NOT trial_right) AS only_live,
       count(*) FILTER (trial_right AND NOT live_right) AS only_trial,
       count(*) FILTER (NOT live_right AND NOT trial_right) AS both_wrong,
       (only_live - only_trial) ** 2 / nullif(only_live + only_trial, 0) AS mcnemar
FROM judged GROUP BY dealer_id""",
)

LEAF_DRIFT = build_query(
    *_OFFERS_AND_RATINGS_IN_LIVE_MODEL,
    """
binned AS (
    SELECT is_rating, date_trunc('month', offered_at)::DATE AS month,
           CASE WHEN kind = 'leaf' THEN path ELSE 'stuck' END AS bin, count(*) AS size
    FROM ends GROUP BY ALL),
grid AS (
    FROM (SELECT DISTINCT month FROM binned WHERE month IS NOT NULL),
         (SELECT node_path AS bin FROM trees WHERE tree = 'live' AND kind = 'leaf'
          UNION ALL SELECT 'stuck')),
shares AS (
    SELECT g.month, g.bin, coalesce(now.size, 0) AS size,
           (coalesce(now.size, 0) + 1) / sum(coalesce(now.size, 0) + 1) OVER months AS q,
           (coalesce(rated.size, 0) + 1) / sum(coalesce(rated.size, 0) + 1) OVER months AS p
    FROM grid g
    LEFT JOIN binned now ON now.month = g.month AND now.bin = g.bin
    LEFT JOIN binned rated ON rated.is_rating AND rated.bin = g.bin
    WINDOW months AS (PARTITION BY g.month))""",
    """
SELECT month, sum(size)::BIGINT AS n, (sum(size) FILTER (bin = 'stuck'))::BIGINT AS n_stuck,
       sum((q - p) * ln(q / p)) AS psi
FROM shares GROUP BY month""",
)

REPORT_LINES = build_query(
    CARS,
    MODEL_TREES,
    OUTLINES,
    """
SELECT tree AS model_name, line_no + 2 AS line_no, line FROM outlines
UNION ALL
SELECT tree, unnest([1, 2, count(*) + 2, count(*) + 3]),
       unnest(['---new tree---', '', '', '---end tree---'])
FROM trees GROUP BY tree""",
)
