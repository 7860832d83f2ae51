"""DuckDB reference queries for `treeframe.plans.sales`."""

from treeframe.plans.shared_sql import (
    ONE_ROOT,
    ROOT_CELLS,
    ROOT_SEEDS,
    SCORES,
    snap_to_zero,
    training_examples_ctes,
    tree_growth_ctes,
    build_query,
)

LINEITEM_GAINS = build_query(
    """
examples AS (
    SELECT 0 AS tree,
           [CASE WHEN l_extendedprice < 35000 THEN 'low'
                 WHEN l_extendedprice < 70000 THEN 'mid' ELSE 'high' END,
            CASE WHEN l_quantity <= 10 THEN 'few' WHEN l_quantity <= 35 THEN 'some' ELSE 'many' END,
            l_returnflag, l_linestatus] AS x,
           CASE WHEN l_extendedprice < 1000 * l_quantity THEN 'cheap'
                WHEN l_extendedprice < 3500 * l_quantity THEN 'fair' ELSE 'dear' END AS label
    FROM lineitem
    -- Compared as text, since DuckDB answers isnan from Parquet statistics that omit NaN.
    WHERE l_extendedprice::VARCHAR NOT LIKE '%nan' AND l_quantity::VARCHAR NOT LIKE '%nan'
      AND l_returnflag IS NOT NULL AND l_linestatus IS NOT NULL)""",
    ROOT_CELLS,
    SCORES,
    f"""
SELECT attr_idx, ['price', 'qty', 'flag', 'status'][attr_idx + 1] AS attr, n,
       {snap_to_zero("cond_entropy")} AS cond_entropy, {snap_to_zero("gain")} AS gain, is_best
FROM scores""",
)

ORDER_STATUS_TREE = build_query(
    """
training AS (
    SELECT [c_mktsegment, r_name, o_orderpriority, year(o_orderdate)::VARCHAR] AS texts,
           o_orderstatus AS label
    FROM orders
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
    WHERE list_count(texts) = 4 AND label IS NOT NULL)""",
    training_examples_ctes(("segment", "region", "priority", "yr")),
    ROOT_SEEDS,
    ONE_ROOT,
    tree_growth_ctes(),
    "SELECT path, edge_value, split_attr, n, label FROM nodes",
)
