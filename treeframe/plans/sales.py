"""Trees and rankings over the sales star schema: orders, line items and their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treeframe.functions.entropy import zero_float_noise
from treeframe.functions.sql import derive
from treeframe.model import fit_table
from treeframe.operators.lookup import Lookup
from treeframe.operators.ranking import attribute_scores
from treeframe.operators.splits import mark_best
from treeframe.sources.tables import load_table


def rank_bucketed_lineitems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the line items and rank attributes by information gain for the unit-price class."""
    attributes = {
        "price": """CASE WHEN l_extendedprice < 35000 THEN 'low'
                         WHEN l_extendedprice < 70000 THEN 'mid' ELSE 'high' END""",
        "qty": """CASE WHEN l_quantity <= 10 THEN 'few'
                       WHEN l_quantity <= 35 THEN 'some' ELSE 'many' END""",
        "flag": "l_returnflag",
        "status": "l_linestatus",
    }
    unit_price_class = """CASE WHEN l_extendedprice < 1000 * l_quantity THEN 'cheap'
                               WHEN l_extendedprice < 3500 * l_quantity THEN 'fair'
                               ELSE 'dear' END"""
    source_columns = ["l_extendedprice", "l_quantity", "l_returnflag", "l_linestatus"]
    items = load_table(spark, data_dir, "lineitem").dropna(subset=source_columns)
    scored = attribute_scores(
        derive(items, label=unit_price_class, **attributes), list(attributes)
    )
    ranked = derive(mark_best(scored), **zero_float_noise("cond_entropy", "gain"))
    return ranked.select("attr_idx", "attr", "n", "cond_entropy", "gain", "is_best")


def fit_tree_joined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree predicting order status from priority, year, customer segment and region."""
    customer, nation, region = (
        load_table(spark, data_dir, name) for name in ("customer", "nation", "region")
    )
    geography = nation.join(region, nation.n_regionkey == region.r_regionkey)
    customers = customer.join(
        geography, customer.c_nationkey == geography.n_nationkey
    ).selectExpr("c_custkey AS customer", "c_mktsegment AS segment", "r_name AS region")
    orders = load_table(spark, data_dir, "orders").selectExpr(
        "o_custkey AS customer",
        "o_orderpriority AS priority",
        "year(o_orderdate) AS yr",
        "o_orderstatus AS status",
    )
    rows = Lookup.of(customers.dropna(), ["customer"]).join(orders.dropna())
    model = fit_table(rows, ["segment", "region", "priority", "yr"], "status")
    return model.nodes.select("path", "edge_value", "split_attr", "n", "label")
