"""Queries over ``dealer_trees``, which stores one tree per dealer, most of them partially trained.

The first eight queries expose the steps of growing every tree by one level as DataFrames.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from treeframe.functions import paths
from treeframe.functions.entropy import zero_float_noise
from treeframe.functions.sql import derive
from treeframe.jobs.resumable import ResumableTraining
from treeframe.model import Model
from treeframe.operators import counts, prediction, rendering, routing, splits
from treeframe.operators.examples import aggregate_examples
from treeframe.operators.gathering import KeyPartitioning
from treeframe.operators.staging import checkpointed
from treeframe.operators.trees import (
    audit,
    with_attribute_names,
    with_node_ids,
    with_used_attributes,
)
from treeframe.plans.car_tables import DEALER_KEYS, LIVE_MODEL, CarTables
from treeframe.session import Limit, new_run_folder
from treeframe.sources.tables import save_table

NODE_KEYS = [*DEALER_KEYS, "path"]


def frontier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ratings that are routed to an open node."""
    cars = CarTables(spark, data_dir)
    frontier_df = routing.frontier_rows(
        cars.valid_ratings(), cars.dealer_trees(), cars.schema, DEALER_KEYS
    )
    return frontier_df.select("rating_id", *NODE_KEYS, "label")


def unpivot_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each frontier rating to one row per candidate split attribute of its node."""
    cars = CarTables(spark, data_dir)
    frontier_df = routing.frontier_rows(
        cars.valid_ratings(),
        _trees_with_used_attributes(cars),
        cars.schema,
        DEALER_KEYS,
    )
    candidates_df = _decode_values(cars, counts.explode_split_candidates(frontier_df))
    return candidates_df.select("rating_id", *NODE_KEYS, "attr_idx", "value", "label")


def contingency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by open node, attribute, value and class."""
    cars = CarTables(spark, data_dir)
    return _decode_values(cars, _counts(cars)).select(
        *NODE_KEYS, "attr_idx", "value", "label", "n"
    )


def dense_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense, zero-filled contingency table of every open node."""
    cars = CarTables(spark, data_dir)
    open_nodes_df = cars.dealer_trees().filter("kind = 'open'")
    partitioning = _plan_dealer_partitioning(cars)
    groups_df = (
        open_nodes_df if partitioning is None else partitioning.gather(open_nodes_df)
    )
    dense_df = counts.densify(
        groups_df, _counts(cars, partitioning), NODE_KEYS, cars.schema
    )
    return _decode_values(cars, dense_df).select(
        *NODE_KEYS, "attr_idx", "value", "label", "n"
    )


def split_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conditional entropy and gain of each candidate attribute at each open node."""
    metric_columns = ["score", "cond_entropy", "gain"]
    scores_df = derive(
        _compute_split_scores(CarTables(spark, data_dir)),
        **zero_float_noise(*metric_columns),
    )
    return scores_df.select(*NODE_KEYS, "attr_idx", "n", *metric_columns)


def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unused attribute with the highest information gain at each open node."""
    cars = CarTables(spark, data_dir)
    best_splits_df = splits.best_split(_compute_split_scores(cars), NODE_KEYS)
    named_splits_df = derive(
        best_splits_df,
        attr=cars.schema.name_of("attr_idx"),
        **zero_float_noise("cond_entropy"),
    )
    return named_splits_df.select(
        *NODE_KEYS, "attr_idx", "attr", "cond_entropy", "n_tied"
    )


def decide_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split-or-leaf decision for each open node, with its label and the reason."""
    cars = CarTables(spark, data_dir)
    decisions_df = derive(
        _decide_splits(cars), split_attr=cars.schema.name_of("split_attr_idx")
    )
    return decisions_df.select(*NODE_KEYS, "n", "label", "decision", "split_attr")


def expand_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next frontier, with one child per declared value of each new split."""
    cars = CarTables(spark, data_dir)
    schema = cars.schema
    children_df = with_attribute_names(
        splits.expand(_decide_splits(cars), schema, DEALER_KEYS), schema
    )
    unused_attrs_expr = f"array_except(sequence(0, {schema.width - 1}), used)"
    return with_node_ids(children_df, max(schema.sizes)).selectExpr(
        *NODE_KEYS,
        f"{paths.ancestor_path('path', 'depth - 1')} AS parent_path",
        "node_id",
        "edge_attr",
        "edge_value",
        f"array_join(CAST({unused_attrs_expr} AS array<string>), ',') AS unused",
        "n",
    )


def resume_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Finish training the partial trees in two runs that share only the saved levels."""
    cars = CarTables(spark, data_dir)
    run_dir = output_dir or new_run_folder(spark, "resumed")
    examples_df = aggregate_examples(cars.valid_ratings(), DEALER_KEYS).rows

    initial_run = ResumableTraining(
        spark, f"{run_dir}/levels", cars.schema, DEALER_KEYS
    )
    initial_run.begin(cars.dealer_trees())
    initial_run.run(examples_df, max_levels=1)
    resumed_run = ResumableTraining(
        spark, f"{run_dir}/levels", cars.schema, DEALER_KEYS
    )
    resumed_run.run(examples_df)

    nodes_df = save_table(resumed_run.nodes(), f"{run_dir}/nodes")
    return nodes_df.select(*NODE_KEYS, "kind", "split_attr_idx", "label")


def majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each node's majority label from the current ratings and flag any change."""
    cars = CarTables(spark, data_dir)
    class_counts_df = counts.class_counts_along_paths(_route_ratings(cars), DEALER_KEYS)
    summary_df = counts.summarise_nodes(
        cars.dealer_trees(), class_counts_df, DEALER_KEYS
    )
    return summary_df.select(*NODE_KEYS, "n", "label", "n_label", "changed")


def node_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purity and class entropy of each leaf and open node."""
    cars = CarTables(spark, data_dir)
    terminal_nodes_df = cars.dealer_trees().filter("kind <> 'inner'")
    summary_df = counts.summarise_nodes(
        terminal_nodes_df,
        counts.class_counts(_route_ratings(cars), NODE_KEYS),
        DEALER_KEYS,
    )
    return summary_df.select(*NODE_KEYS, "n", "n_classes", "is_pure", "entropy")


def extract_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a readable rule per labelled leaf, with its support and confidence on the ratings."""
    cars = CarTables(spark, data_dir)
    class_counts_df = counts.class_counts(_route_ratings(cars), NODE_KEYS)
    return rendering.extract_rules(
        _trees_with_attribute_names(cars), class_counts_df, cars.schema, DEALER_KEYS
    )


def render_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every tree as numbered, indented lines."""
    cars = CarTables(spark, data_dir)
    return Model(_trees_with_attribute_names(cars), cars.schema, DEALER_KEYS).render()


def audit_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tree's size, training progress and structural errors that would misroute rows."""
    cars = CarTables(spark, data_dir)
    return audit(cars.dealer_trees(), cars.schema, DEALER_KEYS)


def route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each offer row through its dealer's tree and return the final node and outcome."""
    cars = CarTables(spark, data_dir)
    routed_df = Model(cars.dealer_trees(), cars.schema, DEALER_KEYS).predict(
        cars.offers()
    )
    return routed_df.select("offer_id", "revision", "path", "outcome")


def predict_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify offers by the dealer tree's nearest labelled node, falling back to the live model."""
    cars = CarTables(spark, data_dir)
    sources = {
        "dealer": (cars.dealer_trees(), DEALER_KEYS),
        LIVE_MODEL: (cars.model(LIVE_MODEL), []),
    }
    predictions_df = prediction.predict_with_fallback(
        cars.offers(), cars.schema, sources
    )
    return predictions_df.select("offer_id", "revision", "source", "path", "prediction")


def _trees_with_used_attributes(cars: CarTables) -> DataFrame:
    return with_used_attributes(cars.dealer_trees(), cars.schema, DEALER_KEYS)


def _trees_with_attribute_names(cars: CarTables) -> DataFrame:
    return with_attribute_names(_trees_with_used_attributes(cars), cars.schema)


def _plan_dealer_partitioning(cars: CarTables) -> KeyPartitioning | None:
    """Plan partitioning by dealer, or return None if a dealer's aggregates may not fit one task."""
    ratings_df = cars.ratings()
    if math.prod(cars.schema.sizes) > Limit.GROUP_ROWS.of(ratings_df.sparkSession):
        return None
    return KeyPartitioning(ratings_df, DEALER_KEYS, f"count(*) * {cars.schema.width}")


def _aggregate_ratings(
    cars: CarTables, partitioning: KeyPartitioning | None = None
) -> DataFrame:
    """Aggregate each dealer's duplicate ratings so that domain sizes bound the routed row count.

    With ``partitioning``, aggregate within its partitions and also pre-aggregate skewed dealers
    before the shuffle.
    """
    ratings_df = cars.valid_ratings()
    group_keys = [*DEALER_KEYS, "features"]
    if partitioning is None:
        return counts.class_counts(ratings_df, group_keys)
    partial_counts_df = partitioning.ordinary(ratings_df).selectExpr(
        *group_keys, "label", "1L AS n"
    )
    if partitioning.has_busy_keys:
        partial_counts_df = partial_counts_df.unionByName(
            counts.class_counts(partitioning.busy(ratings_df), group_keys)
        )
    return counts.class_counts(partitioning.gather(partial_counts_df), group_keys)


def _route_ratings(cars: CarTables) -> DataFrame:
    return routing.Router(cars.dealer_trees(), cars.schema, DEALER_KEYS).paths(
        _aggregate_ratings(cars)
    )


def _get_frontier_ratings(
    cars: CarTables, trees_df: DataFrame, partitioning: KeyPartitioning | None = None
) -> DataFrame:
    aggregated_df = _aggregate_ratings(cars, partitioning)
    return routing.frontier_rows(
        aggregated_df, trees_df, cars.schema, DEALER_KEYS, partitioning
    )


def _counts(cars: CarTables, partitioning: KeyPartitioning | None = None) -> DataFrame:
    return counts.build_contingency_table(
        _get_frontier_ratings(cars, _trees_with_used_attributes(cars), partitioning),
        NODE_KEYS,
    )


def _compute_split_scores(cars: CarTables) -> DataFrame:
    frontier_df = _get_frontier_ratings(cars, _trees_with_used_attributes(cars))
    splittable_df = frontier_df.filter(f"size(used) < {cars.schema.width}")
    return splits.scores(
        counts.build_contingency_table(splittable_df, NODE_KEYS),
        NODE_KEYS,
        cars.schema.node_cells,
    )


def _decide_splits(cars: CarTables) -> DataFrame:
    trees_df = checkpointed(_trees_with_used_attributes(cars))
    open_nodes_df = trees_df.filter("kind = 'open'").select(*NODE_KEYS, "used")
    contingency_df = counts.build_contingency_table(
        _get_frontier_ratings(cars, trees_df), NODE_KEYS
    )
    return splits.decide_splits(
        open_nodes_df, contingency_df, DEALER_KEYS, node_cells=cars.schema.node_cells
    )


def _decode_values(cars: CarTables, table: DataFrame) -> DataFrame:
    return cars.schema.decode(table, "attr_idx", "value", "value")
