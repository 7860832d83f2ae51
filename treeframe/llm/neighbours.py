"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Vectors are sharded by norm band, largest norms first. Each query searches the first tree map-side
to obtain a score threshold. A vector whose norm is too small cannot reach that threshold at any
angle, so the query is only shuffled to the leading shards that could still hold a match. Each tree
is loaded by a single task, which streams blocks of queries through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, expr, isnull, lit, row_number

from treeframe.llm.arrays import to_list_array, sizes_to_offsets
from treeframe.llm.storage import load_arrays, pack_arrays, save_arrays, unpack_arrays
from treeframe.llm.vectors import to_padded_matrix, clean_embeddings
from treeframe.llm.vp_tree import TopKSearch, VantageTree
from treeframe.operators.staging import (
    materialize_with_metrics,
    release,
    repartition_if_small,
    written,
)

PRUNING_FACTOR = 1.5
LEAF_SIZE = 128
# Number of vector components per shard and per query block.
SHARD_VALUES = 2**20
BLOCK_VALUES = 2**17
MIN_SHARDS = 6
# Maximum trees per task. A task's trees share each query block sent to it.
SHARDS_PER_TASK = 8
# Keep this small: Parquet buffers by row count, and each row holds an entire tree.
TREES_PER_FILE = 8
# Doubles span about 2,100 powers of two, which bounds the number of bands.
BANDS_PER_OCTAVE = 16

# Scale components before squaring them to avoid overflow.
_NORM_BAND_SQL = f"""
transform(array(double(greatest(array_max(embedding), -array_min(embedding)))), scale -> floor(
    {BANDS_PER_OCTAVE} * (log2(scale) + log2(
        aggregate(embedding, 0D, (sum, own) -> sum + pow(own / scale, 2))
    ) / 2)
))[0]"""
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


class VectorIndex(NamedTuple):
    """A materialized table with one tree per row, indexing vectors of dimension ``width``.

    ``bands`` lists the norm bands in descending order, and ``last_shards`` the last shard of each.
    """

    trees: DataFrame
    width: int
    first_shard: int
    bands: np.ndarray
    last_shards: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load an index that `save` wrote to ``path``."""
        arrays = load_arrays(spark, f"{path}/arrays")
        fields = {
            name: array if array.ndim else array.item()
            for name, array in arrays.items()
        }
        return cls(spark.read.parquet(f"{path}/trees"), **fields)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the index to a new directory."""
        arrays = self._asdict()
        writer = arrays.pop("trees").write.option("maxRecordsPerFile", TREES_PER_FILE)
        writer.parquet(f"{path}/trees")
        save_arrays(spark, f"{path}/arrays", **arrays)

    @property
    def n_shards(self) -> int:
        """The number of shards."""
        return int(self.last_shards.max(initial=-1)) + 1


def build_index(
    embeddings: DataFrame, shard_values: int = SHARD_VALUES, leaf_size: int = LEAF_SIZE
) -> VectorIndex:
    """Index all valid vectors. See `clean_embeddings` for validity rules and id handling.

    Norm bands are concatenated and split into equal-sized shards. Within a band, vectors are
    assigned by id hash, so duplicate vectors or equal norms do not skew a shard. Vectors with fewer
    dimensions are zero-padded, and other columns are ignored.
    """
    if leaf_size < 2:
        raise ValueError("A leaf must have room for two vectors")
    vectors, n_vectors, dim = _stage_valid_vectors(
        clean_embeddings(embeddings).withColumn("band", expr(_NORM_BAND_SQL))
    )
    shard_size = max(min(shard_values // dim, -(-n_vectors // MIN_SHARDS)), 1)
    band_counts = (
        vectors.groupBy("band").count().toArrow().sort_by([("band", "descending")])
    )
    offsets = sizes_to_offsets(band_counts["count"].to_numpy())
    band_layout = vectors.sparkSession.createDataFrame(
        band_counts.append_column("start", [offsets[:-1]])
    )

    def build_tree(shard: pa.Table) -> pa.Table:
        matrix = to_padded_matrix(shard["embedding"], dim)
        tree = VantageTree.build(shard["vec_id"].to_numpy(), matrix, leaf_size)
        return pa.table({"shard": shard["shard"][:1], "tree": [pack_arrays(*tree)]})

    shard_expr = f"(start + pmod(xxhash64(vec_id), count)) DIV {shard_size} AS shard"
    sharded = vectors.join(broadcast(band_layout), "band").selectExpr(
        shard_expr, "vec_id", "embedding"
    )
    shard_trees = sharded.groupBy("shard").applyInArrow(
        build_tree, "shard long, tree binary"
    )
    trees, metrics = materialize_with_metrics(
        shard_trees, first="coalesce(min(shard), 0)"
    )
    release(vectors)
    last_shards = (offsets[1:] - 1) // shard_size
    return VectorIndex(
        trees, dim, metrics["first"], band_counts["band"].to_numpy(), last_shards
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    factor: float = PRUNING_FACTOR,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product of the original vectors, with ties broken by
    the smaller id. A ``factor`` of 1 gives an exact search; larger values prune more and may reduce
    recall.

    A query never matches the vector with its own id, and matches all others if there are fewer
    than ``k``. Invalid queries and an empty index produce no rows. Other columns are ignored.
    """
    if k < 1 or factor < 1:
        raise ValueError("Both k and the pruning factor must be at least 1")
    spark = queries.sparkSession
    first_shard = index.first_shard
    if not index.n_shards:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    blocks, metrics = materialize_with_metrics(
        _search_first_tree(index, queries, k, factor, block_values),
        last="coalesce(max(last_shard), 0)",
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: list[VantageTree] = []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["tree"] is not None:
                trees.append(VantageTree(*unpack_arrays(row["tree"])))
                continue
            query_ids, query_vectors, min_scores = unpack_arrays(row["block"])
            for tree in trees:
                yield _search_results_to_batch(
                    TopKSearch(
                        _pad_tree_vectors(tree, query_vectors),
                        query_ids,
                        query_vectors,
                        k,
                        factor,
                        min_scores,
                    )
                )

    n_candidate_shards = max(metrics["last"] - first_shard, 1)
    shards_per_task = min(
        -(-n_candidate_shards // spark.sparkContext.defaultParallelism), SHARDS_PER_TASK
    )

    def build_task_expr(shard_col: str) -> str:
        return f"int(({shard_col} - {first_shard + 1}) DIV {shards_per_task})"

    candidate_trees = index.trees.filter(
        f"shard > {first_shard} AND shard <= {metrics['last']}"
    )
    task_blocks = blocks.filter(f"last_shard > {first_shard}").selectExpr(
        f"explode(sequence(0, {build_task_expr('last_shard')})) AS task", "block"
    )
    candidates = (
        candidate_trees.selectExpr(f"{build_task_expr('shard')} AS task", "tree")
        .unionByName(task_blocks, allowMissingColumns=True)
        .repartitionById(-(-n_candidate_shards // shards_per_task), "task")
        .sortWithinPartitions(isnull("tree"))
        .mapInArrow(search_partition, _NEIGHBOUR_SCHEMA)
        .union(blocks.selectExpr("inline(found)"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours (e.g. from factor 1) in ``retrieved``."""
    join_keys = ["query_id", "vec_id"]
    hits = ground_truth.select(join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _search_first_tree(
    index: VectorIndex, queries: DataFrame, k: int, factor: float, block_values: int
) -> DataFrame:
    """Return each query ``block`` with its matches (``found``) and the ``last_shard`` to search."""
    queries, _, dim = _stage_valid_vectors(clean_embeddings(queries))
    dim, first_shard, last_shards = (
        max(dim, index.width),
        index.first_shard,
        index.last_shards,
    )
    serialized_tree = (
        index.trees.filter(f"shard = {first_shard}").toArrow()["tree"][0].as_py()
    )
    # Strict upper bound on log2(norm) for each band, with a margin for rounding error.
    log_norm_bounds = (index.bands + 1.001) / BANDS_PER_OCTAVE

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = VantageTree(*unpack_arrays(serialized_tree))
        block_size = max(block_values // dim, 1)
        for block in (
            batch[start : start + block_size]
            for batch in batches
            for start in range(0, len(batch), block_size)
        ):
            query_ids = block["vec_id"].to_numpy()
            query_vectors = to_padded_matrix(block["embedding"], dim)
            result = TopKSearch(
                _pad_tree_vectors(tree, query_vectors),
                query_ids,
                query_vectors,
                k,
                factor,
            )
            min_norm = (result.bars / result.query_lengths).min()
            band_mask = log_norm_bounds >= (
                np.log2(min_norm) if min_norm > 0 else -np.inf
            )
            matches = _search_results_to_batch(result).to_struct_array()
            yield pa.record_batch(
                {
                    "block": [pack_arrays(query_ids, query_vectors, result.bars)],
                    "last_shard": [last_shards[band_mask].max(initial=first_shard)],
                    "found": to_list_array(matches, np.array([0, len(matches)])),
                }
            )

    schema = f"block binary, last_shard long, found array<struct<{_NEIGHBOUR_SCHEMA}>>"
    return repartition_if_small(queries).mapInArrow(search_partition, schema)


def _stage_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    staged, metrics = materialize_with_metrics(
        vectors.filter("embedding IS NOT NULL"),
        written,
        total="count(*)",
        width="coalesce(max(size(embedding)), 1)",
    )
    return staged, metrics["total"], metrics["width"]


def _pad_tree_vectors(tree: VantageTree, queries: np.ndarray) -> VantageTree:
    pad_width = queries.shape[1] - tree.vectors.shape[1]
    return (
        tree._replace(vectors=np.pad(tree.vectors, ((0, 0), (0, pad_width))))
        if pad_width
        else tree
    )


def _search_results_to_batch(search: TopKSearch) -> pa.RecordBatch:
    has_match = search.scores > -np.inf
    columns = (
        search.query_ids[np.nonzero(has_match)[0]],
        search.ids[has_match],
        search.scores[has_match],
    )
    return pa.record_batch(list(columns), ["query_id", "vec_id", "score"])
