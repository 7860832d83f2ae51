"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar 1998).

Each (key, shard) pair is hashed to an exponentially distributed score whose rate is the shard's
weight (Schindelhauer and Schomaker 2005), and the key goes to the shard with the lowest score.
Shards therefore receive keys in proportion to their weights. Scores are independent across shards,
so adding, removing or reweighting a shard only moves keys into or out of that shard.

Each row costs one hash per shard, so limit the shard count to hundreds or thousands and let large
shards span multiple files. The implementation is pure Spark SQL.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    monotonically_increasing_id,
)

from treeframe.functions.sql import literal, quoted
from treeframe.operators.ordering import number_rows
from treeframe.operators.staging import written

# A count of equally weighted shards numbered from 0, or a mapping from shard id to weight.
Shards = int | Mapping[int, float]

# Bytes stored per record in addition to its text: the id and the length.
RECORD_OVERHEAD = 16

# A uniform value in the open interval (0, 1), from 52 bits of the (key, shard) hash.
_UNIFORM_HASH_SQL = f"(shiftrightunsigned(xxhash64(_key, _shard), 12) + 0.5D) / {2**52}"


def shard_for_key(key: str, shards: Shards) -> Column:
    """Return the shard id for each value of the ``key`` column.

    Keys are hashed as strings, so widening an id's type does not change its shard. All nulls hash
    as one key. Zero-weight shards receive no keys, and ties go to the lower shard id.
    """
    weights = _validate_weights(shards)
    ids_sql = literal(list(weights))
    weights_sql = literal(list(weights.values()))
    score_sql = f"struct(-ln({_UNIFORM_HASH_SQL}) / _weight AS wait, _shard AS shard)"
    shard_sql = f"array_min(zip_with({ids_sql}, {weights_sql}, (_shard, _weight) -> {score_sql})).shard"
    return expr(
        f"transform(array(xxhash64(string({quoted(key)}))), _key -> {shard_sql})[0]"
    )


def assign_shards(docs: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Build a manifest of each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Slots are consecutive zero-based row numbers within a shard, ordered by id (nulls first) and
    then by checksum. Large shards are split into ranges for numbering, even if all their rows are
    identical. Rows with equal keys share a shard, so ``key="text"`` co-locates exact duplicates.

    Texts of any length are read once and never shuffled. A null text counts as zero bytes.
    Duplicate rows each get a slot, other columns are ignored, and empty input returns no rows.
    """
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    records = written(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            (length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            shard_for_key(key, shards).alias("shard"),
            monotonically_increasing_id().alias("row"),
        )
    )
    numbered = number_rows(
        records, ["shard"], ["doc_id", "text_crc32", "size", "row"], "slot"
    )
    return numbered.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "slot - 1 AS slot"
    )


def plan_rebalance(
    df: DataFrame, old_shards: Shards, new_shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return ``key``, ``old_shard`` and ``new_shard`` for the rows that resharding would move."""
    assigned = df.select(
        quoted(key), shard_for_key(key, old_shards), shard_for_key(key, new_shards)
    )
    return assigned.toDF("key", "old_shard", "new_shard").filter(
        "old_shard <> new_shard"
    )


def write_shards(df: DataFrame, shards: Shards, path: str, key: str = "doc_id") -> str:
    """Write the rows unchanged to a new Parquet table with one partition per non-empty shard.

    Spark splits each shard into files of the advisory partition size, so a skewed shard or key is
    written by multiple tasks. Returns the partition column name: ``shard``, with underscores
    appended as needed to avoid colliding with existing columns.
    """
    partition_col = "shard"
    existing_cols = {name.lower() for name in df.columns}
    while partition_col in existing_cols:
        partition_col += "_"
    assigned = df.withColumn(partition_col, shard_for_key(key, shards))
    assigned.hint("rebalance", partition_col).write.parquet(
        path, partitionBy=partition_col
    )
    return partition_col


def _validate_weights(shards: Shards) -> dict[int, float]:
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "Shards need finite weights, none negative and at least one positive"
        )
    return {
        int(shard_id): float(weight) for shard_id, weight in weights.items() if weight
    }
