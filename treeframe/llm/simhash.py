"""Near-duplicate document detection using SimHash fingerprints (Charikar 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, struct

from treeframe.llm.arrays import to_python_objects
from treeframe.llm.buckets import TILE_ROWS
from treeframe.llm.components import connected_components, assign_component_ids
from treeframe.llm.documents import (
    restore_columns,
    alias_passthrough_columns,
    select_texts,
    text_checksum,
)
from treeframe.llm.pigeonhole import BITS, find_hamming_edges
from treeframe.llm.sparse_lookup import SparseLookup
from treeframe.operators.lookup import Lookup
from treeframe.operators.staging import (
    materialize_with_metrics,
    materialize_if_expensive,
    written,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Small enough that a batch's per-bit counts fit in uint16.
MAX_SHINGLES_PER_BATCH = 50_000


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    n_partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``variant``, ``fingerprint``, ``root`` and ``component_id`` for each row.

    All pairs of 64-bit fingerprints within Hamming distance ``max_distance`` are connected, with no
    false negatives. ``component_id`` is the smallest id in the connected component, and ``root`` is
    its representative fingerprint. Fingerprints are deduplicated before the search.
    ``n_partitions`` and ``tile_rows`` tune performance and do not affect the groups.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Long texts are
    not truncated. Duplicate rows each get a result. Rows with null ids are matched too, but never
    supply the ``component_id``, which is null if no member has an id. Other columns are ignored,
    and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    hashed = written(select_texts(docs).select("doc_id", "variant", fingerprint))
    distinct, metrics = materialize_with_metrics(
        hashed.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n")
        ),
        written,
        total="count(*)",
    )
    edges = find_hamming_edges(
        distinct, metrics["total"], max_distance, n_partitions, tile_rows
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    grouped = (
        distinct.join(roots, "fingerprint", "left")
        .filter("root IS NOT NULL OR n > 1")
        .selectExpr("fingerprint", "first_id", "coalesce(root, fingerprint) AS root")
    )
    lookup = Lookup.of(
        assign_component_ids(grouped, "first_id").drop("first_id"), ["fingerprint"]
    )
    return lookup.join(hashed, "left").selectExpr(
        *hashed.columns,
        "coalesce(root, fingerprint) AS root",
        "coalesce(component_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per `simhash_groups` group, keeping the lowest id.

    Ties are broken by the lowest text checksum. A row with a null id is kept only if all ids in its
    group are null. All texts without words form one group.
    """
    docs = materialize_if_expensive(docs)
    groups = simhash_groups(docs, shingle_words, max_distance)
    duplicates = SparseLookup.of(
        _find_duplicate_keys(groups), ["key"], written, repeats="bool_or(one_stays)"
    )
    key = struct(
        col("doc_id").cast("long").alias("doc_id"), text_checksum().alias("variant")
    )
    keyed = alias_passthrough_columns(docs, "doc_id", "text").withColumn("key", key)
    deduped = duplicates.annotate(keyed).filter("one_stays IS NULL")
    if duplicates.measures["repeats"]:
        repeated = SparseLookup.of(duplicates.table.filter("one_stays"), ["key"])
        deduped = deduped.unionByName(
            repeated.annotate(keyed).filter("one_stays").dropDuplicates(["key"])
        )
    return restore_columns(deduped, docs, "doc_id", "text")


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``shingle_words`` words is treated as a single shingle.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        tokenized = ((raw or b"").lower().split() for raw in to_python_objects(texts))
        bits = [_majority_bits(words, shingle_words) for words in tokenized]
        return pa.array(np.packbits(np.array(bits, bool)).view(np.int64))

    return compute_fingerprints(text.cast("binary"))


def _find_duplicate_keys(groups: DataFrame) -> DataFrame:
    """Return each ``key`` with rows to drop; ``one_stays`` is true if one of its rows is kept."""
    keyed = groups.selectExpr("root", "struct(doc_id, variant) AS key")
    members = written(keyed.groupBy("root", "key").count())
    canonical_sql = (
        "min_by(key, struct(key.doc_id IS NULL, key.doc_id, key.variant)) AS keeper"
    )
    group_stats = members.groupBy("root").agg(
        expr(canonical_sql), F.sum("count").alias("size")
    )
    canonical_keys = Lookup.of(group_stats.filter("size > 1").drop("size"), ["root"])
    duplicates = canonical_keys.join(members).filter("key != keeper OR count > 1")
    return duplicates.selectExpr("key", "key = keeper AS one_stays")


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    length = max(min(shingle_words, len(words)), 1)
    n_shingles = len(words) - length + 1
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, MAX_SHINGLES_PER_BATCH):
        stop = min(start + MAX_SHINGLES_PER_BATCH, n_shingles)
        shingles = map(
            b" ".join, zip(*(words[start + i : stop + i] for i in range(length)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.uint16)
        )
    return 2 * bit_counts > n_shingles
