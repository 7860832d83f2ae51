"""Sampling of labelled training data for the text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from treeframe.llm.documents import select_texts
from treeframe.llm.selection import hash_sample
from treeframe.operators.staging import materialize_with_metrics

SHARDS = 8


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int,
    shards: int = SHARDS,
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_examples`` documents, sampled by id hash.

    The result has one partition per shard. Partition assignment and row order depend only on the
    ids. Only the sampled ids are broadcast, so the full corpus is not shuffled.

    Labels other than 0 or 1, labels with a null id, and ids with conflicting labels are ignored.
    Documents are deduplicated by id, keeping the lexicographically largest text.
    """
    valid_labels, metrics = materialize_with_metrics(
        labels.filter(col("doc_id").isNotNull() & col(label).cast("double").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg(col(label).cast("double")).alias("label"))
        .filter(col("label").isin(0, 1)),
        total="count(*)",
    )
    sampled_labels = hash_sample(valid_labels, "doc_id", max_examples, metrics["total"])
    return (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .repartitionById(shards, pmod(F.hash("doc_id"), lit(shards)))
        .sortWithinPartitions(xxhash64("doc_id"))
        .select("text", "label")
    )
