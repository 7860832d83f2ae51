"""Queries that run corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
    when,
)

from treeframe.llm import quality, toxicity
from treeframe.llm.alignment import (
    align_documents,
    count_links,
    groups_text,
    summarise_alignments,
)
from treeframe.llm.apportionment import SourceSizes
from treeframe.llm.arrays import flat
from treeframe.llm.bpe import BpeCodec
from treeframe.llm.class_lm import score_texts, train_class_model
from treeframe.llm.collocations import mine_collocations
from treeframe.llm.documents import set_default_arrow_batch_size, select_texts
from treeframe.llm.embedding_dedup import embedding_groups
from treeframe.llm.mixing import schedule_sources
from treeframe.llm.neighbours import build_index, nearest_neighbours
from treeframe.llm.sharding import assign_shards, shard_for_key
from treeframe.llm.simhash import simhash_groups
from treeframe.llm.spelling import WordTokenizer
from treeframe.llm.substrings import find_repeats
from treeframe.llm.token_counts import count_tokens
from treeframe.llm.tokenizer import tokenizer_path
from treeframe.operators.staging import release, written
from treeframe.sources.tables import load_table

TOKENIZER = "byte_bpe_50k.json"
SECOND_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
SHARDS = 40
TOP_PHRASES = 2_000
# The mixture drops each source's excess over 25% of the corpus, but drops no more than 10%.
MAX_SOURCE_SHARE, MIN_KEPT = 0.25, 0.9


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a training order that interleaves sources by weight."""
    docs = load_table(spark, data_dir, "documents")
    return schedule_sources(docs, mixture_quotas(docs))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    return simhash_groups(_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether deduplication keeps it."""
    return embedding_groups(_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    docs = _table(spark, data_dir, "documents")
    model = quality.train_quality_model(docs, training_labels(spark, data_dir))
    return _with_predictions(quality.score_quality(docs, model), quality.MIN_SCORE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the sentences responsible for it."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(docs, training_labels(spark, data_dir))
    return _with_predictions(toxicity.score_toxicity(docs, model), toxicity.MIN_SCORE)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a class bigram model fit on 6/7 of the corpus."""
    docs = _table(spark, data_dir, "documents")
    held_out = in_fold(2, of=7)
    scores = score_texts(docs, train_class_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        _table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checksums of each document's token ids and decoded text."""
    round_trip = BpeCodec(tokenizer_path(TOKENIZER)).round_trip(col("text"))
    digest_udf = arrow_udf(
        _digest_ids, "n_tokens long, ids_sha256 string, decoded string"
    )
    return (
        select_texts(_table(spark, data_dir, "documents"))
        .select("doc_id", digest_udf(round_trip).alias("coded"))
        .select("doc_id", "coded.*")
        .selectExpr(
            "doc_id", "n_tokens", "ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents, and checksum the rest."""
    normalized_text = trim(
        regexp_replace("kept_text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return find_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all vectors for each id divisible by 20."""
    vectors = _table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return nearest_neighbours(build_index(vectors), query_vectors, NEIGHBOURS)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's alignment between two tokenizers and how frequent its links are."""
    tokenizers = (
        WordTokenizer.load(tokenizer_path(name))
        for name in (TOKENIZER, SECOND_TOKENIZER)
    )
    docs = _table(spark, data_dir, "documents")
    aligned = written(align_documents(docs, *tokenizers), long_rows=True)
    digest = when(length("steps") > 0, sha2(groups_text(), 256)).otherwise("")
    with_digest = aligned.withColumn("groups_sha256", digest)
    summary = summarise_alignments(
        with_digest, count_links(aligned), ["doc_id", "groups_sha256"]
    )
    release(aligned)
    return summary.select(*summary.drop("groups_sha256").columns, "groups_sha256")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after scaling to 41."""
    return assign_shards(load_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-ranked collocations per language."""
    ranked = mine_collocations(_table(spark, data_dir, "documents"))
    return ranked.filter(col("rank") <= TOP_PHRASES)


def mixture_quotas(docs: DataFrame) -> DataFrame:
    """Return each source's quota in the mixture: all its documents, unless one source dominates."""
    sizes = SourceSizes(docs)
    return sizes.apportion(sizes.budget_without_excess(MAX_SOURCE_SHARE, MIN_KEPT))


def in_fold(fold: int, of: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % of`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training split of the labels; the other 20% is held out for testing."""
    return load_table(spark, data_dir, "labels").filter(~in_fold(0, of=5))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Set the default Arrow batch size for Python UDFs and load a table."""
    set_default_arrow_batch_size(spark)
    return load_table(spark, data_dir, name)


def _digest_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Replace token ids with their count and the SHA-256 of their little-endian uint32 encoding."""
    for batch in batches:
        ids, offsets = flat(batch.field("ids"))
        sequences = np.split(ids.astype("<u4"), offsets[1:-1])
        columns = np.diff(offsets), [
            hashlib.sha256(seq).hexdigest() for seq in sequences
        ]
        yield pa.StructArray.from_arrays(
            [*map(pa.array, columns), batch.field("decoded")],
            ["n_tokens", "ids_sha256", "decoded"],
        )


def _with_predictions(scores: DataFrame, min_score: float) -> DataFrame:
    return scores.select(
        "doc_id",
        in_fold(0, of=5).alias("held_out"),
        "score",
        (col("score") >= min_score).cast("int").alias("predicted"),
        *scores.columns[2:],
    )
