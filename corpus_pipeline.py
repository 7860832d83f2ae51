"""Corpus pipeline: quality filtering, near and substring deduplication, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the input columns, regardless of their names. Every stage processes texts of any
length without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from treeframe.llm.bpe import BpeCodec
from treeframe.llm.documents import set_default_arrow_batch_size, sanitized_text
from treeframe.llm.mixing import mix_sources, with_stored_positions
from treeframe.llm.quality import keep_good, train_quality_model
from treeframe.llm.queries import TOKENIZER, mixture_quotas, training_labels
from treeframe.llm.simhash import drop_near_duplicates
from treeframe.llm.substrings import remove_repeats
from treeframe.llm.tokenizer import tokenizer_path
from treeframe.operators.staging import release, written
from treeframe.sources.tables import load_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop the documents it rejects.

    Without labels, no rows are dropped. Null text is scored as an empty string. Duplicate rows are
    kept or dropped together, and the score threshold is inclusive.
    """
    set_default_arrow_batch_size(spark)
    return keep_good(docs, train_quality_model(docs, training_labels(spark, sf_dir)))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (SimHash Hamming distance <= 3).

    Null and empty texts form one group. One row per group is kept, even with duplicate or null ids.
    """
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 13 or more words found in an earlier document; drop documents this empties.

    Null and empty texts are unchanged. Rows with equal or null ids are not deduplicated against
    each other.
    """
    set_default_arrow_batch_size(spark)
    return remove_repeats(docs, window_words=13)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling a dominant source by at most 10% of the corpus.

    Null is treated as a regular source. Duplicate rows and null texts each get their own position.
    """
    return mix_sources(docs, mixture_quotas(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's position in the mixture, its token ids, and whether they round-trip.

    Null text is encoded as an empty string, and duplicate rows each get their own position. Of the
    input columns, only ``doc_id`` and ``source`` are kept.
    """
    set_default_arrow_batch_size(spark)
    round_trip_col = BpeCodec(tokenizer_path(TOKENIZER)).round_trip(sanitized_text())
    positioned_df = with_stored_positions(docs.select("doc_id", "source", "text"))
    return positioned_df.withColumn("coded", round_trip_col).select(
        "doc_id",
        "source",
        "position",
        size("coded.ids").cast("long").alias("n_tokens"),
        "coded.ids",
        (col("coded.decoded") == sanitized_text()).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, releasing each result once the next is written."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = written(stage(spark, docs, sf_dir))
        release(previous_df)
    return docs
