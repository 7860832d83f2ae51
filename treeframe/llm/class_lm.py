"""Score documents with a class-based bigram language model (Brown et al. 1992).

The probability of a word is P(class | previous class) * P(word | class). Text is split on ASCII
whitespace, A to Z are lower-cased, and one end token is appended to each text. Words and their
classes are stored in a DataFrame; the rest of the model has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from treeframe.functions.sql import comma_separated, literal
from treeframe.llm.arrays import concat_and_clear
from treeframe.llm.documents import select_texts
from treeframe.llm.exchange import BOUNDARY, WordGrid, exchange_classes, store_tiles
from treeframe.llm.lexicon import (
    UNRESOLVED_WORDS_TYPE,
    Lexicon,
    suffix_bucket,
    lower_words,
    resolve_words,
)
from treeframe.llm.storage import load_arrays, save_arrays
from treeframe.llm.tallies import PACKED_COUNTS_SCHEMA
from treeframe.llm.vocabulary import BROADCAST_TERMS, collect_top_terms, count_terms
from treeframe.operators.ordering import number_rows
from treeframe.operators.staging import (
    materialize_with_metrics,
    release,
    materialize_if_expensive,
    written,
)

# Words with at least this count are clustered individually, based on their own bigrams.
MIN_COUNT = 5
# Additive smoothing applied to every class bigram count.
TRANSITION_PRIOR = 0.5
# Subtracted from each word count and redistributed over the class's words plus one unknown word.
DISCOUNT = 0.75
BIGRAM_BATCH_SIZE = 1_000_000

_PARTIAL_SCORE_SCHEMA = dict(
    doc_id="long", n_tokens="long", known="long", base="double", score="double"
)


class ClassModel(NamedTuple):
    """A trained model. ``vocabulary`` has every training word: ``term``, ``n`` and ``word_class``.

    ``endings`` maps suffix buckets to classes for unseen words, ``pairs`` holds the class bigram
    counts, and ``types`` holds the number of distinct words in each class.
    """

    vocabulary: DataFrame
    endings: np.ndarray
    pairs: np.ndarray
    types: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClassModel:
        """Load a model written to ``path`` by `save`."""
        return cls(
            spark.read.parquet(f"{path}/vocabulary"),
            **load_arrays(spark, f"{path}/arrays"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        arrays = self._asdict()
        arrays.pop("vocabulary").write.parquet(f"{path}/vocabulary")
        save_arrays(spark, f"{path}/arrays", **arrays)

    def transitions(self) -> np.ndarray:
        """Return smoothed transition probabilities, indexed by previous class, then next class."""
        smoothed = self.pairs + TRANSITION_PRIOR
        return smoothed / smoothed.sum(axis=1, keepdims=True)

    def class_masses(self) -> np.ndarray:
        """Return the sum of discounted word counts for each class, including its unknown word."""
        masses = self.pairs.sum(axis=0) + 1
        masses[BOUNDARY] = 1
        return masses

    def unknown_masses(self) -> np.ndarray:
        """Return each class's unknown-word pseudocount, which is also added to every known word.

        This stops unseen words outscoring seen words of the same class, so gibberish scores poorly.
        """
        return (DISCOUNT * self.types + 1) / (self.types + 1)


def train_class_model(
    docs: DataFrame,
    n_classes: int = 48,
    *,
    min_count: int = MIN_COUNT,
    n_endings: int = 1_000,
    sweeps: int = 9,
    broadcast_terms: int = BROADCAST_TERMS,
) -> ClassModel:
    """Count all words and bigrams in ``docs``, and cluster the words into ``n_classes`` classes.

    Words seen at least ``min_count`` times are clustered individually. Rarer words have too little
    context, so they are grouped into ``n_endings`` suffix buckets that are clustered as units and
    also determine the classes of unseen words. Every word keeps its own count. ``broadcast_terms``
    only controls how many words are looked up without a shuffle.

    Texts are not truncated. Duplicate rows are counted again, null text is treated as empty, other
    columns are ignored, and empty input makes all classes equally likely.
    """
    if not (0 < n_classes < 2**15 and n_endings > 0):
        raise ValueError("There must be an ending, and from 1 to 32,767 classes")
    texts = materialize_if_expensive(select_texts(docs).select("text"))
    term_counts, metrics = materialize_with_metrics(
        count_terms(texts, lower_words),
        written,
        tokens="coalesce(sum(n), 0)",
        singles=f"count_if(n >= {min_count})",
    )
    # For clustering, suffix buckets take word ids from 1. Real words follow, most frequent first.
    frequent = term_counts.filter(f"n >= {min_count}").withColumn("rarity", -col("n"))
    ranked = number_rows(frequent, [], ["rarity", "term"], "rank", metrics["singles"])
    word_ids = written(ranked.selectExpr("term", "n", f"{n_endings} + rank AS value"))
    rare = term_counts.filter(f"n < {min_count}")
    bucket = suffix_bucket("term", n_endings)
    top_terms = collect_top_terms(
        word_ids.union(rare.selectExpr("*", f"1 + {bucket}")), broadcast_terms
    )

    grid = WordGrid.of(1 + n_endings + metrics["singles"], metrics["tokens"])
    tiles = _count_bigrams(
        texts, Lexicon.of(top_terms, 1 + np.arange(n_endings)), word_ids, grid
    )
    classes, pair_counts = exchange_classes(tiles, grid, n_classes, sweeps)

    suffix_classes = [
        c
        for _, c in sorted(classes.filter(f"word BETWEEN 1 AND {n_endings}").collect())
    ]
    vocabulary = written(
        word_ids.join(classes.hint("merge"), col("value") == col("word"))
        .select("term", "n", "word_class")
        .union(rare.selectExpr("*", f"{literal(suffix_classes)}[{bucket}]"))
    )
    release(term_counts, word_ids)
    size_by_class = dict(vocabulary.groupBy("word_class").count().collect())
    class_sizes = [
        size_by_class.get(class_id, 0) for class_id in range(len(pair_counts))
    ]
    return ClassModel(
        vocabulary, np.array(suffix_classes), pair_counts, np.array(class_sizes)
    )


def score_texts(
    docs: DataFrame, model: ClassModel, broadcast_terms: int = BROADCAST_TERMS
) -> DataFrame:
    """Compute the log10 probability ``score`` and ``perplexity`` of each row's full text.

    Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), the model's
    ``train_tokens``, and ``base_score``: the log10 probability under an add-one unigram baseline,
    which the class model should outperform. ``broadcast_terms`` only controls how many words are
    looked up without a shuffle.

    Null or empty text is scored as a single end token. Duplicate rows and rows with a null id each
    get a result, other columns are ignored, and empty input returns no rows.
    """
    unknown_mass = model.unknown_masses()
    # Score each transition as if it led to an unknown word, then add a gain for known words.
    log_probs = np.log10(model.transitions() * unknown_mass / model.class_masses())
    words = model.vocabulary.selectExpr(
        "term",
        "n",
        "word_class AS value",
        "log10(n + 1) AS base",
        f"log10(1 + (n - {DISCOUNT}D) / {literal(unknown_mass.tolist())}[word_class]) AS gain",
    )
    top_terms = collect_top_terms(words, broadcast_terms)
    lexicon = Lexicon.of(top_terms, model.endings)
    # Boundaries and unresolved words have index -1, which selects the appended zero.
    base, gain = (
        np.append(top_terms[name].to_numpy(), 0.0) for name in ("base", "gain")
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, indices, offsets, is_resolved, unresolved = lexicon.read(
                batch["text"]
            )
            scores = (
                log_probs[classes[:-1], classes[1:]] * is_resolved + gain[indices[1:]]
            )
            token_metrics = (
                (indices[1:] >= 0).astype(np.int64),
                base[indices[1:]],
                scores,
            )
            sums = [np.add.reduceat(metric, offsets[:-1]) for metric in token_metrics]
            columns = [batch["doc_id"], np.diff(offsets), *sums, unresolved]
            yield pa.record_batch(columns, [*_PARTIAL_SCORE_SCHEMA, "loose"])

    schema = f"{comma_separated(map(' '.join, _PARTIAL_SCORE_SCHEMA.items()))}, loose {UNRESOLVED_WORDS_TYPE}"
    partial_scores = (
        select_texts(docs).select("doc_id", "text").mapInArrow(score_batches, schema)
    )
    staged = written(
        partial_scores.withColumn("row", monotonically_increasing_id()), long_rows=True
    )
    joined = resolve_words(staged.selectExpr("row", "inline(loose)"), words)
    incoming = "steps[int(before)][int(own)]"
    outgoing = "steps[int(own)][int(after)]"
    remaining_scores = joined.withColumn(
        "steps", expr(literal(log_probs.tolist()))
    ).selectExpr(
        "row",
        "bigint(n IS NOT NULL) AS known",
        "base",
        f"if(before IS NULL, 0, {incoming}) + {outgoing} + coalesce(gain, 0) AS score",
    )
    sums = (
        staged.drop("loose")
        .unionByName(remaining_scores, allowMissingColumns=True)
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in _PARTIAL_SCORE_SCHEMA))
    )
    n_docs = int(model.pairs[BOUNDARY].sum())
    n_train = int(model.pairs.sum())
    vocab_size = int(model.types.sum()) + (n_docs > 0)
    return sums.selectExpr(
        "doc_id",
        "n_tokens",
        f"known + {int(n_docs > 0)} AS n_known",
        f"{n_train}L AS train_tokens",
        f"base + log10({n_docs + 1}) - n_tokens * log10({n_train + vocab_size + 1}) AS base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def _count_bigrams(
    texts: DataFrame, lexicon: Lexicon, words: DataFrame, grid: WordGrid
) -> DataFrame:
    """Count bigrams into tiles: map-side if the lexicon resolves them, otherwise after joins."""

    def flush(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return grid.tallies(*concat_and_clear(buffer))

    def is_full(buffer: list[np.ndarray]) -> bool:
        return sum(pairs.shape[1] for pairs in buffer) >= BIGRAM_BATCH_SIZE

    def scan_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        empty_batch = flush([np.zeros((2, 0), np.int64)])
        for batch, is_last in _with_last_flag(batches):
            tokens = lexicon.read(batch["text"])
            null_cols = [
                pa.nulls(len(batch), column.type) for column in empty_batch.columns
            ]
            yield pa.record_batch(
                [*null_cols, tokens.loose], [*empty_batch.column_names, "loose"]
            )
            buffer.append(
                np.stack([tokens.values[:-1], tokens.values[1:]])[:, tokens.settled]
            )
            if is_last or is_full(buffer):
                counts = flush(buffer)
                yield counts.append_column(
                    "loose", pa.nulls(len(counts), tokens.loose.type)
                )

    def count_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch, is_last in _with_last_flag(batches):
            for pair in map(batch.select, (["before", "own"], ["own", "after"])):
                buffer.append(
                    np.stack([column.to_numpy() for column in pair.drop_null().columns])
                )
            if is_last or is_full(buffer):
                yield flush(buffer)

    schema = f"{PACKED_COUNTS_SCHEMA}, loose {UNRESOLVED_WORDS_TYPE}"
    first_pass = written(texts.mapInArrow(scan_texts, schema), long_rows=True)
    joined = resolve_words(first_pass.selectExpr("inline(loose)"), words).select(
        "before", "own", "after"
    )
    map_side = first_pass.filter("address IS NOT NULL").drop("loose")
    tiles = store_tiles(
        map_side.union(joined.mapInArrow(count_joined, PACKED_COUNTS_SCHEMA)), grid
    )
    release(first_pass)
    return tiles


def _with_last_flag(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Yield ``(batch, is_last)`` for each batch."""
    batches = iter(batches)
    batch = next(batches, None)
    while batch is not None:
        next_batch = next(batches, None)
        yield batch, next_batch is None
        batch = next_batch
