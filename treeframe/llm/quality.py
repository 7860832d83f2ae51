"""A quality classifier: logistic regression on hashed word n-grams.

It is trained with FTRL-Proximal (McMahan et al. 2013). Each shard of the training data runs online
updates in its own task, and the shard states are averaged after each epoch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, spark_partition_id

from treeframe.llm.arrays import (
    flat,
    gram_hashes,
    to_list_array,
    sizes_to_offsets,
    sigmoid,
    unique_counts,
)
from treeframe.llm.documents import select_texts, sanitized_text
from treeframe.llm.storage import load_arrays, save_arrays
from treeframe.llm.tokens import LETTER_AND_SYMBOL_RUNS, Terms, split_runs
from treeframe.llm.training import SHARDS, sample_labelled_texts
from treeframe.operators.staging import checkpointed

MAX_EXAMPLES = 20_000
MIN_SCORE = 0.3

# Three feature indices are reserved rather than hashed: the intercept, the repeated n-gram count,
# and the count of words repeated at a short lag. The counts detect repetition in any vocabulary.
INTERCEPT, REPEATS, ECHOES, RESERVED = range(4)
REPEAT_LAGS = (1, 2)


class NgramFeatures(NamedTuple):
    """Hashes n-grams of 1 to ``longest`` words into ``2 ** bits`` features.

    A run of punctuation counts as a word. Each feature value is the square root of its relative
    frequency among the text's n-grams, so long and short texts have similar vector norms.
    """

    longest: int = 2
    bits: int = 18

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse vectors in COO format: ascending text indices, feature indices, values."""
        words = split_runs(texts, LETTER_AND_SYMBOL_RUNS).terms()
        hashes, word_rows = words.hashes(), words.owners()
        base_keys = np.arange(len(texts)) << self.bits
        keys = [base_keys | reserved for reserved in range(RESERVED)]
        for length in range(1, self.longest + 1):
            ngrams = (gram_hashes(hashes, length) >> np.uint64(64 - self.bits)).view(
                np.int64
            )
            ngram_rows = word_rows[: len(ngrams)]
            ngram_keys = ngram_rows << self.bits | np.maximum(ngrams, RESERVED)
            keys.append(ngram_keys[ngram_rows == word_rows[length - 1 :]])
        unique_keys, counts = unique_counts(np.concatenate(keys))
        rows = unique_keys >> self.bits
        indices = unique_keys & (2**self.bits - 1)
        totals = np.bincount(rows, counts) - RESERVED
        counts[indices == REPEATS] = totals - (np.bincount(rows) - RESERVED)
        counts[indices == ECHOES] = sum(
            _count_repeated_words(words, lag) for lag in REPEAT_LAGS
        )
        values = np.sqrt(counts / np.maximum(totals, 1)[rows], dtype=np.float32)
        values[indices == INTERCEPT] = 1
        return rows, indices, values


class Ftrl(NamedTuple):
    """Learning rate (``alpha``, ``beta``) and regularisation parameters for FTRL-Proximal."""

    alpha: float = 20.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute regularised weights from accumulated gradients ``z`` and their squares ``n``."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, at: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` (rows ``z`` and ``n``) in place from one example with indices ``at``."""
        z, n = state[0, at], state[1, at]
        weights = self.weights(z, n)
        gradient = (sigmoid(weights @ values) - label) * values
        updated_n = n + gradient**2
        state[0, at] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, at] = updated_n


class QualityModel(NamedTuple):
    """A logistic regression model with one weight per feature."""

    features: NgramFeatures
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written to ``path`` by `save`."""
        arrays = load_arrays(spark, path)
        return cls(NgramFeatures(*arrays["features"].tolist()), arrays["weights"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        save_arrays(spark, path, **self._asdict())

    def score(self, text: Column) -> Column:
        """Return the probability of high quality: the sigmoid of a sparse dot product."""

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            rows, indices, values = self.features(texts)
            return pa.array(sigmoid(np.bincount(rows, self.weights[indices] * values)))

        return predict_quality(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = MAX_EXAMPLES,
    epochs: int = 8,
    shards: int = SHARDS,
    features: NgramFeatures = NgramFeatures(),
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train on at most ``max_examples`` documents that ``labels`` marks as 1 (high quality) or 0.

    Only the text is used as input. Invalid labels are handled as in `sample_labelled_texts`. With
    no training examples, the model scores every text 0.5.
    """

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, indices, values = features(batch["text"])
            offsets = sizes_to_offsets(np.bincount(rows))
            columns = to_list_array(indices.astype(np.int32), offsets), to_list_array(
                values, offsets
            )
            yield pa.record_batch([batch["label"], *columns], ["label", "at", "values"])

    texts = sample_labelled_texts(docs, labels, label, max_examples, shards)
    examples = checkpointed(
        texts.mapInArrow(vectorise, "label double, at array<int>, values array<float>")
    )
    state = np.zeros((2, 2**features.bits), np.float32)
    for _ in range(epochs):
        state = _train_epoch(examples, optimizer, state)
    return QualityModel(features, optimizer.weights(*state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for every row, including duplicates and null ids.

    Texts are not truncated. A null or empty text is scored by the intercept alone. Other columns
    are ignored, and empty input returns no rows.
    """
    return select_texts(docs).select("doc_id", model.score(col("text")).alias("score"))


def keep_good(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows that `score_quality` scores at least ``min_score``, preserving all columns."""
    return docs.filter(model.score(sanitized_text()) >= min_score)


def _count_repeated_words(words: Terms, lag: int) -> np.ndarray:
    """Count the words in each text that equal the word ``lag`` positions earlier."""
    matches = np.flatnonzero(words.codes[lag:] == words.codes[:-lag])
    rows = np.searchsorted(words.offsets, matches, "right") - 1
    return np.bincount(
        rows[matches + lag < words.offsets[rows + 1]], None, len(words.offsets) - 1
    )


def _train_epoch(examples: DataFrame, optimizer: Ftrl, start: np.ndarray) -> np.ndarray:
    """Train each shard for one epoch from ``start`` and collect the weighted average state."""
    dtype = start.dtype

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, n_examples = start.copy(), 0
        for batch in batches:
            (indices, offsets), (values, _) = flat(batch["at"]), flat(batch["values"])
            for label, begin, end in zip(
                batch["label"].to_numpy(), offsets, offsets[1:]
            ):
                optimizer.update(state, indices[begin:end], values[begin:end], label)
            n_examples += len(batch)
        if n_examples:
            yield pa.record_batch({"state": [state.tobytes()], "seen": [n_examples]})

    def average_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = [row for batch in batches for row in batch.to_pylist()]
        if total := sum(row["seen"] for row in results):
            states = (
                np.frombuffer(row["state"], dtype) * (row["seen"] / total)
                for row in results
            )
            yield pa.record_batch({"state": [sum(states).tobytes()]})

    # Sum in shard order so that floating-point rounding is deterministic.
    averaged = (
        examples.mapInArrow(train_shard, "state binary, seen long")
        .withColumn("shard", spark_partition_id())
        .repartition(1)
        .sortWithinPartitions("shard")
        .mapInArrow(average_states, "state binary")
        .collect()
    )
    return (
        np.frombuffer(averaged[0].state, dtype).reshape(start.shape)
        if averaged
        else start
    )
