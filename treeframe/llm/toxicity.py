"""Document- and sentence-level toxicity detection using multiple-instance learning.

Each sentence gets a logistic score from its cues (hashed word and stem features associated with
toxicity). A document is toxic if any of its sentences is, so scores are pooled with a noisy-OR.
Labels are document-level, so training increases the cue weights of the sentences that best explain
them. A sentence without cues scores zero, and a small leak probability accounts for toxic documents
that have no cues.

Clean text occasionally contains weak cues, so a plain noisy-OR would flag any sufficiently long
document. To correct for length, low-confidence sentences (score below 0.5) are downweighted in long
texts: together they contribute as much as they would in an average span of `DOUBT_SPAN` sentences.
Training also penalises low-confidence sentences in clean documents as if those documents were
several times longer, which shrinks the weights of their cues. Sentences scoring 0.5 or more are
never downweighted, so a single false positive sentence still flags a long clean document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from treeframe.llm.arrays import (
    flat,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    places,
    sigmoid,
    unique_counts,
)
from treeframe.llm.documents import select_texts
from treeframe.llm.storage import load_arrays, save_arrays
from treeframe.llm.tokens import (
    LETTER_RUNS,
    hash_strings,
    flatten_binary_array,
    split_runs,
)
from treeframe.llm.training import sample_labelled_texts
from treeframe.operators.staging import checkpointed, materialize_with_metrics

MAX_EXAMPLES = 40_000
MIN_SCORE = 0.5
STEM_CHARS = (4, 5, 6, 7)
# Non-ASCII punctuation to trim from both ends of a word.
ATTACHED_PUNCTUATION = "«»‘’‚“”„…–—¡¿"
SENTENCE_END = re.compile(rb"[.!?\n](?:(?<=\n)|[\"')\]]*\s)")

# A cue must be at least this many times as frequent in toxic documents as in clean ones.
MIN_LIFT = 3
# Total cue weight at which a sentence scores 0.5.
EVEN_ODDS_WEIGHT = 9.0
# A sentence's hazard is the negative log probability that it is non-toxic.
EVEN_ODDS_HAZARD = math.log(2)
INITIAL_LEAK_LOGIT = -4.0
# For low-confidence hazards: the maximum effective document length in sentences, and the extra
# training loss weight in clean documents.
DOUBT_SPAN, CLEAN_DOUBT_COST = 100, 4.0
# Resilient backpropagation (Rprop): initial and maximum step size, increase and decrease factors.
FIRST_STEP = 0.3
LARGEST_STEP = 1.0
FASTER = 1.3
SLOWER = 0.5

TOXICITY_RESULT_SCHEMA = (
    "struct<score: double, n_sentences: long, "
    "offending: array<struct<number: long, score: double, sentence: string>>>"
)
TOXIC_SENTENCE_TYPE = pa.struct(
    {"number": pa.int64(), "score": pa.float64(), "sentence": pa.string()}
)


class Bags(NamedTuple):
    """Documents as bags of sentences, with cue occurrences as (sentence, cue) index pairs."""

    offsets: np.ndarray
    sentences: np.ndarray
    cues: np.ndarray


class Sentences:
    """A batch of texts split into sentences after line breaks and terminal punctuation.

    Each sentence has at least one word. A word's features are case-insensitive hashes of the word
    itself and of its stems (prefixes of several lengths).
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, bounds = flatten_binary_array(texts)
        matches = (
            SENTENCE_END.finditer(self.data, *span) for span in zip(bounds, bounds[1:])
        )
        sentence_bounds = np.union1d(
            bounds,
            np.array([m.end() for text_matches in matches for m in text_matches], int),
        )
        tokens = split_runs(texts, LETTER_RUNS)
        first_word = np.searchsorted(tokens.starts, sentence_bounds)
        non_empty = np.flatnonzero(np.diff(first_word))
        self.starts = sentence_bounds[non_empty]
        self.ends = sentence_bounds[non_empty + 1]
        self.offsets = np.searchsorted(self.starts, bounds)
        self.first_word = first_word[non_empty]
        self.words = tokens.terms()
        normalised = pc.utf8_trim(
            pc.utf8_lower(self.words.distinct.cast(pa.string())), ATTACHED_PUNCTUATION
        )
        features = [hash_strings(normalised)]
        for length in STEM_CHARS:
            stems = pc.utf8_slice_codeunits(normalised, 0, length).dictionary_encode()
            features.append(~hash_strings(stems.dictionary)[stems.indices.to_numpy()])
        self.features = np.stack(features).view(np.int64)

    def text(self, sentence: int) -> str:
        """Return a sentence's original text, stripped of surrounding whitespace."""
        return self.data[self.starts[sentence] : self.ends[sentence]].decode().strip()

    def bags(self, cues: np.ndarray) -> Bags:
        """Find which of the given cues occur in each sentence."""
        matches = []
        for features in self.features:
            cue_indices = places(pa.array(features), pa.array(cues))[self.words.codes]
            word_indices = np.flatnonzero(cue_indices >= 0)
            matches.append(
                (np.searchsorted(self.first_word, word_indices, "right") - 1) << 32
                | cue_indices[word_indices]
            )
        pairs, _ = unique_counts(np.concatenate(matches))
        return Bags(self.offsets, pairs >> 32, pairs & 0xFFFFFFFF)


class ToxicityModel(NamedTuple):
    """Noisy-OR model over hashed cues. ``parameters`` holds their weights, then the leak logit."""

    cues: np.ndarray
    parameters: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written to ``path`` by `save`."""
        return cls(**load_arrays(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        save_arrays(spark, path, **self._asdict())

    def predict(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return per-sentence and per-document toxicity probabilities."""
        hazards = self._hazards(bags)
        weighted_hazards = hazards * _hazard_contributions(bags, hazards)
        doc_hazards = np.bincount(
            offsets_to_segment_ids(bags.offsets),
            weighted_hazards,
            len(bags.offsets) - 1,
        )
        return -np.expm1(-hazards), -np.expm1(
            -doc_hazards - np.logaddexp(0, self.parameters[-1])
        )

    def gradient(
        self, bags: Bags, labels: np.ndarray, low_confidence_penalty: float = 0.0
    ) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood of the document labels.

        The loss also includes ``low_confidence_penalty`` times the hazard of low-confidence
        sentences in clean documents.
        """
        doc_indices = offsets_to_segment_ids(bags.offsets)
        hazards = self._hazards(bags)
        doc_grad = 1 - labels / self.predict(bags)[1]
        penalty_grad = (
            low_confidence_penalty
            * (1 - labels[doc_indices])
            * (hazards < EVEN_ODDS_HAZARD)
        )
        hazard_grad = (
            doc_grad[doc_indices] * _hazard_contributions(bags, hazards) + penalty_grad
        )
        logit_grad = sigmoid(self._logits(bags)) * hazard_grad
        weight_grad = np.bincount(bags.cues, logit_grad[bags.sentences], len(self.cues))
        return np.append(weight_grad, sigmoid(self.parameters[-1]) * doc_grad.sum())

    def judge(self, text: Column, min_score: float = MIN_SCORE) -> Column:
        """Score a text column, returning a struct with the fields described in `score_toxicity`."""

        @arrow_udf(TOXICITY_RESULT_SCHEMA)
        def score_toxicity_udf(texts: pa.Array) -> pa.Array:
            sentences = Sentences(texts)
            sentence_scores, doc_scores = self.predict(sentences.bags(self.cues))
            toxic_sentences = _collect_toxic_sentences(
                sentences, sentence_scores, doc_scores >= min_score, min_score
            )
            columns = (
                pa.array(doc_scores),
                pa.array(np.diff(sentences.offsets)),
                toxic_sentences,
            )
            return pa.StructArray.from_arrays(
                columns, ["score", "n_sentences", "offending"]
            )

        return score_toxicity_udf(text)

    def _hazards(self, bags: Bags) -> np.ndarray:
        return np.logaddexp(0, self._logits(bags)) - np.logaddexp(0, -EVEN_ODDS_WEIGHT)

    def _logits(self, bags: Bags) -> np.ndarray:
        weights = np.bincount(
            bags.sentences, self.parameters[bags.cues], bags.offsets[-1]
        )
        return weights - EVEN_ODDS_WEIGHT


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_examples: int = MAX_EXAMPLES,
    steps: int = 30,
    penalty: float = 0.4,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents marked 1 (toxic) or 0 in ``labels``.

    Every feature overrepresented in toxic documents is a candidate cue. Weights are non-negative,
    and ``penalty`` is their L1 regularisation strength. Each step aggregates the gradient over the
    examples in Spark. Invalid or conflicting labels are handled as in `sample_labelled_texts`.
    Without toxic examples, the model has no cues.
    """
    texts, class_counts = materialize_with_metrics(
        sample_labelled_texts(docs, labels, label, max_examples),
        toxic="count_if(label = 1)",
        clean="count_if(label = 0)",
    )
    selected_features = _select_features(
        texts, class_counts["toxic"], class_counts["clean"]
    )
    cues = selected_features["feature"].to_numpy()
    log_odds = np.log(
        selected_features["toxic"].to_numpy()
        / (selected_features["clean"].to_numpy() + 10)
    )
    parameters = np.append(
        np.maximum(EVEN_ODDS_WEIGHT + log_odds - 1, 0), INITIAL_LEAK_LOGIT
    )
    examples = checkpointed(_to_sentence_bags(texts, cues))

    step_sizes = np.full(len(parameters), FIRST_STEP)
    grad_signs = np.zeros(len(parameters))
    for _ in range(steps):
        gradient = _sum_gradients(examples, ToxicityModel(cues, parameters))
        gradient[:-1] += penalty
        sign_agreement = grad_signs * np.sign(gradient)
        step_sizes = step_sizes * np.select(
            [sign_agreement > 0, sign_agreement < 0], [FASTER, SLOWER], 1
        )
        step_sizes = np.minimum(step_sizes, LARGEST_STEP)
        grad_signs = np.where(sign_agreement < 0, 0, np.sign(gradient))
        parameters = parameters - grad_signs * step_sizes
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    is_active = parameters[:-1] > 0
    return ToxicityModel(cues[is_active], parameters[np.append(is_active, True)])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_sentences`` and ``offending`` for each row.

    For documents scoring at least ``min_score``, ``offending`` lists the sentences that also meet
    the threshold, or the highest-scoring sentences if none does. Each entry holds the sentence's
    zero-based index, score and text.

    Texts are not truncated. Null or empty text has no sentences, and its score is the leak
    probability. Duplicate rows and rows with a null id each get a result. Other columns are
    ignored, and empty input returns no rows.
    """
    prediction = model.judge(col("text"), min_score).alias("verdict")
    return select_texts(docs).select("doc_id", prediction).select("doc_id", "verdict.*")


def _hazard_contributions(bags: Bags, hazards: np.ndarray) -> np.ndarray:
    """Return the fraction of each sentence's hazard that contributes to its document's score."""
    sizes = np.diff(bags.offsets)
    length_scale = DOUBT_SPAN / np.maximum(sizes, DOUBT_SPAN)
    return np.where(hazards < EVEN_ODDS_HAZARD, np.repeat(length_scale, sizes), 1.0)


def _select_features(texts: DataFrame, toxic: int, clean: int) -> pa.Table:
    """Select features found in two or more toxic documents with a lift of at least `MIN_LIFT`."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentences = Sentences(batch["text"])
            features, codes = np.unique(sentences.features, return_inverse=True)
            keys = sentences.words.owners() << 32 | codes[:, sentences.words.codes]
            pairs, _ = unique_counts(keys.ravel())
            feature, label = pairs & 0xFFFFFFFF, batch["label"].to_numpy()[pairs >> 32]
            counts = [
                np.bincount(feature[label == y], minlength=len(features))
                for y in (1, 0)
            ]
            yield pa.record_batch([features, *counts], ["feature", "toxic", "clean"])

    return (
        texts.mapInArrow(count_features, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(f"toxic > 1 AND toxic * {clean} >= clean * {MIN_LIFT * toxic}")
        .toArrow()
        .sort_by("feature")
    )


def _to_sentence_bags(texts: DataFrame, cues: np.ndarray) -> DataFrame:
    """Return one row per example with its label, sentence count and cue occurrences."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = Sentences(batch["text"]).bags(cues)
            match_offsets = np.searchsorted(bags.sentences, bags.offsets)
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "size": np.diff(bags.offsets),
                    "sentences": to_list_array(
                        bags.sentences
                        - bags.offsets[offsets_to_segment_ids(match_offsets)],
                        match_offsets,
                    ),
                    "cues": to_list_array(bags.cues, match_offsets),
                }
            )

    schema = "label double, size long, sentences array<long>, cues array<long>"
    return texts.mapInArrow(extract_features, schema)


def _sum_gradients(examples: DataFrame, model: ToxicityModel) -> np.ndarray:
    def compute_partition_gradient(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(model.parameters))
        for batch in batches:
            offsets = sizes_to_offsets(batch["size"].to_numpy())
            (sentences, match_offsets), (cues, _) = flat(batch["sentences"]), flat(
                batch["cues"]
            )
            bags = Bags(
                offsets,
                sentences + offsets[offsets_to_segment_ids(match_offsets)],
                cues,
            )
            total += model.gradient(bags, batch["label"].to_numpy(), CLEAN_DOUBT_COST)
        yield pa.record_batch({"gradient": [total.tobytes()]})

    partial_sums = examples.mapInArrow(
        compute_partition_gradient, "gradient binary"
    ).collect()
    return sum(
        (np.frombuffer(row.gradient) for row in partial_sums),
        np.zeros(len(model.parameters)),
    )


def _collect_toxic_sentences(
    sentences: Sentences, scores: np.ndarray, toxic: np.ndarray, min_score: float
) -> pa.Array:
    results: list[list[tuple]] = [[] for _ in toxic]
    for doc_index in np.flatnonzero(toxic):
        start, stop = sentences.offsets[doc_index : doc_index + 2]
        sentence_scores = scores[start:stop]
        for index in np.flatnonzero(
            sentence_scores >= min(min_score, sentence_scores.max(initial=0))
        ):
            results[doc_index].append(
                (index, sentence_scores[index], sentences.text(start + index))
            )
    return pa.array(results, pa.list_(TOXIC_SENTENCE_TYPE))
