"""Encode texts as sequences of word values from a vocabulary of any size.

A bounded set of the most frequent words is looked up map-side. Each occurrence of any other word is
*unresolved*: it is emitted as a row with its neighbours and gets its value through joins. As a
result, no text is shuffled, the joins have no hot keys, and per-task memory does not grow with the
corpus.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from treeframe.llm.arrays import to_list_array, to_python_objects, places
from treeframe.llm.exchange import BOUNDARY
from treeframe.llm.tokens import Terms, split_runs

SUFFIX_BYTES = 3
# ``before`` is null if the previous word is also unresolved; its ``next_term`` holds this word.
UNRESOLVED_WORDS_TYPE = "array<struct<term: binary, before: long, own: long, after: long, next_term: binary>>"


class WordSequence(NamedTuple):
    """A batch's word values in order, with a boundary marker before and after each text.

    The bigrams of text i begin at ``starts[i]``, and ``settled`` marks those with both words
    resolved. ``found`` is each word's index among the frequent terms, or -1. ``loose`` lists the
    unresolved words of each text.
    """

    values: np.ndarray
    found: np.ndarray
    starts: np.ndarray
    settled: np.ndarray
    loose: pa.ListArray


class Lexicon(NamedTuple):
    """Lookup from frequent ``terms`` to ``values``, with a suffix fallback for other words."""

    terms: pa.Array
    values: np.ndarray
    of_ending: np.ndarray

    @classmethod
    def of(cls, top_terms: pa.Table, suffix_values: np.ndarray) -> Lexicon:
        """Build a lexicon from a table with ``term`` and ``value`` columns."""
        return cls(
            top_terms["term"].combine_chunks(),
            top_terms["value"].to_numpy(),
            suffix_values,
        )

    def read(self, texts: pa.Array) -> WordSequence:
        """Encode the texts, using suffix values as placeholders for unresolved words."""
        words = lower_words(texts)
        term_idx = np.append(places(words.distinct, self.terms), -1)
        values = np.append(self.values, BOUNDARY)[term_idx].astype(np.int64)
        is_rare = term_idx < 0
        is_rare[-1] = False
        suffixes = pc.binary_slice(
            words.distinct.filter(is_rare[:-1]), -SUFFIX_BYTES, 2**31 - 1
        )
        checksums = np.fromiter(map(zlib.crc32, to_python_objects(suffixes)), np.int64)
        values[is_rare] = self.of_ending[checksums % len(self.of_ending)]

        codes = np.insert(words.codes, words.offsets, len(words.distinct))
        values = values[codes]
        is_unresolved = is_rare[codes]
        idx = np.flatnonzero(is_unresolved)
        starts = words.offsets + np.arange(len(words.offsets))
        fields = {
            "term": words.distinct.take(codes[idx]),
            "before": pa.array(values[idx - 1], mask=is_unresolved[idx - 1]),
            "own": pa.array(values[idx]),
            "after": pa.array(values[idx + 1]),
            "next_term": words.distinct.take(
                pa.array(codes[idx + 1], mask=~is_unresolved[idx + 1])
            ),
        }
        rows = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        is_resolved_bigram = ~(is_unresolved[:-1] | is_unresolved[1:])
        unresolved = to_list_array(rows, np.searchsorted(idx, starts))
        return WordSequence(
            values, term_idx[codes], starts, is_resolved_bigram, unresolved
        )


def resolve_words(unresolved: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join the vocabulary to resolve ``own`` and ``after`` and add its other columns."""
    next_values = vocabulary.selectExpr("term AS next_term", "value").hint("merge")
    with_next = (
        unresolved.filter("next_term IS NOT NULL")
        .join(next_values, "next_term", "left")
        .withColumn("after", coalesce("value", "after"))
    )
    rows = (
        unresolved.filter("next_term IS NULL")
        .unionByName(with_next.drop("value"))
        .drop("next_term")
    )
    joined = rows.join(vocabulary.hint("merge"), "term", "left")
    return joined.withColumn("own", coalesce("value", "own"))


def suffix_bucket(term: str, n_buckets: int) -> str:
    """Return a SQL expression for the hash bucket of a term's suffix."""
    return f"int(crc32(substring({term}, -{SUFFIX_BYTES})) % {n_buckets})"


def lower_words(texts: pa.Array) -> Terms:
    """Split the texts into words, lowercasing ASCII letters only."""
    return split_runs(pc.ascii_lower(texts)).terms()
