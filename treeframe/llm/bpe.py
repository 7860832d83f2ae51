"""Byte-level BPE encoding and decoding of documents using a tokenization automaton."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from treeframe.llm.arrays import flat, to_list_array, to_python_objects
from treeframe.llm.automaton import TokenAutomaton
from treeframe.llm.documents import select_texts
from treeframe.llm.tokenizer import PreTokenizer, TokenizerFile, token_bytes, token_text
from treeframe.llm.tokens import flatten_binary_array

ID_BYTES = 4
# Limits for the per-task LRU cache of pre-token ids: entry count and pre-token length.
MAX_CACHED_WORDS = 200_000
MAX_CACHED_WORD_BYTES = 64


class BpeCodec:
    """A BPE codec, compiled once and shipped to tasks so they never read the tokenizer file.

    ``labels`` holds the bytes of each token id. ``match_specials=False`` disables special tokens.
    """

    def __init__(self, tokenizer_path: str, match_specials: bool = True) -> None:
        tokenizer = TokenizerFile.load(tokenizer_path)
        if not match_specials:
            tokenizer = tokenizer._replace(specials={})
        merges = [
            (token_bytes(left), token_bytes(right)) for left, right in tokenizer.merges
        ]
        self.automaton = TokenAutomaton.compile(merges)
        self.id_of_arc = [
            tokenizer.vocabulary[token_text(tok)] for tok in self.automaton.labels
        ]
        self._split = PreTokenizer(tokenizer.specials)
        self._specials = {
            text.encode(): token_id for text, token_id in tokenizer.specials.items()
        }
        label_by_id = dict(zip(self.id_of_arc, self.automaton.labels))
        label_by_id |= {
            token_id: special for special, token_id in self._specials.items()
        }
        # All unknown ids map to the trailing empty label.
        labels = [
            label_by_id.get(token_id, b"") for token_id in range(max(label_by_id) + 2)
        ]
        self.labels = pa.array(labels, pa.large_binary())

    def encode(self, text: Column) -> Column:
        """Encode text as token ids by following each pre-token's path through the automaton."""

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encoded(batches)

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text by concatenating their arc labels."""
        labels = self.labels

        @arrow_udf("string")
        def decode(sequences: pa.Array) -> pa.Array:
            return _decode_sequences(sequences, labels)

        return decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""

        @arrow_udf("struct<ids: array<int>, decoded: string>")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encoded(batches):
                decoded = _decode_sequences(ids, self.labels)
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return round_trip(text)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of texts from within a task. See `encode`."""
        return next(self._encoded(iter([texts])))

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_ids = lru_cache(MAX_CACHED_WORDS)(self._packed_ids)
        for texts in batches:
            words = self._split(texts)
            packed = [
                (
                    cached_ids(word)
                    if len(word) <= MAX_CACHED_WORD_BYTES
                    else self._packed_ids(word)
                )
                for word in to_python_objects(words.distinct)
            ]
            data, bounds = flatten_binary_array(
                pa.array(packed, pa.large_binary()).take(words.codes)
            )
            yield to_list_array(
                np.frombuffer(data, np.int32), bounds[words.offsets] // ID_BYTES
            )

    def _packed_ids(self, word: bytes) -> bytes:
        if word in self._specials:
            return array("i", [self._specials[word]]).tobytes()
        return array(
            "i", [self.id_of_arc[arc] for arc in self.automaton.path(word)]
        ).tobytes()


def encode_documents(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, in input order and without a shuffle.

    No BOS or EOS token is added, special strings within a text become their own tokens, and
    nothing is truncated. Null or empty text has no ids. Duplicate rows and rows with a null id
    each get a result, other columns are ignored, and empty input returns no rows.
    """
    return select_texts(docs).select("doc_id", codec.encode(col("text")).alias("ids"))


def decode_documents(encoded: DataFrame, codec: BpeCodec) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for every row.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    return encoded.select("doc_id", "ids", codec.decode(col("ids")).alias("text"))


def _decode_sequences(sequences: pa.Array, labels: pa.Array) -> pa.Array:
    ids, offsets = flat(sequences)
    ids = np.where((ids >= 0) & (ids < len(labels)), ids, len(labels) - 1)
    data, byte_offsets = flatten_binary_array(labels.take(ids.astype(np.int32)))
    bounds = byte_offsets[offsets]
    texts = [
        data[start:end].decode(errors="replace")
        for start, end in zip(bounds, bounds[1:])
    ]
    return pa.array(texts, pa.string())
