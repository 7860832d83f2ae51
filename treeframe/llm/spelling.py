"""Tokenizers whose tokens reproduce a text byte for byte, so two tokenizations can be aligned."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from treeframe.llm.arrays import (
    flat,
    to_list_array,
    to_python_objects,
    sizes_to_offsets,
    places,
)
from treeframe.llm.bpe import BpeCodec
from treeframe.llm.tokens import Terms, binary_array, flatten_binary_array

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
# Size limit for each task's cache of token ids by word.
MAX_CACHE_BYTES = 6 * 2**20

# Whether each byte value can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class WordTokenizer(NamedTuple):
    """The bytes of each token id, and a function that encodes space-prefixed words as ids."""

    spellings: pa.Array
    encode: Callable[[pa.Array], pa.ListArray]

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        """Load a byte-level BPE tokenizer from a ``.json`` file, otherwise a SentencePiece model.

        The tables are serialized with the tasks, so executors never read the file. Special tokens
        are treated as ordinary text.
        """
        if path.endswith(".json"):
            codec = BpeCodec(path, match_specials=False)
            return cls(codec.labels, codec.encode_batch)
        model = SentencePieceProcessor(model_file=path)
        token_bytes = [
            _piece_bytes(model, token_id) for token_id in range(model.get_piece_size())
        ]
        if any(re.search(b"[^ ] ", piece) for piece in token_bytes):
            raise ValueError(f"{path} has pieces that span several words")

        def encode(words: pa.Array) -> pa.ListArray:
            # SentencePiece adds the leading space itself.
            ids = model.encode(
                [word[1:].decode() for word in to_python_objects(words)], num_threads=1
            )
            sizes = np.fromiter(map(len, ids), np.int64)
            return to_list_array(
                np.fromiter(chain.from_iterable(ids), np.int32), sizes_to_offsets(sizes)
            )

        return cls(pa.array(token_bytes, pa.large_binary()), encode)


class EncodedTexts(NamedTuple):
    """Flat token ``ids``, per-text ``offsets``, and token ``ends`` as batch-wide byte offsets."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray

    def only(self, text_mask: np.ndarray) -> EncodedTexts:
        """Drop the tokens of texts where ``text_mask`` is false."""
        sizes = np.diff(self.offsets)
        token_mask = np.repeat(text_mask, sizes)
        lengths = np.diff(self.ends, prepend=0)[token_mask]
        return EncodedTexts(
            self.ids[token_mask],
            sizes_to_offsets(sizes * text_mask),
            np.cumsum(lengths),
        )


class JointEncoder:
    """Prefixes texts with a space and encodes them with each tokenizer, once per distinct word."""

    def __init__(self, tokenizers: Sequence[WordTokenizer]) -> None:
        self.spellers = tokenizers
        empty_ids = [pa.array([], pa.list_(pa.int32())) for _ in tokenizers]
        self.known = [pa.array([], pa.binary()), *empty_ids]

    def __call__(self, texts: pa.Array) -> list[EncodedTexts]:
        """Encode with each tokenizer. Texts that are empty or fail any round trip get no tokens."""
        data, bounds = flatten_binary_array(texts)
        non_empty = np.diff(bounds) > 0
        prefixed = np.insert(
            np.frombuffer(data, np.uint8), bounds[:-1][non_empty], ord(" ")
        )
        bounds = bounds + sizes_to_offsets(non_empty)
        words = _split_words(prefixed, bounds)
        expected = binary_array(prefixed.tobytes(), bounds)
        encodings, lossless = [], np.ones(len(texts), bool)
        for tokenizer, ids_by_word in zip(self.spellers, self._ids_of(words.distinct)):
            ids, offsets = flat(ids_by_word.take(words.codes))
            offsets = offsets[words.offsets]
            decoded, ends = flatten_binary_array(tokenizer.spellings.take(ids))
            matches = pc.equal(binary_array(decoded, ends[offsets]), expected)
            lossless &= matches.to_numpy(zero_copy_only=False)
            encodings.append(EncodedTexts(ids, offsets, ends[1:]))
        return (
            encodings
            if lossless.all()
            else [encoding.only(lossless) for encoding in encodings]
        )

    def _ids_of(self, words: pa.Array) -> list[pa.ListArray]:
        indices = places(words, self.known[0]).copy()
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self.known[0]) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        new_entries = [
            new_words,
            *(tokenizer.encode(new_words) for tokenizer in self.spellers),
        ]
        columns = [pa.concat_arrays(pair) for pair in zip(self.known, new_entries)]
        if sum(column.nbytes for column in columns) <= MAX_CACHE_BYTES:
            self.known = columns
        return [ids.take(indices) for ids in columns[1:]]


def _split_words(data: np.ndarray, bounds: np.ndarray) -> Terms:
    """Split texts before each isolated space, a token boundary for both tokenizer types."""
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (
        is_space[1:-1] & ~is_space[:-2] & ~_IS_WHITESPACE_LEAD_BYTE[data[2:]]
    )
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    encoded = binary_array(data.tobytes(), offsets).dictionary_encode()
    return Terms(
        encoded.indices.to_numpy(), encoded.dictionary, np.searchsorted(offsets, bounds)
    )


def _piece_bytes(model: SentencePieceProcessor, token_id: int) -> bytes:
    piece = model.id_to_piece(token_id)
    if model.is_byte(token_id):
        return bytes([int(piece.strip("<>"), 16)])
    return piece.replace(SPACE_MARKER, " ").encode()
