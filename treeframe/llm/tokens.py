"""Batch tokenization, with tokens stored as offsets into a shared byte buffer."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from treeframe.llm.arrays import to_python_objects, offsets_to_segment_ids

# Byte class lookup tables. A token is a run of bytes of the same class; class 0 is skipped.
# All non-ASCII bytes are treated as letters.
WORDS = bytes(chr(byte) not in string.whitespace for byte in range(256))
LETTER_RUNS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
LETTER_AND_SYMBOL_RUNS = bytes(
    word + letter for word, letter in zip(WORDS, LETTER_RUNS)
)


class Terms(NamedTuple):
    """Dictionary-encoded tokens. Token ``i`` is ``distinct[codes[i]]``; ``offsets`` delimits texts."""

    codes: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each token."""
        return offsets_to_segment_ids(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash for each token that is stable across batches."""
        return hash_strings(self.distinct)[self.codes]


class Tokens(NamedTuple):
    """Token ``i`` is ``data[starts[i]:ends[i]]``; text ``j`` starts at token ``offsets[j]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def terms(self) -> Terms:
        """Dictionary-encode the tokens, assigning one code per distinct byte sequence."""
        encoded = self.texts(np.arange(len(self.starts))).dictionary_encode()
        return Terms(encoded.indices.to_numpy(), encoded.dictionary, self.offsets)

    def texts(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the tokens at the given indices."""
        bounds = np.zeros(2 * len(self.starts) + 1, np.int32)
        bounds[1::2], bounds[2::2] = self.starts, self.ends
        gaps_and_tokens = binary_array(self.data, bounds)
        return gaps_and_tokens.take(2 * indices + 1)

    def passages(self, first: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Return the original bytes of each token span, including separators between tokens."""
        data = self.data
        starts = self.starts[first]
        ends = self.ends[first + sizes - 1]
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def split_runs(texts: pa.Array, byte_classes: bytes = WORDS) -> Tokens:
    """Split texts into runs of the same byte class. By default, split on ASCII whitespace."""
    data, bounds = flatten_binary_array(texts)
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary).astype(np.int32)
    token_runs = np.flatnonzero(classes[run_bounds[:-1]])
    starts = run_bounds[token_runs]
    return Tokens(
        data, starts, run_bounds[token_runs + 1], np.searchsorted(starts, bounds)
    )


def flatten_binary_array(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    if len(values) == 0:
        return b"", np.zeros(1, np.int64)
    large_array = values.cast(pa.large_binary())
    _, offsets, data = large_array.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(large_array) + 1, 8 * large_array.offset
    )
    return bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]


def binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string."""
    hashes = map(xxhash.xxh64_intdigest, to_python_objects(values.cast(pa.binary())))
    return np.fromiter(hashes, np.uint64, len(values))
