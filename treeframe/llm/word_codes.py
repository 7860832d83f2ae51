"""Encode words as short byte strings that can be split and compared without decoding.

This is a dense code (Brisaboa et al. 2003): a packed word is zero or more lead bytes followed by a
terminator byte. Codebook words get the shortest codes in order, and any other word is stored as a
space-terminated literal. Two words are therefore equal if and only if their encodings are. Unlike
general-purpose compression, the compression ratio is as good for short inputs as for long ones.
"""

from __future__ import annotations

from itertools import count, islice, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from treeframe.llm.tokens import Terms, Tokens, flatten_binary_array

# Bytes besides space that never occur in a word: other ASCII whitespace and invalid UTF-8 bytes.
CODE_TERMINATORS = bytes([*range(0x09, 0x0E), 0xC0, 0xC1, *range(0xF5, 0x100)])
LITERAL_TERMINATOR = b" "

_IS_TERMINATOR = bytes(
    byte in CODE_TERMINATORS + LITERAL_TERMINATOR for byte in range(256)
)
_LEAD_BYTES = bytes(byte for byte in range(256) if not _IS_TERMINATOR[byte])


class Codebook(NamedTuple):
    """Distinct valid UTF-8 ``words``, in descending order of frequency, and their ``codes``."""

    words: pa.Array
    codes: pa.Array

    @classmethod
    def of(cls, words: pa.Array) -> Codebook:
        """Assign codes in order of increasing length; three bytes cover a million words."""
        codes = (
            bytes(code)
            for size in count()
            for code in product(*[_LEAD_BYTES] * size, CODE_TERMINATORS)
        )
        return cls(
            words.cast(pa.binary()), pa.array(islice(codes, len(words)), pa.binary())
        )

    def pack(self, words: Terms) -> Tokens:
        """Encode each word, falling back to a literal if it is not in the codebook."""
        encoded = self.codes.take(pc.index_in(words.distinct, value_set=self.words))
        literals = pc.binary_join_element_wise(words.distinct, b"", LITERAL_TERMINATOR)
        data, offsets = flatten_binary_array(
            pc.coalesce(encoded, literals).take(words.codes)
        )
        return Tokens(data, offsets[:-1], offsets[1:], words.offsets)


def split_packed(data: bytes) -> Tokens:
    """Split packed words into tokens after each terminator byte."""
    ends = np.flatnonzero(np.frombuffer(data.translate(_IS_TERMINATOR), bool)) + 1
    offsets = np.append(0, ends).astype(np.int32)
    return Tokens(data, offsets[:-1], offsets[1:], np.array([0, len(ends)]))
