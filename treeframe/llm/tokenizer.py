"""Byte-level BPE tokenizer loading and pre-tokenization."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from treeframe.llm.tokens import Terms, binary_array, flatten_binary_array

# In a vocabulary file, these bytes map to themselves; the rest map to code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHARACTER_OF_BYTE = {byte: byte for byte in PRINTABLE_BYTES} | {
    byte: 0x100 + rank
    for rank, byte in enumerate(sorted({*range(0x100)} - {*PRINTABLE_BYTES}))
}
BYTE_OF_CHARACTER = {character: byte for byte, character in CHARACTER_OF_BYTE.items()}

UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)

# English contraction suffixes that the byte-level pre-tokenizer treats as single pre-tokens.
CONTRACTION = re.compile(r"'(?:s|t|re|ve|m|ll|d)")
UNCLASSIFIED, SPACE, LETTER, NUMBER, SYMBOL = range(5)
REPRESENTATIVE_CHARACTERS = {LETTER: "a", NUMBER: "1", SYMBOL: "!"}


class TokenizerFile(NamedTuple):
    """A tokenizer's vocabulary, merge rules in priority order, and special token ids."""

    vocabulary: dict[str, int]
    merges: list[tuple[str, str]]
    specials: dict[str, int]

    @classmethod
    def load(cls, path: str) -> TokenizerFile:
        """Load a ``tokenizers`` JSON file, rejecting settings that would change the token ids."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens") or []
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token.get(option)
                for token in added_tokens
                for option in UNSUPPORTED_TOKEN_OPTIONS
            )
            or any(
                chr(character) not in model["vocab"] for character in BYTE_OF_CHARACTER
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        return cls(
            model["vocab"],
            merges,
            {token["content"]: token["id"] for token in added_tokens},
        )


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def token_bytes(token: str) -> bytes:
    """Convert a vocabulary token to the raw bytes it represents."""
    return token.translate(BYTE_OF_CHARACTER).encode("latin-1")


def token_text(raw: bytes) -> str:
    """Convert raw bytes to their vocabulary representation. Inverse of `token_bytes`."""
    return raw.decode("latin-1").translate(CHARACTER_OF_BYTE)


class PreTokenizer:
    """Vectorized equivalent of the byte-level pre-tokenizer regex for a batch of texts.

    A pre-token is a special token, a contraction, or a run of letters, numbers, symbols or
    whitespace. When another run follows whitespace, the last whitespace character is split off: a
    space is prepended to the next run, and any other whitespace becomes its own pre-token.
    """

    def __init__(self, specials: Iterable[str]) -> None:
        longest_first = sorted(specials, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self.kinds = np.zeros(0, np.uint8)

    def __call__(self, texts: pa.Array) -> Terms:
        data, byte_bounds = flatten_binary_array(texts)
        is_lead_byte = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
        # Convert byte offsets to character offsets by subtracting the few UTF-8 continuation bytes.
        char_bounds = byte_bounds - np.searchsorted(
            np.flatnonzero(~is_lead_byte), byte_bounds
        )
        is_token_start = np.zeros(len(is_lead_byte), bool)
        is_token_start[is_lead_byte] = self._openings(data.decode(), char_bounds)
        token_bounds = np.flatnonzero(is_token_start)
        encoded = binary_array(data, token_bounds).dictionary_encode()
        offsets = np.searchsorted(token_bounds, byte_bounds)
        return Terms(encoded.indices.to_numpy(), encoded.dictionary, offsets)

    def _openings(self, text: str, char_bounds: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token starts, with one entry per character plus one for the end."""
        matches = (
            self.special.finditer(text, *span)
            for span in zip(char_bounds, char_bounds[1:])
        )
        special_spans = [
            match.span() for text_matches in matches for match in text_matches
        ]
        is_hard_boundary = np.zeros(len(text) + 1, bool)
        is_hard_boundary[char_bounds] = is_hard_boundary[
            np.array(special_spans, int)
        ] = True

        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        classes = self._classify(code_points)
        is_last_space = (
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_hard_boundary[1:-1]
        )
        is_token_start = is_hard_boundary.copy()
        is_token_start[1:-1] |= (classes[1:] != classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_token_start[:-2] |= is_last_space

        for start, end in (match.span() for match in CONTRACTION.finditer(text)):
            if is_token_start[start] and not is_hard_boundary[start + 1 : end].any():
                is_token_start[start + 1], is_token_start[end] = False, True
        for start, end in special_spans:
            is_token_start[start + 1 : end] = False
        return is_token_start

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points using cached ``tokenizers`` lookups, so Unicode versions agree."""
        n_missing = int(code_points.max(initial=0)) + 1 - len(self.kinds)
        self.kinds = np.pad(self.kinds, (0, max(n_missing, 0)))
        classes = self.kinds[code_points]
        cache_misses = np.flatnonzero(classes == UNCLASSIFIED)
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.flatnonzero(np.bincount(code_points[cache_misses])):
            probes = (
                (char_class, char + chr(code_point))
                for char_class, char in REPRESENTATIVE_CHARACTERS.items()
            )
            matching_classes = (
                char_class
                for char_class, probe in probes
                if len(pre_tokenize(probe)) == 1
            )
            self.kinds[code_point] = next(matching_classes, SPACE)
        classes[cache_misses] = self.kinds[code_points[cache_misses]]
        return classes
