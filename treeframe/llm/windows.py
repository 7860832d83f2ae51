"""Task-local detection of word windows (n-grams) that also occur in an earlier document."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from treeframe.llm.arrays import (
    gram_hashes,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from treeframe.llm.word_codes import split_packed

# A segment is described by four integers: its document id and variant, the offset of its first
# word in that document, and its word count.
DOC_ID, VARIANT, FIRST, SIZE = range(4)


class Segments(NamedTuple):
    """Runs of packed words, concatenated in ``text``, with one ``origins`` column per segment."""

    origins: np.ndarray
    text: bytes

    @classmethod
    def concatenate(cls, parts: Sequence[Segments]) -> Segments:
        """Concatenate the segments of all ``parts`` in order."""
        return cls(
            np.hstack([part.origins for part in parts]), b"".join(p.text for p in parts)
        )


class Windows:
    """All sliding windows of ``length`` words over segments dictionary-encoded as ``codes``.

    Window ``i`` starts at offset ``starts[i]`` in ``codes`` and belongs to segment ``stretch[i]``.
    """

    def __init__(self, origins: np.ndarray, codes: np.ndarray, length: int) -> None:
        self.origins = origins
        self.codes = codes
        self.length = length
        self.first_word = sizes_to_offsets(origins[SIZE])[:-1]
        window_counts = np.maximum(origins[SIZE] - length + 1, 0)
        self.starts = concat_ranges(self.first_word, window_counts)
        self.stretch = offsets_to_segment_ids(sizes_to_offsets(window_counts))

    def repeated(self) -> np.ndarray:
        """Return a mask of windows that exactly match another window with a smaller document id.

        Sorting by hash filters out windows that cannot be shared between documents. The remaining
        candidates are sorted by their words, so hash collisions cannot cause false positives.
        """
        doc_ids = self.origins[DOC_ID][self.stretch]
        hashes = gram_hashes(self.codes.astype(np.uint64), self.length)[self.starts]
        # Store the window index in the low bits so that a plain sort acts as an argsort.
        idx_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
        sorted_keys = np.sort(
            hashes & ~idx_mask | np.arange(len(hashes), dtype=np.uint64)
        )
        order = (sorted_keys & idx_mask).view(np.int64)
        runs = run_offsets(sorted_keys & ~idx_mask)
        sizes = np.diff(runs)
        order = order[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        run_docs = doc_ids[order]
        offsets = sizes_to_offsets(sizes)[:-1]
        is_shared = np.minimum.reduceat(run_docs, offsets) < np.maximum.reduceat(
            run_docs, offsets
        )
        candidates = order[np.repeat(is_shared, sizes)]

        is_duplicate = np.zeros(len(hashes), bool)
        if len(candidates):
            words = sliding_window_view(self.codes, self.length)[
                self.starts[candidates]
            ]
            window_bytes = words.view(f"V{words[0].nbytes}").ravel()
            distinct, group_ids = np.unique(window_bytes, return_inverse=True)
            min_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, group_ids, doc_ids[candidates])
            is_duplicate[candidates] = doc_ids[candidates] > min_doc_ids[group_ids]
        return is_duplicate

    def cover(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the origins of the segments spanning windows ``first`` through ``last``."""
        origins = self.origins[:, self.stretch[first]]
        origins[FIRST] += self.starts[first] - self.first_word[self.stretch[first]]
        origins[SIZE] = self.starts[last] - self.starts[first] + self.length
        return origins

    def spans(self, mask: np.ndarray) -> np.ndarray:
        """Merge consecutive windows selected by ``mask`` into segments and return their origins."""
        selected = np.flatnonzero(mask)
        runs = run_offsets(selected - np.arange(len(selected)), self.stretch[selected])
        return self.cover(selected[runs[:-1]], selected[runs[1:] - 1])


def find_repeated_windows(
    segments: Segments, length: int, keep_rest: bool
) -> tuple[np.ndarray, list[Segments]]:
    """Return duplicate spans and, if ``keep_rest``, the segments with any non-duplicate window."""
    tokens = split_packed(segments.text)
    windows = Windows(segments.origins, tokens.terms().codes, length)
    is_duplicate = windows.repeated()
    if not keep_rest:
        return windows.spans(is_duplicate), []
    remaining = np.flatnonzero(np.bincount(windows.stretch[~is_duplicate]))
    text = tokens.passages(
        windows.first_word[remaining], segments.origins[SIZE, remaining]
    )
    return windows.spans(is_duplicate), [
        Segments(segments.origins[:, remaining], b"".join(text))
    ]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
