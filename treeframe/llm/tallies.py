"""Compact encoding of sparse counts for shuffling.

One row per count would take ten times as many bytes as the source text. Instead, counts with the
same destination are packed into one row, at two or three bytes each. All rows in a batch are slices
of shared buffers, so the cost of a batch is roughly independent of the number of destinations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from treeframe.llm.arrays import sizes_to_offsets, run_offsets, chunk_slices
from treeframe.llm.tokens import binary_array, flatten_binary_array

PACKED_COUNTS_SCHEMA = "address long, keys binary, n binary"
COUNTS_PER_BATCH = 200_000


class KeyCounts(NamedTuple):
    """Non-negative ``keys`` and counts ``n``, each pair with a destination ``address``."""

    address: np.ndarray
    keys: np.ndarray
    n: np.ndarray

    @classmethod
    def of_rows(cls, batch: pa.RecordBatch) -> KeyCounts:
        """Decode a `PACKED_COUNTS_SCHEMA` batch, concatenating its counts in row order."""
        (keys, offsets), (counts, _) = decode_keys(batch["keys"]), _decode_varints(
            batch["n"]
        )
        return cls(
            np.repeat(batch["address"].to_numpy(), np.diff(offsets)), keys, counts
        )

    def runs(self) -> np.ndarray:
        """Return the offsets of runs of ascending keys that share an address."""
        key_resets = np.flatnonzero(self.keys[1:] < self.keys[:-1]) + 1
        return np.union1d(run_offsets(self.address), key_resets)

    def rows(self) -> pa.RecordBatch:
        """Encode each of the `runs` as a `PACKED_COUNTS_SCHEMA` row with delta-encoded keys."""
        offsets = self.runs()
        deltas = np.diff(self.keys, prepend=0)
        deltas[offsets[:-1]] = self.keys[offsets[:-1]]
        address = self.address[offsets[:-1]].astype(np.int64)
        columns = [
            address,
            _encode_varints(deltas, offsets),
            _encode_varints(self.n, offsets),
        ]
        return pa.record_batch(columns, ["address", "keys", "n"])

    def take(self, selection: np.ndarray | slice) -> KeyCounts:
        """Return the entries selected by an index array, boolean mask or slice."""
        return KeyCounts(*(column[selection] for column in self))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks to limit their decoded size."""
    for batch in batches:
        sizes = pc.binary_length(batch["n"]).fill_null(0).to_numpy()
        yield from (batch[chunk] for chunk in chunk_slices(sizes, COUNTS_PER_BATCH))


def row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    """Return the number of counts packed in each row."""
    return np.diff(_decode_varints(batch["n"])[1])


def decode_keys(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the delta-encoded ``keys`` column into a flat key array and row offsets."""
    deltas, offsets = _decode_varints(packed)
    keys = np.cumsum(deltas)
    keys -= np.repeat(keys[offsets[:-1]] - deltas[offsets[:-1]], np.diff(offsets))
    return keys, offsets


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed counts. Counts must be positive."""
    count_bits = int(counts.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + count_bits < 64:
        # Sorting bit-packed values is several times faster than argsort.
        packed = np.sort(keys << count_bits | counts)
        keys = packed >> count_bits
        counts = packed & (2**count_bits - 1)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    run_starts = run_offsets(keys)[:-1]
    return keys[run_starts], np.add.reduceat(counts, run_starts)


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each run of values as LEB128: seven data bits and a high continuation bit per byte."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    starts = sizes_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 0x80
        pending = np.flatnonzero(values > 0x7F)
        positions = positions[pending] + 1
        values = values[pending] >> 7
    data[starts[1:] - 1] &= 0x7F
    return binary_array(data.tobytes(), starts[offsets])


def _decode_varints(varints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `_encode_varints` into values and run offsets."""
    data, bounds = flatten_binary_array(varints)
    raw = np.frombuffer(data, np.uint8)
    end_positions = np.flatnonzero(raw < 0x80)
    values = raw[end_positions].astype(np.int64)
    pending = np.flatnonzero(raw[end_positions - 1] > 0x7F)
    positions = end_positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | raw[positions] & 0x7F
        remaining = np.flatnonzero(raw[positions - 1] > 0x7F)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values, np.searchsorted(end_positions, bounds)
