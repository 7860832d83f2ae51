"""Small NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finaliser.
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of integers."""
    bits = values.astype(np.uint64)
    bits ^= bits >> np.uint64(30)
    bits *= MIX_FIRST
    bits ^= bits >> np.uint64(27)
    bits *= MIX_SECOND
    bits ^= bits >> np.uint64(31)
    return bits


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each place at which ``length`` consecutive items start."""
    count = max(len(hashes) - length + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, length):
        combined *= MIX_FIRST
        combined += hashes[step : step + count]
    return mixed(combined)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of the given sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each item, the number of the piece that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all the columns."""
    edge = np.zeros(len(columns[0]) + 1, bool)
    for column in columns:
        edge[1:-1] |= column[1:] != column[:-1]
    edge[[0, -1]] = True
    return np.flatnonzero(edge)


def unique_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and how often each occurs."""
    ordered = np.sort(keys)
    runs = run_offsets(ordered)
    return ordered[runs[:-1]], np.diff(runs)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of the ranges with the given starts and sizes, one range after another."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_slices(sizes: np.ndarray, capacity: int) -> Iterator[slice]:
    """Cut items into consecutive slices that exceed ``capacity`` by their last item at most."""
    cuts = run_offsets(sizes_to_offsets(sizes)[:-1] // capacity)
    return map(slice, cuts[:-1], cuts[1:])


def concat_and_clear(held: list[np.ndarray]) -> np.ndarray:
    """The arrays side by side. The list is emptied, so that they are not held twice."""
    joined = np.hstack(held)
    held.clear()
    return joined


def places(values: pa.Array, listed: pa.Array) -> np.ndarray:
    """The position of each value among the listed ones, or -1."""
    return (
        pc.index_in(values, value_set=listed.cast(values.type)).fill_null(-1).to_numpy()
    )


def flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The items of a column of lists and the lists' offsets. A null list is empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The reverse of `flat`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def to_python_objects(values: pa.Array) -> list:
    """A string or binary column as Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
