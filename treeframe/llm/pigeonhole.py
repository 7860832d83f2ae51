"""Hamming-distance search using the generalised pigeonhole principle (GPH, Qin et al. 2018).

Split the 64 bits into m partitions with thresholds of at least -1 that sum to d - m + 1. Any two
fingerprints within distance d are then within the threshold of at least one partition. Thresholds
are chosen per fingerprint to minimise the estimated number of candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from treeframe.llm.arrays import offsets_to_segment_ids, concat_ranges, chunk_slices
from treeframe.llm.buckets import TILE_ROWS, map_tiles, assign_tiles
from treeframe.llm.components import EDGE_SCHEMA, build_star_edges
from treeframe.llm.selection import hash_sample

BITS = 64
# Number of fingerprints sampled to estimate bit correlation. Affects cost only, never results.
SAMPLE_SIZE = 5_000
# Widest run of bits with an exact histogram. Runs in a wider partition are assumed independent.
HISTOGRAM_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 20
MAX_PAIRS_PER_BATCH = 500_000

ENTRY_SCHEMA = "bucket long, item long, probes boolean, stored boolean"


class BitPartition(NamedTuple):
    """A subset of bit positions and the distribution of their values across the corpus.

    ``shares[i][d, v]`` is the fraction of fingerprints at Hamming distance exactly ``d`` from the
    value ``v`` in the partition's ``i``-th run of bits.
    """

    bits: Sequence[int]
    shares: Sequence[np.ndarray]

    def costs(self, fingerprints: np.ndarray, corpus_size: int) -> np.ndarray:
        """Estimate the cost of each threshold (rows, starting at -1) for each fingerprint."""
        n_distances = len(self.shares[0])
        candidate_counts = np.zeros((n_distances, len(fingerprints)))
        candidate_counts[0] = corpus_size
        for run, table in zip(_runs(self.bits), self.shares):
            run_fractions = table[:, extract_bits(fingerprints, run)]
            candidate_counts = np.array(
                [
                    (candidate_counts[: d + 1] * run_fractions[d::-1]).sum(0)
                    for d in range(n_distances)
                ]
            )
        probe_counts = np.array(
            [[math.comb(len(self.bits), d)] for d in range(n_distances)]
        )
        cumulative_costs = np.cumsum(
            candidate_counts + PROBE_COST * probe_counts, axis=0
        )
        return np.vstack([np.zeros(len(fingerprints)), cumulative_costs])


def find_hamming_edges(
    fingerprints: DataFrame,
    corpus_size: int,
    max_distance: int,
    n_parts: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` is a materialized table of ``corpus_size`` distinct ``fingerprint`` values.
    ``n_parts`` defaults to the cheapest choice for that size, so a larger corpus gets wider keys.
    """
    if not 0 <= max_distance < BITS // 2 or not 2 <= (n_parts or 2) <= BITS:
        raise ValueError(
            "The distance must be from 0 to 31 bits, and the parts from 2 to 64"
        )
    fingerprint_df = fingerprints.select("fingerprint")
    sample = hash_sample(
        fingerprint_df, "fingerprint", SAMPLE_SIZE, corpus_size
    ).toArrow()
    n_parts = n_parts or choose_partition_count(corpus_size, max_distance)
    bit_groups = group_correlated_bits(sample["fingerprint"].to_numpy(), n_parts)
    parts = _build_bit_partitions(fingerprint_df, bit_groups, corpus_size, max_distance)

    def emit_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_index_entries(
                batch["fingerprint"].to_numpy(), parts, corpus_size, max_distance
            )

    def verify_candidates(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for left, right in _generate_candidate_pairs(batch, offsets):
            # Each pair is found in both directions, so emit it only from the larger fingerprint.
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            is_match &= left > right
            yield build_star_edges(left[is_match], right[is_match])

    return map_tiles(
        assign_tiles(
            fingerprint_df.mapInArrow(emit_index_entries, ENTRY_SCHEMA), tile_rows
        ),
        verify_candidates,
        EDGE_SCHEMA,
    )


def choose_partition_count(corpus_size: int, max_distance: int) -> int:
    """Return the cheapest number of bit partitions, assuming uniformly distributed fingerprints."""

    def estimate_cost(n_parts: int) -> float:
        width = BITS // n_parts
        n_probes = sum(
            math.comb(width, unit // n_parts) for unit in range(max_distance + 1)
        )
        return n_probes * (PROBE_COST + corpus_size / 2**width)

    return min(range(2, max(max_distance, 1) + 2), key=estimate_cost)


def group_correlated_bits(sample: np.ndarray, n_parts: int) -> list[list[int]]:
    """Build equal-sized partitions in turn, greedily taking the bit that adds the least entropy.

    This concentrates the skew in a few partitions, which fingerprints with hot keys can then skip.
    """
    unassigned = {bit: (sample >> bit) & 1 for bit in range(BITS)}
    bit_groups = []
    for width in map(len, np.array_split(np.arange(BITS), n_parts)):
        part, group_ids = [], np.zeros(len(sample), np.int64)
        for _ in range(width):
            part.append(
                max(
                    unassigned,
                    key=lambda bit: _concentration(2 * group_ids + unassigned[bit]),
                )
            )
            group_ids = np.unique(
                2 * group_ids + unassigned.pop(part[-1]), return_inverse=True
            )[1]
        bit_groups.append(part)
    return bit_groups


def allocate_thresholds(costs: Sequence[np.ndarray], max_distance: int) -> np.ndarray:
    """Return the cheapest sufficient threshold per partition (rows) for each fingerprint.

    ``costs`` holds `BitPartition.costs` for each partition. A threshold t uses t + 1 units of a
    budget of d + 1, all of which must be spent. Dynamic programming tracks the minimum cost of the
    partitions processed so far for each number of units spent.
    """
    budget = max_distance + 1
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[spent::-1] + cost[: spent + 1] for spent in range(budget + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    fingerprint_indices = np.arange(min_costs.shape[1])
    remaining = np.full(len(fingerprint_indices), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, fingerprint_indices])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Pack the given bits of each fingerprint into an integer."""
    return sum(
        ((fingerprints >> bit) & 1) << position for position, bit in enumerate(bits)
    )


def _concentration(group_ids: np.ndarray) -> float:
    sizes = np.bincount(group_ids)
    return float(sizes @ np.log(np.maximum(sizes, 1)))


def _runs(bits: Sequence[int]) -> list[Sequence[int]]:
    return [
        bits[start : start + HISTOGRAM_BITS]
        for start in range(0, len(bits), HISTOGRAM_BITS)
    ]


def _build_bit_partitions(
    fingerprint_df: DataFrame,
    bit_groups: Sequence[Sequence[int]],
    corpus_size: int,
    max_distance: int,
) -> list[BitPartition]:
    """Build partitions from a corpus-wide histogram of each run of bits (at most 2**18 counts)."""
    runs = [run for bits in bit_groups for run in _runs(bits)]

    def emit_histogram_bins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run_index, run in enumerate(runs):
                run_values = extract_bits(batch["fingerprint"].to_numpy(), run)
                yield pa.record_batch(
                    {"cell": run_index << HISTOGRAM_BITS | run_values}
                )

    bin_counts = (
        fingerprint_df.mapInArrow(emit_histogram_bins, "cell long")
        .groupBy("cell")
        .count()
        .toArrow()
    )
    histograms = np.zeros((len(runs), 2**HISTOGRAM_BITS), np.float32)
    histograms.flat[bin_counts["cell"].to_numpy()] = bin_counts[
        "count"
    ].to_numpy() / max(corpus_size, 1)
    tables = (
        _histogram_by_distance(histogram, len(run), max_distance)
        for histogram, run in zip(histograms, runs)
    )
    return [
        BitPartition(bits, [next(tables) for _ in _runs(bits)]) for bits in bit_groups
    ]


def _histogram_by_distance(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(2**width)
    table = np.zeros((max_distance + 1, len(values)), np.float32)
    table[0] = histogram[values]
    for bit in range(width):
        table[1:] += table[:-1, values ^ (1 << bit)]
    return table


def _generate_index_entries(
    fingerprints: np.ndarray,
    parts: Sequence[BitPartition],
    corpus_size: int,
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    """Index each fingerprint by its key in every partition, and probe keys within its threshold."""
    costs = [part.costs(fingerprints, corpus_size) for part in parts]
    for part_index, (part, thresholds) in enumerate(
        zip(parts, allocate_thresholds(costs, max_distance))
    ):
        bucket_keys = part_index << BITS // 2 | extract_bits(fingerprints, part.bits)
        yield _build_entry_batch(
            bucket_keys, fingerprints, thresholds >= 0, stored=True
        )
        for distance in range(1, thresholds.max(initial=0) + 1):
            keys = bucket_keys[thresholds >= distance]
            items = fingerprints[thresholds >= distance]
            for flip_masks in combinations(
                (1 << position for position in range(len(part.bits))), distance
            ):
                yield _build_entry_batch(
                    keys ^ sum(flip_masks),
                    items,
                    np.ones(len(keys), bool),
                    stored=False,
                )


def _build_entry_batch(
    buckets: np.ndarray, items: np.ndarray, is_probe: np.ndarray, stored: bool
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": buckets,
            "item": items,
            "probes": is_probe,
            "stored": np.full(len(items), stored),
        }
    )


def _generate_candidate_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair each probe with the stored fingerprints in its tile, yielding bounded-size chunks."""
    items = batch["item"].to_numpy()
    probe_indices, stored_indices = (
        np.flatnonzero(batch[flag_col].to_numpy(zero_copy_only=False))
        for flag_col in ("probes", "stored")
    )
    stored_offsets = np.searchsorted(stored_indices, offsets)
    tile_ids = offsets_to_segment_ids(offsets)[probe_indices]
    pair_counts = np.diff(stored_offsets)[tile_ids]
    for chunk in chunk_slices(pair_counts, MAX_PAIRS_PER_BATCH):
        candidate_indices = stored_indices[
            concat_ranges(stored_offsets[tile_ids[chunk]], pair_counts[chunk])
        ]
        yield np.repeat(items[probe_indices[chunk]], pair_counts[chunk]), items[
            candidate_indices
        ]
