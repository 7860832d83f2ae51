"""Word classes by exchange clustering (Kneser and Ney 1993; Uszkoreit and Brants 2008).

Up to a constant, a class bigram model's log-likelihood is the sum of n log n over class pair counts
minus twice the same sum over class counts. Each sweep reassigns a third of the words, each to the
class with the highest gain, and is accepted only if the combined moves improve the log-likelihood.

Bigram counts are stored as a sparse matrix partitioned into square tiles, and class assignments as
a table with one row per stripe of that grid. A sweep joins each tile to its two stripes, shuffles
to aggregate each word's neighbouring class counts, and rewrites the table. Only the class pair
counts, aggregated in Spark, are collected to the driver. A frequent word's neighbours are spread
over many tiles, and because all words in a sweep are scored against the same counts, the
partitioning does not affect the result.

Word 0 marks the boundary between texts and is the only member of class 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id

from treeframe.llm.arrays import (
    concat_and_clear,
    flat,
    mixed,
    to_list_array,
    run_offsets,
    unique_counts,
)
from treeframe.llm.tallies import (
    PACKED_COUNTS_SCHEMA,
    KeyCounts,
    split_batches,
    sum_by_key,
)
from treeframe.operators.lookup import Lookup
from treeframe.operators.staging import checkpointed, release, written
from treeframe.session import get_shuffle_partitions

BOUNDARY = 0
AFTER, BEFORE = 0, 1
# Each word is eligible for reassignment once per cycle of this many sweeps.
SWEEPS_PER_CYCLE = 3
# Words scored per batch, small enough to keep the working arrays in the CPU cache.
BATCH_WORDS = 128
# Gains within this tolerance are treated as ties.
GAIN_TOLERANCE = 1e-6
# Approximate maximum bigram occurrences per tile, and maximum words per stripe and per block.
TILE_BIGRAMS = 2_000_000
STRIPE_WORDS = 500_000
BLOCK_WORDS = 10_000
MIN_STRIPES = 4
# Number of reducers for class pair counts, which bounds the data collected to the driver.
PAIR_ADDERS = 64


class WordGrid(NamedTuple):
    """Round-robin partitioning of words into block slots. Consecutive blocks form a stripe."""

    n_stripes: int
    stripe_blocks: int
    block_words: int

    @classmethod
    def of(cls, n_words: int, n_bigrams: int) -> WordGrid:
        """Build a grid for the given vocabulary size and number of bigram occurrences."""
        required_stripes = math.isqrt(n_bigrams // TILE_BIGRAMS) + 1, -(
            -n_words // STRIPE_WORDS
        )
        n_stripes = max(*required_stripes, MIN_STRIPES)
        stripe_blocks = -(-n_words // (n_stripes * BLOCK_WORDS))
        return cls(n_stripes, stripe_blocks, -(-n_words // (n_stripes * stripe_blocks)))

    @property
    def n_blocks(self) -> int:
        """The total number of blocks."""
        return self.n_stripes * self.stripe_blocks

    @property
    def side(self) -> int:
        """The number of word slots per stripe."""
        return self.stripe_blocks * self.block_words

    def words(self, start_slot: int, count: int) -> np.ndarray:
        """Return the word ids in ``count`` consecutive slots from ``start_slot``."""
        block, offset = np.divmod(start_slot + np.arange(count), self.block_words)
        return offset * self.n_blocks + block

    def word_at(self, place: str) -> str:
        """Return a SQL expression for the word id at offset ``place`` in the row's ``stripe``."""
        slot = f"(stripe * {self.side} + {place})"
        return f"({slot} % {self.block_words} * {self.n_blocks} + {slot} DIV {self.block_words})"

    def tallies(self, first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
        """Count bigrams and return `PACKED_COUNTS_SCHEMA` rows keyed by tile."""
        (row, left), (column, right) = self._places(first), self._places(second)
        keys, counts = unique_counts(
            ((row * self.n_stripes + column) * self.side + left) * self.side + right
        )
        return KeyCounts(*_split(keys, self.side**2), counts).rows()

    def _places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offset, block = _split(words.astype(np.int64), self.n_blocks)
        return _split(block * self.block_words + offset, self.side)


class BigramSide(NamedTuple):
    """The first or second words of a tile's bigrams, as offsets into a stripe's ``classes``."""

    stripe: int
    places: np.ndarray
    classes: np.ndarray


def store_tiles(partial_counts: DataFrame, grid: WordGrid) -> DataFrame:
    """Merge the partial counts from `WordGrid.tallies` in bounded chunks and checkpoint them.

    Counts can be summed in any grouping, so a tile may span several rows and Spark may split a
    skewed tile across tasks. Every sweep reads the result twice, so it is coalesced to no more
    partitions than there are tiles.
    """

    def flush_buffer(tile: int, buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = sum_by_key(*concat_and_clear(buffer))
        return KeyCounts(np.broadcast_to(tile, len(counts)), keys, counts).rows()

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, tile, buffer_size = [], None, 0
        for tile_ids, *counts in map(KeyCounts.of_rows, split_batches(batches)):
            offsets = run_offsets(tile_ids)
            for start, chunk in zip(
                offsets, np.hsplit(np.stack(counts), offsets[1:-1])
            ):
                if buffer and (tile_ids[start] != tile or buffer_size > TILE_BIGRAMS):
                    yield flush_buffer(tile, buffer)
                    buffer_size = 0
                tile = tile_ids[start]
                buffer_size = buffer_size + chunk.shape[1]
                buffer.append(chunk)
        if buffer:
            yield flush_buffer(tile, buffer)

    rebalanced = partial_counts.hint("rebalance", "address").sortWithinPartitions(
        "address"
    )
    return checkpointed(
        rebalanced.mapInArrow(merge_counts, PACKED_COUNTS_SCHEMA)
    ).coalesce(grid.n_stripes**2)


def exchange_classes(
    tiles: DataFrame, grid: WordGrid, n_classes: int, sweeps: int
) -> tuple[DataFrame, np.ndarray]:
    """Run the sweeps and return each ``word`` with its ``word_class``, plus the class pair counts.

    Words are initially assigned round-robin to classes 1 to ``n_classes``.
    """
    classes = _initialize_classes(tiles.sparkSession, grid, n_classes)
    pair_counts = _count_class_pairs(tiles, grid, classes, n_classes + 1)
    for sweep in range(sweeps):
        candidate = _run_sweep(tiles, grid, classes, pair_counts, sweep)
        candidate_counts = _count_class_pairs(tiles, grid, candidate, n_classes + 1)
        if log_likelihood(candidate_counts) > log_likelihood(pair_counts):
            classes, candidate, pair_counts = candidate, classes, candidate_counts
        release(candidate.table)
    exploded = classes.table.selectExpr("stripe", "posexplode(classes) AS (place, own)")
    return (
        exploded.selectExpr(
            f"{grid.word_at('place')} AS word", "int(own) AS word_class"
        ),
        pair_counts,
    )


def is_active_in_sweep(words: np.ndarray, sweep: int) -> np.ndarray:
    """Return a mask of the words eligible to move in a sweep, re-randomised every cycle."""
    cycle, phase = divmod(sweep, SWEEPS_PER_CYCLE)
    return (mixed(words + (cycle << 40)) % np.uint64(SWEEPS_PER_CYCLE) == phase) & (
        words != BOUNDARY
    )


def log_likelihood(pair_counts: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood."""
    return float(_nlogn(pair_counts).sum() - 2 * _nlogn(pair_counts.sum(axis=1)).sum())


def class_gains(
    pair_counts: np.ndarray,
    current_classes: np.ndarray,
    contexts: np.ndarray,
    repeats: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood gain of adding each word to each class.

    Each word is scored independently, after removing it from its current class. ``contexts`` counts
    the classes of the other words that follow and precede it, and ``repeats`` counts how often it
    follows itself. Only a word's neighbouring classes are visited, and rare words have few.
    """
    after = contexts[:, AFTER]
    before = contexts[:, BEFORE]
    one_hot = np.eye(len(pair_counts))[current_classes]
    repeats = repeats[:, None]
    word_freq = after.sum(axis=1, keepdims=True) + repeats
    adjacent = after + before + repeats
    class_freq = pair_counts.sum(axis=1) - one_hot * word_freq
    diagonal = pair_counts.diagonal() - one_hot * adjacent
    gain = (
        (_nlogn(diagonal + adjacent) + _nlogn(diagonal))
        - (_nlogn(diagonal + after) + _nlogn(diagonal + before))
        - 2 * (_nlogn(class_freq + word_freq) - _nlogn(class_freq))
    )
    for matrix, context, opposite in (
        (pair_counts.T.copy(), after, before),
        (pair_counts, before, after),
    ):
        word, neighbour_class = np.nonzero(context)
        n = context[word, neighbour_class]
        baseline = matrix[neighbour_class]
        baseline[np.arange(len(word)), current_classes[word]] -= n
        same_class = np.flatnonzero(neighbour_class == current_classes[word])
        baseline[same_class] -= (opposite + one_hot * repeats)[word[same_class]]
        starts = run_offsets(word)[:-1]
        gain[word[starts]] += np.add.reduceat(
            _nlogn(baseline + n[:, None]) - _nlogn(baseline), starts
        )
    return gain


def best_classes(
    words: np.ndarray, current_classes: np.ndarray, gains: np.ndarray
) -> np.ndarray:
    """Return each word's highest-gain class, breaking ties by current class and then by hash.

    Always taking the first tied class would put every word that prefers an empty class in the
    same one.
    """
    is_best = gains[:, 1:] >= gains[:, 1:].max(axis=1, keepdims=True) - GAIN_TOLERANCE
    hashes = mixed(
        words[:, None] * gains.shape[1] + np.arange(1, gains.shape[1])
    ) | np.uint64(1)
    keep_current = is_best[np.arange(len(words)), current_classes - 1]
    return np.where(
        keep_current, current_classes, 1 + (hashes * is_best).argmax(axis=1)
    )


def _initialize_classes(spark: SparkSession, grid: WordGrid, n_classes: int) -> Lookup:
    word = grid.word_at("place")
    round_robin = (
        f"smallint(if({word} = {BOUNDARY}, {BOUNDARY}, ({word} - 1) % {n_classes} + 1))"
    )
    classes = (
        f"transform(sequence(0, {grid.side - 1}), place -> {round_robin}) AS classes"
    )
    stripes = spark.range(grid.n_stripes).toDF("stripe")
    return Lookup.of(stripes.selectExpr("stripe", classes), ["stripe"])


def _with_classes(tiles: DataFrame, grid: WordGrid, classes: Lookup) -> DataFrame:
    for name, operator in (("first", "DIV"), ("second", "%")):
        with_stripe = tiles.withColumn(
            "stripe", expr(f"address {operator} {grid.n_stripes}")
        )
        tiles = classes.join(with_stripe, few_per_key=True).withColumnRenamed(
            "classes", name
        )
    return tiles


def _decode_tiles(
    batches: Iterable[pa.RecordBatch], grid: WordGrid
) -> Iterator[tuple[BigramSide, BigramSide, np.ndarray]]:
    """Yield both bigram sides and the counts for each tile row from `_with_classes`."""
    for tile in (batch.slice(row, 1) for batch in batches for row in range(len(batch))):
        tile_ids, keys, counts = KeyCounts.of_rows(tile)
        classes = (
            tile[name].flatten().to_numpy().astype(np.int64)
            for name in ("first", "second")
        )
        stripes = divmod(int(tile_ids[0]), grid.n_stripes)
        yield *map(BigramSide, stripes, _split(keys, grid.side), classes), counts


def _count_class_pairs(
    tiles: DataFrame, grid: WordGrid, classes: Lookup, width: int
) -> np.ndarray:
    """Count class pairs by summing per-task matrices, via a shuffle if there may be many."""

    def to_batch(total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"n": to_list_array(total, np.array([0, len(total)]))})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width**2)
        for first, second, counts in _decode_tiles(batches, grid):
            cells = first.classes[first.places] * width + second.classes[second.places]
            total += np.bincount(cells, counts, len(total))
        yield to_batch(total)

    def sum_matrices(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        matrices = (flat(batch["n"])[0].reshape(-1, width**2) for batch in batches)
        return sum((matrix.sum(axis=0) for matrix in matrices), np.zeros(width**2))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_batch(sum_matrices(batches))

    partials = _with_classes(tiles, grid, classes).mapInArrow(
        count_partition, "n array<double>"
    )
    if not classes.fits_broadcast or grid.n_stripes**2 > PAIR_ADDERS:
        with_reducer = partials.withColumn("adder", spark_partition_id() % PAIR_ADDERS)
        partials = with_reducer.groupBy("adder").applyInArrow(
            merge_partials, "n array<double>"
        )
    return sum_matrices(partials.toArrow().to_batches()).reshape(width, width)


def _run_sweep(
    tiles: DataFrame,
    grid: WordGrid,
    classes: Lookup,
    pair_counts: np.ndarray,
    sweep: int,
) -> Lookup:
    """Reassign the words active in this sweep and return the updated class table."""
    # A word's context has one column per class, plus one for the word itself.
    width = len(pair_counts) + 1
    block_cells = grid.block_words * 2 * width

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, second, n in _decode_tiles(batches, grid):
            for direction, target, context in (
                (AFTER, first, second),
                (BEFORE, second, first),
            ):
                is_active = is_active_in_sweep(
                    grid.words(target.stripe * grid.side, grid.side), sweep
                )
                active_idx = np.flatnonzero(is_active[target.places])
                offset = target.places[active_idx]
                neighbour = context.places[active_idx]
                neighbour_class = context.classes[neighbour]
                neighbour_class[
                    (offset == neighbour) & (target.stripe == context.stripe)
                ] = len(pair_counts)
                cells, sums = sum_by_key(
                    (2 * offset + direction) * width + neighbour_class, n[active_idx]
                )
                block, cells = _split(cells, block_cells)
                yield KeyCounts(
                    target.stripe * grid.stripe_blocks + block, cells, sums
                ).rows()

    def reassign_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(block_cells)
        for batch in split_batches(batches):
            _, cells, n = KeyCounts.of_rows(batch.filter(pc.is_valid(batch["keys"])))
            np.add.at(counts, cells, n.astype(float))
            for class_list in pc.drop_null(batch["classes"]):
                block = batch["address"][0].as_py()
                labels = class_list.values.to_numpy().copy()
        contexts = counts.reshape(-1, 2, width)
        words = grid.words(block * grid.block_words, grid.block_words)
        active_idx = np.flatnonzero(contexts[:, AFTER].any(axis=1))
        for start in range(0, len(active_idx), BATCH_WORDS):
            idx = active_idx[start : start + BATCH_WORDS]
            gains = class_gains(
                pair_counts,
                labels[idx],
                contexts[idx, :, :-1],
                contexts[idx, AFTER, -1],
            )
            labels[idx] = best_classes(words[idx], labels[idx], gains)
        yield pa.record_batch({"block": [block], "classes": [labels]})

    current_classes = classes.table.selectExpr(
        "*", f"explode(sequence(0, {grid.stripe_blocks - 1})) AS part"
    ).selectExpr(
        f"stripe * {grid.stripe_blocks} + part AS address",
        f"slice(classes, part * {grid.block_words} + 1, {grid.block_words}) AS classes",
    )
    n_partitions = min(grid.n_blocks, get_shuffle_partitions(tiles.sparkSession))
    stripes = (
        _with_classes(tiles, grid, classes)
        .mapInArrow(count_contexts, PACKED_COUNTS_SCHEMA)
        .unionByName(current_classes, allowMissingColumns=True)
        .withColumn("address", col("address").cast("int"))
        .repartitionById(n_partitions, "address")
        .groupBy("address")
        .applyInArrow(reassign_block, "block long, classes array<smallint>")
        .groupBy(expr(f"block DIV {grid.stripe_blocks}").alias("stripe"))
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(block, classes))).classes) AS classes"
            )
        )
    )
    return Lookup.of(stripes, ["stripe"], written)


def _split(numbers: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quotients and remainders, several times faster than ``divmod``."""
    quotients = numbers // divisor
    return quotients, numbers - quotients * divisor


def _nlogn(counts: np.ndarray) -> np.ndarray:
    result = np.maximum(counts, 1.0)
    return np.multiply(counts, np.log(result, out=result), out=result)
