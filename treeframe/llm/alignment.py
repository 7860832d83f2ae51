"""Align the tokens that two tokenizers, A and B, produce for the same text.

Two tokens are *linked* if their byte ranges overlap. A *cut* is a token boundary shared by A and B,
and the tokens between two cuts form a *group*. The links of a text form a single path, where each
step advances past whichever token ends first. An alignment is stored as that path: alongside
``a_ids`` and ``b_ids``, ``steps`` holds one byte per link, flagging which of its tokens end there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from treeframe.llm.arrays import (
    flat,
    to_list_array,
    sizes_to_offsets,
    places,
    chunk_slices,
    unique_counts,
)
from treeframe.llm.documents import select_texts
from treeframe.llm.selection import top_k_by_frequency
from treeframe.llm.spelling import JointEncoder, WordTokenizer, EncodedTexts
from treeframe.llm.tokens import binary_array, flatten_binary_array
from treeframe.operators.staging import (
    materialize_if_expensive,
    repartition_if_small,
    written,
)

A_ENDS, B_ENDS, CUT = 1, 2, 3
# Maximum A tokens per vectorized lane. Longer texts are split so one cannot hold up the batch.
LANE_TOKENS = 128
# Bytes of text aligned per chunk. A single larger text is still aligned whole.
CHUNK_BYTES = 2**19
# Number of most frequent id pairs to broadcast. The rest go through a shuffle join.
BROADCAST_PAIRS = 200_000

ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "steps")
_STATISTICS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class Alignments(NamedTuple):
    """The flattened alignments of a batch. ``offsets`` marks the text boundaries in ``steps``."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    steps: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array) -> Alignments:
        """Build an instance from the Arrow arrays of the `ALIGNMENT_COLUMNS`."""
        data, offsets = flatten_binary_array(steps)
        return cls(
            flat(a_ids)[0], flat(b_ids)[0], np.frombuffer(data, np.uint8), offsets
        )

    def tokens(self, side: int) -> np.ndarray:
        """Return one side's token index at each link, followed by its total token count."""
        return sizes_to_offsets(self.steps & side > 0)

    def pairs(self) -> np.ndarray:
        """Pack each link's two token ids into an int64, with the A id in the upper 32 bits."""
        a_idx = self.tokens(A_ENDS)[:-1]
        b_idx = self.tokens(B_ENDS)[:-1]
        return self.a_ids[a_idx].astype(np.int64) << 32 | self.b_ids[b_idx]

    def per_text(self, link_values: np.ndarray) -> np.ndarray:
        """Sum the per-link values for each text."""
        return np.diff(sizes_to_offsets(link_values)[self.offsets])


def align_documents(
    docs: DataFrame, tokenizer_a: WordTokenizer, tokenizer_b: WordTokenizer
) -> DataFrame:
    """Return ``doc_id`` and the `ALIGNMENT_COLUMNS` for every row.

    Both tokenizers see the text with a leading space, and texts are never truncated. A text has no
    tokens if it is null or empty, or if either tokenizer does not reproduce it byte for byte.
    Duplicate rows and rows with a null id each get a result, other columns are ignored, and empty
    input returns no rows.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = JointEncoder([tokenizer_a, tokenizer_b])
        for batch in batches:
            for chunk in chunk_slices(
                pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
            ):
                encodings = encoder(batch["text"][chunk])
                steps, offsets = merge_in_lockstep(*encodings)
                ids = [
                    to_list_array(encoding.ids, encoding.offsets)
                    for encoding in encodings
                ]
                columns = [
                    batch["doc_id"][chunk],
                    *ids,
                    binary_array(steps.tobytes(), offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", *ALIGNMENT_COLUMNS])
            # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()

    texts = repartition_if_small(select_texts(docs).select("doc_id", "text"))
    return texts.mapInArrow(
        align_batches, "doc_id long, a_ids array<int>, b_ids array<int>, steps binary"
    )


def merge_in_lockstep(
    encoded_a: EncodedTexts, encoded_b: EncodedTexts, lane_tokens: int = LANE_TOKENS
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a batch's alignment steps and their offsets with a vectorized two-pointer merge.

    Each lane has an A pointer, a B pointer and a stop index. Every iteration emits one link per
    lane, advances the pointers whose tokens end there, and drops the finished lanes.
    """
    lane_bounds = np.union1d(
        encoded_a.offsets, np.arange(0, len(encoded_a.ids), lane_tokens)
    )
    a_idx, stop = lane_bounds[:-1], lane_bounds[1:]
    b_idx = np.searchsorted(
        encoded_b.ends, np.append(0, encoded_a.ends)[a_idx], "right"
    )
    # a_idx + b_idx strictly increases along the path, so each link gets a unique, ordered index.
    step_buffer = np.zeros(len(encoded_a.ids) + len(encoded_b.ids), np.uint8)
    while len(a_idx):
        end_diff = encoded_a.ends[a_idx] - encoded_b.ends[b_idx]
        a_ends, b_ends = end_diff <= 0, end_diff >= 0
        step_buffer[a_idx + b_idx] = A_ENDS * a_ends.view(
            np.uint8
        ) + B_ENDS * b_ends.view(np.uint8)
        a_idx, b_idx = a_idx + a_ends, b_idx + b_ends
        if not (is_active := a_idx < stop).all():
            a_idx = a_idx[is_active]
            b_idx = b_idx[is_active]
            stop = stop[is_active]
    link_idx = np.flatnonzero(step_buffer)
    return step_buffer[link_idx], np.searchsorted(
        link_idx, encoded_a.offsets + encoded_b.offsets
    )


def link_positions() -> Column:
    """Return a column of each aligned row's links in order, as token positions ``a`` and ``b``."""

    @arrow_udf("array<struct<a: long, b: long>>")
    def compute_positions(
        a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array
    ) -> pa.Array:
        batch = Alignments.of(a_ids, b_ids, steps)
        link_counts = np.diff(batch.offsets)
        token_indices = map(batch.tokens, (A_ENDS, B_ENDS))
        positions = [
            idx[:-1] - np.repeat(idx[batch.offsets[:-1]], link_counts)
            for idx in token_indices
        ]
        return to_list_array(
            pa.StructArray.from_arrays(positions, ["a", "b"]), batch.offsets
        )

    return compute_positions(*ALIGNMENT_COLUMNS)


def groups_text() -> Column:
    """Format each aligned row's groups as a string of A and B ids, such as ``1,2|7;3|8,9``."""

    @arrow_udf("string")
    def format_groups(a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array) -> pa.Array:
        batch = Alignments.of(a_ids, b_ids, steps)
        a_idx = batch.tokens(A_ENDS)
        b_idx = batch.tokens(B_ENDS)
        cuts = np.flatnonzero(batch.steps == CUT) + 1
        sizes = np.diff([a_idx[cuts], b_idx[cuts]], prepend=0).T.ravel()
        is_a_token = np.repeat(np.arange(len(sizes)) & 1 == 0, sizes)
        ids = np.empty(len(is_a_token), np.int32)
        ids[is_a_token], ids[~is_a_token] = batch.a_ids, batch.b_ids
        # Suffix each id with "," within a side, "|" between sides, ";" between groups or "" if last.
        separators = [",", "|", ";", ""]
        ends = np.cumsum(sizes) - 1
        offsets = (a_idx + b_idx)[batch.offsets]
        sep_idx = np.zeros(len(ids), np.int32)
        sep_idx[ends[0::2]], sep_idx[ends[1::2]], sep_idx[offsets[offsets > 0] - 1] = (
            1,
            2,
            3,
        )
        id_strings = pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string())
        suffixed_ids = pa.concat_arrays(
            [pc.binary_join_element_wise(id_strings, sep, "") for sep in separators]
        )
        data, byte_offsets = flatten_binary_array(
            suffixed_ids.take(sep_idx * len(id_strings) + ids)
        )
        return binary_array(data, byte_offsets[offsets]).cast(pa.string())

    return format_groups(*ALIGNMENT_COLUMNS)


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return the link count ``n`` for each ``(a_id, b_id)`` pair across all aligned rows.

    ``is_best`` flags the most frequent pairs for each B id, including ties. These identify the best
    A substitute for a B token. The number of pairs per B id is bounded by A's vocabulary size.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(unique_counts(Alignments.of(*batch.columns).pairs())),
                ["pair", "n"],
            )

    return (
        aligned_df.select(*ALIGNMENT_COLUMNS)
        .mapInArrow(count_pairs, "pair long, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            "int(shiftright(pair, 32)) AS a_id", f"int(pair % {2**32}) AS b_id", "n"
        )
        .withColumn("is_best", col("n") == F.max("n").over(Window.partitionBy("b_id")))
    )


def summarise_alignments(
    aligned_df: DataFrame,
    counts: DataFrame,
    passthrough_cols: Sequence[str] = ("doc_id",),
    broadcast_pairs: int = BROADCAST_PAIRS,
) -> DataFrame:
    """Return ``passthrough_cols``, sizes and link frequency statistics for every aligned row.

    The sizes are ``n_a``, ``n_b``, ``n_groups`` and ``n_links``. Given ``counts`` from
    `count_links`, ``n_best`` is the number of links that are best pairs, and ``count_sum`` is the
    sum of all links' pair counts; a missing pair counts as 0. ``broadcast_pairs`` only controls
    how many pairs are looked up without a shuffle.
    """
    pair_expr = "shiftleft(bigint(a_id), 32) + b_id AS pair"
    counts = materialize_if_expensive(counts).selectExpr(
        pair_expr, "bigint(is_best) AS best", "n"
    )
    top_pairs = top_k_by_frequency(counts, "pair", broadcast_pairs).toArrow()
    lookup_keys = top_pairs["pair"].combine_chunks()
    # Append a zero as the default for lookup misses, which have index -1.
    lookup_values = [np.append(top_pairs[name].to_numpy(), 0) for name in ("best", "n")]

    @arrow_udf(f"{' long, '.join(_STATISTICS)} long, rare array<long>")
    def summarise(a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array) -> pa.Array:
        batch = Alignments.of(a_ids, b_ids, steps)
        pairs = batch.pairs()
        lookup_idx = places(pa.array(pairs), lookup_keys)
        rare_idx = np.flatnonzero(lookup_idx < 0)
        token_counts = [
            pc.list_value_length(ids).cast(pa.int64()) for ids in (a_ids, b_ids)
        ]
        sums = [batch.per_text(batch.steps == CUT), np.diff(batch.offsets)]
        sums += [batch.per_text(values[lookup_idx]) for values in lookup_values]
        rare_pairs = to_list_array(
            pairs[rare_idx], np.searchsorted(rare_idx, batch.offsets)
        )
        columns = [*token_counts, *map(pa.array, sums), rare_pairs]
        return pa.StructArray.from_arrays(columns, [*_STATISTICS, "rare"])

    stats_df = aligned_df.select(
        struct(*passthrough_cols), summarise(*ALIGNMENT_COLUMNS)
    ).toDF("kept", "own")
    with_row_id_df = stats_df.selectExpr(
        "kept", "own.*", "monotonically_increasing_id() AS row"
    )
    materialized_df = written(with_row_id_df, long_rows=True)
    rare_totals = (
        materialized_df.selectExpr("row", "explode(rare) AS pair")
        .join(counts.hint("merge"), "pair")
        .groupBy("row")
        .agg(F.sum("best").alias("best"), F.sum("n").alias("n"))
    )
    return materialized_df.join(rare_totals.hint("merge"), "row", "left").selectExpr(
        "kept.*",
        *_STATISTICS[:-2],
        "n_best + coalesce(best, 0) AS n_best",
        "count_sum + coalesce(n, 0) AS count_sum",
    )
