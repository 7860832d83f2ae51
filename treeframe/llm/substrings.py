"""Exact substring deduplication across documents using super-k-mer partitioning (Li et al. 2013).

A window's minimiser is the smallest hash of the word n-grams it contains. Identical windows share
a minimiser, as do most adjacent windows. Consecutive windows with the same minimiser are therefore
shuffled to its bucket as one packed string (a super-k-mer), where sorting finds exact duplicates.

Three measures limit skew and memory use, however frequent a passage is. Windows are deduplicated
within each batch before the shuffle. Common n-grams are excluded as minimisers: a window with only
common n-grams is partitioned by a hash of all its words. Finally, each bucket is processed in
chunks, and only the first occurrence of each window is carried over to the next chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    char_length,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from treeframe.functions.sql import total
from treeframe.llm.arrays import (
    gram_hashes,
    sizes_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    unique_counts,
)
from treeframe.llm.documents import (
    restore_columns,
    alias_passthrough_columns,
    select_texts,
    text_checksum,
    sanitized_text,
)
from treeframe.llm.parcels import PAYLOAD_SCHEMA, pack, unpack_payloads
from treeframe.llm.selection import top_k_by_frequency
from treeframe.llm.sparse_lookup import SparseLookup
from treeframe.llm.tokens import Terms, binary_array, flatten_binary_array, split_runs
from treeframe.llm.vocabulary import collect_top_terms, count_terms
from treeframe.llm.windows import (
    SIZE,
    VARIANT,
    Segments,
    Windows,
    find_repeated_windows,
    sliding_minimum,
)
from treeframe.llm.word_codes import Codebook
from treeframe.operators.staging import (
    checkpointed,
    materialize_with_metrics,
    materialize_if_expensive,
    written,
)
from treeframe.session import get_shuffle_partitions

WINDOW_WORDS = 13
MINIMISER_WORDS = 3
# Input text bytes per bucket. Overlaps triple the shuffled size, and packing roughly halves it.
BUCKET_BYTES = 1_500_000
PORTION_BYTES = 4_000_000
# Sample one in this many documents to find common n-grams and words. The sample affects only
# partitioning and encoding, never the results.
SAMPLE_ONE_IN = 50
MAX_CODED_WORDS = 250_000
MIN_COMMON_NGRAM_COUNT = 10
MAX_COMMON_NGRAMS = 1_000_000
COMMON_TABLE_BITS = 23

SPAN_SCHEMA = "doc_id long, variant long, first long, size long"
MAX_HASH_SENTINEL = np.uint64(2**64 - 1)

# Merge adjacent or overlapping spans within each document (gaps and islands).
_IS_SPAN_START_SQL = """
    first > coalesce(max(first + size) OVER (
        PARTITION BY doc_id, variant ORDER BY first, size
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), -1)
"""
_SPAN_NUMBER_SQL = (
    "count_if(opens) OVER (PARTITION BY doc_id, variant ORDER BY first, size)"
)


class WindowPartitioner(NamedTuple):
    """Assigns each window a partition key that depends only on its words."""

    window_words: int
    gram_words: int
    common: np.ndarray

    def keys(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each window's minimiser, or its full hash if all its n-grams are common."""
        ngrams = gram_hashes(word_hashes, self.gram_words)
        bit_indices = _bitmap_indices(ngrams)
        ngrams[(self.common[bit_indices >> 3] >> (bit_indices & 7)) & 1 == 1] = (
            MAX_HASH_SENTINEL
        )
        keys = sliding_minimum(ngrams, self.window_words - self.gram_words + 1)[starts]
        return np.where(
            keys == MAX_HASH_SENTINEL,
            gram_hashes(word_hashes, self.window_words)[starts],
            keys,
        )


def find_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``spans`` and ``kept_text`` for each row.

    A word is removed if it is in a window of ``window_words`` words that also occurs in a document
    with a smaller id. Words are split on ASCII whitespace and compared without normalisation, and
    windows are matched against the original input. ``spans`` lists the removed ranges by ``first``
    (zero-based word index) and ``size``. ``kept_text`` is the text with those spans and their
    trailing whitespace removed.

    Null text is treated as empty, and long texts are not truncated. Rows that share an id are
    processed independently and never compared with each other. Rows with a null id are excluded
    from matching: they neither lose words nor cause removals. Other columns are ignored, and empty
    input returns no rows.
    """
    rows = _with_repeats_removed(docs.select("doc_id", "text"), window_words)
    return rows.select("doc_id", "n_words", "n_removed", "spans", "kept_text")


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove the duplicate passages identified by `find_repeats` from the documents.

    Documents that lose all their words are dropped. Documents that lose none are unchanged, even
    if their text is null. If an ``n_chars`` column exists, it is recomputed for shortened texts.
    All other columns pass through unchanged, regardless of their names.
    """
    used_columns = ("doc_id", "text", "n_chars")
    rows = _with_repeats_removed(
        alias_passthrough_columns(docs, *used_columns), window_words
    )
    updates = {"text": col("kept_text"), "n_chars": char_length("kept_text")}
    updated_columns = {
        field.name: when(
            col("n_removed") > 0, updates[field.name].try_cast(field.dataType)
        ).otherwise(col(field.name))
        for field in docs.schema
        if field.name in updates
    }
    remaining = rows.filter("n_removed = 0 OR n_removed < n_words").withColumns(
        updated_columns
    )
    return restore_columns(remaining, docs, *used_columns)


def find_repeated_spans(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, ``variant`` and ``spans`` for texts with repeats (see `find_repeats`)."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    # Map output depends on batch contents, so a retried task must read rows in the same order.
    texts = materialize_if_expensive(select_texts(docs).filter("doc_id IS NOT NULL"))
    sample, metrics = materialize_with_metrics(
        texts.drop("variant"), _sample_texts, size=total("octet_length(text)")
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(1 + metrics["size"] // BUCKET_BYTES, parallelism)
    gram_words = min(MINIMISER_WORDS, window_words)
    partitioner = WindowPartitioner(
        window_words, gram_words, _build_common_ngram_bitmap(sample, gram_words)
    )
    top_terms = collect_top_terms(
        checkpointed(count_terms(sample, _split_words)), MAX_CODED_WORDS
    )
    codebook = Codebook.of(top_terms["term"].combine_chunks())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pack_super_kmers(batch, partitioner, codebook, n_buckets)

    def find_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for spans in _find_repeats_in_buckets(batches, window_words):
            yield pa.record_batch(list(spans), ["doc_id", "variant", "first", "size"])

    unmerged_spans = (
        texts.mapInArrow(pack_partition, PAYLOAD_SCHEMA)
        .repartitionById(
            min(n_buckets, get_shuffle_partitions(docs.sparkSession)), "bucket"
        )
        .sortWithinPartitions("bucket")
        .mapInArrow(find_partition_spans, SPAN_SCHEMA)
        .distinct()
    )
    return (
        unmerged_spans.selectExpr("*", f"{_IS_SPAN_START_SQL} AS opens")
        .selectExpr("*", f"{_SPAN_NUMBER_SQL} AS span")
        .groupBy("doc_id", "variant", "span")
        .agg(
            expr(
                "struct(min(first) AS first, max(first + size) - min(first) AS size) AS run"
            )
        )
        .groupBy("doc_id", "variant")
        .agg(sort_array(collect_list("run")).alias("spans"))
    )


def pack_super_kmers(
    batch: pa.RecordBatch,
    partitioner: WindowPartitioner,
    codebook: Codebook,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield shuffle payloads. Spans repeated within the batch use a negative bucket and no text."""
    words = _split_words(batch["text"])
    sizes = np.diff(words.offsets)
    origins = np.stack(
        [batch["doc_id"].to_numpy(), batch["variant"].to_numpy(), 0 * sizes, sizes]
    )
    windows = Windows(origins, words.codes, partitioner.window_words)
    is_repeated = windows.repeated()
    local_spans = windows.spans(is_repeated)
    yield pack(
        np.full(local_spans.shape[1], -1 - origins[VARIANT, 0] % n_buckets),
        local_spans,
        [],
    )

    pending = np.flatnonzero(~is_repeated)
    keys = partitioner.keys(words.hashes(), windows.starts[pending])
    runs = run_offsets(
        keys, pending - np.arange(len(pending)), windows.stretch[pending]
    )
    buckets = (keys[runs[:-1]] % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    first = pending[runs[:-1]][order]
    last = pending[runs[1:] - 1][order]
    buckets = buckets[order]
    spans = windows.cover(first, last)
    yield pack(
        buckets,
        spans,
        codebook.pack(words).passages(windows.starts[first], spans[SIZE]),
    )


def _split_words(texts: pa.Array) -> Terms:
    return split_runs(texts).terms()


def _sample_texts(texts: DataFrame) -> DataFrame:
    is_sampled = pmod(xxhash64("doc_id"), lit(SAMPLE_ONE_IN)) == 0
    return written(texts.filter(is_sampled).select("text"))


def _bitmap_indices(ngrams: np.ndarray) -> np.ndarray:
    return ngrams.astype(np.int32) & (2**COMMON_TABLE_BITS - 1)


def _build_common_ngram_bitmap(sample: DataFrame, gram_words: int) -> np.ndarray:
    """Build a fixed-size bitmap marking the hashes of the most frequent n-grams."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams, counts = unique_counts(
                gram_hashes(_split_words(batch["text"]).hashes(), gram_words)
            )
            yield pa.record_batch({"gram": ngrams.view(np.int64), "n": counts})

    frequent_ngrams = checkpointed(
        sample.mapInArrow(count_ngrams, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= MIN_COMMON_NGRAM_COUNT)
    )
    top_ngrams = top_k_by_frequency(
        frequent_ngrams, "gram", MAX_COMMON_NGRAMS
    ).toArrow()
    bitmap = np.zeros(2**COMMON_TABLE_BITS, bool)
    bitmap[_bitmap_indices(top_ngrams["gram"].to_numpy())] = True
    return np.packbits(bitmap, bitorder="little")


def _unpack_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Segments]]:
    """Unpack sorted payloads, yielding ``(bucket, segments)`` for each bucket in each batch."""
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        offsets = run_offsets(buckets)
        for start, end in zip(offsets, offsets[1:]):
            yield buckets[start], unpack_payloads(batch[start:end])


def _find_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[np.ndarray]:
    for bucket, group in groupby(_unpack_by_bucket(batches), itemgetter(0)):
        if bucket < 0:
            yield from (local_spans.origins for _, local_spans in group)
            continue
        buffer, remaining_bytes = [], PORTION_BYTES
        for _, segments in group:
            if remaining_bytes < 0:
                spans, buffer = find_repeated_windows(
                    Segments.concatenate(buffer), window_words, keep_rest=True
                )
                remaining_bytes = max(PORTION_BYTES, len(buffer[0].text))
                yield spans
            buffer.append(segments)
            remaining_bytes -= len(segments.text)
        yield find_repeated_windows(
            Segments.concatenate(buffer), window_words, keep_rest=False
        )[0]


def _with_repeats_removed(rows: DataFrame, window_words: int) -> DataFrame:
    @arrow_udf("struct<n_words: long, n_removed: long, kept_text: string>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_spans(texts, spans)

    rows = materialize_if_expensive(rows)
    repeated_spans = find_repeated_spans(rows, window_words).withColumnRenamed(
        "doc_id", "key"
    )
    keyed = rows.withColumns(
        {"key": col("doc_id").cast("long"), "variant": text_checksum()}
    )
    joined = SparseLookup.of(repeated_spans, ["key", "variant"], written).annotate(
        keyed
    )
    return (
        joined.withColumn("spans", coalesce("spans", array()))
        # Mark the UDF nondeterministic to block filter pushdown, which would evaluate it twice.
        .withColumn(
            "cut", remove_spans_udf.asNondeterministic()(sanitized_text(), "spans")
        ).select("*", "cut.*")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    tokens, (_, bounds) = split_runs(texts), flatten_binary_array(texts)
    text_indices = offsets_to_segment_ids(
        sizes_to_offsets(spans.value_lengths().to_numpy())
    )
    first, size = (field.to_numpy() for field in spans.flatten().flatten())
    first = first + tokens.offsets[text_indices]
    next_word_starts = np.append(tokens.starts, len(tokens.data))[first + size]
    starts = tokens.starts[first]
    ends = np.minimum(next_word_starts, bounds[text_indices + 1])
    kept_bytes = b"".join(
        tokens.data[a:b] for a, b in zip([0, *ends], [*starts, len(tokens.data)])
    )
    n_removed_words, n_removed_bytes = (
        np.bincount(text_indices, lengths, len(texts)).astype(np.int64)
        for lengths in (size, ends - starts)
    )
    kept_texts = binary_array(
        kept_bytes, bounds - sizes_to_offsets(n_removed_bytes)
    ).view(pa.string())
    columns = pa.array(np.diff(tokens.offsets)), pa.array(n_removed_words), kept_texts
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])
