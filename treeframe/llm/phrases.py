"""Compute exact counts of frequent phrases in a corpus using Rabin-Karp fingerprints.

Nearly all word n-grams are rare, and materializing them as strings would take ten times the size
of the corpus. Instead:

1. Store the texts in pages. A polynomial prefix hash over a page's word hashes gives each n-gram's
   fingerprint with one subtraction (Karp and Rabin 1987).
2. Sort each page's distinct n-grams by fingerprint and send each bucket a slice of that list. A
   page sends each phrase once, however frequent it is. The page id and list index point to the
   n-gram's occurrences at no extra cost, since a slice only records its start index.
3. Sum the counts in each bucket and send the pointers of frequent fingerprints back to their pages.
4. Decode only those n-grams and aggregate them by text. A hash collision can only inflate a
   fingerprint's count, and this step removes the resulting false positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
)

from treeframe.functions.sql import total
from treeframe.llm.arrays import (
    mixed,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from treeframe.llm.documents import sanitized_text
from treeframe.llm.tallies import (
    PACKED_COUNTS_SCHEMA,
    KeyCounts,
    split_batches,
    decode_keys,
    row_sizes,
)
from treeframe.llm.tokens import Tokens, hash_strings, flatten_binary_array, split_runs
from treeframe.operators.staging import (
    materialize_with_metrics,
    release,
    repartition_if_small,
    written,
)
from treeframe.session import get_shuffle_partitions

UNKNOWN_LANGUAGE = "und"
# BREAKS are phrase boundaries. GAPS only separate words.
BREAKS, GAPS = b".,;:!?\n\x0b\x0c\r", b" \t"
GAP, WORD, BREAK = range(3)
BYTE_KINDS = bytes(
    BREAK if byte in BREAKS else GAP if byte in GAPS else WORD for byte in range(256)
)

# Base of the polynomial hash. It is odd, so it is invertible modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15
# Number of n-grams per bucket, and of bits that distinguish fingerprints within a bucket. The
# effective fingerprint length grows with the corpus, keeping the collision rate constant.
BUCKET_GRAMS, RESIDUE_BITS = 4_000_000, 23
# Bytes of page data per task. Each task decodes and pre-aggregates its phrases before the shuffle.
TASK_PAGE_BYTES = 64 * 2**20


class PhraseCounts(NamedTuple):
    """Materialized phrase counts (``lang, phrase, n_words, n``) and word totals (``lang, n``)."""

    phrases: DataFrame
    totals: DataFrame


class TokenizedPage:
    """A page of texts tokenized into words.

    An n-gram *occurrence* is encoded as ``first_word_index * max_words + (n - 1)``.
    """

    def __init__(self, stored: pa.BinaryScalar, max_words: int) -> None:
        batch = pa.ipc.open_stream(stored.as_buffer()).read_next_batch()
        runs = split_runs(batch["text"], BYTE_KINDS)
        run_kinds = np.frombuffer(BYTE_KINDS, np.uint8)[
            np.frombuffer(runs.data, np.uint8)[runs.starts]
        ]
        word_indices = np.flatnonzero(run_kinds == WORD)
        languages = batch["lang"].dictionary_encode()
        offsets = np.searchsorted(word_indices, runs.offsets)
        text_ids = offsets_to_segment_ids(offsets)
        self.words = Tokens(
            runs.data, runs.starts[word_indices], runs.ends[word_indices], offsets
        )
        self.piece = word_indices - np.arange(len(word_indices)) + text_ids
        self.languages = languages.dictionary
        self.language = languages.indices.to_numpy()[text_ids]
        self.longest = max_words

    def ngrams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first occurrence, count and fingerprint of each distinct n-gram on the page."""
        terms = self.words.terms()
        max_words = self.longest
        codes = terms.codes.astype(np.int64) * len(self.languages) + self.language
        hashes = mixed(
            terms.hashes() + mixed(hash_strings(self.languages))[self.language]
        )
        prefix_hashes = np.append(
            np.uint64(0), np.cumsum(hashes * _powers(HASH_BASE, len(codes)))
        )
        inverse_powers = _powers(pow(HASH_BASE, -1, 2**64), len(codes))

        def compute_fingerprints(
            starts: np.ndarray, last_offset: np.ndarray | int
        ) -> np.ndarray:
            return (
                prefix_hashes[starts + last_offset + 1] - prefix_hashes[starts]
            ) * inverse_powers[starts]

        def build_sort_keys(last_offset: int) -> np.ndarray:
            end_segments = self.piece[last_offset:]
            starts = np.flatnonzero(self.piece[: len(end_segments)] == end_segments)
            occurrences = (starts * max_words + last_offset).view(np.uint64)
            return (
                compute_fingerprints(starts, last_offset)
                >> occurrence_bits
                << occurrence_bits
                | occurrences
            )

        occurrence_bits = (max_words * len(codes)).bit_length()
        sorted_keys = np.sort(
            np.concatenate(
                [build_sort_keys(last_offset) for last_offset in range(max_words)]
            )
        )
        occurrences = (sorted_keys & (2**occurrence_bits - 1)).view(np.int64)
        starts = occurrences // max_words
        last_offsets = occurrences - starts * max_words
        # Equal fingerprints are now adjacent. Compare their words to rule out hash collisions.
        word_codes = (
            codes[starts + np.minimum(last_offsets, i)] for i in range(max_words)
        )
        runs = run_offsets(last_offsets, *word_codes)
        run_starts = runs[:-1]
        return (
            occurrences[run_starts],
            np.diff(runs),
            compute_fingerprints(starts[run_starts], last_offsets[run_starts]),
        )

    def spelled(self, occurrences: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Decode each occurrence into its language and phrase text."""
        starts, last_offsets = np.divmod(occurrences, self.longest)
        words = self.words.texts(concat_ranges(starts, last_offsets + 1))
        phrases = pc.binary_join(
            to_list_array(words, sizes_to_offsets(last_offsets + 1)), pa.scalar(b" ")
        )
        return self.languages.take(self.language[starts]), phrases.cast(pa.string())


def find_frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, residue_bits: int = RESIDUE_BITS
) -> PhraseCounts:
    """Find phrases of 1 to ``max_words`` words occurring at least ``min_count`` times in a ``lang``.

    ASCII letters are lowercased, words are split on `GAPS`, phrases never span `BREAKS`, and
    overlapping occurrences are counted. A phrase's words are joined with spaces. ``residue_bits``
    does not affect the result.

    Texts are not truncated. Null text is treated as empty and a null language as
    `UNKNOWN_LANGUAGE`. Duplicate rows are each counted, other columns are ignored, and empty input
    returns no rows.
    """
    if min(min_count, max_words, residue_bits) < 1:
        raise ValueError("The count, the length and the residue must be at least 1")
    spark = docs.sparkSession
    pages, metrics = materialize_with_metrics(
        _pack_pages(docs),
        written,
        words=total("n_words"),
        size=total("length(content)"),
    )
    n_buckets = max(
        -(-metrics["words"] * max_words // BUCKET_GRAMS), get_shuffle_partitions(spark)
    )
    n_tasks = max(
        -(-metrics["size"] // TASK_PAGE_BYTES), spark.sparkContext.defaultParallelism
    )

    def emit_fingerprint_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page_id, content in zip(batch["page"], batch["content"]):
                yield _bucket_fingerprint_counts(
                    TokenizedPage(content, max_words), page_id, n_buckets, residue_bits
                )

    def emit_frequent_pointers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pointers in _find_frequent_pointers(batches, min_count, residue_bits):
            yield pointers.rows().select(["address", "keys"]).rename_columns(
                ["page", "places"]
            )

    def decode_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, encoded_indices in zip(
                batch["content"], batch["places"].fill_null([])
            ):
                yield from _extract_phrases(
                    TokenizedPage(content, max_words),
                    decode_keys(encoded_indices.values)[0],
                )

    pointers = (
        pages.mapInArrow(
            emit_fingerprint_counts, f"{PACKED_COUNTS_SCHEMA}, page long, start long"
        )
        .repartitionById(n_buckets, col("address").cast("int"))
        .mapInArrow(emit_frequent_pointers, "page long, places binary")
        .repartition(n_tasks, "page")
        .groupBy("page")
        .agg(collect_list("places").alias("places"))
    )
    exact_counts = written(
        pages.repartition(n_tasks, "page")
        .join(pointers.hint("shuffle_hash"), "page", "left")
        .mapInArrow(decode_phrases, "lang string, phrase string, n long")
        .groupBy("lang", "phrase")
        .agg(F.sum("n").alias("n"))
        .filter(f"n >= {min_count} OR phrase = ''")
    )
    release(pages)
    n_words_expr = "size(split(phrase, ' ')) AS n_words"
    return PhraseCounts(
        exact_counts.filter("phrase <> ''").selectExpr(
            "lang", "phrase", n_words_expr, "n"
        ),
        exact_counts.filter("phrase = ''").select("lang", "n"),
    )


def _pack_pages(docs: DataFrame) -> DataFrame:
    """Pack each batch of texts into one compressed row, with a page id for pointers to reference."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            lowercased = pa.record_batch(
                {"lang": batch["lang"], "text": pc.ascii_lower(batch["text"])}
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, lowercased.schema, options=options) as writer:
                writer.write(lowercased)
            byte_kinds = np.frombuffer(
                flatten_binary_array(lowercased["text"])[0].translate(BYTE_KINDS),
                np.uint8,
            )
            word_count_bound = np.count_nonzero(
                (byte_kinds[1:] == WORD) & (byte_kinds[:-1] != WORD)
            ) + len(lowercased)
            columns = [[word_count_bound], [sink.getvalue().to_pybytes()]]
            yield pa.record_batch(columns, ["n_words", "content"])

    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    texts = repartition_if_small(
        docs.select(lang.alias("lang"), sanitized_text().alias("text"))
    )
    pages = texts.mapInArrow(serialize_batches, "n_words long, content binary")
    return pages.withColumn("page", monotonically_increasing_id())


def _bucket_fingerprint_counts(
    page: TokenizedPage, page_id: pa.Scalar, n_buckets: int, residue_bits: int
) -> pa.RecordBatch:
    """Return one row per bucket with its residues, counts and ``start`` in the page's n-gram list."""
    _, counts, fingerprints = page.ngrams()
    short_hashes = (fingerprints // -(-(2**64) // (n_buckets << residue_bits))).view(
        np.int64
    )
    bucket_counts = KeyCounts(
        short_hashes >> residue_bits, short_hashes & (2**residue_bits - 1), counts
    )
    batch = bucket_counts.rows().append_column(
        "start", pa.array(bucket_counts.runs()[:-1])
    )
    return batch.add_column(
        batch.num_columns - 1, "page", pa.repeat(page_id, len(batch))
    )


def _find_frequent_pointers(
    batches: Iterable[pa.RecordBatch], min_count: int, residue_bits: int
) -> Iterator[KeyCounts]:
    """Yield the n-gram indices of a bucket's frequent fingerprints, keyed by page.

    A pointer is emitted immediately if its fingerprint is already frequent, so fewer than
    ``min_count`` pointers are buffered per fingerprint, no matter how many pages contain it.
    """
    totals = np.zeros(2**residue_bits, np.int64)
    pending = []
    for batch in split_batches(batches):
        (_, residues, counts), sizes = KeyCounts.of_rows(batch), row_sizes(batch)
        page_ids = batch["page"].to_numpy()
        starts = batch["start"].to_numpy()
        pointers = KeyCounts(
            np.repeat(page_ids, sizes), concat_ranges(starts, sizes), counts
        )
        np.add.at(totals, residues, counts)
        is_frequent = totals[residues] >= min_count
        yield pointers.take(is_frequent)
        pending.append((residues[~is_frequent], pointers.take(~is_frequent)))
    for residues, pointers in pending:
        yield pointers.take(totals[residues] >= min_count)


def _extract_phrases(
    page: TokenizedPage, ngram_indices: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield phrase counts for the given n-grams. The empty phrase holds per-language word totals."""
    occurrences, counts, _ = page.ngrams()
    column_names = ["lang", "phrase", "n"]
    n_words = np.bincount(page.language, None, len(page.languages))
    yield pa.record_batch(
        [*page.spelled(occurrences[ngram_indices]), counts[ngram_indices]], column_names
    )
    yield pa.record_batch(
        [page.languages, pa.repeat("", len(n_words)), n_words], column_names
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
