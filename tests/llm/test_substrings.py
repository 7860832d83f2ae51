"""Tests for substring deduplication against a brute-force reference."""

from __future__ import annotations

import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    collect_multiset,
    create_docs_df,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings
from treeframe.llm import substrings, windows
from treeframe.llm.parcels import unpack_payloads
from treeframe.llm.substrings import find_repeats, remove_repeats
from treeframe.llm.tokens import split_runs
from treeframe.llm.word_codes import Codebook, split_packed

BOILERPLATE = generate_text("notice", 30)


def summarise_repeats(repeats_df):
    rows = collect_sorted_rows(
        repeats_df, "doc_id", "n_words", "n_removed", "kept_text"
    )
    return Counter(
        (*fields, " ".join(brute_force.words(text))) for *fields, text in rows
    )


def build_shuffle_payloads(texts, bitmap_fill=0, n_buckets=50, coded=()):
    ids = np.arange(len(texts))
    batch = pa.record_batch({"doc_id": ids, "variant": ids, "text": texts})
    common_ngram_bitmap = np.full(
        2**substrings.COMMON_TABLE_BITS // 8, bitmap_fill, np.uint8
    )
    partitioner = substrings.WindowPartitioner(13, 3, common_ngram_bitmap)
    codebook = Codebook.of(pa.array(coded, pa.string()))
    _, payloads = substrings.pack_super_kmers(batch, partitioner, codebook, n_buckets)
    return payloads


def test_repeats_match_brute_force_on_boilerplate_duplicates_and_edge_cases(
    spark, any_scale
):
    rows = [
        (
            i,
            f"{generate_text(i, i % 20)}\n{BOILERPLATE}\n{generate_text(-i - 1, i % 7)}",
        )
        for i in range(200)
    ]
    rows += [
        (i, replace_random_words(generate_text("copied", 90), i, changes=i % 3))
        for i in range(200, 260)
    ]
    rows += [
        (260, " ".join(BOILERPLATE.split()[:12])),
        (261, " ".join(BOILERPLATE.split()[5:18])),
    ]
    rows += [(262, BOILERPLATE.upper()), (263, "la " * 50), (264, "la " * 20)]
    rows += [*EDGE_CASE_DOCS, (265, dict(EDGE_CASE_DOCS)[-4][-500:])]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 9}):
        actual = summarise_repeats(
            find_repeats(with_conflicting_columns(create_docs_df(spark, rows)))
        )
    assert actual == Counter(brute_force.deduplicate_substrings(rows))


@pytest.mark.parametrize("length", [1, 6])
def test_common_ngrams_and_oversized_buckets_do_not_affect_results(
    spark, monkeypatch, length
):
    monkeypatch.setattr(substrings, "SAMPLE_ONE_IN", 2)
    monkeypatch.setattr(substrings, "PORTION_BYTES", 100)
    rng = random.Random(length)
    rows = [
        (i, " ".join(rng.choices("abcde", [9, 5, 2, 1, 1], k=i % 40)))
        for i in range(150)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        actual = summarise_repeats(find_repeats(create_docs_df(spark, rows), length))
    assert actual == Counter(brute_force.deduplicate_substrings(rows, length))


def test_remove_repeats_preserves_whitespace_and_drops_emptied_documents(spark):
    rows = [
        (1, "a b c d"),
        (2, " x\ty\na  b c d\nz \n b c d"),
        (3, "b c d\n"),
        (4, None),
        (5, " "),
        (None, "a b c"),
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, rows)).selectExpr(
        "*", "-1 AS n_chars"
    )
    deduped_df = remove_repeats(docs_df, window_words=3)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_chars") == [
        (None, "a b c", -1),
        (1, "a b c d", -1),
        (2, " x\ty\nz \n ", 9),
        (4, None, -1),
        (5, " ", -1),
    ]
    assert find_repeats(docs_df, 3).filter("doc_id = 2").first().spans == [
        (2, 4),
        (7, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not collect_multiset(remove_repeats(create_docs_df(spark, [])))


def test_windows_are_compared_by_their_words_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        windows, "gram_hashes", lambda hashes, length: np.zeros_like(hashes)
    )
    origins = np.array([[7, 5], [0, 0], [0, 0], [4, 4]])
    word_windows = windows.Windows(
        origins, np.array([1, 2, 3, 4, 2, 1, 2, 3], np.int32), length=2
    )
    assert word_windows.repeated().tolist() == [True, True, False, False, False, False]


def test_consecutive_windows_are_merged_and_deduplicated_before_shuffle():
    sizes = unpack_payloads(
        build_shuffle_payloads([generate_text(1, 5_000)] * 9)
    ).origins[windows.SIZE]
    assert (sizes - 12).sum() == 5_000 - 12
    assert sizes.sum() < 3.3 * 5_000


def test_unpacks_mixed_compressed_and_uncompressed_payloads():
    words = generate_text(2, 3_000).split()
    small, large = (
        build_shuffle_payloads([" ".join(words)], n_buckets=count)
        for count in (10**8, 2)
    )
    assert not small["compressed"][0].as_py() and large["compressed"][0].as_py()
    origins, text = unpack_payloads(pa.concat_batches([small, large, small]))
    assert origins.shape[1] == 3 * unpack_payloads(large).origins.shape[1]
    spans = zip(origins[windows.FIRST], origins[windows.SIZE])
    assert text.decode().split() == [
        word for start, size in spans for word in words[start : start + size]
    ]


def test_dictionary_encoding_is_one_to_one():
    # Include control characters and others whose bytes match the leading bytes of the codes.
    characters = [
        chr(code_point)
        for code_point in range(0x900)
        if chr(code_point) not in string.whitespace
    ]
    vocabulary = [
        *characters,
        "\U0010ffff",
        "\x00\x00",
        *(f"w{i}" for i in range(9_000)),
    ]
    words = [*vocabulary, *random.Random(5).choices(vocabulary, k=20_000)]
    codebook = Codebook.of(pa.array(vocabulary[1::2]))
    assert {len(code) for code in codebook.codes.to_pylist()} == {1, 2, 3}
    raw_terms = split_runs(pa.array(["", "\t \n".join(words), ""])).terms()
    assert np.array_equal(
        split_packed(codebook.pack(raw_terms).data).terms().codes, raw_terms.codes
    )


def test_dictionary_encoding_halves_payloads_too_small_to_compress():
    text = generate_text(3, 3_000)
    raw, encoded = (
        unpack_payloads(
            build_shuffle_payloads([text], n_buckets=10**8, coded=vocabulary)
        )
        for vocabulary in ([], sorted(set(text.split())))
    )
    assert np.array_equal(encoded.origins, raw.origins)
    assert len(encoded.text) < len(raw.text) / 2


def test_windows_of_common_ngrams_are_distributed_across_buckets():
    text = " ".join(random.Random(4).choices("ab", k=3_000))
    skewed, balanced = (
        build_shuffle_payloads([text], bitmap_fill) for bitmap_fill in (0x00, 0xFF)
    )
    assert len(skewed) <= 8 and len(balanced) == 50
