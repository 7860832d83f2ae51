"""Test cross-tokenizer alignment against the tokenizer libraries and a byte-level reference."""

from __future__ import annotations

import random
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
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, create_df
from treeframe.llm.alignment import (
    A_ENDS,
    B_ENDS,
    align_documents,
    count_links,
    groups_text,
    link_positions,
    merge_in_lockstep,
    summarise_alignments,
)
from treeframe.llm.queries import SECOND_TOKENIZER, TOKENIZER
from treeframe.llm.spelling import JointEncoder, WordTokenizer, EncodedTexts
from treeframe.llm.tokenizer import tokenizer_path
from treeframe.operators.staging import written

# Fuzz inputs include special tokens and the marker that SentencePiece treats as a space.
FRAGMENTS = [
    *"     \n\r\t\x00\x1c\x85  　",
    *"a I the 's 'll é ß 12 , .\r 日本 мир 𒀀 😀 ﬁ <s> </s> <unk> <0x41> <|endoftext|>".split(
        " "
    ),
]


def generate_fuzz_text(seed):
    rng = random.Random(seed)
    return "".join(
        rng.choices(FRAGMENTS + ["▁"] * (seed % 7 == 0), k=rng.randrange(25))
    )


@pytest.fixture(scope="module")
def spellers():
    return [
        WordTokenizer.load(tokenizer_path(name))
        for name in (TOKENIZER, SECOND_TOKENIZER)
    ]


def test_per_word_encoding_matches_reference_tokenizers(spellers):
    encoder = JointEncoder(spellers)
    for start in range(0, 3_000, 500):
        texts = [generate_fuzz_text(seed) for seed in range(start, start + 500)]
        encodings = [
            np.split(batch.ids, batch.offsets[1:-1])
            for batch in encoder(pa.array(texts))
        ]
        for text, *actual in zip(texts, *encodings):
            expected = [
                [token_id for token_id, _ in seq]
                for seq in brute_force.tokenize_with_both(text)
            ]
            assert [ids.tolist() for ids in actual] == expected, text


@pytest.mark.parametrize("lane_tokens", [1, 3, 1_000])
def test_merge_emits_one_step_per_token_boundary_for_any_lane_size(lane_tokens):
    rng = np.random.default_rng(1)
    doc_offsets = np.array([0, 0, 1, 40, 40, 700, 702, 702])
    end_offsets = [
        np.union1d(rng.integers(1, 702, n), doc_offsets[doc_offsets > 0])
        for n in (300, 90)
    ]
    encodings = (
        EncodedTexts(ends, np.searchsorted(ends, doc_offsets, "right"), ends)
        for ends in end_offsets
    )
    steps, offsets = merge_in_lockstep(*encodings, lane_tokens)
    all_ends = np.union1d(*end_offsets)
    expected = A_ENDS * np.isin(all_ends, end_offsets[0]) + B_ENDS * np.isin(
        all_ends, end_offsets[1]
    )
    assert steps.tolist() == expected.tolist()
    assert offsets.tolist() == np.searchsorted(all_ends, doc_offsets, "right").tolist()


def test_alignment_with_tied_link_counts(spark):
    # A splits the first text as ab|c|d, and B as a|bc|d. The last is one token for A and two for B.
    rows = [
        (1, [1, 2, 3], [7, 8, 9], bytes([2, 1, 3, 3])),
        (2, [], [], b""),
        (3, [3], [9, 7], bytes([2, 3])),
    ]
    aligned_df = create_df(
        spark, rows, "doc_id long, a_ids array<int>, b_ids array<int>, steps binary"
    )
    assert collect_sorted_rows(
        aligned_df.select("doc_id", groups_text(), link_positions())
    ) == [
        (1, "1,2|7,8;3|9", [(0, 0), (0, 1), (1, 1), (2, 2)]),
        (2, "", []),
        (3, "3|9,7", [(0, 0), (0, 1)]),
    ]
    counts_df = count_links(aligned_df)
    assert collect_sorted_rows(counts_df.filter("is_best"), "a_id", "b_id", "n") == [
        *((a_id, b_id, 1) for a_id, b_id in [(1, 7), (1, 8), (2, 8), (3, 7)]),
        (3, 9, 2),
    ]
    assert collect_sorted_rows(
        summarise_alignments(aligned_df, counts_df.filter("a_id > 1"))
    ) == [
        (1, 3, 3, 2, 4, 2, 3),
        (2, 0, 0, 0, 0, 0, 0),
        (3, 1, 2, 1, 2, 2, 3),
    ]


def test_edge_cases_match_reference_for_any_join_strategy(spark, spellers):
    rows = [
        *EDGE_CASE_DOCS,
        *((i, generate_fuzz_text(i)) for i in range(60)),
        (99, f"{generate_text(1)} ▁"),
    ]
    aligned_df = written(
        align_documents(
            with_conflicting_columns(create_docs_df(spark, rows)), *spellers
        )
    )
    groups_df = aligned_df.withColumn("groups", groups_text())
    counts_df = written(count_links(aligned_df))
    expected = Counter(brute_force.alignment_summaries(rows))
    assert (99, 0, 0, 0, 0, 0, 0, "") in expected
    for broadcast_pairs in (0, 40):
        actual_df = summarise_alignments(
            groups_df, counts_df, ["doc_id", "groups"], broadcast_pairs
        )
        assert (
            collect_multiset(actual_df, *actual_df.drop("groups").columns, "groups")
            == expected
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no tokens"])
def test_handles_input_without_tokens(spark, spellers, rows):
    aligned_df = written(align_documents(create_docs_df(spark, rows), *spellers))
    actual_df = summarise_alignments(aligned_df, count_links(aligned_df))
    assert collect_sorted_rows(actual_df) == [(doc_id, *[0] * 6) for doc_id, _ in rows]
