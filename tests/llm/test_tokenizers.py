"""Tests for pre-tokenization, token counts, the BPE automaton and codec against ``tokenizers``."""

from __future__ import annotations

import random
import sys
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    collect_multiset,
    create_docs_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, create_df
from treeframe.llm.automaton import TokenAutomaton
from treeframe.llm.bpe import BpeCodec, decode_documents, encode_documents
from treeframe.llm.queries import TOKENIZER
from treeframe.llm.token_counts import count_tokens
from treeframe.llm.tokenizer import (
    PreTokenizer,
    TokenizerFile,
    token_bytes,
    token_text,
    tokenizer_path,
)

# Synthetic fragments that combine to cover every kind of pre-token boundary.
FRAGMENTS = [
    *"   \n\t\r\x1c\x85\u00a0\u3000''!.<|0²stdmS\x00é\u0301中😀",
    *("'re", "'ll", "'ve", "the", "aaaa", "====", "<|endoftext|>", "<|endoftext"),
]


def generate_fuzz_texts(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


ROWS = [*EDGE_CASE_DOCS, *enumerate(generate_fuzz_texts(3_000, 0))]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module")
def expected_ids(library):
    return [
        library.encode(text or "", add_special_tokens=False).ids for _, text in ROWS
    ]


@pytest.fixture(scope="module")
def codec():
    return BpeCodec(tokenizer_path(TOKENIZER))


def test_pre_tokens_match_reference_for_every_code_point(library):
    code_points = (cp for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp < 0xE000)
    texts = [*generate_fuzz_texts(5_000, 1), "".join(map(chr, code_points))]
    terms = PreTokenizer([])(pa.array(texts))
    actual = terms.distinct.take(terms.codes).to_pylist()
    for text, start, end in zip(texts, terms.offsets, terms.offsets[1:]):
        expected = [
            token_bytes(token)
            for token, _ in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert actual[start:end] == expected


@pytest.mark.parametrize("seed", range(10))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    automaton = TokenAutomaton.compile(merges)
    for letters in (
        sequence for size in range(11) for sequence in product(tokens[:2], repeat=size)
    ):
        expected = b"".join(b"<%s>" % letter for letter in letters)
        for left, right in merges:
            expected = expected.replace(
                b"<%s><%s>" % (left, right), b"<%s>" % (left + right)
            )
        arcs = automaton.path(b"".join(letters))
        assert b"".join(b"<%s>" % automaton.labels[arc] for arc in arcs) == expected


def test_automaton_matches_reference_on_concatenated_tokens(library, codec):
    rng, automaton = random.Random(2), codec.automaton
    for label in automaton.labels:
        word = label + b"".join(rng.choices(automaton.labels, k=rng.randrange(3)))
        expected = [token.id for token in library.model.tokenize(token_text(word))]
        assert [codec.id_of_arc[arc] for arc in automaton.path(word)] == expected


def test_encoding_matches_reference_and_round_trips(spark, codec, expected_ids):
    docs_df = with_conflicting_columns(
        create_df(spark, ROWS, "doc_id bigint, text string")
    )
    decoded_df = decode_documents(encode_documents(docs_df, codec), codec)
    expected = [
        (doc_id, ids, text or "") for (doc_id, text), ids in zip(ROWS, expected_ids)
    ]
    assert list(map(tuple, decoded_df.collect())) == expected
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, library, codec):
    rng = random.Random(3)
    sequences = [rng.choices([*range(256), 50_256, 60_000], k=8) for _ in range(300)]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    sequences += [None, [None, -1, 0]]
    encoded_df = create_df(spark, enumerate(sequences), "doc_id int, ids array<int>")
    actual = collect_sorted_rows(decode_documents(encoded_df, codec), "doc_id", "text")
    assert [text for _, text in actual] == [*expected, "", "!"]


@pytest.mark.parametrize("broadcast_terms", [0, 50, 10**6])
def test_token_counts_match_reference_for_every_join_strategy(
    spark, expected_ids, broadcast_terms
):
    docs_df = with_conflicting_columns(create_docs_df(spark, ROWS))
    assert collect_multiset(
        count_tokens(docs_df, tokenizer_path(TOKENIZER), broadcast_terms)
    ) == Counter(
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(ROWS, expected_ids)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_handles_input_without_tokens(spark, codec, rows):
    docs_df = create_docs_df(spark, rows)
    assert collect_sorted_rows(count_tokens(docs_df, tokenizer_path(TOKENIZER))) == [
        (i, 0, 0) for i, _ in rows
    ]
    decoded_df = decode_documents(encode_documents(docs_df, codec), codec)
    assert collect_sorted_rows(decoded_df) == [(doc_id, [], "") for doc_id, _ in rows]


def test_rejects_unsupported_tokenizers_and_out_of_order_merges():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerFile.load(tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="out of order"):
        TokenAutomaton.compile([(b"ab", b"c"), (b"a", b"b")])
