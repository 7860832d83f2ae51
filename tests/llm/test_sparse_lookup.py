"""Tests that SparseLookup matches a left join while avoiding a shuffle of unmatched rows."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpora import generate_text
from tests.support import get_physical_plan, settings, create_df
from treeframe import Limit
from treeframe.llm import sparse_lookup
from treeframe.llm.simhash import drop_near_duplicates
from treeframe.llm.sparse_lookup import SparseLookup
from treeframe.operators.staging import written

NO_BROADCAST = {Limit.BROADCAST_BYTES.setting: 0, Limit.GROUP_ROWS.setting: 50}
# One hot key accounts for a third of the rows, and some rows have a null key.
ROWS = [(key, f"text {key}") for key in [*range(-200, 200), *[10] * 250, *[None] * 100]]
ANNOTATIONS = {key: f"finding {key}" for key in range(-100, 260, 10)}


def annotate_rows(spark, findings):
    lookup_df = create_df(spark, list(findings.items()), "key bigint, finding string")
    df = create_df(spark, ROWS, "key bigint, text string")
    with settings(spark, NO_BROADCAST):
        return SparseLookup.of(lookup_df, ["key"]).annotate(df)


@pytest.mark.parametrize(
    ("findings", "words", "sifts"),
    [
        (ANNOTATIONS, sparse_lookup.SIEVE_WORDS, True),
        (ANNOTATIONS, 2, True),
        (dict.fromkeys(range(150), "finding"), 1, False),
        ({}, 1, False),
    ],
    ids=["roomy sieve", "false alarms", "full sieve", "no findings"],
)
def test_annotate_matches_left_join(spark, monkeypatch, findings, words, sifts):
    monkeypatch.setattr(sparse_lookup, "SIEVE_WORDS", words)
    joined_df = annotate_rows(spark, findings)
    assert ("Union" in get_physical_plan(joined_df)) == sifts
    expected = Counter((key, text, findings.get(key)) for key, text in ROWS)
    assert Counter(map(tuple, joined_df.collect())) == expected


def test_unmatched_rows_are_not_shuffled(spark, monkeypatch):
    shuffled_keys = []
    original_join = SparseLookup._salted_join

    def join_spy(lookup, df, lookup_df, how):
        shuffled_keys.extend(row.key for row in df.collect())
        return original_join(lookup, df, lookup_df, how)

    monkeypatch.setattr(SparseLookup, "_salted_join", join_spy)
    annotate_rows(spark, ANNOTATIONS)
    assert Counter(shuffled_keys) == Counter(
        key for key, _ in ROWS if key in ANNOTATIONS
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    rows = [(doc_id, generate_text(doc_id % 30)) for doc_id in range(36)]
    deduped_df = drop_near_duplicates(
        written(create_df(spark, rows, "doc_id bigint, text string"))
    )
    assert "hashpartitioning" not in get_physical_plan(deduped_df)
    assert sorted(map(tuple, deduped_df.collect())) == rows[:30]


def test_deduplicates_repeated_rows_under_every_plan(spark, any_scale):
    unique_rows = [
        (1, generate_text(1)),
        (2, generate_text(2)),
        (None, generate_text(3)),
        (4, None),
        (5, generate_text(5)),
    ]
    duplicate_rows = [
        *unique_rows[:1] * 40,
        unique_rows[2],
        (None, generate_text(2)),
        *[(9, generate_text(2))] * 2,
        (4, ""),
    ]
    docs_df = create_df(
        spark, unique_rows + duplicate_rows, "doc_id bigint, text string"
    )
    actual = [
        (doc_id, text or None)
        for doc_id, text in drop_near_duplicates(docs_df).collect()
    ]
    assert Counter(actual) == Counter(unique_rows)
