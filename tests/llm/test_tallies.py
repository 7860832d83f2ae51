"""Tests for shuffle serialisation and aggregation of sparse counts."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from treeframe.llm.tallies import KeyCounts, sum_by_key

SIZES = st.integers(0, 62).flatmap(lambda bits: st.integers(0, 2**bits))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 2), SIZES, SIZES)))
def test_key_counts_round_trip_through_rows(entries):
    key_counts = KeyCounts(*np.array(entries, np.int64).reshape(-1, 3).T)
    assert list(zip(*KeyCounts.of_rows(key_counts.rows()))) == entries


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(SIZES, st.integers(1, 2**40))))
def test_counts_are_summed_by_key(entries):
    expected = sum((Counter({key: count}) for key, count in entries * 2), Counter())
    keys, totals = sum_by_key(*np.array(entries * 2, np.int64).reshape(-1, 2).T)
    assert list(zip(keys, totals)) == sorted(expected.items())


def test_small_key_deltas_and_counts_use_two_bytes_per_entry():
    rows = KeyCounts(
        np.zeros(1_000, int), 10**9 + 100 * np.arange(1_000), np.ones(1_000, int)
    ).rows()
    assert len(rows) == 1 and rows.nbytes < 2_050
