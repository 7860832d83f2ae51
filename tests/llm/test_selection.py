"""Tests that hash sampling and top-k selection match a full sort followed by a limit."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import desc, xxhash64

from treeframe.llm.selection import hash_sample, top_k_by_frequency


@pytest.mark.parametrize("total", [0, 30, 50_000])
def test_selections_match_sort_and_limit(spark, total):
    df = spark.range(total).selectExpr("id", "1 + 1000 DIV (1 + id % 977) AS n")
    by_hash = df.orderBy(xxhash64("id"))
    by_count = df.orderBy(desc("n"), "id")
    assert hash_sample(df, "id", 100, total).collect() == by_hash.take(100)
    assert top_k_by_frequency(df, "id", 100).collect() == by_count.take(100)
