"""Tests for rendezvous sharding: reference parity, balance, minimal key movement and edge cases."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    collect_multiset,
    create_docs_df,
    with_conflicting_columns,
)
from tests.support import recorded_plans, collect_sorted_rows, settings
from treeframe import Limit
from treeframe.llm.sharding import (
    assign_shards,
    plan_rebalance,
    shard_for_key,
    write_shards,
)

WEIGHTS = {0: 1, 1: 2.5, 7: 0.5, 9: 0}
NUM_KEYS = 40_000


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(NUM_KEYS).toDF("doc_id")


def test_edge_case_manifest_matches_reference_and_uses_no_python_udfs(spark, any_scale):
    rows = [*EDGE_CASE_DOCS, *((i, "same") for i in range(90)), *[(5, "copy")] * 50]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    with recorded_plans() as plans:
        manifest = collect_multiset(assign_shards(docs, WEIGHTS))
    assert manifest == Counter(brute_force.shard_manifest(rows, WEIGHTS))
    assert not any(
        operator in plan for plan in plans for operator in ("Python", "Arrow", "Pandas")
    )
    assert [row[1:3] for row in manifest if row[0] in (-9, -8)] == [(16, 0)] * 2
    assert [row[1:3] for row in manifest if row[0] == -6] == [(19, zlib.crc32(b"One"))]


def test_shard_sizes_are_proportional_to_weights(ids):
    sizes = dict(ids.groupBy(shard_for_key("doc_id", WEIGHTS)).count().collect())
    expected = {
        shard: NUM_KEYS * weight / 4 for shard, weight in WEIGHTS.items() if weight
    }
    assert sizes == pytest.approx(expected, abs=2 * math.sqrt(NUM_KEYS))


@pytest.mark.parametrize(
    ("after", "column", "shard", "share"),
    [
        pytest.param(11, "new_shard", 10, 1 / 11, id="added"),
        pytest.param(
            dict.fromkeys({*range(10)} - {3}, 1), "old_shard", 3, 1 / 10, id="removed"
        ),
        pytest.param(
            {**dict.fromkeys(range(10), 1), 4: 3}, "new_shard", 4, 0.15, id="heavier"
        ),
    ],
)
def test_rebalance_minimises_key_movement(ids, after, column, shard, share):
    move_counts = dict(plan_rebalance(ids, 10, after).groupBy(column).count().collect())
    assert move_counts == {shard: pytest.approx(share * NUM_KEYS, rel=0.06)}


def test_shard_depends_only_on_key_value_not_type(spark):
    df = spark.range(50).selectExpr("id", "int(id) AS _key", "string(id) AS `a.b`")
    shards = collect_sorted_rows(
        df.select(*(shard_for_key(name, 7) for name in df.columns))
    )
    assert all(len(set(row)) == 1 for row in shards) and len(set(shards)) == 7
    docs = create_docs_df(spark, [(i, str(i % 3)) for i in range(30)])
    assert (
        len(
            collect_multiset(
                assign_shards(docs, 100, key="text"), "text_crc32", "shard"
            )
        )
        == 3
    )


def test_hot_key_slots_are_assigned_across_multiple_partitions(spark):
    docs = spark.range(0, 4_000, numPartitions=4).selectExpr(
        "1L AS doc_id", "'x' AS text"
    )
    with settings(
        spark, {Limit.GROUP_ROWS.setting: 100, "spark.sql.adaptive.enabled": False}
    ):
        assignments = collect_sorted_rows(
            assign_shards(docs, 5).selectExpr("slot", "spark_partition_id()")
        )
    assert [slot for slot, _ in assignments] == list(range(4_000))
    assert len({partition_id for _, partition_id in assignments}) > 2


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS))
    shard_col = write_shards(docs, 3, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert shard_col == "shard_" and stored_df.drop(shard_col).dtypes == docs.dtypes
    uniform_weights = dict.fromkeys(range(3), 1)
    expected = [
        (*row, brute_force.rendezvous_shard(row[0], uniform_weights))
        for row in EDGE_CASE_DOCS
    ]
    assert collect_multiset(stored_df, "doc_id", "text", shard_col) == Counter(expected)


def test_empty_input_returns_empty_manifest(spark):
    assert not collect_multiset(assign_shards(create_docs_df(spark, []), 3))


@pytest.mark.parametrize(
    "shards", [0, {}, {0: 0}, {0: 1, 1: -1}, {0: math.inf}, {0: math.nan}]
)
def test_rejects_invalid_shard_weights(spark, shards):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("doc_id", shards)
