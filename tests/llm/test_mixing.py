"""Tests for source mixing: parity with a reference scheduler, fairness and edge cases."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.brute_force import earliest_deadline_first
from tests.llm.corpora import collect_multiset, with_conflicting_columns
from tests.support import recorded_plans, collect_sorted_rows, settings, create_df
from treeframe.llm.apportionment import SourceSizes
from treeframe.llm.fair_cycle import fair_cycle
from treeframe.llm.mixing import mix_sources, schedule_sources, with_stored_positions
from treeframe.llm.queries import mixture_quotas
from treeframe.operators.staging import written

COLUMNS = "doc_id bigint, source string"


def create_corpus_df(spark, sizes):
    return create_df(spark, enumerate(Counter(sizes).elements()), COLUMNS)


@pytest.mark.parametrize(
    "weights",
    [
        pytest.param({"a": 0.5, "b": 0.3, "c": 0.2}, id="decimal"),
        pytest.param({"a": 1, "b": 1, "c": 1}, id="all deadlines tie"),
        pytest.param(
            {"a": 23, **dict.fromkeys("bcdefgh", 1), "i": 7},
            id="releases hold one back",
        ),
    ],
)
def test_every_prefix_is_within_one_block_of_target_weights(spark, weights):
    exact_weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    shares = {
        name: weight / sum(exact_weights.values())
        for name, weight in exact_weights.items()
    }
    sizes = {name: int(400 * share) + 5 for name, share in shares.items()}
    rows = schedule_sources(
        create_corpus_df(spark, sizes), weights, block_docs=3
    ).collect()

    assert sorted(row.doc_id for row in rows) == list(range(sum(sizes.values())))
    assert len({row.position for row in rows}) == len(rows)
    assert all(
        row.release <= row.slot == row.position // 3 < row.deadline for row in rows
    )
    assert all(row.target_weight == pytest.approx(shares[row.source]) for row in rows)
    order = [
        name
        for _, name in sorted({(row.slot, row.source) for row in rows if row.in_mix})
    ]
    assert order == earliest_deadline_first(
        shares, {s: math.ceil(n / 3) for s, n in sizes.items()}
    )
    assert len(order) > 100
    for length in range(len(order) + 1):
        assert all(
            abs(order[:length].count(s) - share * length) < 1
            for s, share in shares.items()
        )


def test_schedule_is_independent_of_partitioning_and_uses_no_python_udfs(spark):
    docs = create_corpus_df(spark, {"hot": 500, "cold": 90})
    weights = {"hot": 2, "cold": 1}
    with recorded_plans() as plans:
        schedule = schedule_sources(docs, weights).checkpoint()
    assert not any(
        operator in plan for plan in plans for operator in ("Python", "Arrow", "Pandas")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert collect_sorted_rows(
            schedule_sources(docs.repartition(5), weights)
        ) == collect_sorted_rows(schedule)


def test_budget_is_apportioned_exactly_and_capped_at_source_size(spark, any_scale):
    sizes = {"hot": 900, "a": 400, "b": 100, "c": 4, None: 16}
    sources = SourceSizes(create_corpus_df(spark, sizes))

    def get_quotas(*args):
        return dict(collect_sorted_rows(sources.apportion(*args), "source", "quota"))

    assert get_quotas() == get_quotas(10**9) == sizes
    # The square-root weights are 30, 20, 10, 2 and 4. Scaled by 12, the last three hit their size caps.
    assert get_quotas(720) == {**sizes, "hot": 360, "a": 240}
    assert sorted(get_quotas(121, 0).values()) == [4, 16, 33, 34, 34]
    target_weights = [
        ("hot", 0.25),
        (None, 0.5),
        ("a", 0.75),
        ("b", 0.0),
        ("absent", 1.0),
    ]
    weights_df = create_df(spark, target_weights, "source string, weight double")
    assert get_quotas(216, weights_df) == {"hot": 50, "a": 150, None: 16}
    assert get_quotas(1_400, weights_df) == {"hot": 900, "a": 400, None: 16}


@pytest.mark.parametrize(
    "sizes",
    [
        pytest.param(
            {str(i): 490 if i < 20 else 1 for i in range(220)}, id="a long tail"
        ),
        pytest.param({"a": 50, "b": 50}, id="two sources"),
        pytest.param({None: 30}, id="one source"),
    ],
)
def test_default_quotas_keep_all_docs_when_no_source_dominates(spark, sizes):
    docs = create_corpus_df(spark, sizes)
    assert collect_multiset(
        mix_sources(docs, mixture_quotas(docs))
    ) == collect_multiset(docs)


def test_long_tail_is_preserved_and_all_sources_meet_deadlines(spark, any_scale):
    tail_sizes = {None: 1, **{f"s{i}": 1 + i % 20 for i in range(1_200)}}
    docs = create_corpus_df(spark, {"hot": 12_000, **tail_sizes})
    rows = schedule_sources(docs, mixture_quotas(docs)).where("in_mix").collect()
    source_counts = Counter(row.source for row in rows)
    # Up to 10% of the 24,601 documents can be dropped, and all of those come from the hot source.
    assert source_counts.pop("hot") == 12_000 - 2_460
    assert source_counts == tail_sizes
    assert all(row.release <= row.slot < row.deadline for row in rows)
    blocks = sorted(
        {(row.slot, row.source, row.block, row.target_weight) for row in rows}
    )
    scheduled_counts = Counter()
    for i, (slot, source, block, weight) in enumerate(blocks):
        assert (slot, block) == (i, scheduled_counts[source])
        assert (
            abs(block - weight * slot) < 1 and abs(block + 1 - weight * (slot + 1)) < 1
        )
        scheduled_counts[source] += 1


@pytest.mark.parametrize("stretch", [1, 7, 64])
def test_segmented_cycle_matches_sequential_schedule(spark, stretch):
    shares = [97, 2, 41, 1, 12, 30, 5]
    lane_sizes = [1, 6, 2, 9, 1, 1, 4]
    slots = {
        (lane, i): shares[lane] for lane, n in enumerate(lane_sizes) for i in range(n)
    }
    rates = {source: Fraction(n, sum(slots.values())) for source, n in slots.items()}
    schedule = collect_sorted_rows(
        fair_cycle(spark, shares, lane_sizes, stretch), "offset", "lane", "turn"
    )
    order = [(lane, turn % lane_sizes[lane]) for _, lane, turn in schedule]
    assert order == earliest_deadline_first(rates, slots)
    assert len({(lane, turn) for _, lane, turn in schedule}) == len(schedule)


def test_schedule_with_many_distinct_weights_matches_reference(spark):
    shares = dict(enumerate(range(120, 0, -1)))
    schedule = collect_sorted_rows(
        fair_cycle(spark, list(shares.values()), [1] * 120, 100), "offset", "lane"
    )
    assert [lane for _, lane in schedule] == earliest_deadline_first(shares, shares)


def test_part_files_sort_numerically_beyond_zero_padding(spark, tmp_path):
    file_numbers = [
        ("10001", "000"),
        ("99999", "999"),
        ("99999", "1000"),
        ("100000", "000"),
    ]
    for i, (task_id, file_counter) in enumerate(file_numbers):
        table = pa.table({"expected": [2 * i, 2 * i + 1]})
        pq.write_table(
            table, tmp_path / f"part-{task_id}-0c12-c345-c{file_counter}.snappy.parquet"
        )
    result = with_stored_positions(spark.read.parquet(str(tmp_path)))
    assert collect_sorted_rows(result, "expected", "position") == [
        (i, i) for i in range(8)
    ]


def test_schedules_null_and_duplicate_rows_but_not_zero_weight_sources(spark):
    rows = [(None, "a"), (None, "a"), (1, None), (1, None), (2, "zero")]
    weights = {"a": 1, None: 1, "zero": 0, "absent": 5}
    schedule = schedule_sources(create_df(spark, rows, COLUMNS), weights, block_docs=1)
    assert collect_sorted_rows(
        schedule, "position", "source", "target_weight", "in_mix"
    ) == [
        (None, "zero", 0.0, False),
        (0, "a", 0.5, True),
        (1, None, 0.5, True),
        (2, "a", 0.5, True),
        (3, None, 0.5, True),
    ]


def test_mixture_is_ordered_and_preserves_columns(spark):
    text_sql = (
        "CASE doc_id % 3 WHEN 0 THEN '' WHEN 1 THEN repeat('x', 100000) END AS text"
    )
    docs = with_conflicting_columns(
        create_corpus_df(spark, {"a": 9, "b": 3}).selectExpr("*", text_sql)
    )
    mixed = mix_sources(docs, {"a": 1, "b": 1}, block_docs=1).collect()
    assert "".join(row.source for row in mixed) == "abababa"
    originals = docs.collect()
    assert all(row.asDict() == originals[row.doc_id].asDict() for row in mixed)


def test_order_is_preserved_across_multiple_output_files(spark, any_scale):
    docs = create_corpus_df(spark, {"a": 300, "b": 200})
    weights = {"a": 2, "b": 1}
    expected = collect_sorted_rows(
        schedule_sources(docs, weights, 1).where("in_mix"), "position", "doc_id"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        mixture = mix_sources(docs, weights, block_docs=1).checkpoint()
    assert len(written(mixture).inputFiles()) > 1
    for df in (written(mixture), mixture):
        assert (
            collect_sorted_rows(with_stored_positions(df), "position", "doc_id")
            == expected
        )


def test_empty_input_returns_empty_mixture(spark):
    docs = create_corpus_df(spark, {})
    assert not collect_multiset(mix_sources(docs, mixture_quotas(docs)))
    assert not collect_multiset(mix_sources(docs, {})) and not collect_multiset(
        schedule_sources(docs, {"a": 1})
    )


@pytest.mark.parametrize("weights", [{"a": -1, "b": 1}, {"a": math.pi, "b": 1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        schedule_sources(create_corpus_df(spark, {"a": 1, "b": 1}), weights)
