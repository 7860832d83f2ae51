"""Compute one cycle of an earliest-deadline-first (EDF) schedule, of any length, in Spark SQL.

A lane is a group of sources with the same share of the cycle. Their blocks have identical release
times and deadlines, so they are served round-robin and one turn counter tracks all their progress.

The cycle is split into segments that are computed in parallel. Each lane's turn count at the end
of a segment is derived without simulating the earlier slots, and exactly matches a sequential run.
These counts determine the segment's blocks, which are then assigned slots in deadline order. The
cost per slot is therefore roughly independent of the number of lanes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, lit, posexplode, split

from treeframe.functions.sql import Sql, aggregate, derive
from treeframe.session import get_shuffle_partitions

SEGMENT_SLOTS = 1_024

# Pending blocks have the lowest priority, so backlog capacity (`room`) is allocated in descending
# deadline order. Blocks with less capacity were released earlier and also use that of later blocks.
_SERVED = """
    aggregate(
        newest,
        struct(rooms AS free, CAST(array() AS array<long>) AS served),
        (state, own) -> transform(
            array(least(own.members, array_min(
                slice(state.free, int(array_position(rooms, own.room)), size(rooms))
            ))),
            waiting -> struct(
                IF(waiting = 0, state.free, zip_with(state.free, rooms, (free, room) ->
                    IF(room < own.room, free, free - waiting)
                )) AS free,
                state.served || array(own.released - waiting) AS served
            )
        )[0],
        state -> state.served
    )
"""
# `calendar` tracks occupancy with one character per slot. In deadline order, each block takes the
# first free slot at or after its release, which is exactly where EDF would schedule it.
_ASSIGNED_SLOTS = """
    aggregate(
        blocks.ready,
        struct(repeat('-', size(blocks)) AS calendar, CAST(array() AS array<int>) AS slots),
        (state, ready) -> transform(array(locate('-', state.calendar, ready + 1)), slot -> struct(
            overlay(state.calendar PLACING 'x' FROM slot) AS calendar,
            state.slots || array(slot - 1) AS slots
        ))[0],
        state -> state.slots
    )
"""


def release_slot(block: Sql) -> Sql:
    """Return SQL for a block's earliest slot, using the ``share`` and ``cycle`` columns."""
    return f"({_cast_to_wide_type(block)} * cycle DIV share)"


def deadline_slot(block: Sql) -> Sql:
    """Return SQL for a block's deadline slot (exclusive)."""
    return f"(({_cast_to_wide_type(f'{block} + 1')} * cycle + share - 1) DIV share)"


def fair_cycle(
    spark: SparkSession,
    shares: Sequence[int],
    lane_sizes: Sequence[int],
    segment_slots: int = SEGMENT_SLOTS,
) -> DataFrame:
    """Return the ``offset`` in the cycle for each ``turn`` of each ``lane``.

    Lane i has ``lane_sizes[i]`` sources with ``shares[i]`` slots each. Ties go to the first lane.
    The result does not depend on ``segment_slots``.
    """
    cycle_length = sum(share * n for share, n in zip(shares, lane_sizes))
    n_partitions = get_shuffle_partitions(spark)
    schedule_columns = {
        "share": long_array_literal(shares)[col("lane")],
        "members": long_array_literal(lane_sizes)[col("lane")],
        "cycle": F.expr(f"{cycle_length}L"),
        "stop": F.expr(f"least(start + {segment_slots}, {cycle_length}L)"),
    }
    starts = (
        spark.range(0, cycle_length, segment_slots)
        .toDF("start")
        .repartition(n_partitions, "start")
    )
    lanes = starts.select(
        "start", posexplode(long_array_literal(shares)).alias("lane", "share")
    )
    served = _count_served_turns(
        _latest_released_blocks(lanes.withColumns(schedule_columns)), n_partitions
    ).withColumns(schedule_columns)
    prev_served = "lag(served, 1, 0) OVER (PARTITION BY lane ORDER BY start)"
    active_lanes = (
        derive(served, earlier=prev_served)
        .filter("earlier < served")
        .repartition(n_partitions, "start")
    )
    block = "turn DIV members"
    block_struct = f"""struct({deadline_slot(block)} AS deadline, lane, turn,
                         int(greatest({release_slot(block)} - start, 0)) AS ready)"""
    segments = aggregate(
        derive(active_lanes, turn="explode(sequence(earlier, served - 1))"),
        ["start"],
        blocks=f"sort_array(collect_list({block_struct}))",
    )
    return (
        derive(segments, slots=_ASSIGNED_SLOTS)
        .selectExpr("start", "inline(arrays_zip(blocks, slots))")
        .selectExpr("blocks.lane", "blocks.turn", "start + slots AS offset")
    )


def long_array_literal(values: Sequence[int]) -> Column:
    """Return the values as a constant ``array<long>`` column."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        "array<long>"
    )


def _latest_released_blocks(lanes: DataFrame) -> DataFrame:
    """Return the last ``block`` released before ``stop`` for each segment and lane.

    Only these blocks can still be pending at ``stop``. No slot is idle, so the backlog at a slot is
    the number of blocks released before it minus the number of elapsed slots. Of the blocks
    released no later than these, at most ``room`` are pending: the minimum backlog since then.
    """

    def count_released_before(slot: Sql) -> Sql:
        return f"(({_cast_to_wide_type(slot)} * share + cycle - 1) DIV cycle)"

    blocks = derive(
        derive(lanes, last=f"{count_released_before('stop')} - 1"),
        block=f"explode(sequence(least({count_released_before('start')}, last), last))",
    )
    releases = derive(blocks, at=f"greatest({release_slot('block')}, start - 1)")
    desc_window = "PARTITION BY start ORDER BY at DESC"
    total_released = (
        "sum(IF(block = last, members * (last + 1), 0)) OVER (PARTITION BY start)"
    )
    released_since = f"sum(members) OVER ({desc_window})"
    backlogs = derive(
        releases,
        at_stop=f"{total_released} - stop",
        backlog=f"{total_released} - {released_since} - at",
    )
    min_later_backlog = f"min(backlog) OVER ({desc_window} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    latest_blocks = derive(backlogs, low=f"least({min_later_backlog}, at_stop)").filter(
        "block = last"
    )
    return derive(
        latest_blocks, room="min(low) OVER (PARTITION BY lane, block ORDER BY start)"
    )


def _count_served_turns(latest_blocks: DataFrame, n_partitions: int) -> DataFrame:
    """Count the turns ``served`` for each ``lane`` by the end of each segment."""
    released = "members * (block + 1) AS released"
    block_fields = (
        f"{deadline_slot('block')} AS deadline, lane, room, members, {released}"
    )
    segments = aggregate(
        latest_blocks.repartition(n_partitions, "start"),
        ["start"],
        newest=f"sort_array(collect_list(struct({block_fields})), false)",
        rooms="sort_array(collect_set(room))",
    )
    counts = derive(segments, lane="newest.lane", served=_SERVED)
    return counts.selectExpr("start", "inline(arrays_zip(lane, served))")


def _cast_to_wide_type(expr: Sql) -> Sql:
    """Cast an expression to a decimal type wide enough to avoid overflow in multiplication."""
    return f"CAST({expr} AS decimal(16))"
