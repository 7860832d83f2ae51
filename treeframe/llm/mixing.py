"""Interleave sources to target weights using proportionate-fair scheduling (Baruah et al. 1996).

Each source is split into blocks, and each output slot holds one block. Block j (zero-based) of a
source with weight w is released at slot floor(j / w) and is due before slot ceil((j + 1) / w).
Each slot is assigned the released block with the earliest deadline. No deadline is missed, so
after t slots each source's block count differs from w * t by less than one.

With integer weights, the schedule repeats with a period equal to the sum of the weights.
`fair_cycle` computes one cycle, which may be as long as the whole mixture, and each block's slot
is derived from it arithmetically. Everything runs in Spark SQL.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import AtomicType, IntegralType

from treeframe.functions.sql import derive
from treeframe.llm.documents import restore_columns, alias_passthrough_columns
from treeframe.llm.fair_cycle import (
    deadline_slot,
    fair_cycle,
    long_array_literal,
    release_slot,
)
from treeframe.operators.lookup import Lookup
from treeframe.operators.ordering import number_rows, running_sums
from treeframe.operators.staging import checkpointed, materialize_if_expensive, written
from treeframe.session import get_shuffle_partitions

# In a mapping, the weight for the key None is shared by all unlisted sources, including null.
# A DataFrame can list any number of ``source`` values, each with either an integer ``weight`` or
# a document ``quota``, such as those produced by `treeframe.llm.apportionment`.
NamedWeights = Mapping[str | None, float | Fraction]
Weights = NamedWeights | DataFrame

BLOCK_DOCS = 8
# Maximum cycle length for a mapping, which is inlined in the query plan. DataFrames have no limit.
MAX_CYCLE = 20_000
RANGES_PER_PARTITION = 16
SCHEDULE_COLUMNS = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mix",
)

# Spark file names contain the task number and a per-task file counter. Parse them as integers,
# because they sort incorrectly as strings once they exceed their zero padding.
_FILE_NUMBERS = {
    "task": r"try_cast(regexp_extract(_file, r'part-(\d+)[^/]*$') AS long)",
    "turn": r"try_cast(regexp_extract(_file, r'c(\d+)\.[^/-]*$') AS long)",
}


def schedule_sources(
    docs: DataFrame, weights: Weights, block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and mixture schedule (`SCHEDULE_COLUMNS`).

    Each source's documents are ordered by id hash and grouped into blocks of ``block_docs``; the
    last block may be partial. Sorting by ``position`` gives the interleaved order. Deadline ties
    are broken by source name or, for DataFrame weights, by descending weight and then by name.

    With quotas, a source's weight is the number of blocks its quota fills, and exactly the rows
    within quota are ``in_mix``. With weights, the mixture ends at the first slot whose source is
    exhausted, since the weights cannot be met after that. Excluded rows keep their positions in
    both cases.

    Weights are normalised over the sources that have documents. Rows whose source has no weight
    get no position. Text and other columns are not read. Duplicate rows and rows with a null id
    each get their own position. Empty input returns no rows.
    """
    scheduled = _schedule(docs.select("doc_id", "source"), weights, block_docs)
    return scheduled.select("doc_id", "source", *SCHEDULE_COLUMNS)


def mix_sources(
    docs: DataFrame, weights: Weights, block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return the rows that `schedule_sources` includes in the mixture, in schedule order.

    All input columns are preserved, regardless of their names.
    """
    scheduled = _schedule(
        alias_passthrough_columns(docs, "doc_id", "source"), weights, block_docs
    )
    return restore_columns(
        scheduled.filter("in_mix").orderBy("position"), docs, "doc_id", "source"
    )


def with_stored_positions(mixture: DataFrame) -> DataFrame:
    """Set ``position`` to each row's zero-based index in the order the table was written.

    Spark reads files in arbitrary order, so the write order is recovered from file names and row
    indices, without a shuffle. A DataFrame that was not read from Parquet is written out first.
    """
    metadata_cols = {
        "_file": col("_metadata.file_path"),
        "position": col("_metadata.row_index"),
    }
    try:
        df = mixture.withColumns(metadata_cols)
    except AnalysisException:
        df = written(mixture).withColumns(metadata_cols)
    file_counts = checkpointed(derive(df.groupBy("_file").count(), **_FILE_NUMBERS))
    cumulative_counts = running_sums(
        file_counts, [], [*_FILE_NUMBERS, "_file"], {"rows_so_far": "count"}
    )
    file_offsets = Lookup.of(
        cumulative_counts.selectExpr("_file", "rows_so_far - count AS _start"),
        ["_file"],
    )
    joined = file_offsets.join(df, few_per_key=True)
    return joined.withColumn("position", expr("_start + position")).drop(
        "_file", "_start"
    )


def _schedule(df: DataFrame, weights: Weights, block_docs: int) -> DataFrame:
    if block_docs < 1:
        raise ValueError("Blocks need at least one document")
    _validate_weights(weights)
    bucketed = _with_parts(_with_queues(materialize_if_expensive(df), weights))
    part_counts = checkpointed(bucketed.groupBy("queue", "part").count())
    queue_sizes = part_counts.groupBy("queue").agg(F.sum("count").alias("count"))
    if isinstance(weights, DataFrame):
        queues = Lookup.of(
            _lanes_by_weight(queue_sizes, weights, block_docs), ["queue"]
        )
    else:
        queues = Lookup.of(_lanes_by_name(queue_sizes, weights), ["queue"])
    lanes = sorted(queues.table.select("lane", "share", "members").distinct().collect())
    shares = [lane.share for lane in lanes]
    member_counts = [lane.members for lane in lanes]
    cycle_length = sum(lane.share * lane.members for lane in lanes)
    slot_offsets = Lookup.of(
        fair_cycle(df.sparkSession, shares, member_counts), ["lane", "turn"]
    )

    if "quota" in queues.table.columns:
        in_mix = "rank < quota"
    else:
        first_missing_blocks = queues.table.selectExpr(
            "*", f"(count - 1) DIV {block_docs} + 1 AS block"
        )
        in_mix = f"slot < {_with_slots(first_missing_blocks, slot_offsets, cycle_length).agg(F.min('slot')).first()[0] or 0}"

    blocks = _with_queue_rank(bucketed, part_counts, queues).selectExpr(
        "*", f"rank DIV {block_docs} AS block"
    )
    return _with_slots(blocks, slot_offsets, cycle_length).selectExpr(
        "*",
        "coalesce(share / nullif(cycle, 0), 0D) AS target_weight",
        f"{release_slot('block')} AS release",
        f"{deadline_slot('block')} AS deadline",
        f"slot * {block_docs} + rank % {block_docs} AS position",
        f"coalesce({in_mix}, false) AS in_mix",
    )


def _validate_weights(weights: Weights) -> None:
    if isinstance(weights, DataFrame):
        weight_col = _get_weight_column(weights)
        is_integral = isinstance(weights.schema[weight_col].dataType, IntegralType)
        if not is_integral or not weights.filter(f"{weight_col} < 0").isEmpty():
            raise ValueError(
                "A table's weights or quotas must be whole numbers, and not negative"
            )
    elif any(weight < 0 for weight in weights.values()):
        raise ValueError("Sources cannot have negative weights")
    elif len(weights) > MAX_CYCLE:
        raise ValueError(
            f"Give the weights of more than {MAX_CYCLE} sources as a table"
        )


def _get_weight_column(weights: DataFrame) -> str:
    return "quota" if "quota" in weights.columns else "weight"


def _queue_key(source_col: str) -> Column:
    """Build a non-null key for each source that sorts by name, with the null source last."""
    return coalesce(concat(lit("+"), col(source_col).cast("string")), lit("-"))


def _with_queues(df: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``queue`` key per source. Sources missing from a mapping share the null source's key."""
    if isinstance(weights, DataFrame):
        return df.withColumn("queue", _queue_key("source"))
    name_col = explode(lit(list(weights)).cast("array<string>")).alias("name")
    source_names = broadcast(df.sparkSession.range(1).select(name_col))
    joined = df.join(source_names, col("source").cast("string") == col("name"), "left")
    return joined.withColumn("queue", _queue_key("name")).drop("name")


def _with_parts(df: DataFrame) -> DataFrame:
    """Split each queue into ranges of its ordering hash to avoid skew from a dominant source."""
    prefix_bits = (
        RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    return df.withColumn("part", shiftright(xxhash64("doc_id"), 64 - prefix_bits))


def _with_queue_rank(
    df: DataFrame, part_counts: DataFrame, queues: Lookup
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its queue, plus the columns of ``queues``.

    Rows are numbered within each part, then offset by the row counts of the preceding parts.
    """
    tiebreak_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    part_window = Window.partitionBy("queue", "part").orderBy(
        xxhash64("doc_id"), *tiebreak_cols
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("queue").orderBy("part")
    ) - col("count")
    part_offsets = part_counts.select("queue", "part", preceding_count.alias("before"))
    return (
        df.withColumn("within", row_number().over(part_window) - 1)
        .join(queues.join(part_offsets, "left", few_per_key=True), ["queue", "part"])
        .withColumn("rank", col("before") + col("within"))
    )


def _lanes_by_weight(
    queue_sizes: DataFrame, weights: DataFrame, block_docs: int
) -> DataFrame:
    """Group queues with equal ``share`` as ``members`` of one ``lane``, largest share first."""
    weight_col = _get_weight_column(weights)
    queue_weights = weights.groupBy(_queue_key("source").alias("queue")).agg(
        F.sum(weight_col).alias(weight_col)
    )
    share = (
        "weight"
        if weight_col == "weight"
        else f"(least(quota, count) - 1) DIV {block_docs} + 1"
    )
    queues = checkpointed(
        derive(
            queue_sizes.join(queue_weights.filter(f"{weight_col} > 0"), "queue"),
            share=share,
        )
    )
    # Safe to collect: distinct positive integers that sum to n number fewer than sqrt(2n).
    lane_sizes = dict(sorted(queues.groupBy("share").count().collect(), reverse=True))
    lane = (
        array_position(long_array_literal(list(lane_sizes)), col("share")) - 1
    ).cast("int")
    numbered = number_rows(
        queues, ["share"], ["queue"], "member", max(lane_sizes.values(), default=0)
    )
    return numbered.withColumns(
        {
            "lane": lane,
            "members": long_array_literal(list(lane_sizes.values()))[lane],
            "member": col("member") - 1,
        }
    )


def _lanes_by_name(queue_sizes: DataFrame, weights: NamedWeights) -> DataFrame:
    """Assign each queue with a nonzero ``share`` its own ``lane``, ordered by name."""
    queue_keys = sorted(row.queue for row in queue_sizes.collect())
    queue_weights = {
        queue: weights.get(None if queue == "-" else queue[1:], 0)
        for queue in queue_keys
    }
    shares = {
        queue: n
        for queue, n in zip(
            queue_weights, _to_integer_shares(list(queue_weights.values()))
        )
        if n
    }
    lane_cols = posexplode(lit(list(shares)).cast("array<string>")).alias(
        "lane", "queue"
    )
    lanes = queue_sizes.sparkSession.range(1).select(lane_cols)
    share = long_array_literal(list(shares.values()))[col("lane")]
    return queue_sizes.join(lanes, "queue").withColumns(
        {"share": share, "members": lit(1), "member": lit(0)}
    )


def _to_integer_shares(weights: Sequence[float | Fraction]) -> list[int]:
    """Return the smallest integers proportional to the weights."""
    rational_weights = [Fraction(weight).limit_denominator(10**9) for weight in weights]
    total = sum(rational_weights) or 1
    cycle_length = math.lcm(
        *((weight / total).denominator for weight in rational_weights)
    )
    if cycle_length > MAX_CYCLE:
        raise ValueError(
            f"Give weights in whole parts of a total of at most {MAX_CYCLE}"
        )
    return [int(cycle_length * weight / total) for weight in rational_weights]


def _with_slots(
    blocks: DataFrame, slot_offsets: Lookup, cycle_length: int
) -> DataFrame:
    keyed_blocks = blocks.selectExpr(
        "*", f"{cycle_length}L AS cycle", "(block % share) * members + member AS turn"
    )
    joined = slot_offsets.join(keyed_blocks, "left", few_per_key=True)
    return joined.selectExpr("*", "(block DIV share) * cycle + offset AS slot")
