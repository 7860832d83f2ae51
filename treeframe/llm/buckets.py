"""Co-locate hash bucket entries in bounded-size tiles to handle skew.

An entry has a ``bucket``, an ``item`` and flags for the probe side (``probes``) and build side
(``stored``); both may be set. Each probe entry must be paired with each stored entry in its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count_if

from treeframe.llm.arrays import run_offsets
from treeframe.operators.lookup import Lookup

TILE_ROWS = 1024

TileFunction = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]

_TILES_OF_ENTRY = """
    CASE WHEN height IS NULL THEN array(struct(0L AS tile, probes, stored))
    WHEN height * width > 0 THEN concat(
        IF(probes, transform(sequence(0L, width - 1), x -> struct(
            pmod(xxhash64(item), height) * width + x AS tile, true AS probes, false AS stored
        )), array()),
        IF(stored, transform(sequence(0L, height - 1), y -> struct(
            y * width + pmod(xxhash64(item), width) AS tile, false AS probes, true AS stored
        )), array())
    ) END
"""


def assign_tiles(entries: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Add a ``tile`` column so that each probe/stored pair in a bucket shares exactly one tile.

    Oversized buckets are split into a grid: probe entries are hashed to rows and stored entries
    to columns, with about ``tile_rows`` entries in each. No entry is dropped.
    """
    grids = entries.groupBy("bucket").agg(
        ceil(count_if("probes") / tile_rows).alias("height"),
        ceil(count_if("stored") / tile_rows).alias("width"),
    )
    oversized = Lookup.of(grids.filter("height > 1 OR width > 1"), ["bucket"])
    passthrough = [name for name in entries.columns if name not in ("probes", "stored")]
    return oversized.join(entries, "left").selectExpr(
        *passthrough, f"inline({_TILES_OF_ENTRY})"
    )


def map_tiles(entries: DataFrame, work: TileFunction, schema: str) -> DataFrame:
    """Apply ``work`` to batches of complete tiles, passing each batch and its tile offsets."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            offsets = run_offsets(rows["bucket"].to_numpy(), rows["tile"].to_numpy())[
                :-1
            ]
            if len(offsets) > 1:
                yield from work(rows[: offsets[-1]], offsets)
            pending = [rows[offsets[-1] :]]
        for rows in pending:
            yield from work(rows, np.array([0, len(rows)]))

    colocated = entries.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "item"
    )
    return colocated.mapInArrow(process_partition, schema)
