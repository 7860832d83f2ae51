"""Fixed-size sampling and top-k selection for tables of any size.

A plain sort with a limit sends that many rows from every partition to a single task. These
functions first filter the table down to roughly the requested rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, floor, log2, xxhash64

# Oversample so that the probability of too few rows passing the filter is negligible.
SURPLUS_FACTOR, SURPLUS_ROWS = 1.5, 200


def hash_sample(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest key hashes. Keys must be unique."""
    fraction = (SURPLUS_FACTOR * sample_size + SURPLUS_ROWS) / max(total_rows, 1)
    key_hash = xxhash64(key)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(sample_size)
    )


def top_k_by_frequency(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows of a materialized table by ``n``, breaking ties by lowest key."""
    magnitude = floor(log2("n"))
    cutoff, cumulative_rows = 0, 0
    for cutoff, n_rows in sorted(
        counts.groupBy(magnitude).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows >= k:
            break
    return counts.filter(magnitude >= cutoff).orderBy(desc("n"), key).limit(k)
