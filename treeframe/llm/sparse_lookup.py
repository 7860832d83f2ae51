"""Join sparse annotations to a corpus without shuffling the text of unmatched documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from treeframe.functions.sql import aggregate, derive, comma_separated, quoted, total
from treeframe.operators.lookup import Lookup
from treeframe.operators.staging import (
    materialize_with_metrics,
    materialize_if_expensive,
)

# Maximum number of 64-bit words in the Bloom filter table, which bounds its broadcast size.
SIEVE_WORDS = 2**20
# Above this fill ratio, the filter prunes too few rows to justify scanning the input twice.
MAX_FILL_RATIO = 0.5


class SparseLookup(Lookup):
    """A `Lookup` for wide rows, many of which have no match."""

    def annotate(self, rows: DataFrame) -> DataFrame:
        """Left join ``rows`` to the lookup table.

        If the table is too large to broadcast, its join keys populate a fixed-size Bloom filter
        (Bloom 1970). Rows rejected by the filter cannot match and skip the shuffle. At about 46
        million keys the filter saturates and all rows are shuffled. All paths give the same result.
        """
        if self.fits_broadcast:
            return self.join(rows, "left")
        bloom_filter, metrics = materialize_with_metrics(
            aggregate(self._with_bits(self.table), ["_word"], _set="bit_or(_bit)"),
            filled=total("bit_count(_set)"),
        )
        if metrics["filled"] > MAX_FILL_RATIO * 64 * SIEVE_WORDS:
            return self.join(rows, "left")

        probed = self._with_bits(materialize_if_expensive(rows)).join(
            broadcast(bloom_filter), "_word", "left"
        )
        may_match = expr("coalesce(_set & _bit, 0) != 0")
        candidates, unmatched = (
            probed.filter(condition).select(*map(quoted, rows.columns))
            for condition in (may_match, ~may_match)
        )
        hot_keys = self._hot_keys(candidates)
        salted = (self._with_slices(df, hot_keys) for df in (candidates, self.table))
        return self._salted_join(*salted, "left").unionByName(
            unmatched, allowMissingColumns=True
        )

    def _with_bits(self, df: DataFrame) -> DataFrame:
        bit_index = f"pmod(xxhash64({comma_separated(map(quoted, self.keys))}), {64 * SIEVE_WORDS})"
        hashed = derive(df, _cell=bit_index)
        return derive(
            hashed, _word="_cell DIV 64", _bit="shiftleft(1L, int(_cell % 64))"
        )
