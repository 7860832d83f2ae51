"""Scalable vocabulary building and per-document aggregation of term-level values."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length

from treeframe.llm.arrays import mixed, to_list_array, places, unique_counts
from treeframe.llm.selection import top_k_by_frequency
from treeframe.llm.tokens import Terms, binary_array

Split = Callable[[pa.Array], Terms]
Measure = Callable[[Terms], np.ndarray]

# Together these cap the broadcast size. Rarer and longer terms go through a shuffle join.
BROADCAST_TERMS = 400_000
BROADCAST_TERM_BYTES = 48

FREQUENCY_SCHEMA = (
    "doc_id long, variant long, term binary, frequency long, sums array<double>"
)


def count_terms(texts: DataFrame, tokenize: Split) -> DataFrame:
    """Return each distinct ``term`` in the texts with its occurrence count ``n``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = tokenize(batch["text"])
            yield pa.record_batch(
                {"term": terms.distinct, "n": np.bincount(terms.codes)}
            )

    counts = texts.select("text").mapInArrow(count_partition, "term binary, n long")
    return counts.groupBy("term").agg(F.sum("n").alias("n"))


def collect_top_terms(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect the rows of the ``limit`` most frequent terms that are short enough to broadcast."""
    short_terms = vocabulary.filter(length("term") <= BROADCAST_TERM_BYTES)
    return top_k_by_frequency(short_terms, "term", limit).toArrow()


def sum_over_terms(
    texts: DataFrame,
    tokenize: Split,
    vocabulary: DataFrame,
    value_cols: Sequence[str],
    measures: Mapping[str, Measure],
    broadcast_terms: int = BROADCAST_TERMS,
) -> DataFrame:
    """Join each document's term frequencies to the vocabulary and sum frequency times value.

    For each row of ``texts``, returns its ``doc_id``, a sum for each vocabulary column in
    ``value_cols``, and the result of each function in ``measures``. Out-of-vocabulary terms do not
    contribute to the sums.

    The most frequent terms, which account for most of the text and nearly all of the skew, are
    joined map-side. Only the remaining term frequencies are shuffled. They use a regular join, so
    adaptive query execution can handle any skew from very long or out-of-vocabulary terms.
    """
    top_vocab = collect_top_terms(vocabulary, broadcast_terms)
    top_terms = top_vocab["term"].combine_chunks()
    # Append a zero as the default for index -1, which marks a term outside the top terms.
    top_values = [np.append(top_vocab[name].to_numpy(), 0.0) for name in value_cols]
    measure_fns = list(measures.values())

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = tokenize(batch["text"])
            doc_idx = terms.owners()
            top_idx = places(terms.distinct, top_terms)[terms.codes]
            sums = [
                np.bincount(doc_idx, column[top_idx], len(batch))
                for column in top_values
            ]
            keys = batch.select(["doc_id", "variant"])
            yield _build_partial_sum_batch(
                keys, [*sums, *(fn(terms) for fn in measure_fns)]
            )
            yield _build_frequency_batch(
                keys, terms.distinct, doc_idx[top_idx < 0], terms.codes[top_idx < 0]
            )

    joined = texts.mapInArrow(aggregate_partition, FREQUENCY_SCHEMA).join(
        vocabulary.select("term", *value_cols).hint("merge"), "term", "left"
    )
    sum_exprs = {
        name: col("sums")[i] for i, name in enumerate([*value_cols, *measures])
    }
    for name in value_cols:
        sum_exprs[name] = coalesce(sum_exprs[name], col("frequency") * col(name))
    totals = joined.groupBy("doc_id", "variant").agg(
        count("sums").alias("copies"),
        *(
            (F.sum(expr) / count("sums")).alias(name)
            for name, expr in sum_exprs.items()
        ),
    )
    return _explode_copies(totals).select("doc_id", *sum_exprs)


def _build_partial_sum_batch(
    keys: pa.RecordBatch, sums: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Build one row of partial sums per document. ``term`` is only a salt to avoid join skew."""
    n_rows, n_sums = len(keys), len(sums)
    salt = mixed(keys["variant"].to_numpy() + keys["doc_id"].fill_null(0).to_numpy())
    return pa.record_batch(
        {
            "doc_id": keys["doc_id"],
            "variant": keys["variant"],
            "term": binary_array(salt.tobytes(), 8 * np.arange(n_rows + 1)),
            "frequency": np.zeros(n_rows, np.int64),
            "sums": to_list_array(
                np.array(sums, float).T.ravel(), n_sums * np.arange(n_rows + 1)
            ),
        }
    )


def _build_frequency_batch(
    keys: pa.RecordBatch,
    distinct_terms: pa.Array,
    doc_idx: np.ndarray,
    codes: np.ndarray,
) -> pa.RecordBatch:
    pairs, frequency = unique_counts(doc_idx << 32 | codes)
    return pa.record_batch(
        {
            "doc_id": keys["doc_id"].take(pairs >> 32),
            "variant": keys["variant"].take(pairs >> 32),
            "term": distinct_terms.take(pairs & 0xFFFFFFFF),
            "frequency": frequency,
            "sums": pa.nulls(len(pairs), pa.list_(pa.float64())),
        }
    )


def _explode_copies(df: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two stages to limit array sizes."""
    chunks = df.selectExpr("*", f"explode(sequence(1, copies, {chunk_size})) AS lot")
    return chunks.selectExpr(
        "*", f"explode(sequence(lot, least(lot + {chunk_size - 1}, copies)))"
    )
