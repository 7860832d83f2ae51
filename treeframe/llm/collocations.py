"""Mine collocations: frequent phrases whose parts rarely occur separately.

A phrase's score is the minimum Dice coefficient over all ways to split it in two. The coefficient
of a split is twice the phrase's count divided by the sum of the counts of its two parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, min_by, split

from treeframe.llm.phrases import PhraseCounts, find_frequent_phrases
from treeframe.operators.lookup import Lookup
from treeframe.operators.ordering import number_rows
from treeframe.operators.staging import materialize_with_metrics, written

MIN_COUNT = 30
LONGEST_PHRASE = 4
# Scores are fixed-point integers, in millionths.
SCORE_SCALE = 1_000_000
# A phrase is a fragment if one longer phrase accounts for at least this percentage of its count.
FRAGMENT_PERCENT = 80

_INNER_PHRASES = """
flatten(transform(sequence(2, n_words - 1), length -> transform(
    sequence(1, n_words - length + 1), start -> array_join(slice(words, start, length), ' '))))
"""


def mine_collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = LONGEST_PHRASE
) -> DataFrame:
    """Find and rank collocations in ``docs``. See `find_frequent_phrases` for input edge cases."""
    return rank_collocations(find_frequent_phrases(docs, min_count, max_words))


def rank_collocations(
    counts: PhraseCounts, fragment_percent: int = FRAGMENT_PERCENT
) -> DataFrame:
    """Return all multi-word phrases except fragments, with their ``rank`` within each ``lang``.

    ``a`` is the ``phrase`` count, ``l`` and ``r`` are the counts of its parts at the lowest-scoring
    split (the first on ties), and ``n`` is the language's total word count. Ranks start at 1 and
    order by descending ``score``, descending ``a``, then phrase bytes. All arithmetic is exact.
    """
    candidates = counts.phrases.filter("n_words > 1").withColumnRenamed("n", "a")
    scored, metrics = materialize_with_metrics(
        _score_weakest_split(
            _filter_fragments(candidates, fragment_percent), counts.phrases
        ),
        written,
        rows="count(*)",
    )
    keyed = scored.withColumns({"weakness": -col("score"), "rarity": -col("a")})
    ranked = number_rows(
        keyed, ["lang"], ["weakness", "rarity", "phrase"], "rank", metrics["rows"]
    )
    with_totals = Lookup.of(counts.totals, ["lang"]).join(ranked)
    return with_totals.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _filter_fragments(candidates: DataFrame, percent: int) -> DataFrame:
    subphrases = (
        candidates.filter("n_words > 2")
        .withColumn("words", split("phrase", " "))
        .selectExpr("lang", "a", f"explode({_INNER_PHRASES}) AS phrase")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    return candidates.join(subphrases.hint("merge"), ["lang", "phrase"], "left").filter(
        f"longer IS NULL OR 100 * {_cast_to_decimal('longer')} < {percent} * {_cast_to_decimal('a')}"
    )


def _score_weakest_split(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score``. Every part of a frequent phrase is itself frequent."""
    sides = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - n_words))"
    parts = candidates.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    ).selectExpr("lang", "phrase", "a", "cut", f"posexplode({sides}) AS (side, part)")
    part_counts = Lookup.of(
        phrases.selectExpr("lang", "phrase AS part", "n"), ["lang", "part"]
    )
    score_expr = f"({2 * SCORE_SCALE} * {_cast_to_decimal('a')}) DIV ({_cast_to_decimal('l')} + r)"
    return (
        part_counts.join(parts)
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(min_by("n", "side").alias("l"), max_by("n", "side").alias("r"))
        .groupBy("lang", "phrase", "a")
        .agg(expr(f"min(struct({score_expr} AS score, cut, l, r)) AS weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _cast_to_decimal(column: str) -> str:
    return f"CAST({column} AS decimal(19))"
