"""Small test corpora. All texts, including the low-quality and toxic samples, are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np

from tests.support import create_df

SYLLABLES = ("ka", "lo", "mi", "nu", "pé", "ra", "su", "tö")
WORDS = ["".join(parts) for size in (2, 3) for parts in product(SYLLABLES, repeat=size)]

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    _0 _2 _slice block bucket component_id copies count cut fingerprint first ids in_mix item key
    kept_text label lane n n_tokens name node position rank root score shard size slot spans term
    variant
""".split()


def generate_text(seed, n_words=60):
    """Generate random text made of ten-word sentences."""
    words = random.Random(seed).choices(WORDS, k=n_words)
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def replace_random_words(text, seed, changes=1):
    """Return the text after ``changes`` random word replacements."""
    rng, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


# Null, empty, whitespace-only, very long and duplicate texts; null, duplicate and boundary ids.
EDGE_CASE_DOCS = [
    (-(2**63), generate_text("first")),
    (-9, None),
    (-8, ""),
    (-7, " \t\r\n\x0b\x0c"),
    (-6, "One"),
    (-5, "ÄÖ two\u00a0words\u2028 \x00 \x1f 𝒵 İ"),
    (-4, generate_text("long", 120_000)),
    (-3, "x" * 100_000),
    (-2, generate_text("twice")),
    (-2, generate_text("twice")),
    (-2, generate_text("same id, other text")),
    (None, generate_text("first")),
    (None, generate_text("nameless")),
    (None, None),
    (2**63 - 1, "\n" + generate_text("twice").replace(" ", " \t") + "\n"),
]

# Invalid, duplicate, short and extreme-magnitude vectors; null and duplicate ids.
EDGE_CASE_VECTORS = [
    (-1, None),
    (-2, []),
    (-3, [0.0, -0.0]),
    (-4, [1.0, None]),
    (-5, [1.0, float("nan")]),
    (-6, [float("-inf"), 1.0]),
    (-7, [0.0, -0.0]),
    (-8, [3.0, 4.0]),
    (-8, [3.0, 4.0]),
    (-8, None),
    (-9, [3e-30, 4e-30, 0.0]),
    (-10, [3e30, 4e30]),
    (None, [3.0, 4.0]),
]


def create_docs_df(spark, rows):
    """Create a DataFrame of ``(doc_id, text)`` rows with multiple partitions."""
    return create_df(spark, rows, "doc_id bigint, text string").repartition(3)


def create_embeddings_df(spark, rows):
    """Create a DataFrame of ``(vec_id, embedding)`` rows."""
    return create_df(spark, rows, "vec_id bigint, embedding array<double>")


def get_valid_vectors(rows):
    """Return the sorted ids of the valid vectors, and those vectors zero-padded to equal length."""
    valid = {
        vec_id: vector
        for vec_id, vector in rows
        if vec_id is not None and vector and None not in vector
        if any(vector) and np.isfinite(vector).all()
    }
    ids = sorted(valid)
    max_dim = max(map(len, valid.values()))
    return ids, np.array([[*valid[i], *[0.0] * (max_dim - len(valid[i]))] for i in ids])


def with_conflicting_columns(df):
    """Add a map column for each of `CONFLICTING_COLUMN_NAMES`, and a column that needs quoting."""
    map_exprs = (f"map('{name}', 1) AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return df.selectExpr("*", *map_exprs, "1 AS `a.b ``c`")


def collect_multiset(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))
