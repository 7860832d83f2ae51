"""How the operators read a table of embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from treeframe.llm.arrays import flat

# NaN sorts above infinity.
_IS_VALID_VECTOR_SQL = """
    array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf')
    AND (array_max(embedding) != 0 OR array_min(embedding) != 0)
    AND NOT exists(embedding, component -> component IS NULL)
"""


def clean_embeddings(embeddings: DataFrame) -> DataFrame:
    """One row per ``vec_id``, whose ``embedding`` is null unless it is usable.

    A vector is unusable if it is null, empty or zero, or has a null or non-finite component. Rows
    without an id are left out. Rows that repeat an id are one vector: the least usable one.
    """
    return (
        embeddings.filter("vec_id IS NOT NULL")
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(expr(f"min(IF({_IS_VALID_VECTOR_SQL}, embedding, NULL)) AS embedding"))
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of doubles; one that is shorter than ``width`` is padded with zeros."""
    whole = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    components, offsets = flat(whole)
    rows = np.zeros((len(whole), width))
    rows[np.arange(width) < np.diff(offsets)[:, None]] = components
    return rows


def normalise_rows(rows: np.ndarray) -> np.ndarray:
    """The rows scaled to length one, without overflow or underflow on the way."""
    scaled = np.ldexp(
        rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True, initial=0))[1]
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def directions_and_norms(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows' directions and their lengths."""
    units = normalise_rows(rows)
    return units, np.einsum("ij,ij->i", units, rows)
