"""Serialize model arrays to a small Parquet table or a single binary value."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write the named arrays to a new Parquet table, one row per array in ``.npy`` format."""
    buffers = {name: io.BytesIO() for name in arrays}
    for name, array in arrays.items():
        np.save(buffers[name], array, allow_pickle=False)
    table = pa.table(
        {"name": list(buffers), "array": [buf.getvalue() for buf in buffers.values()]}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the named arrays written by `save_arrays`."""
    return {
        name: np.load(io.BytesIO(data))
        for name, data in spark.read.parquet(path).collect()
    }


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays to one binary value, downcasting float64 to float32 where lossless."""
    buf = io.BytesIO()
    with np.errstate(over="ignore"):
        downcast = [
            arr.astype(np.float32) if arr.dtype == float else arr for arr in arrays
        ]
    np.savez(
        buf,
        *(cast if (cast == arr).all() else arr for cast, arr in zip(downcast, arrays)),
    )
    return buf.getvalue()


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of `pack_arrays`, upcasting float32 arrays to float64."""
    arrays = np.load(io.BytesIO(packed)).values()
    return [arr.astype(float) if arr.dtype == np.float32 else arr for arr in arrays]
