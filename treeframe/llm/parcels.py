"""Shuffle payloads for text segments, with one row per destination bucket in each batch.

Payloads shrink as the bucket count grows. They are therefore sliced from two shared buffers without
a per-payload loop, and compressed individually only when large enough to justify the overhead.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from treeframe.llm.arrays import to_python_objects, sizes_to_offsets, run_offsets
from treeframe.llm.tokens import binary_array, flatten_binary_array
from treeframe.llm.windows import Segments

PAYLOAD_SCHEMA = "bucket int, compressed boolean, origins binary, text binary"
MIN_COMPRESSION_BYTES = 2_000

_ORIGIN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<u4"), ("first", "<u4"), ("size", "<u4")]
)


def pack(
    buckets: np.ndarray, origins: np.ndarray, passages: Sequence[bytes]
) -> pa.RecordBatch:
    """Serialize bucket-sorted segments into payloads. Without passages, only origins are packed."""
    bucket_offsets = run_offsets(buckets)
    sizes = (
        np.fromiter(map(len, passages), int)
        if passages
        else np.zeros(len(buckets), int)
    )
    payload_cols = [
        binary_array(
            np.rec.fromarrays(origins, _ORIGIN_DTYPE).tobytes(),
            _ORIGIN_DTYPE.itemsize * bucket_offsets,
        ),
        binary_array(b"".join(passages), sizes_to_offsets(sizes)[bucket_offsets]),
    ]
    should_compress = sum(
        col.nbytes for col in payload_cols
    ) >= MIN_COMPRESSION_BYTES * len(bucket_offsets)
    if should_compress:
        compress = zstandard.ZstdCompressor().compress
        payload_cols = [
            pa.array(map(compress, to_python_objects(col)), pa.binary())
            for col in payload_cols
        ]
    metadata_cols = [
        buckets[bucket_offsets[:-1]].astype(np.int32),
        np.full(len(bucket_offsets) - 1, should_compress),
    ]
    return pa.record_batch(
        [*metadata_cols, *payload_cols], ["bucket", "compressed", "origins", "text"]
    )


def unpack_payloads(payloads: pa.RecordBatch) -> Segments:
    """Deserialize all segments from a batch of payloads."""
    decompress = zstandard.ZstdDecompressor().decompress
    compressed = payloads.filter(payloads["compressed"])
    uncompressed = payloads.filter(pc.invert(payloads["compressed"]))
    origins, text = (
        b"".join(
            [
                *map(decompress, to_python_objects(compressed[name])),
                flatten_binary_array(uncompressed[name])[0],
            ]
        )
        for name in ("origins", "text")
    )
    records = np.frombuffer(origins, _ORIGIN_DTYPE)
    return Segments(
        np.array([records[name] for name in _ORIGIN_DTYPE.names], np.int64), text
    )
