"""Read text files into DataFrames and write ordered lines as text part files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from treeframe.operators.ordering import chunked_sums
from treeframe.sources.folders import Folder


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name`` and ``line`` for every line of a file or directory of files."""
    return spark.read.text(path).selectExpr("_metadata.file_name", "value AS line")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name`` and ``file_text`` for a file, or each non-empty file in a directory."""
    strip_bom_expr = r"regexp_replace(value, r'^\x{FEFF}', '') AS file_text"
    files_df = spark.read.text(path, wholetext=True)
    return files_df.selectExpr("_metadata.file_name", strip_bom_expr)


def write_ordered_lines(lines_df: DataFrame, path: str, key: str | None = None) -> None:
    """Write ``line`` in ``line_no`` order, as part files whose names sort in the same order.

    If ``key`` is given, the output is partitioned by it and only partitions present in
    ``lines_df`` are overwritten. Existing output is replaced only after the new output is fully
    staged, and is archived under ``_history``, which Spark ignores.
    """
    keys = [] if key is None else [key]
    version_dir = f"_history/{uuid.uuid4().hex}"
    staging_path = f"{path}/{version_dir}/draft"
    lines_df.orderBy(*keys, "line_no").select(*keys, "line").write.partitionBy(
        *keys
    ).text(staging_path)

    folder = Folder(lines_df.sparkSession, path)
    staged_names = Folder(lines_df.sparkSession, staging_path).names()
    for name in folder.names():
        if name in staged_names or name.startswith("part-"):
            folder.move(name, f"{version_dir}/replaced/{name}")
    # Move the _SUCCESS marker last, since it tells readers that the output is complete.
    for name in sorted(staged_names, key=lambda name: name == "_SUCCESS"):
        folder.move(f"{version_dir}/draft/{name}", name)


def read_ordered_lines(
    spark: SparkSession, path: str, key: str | None = None
) -> DataFrame:
    """Read the output of `write_ordered_lines`, numbering the lines from 1 in file order."""
    keys = [] if key is None else [key]
    schema = ", ".join(f"{name} string" for name in ("value", *keys))
    text_df = spark.read.schema(schema).text(path)
    # A task reads each file split sequentially, so the IDs follow line order within a split.
    lines_df = text_df.selectExpr(
        *keys,
        "struct(_metadata.file_path, _metadata.file_block_start) AS split",
        "monotonically_increasing_id() AS read_order",
        "value AS line",
    )
    numbered_df = chunked_sums(
        lines_df, keys, "split", ["read_order"], {"line_no": "1"}
    )
    return numbered_df.select(*keys, "line_no", "line")
