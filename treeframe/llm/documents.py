"""Helpers for preparing document DataFrames for operators and restoring their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from treeframe.functions.sql import quoted
from treeframe.session import SESSION_DEFAULTS

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to the library default unless the session already configures it.

    Call this at job startup. Operators never modify the session configuration.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, SESSION_DEFAULTS[BATCH_SETTING])


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_checksum() -> Column:
    """Return a checksum that distinguishes different texts with the same id.

    Few texts share a non-null id, so 32 bits suffice and keep shuffled rows small. Any number of
    texts may have a null id, so those use 64 bits.
    """
    text = sanitized_text()
    return when(col("doc_id").isNull(), xxhash64(text)).otherwise(crc32(text))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the ``variant`` checksum and sanitized ``text`` for Python workers."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_checksum().alias("variant"),
        sanitized_text().alias("text"),
    )


def alias_passthrough_columns(docs: DataFrame, *used_cols: str) -> DataFrame:
    """Give all columns except ``used_cols`` positional aliases to avoid name collisions."""
    return docs.toDF(*_internal_column_names(docs, used_cols))


def restore_columns(df: DataFrame, docs: DataFrame, *used_cols: str) -> DataFrame:
    """Restore the columns of ``docs`` after ``alias_passthrough_columns(docs, *used_cols)``."""
    return df.select(*map(quoted, _internal_column_names(docs, used_cols))).toDF(
        *docs.columns
    )


def _internal_column_names(docs: DataFrame, used_cols: tuple[str, ...]) -> list[str]:
    return [
        name if name in used_cols else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
