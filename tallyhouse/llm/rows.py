"""Helpers for keying and filtering documents whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, struct, xxhash64

from tallyhouse.operators.lineage import checkpoint_as_table

_MAX_BROADCAST_KEYS = 500_000


def row_key(id_column: str = "doc_id") -> Column:
    """Return a non-null composite key of the row's id and text hash."""
    return struct(
        col(id_column).cast("bigint").alias("id"), xxhash64("text").alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def drop_rejected_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` is in ``rejected.key``. Small key sets are broadcast to avoid a shuffle."""
    key_column = unique_column_name(docs, "key")
    keys, key_count = checkpoint_as_table(
        rejected.select(col("key").alias(key_column)).distinct()
    )
    keys = broadcast(keys) if key_count <= _MAX_BROADCAST_KEYS else keys
    return docs.join(keys, row_key() == col(key_column), "left_anti")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
