"""Upserts by update time, capturing the late-arriving and changed rows that an ID high-water mark misses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tallyhouse.functions.dates import whole_seconds
from tallyhouse.operators.lineage import checkpoint
from tallyhouse.plans.load.warehouse import MAIN
from tallyhouse.sources.store import Store


def merge_newer(
    target_df: DataFrame,
    source_df: DataFrame,
    key_col: str = "id",
    version_col: str = "updated_at",
) -> DataFrame:
    """Merge two tables with one row per key, and label each row ``inserted``, ``updated`` or ``kept``.

    Source timestamps are truncated to whole seconds to match the target. A null timestamp is treated as the oldest.
    """
    value_cols = target_df.drop(key_col).columns
    old, new = col("old"), col("new")
    joined_df = target_df.select(key_col, struct(*value_cols).alias("old")).join(
        source_df.withColumn(version_col, whole_seconds(col(version_col))).select(
            key_col, struct(*value_cols).alias("new")
        ),
        key_col,
        "full",
    )
    is_newer = (new[version_col] > old[version_col]) | (
        new[version_col].isNotNull() & old[version_col].isNull()
    )
    outcome = when(old.isNull(), "inserted").when(is_newer, "updated").otherwise("kept")
    return (
        joined_df.withColumn("outcome", outcome)
        .withColumn("winner", when(col("outcome") == "kept", old).otherwise(new))
        .select(key_col, "winner.*", "outcome")
    )


def upsert(
    source_df: DataFrame,
    store: Store,
    key_col: str = "id",
    version_col: str = "updated_at",
) -> DataFrame:
    """Upsert ``source_df`` into the store's main table as a new version, and return its rows with their outcomes."""
    target_df = store.latest(MAIN)
    merged_df = checkpoint(
        merge_newer(
            source_df.limit(0) if target_df is None else target_df,
            source_df,
            key_col,
            version_col,
        )
    )
    store.commit({MAIN: merged_df.drop("outcome")})
    return merged_df
