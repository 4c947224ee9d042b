"""Heavy-hitter detection: find the keys that account for a large fraction of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit


def frequent_keys(df: DataFrame, keys: Sequence[str], min_fraction: float) -> DataFrame:
    """Return the keys that account for at least ``min_fraction`` of all rows (at most ``1 / min_fraction`` keys).

    ``occurrences`` and ``total`` are exact. Partial aggregation runs before the shuffle, so each task
    shuffles only one row for a hot key.
    """
    min_count = col("total") * lit(str(min_fraction)).cast("decimal(13,12)")
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("occurrences"))
        .withColumn("total", df.agg(count("*")).scalar())
        .filter(col("occurrences") >= min_count)
    )
