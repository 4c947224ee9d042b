"""Deduplication of charges that were loaded more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, negative, struct

from tallyhouse.functions.numbers import MONEY, money_sum, coalesce_zero
from tallyhouse.operators.lineage import checkpoint_as_table
from tallyhouse.sources.store import Store

FACTS = "revenue_charges"
DUPLICATES = "duplicate_charges"


def remove_duplicates(charges: DataFrame, store: Store) -> DataFrame:
    """Deduplicate charges by ``charge_id``, commit the fact table and a duplicates report, and return the report.

    Keeps the earliest loaded row, breaking ties by highest revenue. The report shows the excess revenue from the
    dropped rows. A single aggregation produces both tables. Rows with a null ID are never treated as duplicates and
    bypass the shuffle.
    """
    row_struct = struct(*charges.columns).alias("row")
    charge_summary, _ = checkpoint_as_table(
        charges.dropna(subset="charge_id")
        .groupBy("charge_id")
        .agg(
            F.min(
                struct("loaded_at", isnull("revenue"), negative("revenue"), row_struct)
            )["row"].alias("kept"),
            count("*").alias("copies"),
            F.max("loaded_at").alias("last_loaded_at"),
            money_sum("revenue").alias("total"),
        )
    )
    duplicates_report = charge_summary.filter("copies > 1").select(
        "charge_id",
        "copies",
        col("kept.loaded_at").alias("first_loaded_at"),
        "last_loaded_at",
        col("kept.revenue").alias("kept_revenue"),
        (col("total") - coalesce_zero("kept.revenue"))
        .cast(MONEY)
        .alias("excess_revenue"),
    )
    deduplicated_charges = charge_summary.select("kept.*").unionByName(
        charges.filter(isnull("charge_id"))
    )
    store.commit({FACTS: deduplicated_charges, DUPLICATES: duplicates_report})
    return store.latest(DUPLICATES)
