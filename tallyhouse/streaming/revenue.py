"""Update revenue totals as charges arrive. Neither job uses a watermark, so late charges are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import hour_start
from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.joins import filter_new_records
from tallyhouse.operators.lineage import checkpoint
from tallyhouse.plans.revenue.daily import HOUSE_RULES, RevenueRules, daily_totals
from tallyhouse.sources.store import Store
from tallyhouse.streaming.runner import run_stream

CHARGE_SCHEMA = (
    "charge_id bigint, charge_date timestamp_ntz, revenue decimal(12,2), charge_type string, customer_id string, "
    "invoice_id string, loaded_at timestamp_ntz"
)

DAILY = "daily_revenue"
HOURLY = "hourly_revenue"
COUNTED = "counted_charges"

_REQUIRED_COLUMNS = ["charge_id", "charge_date", "charge_type"]
_DEDUP_KEY = [*_REQUIRED_COLUMNS, "revenue"]


def stream_daily_revenue(
    charges: DataFrame,
    store: Store,
    rules: RevenueRules = HOUSE_RULES,
    every: str | None = None,
) -> None:
    """Maintain the store's daily revenue table. The streaming state is one row per calendar day."""
    daily_df = daily_totals(charges, rules).withColumn(
        "expected", rules.expected_revenue(col("orders"))
    )

    def commit_snapshot(snapshot_df: DataFrame, label: str) -> None:
        store.commit({DAILY: snapshot_df}, label)

    run_stream(daily_df, store, commit_snapshot, every, "complete", state_partitions=4)


def stream_hourly_revenue(
    charges: DataFrame, store: Store, every: str | None = None
) -> None:
    """Maintain the store's totals per hour and charge type, deduplicating redelivered charges.

    Deduplication keys can never expire, so they are kept in a table rather than in streaming state. Each batch
    reads only the part of that table within its own ID ranges.
    """

    def add_new_charges(batch_df: DataFrame, label: str) -> None:
        deduped_df = filter_new_records(
            batch_df.distinct(), store.appended(COUNTED), _DEDUP_KEY
        )
        new_df = checkpoint(deduped_df.sortWithinPartitions("charge_id"))
        hour = hour_start(col("charge_date")).alias("hour_start")
        increments = new_df.select(
            hour, "charge_type", lit(1).alias("charges"), "revenue"
        )
        prior_totals = store.latest(HOURLY)
        totals = (
            (
                increments
                if prior_totals is None
                else increments.unionByName(prior_totals)
            )
            .groupBy("hour_start", "charge_type")
            .agg(
                F.sum("charges").alias("charges"), money_sum("revenue").alias("revenue")
            )
        )
        store.commit({COUNTED: new_df, HOURLY: totals}, label)

    run_stream(
        charges.select(*_DEDUP_KEY).dropna(subset=_REQUIRED_COLUMNS),
        store,
        add_new_charges,
        every,
    )
