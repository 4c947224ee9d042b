"""Entry points for the revenue jobs, which read the ``revenue_charges`` table from an input folder."""

from datetime import date, datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.plans.revenue import customers, duplicates, forecast
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table

ALERT_RUN_TIME = datetime(2024, 11, 4, 16)
SCHEDULED_RUNS = (
    datetime(2024, 11, 3, 16),
    datetime(2024, 11, 4, 16),
    datetime(2024, 11, 5, 7, 30),
)
CHANNELS = {}
FORECAST_PERIOD = (date(2024, 12, 1), date(2024, 12, 31))
ONE_OFF_SPIKES = (date(2024, 11, 2), date(2024, 11, 3))


def _read_charges(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "revenue_charges")


def revenue_duplicate_charges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the deduplicated fact table and return a report of the charges loaded more than once."""
    return duplicates.remove_duplicates(
        _read_charges(spark, sf_dir), Store.scratch(spark, "revenue-facts")
    )


def revenue_top_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten customers by recurring revenue for each month in Pacific time."""
    return customers.rank_top_customers(_read_charges(spark, sf_dir))


def revenue_customer_running_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each charge with the customer's lifetime revenue as of the charge timestamp."""
    return customers.with_lifetime_revenue(_read_charges(spark, sf_dir))


def revenue_distinct_payers_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct recurring payers per day, per month and overall."""
    return customers.estimate_distinct_payers(_read_charges(spark, sf_dir))


def revenue_expected_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return actual daily revenue for December 2024 alongside a forecast based on earlier months."""
    return forecast.forecast_revenue(
        _read_charges(spark, sf_dir), *FORECAST_PERIOD, one_offs=ONE_OFF_SPIKES
    )
