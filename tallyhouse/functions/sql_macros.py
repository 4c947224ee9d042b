"""Billing conversions exposed as SQL functions for use in SQL models."""

from pyspark.sql import SparkSession

from tallyhouse.functions.dates import CALENDAR_END, CALENDAR_START, UNIX_EPOCH
from tallyhouse.functions.numbers import MONEY

MACROS = (
    f"cents_to_units(cents BIGINT) RETURNS {MONEY} RETURN CAST(cents AS DECIMAL(20, 0)) * 0.01",
    f"""epoch_to_timestamp(seconds BIGINT) RETURNS TIMESTAMP_NTZ
        RETURN CASE WHEN seconds >= {CALENDAR_START} AND seconds < {CALENDAR_END}
                    THEN timestampadd(SECOND, seconds, TIMESTAMP_NTZ '{UNIX_EPOCH}') END""",
)


def register_macros(spark: SparkSession) -> None:
    """Register ``cents_to_units`` and ``epoch_to_timestamp`` for the session; Spark inlines them into each query."""
    for definition in MACROS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
