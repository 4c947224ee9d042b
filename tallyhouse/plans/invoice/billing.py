"""Billing reports, excluding deleted and voided invoices."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping,
    lit,
    when,
)

from tallyhouse.functions.dates import SECONDS_PER_DAY, epoch_to_timestamp, month_start
from tallyhouse.functions.numbers import cents_to_units, coalesce_zero, approx_quantiles
from tallyhouse.plans.invoice.model import SYNC_DELETED, is_coupon

UNKNOWN = "unknown"

# Aging buckets after "not_due", mapped to their minimum days overdue (inclusive).
OVERDUE_BUCKETS = {
    "days_1_30": 1,
    "days_31_60": 31,
    "days_61_90": 61,
    "days_over_90": 91,
}


def filter_active_invoices(invoices: DataFrame) -> DataFrame:
    """Filter out deleted and voided invoices; a null flag or status does not exclude a row."""
    return invoices.filter(
        ~(
            _is_set("deleted")
            | _is_set(SYNC_DELETED)
            | col("status").eqNullSafe("voided")
        )
    )


def billing_month() -> Column:
    """Return the first day of the invoice month in UTC."""
    return month_start(epoch_to_timestamp(col("invoice_date")))


def sum_cents_as_units(cents: Column) -> Column:
    """Sum integer cents as decimals to avoid overflow, then divide by 100. Return 0 if there are no values."""
    return cents_to_units(coalesce_zero(F.sum(cents.cast("decimal(20,0)"))))


def aggregate_monthly_billing(invoices: DataFrame) -> DataFrame:
    """Sum the dollars billed, paid and written off by month and channel, by month, and overall.

    Invoices are pre-aggregated per customer, so the rollup expands those totals instead of every invoice row.
    """
    amount_columns = {
        "billed": "total",
        "paid": "amount_paid",
        "written_off": "write_off_amount",
    }
    customer_totals = (
        filter_active_invoices(invoices)
        .withColumn("billing_month", billing_month())
        .filter(col("billing_month").isNotNull())
        .fillna(UNKNOWN, ["channel"])
        .groupBy("billing_month", "channel", "customer_id")
        .agg(
            count("*").alias("invoices"),
            count_if(col("exchange_rate").isNull()).alias("unconverted"),
            *(
                F.sum(col(cents) * col("exchange_rate")).alias(name)
                for name, cents in amount_columns.items()
            ),
        )
    )
    level = when(grouping("channel") == 0, "channel").when(
        grouping("billing_month") == 0, "month"
    )
    # A rollup of empty input returns no rows; this placeholder guarantees a grand total.
    placeholder_row = invoices.sparkSession.sql(
        "SELECT 0 AS invoices, 0 AS unconverted"
    )
    return (
        customer_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("billing_month", "channel")
        .agg(
            level.otherwise("all").alias("level"),
            F.sum("invoices").alias("invoices"),
            count_distinct("customer_id").alias("customers"),
            F.sum("unconverted").alias("unconverted"),
            *(
                cents_to_units(coalesce_zero(F.sum(name))).alias(name)
                for name in amount_columns
            ),
        )
        .filter("invoices > 0 OR level = 'all'")
        .select(
            "level",
            "billing_month",
            "channel",
            "invoices",
            "customers",
            "unconverted",
            *amount_columns,
        )
    )


def compute_receivables_aging(invoices: DataFrame, as_of: date) -> DataFrame:
    """Bucket outstanding balances per customer and currency by days overdue on ``as_of``."""
    days_overdue = datediff(
        lit(as_of), epoch_to_timestamp(col("due_date")).cast("date")
    )
    bucket_cases = [
        when(days_overdue >= min_days, name)
        for name, min_days in reversed(OVERDUE_BUCKETS.items())
    ]
    amount_due = col("amount_due")
    return (
        filter_active_invoices(invoices)
        .filter(amount_due > 0)
        .withColumn("bucket", coalesce(*bucket_cases, lit("not_due")))
        .fillna(UNKNOWN, ["customer_id", "currency_code"])
        .groupBy("customer_id", "currency_code")
        .agg(
            count("*").alias("invoices"),
            sum_cents_as_units(amount_due).alias("total_due"),
            *(
                sum_cents_as_units(when(col("bucket") == name, amount_due)).alias(name)
                for name in ("not_due", *OVERDUE_BUCKETS)
            ),
        )
    )


def compute_coupon_performance(invoices: DataFrame, discounts: DataFrame) -> DataFrame:
    """Aggregate usage and cost by coupon and currency.

    Redemptions are pre-aggregated per invoice before the join, so each invoice total is counted once per coupon.
    """
    redemptions = (
        discounts.filter(is_coupon() & ~_is_set(SYNC_DELETED))
        .groupBy(col("invoice_id").alias("id"), "entity_id")
        .agg(
            count("*").alias("redemptions"),
            F.sum(col("amount").cast("decimal(20,0)")).alias("amount"),
        )
    )
    return (
        redemptions.join(
            filter_active_invoices(invoices).fillna(UNKNOWN, ["currency_code"]), "id"
        )
        .groupBy("entity_id", "currency_code")
        .agg(
            F.sum("redemptions").alias("redemptions"),
            count("*").alias("invoices"),
            count_distinct("customer_id").alias("customers"),
            sum_cents_as_units(col("amount")).alias("discount"),
            sum_cents_as_units(col("total")).alias("billed"),
        )
    )


def estimate_days_to_pay_quantiles(invoices: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of days from issue to payment, by channel and payment terms."""
    days_to_pay = (
        col("paid_at").cast("double") - col("invoice_date")
    ) / SECONDS_PER_DAY
    return (
        filter_active_invoices(invoices)
        .filter(
            col("net_term_days").isNotNull() & (col("paid_at") >= col("invoice_date"))
        )
        .fillna(UNKNOWN, ["channel"])
        .groupBy("channel", "net_term_days")
        .agg(count("*").alias("invoices"), *approx_quantiles(days_to_pay, [50, 90, 99]))
    )


def _is_set(flag: str) -> Column:
    return col(flag).eqNullSafe(True)
