"""Month-over-month recurring billing movements and cohort retention.

Invoices are first aggregated to one row per customer or subscription and month, so the size of each window
partition is bounded by the number of months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    first,
    inline,
    lag,
    lead,
    lit,
    months_between,
    struct,
    when,
)

from tallyhouse.plans.invoice.billing import (
    billing_month,
    filter_active_invoices,
    sum_cents_as_units,
)


def compute_recurring_movements(invoices: DataFrame) -> DataFrame:
    """Break down the monthly change in recurring billing by currency and subscription movement type."""
    billed_invoices = (
        _filter_recurring(invoices)
        .filter(col("sub_total") > 0)
        .dropna(subset=["subscription_id", "currency_code"])
    )
    month = col("billing_month")
    amount = col("amount")
    subscription_window = Window.partitionBy(
        "subscription_id", "currency_code"
    ).orderBy(month)
    monthly_amounts = (
        billed_invoices.groupBy("subscription_id", "currency_code", month)
        .agg(F.sum(col("sub_total").cast("decimal(20,0)")).alias("amount"))
        .withColumns(
            {
                "is_first": lag(month).over(subscription_window).isNull(),
                "previous": when(
                    lag(month).over(subscription_window) == add_months(month, -1),
                    lag(amount).over(subscription_window),
                ),
                "goes_on": lead(month)
                .over(subscription_window)
                .eqNullSafe(add_months(month, 1)),
            }
        )
        .withColumn("last_month", billed_invoices.agg(F.max(month)).scalar())
    )
    previous_amount = col("previous")
    movement = (
        when(col("is_first"), "new")
        .when(previous_amount.isNull(), "reactivation")
        .when(amount > previous_amount, "expansion")
        .when(amount < previous_amount, "contraction")
        .otherwise("unchanged")
    )
    current_movement = _movement_struct(
        month, movement, amount - coalesce(previous_amount, lit(0))
    )
    churns_next_month = ~col("goes_on") & (month < col("last_month"))
    churn_movement = _movement_struct(
        add_months(month, 1), when(churns_next_month, "churn"), -amount
    )
    return (
        monthly_amounts.select(
            "currency_code", inline(array(current_movement, churn_movement))
        )
        .filter(col("movement").isNotNull())
        .groupBy("billing_month", "currency_code", "movement")
        .agg(
            count("*").alias("subscriptions"),
            sum_cents_as_units(col("change")).alias("amount_change"),
        )
    )


def compute_cohort_retention(invoices: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each cohort, defined by first recurring billing month."""
    month = col("billing_month")
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        _filter_recurring(invoices)
        .filter(col("customer_id").isNotNull())
        .select("customer_id", month)
        .distinct()
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            months_between(month, "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def _filter_recurring(invoices: DataFrame) -> DataFrame:
    recurring_invoices = (
        filter_active_invoices(invoices)
        .filter("recurring")
        .withColumn("billing_month", billing_month())
    )
    return recurring_invoices.filter(col("billing_month").isNotNull())


def _movement_struct(month: Column, movement: Column, change: Column) -> Column:
    return struct(
        month.alias("billing_month"), movement.alias("movement"), change.alias("change")
    )
