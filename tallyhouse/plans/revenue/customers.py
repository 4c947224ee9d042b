"""Customer revenue reports that handle data skew, as one customer may account for a large share of all charges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    first,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import MONEY, money_sum, coalesce_zero
from tallyhouse.operators.frequent import frequent_keys
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import checkpoint
from tallyhouse.operators.ordered import first_per_key, running_totals
from tallyhouse.plans.revenue.daily import HOUSE_RULES, RevenueRules, recurring_charges

# 2**14 HyperLogLog registers give a standard error of 0.8%.
PAYER_SKETCH_BITS = 14


def rank_top_customers(
    charges: DataFrame, top_n: int = 10, rules: RevenueRules = HOUSE_RULES
) -> DataFrame:
    """Return each local month's ``top_n`` customers by recurring revenue, with their share of the monthly total.

    Grouping sets compute the monthly total in the same scan. The total row sorts first in each month, so it survives
    the top-N filter.
    """
    order_by = [desc("is_total"), desc("revenue"), "customer_id"]
    monthly_revenue = (
        recurring_charges(charges, rules)
        .withColumn("revenue_month", month_start(col("revenue_date")))
        .groupingSets(
            [["revenue_month", "customer_id"], ["revenue_month"]],
            "revenue_month",
            "customer_id",
        )
        .agg(
            count("charge_id").alias("orders"),
            money_sum("revenue").alias("revenue"),
            (grouping("customer_id") == 1).alias("is_total"),
        )
        .filter("is_total OR customer_id IS NOT NULL")
    )
    revenue = col("revenue").cast("double")
    monthly_total = first(revenue).over(
        Window.partitionBy("revenue_month").orderBy(*order_by)
    )
    return (
        first_per_key(monthly_revenue, ["revenue_month"], order_by, top_n + 1, "row")
        .withColumns(
            {"place": col("row") - 1, "share": try_divide(revenue, monthly_total)}
        )
        .filter("NOT is_total")
        .select("revenue_month", "place", "customer_id", "orders", "revenue", "share")
    )


def with_lifetime_revenue(
    charges: DataFrame, large_share: float = 0.00001, large_rows: int = 10_000
) -> DataFrame:
    """Add the customer's cumulative revenue and charge count to each charge, up to and including its timestamp.

    Most customers need one shuffle and a window. Hot keys (customers with at least ``large_share`` of all charges and
    at least ``large_rows`` charges) are pre-aggregated by timestamp and scanned in slices instead. There are at most
    ``1 / large_share`` hot keys, so they are broadcast.
    """
    keys = ["customer_id"]
    timestamp_keys = ["customer_id", "charge_date"]
    valid_charges = charges.select(
        "customer_id", "charge_id", "charge_date", "revenue"
    ).filter(col("customer_id").isNotNull() & col("charge_date").isNotNull())
    hot_key_counts = frequent_keys(valid_charges, keys, large_share).filter(
        col("occurrences") >= large_rows
    )
    hot_keys = broadcast(checkpoint(hot_key_counts.select(*keys)))

    window = Window.partitionBy(*keys).orderBy("charge_date")
    regular_totals = valid_charges.join(hot_keys, keys, "left_anti").withColumns(
        {
            "running_revenue": coalesce_zero(F.sum("revenue").over(window)),
            "running_charges": count("*").over(window),
        }
    )

    hot_charges = valid_charges.join(hot_keys, keys, "left_semi")
    subtotals = hot_charges.groupBy(*timestamp_keys).agg(
        money_sum("revenue").alias("amount"), count("*").alias("charges")
    )
    hot_totals = running_totals(
        subtotals,
        keys,
        ["charge_date"],
        {"running_revenue": col("amount"), "running_charges": col("charges")},
    )
    return regular_totals.unionByName(
        lookup_join(hot_charges, hot_totals.drop("amount", "charges"), timestamp_keys)
    ).withColumn("running_revenue", col("running_revenue").cast(MONEY))


def estimate_distinct_payers(
    charges: DataFrame, rules: RevenueRules = HOUSE_RULES
) -> DataFrame:
    """Estimate the number of distinct recurring payers per day, per month and overall.

    Only one HyperLogLog sketch per task and day is shuffled; monthly and overall estimates merge the daily sketches.
    """
    daily_sketches = (
        recurring_charges(charges, rules)
        .filter(col("customer_id").isNotNull())
        .groupBy("revenue_date")
        .agg(
            count("*").alias("charges"),
            hll_sketch_agg(xxhash64("customer_id"), PAYER_SKETCH_BITS).alias("ids"),
        )
        .withColumns(
            {"day": col("revenue_date"), "month": month_start(col("revenue_date"))}
        )
    )
    level = (
        when(grouping("day") == 0, "day")
        .when(grouping("month") == 0, "month")
        .otherwise("all")
    )
    return (
        daily_sketches.rollup("month", "day")
        .agg(
            level.alias("level"),
            F.min("revenue_date").alias("first_date"),
            F.sum("charges").alias("charges"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("payers"),
        )
        .select(
            "level",
            coalesce("day", "month", "first_date").alias("period_start"),
            "charges",
            "payers",
        )
    )
