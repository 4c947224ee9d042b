"""Data quality checks for the invoice sources, and reconciliation against the revenue facts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tallyhouse.functions.numbers import cents_to_units, money_sum, coalesce_zero
from tallyhouse.plans.invoice.model import is_coupon

SETTLEMENT_COLUMNS = (
    "credits_applied",
    "amount_adjusted",
    "amount_paid",
    "write_off_amount",
    "amount_due",
)
REQUIRED_COLUMNS = ("customer_id", "currency_code", "invoice_date", "total")


def find_quality_violations(invoices: DataFrame, discounts: DataFrame) -> DataFrame:
    """Return one row per invoice ID and failed check, with the observed value. Each table is scanned once."""
    imbalance = _to_decimal("total") - sum(map(_to_decimal, SETTLEMENT_COLUMNS))
    invoice_metrics = invoices.select(
        col("id").alias("invoice_id"),
        imbalance.alias("imbalance"),
        (col("invoice_date").cast("decimal(20,0)") - col("paid_at")).alias(
            "paid_early_by"
        ),
        sum(col(name).isNull().cast("int") for name in REQUIRED_COLUMNS).alias(
            "blanks"
        ),
    )
    discount_counts = discounts.groupBy("invoice_id").agg(
        count("*").alias("discounts"), count_if(is_coupon()).alias("coupons")
    )
    has_invoice = col("blanks").isNotNull()
    checks = {
        "coupon_fan_out": (has_invoice & (col("coupons") > 1), "coupons"),
        "orphan_discount": (~has_invoice, "discounts"),
        "balance_mismatch": (col("imbalance") != 0, "imbalance"),
        "paid_before_issue": (col("paid_early_by") > 0, "paid_early_by"),
        "missing_value": (col("blanks") > 0, "blanks"),
    }
    results = (
        struct(
            lit(name).alias("check_name"),
            col(metric).try_cast("bigint").alias("observed"),
            failed.alias("failed"),
        )
        for name, (failed, metric) in checks.items()
    )
    joined = invoice_metrics.join(discount_counts, "invoice_id", "full")
    return (
        joined.select("invoice_id", inline(array(*results)))
        .filter("failed")
        .drop("failed")
    )


def reconcile_with_charges(
    invoices: DataFrame, charges: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return invoice IDs whose paid and charged dollar amounts do not reconcile within ``tolerance``."""
    payments = invoices.select(
        col("id").alias("invoice_id"),
        lit(True).alias("known"),
        "amount_paid",
        cents_to_units(col("amount_paid") * col("exchange_rate")).alias("paid"),
    )
    charge_totals = (
        charges.filter(col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(money_sum("revenue").alias("charged"), count("*").alias("charges"))
    )
    difference = col("charged") - col("paid")
    finding = (
        when(col("known").isNull(), "unknown_invoice")
        .when(col("charges").isNull(), when(col("amount_paid") > 0, "no_charge"))
        .when(col("paid").isNull(), "unpriced")
        .when(difference > tolerance, "overcharged")
        .when(difference < -tolerance, "undercharged")
    )
    return (
        payments.join(charge_totals, "invoice_id", "full")
        .select("invoice_id", finding.alias("finding"), "paid", "charged", "charges")
        .filter(col("finding").isNotNull())
        .withColumns({name: coalesce_zero(name) for name in ("charged", "charges")})
    )


def _to_decimal(cents: str) -> Column:
    return coalesce_zero(cents).cast("decimal(20,0)")
