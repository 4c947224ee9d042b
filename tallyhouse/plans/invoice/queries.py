"""Invoice jobs that read ``invoices``, ``invoice_discounts`` and ``revenue_charges`` from a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.invoice import billing, checks, late_payment, model, subscriptions
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table

PREVIEW_TABLE = "invoice_model_preview"
AGING_DATE = date(2025, 1, 1)
FIRST_BUILD_TIME = datetime(2024, 10, 1)
TRAINING_END = datetime(2024, 9, 1)
OUTCOMES_KNOWN_UNTIL = datetime(2025, 1, 1)


def _read_invoices(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "invoices")


def _read_sources(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read_invoices(spark, sf_dir), read_table(spark, sf_dir, "invoice_discounts")


def invoice_model_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the invoice model into the catalog table ``invoice_model_preview`` and read it back."""
    return model.rebuild_model(
        *_read_sources(spark, sf_dir),
        Store.scratch(spark, "invoice-model"),
        PREVIEW_TABLE
    )


def invoice_source_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return invoices joined to their coupons, with all source columns except sync metadata."""
    return model.join_invoice_coupons(*_read_sources(spark, sf_dir))


def invoice_model_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the model as of 1 October 2024, then incrementally refresh it with all rows synced since."""
    sources = _read_sources(spark, sf_dir)
    store = Store.scratch(spark, "invoice-model")
    model.refresh_model(*sources, store, until=FIRST_BUILD_TIME)
    refreshed_df = model.refresh_model(*sources, store, since=FIRST_BUILD_TIME)
    return refreshed_df.select(
        "id", "customer_id", "status", "total", "discount", "refreshed"
    )


def invoice_quality_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all data quality violations in the invoice sources."""
    return checks.find_quality_violations(*_read_sources(spark, sf_dir))


def invoice_charge_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return invoices whose payments do not reconcile with their charges."""
    return checks.reconcile_with_charges(
        _read_invoices(spark, sf_dir), read_table(spark, sf_dir, "revenue_charges")
    )


def invoice_coupon_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return usage and cost per coupon and currency."""
    return billing.compute_coupon_performance(*_read_sources(spark, sf_dir))


def invoice_monthly_billing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return dollars billed, paid and written off by month and channel, with subtotals."""
    return billing.aggregate_monthly_billing(_read_invoices(spark, sf_dir))


def invoice_receivables_aging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's unpaid amounts by aging bucket as of 1 January 2025."""
    return billing.compute_receivables_aging(_read_invoices(spark, sf_dir), AGING_DATE)


def invoice_days_to_pay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of days to pay by channel and payment terms."""
    return billing.estimate_days_to_pay_quantiles(_read_invoices(spark, sf_dir))


def invoice_recurring_movements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize new, expanded, contracted, churned and reactivated subscriptions by month."""
    return subscriptions.compute_recurring_movements(_read_invoices(spark, sf_dir))


def invoice_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of each monthly customer cohort still billed in later months."""
    return subscriptions.compute_cohort_retention(_read_invoices(spark, sf_dir))


def invoice_late_payment_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability of late payment for invoices issued from September 2024 onward."""
    return late_payment.predict_late_payment(
        _read_invoices(spark, sf_dir), TRAINING_END, OUTCOMES_KNOWN_UNTIL
    )
