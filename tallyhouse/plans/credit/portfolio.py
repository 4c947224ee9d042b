"""Aggregates across all reports. Grouping keys have low cardinality, and tasks pre-aggregate before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    pmod,
    substring,
    transform,
    try_subtract,
    when,
)

from tallyhouse.functions.arrays import value_counts
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import integer, coalesce_zero, approx_quantiles
from tallyhouse.functions.text import split_characters, describe_code
from tallyhouse.plans.credit.borrower import SCORE_FIELD, risk_score
from tallyhouse.plans.credit.reports import usable_reports
from tallyhouse.plans.credit.trade_lines import (
    BALANCE_FIELD,
    HISTORY,
    HISTORY_FIELD,
    LINE,
    TYPE_FIELD,
    history_codes,
    trade_line_field,
    lines,
)

# The bureau's codes for a creditor's industry.
INDUSTRY_CODES = {
    "BC": "Bank Card",
    "HZ": "Home Improvement Loans",
    "BZ": "Auto Loans",
    "FZ": "Consumer Finance",
    "BS": "Banking Services",
    "QU": "Utilities",
    "B": "Mortgage",
}

# The bureau's monthly payment status codes.
PAYMENT_CODES = {
    "C": "Current or Paid as Agreed",
    "U": "Unavailable or No Data",
    "0": "Too New to Rate",
    "1": "30 Days Late",
    "2": "60 Days Late",
    "3": "90 Days Late",
    "4": "120+ Days Late",
    "5": "Collection or Charge-Off",
    "7": "Repossession",
    "8": "Foreclosure",
    "9": "Charge-Off",
}

# Payment status codes that indicate delinquency.
LATE_CODES = ("1", "2", "3", "4", "5", "7", "8", "9")


def is_late(history: Column) -> Column:
    """Return whether the most recent month in a payment history string is delinquent."""
    return substring(history, 1, 1).isin(*LATE_CODES)


def code_usage(uploads: DataFrame) -> DataFrame:
    """Return the description, occurrence count and report count for each industry and payment code in use."""
    industry_path = "Tradeline/IndustryCode/abbreviation"
    counts = transform(
        array(array_remove(lines(industry_path), ""), history_codes()), value_counts
    )
    description = when(
        col("kind") == "industry", describe_code(col("code"), INDUSTRY_CODES)
    ).otherwise(describe_code(col("code"), PAYMENT_CODES))
    return (
        usable_reports(uploads, [f"{LINE}/{industry_path}", HISTORY_FIELD])
        .select(
            explode(map_from_arrays(lit(["industry", "payment"]), counts)).alias(
                "kind", "counts"
            )
        )
        .select("kind", explode("counts").alias("code", "in_report"))
        .groupBy("kind", "code")
        .agg(
            description.alias("description"),
            F.sum("in_report").alias("occurrences"),
            count("*").alias("reports"),
        )
    )


def portfolio_by_score(uploads: DataFrame, band_width: int = 50) -> DataFrame:
    """Aggregate balances and trade line delinquency rates by score band and account type."""
    balance = integer(trade_line_field("Tradeline/currentBalance")).cast(
        "decimal(20,0)"
    )
    late_line_count = count_if(is_late(trade_line_field(f"{HISTORY}/status")))
    return (
        usable_reports(uploads, [SCORE_FIELD, TYPE_FIELD, BALANCE_FIELD, HISTORY_FIELD])
        .withColumn(
            "score_band", try_subtract(risk_score(), pmod(risk_score(), band_width))
        )
        .filter(col("score_band").isNotNull())
        .select("upload_id", "score_band", explode(lines()).alias("line"))
        .groupBy("score_band", _account_type())
        .agg(
            count_distinct("upload_id").alias("reports"),
            count("*").alias("trade_lines"),
            late_line_count.alias("late_lines"),
            (late_line_count / count("*")).alias("late_share"),
            coalesce_zero(F.sum(balance)).try_cast("bigint").alias("balance"),
        )
    )


def status_transitions(uploads: DataFrame) -> DataFrame:
    """Compute month-to-month roll rates between payment statuses, by account type."""
    months = col("months")
    num_pairs = array_size(months) - 1
    pairs = arrays_zip(
        F.slice(months, 2, num_pairs).alias("from_code"),
        F.slice(months, 1, num_pairs).alias("to_code"),
    )
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("account_type", "from_code")
    )
    return (
        usable_reports(uploads, [TYPE_FIELD, HISTORY_FIELD])
        .select(explode(lines()).alias("line"))
        .select(
            _account_type(),
            split_characters(trade_line_field(f"{HISTORY}/status")).alias("months"),
        )
        .select("account_type", inline(when(num_pairs > 0, pairs)))
        .groupBy("account_type", "from_code", "to_code")
        .agg(count("*").alias("transitions"))
        .withColumn("roll_rate", col("transitions") / total_outgoing)
    )


def score_quantiles(uploads: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th risk score percentiles by upload month."""
    return (
        usable_reports(uploads, [SCORE_FIELD])
        .filter(risk_score().isNotNull())
        .groupBy(month_start(col("uploaded_at")).alias("upload_month"))
        .agg(count("*").alias("reports"), *approx_quantiles(risk_score(), [10, 50, 90]))
    )


def _account_type() -> Column:
    return coalesce(trade_line_field("accountTypeDescription"), lit("")).alias(
        "account_type"
    )
