"""Parse and reconcile the summary metrics in a credit report's snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    inline,
    lit,
    lower,
    struct,
    when,
)

from tallyhouse.functions.numbers import (
    rounded_ratio,
    unsigned_integer,
    without_leading_zeros,
)
from tallyhouse.functions.text import snake_case_name
from tallyhouse.plans.credit.reports import usable_reports
from tallyhouse.plans.credit.trade_lines import LINE, lines

# Snapshot fields included in a document, in output order.
SNAPSHOT_FIELDS = (
    "TotalAccounts",
    "totalClosedAccounts",
    "DelinquentAccounts",
    "DerogatoryAccounts",
    "OpenAccounts",
    "TotalBalances",
    "TotalMonthlyPayments",
    "NumberOfInquiries",
    "totalPublicRecords",
    "BalanceOpenRevolvingAccounts",
    "totalOpenRevolvingAccounts",
    "BalanceOpenInstallmentAccounts",
    "totalOpenInstallmentAccounts",
    "BalanceOpenMortgageAccounts",
    "totalOpenMortgageAccounts",
    "BalanceOpenCollectionAccounts",
    "totalOpenCollectionAccounts",
    "BalanceOpenOtherAccounts",
    "totalOpenOtherAccounts",
    "AvailableCredit",
    "Utilization",
    "OnTimePaymentPercentage",
    "LatePaymentPercentage",
    "DateOfOldestTrade",
    "AgeOfCredit",
)

# Match any spelling of a field that normalises to the same snake_case name.
SNAPSHOT_FIELD_PATTERNS = tuple(f"~{name}" for name in SNAPSHOT_FIELDS)

# Fields kept as strings; all others are parsed as integers.
TEXT_FIELDS = (
    "Utilization",
    "OnTimePaymentPercentage",
    "LatePaymentPercentage",
    "DateOfOldestTrade",
)

# Each ratio's numerator and denominator. Downstream consumers depend on the "deragatory" misspelling.
RATIOS = {
    "closed_account_pct": ("total_closed_accounts", "total_accounts"),
    "open_account_pct": ("open_accounts", "total_accounts"),
    "deragatory_account_pct": ("derogatory_accounts", "open_accounts"),
}

# The value reported when utilization is 0.
ZERO_UTILIZATION = "100%"


def snapshot_metric_columns() -> dict[str, Column]:
    """Return the typed metric columns and three ratios for reports parsed with ``SNAPSHOT_FIELD_PATTERNS``."""
    metrics = {}
    for name in SNAPSHOT_FIELDS:
        parse = without_leading_zeros if name in TEXT_FIELDS else unsigned_integer
        metrics[snake_case_name(name)] = parse(col(f"snapshot.{name}"))
    metrics["utilization"] = when(
        metrics["utilization"] == "0", ZERO_UTILIZATION
    ).otherwise(metrics["utilization"])
    return metrics | {
        name: rounded_ratio(metrics[num], metrics[denom])
        for name, (num, denom) in RATIOS.items()
    }


def compute_snapshot_metrics(uploads: DataFrame) -> DataFrame:
    """Return each report's typed snapshot metrics and ratios."""
    metrics = (value.alias(name) for name, value in snapshot_metric_columns().items())
    return usable_reports(uploads, snapshot_fields=SNAPSHOT_FIELD_PATTERNS).select(
        "upload_id", *metrics
    )


def reconcile_snapshots(uploads: DataFrame) -> DataFrame:
    """Return snapshot account totals that are missing or do not match the report's trade line counts."""
    reports = usable_reports(
        uploads,
        [f"{LINE}/Tradeline/OpenClosed/abbreviation"],
        ["TotalAccounts", "OpenAccounts", "totalClosedAccounts"],
    )

    def filter_by_state(state: str) -> Column:
        return F.filter(
            lines(),
            lambda line: lower(line["Tradeline"]["OpenClosed"]["abbreviation"])
            == state,
        )

    lines_by_measure = {
        "TotalAccounts": lines(),
        "OpenAccounts": filter_by_state("open"),
        "totalClosedAccounts": filter_by_state("closed"),
    }
    measures = (
        struct(
            lit(snake_case_name(name)).alias("measure"),
            unsigned_integer(col(f"snapshot.{name}")).alias("stated"),
            array_size(matching_lines).cast("bigint").alias("counted"),
        )
        for name, matching_lines in lines_by_measure.items()
    )
    comparisons = reports.select("upload_id", inline(array(*measures)))
    return comparisons.filter(~col("stated").eqNullSafe(col("counted")))
