"""Extract borrower data from credit reports: profile, employers, score and bureau messages."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    datediff,
    explode,
    explode_outer,
    format_string,
    get,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
)

from tallyhouse.functions.arrays import value_counts
from tallyhouse.functions.dates import strict_date
from tallyhouse.functions.numbers import integer
from tallyhouse.functions.text import join_non_empty
from tallyhouse.plans.credit.reports import usable_reports

NAME_PARTS = ("first", "middle", "last")

NAME_FIELDS = tuple(f"Borrower/BorrowerName*/Name/{part}" for part in NAME_PARTS)
BIRTH_FIELD = "Borrower/Birth/date"
PROFILE_FIELDS = (
    *NAME_FIELDS,
    BIRTH_FIELD,
    "Borrower/BorrowerAddress/dateReported",
    "Borrower/PreviousAddress*",
    "Sources/Source/InquiryDate",
)
EMPLOYER_FIELDS = ("Borrower/Employer*/name", "Borrower/Employer*/dateUpdated")
SCORE_FIELD = "Borrower/CreditScore/riskScore"
FACTOR_FIELD = "Borrower/CreditScore/CreditScoreFactor*/FactorType"
MESSAGE_FIELD = "Message*/Code/symbol"

DAYS_PER_YEAR = 365


def names() -> Column:
    """Return the borrower's names, with the current name first."""
    return col("report.Borrower.BorrowerName.Name")


def birth_date() -> Column:
    """Return the borrower's date of birth, or null if it is invalid."""
    return strict_date(col("report.Borrower.Birth.date"))


def risk_score() -> Column:
    """Return the risk score, or null if it is not an integer."""
    return integer(col("report.Borrower.CreditScore.riskScore"))


def factor_types() -> Column:
    """Return the non-empty credit score factor types."""
    return array_remove(
        col("report.Borrower.CreditScore.CreditScoreFactor.FactorType"), ""
    )


def message_symbols() -> Column:
    """Return the non-empty bureau message symbols."""
    return array_remove(col("report.Message.Code.symbol"), "")


def profile_columns(as_of: date) -> dict[str, Column]:
    """Return the inquiry date, name, address history and age columns for reports read with ``PROFILE_FIELDS``."""
    source = col("report.Sources.Source")
    current_name = get(names(), 0)
    address_reported_date = strict_date(
        col("report.Borrower.BorrowerAddress.dateReported")
    )
    return {
        "inquiry_date": when(
            source.isNotNull(), coalesce(source["InquiryDate"], lit(""))
        ),
        "username": join_non_empty(*(current_name[part] for part in NAME_PARTS)),
        "days_current_address": datediff(lit(as_of), address_reported_date),
        "num_previous_addresses": coalesce(
            array_size("report.Borrower.PreviousAddress"), lit(0)
        ),
        "users_age": F.round(datediff(lit(as_of), birth_date()) / DAYS_PER_YEAR, 2),
    }


def employer_map() -> Column:
    """Map ``employer_1``, ``employer_2``, ... to name and update date. Missing fields default to ``Unknown``."""

    def build_entry(employer: Column, index: Column) -> Column:
        details = (
            coalesce(employer[field], lit("Unknown")).alias(field)
            for field in ("name", "dateUpdated")
        )
        return struct(format_string("employer_%d", index + 1), struct(*details))

    return map_from_entries(
        transform(coalesce("report.Borrower.Employer", array()), build_entry)
    )


def extract_profiles(uploads: DataFrame, as_of: date) -> DataFrame:
    """Return the borrower profile for each report."""
    columns = (value.alias(name) for name, value in profile_columns(as_of).items())
    return usable_reports(uploads, PROFILE_FIELDS).select("upload_id", *columns)


def extract_employers(uploads: DataFrame) -> DataFrame:
    """List each report's employers, numbered in document order."""
    return (
        usable_reports(uploads, EMPLOYER_FIELDS)
        .select("upload_id", explode(employer_map()).alias("employer_key", "employer"))
        .select(
            "upload_id",
            "employer_key",
            "employer.name",
            col("employer.dateUpdated").alias("date_updated"),
        )
    )


def count_score_factors(uploads: DataFrame) -> DataFrame:
    """Count each report's score factors by type. A report with no factors still produces one row with its score."""
    factor_counts = explode_outer(value_counts(factor_types())).alias(
        "factor_type", "factors"
    )
    return (
        usable_reports(uploads, [SCORE_FIELD, FACTOR_FIELD])
        .select("upload_id", factor_counts, risk_score().alias("risk_score"))
        .fillna({"factor_type": "", "factors": 0})
    )


def count_messages(uploads: DataFrame) -> DataFrame:
    """Count each report's bureau messages by symbol."""
    message_counts = explode(value_counts(message_symbols())).alias(
        "symbol", "messages"
    )
    return usable_reports(uploads, [MESSAGE_FIELD]).select("upload_id", message_counts)
