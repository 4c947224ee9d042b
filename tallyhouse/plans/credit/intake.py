"""Intake reporting: one header row per credit report, and data quality metrics per lender."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.columns import flatten_structs, snake_case_columns
from tallyhouse.plans.credit.borrower import BIRTH_FIELD, SCORE_FIELD
from tallyhouse.plans.credit.reports import (
    REJECTION_REASONS,
    doc_name,
    is_usable,
    validate_uploads,
    usable_reports,
)

HEADER_FIELDS = (
    BIRTH_FIELD,
    "Borrower/BorrowerAddress/street",
    "Borrower/BorrowerAddress/dateReported",
    SCORE_FIELD,
    "Sources/Source/Bureau",
    "Sources/Source/InquiryDate",
    "SafetyCheckPassed",
)


def report_headers(uploads: DataFrame) -> DataFrame:
    """Flatten each report's non-repeating fields into snake_case string columns named after their paths."""
    nested = usable_reports(uploads, HEADER_FIELDS).select("upload_id", "report.*")
    return snake_case_columns(flatten_structs(flatten_structs(nested)))


def lender_quality(uploads: DataFrame) -> DataFrame:
    """Count each lender's monthly uploads by validation status, plus usable resubmissions within the same month."""
    usable_count = count_if(is_usable())
    return (
        validate_uploads(uploads)
        .select(
            "bucket_name",
            month_start(col("uploaded_at")).alias("upload_month"),
            "status",
            doc_name(),
        )
        .groupBy("bucket_name", "upload_month")
        .agg(
            count("*").alias("uploads"),
            usable_count.alias("usable"),
            *(
                count_if(col("status") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ),
            (usable_count - count_distinct(when(is_usable(), col("doc_name")))).alias(
                "resubmitted"
            ),
        )
    )
