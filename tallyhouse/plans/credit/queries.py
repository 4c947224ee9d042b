"""Credit report job entry points. Each reads the ``credit_report_files`` table from the given directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.credit import (
    borrower,
    documents,
    identity,
    intake,
    models,
    portfolio,
    reports,
    snapshot,
    structure,
    trade_lines,
)
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table

AS_OF = date(2025, 1, 1)
TRAINING_END = datetime(2024, 10, 1)


def _read_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "credit_report_files")


def credit_report_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return one document per file name, as of 1 January 2025."""
    store = Store.scratch(spark, "credit-documents")
    return documents.write_documents(_read_uploads(spark, sf_dir), store, AS_OF).drop(
        "uploaded_at"
    )


def credit_file_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each upload's validation status and any rejection reason, and quarantine rejected files."""
    return reports.validate_files(
        _read_uploads(spark, sf_dir), Store.scratch(spark, "credit-validation")
    )


def credit_xml_cleanup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip raw bureau payloads from each upload and wrap it in a single root element."""
    return reports.clean_files(_read_uploads(spark, sf_dir))


def credit_xml_to_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each well-formed file to nested JSON."""
    return structure.convert_files_to_json(_read_uploads(spark, sf_dir))


def credit_xml_path_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the XML leaf paths found in the files."""
    return structure.profile_leaf_paths(_read_uploads(spark, sf_dir))


def credit_report_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten each report by one level, returning one row per key."""
    return structure.flatten_reports(_read_uploads(spark, sf_dir))


def credit_prefix_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each report's borrower, source and snapshot fields into three sub-records."""
    return structure.group_fields_by_prefix(_read_uploads(spark, sf_dir))


def credit_snapshot_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract every snapshot field, including unknown ones, with its snake_case name."""
    return structure.extract_snapshot_values(_read_uploads(spark, sf_dir))


def credit_pay_history_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each report's trade lines by whether their payment history is absent, unusable or structured."""
    return structure.classify_histories(_read_uploads(spark, sf_dir))


def credit_snapshot_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each report's typed snapshot metrics and account ratios."""
    return snapshot.compute_snapshot_metrics(_read_uploads(spark, sf_dir))


def credit_snapshot_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find snapshot totals that do not match the report's trade line counts."""
    return snapshot.reconcile_snapshots(_read_uploads(spark, sf_dir))


def credit_borrower_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each report's inquiry date and the borrower's name, age and address history."""
    return borrower.extract_profiles(_read_uploads(spark, sf_dir), AS_OF)


def credit_employers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each borrower's employers in document order."""
    return borrower.extract_employers(_read_uploads(spark, sf_dir))


def credit_score_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each report's risk score and score factor counts by type."""
    return borrower.count_score_factors(_read_uploads(spark, sf_dir))


def credit_message_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each report's bureau messages by symbol."""
    return borrower.count_messages(_read_uploads(spark, sf_dir))


def credit_tradeline_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each report's trade lines by account type and by each of the eleven coded fields."""
    return trade_lines.count_codes(_read_uploads(spark, sf_dir))


def credit_pay_history_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each report's payment codes in history strings and monthly entries."""
    return trade_lines.count_payment_codes(_read_uploads(spark, sf_dir))


def credit_tradeline_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a table with one row per trade line."""
    return trade_lines.store_trade_lines(
        _read_uploads(spark, sf_dir), Store.scratch(spark, "credit-trade-lines")
    )


def credit_code_descriptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return descriptions and counts for the industry and payment codes in use."""
    return portfolio.code_usage(_read_uploads(spark, sf_dir))


def credit_portfolio_by_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate balances and delinquency by score band and account type."""
    return portfolio.portfolio_by_score(_read_uploads(spark, sf_dir))


def credit_status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute month-to-month roll rates between payment statuses."""
    return portfolio.status_transitions(_read_uploads(spark, sf_dir))


def credit_score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate risk score quantiles by upload month."""
    return portfolio.score_quantiles(_read_uploads(spark, sf_dir))


def credit_score_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each borrower's score change since their previous report."""
    return identity.score_changes(_read_uploads(spark, sf_dir))


def credit_borrower_linkage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link reports for the same borrower by transitively matching former names."""
    return identity.link_borrowers(_read_uploads(spark, sf_dir))


def credit_score_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict risk scores for reports uploaded on or after 1 October 2024."""
    return models.predict_scores(_read_uploads(spark, sf_dir), TRAINING_END)


def credit_borrower_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster reports into five segments by their snapshot metrics."""
    return models.segment_reports(_read_uploads(spark, sf_dir))


def credit_report_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each report's single-valued fields as flat snake_case columns."""
    return intake.report_headers(_read_uploads(spark, sf_dir))


def credit_lender_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count valid, rejected and resubmitted uploads by lender and month."""
    return intake.lender_quality(_read_uploads(spark, sf_dir))
