"""Parse and validate uploaded credit report files.

Each file is parsed once, and only the fields requested by the job are extracted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    is_valid_utf8,
    isnull,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.functions.text import describe_code
from tallyhouse.operators.lineage import checkpoint
from tallyhouse.operators.parallel import repartition_if_needed
from tallyhouse.sources.store import Store
from tallyhouse.sources.xml_text import Marker, block_pattern, parse_xml, wrap_in_root

# XML element names: the two top-level elements, the child that marks the start of a report, the bureau's raw
# payload (not always XML), and the elements that may repeat.
REPORT = "TrueLinkCreditReportType"
SNAPSHOT = "Snapshot"
MARKER = "SB168Frozen"
PAYLOAD = "OriginalData"
REPEATING = frozenset(
    {
        "BorrowerName",
        "PreviousAddress",
        "Employer",
        "CreditScoreFactor",
        "TradeLinePartition",
        "MonthlyPayStatus",
        "Message",
    }
)

OK = "ok"
REJECTION_REASONS = {
    "no_text": "the file is missing or empty",
    "bad_encoding": "the bytes are not valid UTF-8",
    "malformed": "the text is not well-formed XML",
    "no_report": f"there is no top-level {REPORT}",
    "no_marker": f"the report has no child {MARKER}",
}

QUARANTINE = "quarantine"


def doc_name() -> Column:
    """Return an upload's document name: its file name with every ``.xml`` removed."""
    return replace(substring_index("object_key", "/", -1), lit(".xml")).alias(
        "doc_name"
    )


def strip_payloads() -> Column:
    """Return an upload's XML text with the raw bureau payloads removed."""
    return regexp_replace("xml_text", block_pattern(PAYLOAD), "")


def clean_files(uploads: DataFrame) -> DataFrame:
    """Strip payloads from each upload and wrap it in a single root element, even if the XML is malformed."""
    return repartition_if_needed(uploads, "upload_id").select(
        "upload_id",
        doc_name(),
        coalesce_zero(regexp_count("xml_text", lit(block_pattern(PAYLOAD)))).alias(
            "blocks_removed"
        ),
        wrap_in_root(strip_payloads()).alias("clean_xml"),
    )


def validate_uploads(
    uploads: DataFrame,
    report_fields: Sequence[str] = (),
    snapshot_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse the requested fields into ``report`` and ``snapshot`` structs, and add a validation ``status``."""
    paths = [
        *(f"{REPORT}/{path}" for path in report_fields),
        *(f"{SNAPSHOT}/{name}" for name in snapshot_fields),
    ]
    parsed = parse_xml(
        repartition_if_needed(uploads, "upload_id"),
        strip_payloads(),
        paths,
        Marker(REPORT, MARKER),
    )
    status = (
        when(coalesce_zero(octet_length("xml_text")) == 0, "no_text")
        .when(~is_valid_utf8("xml_text"), "bad_encoding")
        .when(~col("well_formed"), "malformed")
        .when(isnull("marked"), "no_report")
        .when(~col("marked"), "no_marker")
        .otherwise(OK)
    )
    validated_uploads = parsed.withColumn("status", status).drop(
        "well_formed", "marked"
    )
    return validated_uploads.withColumnsRenamed(
        {REPORT: "report", SNAPSHOT: "snapshot"}
    )


def usable_reports(
    uploads: DataFrame,
    report_fields: Sequence[str] = (),
    snapshot_fields: Sequence[str] = (),
) -> DataFrame:
    """Return the rows from ``validate_uploads`` that passed validation."""
    return validate_uploads(uploads, report_fields, snapshot_fields).filter(is_usable())


def is_usable() -> Column:
    """Return whether an upload passed validation."""
    return col("status") == OK


def select_validation_results(
    validated_uploads: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Select upload metadata, validation status and ``extra_columns``; keep the XML text only for rejected files."""
    return validated_uploads.select(
        "upload_id",
        "object_key",
        "uploaded_at",
        "status",
        describe_code(col("status"), REJECTION_REASONS).alias("detail"),
        when(~is_usable(), col("xml_text")).alias("xml_text"),
        *extra_columns,
    )


def get_quarantine_records(validation_results: DataFrame) -> DataFrame:
    """Return the rejected rows from ``select_validation_results`` for the quarantine table."""
    return validation_results.filter(~is_usable()).select(
        "upload_id", "object_key", "uploaded_at", "status", "detail", "xml_text"
    )


def validate_files(uploads: DataFrame, store: Store) -> DataFrame:
    """Quarantine rejected files with their XML text, and return the validation status of every upload."""
    validation_results = checkpoint(
        select_validation_results(validate_uploads(uploads))
    )
    store.commit({QUARANTINE: get_quarantine_records(validation_results)})
    return validation_results.select("upload_id", "object_key", "status", "detail")
