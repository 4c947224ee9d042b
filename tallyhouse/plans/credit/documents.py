"""Convert each credit report file to a JSON document with 50 fields."""

from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, concat, expr, struct, transform, when

from tallyhouse.functions.arrays import value_counts
from tallyhouse.functions.text import snake_case_name
from tallyhouse.operators.lineage import checkpoint
from tallyhouse.operators.ordered import latest_per_key
from tallyhouse.plans.credit import borrower, snapshot, trade_lines
from tallyhouse.plans.credit.reports import (
    QUARANTINE,
    doc_name,
    is_usable,
    select_validation_results,
    get_quarantine_records,
    validate_uploads,
)
from tallyhouse.sources.store import Store

DOCUMENTS = "documents"

# Source metadata columns of a stored document.
SOURCE_COLUMNS = ("doc_name", "upload_id", "uploaded_at")

# Sort columns for selecting the latest upload per document name.
UPLOAD_ORDER = ("uploaded_at", "upload_id")

REPORT_FIELDS = (
    *borrower.PROFILE_FIELDS,
    *borrower.EMPLOYER_FIELDS,
    borrower.SCORE_FIELD,
    borrower.FACTOR_FIELD,
    borrower.MESSAGE_FIELD,
    trade_lines.TYPE_FIELD,
    trade_lines.HISTORY_FIELD,
    *trade_lines.CODE_FIELDS,
)

COUNTERS = (
    "factor_type_counts",
    "account_type_counts",
    *trade_lines.CODES,
    "pay_status_history",
    "messages",
)

# Schema of a stored JSON line: source metadata followed by the 50 document fields.
DOCUMENT_SCHEMA = ", ".join(
    [
        "doc_name string, upload_id bigint, uploaded_at timestamp_ntz",
        *(
            f"{snake_case_name(name)} {'string' if name in snapshot.TEXT_FIELDS else 'bigint'}"
            for name in snapshot.SNAPSHOT_FIELDS
        ),
        *(f"{name} double" for name in snapshot.RATIOS),
        "inquiry_date string, username string, days_current_address int, num_previous_addresses int, users_age double",
        "recent_employers map<string, struct<name string, dateUpdated string>>, risk_score bigint",
        *(f"{name} map<string, bigint>" for name in COUNTERS),
    ]
)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def convert_uploads(uploads: DataFrame, as_of: date) -> DataFrame:
    """Return each upload's validation status, and its ``document`` if the upload is usable."""
    code_arrays = concat(
        array(borrower.factor_types(), trade_lines.account_types()),
        trade_lines.code_lists(),
        array(trade_lines.history_codes(), borrower.message_symbols()),
    )
    validated = validate_uploads(
        uploads, REPORT_FIELDS, snapshot.SNAPSHOT_FIELD_PATTERNS
    )
    validated = validated.withColumn("counters", transform(code_arrays, value_counts))
    return select_validation_results(
        validated,
        doc_name(),
        when(is_usable(), _document_struct(as_of)).alias("document"),
    )


def build_document_writer(
    converted: DataFrame, file_per_name: bool = False
) -> DataFrameWriter:
    """Return a JSON Lines writer for the usable uploads' documents, optionally partitioned as ``name=<doc_name>``."""
    documents = converted.filter(is_usable()).select("document.*")
    if file_per_name:
        return _json_writer(documents.withColumn("name", col("doc_name"))).partitionBy(
            "name"
        )
    return _json_writer(documents)


def read_documents(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read stored documents into typed columns."""
    reader = spark.read.schema(DOCUMENT_SCHEMA).options(**_JSON_OPTIONS)
    return reader.json(paths, mode="FAILFAST", recursiveFileLookup=True)


def write_documents(
    uploads: DataFrame, store: Store, as_of: date, file_per_name: bool = False
) -> DataFrame:
    """Overwrite the store's document and quarantine tables from ``uploads``, and return the documents.

    Documents are deduplicated by name, keeping the latest usable upload. Conversion runs first to avoid shuffling XML.
    ``file_per_name`` lets readers fetch a document by name, at the cost of one small file per document.
    """
    converted = checkpoint(convert_uploads(uploads, as_of))
    latest = latest_per_key(converted.filter(is_usable()), ["doc_name"], UPLOAD_ORDER)
    store.commit(
        {
            DOCUMENTS: build_document_writer(latest, file_per_name),
            QUARANTINE: get_quarantine_records(converted),
        }
    )
    return read_documents(store.spark, store.folders(DOCUMENTS)[-1:])


def _json_writer(documents: DataFrame) -> DataFrameWriter:
    return documents.write.format("json").options(**_JSON_OPTIONS)


def _document_struct(as_of: date) -> Column:
    fields = {
        **snapshot.snapshot_metric_columns(),
        **borrower.profile_columns(as_of),
        "recent_employers": borrower.employer_map(),
        "risk_score": borrower.risk_score(),
        **{name: expr(f"counters[{index}]") for index, name in enumerate(COUNTERS)},
    }
    columns = (value.alias(name) for name, value in fields.items())
    return struct(doc_name(), "upload_id", "uploaded_at", *columns)
