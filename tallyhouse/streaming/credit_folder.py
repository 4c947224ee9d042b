"""Ingest credit reports from a watched directory, converting or quarantining each file version exactly once."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    lit,
    octet_length,
    sha2,
    to_json,
    when,
)

from tallyhouse.functions.dates import as_utc
from tallyhouse.operators.lineage import checkpoint
from tallyhouse.operators.ordered import latest_per_key
from tallyhouse.plans.credit.documents import (
    DOCUMENT_SCHEMA,
    DOCUMENTS,
    SOURCE_COLUMNS,
    convert_uploads,
    build_document_writer,
    read_documents,
)
from tallyhouse.plans.credit.reports import (
    OK,
    QUARANTINE,
    doc_name,
    is_usable,
    get_quarantine_records,
)
from tallyhouse.sources.files import read_files, write_files
from tallyhouse.sources.store import Store
from tallyhouse.sources.xml_files import as_uploads, upload_id
from tallyhouse.streaming.folder import INGESTED_FILES, watch_folder

PUBLISHED = "published"


def ingest_folder(
    folder: str,
    store: Store,
    as_of: date | None = None,
    publish: bool = False,
    every: str | None = None,
    object_key: Column | None = None,
) -> None:
    """Convert new or overwritten files under ``folder``, and quarantine unusable ones with their raw bytes.

    With ``publish``, ``<store>/published/<doc_name>.json`` always holds the 50 fields of the latest usable file with
    that name; ties within a delivery are broken by the greatest object key. ``object_key`` derives the key from the
    ``path`` column, for uploaders that escape their keys.
    """

    def process_delivery(files_df: DataFrame, delivery_id: int) -> dict:
        converted_df = checkpoint(
            convert_uploads(as_uploads(files_df, object_key), as_of or as_utc().date())
        )
        rejected_df = (
            get_quarantine_records(converted_df)
            .withColumn("content", col("xml_text").cast("binary"))
            .drop("xml_text")
        )
        tables = {
            DOCUMENTS: build_document_writer(converted_df),
            QUARANTINE: rejected_df,
        }
        if publish:
            # If a run fails between publishing and committing, the next run republishes the same files.
            latest_df = latest_per_key(
                converted_df.filter(is_usable()), ["doc_name"], ["object_key"]
            )
            payload = to_json(
                col("document").dropFields(*SOURCE_COLUMNS),
                {"ignoreNullFields": "false"},
            )
            write_files(
                latest_df.select(_published_path(), payload.alias("content")),
                f"{store.path}/{PUBLISHED}",
            )
            tables[PUBLISHED] = latest_df.select(
                "doc_name", lit(delivery_id).alias("delivery"), "object_key"
            )
        return tables

    watch_folder(folder, store, process_delivery, every)


def read_file_receipts(store: Store) -> DataFrame:
    """Read one row per ingested file: its ``path``, ``file_bytes``, ``delivery``, ``status`` and document, if any."""
    accepted_df = read_documents(store.spark, store.folders(DOCUMENTS)).withColumn(
        "status", lit(OK)
    )
    rejected_df = store.appended(QUARANTINE).select("upload_id", doc_name(), "status")
    return (
        store.appended(INGESTED_FILES)
        .select("*", upload_id())
        .join(accepted_df.unionByName(rejected_df, True), "upload_id")
    )


def read_published_documents(store: Store) -> DataFrame:
    """Read every published document by name, with its source ``delivery`` and ``object_key``."""
    latest_df = latest_per_key(store.appended(PUBLISHED), ["doc_name"], ["delivery"])
    fields = from_json(
        col("content").cast("string"), DOCUMENT_SCHEMA, {"mode": "FAILFAST"}
    ).dropFields(*SOURCE_COLUMNS)
    files_df = read_files(
        latest_df.select("*", _published_path()), f"{store.path}/{PUBLISHED}"
    )
    return files_df.select(*latest_df.columns, inline(array(fields)))


def _published_path() -> Column:
    """Return a document's file path. A name that is not a valid file name is replaced by ``hashed/<its SHA-256>``."""
    name = col("doc_name")
    is_valid_name = (octet_length(name) <= 250) & ~name.contains("\0")
    stem = when(is_valid_name, name).otherwise(concat(lit("hashed/"), sha2(name, 256)))
    return concat(stem, lit(".json")).alias("path")
