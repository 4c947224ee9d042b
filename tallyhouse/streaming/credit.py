"""Convert credit report files to documents as they arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, lit, map_values

from tallyhouse.functions.dates import as_utc
from tallyhouse.operators.lineage import checkpoint
from tallyhouse.operators.ordered import latest_per_key
from tallyhouse.plans.credit.documents import (
    DOCUMENTS,
    UPLOAD_ORDER,
    convert_uploads,
    build_document_writer,
    read_documents,
)
from tallyhouse.plans.credit.reports import QUARANTINE, doc_name, get_quarantine_records
from tallyhouse.sources.store import Store
from tallyhouse.streaming.runner import run_stream

UPLOAD_SCHEMA = "upload_id bigint, bucket_name string, object_key string, uploaded_at timestamp_ntz, xml_text string"


def stream_documents(
    uploads: DataFrame,
    store: Store,
    as_of: date | None = None,
    every: str | None = None,
    file_per_name: bool = False,
) -> None:
    """Store each new upload as a document or quarantine it; ``as_of`` defaults to each batch's UTC processing date.

    With ``file_per_name``, each batch partitions its documents by name into ``name=<doc_name>`` directories.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        converted_df = checkpoint(convert_uploads(batch_df, as_of or as_utc().date()))
        store.commit(
            {
                DOCUMENTS: build_document_writer(converted_df, file_per_name),
                QUARANTINE: get_quarantine_records(converted_df),
            },
            label,
        )

    run_stream(uploads, store, process_batch, every)


def read_latest_documents(store: Store) -> DataFrame:
    """Read the latest streamed document for each name, regardless of the order in which uploads arrived."""
    return latest_per_key(
        read_documents(store.spark, store.folders(DOCUMENTS)),
        ["doc_name"],
        UPLOAD_ORDER,
    )


def read_upload_receipts(store: Store) -> DataFrame:
    """Read the outcome of every processed upload, with summary fields for the usable ones."""
    trade_lines = aggregate(
        map_values("account_type_counts"), lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    accepted_df = read_documents(store.spark, store.folders(DOCUMENTS)).select(
        "upload_id",
        "doc_name",
        lit(True).alias("usable"),
        "risk_score",
        "username",
        trade_lines.alias("trade_lines"),
    )
    rejected_df = store.appended(QUARANTINE).select(
        "upload_id", doc_name(), lit(False).alias("usable")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)
