"""Read and write WARC 1.1 archives with payload deduplication.

Each record is a row with the header columns in ``FIELDS`` and its content block in ``http_head`` and ``payload``.
"""

from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    sha2,
    struct,
    translate,
    when,
)

from tallyhouse.llm.archive_files import (
    read_block,
    read_records,
    split_http,
    write_records,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import checkpoint_as_table

# Maps column names to WARC header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "truncated": "WARC-Truncated",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(
    records: DataFrame, precedence: Column | None = None, min_bytes: int = 100
) -> DataFrame:
    """Deduplicate untruncated response payloads of at least ``min_bytes`` by converting duplicates to revisit records.

    The original is the response with the lowest ``precedence`` (default: the date), with nulls last and ties broken by
    record id. A revisit keeps its HTTP head and payload digest, has an empty payload and refers to the original.
    """
    rank = col("date") if precedence is None else precedence
    is_eligible = (
        (col("record_type") == "response")
        & isnull("truncated")
        & (F.length("payload") >= min_bytes)
    )
    keyed = records.select(*_record_columns(records), rank.alias("rank")).withColumn(
        "shared", when(is_eligible, col("payload_digest"))
    )
    originals, _ = checkpoint_as_table(
        keyed.dropna(subset=["shared"])
        .groupBy("shared")
        .agg(
            F.min(
                struct(
                    isnull("rank").alias("unranked"),
                    "rank",
                    "record_id",
                    "target_uri",
                    "date",
                )
            ).alias("first"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    revisit_values = {
        "record_type": lit("revisit"),
        "profile": lit(REVISIT_PROFILE),
        "refers_to": col("first.record_id"),
        "refers_to_uri": col("first.target_uri"),
        "refers_to_date": col("first.date"),
        "payload": lit(b""),
    }
    is_duplicate = col("record_id") != col("first.record_id")
    return (
        lookup_join(
            keyed.withColumn("shared", coalesce("shared", "record_id")),
            originals,
            ["shared"],
            "left",
        )
        .withColumns(
            {
                name: when(is_duplicate, value).otherwise(col(name))
                for name, value in revisit_values.items()
            }
        )
        .select(*FIELDS, "http_head", "payload")
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``.warc.gz`` files to a new directory with per-record compression, adding each block's length and digest.

    Null and missing fields are omitted, a null head or payload is written as empty, and other columns are ignored. Line
    breaks in header values are replaced with spaces.
    """
    block = concat("http_head", "payload")
    with_digest = records.select(_record_columns(records)).withColumn(
        "block_digest", concat(lit("sha256:"), sha2(block, 256))
    )
    lines = (
        concat(lit(f"{field}: "), translate(name, "\r\n", "  "))
        for name, field in FIELDS.items()
    )
    header = concat_ws(
        "\r\n",
        lit("WARC/1.1"),
        *lines,
        concat(lit("Content-Length: "), F.length(block)),
    )
    blank_line = lit(b"\r\n\r\n")
    write_records(
        with_digest,
        concat(header.cast("binary"), blank_line, block, blank_line),
        path,
        ".warc.gz",
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC records under ``path``, each with its source ``archive``. A corrupt file raises an error."""
    return read_records(
        spark,
        path,
        _parse_records,
        "".join(f"{name} string, " for name in FIELDS)
        + "http_head binary, payload binary",
    )


def resolve_revisits(records: DataFrame, name: Column | None = None) -> DataFrame:
    """Return the payload size and hash of each response and revisit, identified by ``name`` (default: the record id).

    ``payload_bytes`` and ``sha256`` are computed from the stored payload. A revisit takes them from the referenced
    response, whose name becomes ``original_name``. All three are null if that response is missing from ``records``.
    """
    captures, _ = checkpoint_as_table(
        records.filter(col("record_type").isin("response", "revisit")).select(
            (col("record_id") if name is None else name).alias("name"),
            "record_type",
            coalesce("refers_to", "record_id").alias("stored_in"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            sha2("payload", 256).alias("sha256"),
        )
    )
    responses = (
        captures.filter("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("name", "original_name")
    )
    return (
        lookup_join(
            captures.select("name", "record_type", "stored_in"),
            responses,
            ["stored_in"],
            "left",
        )
        .withColumn(
            "original_name", when(col("record_type") == "revisit", col("original_name"))
        )
        .drop("stored_in")
    )


def _record_columns(records: DataFrame) -> list[Column]:
    def column_or_null(name: str, data_type: str) -> Column:
        return (col(name) if name in records.columns else lit(None)).cast(data_type)

    block = (
        coalesce(column_or_null(name, "binary"), lit(b"")).alias(name)
        for name in ("http_head", "payload")
    )
    return [*(column_or_null(name, "string").alias(name) for name in FIELDS), *block]


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    for first_line in filter(bytes.strip, stream):
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {first_line[:40]!r}")
        header = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            header[name.lower()] = value.strip()
        length = int(header["content-length"])
        if len(block := read_block(stream, length)) < length:
            raise ValueError(
                f"the archive ends inside the record {header.get('warc-record-id')}"
            )
        is_http = header.get("content-type", "").startswith("application/http")
        parts = split_http(block) if is_http else {"http_head": b"", "payload": block}
        yield {
            name: header.get(field.lower()) for name, field in FIELDS.items()
        } | parts
