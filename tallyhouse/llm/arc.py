"""Read legacy ARC archives (versions 1 and 2) and convert their records to WARC."""

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    overlay,
    regexp_replace,
    replace,
    sha1,
    sha2,
    substring,
    translate,
    when,
)

from tallyhouse.llm.archive_files import read_block, read_records, split_http

_SCHEMA = (
    "offset bigint, status string, version int, url string, ip_address string, captured_at timestamp_ntz,"
    " content_type string, result_code string, checksum string, location string, http_head binary, payload binary"
)

# Header patterns by ARC version. URLs and content types may contain spaces, which old crawlers left unescaped.
_COMMON_FIELDS = r"(?P<url>\S.*?) (?P<ip_address>[0-9A-Fa-f.:-]+) (?P<date>[0-9]{8,16}) (?P<content_type>.{1,255}?)"
_HEADERS = {
    1: re.compile(_COMMON_FIELDS + r" (?P<length>[0-9]{1,18})"),
    2: re.compile(
        _COMMON_FIELDS
        + r" (?P<result_code>[0-9]+|-) (?P<checksum>\S+) (?P<location>\S+) [0-9]+ \S+ (?P<length>[0-9]{1,18})"
    ),
}
_VERSION_BLOCK = "filedesc:"
_UNKNOWN_ADDRESSES = ("0", "0.0.0.0")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ARC files under ``path`` into one row per record, keyed by ``archive`` and uncompressed ``offset``.

    Each version block sets the ``version`` of subsequent headers, so concatenated files are supported. Fields equal to
    ``-`` become null, and invalid dates fall back to the last valid one. ``status`` is ``ok``, or ``truncated`` if the
    file ends before the declared length. Consecutive malformed lines produce one ``bad_header`` row, and parsing resumes
    at the next header. A decompression error ends the file with an ``unreadable`` row. Empty files produce no rows.
    """
    return read_records(spark, path, _parse_records, _SCHEMA)


def convert_to_warc(records: DataFrame) -> DataFrame:
    """Convert the ``ok`` and ``truncated`` rows from ``read_arc`` to the schema expected by ``warc.write_warc``.

    Version blocks map to ``warcinfo``, HTTP responses to ``response``, and everything else to ``resource``. Record IDs
    are name-based UUIDs of the archive and offset, so they are stable across reruns and distinct for duplicate records.
    """
    is_version_block = col("url").startswith(_VERSION_BLOCK)
    is_http = F.length("http_head") > 0
    return records.filter(col("status").isin("ok", "truncated")).select(
        _uuid_urn(concat_ws("#", "archive", "offset")).alias("record_id"),
        when(is_version_block, "warcinfo")
        .when(is_http, "response")
        .otherwise("resource")
        .alias("record_type"),
        when(~is_version_block, replace("url", lit(" "), lit("%20"))).alias(
            "target_uri"
        ),
        concat(translate(col("captured_at").cast("string"), " ", "T"), lit("Z")).alias(
            "date"
        ),
        when(~col("ip_address").isin(*_UNKNOWN_ADDRESSES), col("ip_address")).alias(
            "ip_address"
        ),
        when(is_http, "application/http;msgtype=response")
        .when(col("content_type").contains("/"), col("content_type"))
        .otherwise("application/octet-stream")
        .alias("content_type"),
        when(col("status") == "truncated", "unspecified").alias("truncated"),
        when(~is_version_block, concat(lit("sha256:"), sha2("payload", 256))).alias(
            "payload_digest"
        ),
        "http_head",
        "payload",
    )


def _uuid_urn(name: Column) -> Column:
    """Return the UUIDv5 of ``name`` in the URL namespace, formatted as a WARC record ID."""
    digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    digest_with_variant = overlay(digest, variant, 17)
    return regexp_replace(
        digest_with_variant,
        "^(.{8})(.{4}).(.{3})(.{4})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-$4-$5>",
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    version = 1
    captured_at = datetime(1970, 1, 1)
    offset = 0
    in_corrupt_region = False
    try:
        while raw_line := stream.readline():
            start, offset = offset, offset + len(raw_line)
            line = raw_line.decode(errors="replace").strip()
            if line.startswith(_VERSION_BLOCK):
                version = 2 if _HEADERS[2].fullmatch(line) else 1
            if not (header := _HEADERS[version].fullmatch(line)):
                if line and not in_corrupt_region:
                    in_corrupt_region = True
                    yield {"offset": start, "status": "bad_header", "payload": raw_line}
                continue
            fields = {
                name: value
                for name, value in header.groupdict().items()
                if value != "-"
            }
            length, captured_at = (
                int(fields.pop("length")),
                _parse_timestamp(fields.pop("date")) or captured_at,
            )
            block = read_block(stream, length)
            offset, in_corrupt_region = offset + len(block), False
            if line.startswith(_VERSION_BLOCK) and block[:2] in (b"1 ", b"2 "):
                version = int(block[:1])
            status = "ok" if len(block) == length else "truncated"
            yield dict(
                fields,
                offset=start,
                status=status,
                version=version,
                captured_at=captured_at,
                **split_http(block),
            )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"offset": offset, "status": "unreadable"}


def _parse_timestamp(digits: str) -> datetime | None:
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}")
    except ValueError:
        return None
