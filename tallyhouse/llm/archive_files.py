"""Read and write web archive files of length-prefixed records using Spark's built-in file sources."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import decode, lit, nullif, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import map_text_chunks
from tallyhouse.sources.folders import write_text_as

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_MAX_MEMBER_BYTES = (1 << 24) - 1
_BATCH_BYTES, _BYTES_PER_RECORD = 8 << 20, 1024
_BLANK_LINE = re.compile(rb"\n\r?\n")


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Parse records from each plain or gzipped file under ``path``, adding the file path as ``archive``.

    A task loads each raw file into memory (Spark limits this to 2 GB) and decompresses a few megabytes at a time. As
    usual in Spark, files whose names start with ``_`` or ``.`` are treated as markers or checksums and skipped.
    """
    output_schema = StructType.fromDDL(f"archive string, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, nbytes = [], 0
        for file_path, content in (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        ):
            for record in parse(_open_decompressed(content.as_py())):
                records.append(record | {"archive": file_path.as_py()})
                nbytes += _BYTES_PER_RECORD + sum(
                    len(value) for value in record.values() if isinstance(value, bytes)
                )
                if nbytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, nbytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("path", "content").mapInArrow(parse_files, output_schema)


def write_records(df: DataFrame, record: Column, path: str, extension: str) -> None:
    """Atomically write the non-null binary column ``record`` to a new directory, one file per partition.

    Each record is a separate gzip member to allow random access. Records of 16 MiB or more span multiple members.
    """
    # A gzip member ends with its uncompressed size, whose last byte is 0 below 16 MiB. Spark's text writer supplies
    # that byte as the line separator and writes the other bytes without validating or modifying them.
    members = map_text_chunks(_compress_without_last_byte, record, "binary").cast(
        "string"
    )
    write_text_as(
        df.sparkSession,
        df.select(members).write.option("lineSep", "\0"),
        path,
        extension,
    )


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, to avoid over-allocating when the stream is shorter than declared."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> dict[str, bytes]:
    """Split a block into ``http_head`` (including the blank line; empty if not an HTTP response) and ``payload``."""
    header_end = 0
    if block.startswith(b"HTTP/"):
        blank_line = _BLANK_LINE.search(block)
        header_end = blank_line.end() if blank_line else len(block)
    return {"http_head": block[:header_end], "payload": block[header_end:]}


def http_header(name: str) -> Column:
    """Extract a header's first value from the ``http_head`` column, returning null if it is missing or empty."""
    value = regexp_extract(
        decode("http_head", "ISO-8859-1"),
        rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)",
        1,
    )
    return nullif(value, lit(""))


def _compress_without_last_byte(records: pa.Array) -> pa.Array:
    def compress_record(record: bytes) -> bytes:
        chunks = (
            record[start : start + _MAX_MEMBER_BYTES]
            for start in range(0, len(record) or 1, _MAX_MEMBER_BYTES)
        )
        return b"".join(
            zlib.compress(chunk, zlib.Z_BEST_SPEED, _GZIP_FORMAT) for chunk in chunks
        )

    return pa.array(
        [compress_record(record)[:-1] for record in records.to_pylist()], pa.binary()
    )


def _open_decompressed(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream
