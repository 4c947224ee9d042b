"""Distributed listing, reading and writing of whole files, regardless of name or size.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, and offer no control over output
file names. Tasks use Arrow's file system API instead, which supports local storage, HDFS and the common object
stores. The ``path`` column is always relative to the given folder.
"""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, suppress
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tallyhouse.operators.lineage import checkpoint_as_table
from tallyhouse.session import session_settings
from tallyhouse.sources.folders import resolve_uri
from tallyhouse.sources.tables import create_local_dataframe

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_file": pa.bool_(),
        "file_bytes": pa.int64(),
        "modified_ns": pa.int64(),
    }
)
_BATCH_BYTES = 2 << 20
_BATCH_ENTRIES = 2_000


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches sent to Python at a few MB. By default a batch can hold thousands of whole files."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES}
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files under ``folder`` breadth-first, returning ``path``, ``file_bytes`` and ``modified_ns``."""
    uri = resolve_uri(spark, folder)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for parent in (path for batch in batches for path in batch["path"].to_pylist()):
            for entries in batched(_iter_entries(fs, root, parent), _BATCH_ENTRIES):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(entries, pa.struct(_ENTRY_SCHEMA))
                )

    pending_folders = create_local_dataframe(spark, "path string", [("",)])
    pending_count = 1
    files_by_depth = []
    while pending_count:
        entries_df, pending_count = checkpoint_as_table(
            pending_folders.mapInArrow(
                list_folders,
                "path string, is_file boolean, file_bytes bigint, modified_ns bigint",
            ),
            count_if(~col("is_file")),
        )
        files_by_depth.append(entries_df.filter("is_file").drop("is_file"))
        pending_folders = entries_df.filter("NOT is_file").repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
    return reduce(DataFrame.union, files_by_depth)


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Add each file's ``content``, spreading reads across all shuffle partitions. Content is null for missing files."""
    spark = files.sparkSession
    uri = resolve_uri(spark, folder)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                contents.append(_content(fs, f"{root}/{path}"))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or end == batch.num_rows:
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return files.repartition(num_partitions, "path").mapInArrow(
        read_partition, f"{files.schema.toDDL()}, content binary"
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its ``path``, atomically replacing any existing file."""
    uri = resolve_uri(files.sparkSession, folder)
    FileSystem.create_dir(*FileSystem.from_uri(uri))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        staging_path = f"{root}/_draft-{uuid.uuid4().hex}"
        for batch in batches:
            targets = [f"{root}/{path}" for path in batch["path"].to_pylist()]
            for parent in set(map(posixpath.dirname, targets)):
                fs.create_dir(parent)
            for target, content in zip(targets, batch["content"]):
                with fs.open_output_stream(staging_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(staging_path, target)
            yield batch.select(["path"])

    with limit_arrow_batch_size(files.sparkSession):
        files.select("path", "content").mapInArrow(
            write_partition, "path string"
        ).write.format("noop").mode("append").save()


def _iter_entries(fs: FileSystem, root: str, parent: str) -> Iterator[tuple]:
    """Yield a folder's entries as tuples matching ``_ENTRY_SCHEMA``.

    Arrow loads the entire listing at once, so locally mounted folders are streamed with ``os.scandir`` instead.
    """
    folder = posixpath.join(root, parent)
    if isinstance(fs, LocalFileSystem):
        with suppress(FileNotFoundError if parent else ()), os.scandir(
            folder
        ) as entries:
            for entry in entries:
                with suppress(FileNotFoundError):
                    if entry.is_file() or entry.is_dir():
                        stat = entry.stat()
                        yield posixpath.join(
                            parent, entry.name
                        ), entry.is_file(), stat.st_size, stat.st_mtime_ns
    else:
        for entry in fs.get_file_info(
            FileSelector(folder, allow_not_found=bool(parent))
        ):
            if entry.type in (FileType.File, FileType.Directory):
                yield posixpath.join(
                    parent, entry.base_name
                ), entry.is_file, entry.size, entry.mtime_ns


def _content(fs: FileSystem, path: str) -> bytes | None:
    try:
        with fs.open_input_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return None
