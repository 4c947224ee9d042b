"""Read a directory of XML files, one document per file, as a table of uploads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from tallyhouse.functions.dates import epoch_to_timestamp
from tallyhouse.sources.files import list_files, read_files


def read_xml_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder`` as ``upload_id``, ``object_key``, ``uploaded_at`` and ``xml_text``."""
    return as_uploads(read_files(list_files(spark, folder), folder))


def as_uploads(files_df: DataFrame, object_key: Column | None = None) -> DataFrame:
    """Map files to the upload schema. The key defaults to the path; ``xml_text`` may contain invalid UTF-8."""
    return files_df.select(
        upload_id(),
        (col("path") if object_key is None else object_key).alias("object_key"),
        epoch_to_timestamp(expr("modified_ns DIV 1000"), "us").alias("uploaded_at"),
        col("content").cast("string").alias("xml_text"),
    )


def upload_id() -> Column:
    """Return an ID for a file version, hashed from its path, modification time and size."""
    return xxhash64("path", "modified_ns", "file_bytes").alias("upload_id")
