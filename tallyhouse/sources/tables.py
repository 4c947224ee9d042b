"""Source tables stored as Parquet in one directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.parallel import run_concurrently

_MAX_FILE_AGE = f"{10_000 * 366}d"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables, fetching their schemas concurrently."""
    return run_concurrently(spark, lambda name: read_table(spark, folder, name), names)


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame that has size statistics and can be read without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    if not records:
        return spark.range(0).select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in struct)
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def stream_table(
    spark: SparkSession,
    landing_path: str,
    schema: StructType | str,
    bytes_per_batch: int = 64 << 30,
) -> DataFrame:
    """Stream Parquet files from a landing directory, reading each file once regardless of its modification time.

    By default Spark would ignore a file that is over a week older than the newest one it has seen.
    """
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(landing_path, recursiveFileLookup=True)
