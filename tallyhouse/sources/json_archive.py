"""JSON Lines archive of extracted rows, stored under ``<root>/<table>/event_date=<date>/mark=<mark>``.

``mark`` is the extract's starting high-water mark. It identifies the batch, so a second run on the same date does
not overwrite the first run's files, and an interrupted run can find the batch it already archived.
"""

import posixpath
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tallyhouse.operators.columns import standardize_timestamps
from tallyhouse.sources.folders import find

MAX_ROWS_PER_FILE = 500_000


@dataclass(frozen=True)
class ArchiveBatch:
    """The archive partition for a single extract of a table."""

    root: str
    table: str
    event_date: date
    mark: int

    @property
    def path(self) -> str:
        return f"{self.root}/{self.table}/event_date={self.event_date}/mark={self.mark}"

    @classmethod
    def find_complete(
        cls, spark: SparkSession, root: str, table: str, mark: int
    ) -> "ArchiveBatch | None":
        """Return the latest batch, across all dates, that starts from ``mark`` and has a ``_SUCCESS`` marker, if any."""
        success_markers = find(
            spark, f"{root}/{table}/event_date=*/mark={mark}/_SUCCESS"
        )
        if not success_markers:
            return None
        date_folder = posixpath.dirname(posixpath.dirname(success_markers[-1]))
        return cls(
            root, table, date.fromisoformat(date_folder.rpartition("=")[2]), mark
        )

    def write(self, df: DataFrame, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> int:
        """Overwrite this batch with ``df``, formatting timestamps as strings, and return the row count."""
        observation = Observation()
        options = {
            "ignoreNullFields": False,
            "maxRecordsPerFile": max_rows_per_file,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        }
        observed_df = standardize_timestamps(df).observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.mode("overwrite").options(**options).json(self.path)
        return observation.get["rows"]

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the batch with ``schema``, failing on malformed records."""
        return spark.read.schema(schema).json(self.path, mode="FAILFAST")

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the batch as ``event_date`` and binary ``raw_line`` columns."""
        text_df = spark.read.text(self.path)
        return text_df.select(
            lit(self.event_date).alias("event_date"),
            col("value").cast("binary").alias("raw_line"),
        )


def read_archive_lines(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a table's full archive as ``event_date`` and ``raw_line``. Filtering on the date prunes partitions."""
    text_df = spark.read.text(f"{root}/{table}")
    return text_df.select(
        col("event_date").cast("date"), col("value").cast("binary").alias("raw_line")
    )
