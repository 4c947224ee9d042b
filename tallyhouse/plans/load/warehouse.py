"""An append-only warehouse table loaded incrementally by high-water mark, and its staging table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from tallyhouse.operators.ordered import get_high_water_mark
from tallyhouse.sources.folders import find
from tallyhouse.sources.store import Store

MAIN, REPAIRS = "main", "repair_list"


class WarehouseTable:
    """A table stored at ``<warehouse>/<name>``, with one commit per append and a ``staging`` table alongside."""

    def __init__(
        self, spark: SparkSession, warehouse_path: str, name: str, key: str = "id"
    ):
        self.spark = spark
        self.key = key
        self.store = Store(spark, f"{warehouse_path}/{name}")
        self._staging_path = f"{self.store.path}/staging"
        self._staged_schema: StructType | None = None

    def rows(self) -> DataFrame | None:
        """Read the main table, or return None if nothing has been appended."""
        return self.store.appended(MAIN)

    def mark(self) -> int:
        """Return the high-water mark. The maximum key is in the latest append, unless that was empty or a backfill."""
        if not self.store.folders(MAIN, since=REPAIRS):
            return get_high_water_mark(self.rows(), self.key)
        return get_high_water_mark(
            self.store.latest(MAIN), self.key
        ) or get_high_water_mark(self.rows(), self.key)

    def append(
        self,
        df: DataFrame,
        label: str = "run",
        reports: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Append ``df`` to the main table in one commit with any ``reports``, filling missing columns with nulls."""
        latest_df = self.store.latest(MAIN)
        incoming_cols = {name.lower() for name in df.columns}
        missing_fields = (
            []
            if latest_df is None
            else [
                field
                for field in latest_df.schema
                if field.name.lower() not in incoming_cols
            ]
        )
        self.store.commit(
            {
                MAIN: df.select("*", *map(_null_column, missing_fields)),
                **(reports or {}),
            },
            label,
        )

    def stage(self, df: DataFrame) -> DataFrame:
        """Overwrite the staging table with ``df`` and read it back."""
        df.write.mode("overwrite").parquet(self._staging_path)
        self._staged_schema = df.schema
        return self.staged()

    def staged(self) -> DataFrame | None:
        """Read the staging table, or return None if it has never been written."""
        if self._staged_schema:
            return self.spark.read.schema(self._staged_schema).parquet(
                self._staging_path
            )
        parquet_files = find(self.spark, f"{self._staging_path}/*.parquet")
        return self.spark.read.parquet(self._staging_path) if parquet_files else None

    def clear_staging(self) -> None:
        """Truncate the staging table, preserving its schema."""
        staged_df = self.staged()
        if staged_df is not None:
            self.stage(self.spark.range(0).select(*map(_null_column, staged_df.schema)))


def _null_column(field: StructField) -> Column:
    return lit(None).cast(field.dataType).alias(field.name)
