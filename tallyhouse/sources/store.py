"""Job output storage: a directory of numbered commits that Spark writes and reads.

Plain Parquet has no transactions. A job therefore writes all the tables of one step into a new directory,
``<store>/<number>-<label>/<table>``, which is published by a single atomic rename and is immutable afterwards.
A store supports only one writer at a time.
"""

import posixpath
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.parallel import run_concurrently
from tallyhouse.sources.folders import find, new_workspace_path, published_as


class Store:
    """The output tables of one job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._last_schemas: dict[str, StructType] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Store":
        """Return an empty store in the cluster's shared directory."""
        return cls(spark, new_workspace_path(spark, purpose))

    def commit(
        self, tables: Mapping[str, DataFrame | DataFrameWriter], label: str = "run"
    ) -> None:
        """Write ``tables`` atomically. DataFrames are saved as Parquet; pass a writer for other formats or options."""
        commits = find(self.spark, f"{self.path}/[0-9]*-*")
        commit_number = (
            int(posixpath.basename(commits[-1]).partition("-")[0]) + 1 if commits else 1
        )
        writers = {
            _validate_name(name): (
                table.write.format("parquet") if isinstance(table, DataFrame) else table
            )
            for name, table in tables.items()
        }
        folder = f"{commit_number:08d}-{_validate_name(label)}"
        with published_as(self.spark, f"{self.path}/{folder}") as staging_path:
            run_concurrently(
                self.spark,
                lambda name: writers[name].save(f"{staging_path}/{name}"),
                list(writers),
            )
        self._last_schemas = {
            f"{folder}/{name}": t.schema
            for name, t in tables.items()
            if isinstance(t, DataFrame)
        }

    def has_commit(self, label: str) -> bool:
        """Return whether a commit with this label exists, so that a replay can skip the step."""
        return bool(
            find(self.spark, f"{self.path}/{'[0-9]' * 8}-{_validate_name(label)}")
        )

    def folders(self, table: str, since: str | None = None) -> list[str]:
        """List a table's directories, oldest first, optionally only those after the last commit of table ``since``."""
        since_commit = (
            max(map(posixpath.dirname, self.folders(since)), default="")
            if since
            else ""
        )
        return [
            folder
            for folder in find(self.spark, self._pattern(table))
            if posixpath.dirname(folder) > since_commit
        ]

    def latest(self, table: str) -> DataFrame | None:
        """Read the latest snapshot of a table that each commit replaces, or return None before its first commit."""
        return self._read(self.folders(table)[-1:])

    def appended(self, table: str, since: str | None = None) -> DataFrame | None:
        """Read an append-only table, optionally only the rows added after the last commit of table ``since``.

        Return None if there are no matching commits.
        """
        return self._read(self.folders(table, since))

    def _pattern(self, table: str) -> str:
        return f"{self.path}/[0-9]*-*/{_validate_name(table)}"

    def _read(self, folders: list[str]) -> DataFrame | None:
        """Read ``folders`` with the schema of the last one, so that columns added over time are null in older rows."""
        if not folders:
            return None
        cache_key = "/".join(folders[-1].split("/")[-2:])
        if cache_key not in self._last_schemas:
            self._last_schemas[cache_key] = self.spark.read.parquet(folders[-1]).schema
        return self.spark.read.schema(self._last_schemas[cache_key]).parquet(*folders)


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(f"{name!r} cannot be used in a folder name")
    return name
