"""A table with one row per key, maintained by incremental upserts from a stream."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.operators.ordered import latest_per_key
from tallyhouse.sources.folders import total_bytes
from tallyhouse.sources.store import Store


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``version`` columns for each key.

    It is stored as a snapshot plus a change log. The log is compacted into a new snapshot once its size exceeds
    ``fold_share`` times that of the last snapshot. A row is therefore rewritten only a few times on average,
    regardless of table size or batch size.
    """

    store: Store
    name: str
    keys: Sequence[str]
    version: Sequence[str]
    fold_share: float = 0.5

    def read(self) -> DataFrame | None:
        """Return the current rows, or None before the first batch."""
        return self._merged(self.store.appended(self._changes, since=self.name))

    def to_commit(self, changes_df: DataFrame) -> dict[str, DataFrame]:
        """Return the table to commit in order to upsert ``changes_df``: a change log entry or a new snapshot."""
        spark = self.store.spark
        snapshot_paths = self.store.folders(self.name)
        latest_df = latest_per_key(changes_df, self.keys, self.version)
        if not snapshot_paths:
            return {self.name: latest_df}
        change_paths = self.store.folders(self._changes, since=self.name)
        if total_bytes(spark, change_paths) <= self.fold_share * total_bytes(
            spark, snapshot_paths[-1:]
        ):
            return {self._changes: latest_df}
        return {
            self.name: self._merged(
                self.store.appended(self._changes, since=self.name).unionByName(
                    changes_df
                )
            )
        }

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def _merged(self, changes_df: DataFrame | None) -> DataFrame | None:
        snapshot_df = self.store.latest(self.name)
        keys = list(self.keys)
        if changes_df is None:
            return snapshot_df
        changed_keys = changes_df.select(keys).distinct()
        latest_df = latest_per_key(
            changes_df.unionByName(snapshot_df.join(changed_keys, keys, "left_semi")),
            keys,
            self.version,
        )
        return latest_df.unionByName(snapshot_df.join(changed_keys, keys, "left_anti"))
