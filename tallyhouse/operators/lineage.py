"""Avoid recomputation with reliable checkpoints and an optimizer barrier that prevents repeated parsing."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, count, explode

from tallyhouse.sources.folders import TemporaryWorkspace, configure_shared_folder

_TO_RELEASE: ContextVar[list["PassTable"]] = ContextVar("tables_to_release")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the cluster's shared storage so that it survives executor loss."""
    configure_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and return it with an aggregate ``metric`` observed in the same pass."""
    observation = Observation()
    return (
        checkpoint(df.observe(observation, metric.alias("value"))),
        observation.get["value"],
    )


def checkpoint_as_table(
    df: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` in shared storage and return it with an aggregate ``metric`` (default: the row count).

    A regular checkpoint keeps the plan's size estimate, which joins multiply on each iteration of a loop
    until query planning stalls. A table reports its actual size, which Spark also uses for broadcast decisions.
    """
    return PassTable().replace(df, metric)


class PassTable:
    """An intermediate table that is rewritten on each iteration. Only the latest version is retained."""

    def __init__(self):
        self._version: TemporaryWorkspace | None = None
        _TO_RELEASE.get([]).append(self)

    def replace(
        self, df: DataFrame, metric: Column | None = None
    ) -> tuple[DataFrame, Any]:
        """Materialize ``df`` like ``checkpoint_as_table``, then delete the previous version, which ``df`` may read."""
        version = TemporaryWorkspace(df.sparkSession, "checkpoint")
        observation = Observation()
        metric = count("*") if metric is None else metric
        df.observe(observation, metric.alias("value")).write.parquet(version.path)
        self.release()
        self._version = version
        return (
            df.sparkSession.read.schema(df.schema).parquet(version.path),
            observation.get["value"],
        )

    def release(self) -> None:
        """Delete the latest version."""
        if self._version:
            self._version.remove()
            self._version = None


@contextmanager
def releasing_tables() -> Iterator[None]:
    """On exit, delete the intermediate tables created in this context. Results needed later must be saved elsewhere."""
    token = _TO_RELEASE.set(created_tables := [])
    try:
        yield
    finally:
        _TO_RELEASE.reset(token)
        for table in created_tables:
            table.release()


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Predicate pushdown inlines a projected expression into every pushed filter, but does not inline
    the output of a generator.
    """
    return df.withColumn(name, explode(array(expr)))
