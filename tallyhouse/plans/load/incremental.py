"""Watermark-based incremental load: source -> JSON archive -> staging -> main table.

Every step starts from persisted state, so a run interrupted at any point can safely be restarted:

* an archived batch is named after its starting watermark, and is picked up again until it has been appended;
* an append is a single commit, which also advances the watermark;
* staging is overwritten before each append, so data left by an interrupted run is never used.

A batch that fails staging stays in the archive but is abandoned: the next run re-extracts its rows from the source.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, field, replace
from datetime import date, datetime
from enum import Enum
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import as_utc, timestamp_literal
from tallyhouse.operators.columns import quoted
from tallyhouse.operators.parallel import run_concurrently
from tallyhouse.plans.load.feed import LoadError, stage_batch
from tallyhouse.plans.load.run_log import (
    RUN_LOG,
    TABLE_RUN_SCHEMA,
    TableRun,
    run_timing_columns,
)
from tallyhouse.plans.load.staging import Layout
from tallyhouse.plans.load.warehouse import WarehouseTable
from tallyhouse.sources.database import DatabaseTable
from tallyhouse.sources.json_archive import ArchiveBatch
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

LOADED_ON = "_loaded_on"
ABANDONED_BATCHES = "given_up_batches"


class LoadStep(Enum):
    """The steps of a run that persist new state."""

    ARCHIVED = "extract"
    STAGED = "staging"
    APPENDED = "append"


@dataclass(frozen=True)
class Source:
    """A table to load. String columns are truncated to ``widths``; ``layout`` overrides the mapping by column name.

    ``check`` is called with each run's staged rows, even if there are none, and can raise to fail the staging step.
    """

    name: str
    table: DataFrame | DatabaseTable
    key: str = "id"
    widths: Mapping[str, int] = field(default_factory=dict)
    layout: Layout | None = None
    check: Callable[[DataFrame], None] | None = None

    def schema(self, spark: SparkSession) -> StructType:
        """Return the source's current schema."""
        return (
            self.table.schema(spark)
            if isinstance(self.table, DatabaseTable)
            else self.table.schema
        )

    def rows_above(self, spark: SparkSession, watermark: int) -> DataFrame:
        """Return rows with a key above ``watermark``. The filter is pushed down to the scan or the database."""
        if isinstance(self.table, DatabaseTable):
            return self.table.rows_above(spark, watermark)
        return self.table.filter(col(quoted(self.key)) > watermark)

    def as_of(self, cutoff: datetime, created_column: str = "created_at") -> "Source":
        """Return a DataFrame source limited to rows created before ``cutoff``, for backfilling past runs."""
        return replace(
            self,
            table=self.table.filter(col(created_column) < timestamp_literal(cutoff)),
        )


class IncrementalTableLoader:
    """Incrementally load one source into ``<root>/archive`` and ``<root>/warehouse``."""

    def __init__(self, spark: SparkSession, source: Source, root: str):
        self.spark = spark
        self.source = source
        self.archive = f"{root}/archive"
        self.target = WarehouseTable(
            spark, f"{root}/warehouse", source.name, source.key
        )
        self.report = TableRun(source.name)
        self._next_step = LoadStep.ARCHIVED

    @cached_property
    def layout(self) -> Layout:
        return self.source.layout or Layout.like(
            self.source.schema(self.spark), self.source.key, self.source.widths
        )

    def run(self, run_date: date, stop_after: LoadStep | None = None) -> int:
        """Resume any pending batch, load the new rows, and return the number fetched from the source.

        ``report`` records the outcome, even after a ``LoadError``. ``stop_after`` simulates a crash after the given
        step, to test recovery or inspect intermediate state.
        """
        self.report = TableRun(self.source.name, "loaded")
        try:
            for step in self._steps(run_date):
                if step is stop_after:
                    break
        except Exception as error:
            self.report = replace(
                self.report,
                status="failed",
                failed_step=self._next_step.value,
                error=str(error),
            )
            raise LoadError(
                f"the copy of {self.source.name} failed: {error}"
            ) from error
        log.info(
            "%s: fetched %d rows, appended %d",
            self.source.name,
            self.report.fetched,
            self.report.appended,
        )
        return self.report.fetched

    def main_table(self) -> DataFrame:
        """Read the main table: each row's load date, followed by every column the table has ever had."""
        return self.target.rows() or self._no_rows()

    def _no_rows(self) -> DataFrame:
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.type}" for field in self.layout.fields
        )
        return create_local_dataframe(
            self.spark, f"{LOADED_ON} date, {columns_ddl}", []
        )

    def _steps(self, run_date: date) -> Iterator[LoadStep]:
        self.report.mark_before = self.report.mark_after = self.target.mark()
        pending_batch = ArchiveBatch.find_complete(
            self.spark, self.archive, self.source.name, self.report.mark_before
        )
        if pending_batch and not self.target.store.has_commit(
            _abandoned_batch_label(pending_batch)
        ):
            yield from self._load(pending_batch)
        self._next_step = LoadStep.ARCHIVED
        new_rows = self.source.rows_above(self.spark, self.report.mark_after)
        if not new_rows.isEmpty():
            batch = ArchiveBatch(
                self.archive, self.source.name, run_date, self.report.mark_after
            )
            self.report.fetched = batch.write(new_rows)
            yield LoadStep.ARCHIVED
            yield from self._load(batch)
        elif self.source.check:
            self._next_step = LoadStep.STAGED
            self.source.check(self._no_rows())
        self.target.clear_staging()

    def _load(self, batch: ArchiveBatch) -> Iterator[LoadStep]:
        """Stage a batch and append it to the main table. Any invalid line is quarantined and fails the whole batch."""
        self._next_step = LoadStep.STAGED
        try:
            lines = batch.lines(self.spark).withColumnRenamed("event_date", LOADED_ON)
            staged_batch = stage_batch(lines, self.layout, self.target, batch.mark)
            if self.source.check:
                self.source.check(staged_batch.rows)
        except Exception:
            self.target.store.commit(
                {
                    ABANDONED_BATCHES: create_local_dataframe(
                        self.spark, "path string", [[batch.path]]
                    )
                },
                _abandoned_batch_label(batch),
            )
            self.target.clear_staging()
            raise
        yield LoadStep.STAGED
        self._next_step = LoadStep.APPENDED
        self.target.append(staged_batch.rows, f"above_{batch.mark}")
        self.report.appended += staged_batch.count
        self.report.mark_after = staged_batch.next_mark
        yield LoadStep.APPENDED


def run_incremental(
    spark: SparkSession,
    sources: Sequence[Source],
    root: str,
    run_date: date | None = None,
    sequential: bool = False,
) -> None:
    """Load new rows from all sources and log one row per table in ``<root>/runs``, even on failure.

    ``run_date`` defaults to today (UTC). Tables load concurrently, and a failure raises ``LoadError`` once the
    others finish. With ``sequential``, tables load one at a time and those after a failure are skipped.
    """
    started_at = as_utc()
    run_date = run_date or started_at.date()
    loaders = [IncrementalTableLoader(spark, source, root) for source in sources]
    try:
        for loader_group in (
            [[loader] for loader in loaders] if sequential else [loaders]
        ):
            run_concurrently(spark, lambda loader: loader.run(run_date), loader_group)
    finally:
        for loader in loaders:
            if loader.report.status == "skipped":
                loader.report.mark_before = loader.report.mark_after = (
                    loader.target.mark()
                )
        log_entries = create_local_dataframe(
            spark, TABLE_RUN_SCHEMA, [astuple(loader.report) for loader in loaders]
        ).coalesce(1)
        log_entries = log_entries.select(
            lit(run_date).alias("run_date"), "*", *run_timing_columns(started_at)
        )
        Store(spark, f"{root}/runs").commit(
            {RUN_LOG: log_entries}, label=run_date.isoformat()
        )


def _abandoned_batch_label(batch: ArchiveBatch) -> str:
    return f"given_up_{batch.event_date}_{batch.mark}"
