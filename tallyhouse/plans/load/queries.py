"""Load jobs that read ``support_tickets``, ``members`` and ``landed_ticket_lines`` from a data directory."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from tallyhouse.operators.columns import standardize_timestamps
from tallyhouse.operators.ordered import get_high_water_mark, latest_per_key
from tallyhouse.operators.parallel import repartition_if_needed
from tallyhouse.plans.load import audits, backlog, history, staging, upsert
from tallyhouse.plans.load.incremental import (
    LOADED_ON,
    Source,
    LoadStep,
    IncrementalTableLoader,
    run_incremental,
)
from tallyhouse.plans.load.tickets import (
    HISTORY_LAYOUT,
    TICKET_LAYOUT,
    TICKET_VERSION,
    TICKET_WIDTHS,
    TRACKED_COLUMNS,
)
from tallyhouse.plans.load.warehouse import MAIN, WarehouseTable
from tallyhouse.sources.folders import new_workspace_path
from tallyhouse.sources.json_archive import ArchiveBatch
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table

TICKETS = "support_tickets"
PAST_RUNS = (datetime(2024, 12, 1), datetime(2024, 12, 16))
RUN_DATE = date(2025, 1, 1)


def _read_ticket_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, sf_dir, "landed_ticket_lines"), "line_id"
    )


def _ticket_source(spark: SparkSession, sf_dir: str) -> Source:
    return Source(TICKETS, read_table(spark, sf_dir, TICKETS), widths=TICKET_WIDTHS)


def incremental_load_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main ticket and member tables after incremental loads on 1 December, 16 December and 1 January."""
    root = new_workspace_path(spark, "incremental-load")
    sources = [
        _ticket_source(spark, sf_dir),
        Source("members", read_table(spark, sf_dir, "members"), "member_id"),
    ]
    for run_time in PAST_RUNS:
        run_incremental(
            spark, [source.as_of(run_time) for source in sources], root, run_time.date()
        )
    run_incremental(spark, sources, root, RUN_DATE)

    def read_loaded_rows(source: Source) -> DataFrame:
        main_df = IncrementalTableLoader(spark, source, root).main_table()
        renamed_df = main_df.withColumnsRenamed(
            {source.key: "id", LOADED_ON: "event_date"}
        )
        return renamed_df.select(
            lit(source.name).alias("table_name"),
            "id",
            "event_date",
            "created_at",
            "updated_at",
        )

    return reduce(DataFrame.unionByName, map(read_loaded_rows, sources))


def incremental_load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate failure recovery: return the ticket table after one complete run and a second interrupted twice.

    Each attempt uses a new ``IncrementalTableLoader``, so it resumes from persisted state only.
    """
    root = new_workspace_path(spark, "incremental-load")
    tickets = _ticket_source(spark, sf_dir)
    initial_loader = IncrementalTableLoader(spark, tickets.as_of(PAST_RUNS[-1]), root)
    initial_loader.run(RUN_DATE)
    run_no = (
        when(col("id") <= initial_loader.target.mark(), 1).otherwise(2).alias("run_no")
    )
    for stop_after in (LoadStep.ARCHIVED, LoadStep.APPENDED, None):
        IncrementalTableLoader(spark, tickets, root).run(RUN_DATE, stop_after)
    return initial_loader.main_table().select(
        "id", run_no, "created_at", "updated_at", "member_id", "refund_amount"
    )


def load_incremental_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export tickets above the landed archive's high-water mark as JSON lines and read them back."""
    high_water_mark = get_high_water_mark(
        staging.filter_loadable(
            staging.build_staging_rows(
                _read_ticket_lines(spark, sf_dir), TICKET_LAYOUT.narrowed_to()
            )
        )
    )
    new_rows = _ticket_source(spark, sf_dir).rows_above(spark, high_water_mark)
    batch = ArchiveBatch(
        new_workspace_path(spark, "archive"), TICKETS, RUN_DATE, high_water_mark
    )
    batch.write(new_rows)
    exported_df = batch.read(spark, standardize_timestamps(new_rows).schema)
    return exported_df.select(
        "id", lit(batch.event_date).alias("event_date"), *exported_df.drop("id").columns
    )


def load_staging_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid ticket lines into a typed staging table and return it."""
    return staging.copy_to_staging(
        _read_ticket_lines(spark, sf_dir),
        TICKET_LAYOUT,
        Store.scratch(spark, "staging"),
    )


def load_rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ticket lines that would fail a load, with the rejection reason."""
    rejected_df = staging.record_rejected_lines(
        _read_ticket_lines(spark, sf_dir),
        TICKET_LAYOUT,
        Store.scratch(spark, "load-errors"),
    )
    return rejected_df.select(
        "line_id",
        "event_date",
        "reason",
        length("raw_line").cast("bigint").alias("line_bytes"),
    )


def staged_load_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main ticket table after loading every landed daily batch."""
    target = WarehouseTable(spark, new_workspace_path(spark, "warehouse"), TICKETS)
    return backlog.merge_backlog(
        _read_ticket_lines(spark, sf_dir),
        TICKET_LAYOUT.narrowed_to("status", "subject"),
        target,
    )


def load_run_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ticket load log, with line counts, outcome and high-water marks per day."""
    return backlog.write_daily_load_log(
        _read_ticket_lines(spark, sf_dir),
        TICKET_LAYOUT,
        Store.scratch(spark, "load-log"),
    )


def load_skipped_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ticket lines skipped by the high-water mark, classified as already loaded or late-arriving."""
    return backlog.find_skipped_rows(_read_ticket_lines(spark, sf_dir), TICKET_LAYOUT)


def load_lost_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest version of each landed ticket that the daily load never appends, with the cause."""
    return backlog.find_missing_rows(
        _read_ticket_lines(spark, sf_dir),
        TICKET_LAYOUT.narrowed_to("status").uncut(),
        TICKET_VERSION,
    )


def load_repair_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main ticket table after running the daily loads and backfilling the tickets they missed."""
    lines = _read_ticket_lines(spark, sf_dir)
    layout = TICKET_LAYOUT.narrowed_to("status", "subject")
    target = WarehouseTable(spark, new_workspace_path(spark, "warehouse"), TICKETS)
    loaded_df = backlog.merge_backlog(lines, layout, target)
    return backlog.backfill_missing_rows(lines, layout, TICKET_VERSION, target).select(
        *loaded_df.columns, "origin"
    )


def load_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 ticket history by loading November and then merging in the later days."""
    lines = _read_ticket_lines(spark, sf_dir)
    store = Store.scratch(spark, "ticket-history")
    is_initial_load = col("event_date") < PAST_RUNS[0].date()
    for date_filter in (is_initial_load, ~is_initial_load):
        versions = history.merge_history(
            lines.filter(date_filter),
            HISTORY_LAYOUT,
            TICKET_VERSION,
            TRACKED_COLUMNS,
            store,
        )
    return versions.select(
        "id", "version_no", "line_id", *TRACKED_COLUMNS, "valid_from", "valid_to"
    )


def load_upsert_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the latest landed version of each ticket, then upsert the live table by update time."""
    landed_df = staging.filter_loadable(
        staging.build_staging_rows(
            _read_ticket_lines(spark, sf_dir),
            TICKET_LAYOUT.narrowed_to("status").uncut(),
        )
    )
    store = Store.scratch(spark, TICKETS)
    store.commit(
        {
            MAIN: latest_per_key(landed_df, ["id"], TICKET_VERSION).select(
                "id", "updated_at", "status"
            )
        }
    )
    return upsert.upsert(read_table(spark, sf_dir, TICKETS), store)


def load_source_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the archive with the source and return the pending, missing, deleted and stale tickets."""
    return audits.reconcile_with_source(
        read_table(spark, sf_dir, TICKETS),
        _read_ticket_lines(spark, sf_dir),
        TICKET_LAYOUT,
    )


def load_field_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report schema drift in the ticket export, showing when each field was added or dropped."""
    return audits.detect_schema_drift(_read_ticket_lines(spark, sf_dir), TICKET_LAYOUT)
