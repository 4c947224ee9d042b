"""Run log records: per-table load results, run timestamps and duration."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit

from tallyhouse.functions.dates import as_utc, timestamp_literal

RUN_LOG = "run_log"

TABLE_RUN_SCHEMA = (
    "table_name string, status string, fetched bigint, appended bigint, mark_before bigint, mark_after bigint, "
    "failed_step string, error string"
)


@dataclass
class TableRun:
    """Load result for one table in a run. ``status`` is ``loaded``, ``failed`` or ``skipped`` (not attempted)."""

    table_name: str
    status: str = "skipped"
    fetched: int = 0
    appended: int = 0
    mark_before: int | None = None
    mark_after: int | None = None
    failed_step: str | None = None
    error: str | None = None


def run_timing_columns(started_at: datetime) -> list[Column]:
    """Return the start time, end time and elapsed seconds columns for a run that ends now."""
    ended_at = as_utc()
    return [
        timestamp_literal(started_at).alias("started_at"),
        timestamp_literal(ended_at).alias("ended_at"),
        lit((ended_at - started_at).total_seconds()).alias("elapsed_seconds"),
    ]
