"""Atomically load one batch of JSON lines into a warehouse table."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallyhouse.operators.columns import quoted
from tallyhouse.plans.load.staging import (
    REJECTED,
    REJECTION,
    Layout,
    filter_loadable,
    rejected,
    build_staging_rows,
)
from tallyhouse.plans.load.warehouse import WarehouseTable


class LoadError(RuntimeError):
    """Raised when a table load fails. The main table remains at its last committed append."""


class StagedBatch(NamedTuple):
    """Staged rows above the watermark, their count, and the new watermark once they are appended."""

    rows: DataFrame
    count: int
    next_mark: int


def stage_batch(
    lines: DataFrame, layout: Layout, target: WarehouseTable, watermark: int
) -> StagedBatch:
    """Write a batch to staging. Invalid lines are quarantined in ``rejected_lines`` with a reason and fail the load.

    Batches are expected to be valid, so parsing is JVM-only first and falls back to a full parse on any rejection.
    """
    key = col(quoted(layout.key))
    metrics = (
        F.count(REJECTION).alias("bad"),
        count_if(key > watermark).alias("new"),
        F.max(key).alias("highest"),
    )
    for parse_layout in (replace(layout, second_reading=False), layout):
        observation = Observation()
        staged_df = target.stage(
            build_staging_rows(lines, parse_layout).observe(observation, *metrics)
        )
        rejected_count, new_count, max_key = (
            observation.get[name] for name in ("bad", "new", "highest")
        )
        if not rejected_count:
            return StagedBatch(
                filter_loadable(staged_df).filter(key > watermark),
                new_count,
                int(max_key) if new_count else watermark,
            )
    target.store.commit({REJECTED: rejected(staged_df, layout)}, label="rejected")
    raise LoadError(
        f"{rejected_count} lines cannot be loaded; see {REJECTED} in {target.store.path}"
    )


def load_feed(input_dir: str, layout: Layout, target: WarehouseTable) -> DataFrame:
    """Append rows above the watermark from a directory of JSON Lines files, and return the main table.

    The layout specifies the exporter's timestamp format and the replacement for invalid bytes. Staging is cleared
    whether or not the load succeeds, and reloading the same files adds no rows.
    """
    lines = target.spark.read.text(input_dir).select(
        col("value").cast("binary").alias("raw_line")
    )
    watermark = target.mark()
    try:
        target.append(
            stage_batch(lines, layout, target, watermark).rows, f"above_{watermark}"
        )
    finally:
        target.clear_staging()
    return target.rows()
