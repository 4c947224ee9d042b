"""Load a multi-day backlog of archived lines at once, with the same result as sequential daily loads.

A day with an invalid line is rolled back; any other day appends its keys above the watermark. A committed day
therefore advances the watermark to its maximum key, if that is higher, so all watermarks can be derived from one
aggregate row per day and the days need not be processed sequentially.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, greatest, lit, when

from tallyhouse.functions.dates import as_utc
from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.columns import quoted
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import checkpoint
from tallyhouse.operators.ordered import latest_per_key
from tallyhouse.plans.load.run_log import RUN_LOG, run_timing_columns
from tallyhouse.plans.load.staging import (
    REJECTED,
    REJECTION,
    Layout,
    filter_loadable,
    rejected,
    build_staging_rows,
)
from tallyhouse.plans.load.warehouse import REPAIRS, WarehouseTable
from tallyhouse.sources.store import Store

DAY_LOG = "day_log"
ROLLED_BACK = "rolled_back_days"


def compute_daily_watermarks(
    staged_df: DataFrame, key: str, initial_watermark: int = 0
) -> DataFrame:
    """Return each day's line counts, commit status and watermarks, starting from ``initial_watermark``."""
    date_window = Window.orderBy("event_date")
    max_committed_key = F.max(when(col("committed"), col("highest")))
    watermark_columns = {
        "mark_before": greatest(
            max_committed_key.over(
                date_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(initial_watermark),
        ),
        "mark_after": greatest(
            max_committed_key.over(date_window), lit(initial_watermark)
        ),
    }
    return (
        staged_df.groupBy("event_date")
        .agg(
            count("*").alias("line_count"),
            count(REJECTION).alias("bad_lines"),
            F.max(key).alias("highest"),
        )
        .withColumn("committed", col("bad_lines") == 0)
        .withColumns(watermark_columns)
        .drop("highest")
    )


def merge_backlog(
    lines: DataFrame, layout: Layout, target: WarehouseTable
) -> DataFrame:
    """Stage dated lines, append the new rows from valid days in one commit, and return the main table.

    The same commit records the rolled-back days and their rejected lines. Reloading the same lines adds no rows.
    """
    staged_df = target.stage(build_staging_rows(lines, layout))
    daily_watermarks = checkpoint(
        compute_daily_watermarks(staged_df, layout.key, target.mark())
    )
    reports = {
        ROLLED_BACK: daily_watermarks.filter("NOT committed").select(
            "event_date", "line_count", "bad_lines"
        ),
        REJECTED: rejected(staged_df, layout),
    }
    target.append(
        _filter_committed_days(staged_df, daily_watermarks)
        .filter(col(layout.key) > col("_mark"))
        .drop("_mark"),
        reports=reports,
    )
    target.clear_staging()
    return target.rows()


def write_daily_load_log(lines: DataFrame, layout: Layout, store: Store) -> DataFrame:
    """Write and return a daily log of appends, skips and rollbacks, assuming an initially empty table."""
    started_at = as_utc()
    staged_df = checkpoint(
        build_staging_rows(lines, layout.narrowed_to()).select(
            "event_date", layout.key, REJECTION
        )
    )
    daily_watermarks = checkpoint(compute_daily_watermarks(staged_df, layout.key))
    is_new = col(layout.key) > col("_mark")
    daily_counts = (
        _filter_committed_days(staged_df, daily_watermarks)
        .groupBy("event_date")
        .agg(count_if(is_new).alias("appended"), count_if(~is_new).alias("skipped"))
    )
    log_entries = daily_watermarks.join(daily_counts, "event_date", "left").select(
        "event_date",
        "line_count",
        "bad_lines",
        "committed",
        "mark_before",
        coalesce_zero("appended").alias("appended"),
        coalesce_zero("skipped").alias("skipped"),
        "mark_after",
    )
    store.commit({DAY_LOG: log_entries})
    store.commit(
        {
            RUN_LOG: store.spark.range(1, numPartitions=1).select(
                run_timing_columns(started_at)
            )
        }
    )
    return store.latest(DAY_LOG)


def find_skipped_rows(lines: DataFrame, layout: Layout) -> DataFrame:
    """List lines skipped by the watermark on committed days: ``already_loaded`` duplicates and lost ``late`` rows."""
    key = layout.key
    staged_df = checkpoint(
        build_staging_rows(lines, layout.narrowed_to()).select(
            "line_id", "event_date", key, REJECTION
        )
    )
    committed_df = _filter_committed_days(
        staged_df, checkpoint(compute_daily_watermarks(staged_df, key))
    )
    is_new = col(key) > col("_mark")
    # Watermarks never decrease, so a key skipped on one day can only have been appended on an earlier day.
    loaded_keys = (
        committed_df.filter(is_new)
        .select(key)
        .distinct()
        .withColumn("reason", lit("already_loaded"))
    )
    return (
        lookup_join(committed_df.filter(~is_new), loaded_keys, [key], "left")
        .fillna("late", ["reason"])
        .select("line_id", "event_date", key, col("_mark").alias("mark"), "reason")
    )


def find_missing_rows(
    lines: DataFrame, layout: Layout, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest loadable row for each key that never reaches the main table, ready for backfill.

    ``cause`` is ``rolled_back`` if the row's day was rolled back, and ``late`` if the watermark had passed its key.
    """
    key = layout.key
    staged_df = checkpoint(build_staging_rows(lines, layout))
    daily_watermarks = checkpoint(compute_daily_watermarks(staged_df, key))
    return _find_unloaded_rows(
        staged_df,
        daily_watermarks,
        _filter_committed_days(staged_df, daily_watermarks).filter(
            col(key) > col("_mark")
        ),
        key,
        version_columns,
    )


def backfill_missing_rows(
    lines: DataFrame,
    layout: Layout,
    version_columns: Sequence[str],
    target: WarehouseTable,
) -> DataFrame:
    """Append the latest loadable row for each key missing from the main table, and return that table.

    ``origin`` is ``daily`` for rows from regular loads; for backfilled rows it is the reason they were missed,
    ``rolled_back`` or ``late``. The same commit records the list of repairs. Rerunning the backfill adds no rows.
    """
    staged_df = checkpoint(build_staging_rows(lines, layout))
    existing_df = target.rows() or staged_df.limit(0)
    daily_watermarks = compute_daily_watermarks(staged_df, layout.key)
    missing_df = checkpoint(
        _find_unloaded_rows(
            staged_df, daily_watermarks, existing_df, layout.key, version_columns
        ).withColumnRenamed("cause", "origin")
    )
    target.append(missing_df, "repair", {REPAIRS: missing_df})
    return target.rows().fillna("daily", ["origin"])


def _find_unloaded_rows(
    staged_df: DataFrame,
    daily_watermarks: DataFrame,
    loaded_df: DataFrame,
    key: str,
    version_columns: Sequence[str],
) -> DataFrame:
    missing_df = latest_per_key(
        filter_loadable(staged_df), [key], version_columns
    ).join(loaded_df.select(key).distinct(), key, "left_anti")
    causes = daily_watermarks.select(
        "event_date",
        when(col("committed"), "late").otherwise("rolled_back").alias("cause"),
    )
    return missing_df.join(broadcast(causes), "event_date").select(
        *map(quoted, missing_df.columns), "cause"
    )


def _filter_committed_days(
    staged_df: DataFrame, daily_watermarks: DataFrame
) -> DataFrame:
    """Keep rows from committed days and add their day's ``_mark``. The broadcast is limited to one row per day."""
    watermarks = daily_watermarks.filter("committed").select(
        "event_date", col("mark_before").alias("_mark")
    )
    loadable_df = filter_loadable(staged_df)
    return loadable_df.join(broadcast(watermarks), "event_date").select(
        *map(quoted, loadable_df.columns), "_mark"
    )
