"""Upsert landed JSON lines into a table that holds the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.lineage import checkpoint
from tallyhouse.plans.load.staging import (
    REJECTED,
    Layout,
    filter_loadable,
    rejected,
    build_staging_rows,
)
from tallyhouse.plans.load.warehouse import MAIN
from tallyhouse.sources.store import Store
from tallyhouse.streaming.keyed import KeyedTable
from tallyhouse.streaming.runner import run_stream

LINE_SCHEMA = "line_id bigint, event_date date, raw_line binary"


def stream_latest_versions(
    lines: DataFrame,
    layout: Layout,
    version_cols: Sequence[str],
    store: Store,
    every: str | None = None,
) -> None:
    """Upsert the row with the highest ``version_cols`` for each key into the main table, and quarantine invalid lines.

    A batch writes only its own latest rows, and does not read the main table unless compaction is due.
    """
    main_table = KeyedTable(store, MAIN, [layout.key], version_cols)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        staged_df = checkpoint(build_staging_rows(batch_df, layout))
        store.commit(
            {
                **main_table.to_commit(filter_loadable(staged_df)),
                REJECTED: rejected(staged_df, layout),
            },
            label,
        )

    run_stream(lines, store, upsert_batch, every)


def read_latest_versions(
    store: Store, key: str, version_cols: Sequence[str]
) -> DataFrame | None:
    """Read the main table as of the last batch, or return None before the first batch."""
    return KeyedTable(store, MAIN, [key], version_cols).read()
