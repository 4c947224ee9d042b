"""Watch a directory for new and overwritten files.

Spark's file source tracks files by path only, so it misses a new upload to a path that it has already read. This module
records progress in a table of paths, sizes and modification times, and detects new versions with an anti join.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit

from tallyhouse.operators.lineage import checkpoint_as_table, releasing_tables
from tallyhouse.operators.ordered import get_high_water_mark, latest_per_key
from tallyhouse.sources.files import list_files, read_files, limit_arrow_batch_size
from tallyhouse.sources.store import Store

INGESTED_FILES = "taken_files"


def watch_folder(
    folder: str,
    store: Store,
    process_delivery: Callable[
        [DataFrame, int], Mapping[str, DataFrame | DataFrameWriter]
    ],
    every: str | None = None,
) -> None:
    """Process files added or changed since the last run; set ``every`` (e.g. ``"1 minute"``) to keep polling.

    ``process_delivery`` receives one batch of files with their content, and a delivery ID starting at 1. The tables it
    returns are committed atomically with the progress table, so each file version is applied exactly once, regardless
    of its modification time.
    """

    @releasing_tables()
    def poll() -> None:
        new_df = list_files(store.spark, folder)
        ingested_df = store.appended(INGESTED_FILES)
        if ingested_df is not None:
            new_df = new_df.join(
                latest_per_key(ingested_df, ["path"], ["delivery"]),
                new_df.columns,
                "left_anti",
            )
        new_df, file_count = checkpoint_as_table(new_df)
        if file_count or ingested_df is None:
            delivery_id = (
                get_high_water_mark(store.latest(INGESTED_FILES), "delivery") + 1
            )
            with limit_arrow_batch_size(store.spark):
                tables = process_delivery(read_files(new_df, folder), delivery_id)
                store.commit(
                    {
                        **tables,
                        INGESTED_FILES: new_df.withColumn("delivery", lit(delivery_id)),
                    },
                    f"delivery_{delivery_id}",
                )

    poll()
    if every:
        ticks = (
            store.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        ticks.writeStream.trigger(processingTime=every).foreachBatch(
            lambda *_: poll()
        ).start().awaitTermination()
