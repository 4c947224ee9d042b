"""Write a stream to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.operators.lineage import releasing_tables
from tallyhouse.session import session_settings
from tallyhouse.sources.store import Store


def run_stream(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Process data that arrived since the last run and return; set ``every`` (e.g. ``"1 minute"``) to keep running.

    ``process_batch`` receives each micro-batch and a label, and must make one commit with that label. The streaming
    checkpoint is saved inside the store. If a run fails between the commit and the checkpoint, Spark replays the
    batch and the label identifies it as already committed.

    A stream keeps one state store per shuffle partition and saves each on every batch. ``state_partitions``
    sets the partition count for a stream whose state is known to be small.
    """

    @releasing_tables()
    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch_{batch_id}"
        if store.has_commit(label):
            # Force evaluation, because Spark saves aggregation state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, label)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.path}/_progress"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    conf_overrides = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with session_settings(stream_df.sparkSession, conf_overrides):
        query = writer.foreachBatch(process_batch_once).start()
    query.awaitTermination()
