"""Process rental returns and losses as the front end reports them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tallyhouse.functions.dates import as_utc
from tallyhouse.operators.joins import lookup_join, id_range_predicate
from tallyhouse.operators.lineage import checkpoint
from tallyhouse.plans.rental.actions import (
    LOSS_CODE,
    NOT_HELD,
    RETURN_CODE,
    split_actions_by_outcome,
    get_open_rental_pairs,
    is_rejected,
    action_sort_key,
    filter_new_actions,
)
from tallyhouse.plans.rental.batch import process_actions
from tallyhouse.plans.rental.tables import (
    ACCEPTED,
    NEW_RENTALS,
    MEMBER_DVD_KEY,
    RentalTables,
)
from tallyhouse.sources.store import Store
from tallyhouse.streaming.keyed import KeyedTable
from tallyhouse.streaming.runner import run_stream

ACTION_SCHEMA = "action_id bigint, member_id bigint, dvd_id bigint, action_code int, received_at timestamp_ntz"

POSTINGS, HELD = "postings", "held_pairs"


def stream_postings(
    actions: DataFrame, rentals: DataFrame, store: Store, every: str | None = None
) -> None:
    """Maintain one posting per open rental with actions: return time, loss count and count of actions after the return.

    Actions are ordered by event time (``received_at``), not by arrival. A late action can change a posting, so each
    batch recomputes the affected postings from their full action history and writes only those.

    The first batch stores the open member-DVD pairs from ``rentals``. That table and the action history are sorted by
    member, so that later batches can skip data outside their member ID ranges.
    """

    def upsert_postings(batch_df: DataFrame, label: str) -> None:
        tables = {}
        open_pairs = store.latest(HELD)
        in_member_range = id_range_predicate(batch_df, "member_id")
        if open_pairs is None:
            open_pairs = tables[HELD] = checkpoint(
                get_open_rental_pairs(rentals).orderBy(*MEMBER_DVD_KEY)
            )
        candidate_pairs = open_pairs.filter(in_member_range).withColumn(
            "outcome", lit("held")
        )
        joined_df = lookup_join(
            filter_new_actions(batch_df.distinct(), store),
            candidate_pairs,
            MEMBER_DVD_KEY,
            "left",
        )
        new_df = checkpoint(
            joined_df.fillna(NOT_HELD, "outcome").sortWithinPartitions(*MEMBER_DVD_KEY)
        )
        accepted_df = new_df.filter(~is_rejected())
        history_df = store.appended(ACCEPTED)
        if history_df is not None:
            prior_df = lookup_join(
                history_df.filter(in_member_range),
                accepted_df.select(*MEMBER_DVD_KEY).distinct(),
                MEMBER_DVD_KEY,
                "left_semi",
            )
            accepted_df = accepted_df.unionByName(prior_df)
        changes_df = _aggregate_postings(accepted_df).withColumn(
            "batch_no", lit(len(store.folders(ACCEPTED)))
        )
        store.commit(
            tables
            | _posting_table(store).to_commit(changes_df)
            | split_actions_by_outcome(new_df),
            label,
        )

    run_stream(actions, store, upsert_postings, every)


def read_current_postings(store: Store) -> DataFrame | None:
    """Read the postings as of the last batch, or return None before the first batch."""
    postings = _posting_table(store).read()
    return None if postings is None else postings.drop("batch_no")


def stream_refills(
    actions: DataFrame,
    initial_tables: RentalTables,
    store: Store,
    run_time: datetime | None = None,
    compaction_interval: int = 20,
    every: str | None = None,
) -> None:
    """Run the full return, loss and refill procedure on each batch, starting from the previous batch's tables.

    ``ledger.read_current_tables`` reads stock, queues and rentals as of the last batch. A batch writes only its own
    ledger entries; every ``compaction_interval`` batches, the entries are also compacted into new snapshots of the
    three tables. ``run_time`` defaults to the time of each batch's latest action, so that replays are deterministic.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_time = as_utc(run_time or batch_df.agg(F.max("received_at")).first()[0])
        should_compact = (
            len(store.folders(NEW_RENTALS)) + 1
        ) % compaction_interval == 0
        process_actions(
            batch_df, initial_tables, store, batch_time, label, should_compact
        )

    run_stream(actions, store, process_batch, every)


def _posting_table(store: Store) -> KeyedTable:
    return KeyedTable(store, POSTINGS, MEMBER_DVD_KEY, ["batch_no"])


def _aggregate_postings(actions: DataFrame) -> DataFrame:
    code = col("action_code")
    first_returns = (
        actions.filter(code == RETURN_CODE)
        .groupBy(*MEMBER_DVD_KEY)
        .agg(F.min(action_sort_key()).alias("first_return"))
    )
    is_after_return = (action_sort_key() > col("first_return")).eqNullSafe(True)
    return (
        lookup_join(actions, first_returns, MEMBER_DVD_KEY, "left")
        .groupBy(*MEMBER_DVD_KEY)
        .agg(
            F.min("first_return.received_at").alias("returned_at"),
            count_if((code == LOSS_CODE) & ~is_after_return).alias("losses"),
            count_if(is_after_return).alias("refused"),
        )
    )
