"""Batch processing of rental actions: validate them, post them, then allocate refills to the affected members."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.lineage import checkpoint_as_table, releasing_tables
from tallyhouse.plans.rental.actions import (
    RETURNED,
    classify_actions,
    is_rejected,
    action_sort_key,
    filter_new_actions,
)
from tallyhouse.plans.rental.allocation import allocate
from tallyhouse.plans.rental.allowance import compute_allowances
from tallyhouse.plans.rental.ledger import commit_batch, read_current_tables
from tallyhouse.plans.rental.postings import (
    close_rentals,
    apply_stock_movements,
    with_posting_metadata,
)
from tallyhouse.plans.rental.tables import NEW_RENTALS, RentalTables
from tallyhouse.sources.store import Store


@releasing_tables()
def process_actions(
    actions: DataFrame,
    opening: RentalTables,
    store: Store,
    run_time: datetime,
    label: str = "batch",
    write_tables: bool = True,
) -> DataFrame:
    """Apply the actions not yet recorded in the store and return all rentals created so far.

    ``opening`` is the state before the store's first commit. After all of the batch's returns are restocked, each
    member with an accepted action is refilled once, in order of their first accepted action.
    """
    tables = read_current_tables(opening, store)
    member_rentals = tables.of_members(actions).rentals
    classified, new_action_count = checkpoint_as_table(
        classify_actions(filter_new_actions(actions, store), member_rentals)
    )
    if new_action_count or not store.folders(NEW_RENTALS):
        picks = _allocate_refills(
            classified.filter(~is_rejected()), tables, run_time
        ).withColumn("came_back", lit(False))
        commit_batch(tables, classified, picks, store, run_time, label, write_tables)
    return store.appended(NEW_RENTALS)


def _allocate_refills(
    accepted: DataFrame, tables: RentalTables, run_time: datetime
) -> DataFrame:
    member_tables = tables.of_members(accepted)
    rentals = close_rentals(
        member_tables.rentals,
        with_posting_metadata(accepted.filter(col("outcome") == RETURNED), run_time),
    )
    first_turns = accepted.groupBy("member_id").agg(
        F.min(action_sort_key()).alias("turn")
    )
    allowances = compute_allowances(
        member_tables.members, member_tables.memberships, rentals, run_time.date()
    ).join(first_turns, "member_id")
    return allocate(
        allowances,
        member_tables.rental_queue,
        apply_stock_movements(tables.dvds, accepted),
    )
