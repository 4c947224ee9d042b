"""Append-only change log of processed batches, and the table snapshots derived from it.

Each batch appends its classified actions, losses and new rentals to the store. The current state is the latest
snapshot with all later log entries applied, so a stream of small batches need not rewrite the tables each time.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import checkpoint
from tallyhouse.operators.ordered import get_high_water_mark, number_rows
from tallyhouse.plans.rental.actions import RETURNED, split_actions_by_outcome
from tallyhouse.plans.rental.postings import (
    PICKED,
    close_rentals,
    build_loss_records,
    apply_stock_movements,
    with_posting_metadata,
)
from tallyhouse.plans.rental.tables import (
    ACCEPTED,
    DVDS,
    LOSS_HISTORY,
    NEW_RENTALS,
    MEMBER_DVD_KEY,
    QUEUE,
    RENTALS,
    RentalTables,
)
from tallyhouse.sources.store import Store


def read_current_tables(opening: RentalTables, store: Store) -> RentalTables:
    """Return the tables as of the store's latest commit; ``opening`` is the state before the first commit."""
    snapshots = {name: store.latest(name) for name in (RENTALS, DVDS, QUEUE)}
    tables = replace(
        opening,
        **{name: table for name, table in snapshots.items() if table is not None}
    )
    new_rentals = store.appended(NEW_RENTALS, since=RENTALS)
    return (
        tables
        if new_rentals is None
        else _apply_changes(
            tables, store.appended(ACCEPTED, since=RENTALS), new_rentals
        )
    )


def commit_batch(
    tables: RentalTables,
    classified: DataFrame,
    picks: DataFrame,
    store: Store,
    run_time: datetime,
    label: str,
    write_tables: bool = True,
) -> None:
    """Write a batch in a single commit, including new table snapshots if ``write_tables`` is set.

    ``picks`` has one row per allocated disc: member, title, the ``turn`` of the triggering action, ``pick_no``,
    and a ``came_back`` flag for discs returned within the same batch.
    """
    last_rental_id = get_high_water_mark(
        store.latest(NEW_RENTALS), "rental_id"
    ) or get_high_water_mark(tables.rentals, "rental_id")
    new_rentals = checkpoint(
        _build_new_rentals(picks, tables.dvds, last_rental_id, run_time)
    )
    outputs = {
        NEW_RENTALS: new_rentals,
        LOSS_HISTORY: build_loss_records(
            classified, tables.members, tables.memberships, store.appended(LOSS_HISTORY)
        ),
        **split_actions_by_outcome(
            with_posting_metadata(classified, run_time, last_rental_id)
        ),
    }
    if write_tables:
        updated = _apply_changes(tables, outputs[ACCEPTED], new_rentals)
        outputs |= {
            RENTALS: updated.rentals,
            DVDS: updated.dvds,
            QUEUE: updated.rental_queue,
        }
    store.commit(outputs, label)


def _build_new_rentals(
    picks: DataFrame, dvds: DataFrame, last_rental_id: int, run_time: datetime
) -> DataFrame:
    """Assign sequential rental IDs in allocation order, and add titles and dates."""
    numbered = number_rows(picks, [], ["turn", "pick_no"], "rental_id", last_rental_id)
    run_timestamp = timestamp_literal(run_time)
    return numbered.join(dvds, "dvd_id").select(
        "turn.action_id",
        "member_id",
        "pick_no",
        "dvd_id",
        "dvd_title",
        "rental_id",
        run_timestamp.alias("rental_request_date"),
        when(col("came_back"), run_timestamp).alias("rental_returned_date"),
    )


def _apply_changes(
    tables: RentalTables, accepted: DataFrame, new_rentals: DataFrame
) -> RentalTables:
    """Apply the accepted actions and new rentals from any number of batches to the tables."""
    rentals = tables.rentals.unionByName(
        new_rentals.drop("action_id", "pick_no", "dvd_title"), allowMissingColumns=True
    )
    movements = accepted.select("dvd_id", "outcome").union(
        new_rentals.select("dvd_id", lit(PICKED))
    )
    return replace(
        tables,
        rentals=close_rentals(
            rentals, accepted.filter(col("outcome") == RETURNED)
        ).drop("changed"),
        dvds=apply_stock_movements(tables.dvds, movements).select(*tables.dvds.columns),
        rental_queue=lookup_join(
            tables.rental_queue,
            new_rentals.select(*MEMBER_DVD_KEY),
            MEMBER_DVD_KEY,
            "left_anti",
        ),
    )
