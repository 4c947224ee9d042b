"""Post accepted returns and losses to the rentals, the loss history and the stock counters."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import checkpoint
from tallyhouse.operators.ordered import get_high_water_mark, number_rows
from tallyhouse.plans.rental.actions import (
    ACTION_ORDER,
    LOST,
    RETURN_CODE,
    RETURNED,
    split_actions_by_outcome,
    classify_actions,
    get_open_rental_pairs,
    filter_new_actions,
)
from tallyhouse.plans.rental.allowance import join_member_plans
from tallyhouse.plans.rental.tables import DVDS, LOSS_HISTORY, MEMBER_DVD_KEY, RENTALS
from tallyhouse.sources.store import Store

PICKED = "picked"


def close_rentals(rentals: DataFrame, returns: DataFrame) -> DataFrame:
    """Set the return date and ``changed`` flag on all rentals of each returned (member, DVD) pair, even closed ones.

    ``returns`` holds the pair, its ``posted_at`` timestamp and the ``last_rental_id`` at that time. Rentals
    created afterwards stay open.
    """
    last_returns = returns.groupBy(*MEMBER_DVD_KEY).agg(
        F.max("posted_at").alias("_at"), F.max("last_rental_id").alias("_up_to")
    )
    is_changed = (col("rental_id") <= col("_up_to")).eqNullSafe(True)
    returned_date = when(is_changed, col("_at")).otherwise(col("rental_returned_date"))
    joined = lookup_join(rentals, last_returns, MEMBER_DVD_KEY, "left")
    return joined.withColumns(
        {"rental_returned_date": returned_date, "changed": is_changed}
    ).drop("_at", "_up_to")


def with_posting_metadata(
    actions: DataFrame, run_time: datetime, last_rental_id: int = 2**63 - 1
) -> DataFrame:
    """Add the posting timestamp and the highest rental ID that the actions can affect."""
    high_water_mark = lit(last_rental_id).cast("bigint")
    return actions.withColumns(
        {"posted_at": timestamp_literal(run_time), "last_rental_id": high_water_mark}
    )


def build_loss_records(
    classified: DataFrame,
    members: DataFrame,
    plans: DataFrame,
    history: DataFrame | None,
) -> DataFrame:
    """Build a record for each accepted loss not yet in ``history``, with the next sequential ID and the plan's charge."""
    losses = classified.filter(col("outcome") == LOST)
    if history is not None:
        losses = losses.join(history, "action_id", "left_anti")
    numbered = number_rows(
        losses,
        [],
        ACTION_ORDER,
        "lost_dvd_record_id",
        get_high_water_mark(history, "lost_dvd_record_id"),
    )
    return numbered.join(join_member_plans(members, plans), "member_id", "left").select(
        "action_id",
        "lost_dvd_record_id",
        *MEMBER_DVD_KEY,
        col("lost_dvd_price").alias("charge_for_dvd")
    )


def apply_stock_movements(dvds: DataFrame, movements: DataFrame) -> DataFrame:
    """Update the counters from (``dvd_id``, ``outcome``) rows, and add ``returned``, ``lost`` and ``picked`` counts.

    Null counters stay null. Under the service's business rules, the on-rent count is never decremented.
    """
    outcomes = [RETURNED, LOST, PICKED]
    counts = movements.groupBy("dvd_id").agg(
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in outcomes)
    )
    deltas = {
        "dvd_quantity_on_hand": col(RETURNED) - col(PICKED),
        "dvd_quantity_on_rent": col(PICKED),
        "dvd_lost_quantity": col(LOST),
    }
    with_counts = dvds.join(counts, "dvd_id", "left").fillna(0, outcomes)
    return with_counts.withColumns(
        {counter: col(counter) + delta for counter, delta in deltas.items()}
    )


def post_returns(
    actions: DataFrame, rentals: DataFrame, store: Store, run_time: datetime
) -> DataFrame:
    """Commit and return a rentals snapshot with the returns applied, starting from ``rentals`` if the store has none."""
    snapshot = store.latest(RENTALS)
    current = rentals if snapshot is None else snapshot.drop("changed")
    returned_pairs = (
        actions.filter(col("action_code") == RETURN_CODE)
        .select(*MEMBER_DVD_KEY)
        .distinct()
    )
    returns = with_posting_metadata(
        returned_pairs.join(get_open_rental_pairs(current), list(MEMBER_DVD_KEY)),
        run_time,
    )
    store.commit({RENTALS: close_rentals(current, returns)})
    return store.latest(RENTALS)


def post_losses(
    actions: DataFrame,
    rentals: DataFrame,
    members: DataFrame,
    plans: DataFrame,
    store: Store,
) -> DataFrame:
    """Append any unrecorded accepted losses to the stored loss history and return the full history."""
    records = build_loss_records(
        classify_actions(actions, rentals), members, plans, store.appended(LOSS_HISTORY)
    )
    store.commit({LOSS_HISTORY: records})
    return store.appended(LOSS_HISTORY)


def post_stock(
    actions: DataFrame, rentals: DataFrame, dvds: DataFrame, store: Store
) -> DataFrame:
    """Commit and return the next snapshot of the DVD table, with this batch's ``returned`` and ``lost`` counts.

    The actions are recorded in the same commit, and previously recorded actions are skipped.
    """
    snapshot = store.latest(DVDS)
    current = dvds if snapshot is None else snapshot.drop(RETURNED, LOST)
    classified = checkpoint(
        filter_new_actions(classify_actions(actions, rentals), store)
    )
    store.commit(
        {
            DVDS: apply_stock_movements(current, classified).drop(PICKED),
            **split_actions_by_outcome(classified),
        }
    )
    return store.latest(DVDS)
