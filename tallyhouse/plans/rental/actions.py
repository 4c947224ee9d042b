"""Validation of reported returns and losses against members' open rentals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.operators.joins import lookup_join, filter_new_records
from tallyhouse.operators.lineage import checkpoint
from tallyhouse.plans.rental.tables import ACCEPTED, MEMBER_DVD_KEY, REFUSED
from tallyhouse.sources.store import Store

RETURN_CODE, LOSS_CODE = 0, 1

RETURNED = "returned"
LOST = "lost"
NO_POSTING = "no_posting"
NOT_HELD = "not_held"
ALREADY_RETURNED = "already_returned"
REJECTION_OUTCOMES = (NOT_HELD, ALREADY_RETURNED)

ACTION_ORDER = ("received_at", "action_id")


def action_sort_key() -> Column:
    """Return a comparable struct that defines the processing order of actions."""
    return struct(*ACTION_ORDER)


def is_rejected() -> Column:
    """Return whether a classified action was rejected."""
    return col("outcome").isin(*REJECTION_OUTCOMES)


def is_unreturned() -> Column:
    """Return whether a rental is still open, regardless of shipping status."""
    return col("rental_returned_date").isNull()


def accepted_outcome() -> Column:
    """Map ``action_code`` to the outcome posted if the action is accepted."""
    code = col("action_code")
    return (
        when(code == RETURN_CODE, RETURNED)
        .when(code == LOSS_CODE, LOST)
        .otherwise(NO_POSTING)
    )


def get_open_rental_pairs(rentals: DataFrame) -> DataFrame:
    """Return the distinct (member, DVD) pairs with an open rental."""
    return rentals.filter(is_unreturned()).select(*MEMBER_DVD_KEY).distinct()


def classify_actions(actions: DataFrame, rentals: DataFrame) -> DataFrame:
    """Deduplicate actions and add an ``outcome`` column.

    A loss leaves the rental open, so only the first return for a (member, DVD) pair affects later actions. It is
    found with an aggregation, which avoids shuffling all of a pair's actions to a single task.
    """
    distinct_actions = actions.distinct()
    open_rentals = rentals.filter(is_unreturned()).select(
        *MEMBER_DVD_KEY, lit(True).alias("held")
    )
    returns = distinct_actions.filter(col("action_code") == RETURN_CODE).select(
        *MEMBER_DVD_KEY, action_sort_key().alias("first_return")
    )
    open_pairs = (
        open_rentals.unionByName(returns, allowMissingColumns=True)
        .groupBy(*MEMBER_DVD_KEY)
        .agg(F.max("held").alias("held"), F.min("first_return").alias("first_return"))
        .filter("held")
    )
    outcome = (
        when(col("held").isNull(), NOT_HELD)
        .when(action_sort_key() > col("first_return"), ALREADY_RETURNED)
        .otherwise(accepted_outcome())
    )
    return lookup_join(distinct_actions, open_pairs, MEMBER_DVD_KEY, "left").select(
        *actions.columns, outcome.alias("outcome")
    )


def split_actions_by_outcome(classified_actions: DataFrame) -> dict[str, DataFrame]:
    """Split classified actions into accepted and rejected DataFrames, keyed by table name."""
    return {
        ACCEPTED: classified_actions.filter(~is_rejected()),
        REFUSED: classified_actions.filter(is_rejected()),
    }


def read_recorded_actions(store: Store) -> DataFrame | None:
    """Read all actions recorded in the store, or return None if there are none."""
    accepted_actions = store.appended(ACCEPTED)
    return (
        None
        if accepted_actions is None
        else accepted_actions.unionByName(store.appended(REFUSED))
    )


def filter_new_actions(actions: DataFrame, store: Store) -> DataFrame:
    """Filter out actions already recorded in the store, so that posting is idempotent."""
    return filter_new_records(actions, read_recorded_actions(store), ["action_id"])


def validate_actions(actions: DataFrame, rentals: DataFrame, store: Store) -> DataFrame:
    """Write new accepted and rejected actions to separate tables, and return all recorded actions."""
    store.commit(
        split_actions_by_outcome(
            checkpoint(classify_actions(filter_new_actions(actions, store), rentals))
        )
    )
    return read_recorded_actions(store)
