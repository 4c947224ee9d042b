"""Queries and updates on members' rental queues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    struct,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import number_rows
from tallyhouse.plans.rental.actions import get_open_rental_pairs
from tallyhouse.plans.rental.tables import MEMBER_DVD_KEY, QUEUE
from tallyhouse.sources.store import Store

# Sort key for a member's queue. Null positions come first in ascending order, in both sorts and struct comparisons.
QUEUE_ORDER = ("queue_position", "dvd_id")

# Initial number of queue entries per member sent for allocation. Spark applies a limit this size before the shuffle.
QUEUE_DEPTH = 499


def deduplicate_queue(queue: DataFrame) -> DataFrame:
    """Deduplicate the queue by member and title, keeping the lowest position (nulls first)."""
    first_position = when(
        count("queue_position") == count("*"), F.min("queue_position")
    )
    return queue.groupBy(*MEMBER_DVD_KEY).agg(first_position.alias("queue_position"))


def get_next_in_stock(
    members: DataFrame, queue: DataFrame, dvds: DataFrame
) -> DataFrame:
    """Return each member's first queued title that is in stock, ignoring contention between members."""
    available = queue.join(
        dvds.filter(col("dvd_quantity_on_hand") >= 1), "dvd_id", "left_semi"
    )
    first_entries = available.groupBy("member_id").agg(
        _first_queue_entry().alias("head")
    )
    return members.join(first_entries, "member_id", "left").select(
        "member_id", "head.dvd_id", "head.queue_position"
    )


def find_unmet_demand(queue: DataFrame, dvds: DataFrame) -> DataFrame:
    """Return the titles whose first-choice demand exceeds the copies on hand."""
    valid_entries = lookup_join(queue, dvds, ["dvd_id"], "left_semi")
    waiting_counts = valid_entries.groupBy("dvd_id").agg(
        count_distinct("member_id").alias("waiting")
    )
    first_choice_counts = (
        valid_entries.groupBy("member_id")
        .agg(_first_queue_entry()["dvd_id"].alias("dvd_id"))
        .groupBy("dvd_id")
        .agg(count("*").alias("first_choice"))
    )
    on_hand = greatest("dvd_quantity_on_hand", lit(0))
    return (
        first_choice_counts.join(waiting_counts, "dvd_id")
        .join(dvds, "dvd_id")
        .select(
            "dvd_id", "dvd_title", "waiting", "first_choice", on_hand.alias("on_hand")
        )
        .withColumn("shortfall", col("first_choice") - col("on_hand"))
        .filter(col("shortfall") > 0)
    )


def remove_rented(queue: DataFrame, rentals: DataFrame, store: Store) -> DataFrame:
    """Commit and return the queues with each member's currently rented titles removed, renumbered from 1."""
    remaining = deduplicate_queue(queue).join(
        get_open_rental_pairs(rentals), list(MEMBER_DVD_KEY), "left_anti"
    )
    renumbered = number_rows(remaining, ["member_id"], QUEUE_ORDER, "place").select(
        *MEMBER_DVD_KEY,
        col("place").cast("int").alias("queue_position"),
        col("queue_position").alias("old_position")
    )
    store.commit({QUEUE: renumbered})
    return store.latest(QUEUE)


def _first_queue_entry() -> Column:
    return F.min(struct(*QUEUE_ORDER))
