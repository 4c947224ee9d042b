"""Rental job entry points. Each reads from a directory containing the service's five tables and ``rental_actions``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.plans.rental import (
    actions,
    allocation,
    allowance,
    batch,
    postings,
    queues,
    recommend,
    replay,
    stock,
)
from tallyhouse.plans.rental.tables import RentalTables
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table, read_tables

RUN_TIME = datetime(2024, 12, 31, 23)
TRAINING_END = datetime(2024, 11, 1)


def rental_process_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Post the batch of actions, refill the affected members and return the new rentals."""
    rental_actions = read_table(spark, sf_dir, "rental_actions")
    tables = RentalTables.read(spark, sf_dir)
    new_rentals = batch.process_actions(
        rental_actions, tables, Store.scratch(spark, "rental-service"), RUN_TIME
    )
    return new_rentals.select(
        "member_id", "pick_no", "dvd_id", "dvd_title", "rental_id"
    )


def rental_replay_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the actions in strict sequential order and return the new rentals."""
    rental_actions = read_table(spark, sf_dir, "rental_actions")
    tables = RentalTables.read(spark, sf_dir)
    new_rentals = replay.replay_actions(
        rental_actions, tables, Store.scratch(spark, "rental-service"), RUN_TIME
    )
    return new_rentals.select("action_id", "pick_no", "member_id", "dvd_id")


def rental_fulfil_queues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allocate discs to all members from their queues, in ascending member ID order."""
    tables = RentalTables.read(spark, sf_dir)
    allowances = allowance.compute_allowances(
        tables.members, tables.memberships, tables.rentals, RUN_TIME.date()
    )
    picks = allocation.allocate(
        allowances.withColumn("turn", col("member_id")),
        tables.rental_queue,
        tables.dvds,
    )
    return picks.drop("turn")


def rental_next_in_stock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each member's first queued title that is in stock."""
    return queues.get_next_in_stock(
        *read_tables(spark, sf_dir, "members", "rental_queue", "dvds")
    )


def rental_remaining_allowance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many more discs each member may rent in December 2024."""
    allowances = allowance.compute_allowances(
        *read_tables(spark, sf_dir, "members", "memberships", "rentals"),
        RUN_TIME.date()
    )
    return allowances.select("member_id", "rented_this_month", "out_now", "allowance")


def rental_action_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct action with its outcome or rejection reason."""
    sources = read_tables(spark, sf_dir, "rental_actions", "rentals")
    return actions.validate_actions(
        *sources, Store.scratch(spark, "rental-actions")
    ).drop("received_at")


def rental_post_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Post the batch's returns and return the updated rentals."""
    sources = read_tables(spark, sf_dir, "rental_actions", "rentals")
    return postings.post_returns(
        *sources, Store.scratch(spark, "rental-returns"), RUN_TIME
    )


def rental_post_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Post the batch's losses and return the updated loss history."""
    sources = read_tables(
        spark, sf_dir, "rental_actions", "rentals", "members", "memberships"
    )
    return postings.post_losses(*sources, Store.scratch(spark, "rental-losses"))


def rental_stock_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stock counters after the batch's returns and losses, before any refill."""
    sources = read_tables(spark, sf_dir, "rental_actions", "rentals", "dvds")
    counter_cols = "dvd_quantity_on_hand", "dvd_quantity_on_rent", "dvd_lost_quantity"
    dvds = postings.post_stock(*sources, Store.scratch(spark, "rental-stock"))
    return dvds.select("dvd_id", "returned", "lost", *counter_cols)


def rental_queue_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove each member's currently rented titles from their queue and renumber it."""
    sources = read_tables(spark, sf_dir, "rental_queue", "rentals")
    return queues.remove_rented(*sources, Store.scratch(spark, "rental-queue"))


def rental_rented_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each member's N most recently rented titles, where N is their allowance."""
    return allowance.get_latest_rentals(
        *read_tables(spark, sf_dir, "members", "memberships", "rentals", "dvds"),
        RUN_TIME
    )


def rental_plan_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count shipments and members at or over their limit, by plan and month."""
    return allowance.summarize_plan_usage(
        *read_tables(spark, sf_dir, "members", "memberships", "rentals")
    )


def rental_stock_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find titles whose stock counters do not reconcile with the open rentals."""
    return stock.audit_counters(*read_tables(spark, sf_dir, "dvds", "rentals"))


def rental_unmet_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find titles whose first-choice demand exceeds the copies on hand."""
    return queues.find_unmet_demand(*read_tables(spark, sf_dir, "rental_queue", "dvds"))


def rental_peak_copies_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the peak number of concurrently rented copies of each title."""
    return stock.compute_peak_copies_out(read_table(spark, sf_dir, "rentals"))


def rental_heavy_titles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find titles that account for at least 0.5% of total demand."""
    return stock.find_heavy_hitter_titles(
        *read_tables(spark, sf_dir, "rentals", "rental_queue")
    )


def rental_queue_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five in-stock titles per member, training on rentals before November 2024."""
    rentals, dvds = read_tables(spark, sf_dir, "rentals", "dvds")
    training_rentals = rentals.filter(
        col("rental_request_date") < timestamp_literal(TRAINING_END)
    )
    return recommend.recommend_titles(training_rentals, dvds)
