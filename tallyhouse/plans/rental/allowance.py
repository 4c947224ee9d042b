"""Members' remaining rental allowances and plan usage metrics."""

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, least, try_divide, when

from tallyhouse.functions.dates import (
    SECONDS_PER_DAY,
    month_start,
    seconds_between,
    timestamp_literal,
)
from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import first_per_key
from tallyhouse.plans.rental.actions import is_unreturned


def join_member_plans(members: DataFrame, plans: DataFrame) -> DataFrame:
    """Left join members to their plans. The plan columns are null if the plan is unknown."""
    return members.select("member_id", "membership_id").join(
        plans, "membership_id", "left"
    )


def compute_allowances(
    members: DataFrame, plans: DataFrame, rentals: DataFrame, as_of: date
) -> DataFrame:
    """Compute each member's usage, remaining monthly and concurrent rental quotas, and ``allowance``.

    This follows the service's business rules, including their quirks. The month runs from the start of the previous
    month's last day to the start of this month's last day, both exclusive. A member with rental history gets the
    smaller remaining quota, or null if the two are equal or the member has no open rentals.
    """
    period_start = datetime(as_of.year, as_of.month, 1) - timedelta(days=1)
    period_end = datetime(
        as_of.year, as_of.month, calendar.monthrange(as_of.year, as_of.month)[1]
    )
    shipped_at = col("rental_shipped_date")
    has_dvd = col("dvd_id").isNotNull()
    shipped_this_month = (shipped_at > timestamp_literal(period_start)) & (
        shipped_at < timestamp_literal(period_end)
    )
    usage = rentals.groupBy("member_id").agg(
        count_if(shipped_this_month & has_dvd).alias("shipments"),
        F.sum(when(is_unreturned(), has_dvd.cast("int"))).alias("out_now"),
    )
    monthly_remaining = col("membership_limit_per_month") - coalesce_zero("shipments")
    concurrent_remaining = col("dvd_at_time") - col("out_now")
    allowance = when(col("shipments").isNull(), col("dvd_at_time")).when(
        monthly_remaining != concurrent_remaining,
        least(monthly_remaining, concurrent_remaining),
    )
    return (
        join_member_plans(members, plans)
        .join(usage, "member_id", "left")
        .select(
            "member_id",
            coalesce_zero("shipments").alias("rented_this_month"),
            "out_now",
            allowance.try_cast("int").alias("allowance"),
            monthly_remaining.alias("month_room"),
            "dvd_at_time",
        )
    )


def get_latest_rentals(
    members: DataFrame,
    plans: DataFrame,
    rentals: DataFrame,
    dvds: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Return each member's latest rentals of known titles, up to their allowance."""
    max_allowance = plans.agg(coalesce_zero(F.max("dvd_at_time"))).first()[0]
    eligible_members = compute_allowances(
        members, plans, rentals, run_time.date()
    ).filter(col("allowance") > 0)
    candidates = lookup_join(rentals, eligible_members, ["member_id"]).join(
        dvds, "dvd_id"
    )
    return (
        first_per_key(
            candidates, ["member_id"], [desc("rental_id")], max_allowance, "line_no"
        )
        .filter(col("line_no") <= col("allowance"))
        .select(
            "member_id",
            "line_no",
            "rental_id",
            col("dvd_title").alias("dvd_rented"),
            timestamp_literal(run_time).alias("rental_request_date"),
        )
    )


def summarize_plan_usage(
    members: DataFrame, plans: DataFrame, rentals: DataFrame
) -> DataFrame:
    """Aggregate shipments by plan and month, and count the members who reached or exceeded their limit."""
    shipped_at = col("rental_shipped_date")
    returned_at = col("rental_returned_date")
    rental_seconds = when(
        returned_at >= shipped_at, seconds_between(shipped_at, returned_at)
    )
    member_usage = (
        rentals.filter(col("dvd_id").isNotNull() & shipped_at.isNotNull())
        .groupBy("member_id", month_start(shipped_at).alias("ship_month"))
        .agg(
            count("*").alias("discs"),
            F.sum(rental_seconds).alias("seconds"),
            count(rental_seconds).alias("back"),
        )
    )
    monthly_limit = col("membership_limit_per_month")
    return (
        member_usage.join(members.join(plans, "membership_id"), "member_id")
        .groupBy("membership_id", "ship_month")
        .agg(
            F.sum("discs").alias("shipments"),
            count("*").alias("active_members"),
            count_if(col("discs") == monthly_limit).alias("at_limit"),
            count_if(col("discs") > monthly_limit).alias("over_limit"),
            (
                try_divide(F.sum("seconds").cast("double"), F.sum("back"))
                / SECONDS_PER_DAY
            ).alias("mean_days_out"),
        )
    )
