"""Reports for DVD inventory planning and auditing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.frequent import frequent_keys
from tallyhouse.operators.lineage import checkpoint_with_metric
from tallyhouse.operators.ordered import running_totals
from tallyhouse.plans.rental.actions import is_unreturned


def audit_counters(dvds: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return titles whose stock counters are missing, invalid or inconsistent with the open rental count."""
    open_rental_counts = (
        rentals.filter(is_unreturned() & col("dvd_id").isNotNull())
        .groupBy("dvd_id")
        .count()
    )
    on_rent = col("dvd_quantity_on_rent")
    has_valid_counters = (
        (col("dvd_quantity_on_hand") >= 0) & (on_rent >= 0)
    ).eqNullSafe(True)
    drift = on_rent - coalesce_zero("count")
    finding = (
        when(col("sound").isNull(), "unknown_dvd")
        .when(~col("sound"), "bad_counter")
        .when(drift > 0, "overstated")
        .when(drift < 0, "understated")
    )
    return (
        dvds.withColumn("sound", has_valid_counters)
        .join(open_rental_counts, "dvd_id", "full")
        .select(
            "dvd_id",
            finding.alias("finding"),
            coalesce_zero("count").alias("open_rentals"),
            on_rent.alias("on_rent"),
            drift.alias("drift"),
        )
        .filter(col("finding").isNotNull())
    )


def compute_peak_copies_out(
    rentals: DataFrame, large_share: float = 0.00001
) -> DataFrame:
    """Compute each title's peak number of concurrent rentals and when it was first reached.

    Uses a running sum of shipments and returns, avoiding pairwise comparison of rentals. Most titles need one shuffle
    and a window. Hot keys (titles that would fill a tenth of a partition and account for at least ``large_share`` of
    all rentals) are pre-aggregated by timestamp and scanned in slices instead. There are at most ``1 / large_share``
    hot keys, so they are broadcast.
    """
    keys = ["dvd_id"]
    shipped_at = col("rental_shipped_date")
    returned_at = col("rental_returned_date")
    intervals = rentals.select("dvd_id", shipped_at, returned_at).filter(
        col("dvd_id").isNotNull()
        & shipped_at.isNotNull()
        & (returned_at.isNull() | (returned_at > shipped_at))
    )
    title_counts, total_rentals = checkpoint_with_metric(
        rentals.groupBy(*keys).count(), coalesce_zero(F.sum("count"))
    )
    # Each rental expands to two rows after the shuffle, so double the partitions to keep the usual per-task sort size.
    num_partitions = 2 * int(
        rentals.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_key_threshold = total_rentals * max(0.1 / num_partitions, large_share)
    hot_keys = broadcast(
        title_counts.filter(col("count") >= hot_key_threshold).select(*keys)
    )

    # The default RANGE frame includes timestamp ties, so a simultaneous return and shipment never count as overlapping.
    running_window = Window.partitionBy(*keys).orderBy("instant")
    movements = _to_stock_movements(
        intervals.join(hot_keys, keys, "left_anti").repartition(num_partitions, *keys)
    )
    regular_totals = movements.withColumn(
        "copies_out", F.sum("change").over(running_window)
    )

    shipment_count = count_if(col("change") > 0)
    hot_net_changes = (
        _to_stock_movements(intervals.join(hot_keys, keys, "left_semi"))
        .groupBy(*keys, "instant")
        .agg(F.sum("change").alias("change"), shipment_count.alias("shipments"))
    )
    hot_totals = running_totals(
        hot_net_changes, keys, ["instant"], {"copies_out": col("change")}
    )
    return _aggregate_peaks(regular_totals, shipment_count).unionByName(
        _aggregate_peaks(hot_totals, F.sum("shipments"))
    )


def find_heavy_hitter_titles(
    rentals: DataFrame, queue: DataFrame, share: float = 0.005
) -> DataFrame:
    """Return titles that account for at least ``share`` of all requests (rentals plus queue entries)."""
    requests = (
        rentals.select("dvd_id")
        .union(queue.select("dvd_id"))
        .filter(col("dvd_id").isNotNull())
    )
    return frequent_keys(requests, ["dvd_id"], share).toDF(
        "dvd_id", "requests", "total_requests"
    )


def _to_stock_movements(intervals: DataFrame) -> DataFrame:
    """Explode each rental into (``instant``, ``change``) events: +1 at shipment and -1 at return, if returned."""
    ship_event = struct(
        col("rental_shipped_date").alias("instant"), lit(1).alias("change")
    )
    return_event = struct(
        col("rental_returned_date").alias("instant"), lit(-1).alias("change")
    )
    return intervals.select("dvd_id", inline(array(ship_event, return_event))).filter(
        col("instant").isNotNull()
    )


def _aggregate_peaks(running_counts: DataFrame, rentals: Column) -> DataFrame:
    """Return each title's ``rentals`` aggregate, peak ``copies_out`` and the earliest timestamp of that peak."""
    first_peak = F.min(struct((-col("copies_out")).alias("negated"), "instant"))
    return running_counts.groupBy("dvd_id").agg(
        rentals.alias("rentals"),
        F.max("copies_out").alias("peak_out"),
        first_peak.instant.alias("peak_at"),
    )
