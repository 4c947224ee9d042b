"""First-come, first-served allocation of limited stock to member queues.

The result matches processing members sequentially, but is computed by deferred acceptance (Gale and Shapley,
1962) across blocks of consecutive members:

1. each block allocates to its members in order, using the copies that earlier blocks did not claim in the previous pass;
2. claims on each title are summed cumulatively by block, and any block that exceeds the remaining stock is reprocessed.

A block never underestimates the available stock, so any title it skips is out of stock. Contention within a block
needs no extra passes, and the first unresolved block always sees the exact stock, so the number of passes is bounded
by the number of blocks regardless of how members displace one another.
"""

import logging
from collections import Counter
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, floor, greatest, isnull, lit

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import PassTable, checkpoint_as_table
from tallyhouse.operators.ordered import (
    first_per_key,
    number_rows,
    cumulative_aggregate,
)
from tallyhouse.plans.rental.queues import QUEUE_DEPTH, QUEUE_ORDER, deduplicate_queue

log = logging.getLogger(__name__)

MEMBERS_PER_BLOCK = 20_000

_ALLOCATION_COLUMNS = (
    "block",
    "turn_no",
    "allowance",
    "place",
    "dvd_id",
    "copies_left",
)


def allocate(
    claimants: DataFrame,
    queue: DataFrame,
    dvds: DataFrame,
    members_per_block: int = MEMBERS_PER_BLOCK,
    depth: int = QUEUE_DEPTH,
) -> DataFrame:
    """Return the ``member_id``, ``turn``, ``pick_no`` and ``dvd_id`` of every allocated disc.

    ``claimants`` has one row per member, with an ``allowance`` and a unique ``turn`` of any orderable type. Each block
    receives the first ``depth`` available titles of each queue, and more only if a member exhausts them.
    """
    member_blocks = _assign_blocks(
        claimants.filter(col("allowance") > 0), members_per_block
    )
    stock = dvds.select("dvd_id", col("dvd_quantity_on_hand").alias("copies")).filter(
        col("copies") > 0
    )
    entries, last_block = checkpoint_as_table(
        lookup_join(deduplicate_queue(queue), member_blocks, ["member_id"])
        .join(stock, "dvd_id")
        .sortWithinPartitions("block"),
        coalesce_zero(F.max("block")),
    )
    claim_table = PassTable()
    block_table = PassTable()
    claims = _select_claims(entries.withColumn("copies_left", col("copies")), depth)
    for pass_no in count(1):
        claims, truncated_count = claim_table.replace(
            claims, count_if(isnull("pick_no"))
        )
        if not (last_block or truncated_count):
            break
        overallocated_blocks = (
            _compute_remaining_stock(claims)
            .filter(col("claimed") > col("copies_left"))
            .select("block")
        )
        unresolved_blocks, (unresolved_count, first_unresolved, last_unresolved) = (
            block_table.replace(
                overallocated_blocks.union(
                    claims.filter(isnull("pick_no")).select("block")
                ).distinct(),
                array(F.count("*"), F.min("block"), F.max("block")),
            )
        )
        log.info(
            "pass %d: %d of %d blocks are to be served again",
            pass_no,
            unresolved_count,
            last_block + 1,
        )
        if not unresolved_count:
            break
        depth *= 2 if truncated_count else 1
        pending_entries = lookup_join(
            entries.filter(col("block").between(first_unresolved, last_unresolved)),
            unresolved_blocks,
            ["block"],
            "left_semi",
        )
        remaining_stock = (
            _compute_remaining_stock(claims.unionByName(pending_entries, True))
            .filter("copies_left > 0")
            .drop("claimed")
        )
        recomputed_claims = _select_claims(
            lookup_join(pending_entries, remaining_stock, ["dvd_id", "block"]), depth
        )
        claims = lookup_join(
            claims, unresolved_blocks, ["block"], "left_anti"
        ).unionByName(recomputed_claims)
    return claims.select("member_id", "turn", "pick_no", "dvd_id")


def _assign_blocks(claimants: DataFrame, block_size: int) -> DataFrame:
    eligible_members, member_count = checkpoint_as_table(
        claimants.select("member_id", "turn", "allowance")
    )
    if member_count > block_size:
        ranked_members = number_rows(eligible_members, [], ["turn"], "turn_no")
    else:
        ranked_members = cumulative_aggregate(
            eligible_members, [], ["turn"], None, {"turn_no": lit(1)}
        )
    return ranked_members.withColumn("block", floor((col("turn_no") - 1) / block_size))


def _select_claims(entries: DataFrame, depth: int) -> DataFrame:
    """Return each block's claimed entries with ``pick_no``, which is null if a member needs a greater queue depth."""

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_block = None
        claims_by_dvd = Counter()
        claims_by_member = Counter()
        for batch in batches:
            pick_numbers = {}
            columns = (batch[name].to_pylist() for name in _ALLOCATION_COLUMNS)
            for row_index, (
                block,
                member,
                allowance,
                queue_position,
                dvd_id,
                copies_left,
            ) in enumerate(zip(*columns)):
                if block != current_block:
                    current_block = block
                    claims_by_dvd = Counter()
                    claims_by_member = Counter()
                if claims_by_member[member] < allowance and queue_position > depth:
                    pick_numbers[row_index] = None
                elif (
                    claims_by_member[member] < allowance
                    and claims_by_dvd[dvd_id] < copies_left
                ):
                    claims_by_dvd[dvd_id] += 1
                    claims_by_member[member] += 1
                    pick_numbers[row_index] = claims_by_member[member]
            selected_rows = batch.take(pa.array(list(pick_numbers), pa.int64()))
            yield selected_rows.append_column(
                "pick_no", pa.array(pick_numbers.values(), pa.int32())
            )

    top_entries = first_per_key(entries, ["member_id"], QUEUE_ORDER, depth + 1, "place")
    sorted_entries = top_entries.repartition("block").sortWithinPartitions(
        "turn_no", "place"
    )
    return sorted_entries.mapInArrow(
        allocate_partition, f"{sorted_entries.schema.toDDL()}, pick_no int"
    )


def _compute_remaining_stock(entries: DataFrame) -> DataFrame:
    """Return the copies ``claimed`` per title and block, and the ``copies_left`` after all preceding blocks."""
    preceding_window = (
        Window.partitionBy("dvd_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    copies_left = greatest(
        col("copies") - coalesce_zero(F.sum("claimed").over(preceding_window)), lit(0)
    )
    claims_per_block = entries.groupBy("dvd_id", "block", "copies").agg(
        F.count("pick_no").alias("claimed")
    )
    return claims_per_block.select(
        "dvd_id", "block", "claimed", copies_left.alias("copies_left")
    )
