"""Replay rental actions with sequential semantics: each action sees all changes made by earlier actions.

Each action is one turn, numbered by ``turn_no``. Members interact only through stock, so two phases alternate:

1. per block of members, simulate the actions using the latest estimate of other members' effect on stock;
2. per title, order all returns and requests and compute the stock that was actually available at each step.

Members whose steps conflict with that stock are re-simulated with corrected values, and stock is recomputed only for
titles whose steps changed. The earliest conflict can only move later, so the iteration terminates, and a
conflict-free replay is equivalent to serial execution. Members are assigned to blocks by their first turn. A whole
block is recomputed if it has a high conflict rate or if convergence stalls, so that a cascade of its members
displacing one another does not cost one pass per member.

A member's actions do not depend on stock until they have capacity for another disc. Those actions, which are nearly
all of the actions on an account far over its limits, are resolved up front with joins.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    min_by,
    stack,
    when,
)

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import (
    PassTable,
    checkpoint_as_table,
    releasing_tables,
)
from tallyhouse.operators.ordered import (
    MAX,
    SUM,
    Fold,
    first_per_key,
    number_rows,
    cumulative_aggregate,
)
from tallyhouse.plans.rental import member_walk as walk
from tallyhouse.plans.rental.actions import (
    ACTION_ORDER,
    NOT_HELD,
    RETURN_CODE,
    RETURNED,
    accepted_outcome,
    classify_actions,
    is_rejected,
    is_unreturned,
    action_sort_key,
    filter_new_actions,
)
from tallyhouse.plans.rental.allocation import MEMBERS_PER_BLOCK
from tallyhouse.plans.rental.allowance import compute_allowances
from tallyhouse.plans.rental.ledger import commit_batch, read_current_tables
from tallyhouse.plans.rental.queues import QUEUE_DEPTH, deduplicate_queue
from tallyhouse.plans.rental.tables import NEW_RENTALS, MEMBER_DVD_KEY, RentalTables
from tallyhouse.sources.store import Store

log = logging.getLogger(__name__)

# A turn has one action and at most two steps per title, so this bounds the slice size for both members and titles.
TURNS_PER_SLICE = 100_000

# Members can be recomputed without the rest of their block while each pass leaves at most this share of conflicts.
CONVERGENCE_RATIO = 0.75


@releasing_tables()
def replay_actions(
    actions: DataFrame,
    opening: RentalTables,
    store: Store,
    run_time: datetime,
    label: str = "replay",
    turns_per_slice: int = TURNS_PER_SLICE,
    members_per_block: int = MEMBERS_PER_BLOCK,
    depth: int = QUEUE_DEPTH,
) -> DataFrame:
    """Apply the actions not yet recorded in the store in strict order and return all rentals created so far.

    Each block receives the first ``depth`` titles of each queue, and more only if a member exhausts them.
    ``turns_per_slice``, ``members_per_block`` and ``depth`` are tuning parameters and do not affect the result.
    """
    tables = read_current_tables(opening, store)
    numbered = number_rows(
        filter_new_actions(actions, store).distinct(), [], ACTION_ORDER, "turn_no"
    )
    turns, turn_count = checkpoint_as_table(numbered)
    if turn_count or not store.folders(NEW_RENTALS):
        # Filtering to the affected members is only worthwhile when their IDs are few enough to broadcast.
        member_tables = (
            tables.of_members(turns) if turn_count <= turns_per_slice else tables
        )
        turns, _ = checkpoint_as_table(
            _with_baseline_outcomes(
                turns, turn_count, member_tables, run_time, turns_per_slice
            )
        )
        facts, _ = checkpoint_as_table(
            _build_initial_facts(turns, member_tables, members_per_block)
        )
        steps = _iterate_until_converged(
            _fixed_return_steps(turns, tables.dvds), facts, turns_per_slice, depth
        )
        classified, _ = checkpoint_as_table(
            _with_outcomes(turns, steps).select(*actions.columns, "outcome")
        )
        commit_batch(
            tables, classified, _extract_picks(turns, steps), store, run_time, label
        )
    return store.appended(NEW_RENTALS)


def _with_baseline_outcomes(
    turns: DataFrame,
    turn_count: int,
    tables: RentalTables,
    run_time: datetime,
    turns_per_slice: int,
) -> DataFrame:
    """Add the member's limits and each action's ``outcome`` assuming no discs are allocated.

    This outcome is final while ``has_room`` is false. From the first action that brings a member under both
    limits, their actions must be simulated.
    """
    limits = compute_allowances(
        tables.members, tables.memberships, tables.rentals, run_time.date()
    )
    classified = lookup_join(
        classify_actions(turns, tables.rentals),
        _count_open_rentals(tables),
        MEMBER_DVD_KEY,
        "left",
    )
    returned_copies = {"given_back": when(col("outcome") == RETURNED, col("copies"))}
    hot_keys = _find_hot_keys(turns, turn_count, "member_id", turns_per_slice)
    with_totals = _with_running_aggregates(
        classified,
        "member_id",
        ["turn_no"],
        hot_keys,
        turns_per_slice,
        [(returned_copies, SUM)],
    )
    has_capacity = expr(
        "month_room > 0 AND out_now - given_back < dvd_at_time"
    ).eqNullSafe(True)
    return lookup_join(with_totals, limits, ["member_id"], "left").withColumn(
        "has_room", has_capacity
    )


def _fixed_return_steps(turns: DataFrame, dvds: DataFrame) -> DataFrame:
    """Build steps for returns by members without capacity. They have no member ID, so they restock in every pass."""
    returns = turns.filter(~col("has_room") & (col("outcome") == RETURNED))
    return _with_opening_stock(
        returns.select("turn_no", lit(walk.RETURNS).alias("step"), "dvd_id"), dvds
    )


def _build_initial_facts(
    turns: DataFrame, tables: RentalTables, members_per_block: int
) -> DataFrame:
    """Return each member's limits, discs and queue when they first have capacity, plus their actions from then on.

    An action on a title that the member neither has queued nor still holds is always rejected.
    Such actions are filtered out so they never reach the simulation tasks.
    """
    block = floor(F.min("turn_no") / members_per_block).alias("block")
    eligible_by_member = turns.filter("has_room").groupBy(
        "member_id", "month_room", "dvd_at_time"
    )
    limits, _ = checkpoint_as_table(eligible_by_member.agg(block))
    queue, _ = checkpoint_as_table(
        deduplicate_queue(
            lookup_join(tables.rental_queue, limits, ["member_id"], "left_semi")
        )
    )
    fixed_returns = turns.filter(~col("has_room") & (col("outcome") == RETURNED))
    held_facts = _to_facts(
        _count_open_rentals(tables).join(
            fixed_returns, list(MEMBER_DVD_KEY), "left_anti"
        ),
        walk.HOLDS,
        "copies",
    )
    queued_facts = _to_facts(queue, walk.QUEUED, "queue_position")
    rejected_but_queued = lookup_join(
        turns.filter(is_rejected()), queued_facts, MEMBER_DVD_KEY, "left_semi"
    )
    candidate_actions = (
        turns.filter(~is_rejected()).unionByName(rejected_but_queued).filter("has_room")
    )
    facts = [
        _to_facts(limits, walk.MONTHLY_REMAINING, "month_room"),
        _to_facts(limits, walk.CONCURRENT_LIMIT, "dvd_at_time"),
        held_facts,
        queued_facts,
        _to_facts(candidate_actions, walk.ACTION, f"action_code <=> {RETURN_CODE}"),
    ]
    with_blocks = lookup_join(
        reduce(DataFrame.union, facts).drop("block"),
        limits.select("member_id", "block"),
        ["member_id"],
    )
    with_stock = _with_opening_stock(with_blocks, tables.dvds)
    return with_stock.filter(
        (col("kind") != walk.QUEUED) | col("opening_stock").isNotNull()
    )


def _iterate_until_converged(
    fixed_steps: DataFrame, facts: DataFrame, turns_per_slice: int, depth: int
) -> DataFrame:
    """Re-simulate until no conflicts remain, then return ``fixed_steps`` together with all simulated steps.

    The members to recompute and the changed titles are materialized first. Spark then has size statistics for
    them and can filter the facts and steps with broadcast joins instead of a shuffle.
    """
    (
        resolved_table,
        rerun_members_table,
        recomputed_table,
        changed_titles_table,
        unresolved_table,
    ) = (PassTable() for _ in range(5))
    step, min_conflict_count = col("step"), math.inf
    is_truncated = step == walk.NEEDS_MORE
    is_conflict = (
        when(col("on_shelf") > 0, step == walk.MISSES).otherwise(step == walk.PICKS)
        | is_truncated
    )

    def resolve_stock(unresolved_steps: DataFrame) -> DataFrame:
        return _with_available_stock(
            *unresolved_table.replace(unresolved_steps), turns_per_slice
        )

    steps = resolve_stock(
        _walk(facts, depth).unionByName(fixed_steps, allowMissingColumns=True)
    )
    for pass_no in count(1):
        resolved_steps, (conflict_count, truncated_count) = resolved_table.replace(
            steps, array(count_if(is_conflict), count_if(is_truncated))
        )
        log.info("pass %d: %d steps went by wrong news", pass_no, conflict_count)
        if not conflict_count:
            return resolved_steps
        depth *= 2 if truncated_count else 1
        rerun_members, _ = rerun_members_table.replace(
            _select_members_to_recompute(
                resolved_steps,
                is_conflict,
                conflict_count <= CONVERGENCE_RATIO * min_conflict_count,
            )
        )
        min_conflict_count = min(min_conflict_count, conflict_count)
        stale_steps = resolved_steps.join(rerun_members, "member_id", "left_semi")
        updated_facts = facts.join(rerun_members, "member_id", "left_semi").unionByName(
            _build_stock_updates(stale_steps)
        )
        recomputed_steps, recomputed_count = recomputed_table.replace(
            _walk(updated_facts, depth)
        )
        log.info("%d steps were walked again", recomputed_count)
        changed_titles, changed_title_count = changed_titles_table.replace(
            _find_changed_titles(stale_steps.drop("on_shelf"), recomputed_steps)
        )
        log.info("%d titles are lined up again", changed_title_count)
        current_steps = (
            resolved_steps.drop("on_shelf")
            .join(rerun_members, "member_id", "left_anti")
            .unionByName(recomputed_steps)
        )
        refreshed_steps = resolve_stock(
            current_steps.join(changed_titles, _is_changed_title(), "left_semi")
        )
        steps = resolved_steps.join(
            changed_titles, _is_changed_title(), "left_anti"
        ).unionByName(refreshed_steps)


def _select_members_to_recompute(
    resolved_steps: DataFrame, is_conflict: Column, is_converging: bool
) -> DataFrame:
    """Return the members with conflicts, plus all members of blocks where conflicts are likely to cascade."""
    conflict_threshold = (
        count_if(col("step") == walk.PICKS) / 2 if is_converging else lit(0)
    )
    blocks = resolved_steps.groupBy("block").agg(
        (count_if(is_conflict) > conflict_threshold).alias("goes_whole")
    )
    flagged = resolved_steps.join(broadcast(blocks), "block")
    return (
        flagged.filter(is_conflict | col("goes_whole")).select("member_id").distinct()
    )


def _walk(facts: DataFrame, depth: int) -> DataFrame:
    """Simulate every block, limiting queues to ``depth`` titles and marking truncated ones with ``HAS_MORE``."""
    is_queued = col("kind") == walk.QUEUED
    queue_prefixes = first_per_key(
        facts.filter(is_queued), ["member_id"], ["value", "dvd_id"], depth + 1, "value"
    )
    queue_prefixes = queue_prefixes.withColumn(
        "kind", when(col("value") > depth, walk.HAS_MORE).otherwise(walk.QUEUED)
    )
    sorted_facts = (
        facts.filter(~is_queued)
        .unionByName(queue_prefixes)
        .repartition("block")
        .sortWithinPartitions(*walk.FACT_COLUMNS)
    )
    return sorted_facts.mapInArrow(
        walk.walk_blocks, ", ".join(f"{name} bigint" for name in walk.STEP_COLUMNS)
    )


def _build_stock_updates(resolved_steps: DataFrame) -> DataFrame:
    """Build facts with the starting stock and net stock change for each block, turn and title."""
    is_fulfilled = col("step").isin(walk.PICKS, walk.MISSES) & (col("on_shelf") > 0)
    stock_delta = count_if(col("step") == walk.RETURNS) - count_if(is_fulfilled)
    per_turn = (
        resolved_steps.dropna(subset=["on_shelf"])
        .groupBy("block", "turn_no", "dvd_id")
        .agg(min_by("on_shelf", "step").alias("on_shelf"), stock_delta.alias("change"))
    )
    unpivoted = stack(
        lit(2), lit(walk.STOCK_UPDATE), "on_shelf", lit(walk.OWN_STOCK_DELTA), "change"
    )
    return _to_facts(
        per_turn.select("block", "turn_no", "dvd_id", unpivoted.alias("kind", "value")),
        "kind",
        "value",
    )


def _find_changed_titles(before: DataFrame, after: DataFrame) -> DataFrame:
    symmetric_diff = (
        before.unionByName(after)
        .groupBy(*walk.STEP_COLUMNS)
        .count()
        .filter("count = 1")
    )
    return symmetric_diff.select(coalesce_zero("dvd_id").alias("changed")).distinct()


def _is_changed_title() -> Column:
    """Return the join condition for ``_find_changed_titles``. Steps with a null or 0 ``dvd_id`` are recomputed together."""
    return coalesce_zero("dvd_id") == col("changed")


def _with_available_stock(
    steps: DataFrame, step_count: int, turns_per_slice: int
) -> DataFrame:
    """Add ``on_shelf``, the available stock of the step's title after all preceding steps.

    An out-of-stock request consumes nothing. The running count of such requests equals the running maximum of
    requests in excess of supply, so two running aggregates can replace a sequential scan.
    """
    return_flag = (col("step") == walk.RETURNS).cast("int")
    request_flag = col("step").isin(walk.PICKS, walk.MISSES).cast("int")
    supply = col("opening_stock") + col("returns") - return_flag
    excess = col("requests") - request_flag - greatest(supply, lit(0))
    aggregations = [
        ({"returns": return_flag, "requests": request_flag}, SUM),
        ({"peak_excess": excess}, MAX),
    ]
    hot_keys = _find_hot_keys(steps, step_count, "dvd_id", turns_per_slice)
    with_aggregates = _with_running_aggregates(
        steps, "dvd_id", ["turn_no", "step"], hot_keys, turns_per_slice, aggregations
    )
    fulfilled_count = col("requests") - request_flag - greatest("peak_excess", lit(0))
    return with_aggregates.select(
        *walk.STEP_COLUMNS, (supply - fulfilled_count).alias("on_shelf")
    )


def _find_hot_keys(df: DataFrame, row_count: int, key: str, threshold: int) -> list:
    """Return the keys with more than ``threshold`` rows. Fewer than ``row_count / threshold`` keys are collected."""
    if row_count <= threshold:
        return []
    return [
        row[key]
        for row in df.groupBy(key).count().filter(col("count") > threshold).collect()
    ]


def _with_running_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    hot_keys: list,
    turns_per_slice: int,
    aggregations: Sequence[tuple[Mapping[str, Column], Fold]],
) -> DataFrame:
    """Add running aggregates per key; each may reference the ones before it.

    Only ``hot_keys`` are split into slices of turns. Other keys would have about as many slices as rows, and
    propagating totals between those slices costs more than the scan itself.
    """
    is_hot_key = col(key).isNull() | col(key).isin(hot_keys).eqNullSafe(True)
    running_window = (
        Window.partitionBy(key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    regular_df = df.filter(~is_hot_key) if hot_keys else df
    for values, fold in aggregations:
        regular_df = regular_df.withColumns(
            {
                name: fold.aggregate(value).over(running_window)
                for name, value in values.items()
            }
        )
    if not hot_keys:
        return regular_df
    skewed_df = df.filter(is_hot_key)
    for values, fold in aggregations:
        skewed_df = cumulative_aggregate(
            skewed_df,
            [key],
            order_by,
            floor(col("turn_no") / turns_per_slice),
            values,
            fold,
        )
    return regular_df.unionByName(skewed_df)


def _with_outcomes(turns: DataFrame, steps: DataFrame) -> DataFrame:
    accepted_steps = steps.filter(col("step").isin(walk.KEEPS, walk.RETURNS)).select(
        "turn_no", "step"
    )
    is_accepted = when(col("has_room"), isnotnull("step")).otherwise(~is_rejected())
    outcome = when(is_accepted, accepted_outcome()).otherwise(NOT_HELD)
    return turns.join(accepted_steps, "turn_no", "left").withColumn("outcome", outcome)


def _extract_picks(turns: DataFrame, steps: DataFrame) -> DataFrame:
    last_returns = (
        steps.filter(col("step") == walk.RETURNS)
        .groupBy(*MEMBER_DVD_KEY)
        .agg(F.max("turn_no").alias("last_return"))
    )
    is_returned = coalesce(col("last_return") > col("turn_no"), lit(False))
    return (
        steps.filter(col("step") == walk.PICKS)
        .join(last_returns, list(MEMBER_DVD_KEY), "left")
        .join(turns.select("turn_no", action_sort_key().alias("turn")), "turn_no")
        .select(
            *MEMBER_DVD_KEY,
            "turn",
            col("pick_no").cast("int"),
            is_returned.alias("came_back"),
        )
    )


def _count_open_rentals(tables: RentalTables) -> DataFrame:
    return (
        tables.rentals.filter(is_unreturned())
        .groupBy(*MEMBER_DVD_KEY)
        .agg(F.count("dvd_id").alias("copies"))
    )


def _with_opening_stock(df: DataFrame, dvds: DataFrame) -> DataFrame:
    stock = dvds.select(
        "dvd_id", col("dvd_quantity_on_hand").cast("bigint").alias("opening_stock")
    )
    return lookup_join(df.drop("opening_stock"), stock, ["dvd_id"], "left")


def _to_facts(df: DataFrame, kind: int | str, value: str) -> DataFrame:
    """Project ``df`` onto the fact schema. Missing columns are null, and a null ``turn_no`` sorts before all actions."""
    column_exprs = {**{name: name for name in df.columns}, "kind": kind, "value": value}
    return df.selectExpr(
        *(
            f"bigint({column_exprs.get(name, 'NULL')}) AS {name}"
            for name in walk.FACT_COLUMNS
        )
    )
