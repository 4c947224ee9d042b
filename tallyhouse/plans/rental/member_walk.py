"""Simulate the actions of a block of members in order. This is the only inherently sequential stage of a replay.

Runs inside Spark tasks on rows that are already partitioned by block and sorted. Rows are streamed; only one
block's rented discs and queue prefixes are kept in memory.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, islice
from operator import itemgetter

import pyarrow as pa

# Input fact kinds, in sort order within a turn. Each comment describes the ``value`` column.
MONTHLY_REMAINING = 0  # discs left under the member's monthly limit
CONCURRENT_LIMIT = 1  # discs allowed at once
HAS_MORE = 2  # first position omitted from a truncated queue
HOLDS = 3  # copies of ``dvd_id`` held; an open rental with a null ``dvd_id`` counts as 0 copies
QUEUED = 4  # queue position of ``dvd_id``
STOCK_UPDATE = 5  # stock of ``dvd_id`` at the start of this turn, based on every member's latest simulation
OWN_STOCK_DELTA = (
    6  # this turn's net change to that stock in the block's previous simulation
)
ACTION = 7  # 1 if the action returns ``dvd_id``, else 0

# Output step types, in execution order within a turn.
KEEPS, RETURNS, PICKS, MISSES, ASKS, NEEDS_MORE = range(6)

FACT_COLUMNS = (
    "block",
    "turn_no",
    "kind",
    "value",
    "member_id",
    "dvd_id",
    "opening_stock",
)
STEP_COLUMNS = (
    "block",
    "member_id",
    "turn_no",
    "step",
    "dvd_id",
    "opening_stock",
    "pick_no",
)

MIN_LOOKAHEAD = 8
STEPS_PER_BATCH = 20_000


def walk_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map sorted batches of ``FACT_COLUMNS`` to batches of ``STEP_COLUMNS``. All columns are int64."""
    facts = (
        row
        for batch in batches
        for row in zip(*(_to_int_list(batch[name]) for name in FACT_COLUMNS))
    )
    steps = (
        (block, *step)
        for block, block_facts in groupby(facts, itemgetter(0))
        for step in _walk(block_facts)
    )
    for chunk in batched(steps, STEPS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*chunk)], names=STEP_COLUMNS
        )


def _to_int_list(column: pa.Array) -> list[int | None]:
    """Convert to a list like ``to_pylist``, but without allocating an Arrow scalar per value."""
    return column.to_pandas(integer_object_nulls=True).tolist()


def _walk(facts: Iterable[tuple]) -> Iterator[tuple]:
    """Simulate one block's actions, adjusting each stock update for how this run differs from the previous one."""
    limits = defaultdict(dict)
    held = defaultdict(Counter)
    queues = defaultdict(dict)
    stock, stock_deltas = Counter(), Counter()
    for _, turn_no, kind, value, member_id, dvd_id, opening_stock in facts:
        if kind == QUEUED:
            queues[member_id][dvd_id] = stock[dvd_id] = opening_stock
        elif kind == STOCK_UPDATE:
            stock[dvd_id] = value + stock_deltas[dvd_id]
        elif kind == OWN_STOCK_DELTA:
            stock_deltas[dvd_id] -= value
        elif kind == HOLDS:
            held[member_id][dvd_id] = value
        elif kind != ACTION:
            limits[member_id][kind] = value
        elif dvd_id in held[member_id]:
            if value:
                del held[member_id][dvd_id]
                stock[dvd_id] += 1
                stock_deltas[dvd_id] += 1
            yield member_id, turn_no, (
                RETURNS if value else KEEPS
            ), dvd_id, opening_stock, None
            for step, queued_dvd_id, pick_no in _refill(
                queues[member_id], stock, limits[member_id], held[member_id]
            ):
                yield member_id, turn_no, step, queued_dvd_id, queues[member_id].get(
                    queued_dvd_id
                ), pick_no
                if step == PICKS:
                    del queues[member_id][queued_dvd_id]
                    held[member_id][queued_dvd_id] += 1
                    stock[queued_dvd_id] -= 1
                    stock_deltas[queued_dvd_id] -= 1


def _refill(queue: dict, stock: Counter, limits: dict, held: Counter) -> list[tuple]:
    """Pick queued titles up to the allowance, then emit lookahead stock checks in case a pick fails."""
    monthly_remaining = limits[MONTHLY_REMAINING]
    concurrent_remaining = limits[CONCURRENT_LIMIT] - held.total()
    allowance = min(concurrent_remaining, monthly_remaining)
    if not held or concurrent_remaining == monthly_remaining or allowance <= 0:
        return []
    steps, pick_count, dvd_ids = [], 0, iter(queue)
    for dvd_id in dvd_ids:
        pick_count += stock[dvd_id] > 0
        steps.append(
            (PICKS, dvd_id, pick_count) if stock[dvd_id] > 0 else (MISSES, dvd_id, None)
        )
        if pick_count == allowance:
            return steps + [
                (ASKS, next_dvd_id, None)
                for next_dvd_id in islice(dvd_ids, max(MIN_LOOKAHEAD, len(steps)))
            ]
    return steps + [(NEEDS_MORE, None, None)] * (HAS_MORE in limits)
