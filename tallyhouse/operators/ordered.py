"""Skew-tolerant running totals, row numbering and top-N per key.

A window sorts all rows of a key in a single task. These operators split each key's rows into consecutive
slices, aggregate each slice independently, then merge in the aggregate of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.columns import quoted
from tallyhouse.operators.lineage import checkpoint_with_metric

Order = Sequence[Column | str]

_SLICE = "_slice"
_GROUP = "_group"
_CARRIED = "_carried"
_RANK = "_rank"


class Fold(NamedTuple):
    """An aggregate function paired with a function that merges two of its partial results."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


SUM = Fold(
    lambda value: F.sum(coalesce_zero(value)),
    lambda current, preceding: current + coalesce_zero(preceding),
)
MAX = Fold(F.max, greatest)


def cumulative_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    slice_id: Column | None,
    values: Mapping[str, Column],
    fold: Fold = SUM,
) -> DataFrame:
    """Add the cumulative aggregate of each of ``values`` per key, up to and including the current row.

    ``order`` must be unique within a key, and ``slice_id`` must be non-decreasing in that order. Pass None
    for ``slice_id`` if the rows are known to fit in a single slice.
    """
    rows = rows.withColumn(
        _GROUP, struct(*keys, (lit(0) if slice_id is None else slice_id).alias(_SLICE))
    )
    slice_window = (
        Window.partitionBy(_GROUP)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_aggs = {
        name: fold.aggregate(value).over(slice_window) for name, value in values.items()
    }
    if slice_id is None:
        return rows.withColumns(local_aggs).drop(_GROUP)

    group = col(_GROUP)
    preceding_window = (
        Window.partitionBy(*(group[key] for key in keys))
        .orderBy(group[_SLICE])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_aggs = struct(
        *(
            fold.aggregate(col(name)).over(preceding_window).alias(name)
            for name in values
        )
    )
    slice_offsets = (
        rows.groupBy(_GROUP)
        .agg(*(fold.aggregate(value).alias(name) for name, value in values.items()))
        .select(
            _GROUP,
            when(count("*").over(preceding_window) > 0, preceding_aggs).alias(_CARRIED),
        )
        .filter(col(_CARRIED).isNotNull())
    )
    return (
        rows.withColumns(local_aggs)
        .join(slice_offsets, _GROUP, "left")
        .withColumns(
            {name: fold.merge(col(name), col(_CARRIED)[name]) for name in values}
        )
        .drop(_GROUP, _CARRIED)
    )


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: Order, values: Mapping[str, Column]
) -> DataFrame:
    """Add the running sum of each of ``values`` per key, treating nulls as 0. ``order`` must be unique within a key.

    Slices are range partitions, so they stay balanced regardless of key or time skew. Partition bounds are
    sampled, so the partitioned data is checkpointed before it is read twice.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        _SLICE, spark_partition_id()
    )
    checkpointed, max_slice_id = checkpoint_with_metric(partitioned, F.max(_SLICE))
    return cumulative_aggregate(
        checkpointed, keys, order, col(_SLICE) if max_slice_id else None, values
    ).drop(_SLICE)


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Order, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers per key starting at ``after + 1``, or across the whole table if ``keys`` is empty."""
    return running_totals(rows, keys, order, {output_col: lit(1)}).withColumn(
        output_col, col(output_col) + after
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Up to the window group limit threshold, Spark limits each key's rows before the shuffle, so a window is
    safe under skew. Above the threshold, rows are numbered slice by slice.
    """
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = number_rows(rows, keys, order, rank_col)
    return ranked.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols`` descending with nulls last."""
    return first_per_key(
        rows, keys, [desc_nulls_last(name) for name in version_cols], 1, _RANK
    ).drop(_RANK)


def get_high_water_mark(rows: DataFrame | None, key: str = "id") -> int:
    """Return a table's high-water mark: its maximum key, or 0 if the table is empty or does not exist."""
    return (
        0
        if rows is None
        else int(rows.agg(coalesce_zero(F.max(quoted(key)))).first()[0])
    )
