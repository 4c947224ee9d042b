"""Joins structured so that adaptive query execution (AQE) can split a skewed key across tasks."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct

_LOOKUP_KEY = "_lookup_key"
_MAX_RANGES = 32


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``facts`` to a lookup table with one row per key. Null keys never match.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. Neither holds next to an aggregation or window on the same columns,
    which is where these joins are used. Packing the join keys into a struct forces separate shuffles for
    the join. Spark still broadcasts a side that is small enough at runtime.
    """
    join_key = struct(*keys)
    right = (
        lookup.dropna(subset=list(keys)).withColumn(_LOOKUP_KEY, join_key).drop(*keys)
    )
    return (
        facts.withColumn(_LOOKUP_KEY, join_key)
        .join(right, _LOOKUP_KEY, how)
        .drop(_LOOKUP_KEY)
    )


def left_join_children(
    parents: DataFrame, children: DataFrame, key: str, foreign_key: str
) -> DataFrame:
    """Left join ``parents`` to ``children`` (one-to-many). The parent ``key`` must be unique and non-null.

    AQE cannot split the nullable side of an outer join, so a parent with many children would cause a
    straggler task. Instead, a key-only anti join finds the unmatched parents, each gets one null placeholder
    child, and the full rows are combined with an inner join.
    """
    unmatched_keys = parents.select(col(key).alias(_LOOKUP_KEY)).join(
        children.select(col(foreign_key).alias(_LOOKUP_KEY)).distinct(),
        _LOOKUP_KEY,
        "left_anti",
    )
    padded = children.withColumn(_LOOKUP_KEY, col(foreign_key)).unionByName(
        unmatched_keys, allowMissingColumns=True
    )
    return (
        parents.withColumn(_LOOKUP_KEY, col(key))
        .join(padded, _LOOKUP_KEY)
        .drop(_LOOKUP_KEY)
    )


def id_range_predicate(batch: DataFrame, id_col: str) -> Column:
    """Return a predicate covering the batch's ids with a few ranges, for data skipping when scanning a larger table.

    An outlier id gets its own range instead of widening the others.
    """
    min_id, max_id = batch.agg(F.min(id_col), F.max(id_col)).first()
    width = ((max_id or 0) - (min_id or 0)) // _MAX_RANGES + 1
    ranges = (
        batch.dropna(subset=[id_col])
        .groupBy(floor(col(id_col) / width))
        .agg(F.min(id_col), F.max(id_col))
    )
    return reduce(
        or_,
        (col(id_col).between(low, high) for _, low, high in ranges.collect()),
        lit(False),
    )


def filter_new_records(
    batch: DataFrame, existing: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` with no null-safe match on ``keys`` in the much larger ``existing`` table.

    The first key must be a non-null id that generally increases over time. Only the id ranges covered by
    the batch are read from ``existing``.
    """
    if existing is None:
        return batch
    existing_keys = existing.filter(id_range_predicate(batch, keys[0])).select(
        struct(*keys).alias(_LOOKUP_KEY)
    )
    return (
        batch.withColumn(_LOOKUP_KEY, struct(*keys))
        .join(existing_keys, _LOOKUP_KEY, "left_anti")
        .drop(_LOOKUP_KEY)
    )
