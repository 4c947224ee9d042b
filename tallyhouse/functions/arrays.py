"""Per-row array counting and search functions that avoid a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    isnotnull,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``; inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]


def first_match(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies ``predicate``, or null if there is none."""
    return get(F.filter(items, predicate), 0)


def value_counts(values: Column) -> Column:
    """Map each distinct non-null element of an array to the number of times it occurs.

    Sorts and run-length encodes the array, so the cost does not grow with the number of distinct values.
    """

    def run_length_encode(sorted_values: Column) -> Column:
        def get_run_end(value: Column, index: Column) -> Column:
            return when(~value.eqNullSafe(get(sorted_values, index + 1)), index)

        def build_entries(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda end, i: struct(
                    get(sorted_values, end),
                    (end - coalesce(get(run_ends, i - 1), lit(-1))).cast("bigint"),
                ),
            )

        return bind_once(
            F.filter(transform(sorted_values, get_run_end), isnotnull), build_entries
        )

    non_null_values = F.filter(coalesce(values, array()), isnotnull)
    return map_from_entries(bind_once(sort_array(non_null_values), run_length_encode))
