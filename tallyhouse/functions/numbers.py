"""Column expressions for monetary amounts, ratios and strict numeric parsing."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    log1p,
    percentile_approx,
    regexp_replace,
    signum,
    try_divide,
    when,
)

MONEY = "decimal(20,2)"


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(MONEY)


def cents_to_units(cents: Column) -> Column:
    """Convert cents to currency units exactly. Fractional cents are rounded once, half away from zero."""
    return (cents.cast("decimal(20,0)") * lit(Decimal("0.01"))).cast(MONEY)


def integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, returning null on invalid input or overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def unsigned_integer(text: Column) -> Column:
    """Parse unsigned ASCII digits as a bigint, returning null on invalid input or overflow."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def without_leading_zeros(text: Column) -> Column:
    """Strip leading zeros from digit-only strings, leaving other strings unchanged."""
    return regexp_replace(text, r"\A(?=[0-9]+\z)0+(?!\z)", "")


def rounded_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two integers and round half to even at two decimal places, returning null on division by zero.

    Uses decimal division because floating-point error would misround ties such as 1/40.
    """
    return bround(
        try_divide(dividend.cast("decimal(19,0)"), divisor.cast("decimal(19,0)")), 2
    ).cast("double")


def approx_quantiles(
    values: Column, percentiles: Sequence[int], accuracy: int = 2_000
) -> list[Column]:
    """Return aggregates ``p50``, ``p90``, ... from one mergeable sketch, with rank error up to ``1 / accuracy``."""
    quantiles = percentile_approx(
        values, [percentile / 100 for percentile in percentiles], accuracy
    )
    return [
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]


def signed_log(number: Column) -> Column:
    """Apply a sign-preserving log1p transform to a long-tailed model feature."""
    value = number.cast("double")
    return signum(value) * log1p(F.abs(value))
