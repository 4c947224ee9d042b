"""Column expressions for dates and TIMESTAMP_NTZ values.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert TIMESTAMP_NTZ values through the session
time zone, which shifts times that fall in a DST gap. These expressions avoid that conversion.
"""

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    hour,
    lit,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

UNIX_EPOCH = datetime(1970, 1, 1)

# Epoch unit -> (Spark interval unit, units per second).
EPOCH_UNITS = {
    "s": ("SECOND", 1),
    "ms": ("MILLISECOND", 1_000),
    "us": ("MICROSECOND", 1_000_000),
}

# Epoch seconds for 0001-01-01 00:00:00 and 10000-01-01 00:00:00.
CALENDAR_START = -62_135_596_800
CALENDAR_END = 253_402_300_800

SECONDS_PER_DAY = 86_400
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def as_utc(moment: datetime | None = None) -> datetime:
    """Convert ``moment`` (default: now) to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    moment = moment or datetime.now(timezone.utc)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def timestamp_literal(moment: datetime) -> Column:
    """Return ``moment`` as a TIMESTAMP_NTZ literal in UTC."""
    return lit(as_utc(moment).isoformat(" ")).cast("timestamp_ntz")


def epoch_to_timestamp(epoch: Column, unit: str = "s") -> Column:
    """Convert an epoch in ``s``, ``ms`` or ``us`` to a UTC timestamp, or null outside the years 1 to 9999."""
    if unit not in EPOCH_UNITS:
        raise ValueError(f"epoch unit must be one of {list(EPOCH_UNITS)}, not {unit!r}")
    interval_unit, units_per_second = EPOCH_UNITS[unit]
    in_range = epoch.between(
        CALENDAR_START * units_per_second, CALENDAR_END * units_per_second - 1
    )
    return timestamp_add(
        interval_unit, when(in_range, epoch), timestamp_literal(UNIX_EPOCH)
    )


def timestamp_text(moment: Column) -> Column:
    """Format a TIMESTAMP_NTZ as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(moment.cast("string"), ".", 1)


def whole_seconds(moment: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the second."""
    return timestamp_text(moment).cast("timestamp_ntz")


def hour_start(moment: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return timestamp_add(
        "HOUR", hour(moment), moment.cast("date").cast("timestamp_ntz")
    )


def month_start(moment: Column) -> Column:
    """Return the first day of the month for a date or TIMESTAMP_NTZ."""
    return trunc(moment.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two TIMESTAMP_NTZ values."""
    return (end - start).cast("decimal(20,6)")


def strict_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null for invalid input."""
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def strict_timestamp(text: Column, time_format: str = TIME_FORMAT) -> Column:
    """Parse a timestamp that exactly matches ``time_format`` (no time zone), returning null for invalid input."""
    if time_format == TIME_FORMAT:
        return when(text.rlike(rf"\A{_DATE} {_TIME}\z"), text.try_cast("timestamp_ntz"))
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{time_format} X"))
    return epoch_to_timestamp(unix_micros(utc_timestamp), "us")


def local_date(utc_timestamp: Column, time_zone: str) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to the local date in ``time_zone``.

    Uses epoch seconds because ``convert_timezone`` repeats both time zone lookups for every row.
    """
    epoch_seconds = (utc_timestamp - timestamp_literal(datetime.min)).cast(
        "bigint"
    ) + CALENDAR_START
    local_seconds = unix_seconds(
        from_utc_timestamp(timestamp_seconds(epoch_seconds), time_zone)
    )
    return date_from_unix_date(floor(local_seconds / SECONDS_PER_DAY).cast("int"))


def on_local_date(utc_timestamp: Column, day: date, time_zone: str) -> Column:
    """Check whether a timestamp falls on ``day`` in ``time_zone``, using a UTC range to allow predicate pushdown."""
    start, end = (
        datetime.combine(day + timedelta(days=n), time(), ZoneInfo(time_zone))
        for n in (0, 1)
    )
    return (utc_timestamp >= timestamp_literal(start)) & (
        utc_timestamp < timestamp_literal(end)
    )


def day_name(day: Column) -> Column:
    """Return the English weekday name for a date."""
    return date_format(day, "EEEE")
