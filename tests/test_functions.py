"""Test column expressions against pure Python equivalents."""

import codecs
import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions import arrays, dates, numbers, sql_macros, text
from tallyhouse.session import session_settings
from tests.support import table

codecs.register_error("caret", lambda error: ("^", error.start + 1))

# This local time falls in the DST gap, so it does not exist in the session time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 59, 999_999)


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def evaluate(spark, request):
    def evaluate_expression(column_fn, input_type, values):
        df = table(spark, f"n int, value {input_type}", enumerate(values))
        return [
            result
            for _, result in sorted(df.select("n", column_fn(col("value"))).collect())
        ]

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def assert_maps(evaluate, column_fn, input_type, cases):
    assert dict(zip(cases, evaluate(column_fn, input_type, cases))) == cases


def test_out_of_range_epochs_return_null(evaluate):
    cases = {
        0: datetime(1970, 1, 1),
        1_710_037_800: datetime(2024, 3, 10, 2, 30),
        -62_135_596_800: datetime.min,
        253_402_300_799: datetime.max.replace(microsecond=0),
    }
    null_cases = dict.fromkeys(
        [-62_135_596_801, 253_402_300_800, 2**63 - 1, -(2**63), None]
    )
    expected = {
        epoch: ts and ts.isoformat(" ") for epoch, ts in (cases | null_cases).items()
    }
    assert_maps(
        evaluate,
        lambda epoch: dates.epoch_to_timestamp(epoch).cast("string"),
        "bigint",
        expected,
    )


def test_epoch_units(evaluate):
    cases = {1_500: datetime(1970, 1, 1, 0, 0, 1, 500_000), 2**62: None}
    assert_maps(
        evaluate, lambda epoch: dates.epoch_to_timestamp(epoch, "ms"), "bigint", cases
    )
    with pytest.raises(ValueError, match="epoch unit"):
        dates.epoch_to_timestamp(lit(0), "days")


def test_timestamps_are_truncated_without_rounding_or_time_zone_shift(evaluate):
    timestamps = [DST_GAP_TIMESTAMP, datetime(1969, 12, 31, 23, 59, 59, 500_000), None]
    expected_strings = ["2024-03-10 02:30:59", "1969-12-31 23:59:59", None]
    assert (
        evaluate(dates.timestamp_text, "timestamp_ntz", timestamps) == expected_strings
    )
    assert evaluate(dates.whole_seconds, "timestamp_ntz", timestamps) == [
        ts and ts.replace(microsecond=0) for ts in timestamps
    ]
    expected_hours = [
        ts and ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    assert evaluate(dates.hour_start, "timestamp_ntz", timestamps) == expected_hours


def test_seconds_between_ignores_daylight_saving(evaluate):
    start = dates.timestamp_literal(datetime(2024, 3, 10))
    cases = {datetime(2024, 3, 11, 0, 0, 0, 1): Decimal("86400.000001")}
    assert_maps(
        evaluate, lambda end: dates.seconds_between(start, end), "timestamp_ntz", cases
    )


def test_dates_and_timestamps_are_parsed_strictly(evaluate):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "0000-01-01",
        "2024",
        "",
        None,
        *(f"2024-02-09{suffix}" for suffix in " \nT"),
    ]
    assert_maps(
        evaluate,
        dates.strict_date,
        "string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )
    invalid_timestamps = [
        f"2024-03-10{suffix}"
        for suffix in (
            "",
            "T02:30:00",
            " 24:00:00",
            " 23:59:60",
            " 02:30:00.5",
            " 2:30:00",
        )
    ]
    cases = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)} | dict.fromkeys(
        invalid_timestamps
    )
    assert_maps(evaluate, dates.strict_timestamp, "string", cases)


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kathmandu"])
def test_local_dates_respect_time_zone(evaluate, zone):
    start_days = [
        datetime(2024, 3, 10),
        datetime(2024, 11, 3),
        datetime(1969, 12, 30),
        datetime(2200, 7, 1),
    ]
    offsets = [
        timedelta(minutes=15 * n, microseconds=-micros)
        for n in range(192)
        for micros in (0, 1)
    ]
    timestamps = [day + offset for day in start_days for offset in offsets]
    expected = [
        ts.replace(tzinfo=timezone.utc).astimezone(ZoneInfo(zone)).date()
        for ts in timestamps
    ]
    assert (
        evaluate(lambda ts: dates.local_date(ts, zone), "timestamp_ntz", timestamps)
        == expected
    )
    dst_end_date = date(2024, 11, 3)
    matches = evaluate(
        lambda ts: dates.on_local_date(ts, dst_end_date, zone),
        "timestamp_ntz",
        timestamps,
    )
    assert matches == [day == dst_end_date for day in expected]


def test_cents_to_units_preserves_precision_and_rounds_half_up(evaluate):
    cases = {cents: Decimal(cents) / 100 for cents in (1, -199, 2**63 - 1, -(2**63))}
    assert_maps(evaluate, numbers.cents_to_units, "bigint", cases | {None: None})
    rounding_cases = {
        Decimal("0.5"): Decimal("0.01"),
        Decimal("-0.5"): Decimal("-0.01"),
        Decimal("0.499999"): 0,
    }
    assert_maps(evaluate, numbers.cents_to_units, "decimal(38,6)", rounding_cases)


def test_integers_are_parsed_strictly(evaluate):
    invalid_cases = dict.fromkeys(
        ["", "N/A", "12.5", "1e3", " 1", "1\n", "٣", str(2**63), None]
    )
    unsigned_cases = {"007": 7, "0" * 30 + "1": 1, str(2**63 - 1): 2**63 - 1}
    assert_maps(
        evaluate,
        numbers.integer,
        "string",
        invalid_cases | unsigned_cases | {"+7": 7, str(-(2**63)): -(2**63)},
    )
    assert_maps(
        evaluate,
        numbers.unsigned_integer,
        "string",
        invalid_cases | unsigned_cases | {"+7": None, "-7": None},
    )
    leading_zero_cases = {
        "007": "7",
        "00": "0",
        "0": "0",
        "100": "100",
        "0.5": "0.5",
        "00x": "00x",
        "": "",
    }
    assert_maps(evaluate, numbers.without_leading_zeros, "string", leading_zero_cases)


def test_ratios_round_half_to_even(evaluate):
    pairs = [
        [numerator, denominator]
        for denominator in range(201)
        for numerator in range(denominator + 2)
    ] + [[2**63 - 1, 2**63 - 1]]
    expected = [
        float(round(Fraction(numerator, denominator), 2)) if denominator else None
        for numerator, denominator in pairs
    ]
    assert (
        evaluate(
            lambda pair: numbers.rounded_ratio(pair[0], pair[1]), "array<bigint>", pairs
        )
        == expected
    )


def test_repair_utf8_replaces_each_invalid_byte_with_caret(evaluate):
    # Synthetic, deliberately invalid UTF-8: truncated sequences, surrogates and overlong encodings.
    fragments = [
        b"a",
        b"\n",
        *(c.encode() for c in "é€😀�"),
        b"\xe9",
        b"\x80",
        b"\xe2\x82",
        b"\xf0\x9f\x98",
    ]
    fragments += [b"\xed\xa0\x80", b"\xc0\xaf", b"\xe0\x80\x80", b"\xf4\x90\x80\x80"]
    rng = random.Random(0)
    values = [b"".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(500)]
    values.append("é".encode() * 200_000 + b"\xff")
    assert evaluate(text.repair_utf8, "binary", values) == [
        value.decode(errors="caret") for value in values
    ]


def test_text_is_truncated_by_code_points_before_trimming(evaluate):
    cases = {"😀😀😀😀": "😀😀😀", "a  b": "a", " a\t": " a\t", "   ": "", None: None}
    assert_maps(evaluate, lambda value: text.truncate_text(value, 3), "string", cases)


def test_snake_case_is_consistent_for_values_and_names(evaluate):
    cases = {
        "totalClosedAccounts": "total_closed_accounts",
        "SB168Frozen": "s_b168_frozen",
        "_ÉtéÉ": "été_é",
        "": "",
    }
    assert_maps(evaluate, text.snake_case, "string", cases)
    assert {name: text.snake_case_name(name) for name in cases} == cases


def test_value_counts_matches_python_counter(evaluate):
    rng = random.Random(0)
    values = [None, [], [None]] + [
        rng.choices(["a", "A", "", None, "b"], k=rng.randint(1, 12)) for _ in range(200)
    ]
    values.append([str(n % 5_000) for n in range(12_000)])
    expected = [
        Counter(item for item in items or () if item is not None) for items in values
    ]
    assert evaluate(arrays.value_counts, "array<string>", values) == expected


def test_sql_macros_match_column_functions(spark, evaluate):
    sql_macros.register_macros(spark)
    values = [None, -199, 1_710_037_800, 2**63 - 1]
    for column_fn in (numbers.cents_to_units, dates.epoch_to_timestamp):
        macro_expr = expr(f"{column_fn.__name__}(value)")
        assert evaluate(
            lambda _, macro_expr=macro_expr: macro_expr, "bigint", values
        ) == evaluate(column_fn, "bigint", values)
