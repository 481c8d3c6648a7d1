import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from flagfall.functions import clock, metrics, numbers
from flagfall.functions.parsing import parse_time
from flagfall.sources.literals import build_date_spine, literal_table
from tests.comparing import values
from tests.rows import at

# The malformed inputs are synthetic.
TIMESTAMP_PARSE_CASES = {
    "2025-05-01": "2025-05-01",
    "2025-05-01 08:15:30": "2025-05-01 08:15:30",
    "  2025-05-01T08:15:30.5 ": "2025-05-01 08:15:30.500",
    "2025-05-01 08:15:30.123456789": "2025-05-01 08:15:30.123456",
    "2024-03-10 02:30:00": "2024-03-10 02:30:00",
    "0": "1970-01-01",
    "1710037800": "2024-03-10 02:30:00",
    "0000000000000000000001710037800": "2024-03-10 02:30:00",
    "1710037800123": "2024-03-10 02:30:00.123",
    "1710037800123456": "2024-03-10 02:30:00.123456",
    "1710037800123456999": "2024-03-10 02:30:00.123456",
    "31535999999": "2969-05-02 23:59:59",
    "31536000000": "1971-01-01",
    "9223372036854775807": "2262-04-11 23:47:16.854775",
    "9223372036854775808": None,
    "-1": None,
    "": None,
    "today": None,
    "2025-02-30": None,
    "0000-01-01": None,
    "2025-5-1": None,
    "2025-05-01 08:15": None,
    "2025-05-01 24:00:00": None,
    "2025-05-01 23:59:60": None,
    "2025-05-01 08:15:30Z": None,
    "2025-05-01 08:15:30.1234567891": None,
    "2025-05-01\n": None,
    "\t2025-05-01": None,
    "２０２５-05-01": None,
    "junk " * 10_000: None,
}


def evaluate(spark, data_type, inputs, expr_fn):
    df = literal_table(spark, [(value,) for value in inputs], f"value {data_type}")
    return [result for (result,) in df.select(expr_fn(col("value"))).collect()]


def round_half_up(value, scale):
    return Decimal(value).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_time_is_strict_and_returns_null_for_invalid_input(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = [
        iso_string and at(iso_string) for iso_string in TIMESTAMP_PARSE_CASES.values()
    ]
    assert evaluate(spark, "string", [*TIMESTAMP_PARSE_CASES, None], parse_time) == [
        *expected,
        None,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_clock_functions_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = [
        at("2024-03-10 02:30:00.9"),
        at("2024-11-03 01:30:00"),
        at("1969-12-31 23:59:59.5"),
        clock.EPOCH,
    ]

    def apply_to_timestamps(expr_fn):
        return evaluate(spark, "timestamp_ntz", timestamps, expr_fn)

    assert apply_to_timestamps(clock.cut_to_seconds) == [
        ts.replace(microsecond=0) for ts in timestamps
    ]
    assert apply_to_timestamps(clock.midnight_of) == [
        at(str(ts.date())) for ts in timestamps
    ]
    assert apply_to_timestamps(clock.month_of) == [
        ts.date().replace(day=1) for ts in timestamps
    ]
    assert apply_to_timestamps(clock.clock_micros) == [
        (ts - datetime.min) // datetime.resolution for ts in timestamps
    ]


def test_seconds_between_counts_second_boundaries_crossed(spark):
    start = clock.timestamp_ntz_lit(at("2024-03-10 01:59:59.9"))
    ends = [
        at("2024-03-10 01:59:59.95"),
        at("2024-03-10 02:00:00.1"),
        at("2024-03-10 03:00:00"),
        None,
    ]
    assert evaluate(
        spark, "timestamp_ntz", ends, lambda end: clock.seconds_between(start, end)
    ) == [0, 1, 3601, None]


def test_load_time_is_truncated_to_seconds():
    assert clock.load_time(at("2025-07-01 00:00:00.9")) == at("2025-07-01")
    assert clock.load_time().tzinfo is None


def test_integer_rounding_is_half_away_from_zero(spark):
    inputs = [0.5, 1.5, 2.5, -2.5, 1.49, float("nan"), 1e30, None]
    assert evaluate(spark, "double", inputs, numbers.whole) == [
        1,
        2,
        3,
        -3,
        1,
        None,
        None,
        None,
    ]


def test_integer_rounding_is_exact_near_midpoints(spark):
    midpoints = [
        sign * (number + 0.5)
        for sign in (1, -1)
        for number in (0, 1, 2, 1023, 2**31, 2**51)
    ]
    inputs = [
        math.nextafter(mid, toward)
        for mid in midpoints
        for toward in (-math.inf, mid, math.inf)
    ] + [2.0**52 + 1]
    assert evaluate(spark, "double", inputs, numbers.whole) == [
        round_half_up(value, 0) for value in inputs
    ]


def test_tip_ratio_matches_two_step_rounding(spark):
    tip = (col("id") % 500 - 20) / 100
    fare = (floor(col("id") / 500) + 1) * 0.8
    expected = when(tip != 0, F.round(F.round(100 * tip / fare, 6), 2))
    assert (
        spark.range(250_000)
        .filter(~metrics.tip_ratio_pct(tip, fare).eqNullSafe(expected))
        .isEmpty()
    )


def test_cents_conversion_matches_decimal_rounding(spark):
    rng = random.Random(1)
    amounts = [1.005, -1.005, 2.675, 0.1 + 0.2, -0.0, 0.004999]
    amounts += [rng.randint(-99_999, 99_999) / 1000 for _ in range(200)]
    expected = [round_half_up(repr(amount), 2) for amount in amounts]
    assert (
        evaluate(
            spark,
            "double",
            amounts,
            lambda amount: numbers.cents_to_dollars(numbers.cents(amount)),
        )
        == expected
    )
    assert (
        evaluate(spark, "double", [float("nan"), float("inf"), None], numbers.cents)
        == [None] * 3
    )


def test_duration_and_speed_match_decimal_arithmetic(spark):
    seconds_col = col("id")
    metric_cols = (
        metrics.duration_minutes(seconds_col),
        metrics.speed_mph(lit(7.3), seconds_col),
    )
    for seconds, minutes, speed in (
        spark.range(1, 4000).select(seconds_col, *metric_cols).collect()
    ):
        assert minutes == float(round_half_up(Decimal(seconds) / 60, 2))
        assert speed == round_half_up(
            7.3 / float(round_half_up(Decimal(seconds) / 3600, 6)), 0
        )


def test_date_spine_is_inclusive_and_can_be_empty(spark):
    start, end = date(2024, 2, 28), date(2024, 3, 1)
    assert values(build_date_spine(spark, start, end, "day"), "day") == [
        start,
        date(2024, 2, 29),
        end,
    ]
    assert build_date_spine(spark, end, start, "day").isEmpty()
    assert literal_table(spark, [], "name string").isEmpty()
