"""Test reports on small inputs against expected results calculated by hand from each report's specification."""

from collections import Counter
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import lit

from flagfall.mobility.fleet import hourly_fleet_load, next_pickup_wait
from flagfall.plans.history import daily_restatements, trip_versions
from flagfall.quality.charges import refund_netting
from flagfall.quality.continuity import coverage_gaps, monthly_drift
from flagfall.quality.reissues import ignored_corrections, merge_preview
from flagfall.reports.calendar import daily_trend
from flagfall.schema import FILE_NAME
from tests.comparing import to_multiset
from tests.rows import (
    FIRST_LOAD,
    SECOND_LOAD,
    THIRD_LOAD,
    at,
    raw_frame,
    trip,
    trips_frame,
)


def landed(spark, file_name, rows):
    return raw_frame(spark, rows).withColumn(FILE_NAME, lit(file_name))


def test_fleet_load_counts_trip_in_every_hour_it_overlaps(spark):
    rows = [
        trip("2024-05-06 08:30", 5400),
        trip("2024-05-06 08:00:00.9", 1799.5),
        trip("2024-05-06 09:10", 60),
        trip("2024-05-06 09:20:00.1", 0.5),
        trip("2024-05-06 09:20", 86_401),
    ]
    expected = [
        (at("2024-05-06 08:00"), 2, 3600, 1),
        (at("2024-05-06 09:00"), 2, 3660, 2),
    ]
    assert to_multiset(hourly_fleet_load(trips_frame(spark, rows))) == Counter(expected)


def test_wait_ends_at_first_strictly_later_pickup_within_an_hour(spark):
    arrivals = [
        trip(f"2024-05-06 {time}")
        for time in ("06:59:59", "07:00", "08:00", "08:05", "08:30")
    ]
    departures = [
        trip(f"2024-05-06 {time}", pulocationid=2, dolocationid=3)
        for time in ("08:10:00.5", "08:20")
    ]
    expected = [
        (2, 7, 2, 1, 3600.0, 3600),
        (2, 8, 3, 2, 450.0, 600),
        (3, 8, 2, 0, None, None),
    ]
    assert to_multiset(
        next_pickup_wait(trips_frame(spark, arrivals + departures))
    ) == Counter(expected)


def test_day_is_restated_by_every_load_with_valid_rows_for_that_day(spark):
    first_batch = [trip(total_amount=10.0)] * 2 + [
        trip(total_amount=1.005, vendorid=None),
        trip(seconds=5, total_amount=2.0),
    ]
    second_batch = [
        trip(total_amount=7.0, stamp=SECOND_LOAD),
        trip(total_amount=1.0, vendorid=None, stamp=SECOND_LOAD),
    ]
    third_batch = [
        trip(total_amount=7.0, stamp=THIRD_LOAD),
        trip(seconds=5, total_amount=-2.0, stamp=THIRD_LOAD),
    ]
    assert to_multiset(
        daily_restatements(
            trips_frame(spark, first_batch + second_batch + third_batch)
        ).drop("trip_day")
    ) == {
        (FIRST_LOAD, 1, 4, Decimal("23.01"), 4, Decimal("23.01")): 1,
        (SECOND_LOAD, 2, 4, Decimal("11.01"), 0, Decimal("-12.00")): 1,
        (THIRD_LOAD, 3, 4, Decimal("11.01"), 0, Decimal("0.00")): 1,
    }


def test_version_is_valid_until_max_state_per_load_changes(spark):
    rows = [
        trip(tip_amount=None),
        trip(),
        trip(stamp=SECOND_LOAD),
        trip(stamp=THIRD_LOAD, tip_amount=None),
    ]
    versions_df = trip_versions(
        trips_frame(spark, [*rows, trip(vendorid=2), trip(vendorid=None)])
    )
    assert to_multiset(
        versions_df,
        "vendor_id",
        "version_no",
        "tip_amount",
        "valid_from",
        "valid_to",
        "is_current",
    ) == {
        (1, 1, 2.0, FIRST_LOAD, THIRD_LOAD, False): 1,
        (1, 2, None, THIRD_LOAD, None, True): 1,
        (2, 1, 2.0, FIRST_LOAD, None, True): 1,
    }


def test_refund_offsets_one_charge_with_matching_key_and_amount(spark):
    rows = [
        trip(total_amount=total)
        for total in (10.0, 10.0, -10.004, 5.0, -5.0, -5.0, -6.0)
    ]
    rows += [trip(total_amount=total, vendorid=None) for total in (3.0, -3.0)] + [
        trip(None, total_amount=-1.0)
    ]
    expected = [(date(2024, 5, 1), 28, 2, 15, 13, 3), (None, 0, 0, 0, 0, 1)]
    assert to_multiset(refund_netting(raw_frame(spark, rows))) == Counter(expected)


def test_merge_preview_compares_each_file_to_raw_independently(spark):
    raw_df = raw_frame(spark, [trip(), trip(), trip(extra=1.0), trip(vendorid=None)])
    new_row = trip(seconds=7)
    other_new_row = trip(seconds=8)
    file_a_df = landed(
        spark,
        "a",
        [
            trip(),
            trip(extra=1.0),
            trip(extra=None),
            trip(vendorid=None),
            new_row,
            new_row,
            other_new_row,
        ],
    )
    assert to_multiset(
        merge_preview(
            raw_df, file_a_df.union(landed(spark, "b", [new_row, trip(extra=2.0)]))
        )
    ) == Counter(
        [
            ("a", "unchanged", 2, 1),
            ("a", "changed", 1, 1),
            ("a", "null_key", 1, 0),
            ("a", "new", 3, 2),
        ]
        + [("b", "new", 1, 1), ("b", "changed", 1, 1)]
    )


def test_correction_requires_one_distinct_version_on_each_side(spark):
    existing_rows = [
        trip(),
        trip(stamp=SECOND_LOAD),
        trip(vendorid=2),
        trip(vendorid=2, extra=1.0),
        trip(vendorid=3),
    ]
    corrected_row = trip(total_amount=-1.0, airport_fee=None, store_and_fwd_flag="n")
    incoming_rows = [
        corrected_row,
        corrected_row,
        trip(vendorid=2, extra=5.0),
        trip(vendorid=3),
        trip(vendorid=4),
    ]
    corrections_df = ignored_corrections(
        raw_frame(spark, existing_rows), landed(spark, "a", incoming_rows)
    )
    assert to_multiset(
        corrections_df, "vendor_id", "changed_columns", "held_total", "landed_total"
    ) == {(1, "airport_fee,store_and_fwd_flag,total_amount", 12.8, -1.0): 1}


def test_coverage_gap_spans_consecutive_days_below_half_the_baseline_trip_count(spark):
    counts = [4, 1, 0, 2, 4, 5, 6, 4, 0, 9]
    trips_df = trips_frame(
        spark,
        [
            trip(f"2024-05-{day}")
            for day, count in enumerate(counts, 11)
            for _ in range(count)
        ],
    )
    assert to_multiset(
        coverage_gaps(trips_df, date(2024, 5, 11), date(2024, 5, 19))
    ) == {
        (date(2024, 5, 12), date(2024, 5, 13), 2, 1, 1, 4): 1,
        (date(2024, 5, 19), date(2024, 5, 19), 1, 1, 0, 4): 1,
    }


def test_drift_is_total_variation_distance_between_adjacent_months(spark):
    may_rows = [trip(), trip(vendorid=2)]
    june_rows = [trip("2024-06-01", trip_distance=2.9)] * 3 + [
        trip("2024-06-01", vendorid=None, trip_distance=3.0)
    ]
    expected_drift = {
        "vendor": (0.5, 1),
        "miles": (0.25, 1),
        "payment": (0, 0),
        "pickup_zone": (0, 0),
    }
    assert to_multiset(
        monthly_drift(trips_frame(spark, [*may_rows, *june_rows, trip("2024-08-01")]))
    ) == {
        (date(2024, 6, 1), feature, 4, 2, *metrics): 1
        for feature, metrics in expected_drift.items()
    }


def test_daily_trend_windows_use_calendar_days_not_rows(spark):
    counts = {"2023-05-08": 1, "2024-04-29": 7, "2024-05-01": 7, "2024-05-06": 14}
    trips_df = trips_frame(
        spark,
        [
            trip(day, total_amount=2.0)
            for day, count in counts.items()
            for _ in range(count)
        ],
    )
    assert to_multiset(daily_trend(trips_df)) == {
        (date(2023, 5, 8), 1, 2, 1 / 7, 2, None, None): 1,
        (date(2024, 4, 29), 7, 14, 1, 14, None, None): 1,
        (date(2024, 5, 1), 7, 14, 2, 14, None, None): 1,
        (date(2024, 5, 6), 14, 28, 3, 42, 2, 14): 1,
    }
