"""Tests for the data quality audits, using small inputs that are easy to verify by hand."""

import random
from collections import Counter
from decimal import Decimal

from flagfall.operators.differences import diff_rows
from flagfall.plans.repair import repaired_trips
from flagfall.quality.cleaning_effects import cleaning_rule_impact
from flagfall.quality.duplicates import trip_key_candidates
from flagfall.quality.expectations import expectation_report
from flagfall.quality.freshness import vendor_freshness
from flagfall.quality.landed_files import schema_union_report
from flagfall.schema import DROPOFF, PICKUP
from tests.comparing import to_multiset, values
from tests.rows import at, raw_frame, trip, trips_frame


def test_rule_impact_counts_rows_as_recoverable_only_if_no_other_rule_fails(spark):
    rows = [
        trip(),
        trip(trip_distance=0.0),
        trip(trip_distance=None, fare_amount=-1.0),
        trip(total_amount=None),
    ]
    impact = cleaning_rule_impact(raw_frame(spark, rows)).drop(
        "pickup_month", "vendor_id"
    )
    assert sorted(to_multiset(impact)) == [
        ("distance", 2, 0.5, 1, Decimal("12.80")),
        ("fare", 1, 0.25, 0, 0),
        ("total", 1, 0.25, 1, 0),
    ]


def test_expectations_warn_within_tolerance_and_allow_nulls(spark):
    rows = [
        trip(payment_type=7),
        trip(dolocationid=9),
        trip(dolocationid=9),
        trip(vendorid=None, ratecodeid=None),
    ]
    report = expectation_report(
        trips_frame(spark, rows),
        spark.range(3).toDF("location_id"),
        tolerated_share=0.25,
    )
    assert sorted(
        to_multiset(report.filter("status != 'pass'"), "test", "failures", "status")
    ) == [
        ("accepted_values_payment_type", 1, "warn"),
        ("listed_zone_do_location_id", 2, "fail"),
        ("unique_trip_key", 2, "fail"),
    ]


def test_schema_union_includes_columns_from_schemas_without_files(spark):
    dfs_by_schema = {
        "old": spark.sql("SELECT 'a' AS file_name, 1 AS Fee, 'x' AS note").limit(0),
        "new": spark.sql("SELECT 'b' AS file_name, 1.5D AS fee"),
    }
    assert sorted(to_multiset(schema_union_report(dfs_by_schema))) == [
        ("fee", "double", 2, 1, 1),
        ("note", "string", 1, 0, 0),
    ]


def test_wider_candidate_keys_distinguish_more_record_versions(spark):
    rows = [
        trip(),
        trip(),
        trip(pulocationid=None),
        trip(trip_distance=9.0),
        trip(extra=1.0),
        trip(vendorid=None),
    ]
    assert values(trip_key_candidates(raw_frame(spark, rows)), "surplus_versions") == [
        1,
        1,
        2,
        2,
        3,
    ]


def test_freshness_reports_gaps_only_while_other_vendors_are_active(spark):
    hours = {1: [8, 9, 10, 20], 2: [8, 20], 3: [8, 9]}
    rows = [
        trip(f"2024-05-06 {hour:02d}:00", vendorid=vendor)
        for vendor in hours
        for hour in hours[vendor]
    ]
    report = vendor_freshness(
        trips_frame(spark, [*rows, trip("2036-01-01", vendorid=3)]), tolerated_trips=0.5
    )
    assert sorted(
        to_multiset(
            report, "vendor_id", "silent_from", "silent_until", "missed_trips", "status"
        )
    ) == [
        (1, None, None, 0, "fresh"),
        (2, at("2024-05-06 08:00"), at("2024-05-06 20:00"), 1, "interrupted"),
        (3, at("2024-05-06 09:00"), None, 1, "stale"),
    ]


def test_repairs_only_paid_trips_with_one_violation_on_known_routes(spark):
    valid = [
        trip(seconds=300 * miles, trip_distance=float(miles)) for miles in range(1, 6)
    ]
    repairable = [trip(trip_distance=0.0), trip(seconds=0)]
    unrepairable = [
        trip(seconds=0, trip_distance=0.0),
        trip(seconds=0, fare_amount=0.0),
        trip(seconds=0, dolocationid=3),
        trip(None),
    ]
    repaired = repaired_trips(raw_frame(spark, valid + repairable + unrepairable))
    assert to_multiset(
        repaired, "estimated_column", "trip_distance", "trip_duration"
    ) == {
        ("trip_distance", 3, 10): 1,
        (DROPOFF, 2, 15): 1,
    }


def test_diff_rows_matches_multiset_difference(spark):
    rng = random.Random(5)

    def make_random_trip():
        pickup = rng.choice(
            [
                None,
                "1969-12-31 23:59:59.5",
                *[f"2024-05-06 08:{minute}" for minute in range(10, 40)],
            ]
        )
        return trip(
            pickup,
            extra=rng.choice([0.0, 1.0, None]),
            tolls_amount=rng.choice([-0.0, 0.0, 1.0, None]),
        )

    shared = [make_random_trip() for _ in range(200)]
    # The two rows that override mta_tax differ only in which column is null.
    new = raw_frame(
        spark,
        [
            *shared,
            *[make_random_trip()] * 3,
            make_random_trip(),
            trip(extra=1.0, mta_tax=None),
            trip(None, extra=2.0),
        ],
    )
    old = raw_frame(
        spark,
        [
            *shared,
            make_random_trip(),
            make_random_trip(),
            trip(extra=None, mta_tax=1.0),
        ],
    )
    deltas = to_multiset(new)
    deltas.subtract(to_multiset(old))
    assert to_multiset(diff_rows(new, old, PICKUP)) == Counter(
        (*row, count) for row, count in deltas.items() if count
    )


def test_reports_all_candidate_keys_when_there_are_no_duplicates(spark):
    assert to_multiset(
        trip_key_candidates(raw_frame(spark, [trip()])),
        "ambiguous_keys",
        "surplus_versions",
    ) == {(0, 0): 5}
