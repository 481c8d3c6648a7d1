from datetime import date
from functools import partial
from pathlib import Path

import pytest

from flagfall.plans.corrections import (
    MergeConflictError,
    apply_corrections,
    store_latest_trips,
)
from flagfall.plans.quarantine import (
    build_staging_with_rejects,
    validate_and_publish_staging,
)
from flagfall.plans.raw_load import load_raw
from flagfall.plans.staging import (
    bootstrap_warehouse,
    backfill_months,
    build_staging,
    preview_rebuild,
    update_staging,
)
from flagfall.plans.stored_summary import refresh_daily_summary, summary_table
from flagfall.schema import STAGING_SCHEMA
from flagfall.sources.table import Table
from tests.comparing import to_multiset, values
from tests.faults import reopen_warehouse, stopped_at
from tests.rows import SECOND_LOAD, THIRD_LOAD, raw_frame, trip, trips_frame

MAY, JUNE = "2024-05-06 08:00", "2024-06-06 08:00"
EXISTING_TRIPS = [
    trip(MAY, fare_amount=1.0),
    trip(JUNE, fare_amount=2.0),
    trip(MAY, fare_amount=3.0, vendorid=None),
]


def read_fares(warehouse):
    return values(warehouse.staging.read(), "fare_amount")


@pytest.fixture
def staged(spark, warehouse):
    build_staging(warehouse, raw_frame(spark, EXISTING_TRIPS))
    return warehouse


def test_update_merges_only_valid_rows_from_newer_loads(spark, staged):
    incoming_rows = [
        trip("2024-05-07", fare_amount=4.0),
        trip(MAY, fare_amount=5.0, stamp=SECOND_LOAD),
        trip(JUNE, fare_amount=-2.0, stamp=SECOND_LOAD),
        trip(
            MAY,
            fare_amount=6.0,
            stamp=SECOND_LOAD.replace(microsecond=5),
            vendorid=None,
        ),
    ]
    for _ in range(2):
        update_staging(staged, raw_frame(spark, EXISTING_TRIPS + incoming_rows))
        assert read_fares(staged) == [2, 3, 5, 6]


def test_update_populates_empty_table_only_with_refill_empty(spark, warehouse):
    build_staging(warehouse, raw_frame(spark, []))
    update_staging(warehouse, raw_frame(spark, EXISTING_TRIPS))
    assert read_fares(warehouse) == []
    update_staging(warehouse, raw_frame(spark, EXISTING_TRIPS), refill_empty=True)
    assert read_fares(warehouse) == [1, 2, 3]


def test_retry_completes_partially_published_update(spark, staged):
    incoming_rows = [
        trip(day, fare_amount=7.0, stamp=SECOND_LOAD, vendorid=None)
        for day in (MAY, JUNE)
    ]
    with stopped_at(Table, "overwrite_partitions", after=True):
        update_staging(staged, raw_frame(spark, EXISTING_TRIPS + incoming_rows[:1]))
    update_staging(staged, raw_frame(spark, EXISTING_TRIPS + incoming_rows))
    assert read_fares(staged) == [1, 2, 3, 7, 7]


def test_rebuild_supersedes_interrupted_update(spark, staged):
    raw_df = raw_frame(
        spark,
        [*EXISTING_TRIPS, trip(MAY, fare_amount=7.0, stamp=SECOND_LOAD, vendorid=None)],
    )
    with stopped_at(Table, "overwrite_partitions"):
        update_staging(staged, raw_df)
    build_staging(staged, raw_df)
    update_staging(staged, raw_df)
    assert read_fares(staged) == [1, 2, 3, 7]


def test_update_completes_interrupted_rebuild(spark, staged):
    raw_df = raw_frame(
        spark, [*EXISTING_TRIPS, trip("2024-05-07", fare_amount=7.0, stamp=SECOND_LOAD)]
    )
    update_staging(staged, raw_df)
    with stopped_at(Table, "drop_partitions"):
        build_staging(staged, raw_df)
    update_staging(staged, raw_df)
    assert read_fares(staged) == [1, 2, 3, 7]


@pytest.mark.parametrize(
    "amend",
    [apply_corrections, partial(backfill_months, months=[date(2024, 6, 1)])],
    ids=["corrections", "backfill"],
)
def test_corrections_and_backfills_do_not_skip_pending_load(spark, warehouse, amend):
    bootstrap_warehouse(warehouse, raw_frame(spark, EXISTING_TRIPS))
    load_raw(
        warehouse,
        [raw_frame(spark, [trip("2024-05-07", fare_amount=7.0)])],
        SECOND_LOAD,
    )
    amend(warehouse, raw_frame(spark, [trip(JUNE, fare_amount=8.0)]), moment=THIRD_LOAD)
    assert read_fares(warehouse) == [1, 3, 7, 8]


def test_rebuild_preview_reports_added_and_removed_rows(spark, staged):
    raw_df = raw_frame(spark, EXISTING_TRIPS)
    assert preview_rebuild(staged, raw_df).isEmpty()
    apply_corrections(
        staged, raw_frame(spark, [trip(JUNE, fare_amount=8.0)]), SECOND_LOAD
    )
    assert to_multiset(preview_rebuild(staged, raw_df), "fare_amount", "surplus") == {
        (2, 1): 1,
        (8, -1): 1,
    }


def test_corrections_replace_existing_rows_and_quarantine_conflicts(spark, staged):
    corrected_row = trip(MAY, fare_amount=10.0, passenger_count=None)
    batch_df = raw_frame(
        spark,
        [
            corrected_row,
            corrected_row,
            trip(JUNE),
            trip(JUNE, extra=1.0),
            trip(vendorid=None),
        ],
    )
    with pytest.raises(MergeConflictError):
        apply_corrections(staged, batch_df, SECOND_LOAD, fail_on_conflict=True)
    assert read_fares(staged) == [1, 2, 3]
    for _ in range(2):
        quarantine_table = apply_corrections(staged, batch_df, SECOND_LOAD)
        assert to_multiset(staged.staging.read(), "fare_amount", "passenger_count") == {
            (2, 1): 1,
            (3, 1): 1,
            (10, None): 1,
        }
        assert values(quarantine_table.read(), "reason") == [
            "conflict",
            "conflict",
            "null_key",
        ]


def test_backfill_does_not_rewrite_other_months(spark, staged):
    def list_june_files():
        return [
            path for path in staged.staging.read().inputFiles() if "=202406" in path
        ]

    files_before = list_june_files()
    landed_df = raw_frame(
        spark, [trip(MAY, fare_amount=8.0), trip(JUNE, fare_amount=9.0)]
    )
    for _ in range(2):
        backfill_months(staged, landed_df, [date(2024, 5, 1)], SECOND_LOAD)
        assert (read_fares(staged), list_june_files()) == ([2, 8], files_before)


def test_backfill_handles_month_in_out_of_range_year(spark, warehouse):
    days = ["2003-01-05", "2003-02-05", "2099-01-05", MAY]
    build_staging(
        warehouse,
        raw_frame(
            spark, [trip(day, fare_amount=float(n)) for n, day in enumerate(days)]
        ),
    )
    for _ in range(2):
        backfill_months(
            warehouse,
            raw_frame(spark, list(map(trip, days))),
            [date(2003, 1, 1)],
            SECOND_LOAD,
        )
        assert read_fares(warehouse) == [1, 2, 3, 10]


def test_correction_rewrites_only_affected_day_with_daily_partitioning(
    spark, warehouse
):
    warehouse.split_staging_by_day()
    build_staging(
        warehouse,
        raw_frame(spark, [*EXISTING_TRIPS, trip("2024-05-07", fare_amount=4.0)]),
    )
    files_before = set(warehouse.staging.read().inputFiles())
    reopened = reopen_warehouse(warehouse)
    apply_corrections(
        reopened, raw_frame(spark, [trip(MAY, fare_amount=8.0)]), SECOND_LOAD
    )
    assert read_fares(reopened) == [2, 3, 4, 8]
    assert {
        path.split("/")[-2]
        for path in files_before - set(reopened.staging.read().inputFiles())
    } == {"part_batch=current@6"}


def test_every_row_is_staged_or_quarantined(spark, warehouse):
    raw_df = raw_frame(spark, [*EXISTING_TRIPS, trip(fare_amount=-4.0)])
    assert (
        values(build_staging_with_rejects(warehouse, raw_df).read(), "fare_amount"),
        read_fares(warehouse),
    ) == ([-4], [1, 2, 3])
    assert (
        values(validate_and_publish_staging(warehouse, raw_df).read(), "fare_amount"),
        read_fares(warehouse),
    ) == ([3], [1, 2])
    assert warehouse.staging.schema == STAGING_SCHEMA


def test_store_latest_trips_keeps_entire_latest_record(spark, warehouse):
    rows = [trip(total_amount=99.0), trip(stamp=SECOND_LOAD, tip_amount=None)]
    stored_df = store_latest_trips(warehouse, trips_frame(spark, rows)).read()
    assert to_multiset(stored_df.drop("copies")) == to_multiset(
        trips_frame(spark, rows[1:])
    )


def test_daily_summary_refresh_is_idempotent(spark, warehouse):
    trips_by_run = {
        "first": EXISTING_TRIPS,
        "second": [trip(MAY, total_amount=20.0, stamp=THIRD_LOAD)],
    }
    for run_id in ("first", "second", "second", "first"):
        refresh_daily_summary(
            warehouse, trips_frame(spark, trips_by_run[run_id]), run_id
        )
    assert to_multiset(
        summary_table(warehouse).read(), "total_trips", "total_revenue"
    ) == {(2, 32.8): 1, (1, 12.8): 1}
