import pytest

from flagfall.operators import joins
from flagfall.plans.corrections import apply_corrections
from flagfall.plans.raw_load import import_raw, load_raw
from flagfall.plans.rollback import roll_back_load
from flagfall.plans.staging import bootstrap_warehouse, build_staging, update_staging
from flagfall.sources.table import Table
from tests.comparing import to_multiset, values
from tests.faults import stopped_at
from tests.rows import SECOND_LOAD, THIRD_LOAD, raw_frame, trip

MAY, JUNE = "2024-05-06 08:00", "2024-06-06 08:00"
GOOD_LOAD_TRIPS = [
    trip(MAY, fare_amount=1.0),
    *[trip(MAY, fare_amount=2.0, stamp=SECOND_LOAD)] * 2,
    trip(MAY, fare_amount=3.0, vendorid=None),
]
BAD_LOAD_TRIPS = [
    trip(MAY, fare_amount=20.0, stamp=THIRD_LOAD),
    trip(MAY, fare_amount=30.0, stamp=THIRD_LOAD, vendorid=None),
    trip(JUNE, fare_amount=40.0, stamp=THIRD_LOAD),
    trip(None, fare_amount=50.0, stamp=THIRD_LOAD),
]


def read_fares(table):
    return values(table.read(), "fare_amount")


@pytest.mark.parametrize("stop", [None, "write", "withdraw"])
def test_rollback_restores_replaced_trips_exactly_once_even_if_interrupted(
    spark, warehouse, stop
):
    import_raw(warehouse, raw_frame(spark, GOOD_LOAD_TRIPS + BAD_LOAD_TRIPS))
    build_staging(warehouse, raw_frame(spark, GOOD_LOAD_TRIPS))
    update_staging(warehouse)
    assert read_fares(warehouse.staging) == [3, 20, 30, 40]
    if stop:
        with stopped_at(Table, stop, after=True):
            roll_back_load(warehouse, THIRD_LOAD)
    roll_back_load(warehouse, THIRD_LOAD)
    assert (read_fares(warehouse.raw), read_fares(warehouse.staging)) == (
        [1, 2, 2, 3],
        [1, 2, 2, 3],
    )


def test_corrected_file_can_be_loaded_after_rollback(spark, warehouse):
    bootstrap_warehouse(
        warehouse,
        raw_frame(
            spark,
            [
                trip(MAY, fare_amount=1.0),
                trip(JUNE, fare_amount=40.0, stamp=SECOND_LOAD),
            ],
        ),
    )
    roll_back_load(warehouse, SECOND_LOAD)
    load_raw(warehouse, [raw_frame(spark, [trip(JUNE, fare_amount=4.0)])], THIRD_LOAD)
    update_staging(warehouse)
    assert read_fares(warehouse.raw) == read_fares(warehouse.staging) == [1, 4]


@pytest.mark.parametrize(
    "broadcast_limit", [joins.MAX_BROADCAST_KEYS, 0], ids=["broadcast", "shuffled"]
)
def test_rollback_restores_staging_snapshot_after_interrupted_update(
    spark, warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    build_staging(
        warehouse, raw_frame(spark, [*GOOD_LOAD_TRIPS, trip(JUNE, fare_amount=4.0)])
    )
    apply_corrections(
        warehouse,
        raw_frame(spark, [trip(JUNE, fare_amount=5.0)]),
        SECOND_LOAD.replace(day=9),
    )
    snapshot = to_multiset(warehouse.staging.read())
    with stopped_at(Table, "drop_partitions"):
        update_staging(warehouse, raw_frame(spark, BAD_LOAD_TRIPS))
    update_staging(warehouse, raw_frame(spark, BAD_LOAD_TRIPS))
    assert read_fares(warehouse.staging) == [3, 20, 30, 40]
    roll_back_load(warehouse, THIRD_LOAD)
    assert to_multiset(warehouse.staging.read()) == snapshot


def test_update_is_not_visible_until_replaced_rows_are_archived(spark, warehouse):
    build_staging(warehouse, raw_frame(spark, GOOD_LOAD_TRIPS))
    with stopped_at(
        Table, "write", when=lambda table, *_: table == warehouse.displaced
    ):
        update_staging(warehouse, raw_frame(spark, BAD_LOAD_TRIPS))
    assert read_fares(warehouse.staging) == [1, 2, 2, 3]


@pytest.mark.parametrize(
    "steps",
    [{THIRD_LOAD: [3], SECOND_LOAD: [1]}, {SECOND_LOAD: [4], THIRD_LOAD: [1]}],
    ids=["backwards", "forwards"],
)
def test_loads_can_be_rolled_back_in_any_order(spark, warehouse, steps):
    for overrides in (
        {},
        {"stamp": SECOND_LOAD, "fare_amount": 3.0},
        {"stamp": THIRD_LOAD, "fare_amount": 4.0},
    ):
        update_staging(
            warehouse, raw_frame(spark, [trip(**{"fare_amount": 1.0} | overrides)])
        )
    for load_ts, expected_fares in steps.items():
        roll_back_load(warehouse, load_ts)
        assert read_fares(warehouse.staging) == expected_fares
