import pytest

from flagfall.plans.archive import archive_trips
from flagfall.plans.staging import bootstrap_warehouse
from flagfall.sources.table import Table
from flagfall.sources.warehouse import RAW, STAGING
from tests.comparing import values
from tests.faults import stopped_at
from tests.rows import at, raw_frame, trip

EXISTING_TRIPS = [
    trip(day, fare_amount=float(n))
    for n, day in enumerate(["2003-01-01", "2024-05-14", "2024-05-15", None])
]


def read_fares(warehouse):
    tables = (
        warehouse.raw,
        warehouse.archive(RAW),
        warehouse.staging,
        warehouse.archive(STAGING),
    )
    return [values(table.read(), "fare_amount") for table in tables]


@pytest.mark.parametrize("stop", ["write", "rewrite"])
def test_retry_completes_interrupted_archive_without_data_loss_or_duplicates(
    spark, warehouse, stop
):
    bootstrap_warehouse(warehouse, raw_frame(spark, EXISTING_TRIPS))
    with stopped_at(Table, stop, after=True):
        archive_trips(warehouse, at("2024-05-15"))
    archive_trips(warehouse, at("2024-05-15"))
    assert read_fares(warehouse) == [[2, 3], [0, 1], [2], [0, 1]]
