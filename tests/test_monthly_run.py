import pytest
from flagfall.plans.staging import bootstrap_warehouse
from flagfall.schema import LOAD_TIMESTAMP
from flagfall.sources.files import FileSystemClient
from flagfall.sources.landing import LandingFolder
from flagfall.sources.table import Table
from tests.comparing import to_multiset, values
from tests.rows import FIRST_LOAD, raw_frame, trip, write_file

EXISTING_TRIPS = [trip(fare_amount=1.0)]
LANDED_TRIPS = [
    trip(fare_amount=2.0),
    trip(fare_amount=3.0, vendorid=None),
    trip("2024-06-06 09:00", fare_amount=4.0),
    trip("2024-06-07", fare_amount=-5.0),
]


@pytest.fixture
def landing(spark, tmp_path):
    write_file(tmp_path / "yellow_tripdata_2024-06.parquet", LANDED_TRIPS)
    return LandingFolder(spark, str(tmp_path))


@pytest.fixture
def filled(spark, warehouse):
    bootstrap_warehouse(warehouse, raw_frame(spark, EXISTING_TRIPS))
    return warehouse


def assert_loaded_once(warehouse, load_timestamp):
    expected_staging = {
        (1, FIRST_LOAD): 1,
        (3, load_timestamp): 1,
        (4, load_timestamp): 1,
    }
    assert (
        to_multiset(warehouse.staging.read(), "fare_amount", LOAD_TIMESTAMP)
        == expected_staging
    )
    assert to_multiset(
        warehouse.raw.read(), "fare_amount", LOAD_TIMESTAMP
    ) == expected_staging | {(-5, load_timestamp): 1}
    assert (
        FileSystemClient(warehouse.spark).glob(warehouse.root, "runs/monthly/*/_work")
        == []
    )


def test_bootstrap_rejects_already_populated_warehouse(spark, filled):
    with pytest.raises(FileExistsError):
        bootstrap_warehouse(filled, raw_frame(spark, LANDED_TRIPS))
    assert values(filled.staging.read(), "fare_amount") == [1]
