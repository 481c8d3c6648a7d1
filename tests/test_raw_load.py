from datetime import date

import pyarrow as pa
import pytest

from flagfall.plans.compaction import compact_raw
from flagfall.plans.extract import extract_plan
from flagfall.plans.raw_load import import_raw, load_raw, read_raw
from flagfall.schema import DROPOFF, PICKUP, LOAD_TIMESTAMP
from flagfall.sources.landing import LandingFolder
from flagfall.sources.table import Table
from tests.comparing import to_multiset, values
from tests.faults import stopped_at
from tests.rows import (
    FIRST_LOAD,
    SECOND_LOAD,
    THIRD_LOAD,
    at,
    raw_frame,
    trip,
    write_file,
)

TEXT_LAYOUT = pa.schema(
    [
        (DROPOFF.upper(), pa.string()),
        (PICKUP.upper(), pa.string()),
        ("VendorID", pa.int32()),
        ("Note", pa.string()),
    ]
)
TEXT_ROW = dict(
    zip(TEXT_LAYOUT.names, ("1717662000", "2024-06-06T08:00:00", 2, "late"))
)


@pytest.fixture
def landing(spark, tmp_path):
    write_file(
        tmp_path / "yellow_tripdata_2024-05.parquet",
        [trip(), trip(), trip(vendorid=None)],
    )
    return LandingFolder(spark, str(tmp_path))


def test_unexpected_files_are_listed_but_not_loaded_or_matched_to_a_month(
    landing, tmp_path
):
    write_file(tmp_path / "yellow_tripdata_2024-06.parquet.tmp", [trip()])
    write_file(tmp_path / "old [copy]" / "yellow_tripdata_2024-07.parquet", [trip()])
    (tmp_path / "yellow_tripdata_2024-08.parquet").touch()
    (tmp_path / "notes.txt").write_text("not Parquet")

    assert landing.listing().count() == 5
    assert [df.count() for df in landing.layouts()] == [4]
    plan_df = extract_plan(
        landing.listing(), date(2024, 5, 20), run_date=date(2024, 8, 3)
    ).orderBy("file_month")
    assert [row.action for row in plan_df.collect()] == [
        "skip",
        "fetch",
        "fetch",
        "skip",
    ]


def test_initial_load_merges_schemas_of_all_files(warehouse, landing, tmp_path):
    write_file(tmp_path / "yellow_tripdata_2024-06.parquet", [TEXT_ROW], TEXT_LAYOUT)
    load_raw(warehouse, landing.layouts(), at("2024-07-01 00:00:00.9"))
    stored_df = warehouse.raw.read().filter("note IS NOT NULL")
    assert to_multiset(
        stored_df, "vendorid", PICKUP, DROPOFF, "fare_amount", LOAD_TIMESTAMP
    ) == {(2, at("2024-06-06 08:00"), at("2024-06-06 08:20"), None, FIRST_LOAD): 1}
    assert [
        field.name for field in warehouse.raw.schema if "comment" not in field.metadata
    ] == ["note", LOAD_TIMESTAMP]


@pytest.mark.parametrize("evolve", [False, True])
def test_new_columns_are_added_only_with_schema_evolution(
    warehouse, landing, tmp_path, evolve
):
    load_raw(warehouse, landing.layouts(), FIRST_LOAD)
    write_file(tmp_path / "yellow_tripdata_2024-06.parquet", [TEXT_ROW], TEXT_LAYOUT)
    load_raw(warehouse, landing.layouts(), SECOND_LOAD, evolve=evolve)
    assert ("note" in warehouse.raw.schema.names) == evolve
    assert warehouse.raw.read().filter("vendorid = 2").count() == 1


def test_reload_inserts_only_rows_with_null_keys(warehouse, landing):
    for _ in range(2):
        load_raw(warehouse, landing.layouts(), FIRST_LOAD)
    assert values(warehouse.raw.read(), "vendorid") == [None, None, 1, 1]


def test_incremental_read_skips_files_from_older_loads(spark, warehouse, landing):
    import_raw(warehouse, raw_frame(spark, [trip("2024-01-01")]))
    (older_file,) = warehouse.raw.read().inputFiles()
    load_raw(warehouse, landing.layouts(), SECOND_LOAD)
    with open(older_file.removeprefix("file://"), "wb") as corrupt_file:
        corrupt_file.write(b"made-up damage")
    assert (
        values(read_raw(warehouse, after=FIRST_LOAD), LOAD_TIMESTAMP)
        == [SECOND_LOAD] * 3
    )
    assert read_raw(warehouse, after=SECOND_LOAD).isEmpty()


@pytest.mark.parametrize("stop", [None, "write", "drop_partitions"])
def test_compaction_preserves_trips_and_counts_each_duplicate_once(
    spark, warehouse, stop
):
    rows = [
        trip(stamp=THIRD_LOAD),
        trip(stamp=SECOND_LOAD, extra=-0.0),
        trip(None),
        trip(None),
        trip(fare_amount=-1.0),
    ]
    import_raw(warehouse, raw_frame(spark, rows))
    if stop:
        with stopped_at(Table, stop, after=stop == "write"):
            compact_raw(warehouse)
    expected = {(SECOND_LOAD, 2): 1, (FIRST_LOAD, 2): 1, (FIRST_LOAD, 1): 1}
    for _ in range(2):
        compact_raw(warehouse)
        assert to_multiset(warehouse.raw.read(), LOAD_TIMESTAMP, "copies") == expected
