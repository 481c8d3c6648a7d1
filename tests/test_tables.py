from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField

from flagfall.quality.not_null import DataTestError, require_not_null
from flagfall.schema import PICKUP
from flagfall.sources.files import FileSystemClient
from flagfall.sources.run_log import RunLog
from flagfall.sources.scratch import (
    CHECKPOINT_SETTING,
    IterativeMaterializer,
    materialize,
    get_shared_folder,
)
from flagfall.sources.table import NO_MONTH, Partition, Table
from flagfall.sources.warehouse import FINAL, RAW, STAGING, Warehouse, layer_namespace
from tests.comparing import to_multiset, partitions_read, values
from tests.faults import reopen_warehouse, stopped_at
from tests.rows import with_failing_column, raw_frame, trip

MAY, JUNE = "2024-05-06 08:00", "2024-06-06 08:00"


def read_fares(table):
    return values(table.read(), "fare_amount")


def test_overwriting_a_batch_preserves_other_batches(spark, warehouse):
    table = warehouse.raw
    table.write(
        raw_frame(spark, [trip(MAY, fare_amount=1.0), trip(None, fare_amount=2.0)]), "a"
    )
    table.write(raw_frame(spark, [trip(MAY, fare_amount=3.0)]), "b")
    table.write(raw_frame(spark, [trip(MAY, fare_amount=4.0)]), "b")
    assert read_fares(table) == [1.0, 2.0, 4.0]
    assert sorted(table.partitions()) == [
        Partition(0, "a"),
        Partition(202405, "a"),
        Partition(202405, "b"),
    ]


def test_out_of_range_and_null_dates_share_one_partition(spark, warehouse):
    warehouse.raw.write(
        raw_frame(
            spark,
            [trip(f"{year}-05-06") for year in (1970, 2008, 2060, 9999)] + [trip(None)],
        )
    )
    assert [partition.month for partition in warehouse.raw.partitions()] == [NO_MONTH]
    assert warehouse.raw.read().count() == 5


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.raw
    df = raw_frame(spark, [trip(MAY), trip(JUNE)])
    with pytest.raises(Exception, match="made-up fault"):
        table.write(with_failing_column(df))
    assert not table.exists()

    table.write(df)
    for write_fn in (table.write, table.replace):
        with pytest.raises(Exception, match="made-up fault"):
            write_fn(with_failing_column(df))
        assert to_multiset(table.read()) == to_multiset(df)


def test_rows_that_fail_audit_are_not_published(spark, warehouse):
    table = warehouse.raw
    table.write(raw_frame(spark, [trip(fare_amount=1.0)]))
    invalid_df = raw_frame(spark, [trip(fare_amount=None)]).select(
        PICKUP, "fare_amount"
    )
    with pytest.raises(DataTestError):
        table.replace(
            invalid_df, audit=lambda df: require_not_null(df, ["fare_amount"])
        )
    assert read_fares(table) == read_fares(reopen_warehouse(warehouse).raw) == [1.0]


def test_write_not_committed_to_catalog_is_invisible_to_new_sessions(spark, warehouse):
    warehouse.raw.write(raw_frame(spark, [trip(fare_amount=1.0)]), "a")
    with stopped_at(Table, "partitions"):
        warehouse.raw.write(raw_frame(spark, [trip(fare_amount=2.0)]), "b")
    assert (
        read_fares(warehouse.raw)
        == read_fares(reopen_warehouse(warehouse).raw)
        == [1.0]
    )


def test_withdraw_preserves_null_predicate_rows_and_unaffected_partition_files(
    spark, warehouse
):
    table = warehouse.raw
    table.write(
        raw_frame(
            spark,
            [trip(MAY, fare_amount=-1.0), trip(MAY, fare_amount=None), trip(JUNE)],
        )
    )
    files_before = set(table.read().inputFiles())
    table.withdraw(col("fare_amount") < 0)
    assert read_fares(table) == [None, 10.0]
    assert [
        "=202406" in path for path in files_before & set(table.read().inputFiles())
    ] == [True]


def test_replace_drops_months_missing_from_new_data(spark, warehouse):
    table = warehouse.raw
    table.write(
        raw_frame(spark, [trip(MAY, fare_amount=1.0), trip(JUNE, fare_amount=2.0)])
    )
    table.replace(raw_frame(spark, [trip(JUNE, fare_amount=3.0)]), months=[202405])
    assert read_fares(table) == [2.0]
    table.replace(
        raw_frame(spark, [trip(MAY, fare_amount=4.0)]).select(PICKUP, "fare_amount")
    )
    assert (table.schema.names, read_fares(table)) == ([PICKUP, "fare_amount"], [4.0])


@pytest.mark.parametrize(
    ("owner", "step", "when", "expected"),
    [
        (
            FileSystemClient,
            "touch",
            lambda fs, path: path.endswith("_PUBLISHED"),
            [1.0],
        ),
        (Table, "_add", None, [2.0]),
    ],
)
def test_schema_change_is_atomic_when_interrupted(
    spark, warehouse, owner, step, when, expected
):
    warehouse.raw.write(raw_frame(spark, [trip(MAY, fare_amount=1.0)]))
    with stopped_at(owner, step, when=when):
        warehouse.raw.replace(
            raw_frame(spark, [trip(JUNE, fare_amount=2.0)]).select(
                PICKUP, "fare_amount"
            )
        )
    assert (
        read_fares(warehouse.raw)
        == read_fares(reopen_warehouse(warehouse).raw)
        == expected
    )


def test_date_range_read_prunes_month_partitions(spark, warehouse):
    days = [
        "2003-01-01",
        "2024-04-30 23:59:59.999999",
        "2024-05-01",
        "2024-05-02",
        JUNE,
        "2099-01-01",
        None,
    ]
    warehouse.raw.write(
        raw_frame(
            spark, [trip(day, fare_amount=float(n)) for n, day in enumerate(days)]
        )
    )
    expected_by_range = {
        (date(2024, 5, 1), date(2024, 5, 1)): ([2], {202405}),
        (None, date(2024, 4, 30)): ([0, 1], {NO_MONTH, 202404}),
        (date(2024, 5, 2), None): ([3, 4, 5], {NO_MONTH, 202405, 202406}),
    }
    for date_range, expected in expected_by_range.items():
        df = warehouse.raw.between(*date_range)
        assert (
            values(df, "fare_amount"),
            {partition.month for partition in partitions_read(df)},
        ) == expected


def test_batch_compaction_preserves_rows_and_allows_retry_of_last_batch(
    spark, warehouse
):
    table = warehouse.table(STAGING, "ledger", PICKUP)
    for fare, batch_id in enumerate("cba"):
        table.write(raw_frame(spark, [trip(fare_amount=float(fare))]), batch_id)
    table.fold()
    table.write(raw_frame(spark, [trip(fare_amount=2.0)]), "a")
    assert sorted(partition.batch for partition in table.partitions()) == [
        "a",
        "folded",
    ]
    assert (
        read_fares(table)
        == read_fares(reopen_warehouse(warehouse).table(STAGING, "ledger"))
        == [0, 1, 2]
    )


def test_add_columns_skips_existing_names_case_insensitively(spark, warehouse):
    table = warehouse.raw
    table.write(raw_frame(spark, [trip()]))
    original_columns = table.schema.names
    for name in ("tariff_zone", "Tariff_Zone", "FARE_AMOUNT"):
        table.add_columns([StructField(name, LongType())])
    assert table.schema.names == [*original_columns, "tariff_zone"]
    assert values(table.read(), "tariff_zone") == [None]


def test_new_catalog_recovers_current_rows_but_not_deleted_rows(spark, warehouse):
    warehouse.raw.write(
        raw_frame(spark, [trip(MAY, fare_amount=1.0), trip(JUNE, fare_amount=2.0)]),
        "007",
    )
    reopened_table = reopen_warehouse(warehouse).raw
    assert read_fares(reopened_table) == [1.0, 2.0]
    reopened_table.replace(
        raw_frame(spark, [trip(MAY, fare_amount=3.0)]), months=[202405]
    )
    assert (
        read_fares(reopened_table)
        == read_fares(reopen_warehouse(warehouse).raw)
        == [2.0, 3.0]
    )


def test_replaced_files_are_retained_and_listed_as_unused(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "it's a [folder]"), "odd_folder").raw
    table.write(
        raw_frame(spark, [trip(MAY, fare_amount=1.0), trip(JUNE, fare_amount=2.0)])
    )
    assert table.unused_folders() == []
    table.replace(raw_frame(spark, [trip(MAY, fare_amount=3.0)]))
    assert read_fares(table) == [3.0]
    assert values(
        spark.read.parquet(*map(FileSystemClient.literal, table.unused_folders())),
        "fare_amount",
    ) == [1.0, 2.0]


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="has not been built"):
        warehouse.staging.read()


def test_each_layer_has_its_own_namespace(spark, warehouse, tmp_path):
    assert [layer_namespace(layer) for layer in (STAGING, "Final", None)] == [
        "STAGING",
        "FINAL",
        "RAW",
    ]
    assert len({warehouse.namespace(layer) for layer in (RAW, STAGING, FINAL)}) == 3
    warehouse.raw.write(raw_frame(spark, [trip()]))
    warehouse.use(RAW)
    try:
        assert spark.sql("SELECT * FROM trips").count() == 1
    finally:
        spark.catalog.setCurrentDatabase("default")
    with pytest.raises(ValueError, match="another warehouse name"):
        Warehouse(spark, str(tmp_path), warehouse.name).namespace(RAW)


def test_run_log_resumes_only_incomplete_runs(warehouse):
    assert RunLog(warehouse, "job").remember("step", lambda: "first") == "first"
    with RunLog(warehouse, "job") as log:
        assert log.remember("step", lambda: "second") == "first"
    assert RunLog(warehouse, "job").remember("step", lambda: "third") == "third"
    assert RunLog(warehouse, "job").history("step") == ["first", "third"]
    with pytest.raises(ValueError):
        RunLog(warehouse, "job", "../elsewhere")


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    assert values(df, "id") == [0, 1, 2]
    assert all(spark.conf.get(CHECKPOINT_SETTING) in path for path in df.inputFiles())


def test_iterative_materializer_retains_only_latest_iteration(spark):
    materializer = IterativeMaterializer("counting")
    df = spark.range(1)
    for _ in range(3):
        df = materializer(df.selectExpr("id + 1 AS id"))
    assert values(df, "id") == [3]
    assert (
        len(
            FileSystemClient(spark).glob(
                get_shared_folder(spark), "flagfall/counting-*"
            )
        )
        == 1
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(fake_spark)
