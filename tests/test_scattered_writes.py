"""When a task's output partitions exceed the file writer limit, its rows must be rebalanced, not sorted locally."""

from collections import Counter
from datetime import datetime
from pathlib import Path
from shutil import copytree, ignore_patterns
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from flagfall.session import MAX_FILE_WRITERS_SETTING
from flagfall.sources.landing import LandingFolder
from flagfall.sources.partitioned import exceeds_writer_limit, rebalance_if_needed
from tests.rows import RAW_ARROW_SCHEMA, trip, write_file

NUM_PARTITIONS = 10
# Each trip has a distinct month and load timestamp.
TRIPS = [
    trip(datetime(2024, month, 6), stamp=datetime(2024, month + 1, 1))
    for month in range(1, NUM_PARTITIONS + 1)
]


@pytest.fixture(scope="module")
def scattered_tables(awkward_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("scattered")
    copytree(
        awkward_tables,
        data_dir,
        ignore=ignore_patterns("raw_*", "landed_*"),
        dirs_exist_ok=True,
    )
    write_file(data_dir / "raw_trips.parquet", TRIPS, RAW_ARROW_SCHEMA)
    for table in ("landed_trips", "landed_legacy"):
        write_file(
            data_dir / f"{table}.parquet",
            [trip("2023-11-06", file_name="late", cbd_congestion_fee=0.0)],
            None,
        )
    return str(data_dir)


@pytest.fixture
def folders_by_task(configure, monkeypatch):
    """Count output directories per task. AQE coalescing is disabled so small shuffle partitions act like large ones."""
    configure(
        {
            MAX_FILE_WRITERS_SETTING: str(NUM_PARTITIONS),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    dir_counts = Counter()
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        original_parquet(writer, path)
        # A task uses the same file name in every partition directory.
        dir_counts.update(
            [file.name for file in Path(urlparse(path).path).rglob("part-*")]
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return dir_counts


@pytest.mark.parametrize(("folders", "expected"), [(0, False), (31, False), (32, True)])
def test_writer_limit_check_triggers_at_limit_and_counts_null_partition(
    spark, folders, expected
):
    assert (
        exceeds_writer_limit(
            spark.range(folders, numPartitions=1).selectExpr("nullif(id, 0) as part"),
            "part",
        )
        is expected
    )


def test_sorted_input_with_many_partition_values_is_not_rebalanced(spark):
    df = spark.range(120, numPartitions=6)
    assert rebalance_if_needed(df, "id") is df


def test_landing_many_files_distributes_writes_across_tasks(
    spark, folders_by_task, tmp_path
):
    df = spark.range(NUM_PARTITIONS, numPartitions=1).selectExpr(
        "id", "string(id) as file_name"
    )
    LandingFolder(spark, str(tmp_path)).deliver(df)
    assert folders_by_task.total() == NUM_PARTITIONS
    assert max(folders_by_task.values()) < NUM_PARTITIONS
