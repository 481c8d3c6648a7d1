"""Partitioned writes must not buffer a task's rows in memory, even with Spark's default configuration."""

import json
from concurrent.futures import ThreadPoolExecutor
from subprocess import run
from sys import executable
from threading import Event

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from flagfall.registry import get_registered_queries
from flagfall.session import MAX_FILE_WRITERS_SETTING
from flagfall.sources.partitioned import write_partitioned
from tests.rows import RAW_ARROW_SCHEMA, trip, write_file

WRITE_QUERIES = [
    "rejected_trips_quarantine",
    "staging_full_build",
    "failed_test_quarantine",
    "trip_star_schema",
    "month_backfill",
]

DEFAULT_SESSION_BUILD_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from flagfall.plans.queries import staging_full_build

settings = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.dir": f"{sys.argv[1]}/shared",
    "spark.sql.warehouse.dir": f"{sys.argv[1]}/catalog",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.dir": sys.argv[1],
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}
with SparkSession.builder.master("local[1]").config(map=settings).getOrCreate() as spark:
    staging_full_build(spark, sys.argv[1])
"""


@pytest.fixture
def plain_spark(spark, configure):
    configure({MAX_FILE_WRITERS_SETTING: "0"})
    spark.conf.unset(MAX_FILE_WRITERS_SETTING)
    return spark


@pytest.fixture
def limits(monkeypatch):
    """Record the concurrent file writer limit in effect for each partitioned write in the test."""
    recorded_limits = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        recorded_limits.append(int(writer._spark.conf.get(MAX_FILE_WRITERS_SETTING)))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    return recorded_limits


def test_task_writes_multiple_months_without_buffering_rows(tmp_path, pytestconfig):
    rows = [trip(f"2024-{n % 12 + 1:02d}-06 08:00") for n in range(600)]
    write_file(tmp_path / "raw_trips.parquet", rows, RAW_ARROW_SCHEMA)
    run(
        [executable, "-c", DEFAULT_SESSION_BUILD_SCRIPT, tmp_path],
        cwd=pytestconfig.rootpath,
        check=True,
        timeout=300,
    )
    events = map(json.loads, next(tmp_path.glob("local-*")).read_text().splitlines())
    task_metrics = [
        event["Task Metrics"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    assert sum(
        task["Output Metrics"]["Records Written"] for task in task_metrics
    ) == len(rows)
    assert {
        (task["Peak Execution Memory"], task["Peak On Heap Execution Memory"])
        for task in task_metrics
    } == {(0, 0)}


@pytest.mark.parametrize("name", WRITE_QUERIES)
def test_all_job_writes_use_concurrent_writers_instead_of_sorting(
    plain_spark, limits, awkward_tables, name
):
    get_registered_queries()[name](plain_spark, awkward_tables)
    assert set(limits) == {32}
    assert plain_spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None


def test_respects_session_writer_limit_without_losing_rows(
    spark, configure, limits, tmp_path
):
    configure({MAX_FILE_WRITERS_SETTING: "2"})
    df = spark.range(50, numPartitions=1).selectExpr(
        "id", "cast(nullif(id % 5, 0) as int) as part"
    )
    write_partitioned(df, output_path := str(tmp_path / "rows"), "part")
    assert (limits, spark.conf.get(MAX_FILE_WRITERS_SETTING)) == ([2], "2")
    assert spark.read.parquet(output_path).orderBy("id").collect() == df.collect()


def test_failed_write_restores_session_config(plain_spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_partitioned(
            plain_spark.range(1).selectExpr("id", "id as part"), str(tmp_path), "part"
        )
    assert plain_spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None


def test_writer_limit_stays_set_until_last_concurrent_write_finishes(
    plain_spark, monkeypatch
):
    df = plain_spark.range(1).selectExpr("id", "id as part")
    recorded_limits = []
    first_started, second_started = Event(), Event()

    def fake_parquet(_writer, path):
        if path == "first":
            first_started.set()
            assert second_started.wait(60)
        else:
            second_started.set()
            first_future.result(60)
            recorded_limits.append(plain_spark.conf.get(MAX_FILE_WRITERS_SETTING))

    monkeypatch.setattr(DataFrameWriter, "parquet", fake_parquet)
    with ThreadPoolExecutor(1) as pool:
        first_future = pool.submit(write_partitioned, df, "first", "part")
        assert first_started.wait(60)
        write_partitioned(df, "second", "part")
    assert (recorded_limits, plain_spark.conf.get(MAX_FILE_WRITERS_SETTING, None)) == (
        ["32"],
        None,
    )
