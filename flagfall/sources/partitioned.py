"""Partitioned writes whose memory usage does not grow with the number of rows per task.

By default Spark first sorts each task's rows by the partition columns, using about ten times the size of the source
Parquet. A task that writes only a few months, loads or file names can keep one writer open per partition instead.
If a task spans too many partitions, the rows are first rebalanced into tasks whose size is independent of the input size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, size, spark_partition_id, xxhash64

from flagfall.session import MAX_FILE_WRITERS_SETTING, RECOMMENDED_SETTINGS

# Each open file buffers one row group.
ROW_GROUP_BYTES = 16 << 20

_lock = Lock()
_active_write_sessions: list[SparkSession] = []
_overridden_sessions: list[SparkSession] = []


@contextmanager
def _allow_concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers until the last active write ends, unless the session already sets a limit."""
    with _lock:
        if spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None:
            spark.conf.set(
                MAX_FILE_WRITERS_SETTING, RECOMMENDED_SETTINGS[MAX_FILE_WRITERS_SETTING]
            )
            _overridden_sessions.append(spark)
        _active_write_sessions.append(spark)
    try:
        yield
    finally:
        with _lock:
            _active_write_sessions.remove(spark)
            while _overridden_sessions and not _active_write_sessions:
                _overridden_sessions.pop().conf.unset(MAX_FILE_WRITERS_SETTING)


def exceeds_writer_limit(rows: DataFrame, *partition_columns: str) -> bool:
    """Return whether any task would reach the concurrent writer limit and fall back to sorting.

    This scans the partition columns once and shuffles one row per task.
    """
    max_writers = int(
        rows.sparkSession.conf.get(
            MAX_FILE_WRITERS_SETTING, RECOMMENDED_SETTINGS[MAX_FILE_WRITERS_SETTING]
        )
    )
    task_partitions = rows.select(
        spark_partition_id().alias("task"), xxhash64(*partition_columns).alias("folder")
    )
    partition_counts = task_partitions.groupBy("task").agg(
        size(collect_set("folder")).alias("folders")
    )
    # Spark falls back to sorting as soon as the limit is reached, hence >= rather than >.
    return not partition_counts.filter(col("folders") >= max_writers).isEmpty()


def rebalance_if_needed(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance by ``partition_columns``, splitting skewed partitions, if any task would reach the writer limit."""
    return (
        rows.hint("rebalance", *partition_columns)
        if exceeds_writer_limit(rows, *partition_columns)
        else rows
    )


def write_partitioned(rows: DataFrame, folder: str, *partition_columns: str) -> None:
    """Write ``rows`` as Parquet to a new ``folder``, partitioned by ``partition_columns``.

    A task that reaches the concurrent writer limit sorts its remaining rows, spilling to disk if necessary.
    Call :func:`rebalance_if_needed` first unless the rows were just shuffled by ``partition_columns``.
    """
    with _allow_concurrent_file_writers(rows.sparkSession):
        rows.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
            *partition_columns
        ).parquet(folder)
