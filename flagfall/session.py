"""Spark session configuration and a helper for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# These settings only affect performance and memory usage, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes only a few months, so it can use concurrent writers instead of sorting its rows first.
    MAX_FILE_WRITERS_SETTING: "32",
    # A monthly run or a micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("flagfall").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session_with_partition_limit(
    spark: SparkSession, max_partitions: int
) -> SparkSession:
    """Create a session with the same catalog and settings, capping shuffle partitions at ``max_partitions``."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set(
        _SHUFFLE_PARTITIONS,
        min(int(spark.conf.get(_SHUFFLE_PARTITIONS)), max_partitions),
    )
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that straggler tasks do not leave cores idle, and return the results.

    Errors are raised only after all actions have finished, so no write is still in progress when a retry begins.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
