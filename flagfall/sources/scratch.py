"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from flagfall.sources.files import FileSystemClient

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def unique_suffix() -> str:
    """Return 12 random hex characters that are safe in directory and table names."""
    return uuid.uuid4().hex[:12]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flagfall-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/flagfall/{prefix}-{unique_suffix()}"


@contextmanager
def _cleanup_on_exit(spark: SparkSession, path: str) -> Iterator[str]:
    try:
        yield path
    finally:
        FileSystemClient(spark).remove_own(path)


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager that yields a new scratch path and deletes it on exit."""
    return _cleanup_on_exit(spark, new_scratch_path(spark, prefix))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(
        FileSystemClient.literal(path)
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also gives the optimizer
    accurate size statistics, so a later join broadcasts the result only if it is small and shuffles otherwise.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, prefix))


@contextmanager
def materialized(df: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit. The result is only valid inside the block."""
    with temporary_folder(df.sparkSession, prefix) as path:
        yield _write_and_read_back(df, path)


@contextmanager
def work_table(df: DataFrame, run_dir: str) -> Iterator[DataFrame]:
    """Like :func:`materialized`, but write under ``run_dir`` so a retry can clean up after a killed attempt."""
    with _cleanup_on_exit(df.sparkSession, f"{run_dir}/_work") as path:
        FileSystemClient(df.sparkSession).remove_own(path)
        yield _write_and_read_back(df, path)


class IterativeMaterializer:
    """Materialize each iteration's result, then delete the previous one, which must no longer be read."""

    def __init__(self, prefix: str):
        self._purpose, self._folder = prefix, None

    def __call__(self, df: DataFrame) -> DataFrame:
        previous_path, self._folder = self._folder, new_scratch_path(
            df.sparkSession, self._purpose
        )
        materialized_df = _write_and_read_back(df, self._folder)
        if previous_path:
            FileSystemClient(df.sparkSession).remove_own(previous_path)
        return materialized_df
