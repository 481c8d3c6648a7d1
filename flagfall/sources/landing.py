"""The landing folder: monthly Parquet files whose schema drifts between deliveries.

A monthly file is either a single Parquet file or a directory of part files, as Spark writes for large outputs.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    sha2,
    when,
    year,
)

from flagfall.schema import FILE_NAME
from flagfall.session import run_concurrently
from flagfall.sources.files import FileSystemClient
from flagfall.sources.literals import literal_table
from flagfall.sources.partitioned import rebalance_if_needed, write_partitioned
from flagfall.sources.scratch import unique_suffix

# Monthly files are published as yellow_tripdata_YYYY-MM.parquet.
FILE_PREFIX = "yellow_tripdata_"
FILE_SUFFIX = ".parquet"
_MONTHLY_NAME = (
    f"{FILE_PREFIX}((?!0000)[0-9]{{4}}-(?:0[1-9]|1[0-2])){re.escape(FILE_SUFFIX)}"
)


def monthly_file_name(month: Column) -> Column:
    """Build the published file name for a month."""
    return format_string(
        f"{FILE_PREFIX}%04d-%02d{FILE_SUFFIX}", year(month), F.month(month)
    )


def file_month(file_name: Column | str) -> Column:
    """Parse a monthly file name into the first day of its month, or null if the name does not match."""
    return concat(
        regexp_extract(file_name, rf"\A{_MONTHLY_NAME}\z", 1), lit("-01")
    ).try_cast("date")


def file_names(landed: DataFrame) -> list[str]:
    """Return the sorted, distinct source file names of the landed rows."""
    return sorted(name for (name,) in landed.select(FILE_NAME).distinct().collect())


class LandedFile(NamedTuple):
    """Metadata of a landed file. ``file_name`` is its path relative to the landing folder."""

    file_name: str
    size_bytes: int
    last_modified: datetime

    @property
    def issue(self) -> str:
        """A fingerprint that distinguishes this version of the file from others with the same name."""
        return f"{self.file_name} {self.size_bytes} {self.last_modified.isoformat()}"


class LandingFolder:
    """A directory of files pending ingestion. Only their names and schemas are held in memory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = FileSystemClient(spark)
        self.path = self._files.absolute(path)

    def listing(self) -> DataFrame:
        """List all files, including unexpected ones, with ``file_name``, ``size_bytes`` and ``last_modified``."""
        schema = f"{FILE_NAME} string, size_bytes bigint, last_modified timestamp_ntz"
        return literal_table(self.spark, list(self._walk(self.path)), schema)

    def files(self) -> list[LandedFile]:
        """List the Parquet files, skipping zero-byte files and incomplete uploads (``.tmp``)."""
        return [
            f
            for f in self._walk(self.path)
            if f.file_name.lower().endswith(FILE_SUFFIX) and f.size_bytes > 0
        ]

    def layouts(self, files: Sequence[LandedFile] | None = None) -> list[DataFrame]:
        """Read the given files (all by default) into one DataFrame per distinct schema.

        A single scan cannot read files with conflicting column types, and would drop columns
        that only some files have.
        """
        paths = [
            FileSystemClient.literal(f"{self.path}/{file.file_name}")
            for file in (self.files() if files is None else files)
        ]
        dfs = run_concurrently(
            self.spark, *[partial(self.spark.read.parquet, path) for path in paths]
        )
        paths_by_schema = defaultdict(list)
        for path, df in zip(paths, dfs):
            paths_by_schema[df.schema].append(path)
        return [
            self.spark.read.schema(schema).parquet(*schema_paths)
            for schema, schema_paths in paths_by_schema.items()
        ]

    def deliver(self, *dfs: DataFrame) -> None:
        """Write each DataFrame as one monthly file per ``file_name`` value. That column is not stored.

        Files become visible only once complete. On a name collision the file goes to a subdirectory, so nothing is
        overwritten. Files that do not match the monthly pattern also go there, under a filesystem-safe hashed name.
        """
        for upload_id in run_concurrently(
            self.spark, *[partial(self._upload, df) for df in dfs]
        ):
            for entry in self._files.children(f"{self.path}/_{upload_id}"):
                name = entry.name.removeprefix(f"{FILE_NAME}=")
                target = f"{self.path}/{name}"
                if not re.fullmatch(_MONTHLY_NAME, name) or self._files.exists(target):
                    target = f"{self.path}/{upload_id}/file-{name}{FILE_SUFFIX}"
                self._files.move(entry.path, target)

    def _upload(self, df: DataFrame) -> str:
        """Write ``df`` to an underscore-prefixed directory, which readers ignore, and return the upload ID."""
        upload_id = f"upload-{unique_suffix()}"
        is_monthly = col(FILE_NAME).rlike(rf"\A{_MONTHLY_NAME}\z")
        safe_name = when(is_monthly, col(FILE_NAME)).otherwise(sha2(FILE_NAME, 256))
        output_df = rebalance_if_needed(df.withColumn(FILE_NAME, safe_name), FILE_NAME)
        write_partitioned(output_df, f"{self.path}/_{upload_id}", FILE_NAME)
        return upload_id

    def _walk(self, directory: str) -> Iterator[LandedFile]:
        for entry in self._files.children(directory):
            if entry.is_folder and FILE_SUFFIX not in entry.name.lower():
                yield from self._walk(entry.path)
            else:
                relative_path = entry.path.removeprefix(f"{self.path}/")
                yield LandedFile(
                    relative_path,
                    self._files.size(entry.path),
                    self._files.modified(entry.path),
                )
