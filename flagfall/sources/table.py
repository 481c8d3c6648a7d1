"""An external Parquet table in the session catalog, partitioned by month and batch ID.

Partitioning by month limits a merge to the partitions that can contain its keys. Partitioning by batch makes
writes idempotent: rerunning a batch overwrites only that batch's partitions.

Every write goes to a new directory, and partition locations in the catalog are updated only after it completes.
A failed write therefore changes nothing, running queries keep their input files, and no file is ever deleted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, concat_ws, dayofmonth, lit, substring_index, when
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from flagfall.functions.clock import calendar_date, year_month_key, in_date_range
from flagfall.session import run_concurrently
from flagfall.sources.files import FileSystemClient
from flagfall.sources.partitioned import rebalance_if_needed, write_partitioned

MONTH_COLUMN = "part_month"
BATCH_COLUMN = "part_batch"
# Bad timestamps could create thousands of partitions, so values outside these years share a partition with nulls.
FIRST_YEAR, LAST_YEAR = 2009, 2059
NO_MONTH = 0
# Batch ID for rows that form a full snapshot of the table rather than an incremental load.
CURRENT = "current"

_PARTITION_FIELDS = (
    StructField(MONTH_COLUMN, IntegerType()),
    StructField(BATCH_COLUMN, StringType()),
)
_WRITE_PREFIX = "write-"
# Marker files used to recover partitions in sessions without a persistent metastore.
# _WHOLE marks a full snapshot, which supersedes all earlier writes.
_PUBLISHED = "_PUBLISHED"
_DROPPED = "_DROPPED"
_WHOLE = "_WHOLE"
_COMPACTED = "folded"
# Separates the batch ID from the day of the month in tables partitioned by day.
_DAY_SEPARATOR = "@"


class Partition(NamedTuple):
    """A partition, identified by its month key and ``part_batch`` value."""

    month: int
    label: str

    @classmethod
    def parse(cls, path: str) -> Partition:
        """Parse a partition directory path or a row of ``SHOW PARTITIONS`` output."""
        month, label = re.search(
            f"{MONTH_COLUMN}=([^/]+)/{BATCH_COLUMN}=([^/]+)$", path
        ).groups()
        return cls(int(month), label)

    @property
    def batch(self) -> str:
        return self.label.partition(_DAY_SEPARATOR)[0]

    def clause(self) -> str:
        return f"PARTITION ({MONTH_COLUMN} = {self.month}, {BATCH_COLUMN} = {to_sql_literal(self.label)})"


def month_code(day: date) -> int:
    """Return the YYYYMM month key for a date, such as 202411."""
    return day.year * 100 + day.month


def is_in_batch(batch_id: str) -> Column:
    """Return a predicate matching the rows of ``batch_id``. Requires the batch partition column."""
    return substring_index(BATCH_COLUMN, _DAY_SEPARATOR, 1) == batch_id


def _is_out_of_range(month: int) -> bool:
    return not FIRST_YEAR <= month // 100 <= LAST_YEAR


def rebalance_by_partition(partitioned_df: DataFrame) -> DataFrame:
    """Shuffle by the partition columns, splitting skewed partitions, to produce few, evenly sized files."""
    return partitioned_df.hint("rebalance", MONTH_COLUMN, BATCH_COLUMN)


def to_sql_literal(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def validate_label(label: str) -> str:
    """Check that ``label`` needs no escaping as a directory name or partition value, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", label):
        raise ValueError(f"{label!r} must consist of letters, digits, '_', '.' and '-'")
    return label


@dataclass(frozen=True)
class Table:
    """A persistent table that supports one writer at a time. ``time_column`` determines a row's month partition.

    ``by_day`` also partitions each batch by day, so replacing a row rewrites one day instead of a whole month.
    """

    spark: SparkSession
    name: str
    location: str
    time_column: str | None = None
    by_day: bool = False

    def exists(self) -> bool:
        """Return whether the table exists, registering it if it is in storage but not yet in the catalog."""
        if self.spark.catalog.tableExists(self.name):
            return True
        partition_paths = self._live_folders()
        if partition_paths:
            latest_path = max(partition_paths.values())
            self._register(
                self.spark.read.parquet(FileSystemClient.literal(latest_path)).schema,
                partition_paths,
            )
        return bool(partition_paths)

    def require(self) -> str:
        """Ensure the table is registered in the catalog and return its name for use in SQL."""
        if not self.exists():
            raise FileNotFoundError(
                f"table {self.name} has not been built in {self.location}"
            )
        return self.name

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._register(schema, {})

    @property
    def schema(self) -> StructType:
        return self.read().schema

    def add_columns(self, fields: Iterable[StructField]) -> None:
        """Add missing columns (case-insensitive) without rewriting files. Existing rows read them as null."""
        existing_names = {name.lower() for name in self.schema.names}
        missing = StructType(
            [field for field in fields if field.name.lower() not in existing_names]
        )
        if missing.fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({missing.toNullable().toDDL()})"
            )

    def partitions(self) -> list[Partition]:
        """List partitions from catalog metadata, or return an empty list if the table does not exist."""
        rows = (
            self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            if self.exists()
            else []
        )
        return [Partition.parse(row.partition) for row in rows]

    def scan(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table with its partition columns, optionally pruned to ``partitions``."""
        df = self.spark.table(self.require())
        if partitions is None:
            # Any partition filter makes the optimizer sum the file sizes, so it can broadcast a small table.
            return df.filter(col(MONTH_COLUMN).isNotNull())
        months = {month for month, _ in partitions}
        partition_keys = [f"{month}/{label}" for month, label in partitions]
        return df.filter(
            col(MONTH_COLUMN).isin(*months)
            & concat_ws("/", MONTH_COLUMN, BATCH_COLUMN).isin(partition_keys)
        )

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the table without its partition columns, optionally pruned to the given month keys."""
        df = self.scan()
        return (
            df if months is None else df.filter(col(MONTH_COLUMN).isin(*months))
        ).drop(MONTH_COLUMN, BATCH_COLUMN)

    def between(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read the rows in an inclusive date range, scanning only the month partitions that can contain them."""
        start_date = start_date or date.min
        end_date = end_date or date.max
        month_bounds = month_code(start_date), month_code(end_date)
        month_filter = col(MONTH_COLUMN).between(*month_bounds)
        if any(map(_is_out_of_range, month_bounds)):
            month_filter |= col(MONTH_COLUMN) == NO_MONTH
        return (
            self.scan()
            .filter(
                month_filter & in_date_range(self.time_column, start_date, end_date)
            )
            .drop(MONTH_COLUMN, BATCH_COLUMN)
        )

    def summaries(
        self, cache_name: str, summarize: Callable[[DataFrame], DataFrame]
    ) -> list[dict[str, Any]]:
        """Return one JSON-serializable summary per partition. ``summarize`` must group by the partition columns.

        Partition data is immutable, so results are cached under ``cache_name`` and only new directories are scanned.
        """
        active_paths = self._folders_in_use()
        cache_files = self._files.glob(self.location, f"_summaries/{cache_name}-*.json")
        cache = (
            json.loads(self._files.read_text(cache_files[-1])) if cache_files else {}
        )
        if uncached := {
            Partition.parse(path): path for path in active_paths - cache.keys()
        }:
            for row in summarize(self.scan(uncached)).collect():
                cache[uncached[row[MONTH_COLUMN], row[BATCH_COLUMN]]] = row.asDict()
            cache_json = json.dumps({path: cache[path] for path in active_paths})
            self._files.write_text(
                f"{self.location}/_summaries/{cache_name}-{len(cache_files):08d}.json",
                cache_json,
            )
        return [cache[path] for path in active_paths]

    def per_month(self, df: DataFrame) -> GroupedData:
        """Group ``df`` by month partition key, which yields at most a few hundred groups."""
        return df.groupBy(self._month.alias(MONTH_COLUMN))

    def rows_per_month(self, df: DataFrame) -> dict[int, int]:
        return dict(self.per_month(df).count().collect())

    def in_months(self, months: Collection[int]) -> Column:
        """Return a predicate matching rows whose month key is in ``months``. It never evaluates to null."""
        return self._month.isin(*months)

    def place(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Add the month and batch partition columns to ``df``."""
        label = lit(validate_label(batch_id))
        if self.by_day:
            label = concat_ws(
                _DAY_SEPARATOR, label, dayofmonth(calendar_date(self.time_column))
            )
        return df.withColumns({MONTH_COLUMN: self._month, BATCH_COLUMN: label})

    def overwrite_partitions(
        self, partitioned_df: DataFrame, *, meanwhile: Callable[[], None] | None = None
    ) -> set[Partition]:
        """Overwrite only the partitions present in ``partitioned_df`` and return them, creating the table if needed.

        ``meanwhile`` runs concurrently with the write and must succeed before the files are published.
        """
        schema = (
            self.schema
            if self.exists()
            else partitioned_df.drop(MONTH_COLUMN, BATCH_COLUMN).schema
        )
        write_files = partial(self._store, partitioned_df, schema)
        return self._publish(
            (
                run_concurrently(self.spark, write_files, meanwhile)[0]
                if meanwhile
                else write_files()
            ),
            schema,
        )

    def rewrite(
        self,
        stale_partitions: Collection[Partition],
        partitioned_df: DataFrame,
        *,
        meanwhile: Callable[[], None] | None = None,
    ) -> set[Partition]:
        """Run :meth:`overwrite_partitions`, then drop any ``stale_partitions`` that were not overwritten."""
        written_partitions = self.overwrite_partitions(
            partitioned_df, meanwhile=meanwhile
        )
        self.drop_partitions(set(stale_partitions) - written_partitions)
        return written_partitions

    def write(
        self, df: DataFrame, batch_id: str = CURRENT, *, clustered: bool = False
    ) -> set[Partition]:
        """Write ``df`` under ``batch_id``, overwriting that batch's matching partitions.

        Rows go through :func:`rebalance_by_partition` first. Set ``clustered`` to skip that shuffle when each task
        already holds about one month, as when reading a monthly file or a stored table. A narrow scan verifies this.
        """
        return self.overwrite_partitions(self._arranged(df, batch_id, clustered))

    def replace(
        self,
        df: DataFrame,
        months: Collection[int] | None = None,
        *,
        clustered: bool = False,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the table's data and schema with ``df``, or only the data for ``months``, which may be in any year.

        ``audit`` receives the written rows before they are published and can raise to keep the existing data.
        Other batches are dropped after the new rows are published; rerun if interrupted between those steps.
        """
        keep_schema = self.exists() and (
            months is not None or self.read().dtypes == df.dtypes
        )
        schema, stale_partitions = self.schema if keep_schema else df.schema, set(
            self.partitions()
        )
        if months is None:
            partitioned_df = self._arranged(df, CURRENT, clustered)
        else:
            in_target_months = (
                year_month_key(self.time_column).isin(*months).eqNullSafe(True)
            )
            partitioned_df = self._arranged(
                df.filter(in_target_months), CURRENT, clustered
            )
            month_keys = {
                NO_MONTH if _is_out_of_range(month) else month for month in months
            }
            stale_partitions = {
                partition
                for partition in stale_partitions
                if partition.month in month_keys
            }
            if fallback_partitions := [
                partition
                for partition in stale_partitions
                if partition.month == NO_MONTH
            ]:
                partitioned_df = partitioned_df.unionByName(
                    self.scan(fallback_partitions).filter(~in_target_months)
                )
        write_dir = self._store(partitioned_df, schema)
        if audit:
            audit(
                self.spark.read.schema(schema).parquet(
                    FileSystemClient.literal(write_dir)
                )
            )
        if keep_schema:
            self.drop_partitions(stale_partitions - self._publish(write_dir, schema))
            if months is None:
                self._files.touch(f"{write_dir}/{_WHOLE}")
        else:
            self._swap_in(write_dir, schema)

    def amend(self, batch_id: str, months: Collection[int], df: DataFrame) -> None:
        """Overwrite ``months`` with ``df``, derived from their current contents, exactly once per ``batch_id``.

        The output is written and marked with the batch ID before it is published. A retry of the latest batch
        republishes that output, which avoids double counting in aggregates that may already include the batch.
        """
        schema = self.schema if self.exists() else df.schema
        write_dir = self._folder(self._last_write())
        batch_marker = f"_BATCH-{validate_label(batch_id)}"
        if not self._files.exists(f"{write_dir}/{batch_marker}"):
            write_dir = self._store(
                rebalance_by_partition(self.place(df, CURRENT)), schema
            )
            self._files.write_text(
                f"{write_dir}/{batch_marker}", json.dumps(list(months))
            )
        replaced_months = json.loads(
            self._files.read_text(f"{write_dir}/{batch_marker}")
        )
        stale_partitions = {
            partition
            for partition in self.partitions()
            if partition.month in replaced_months
        }
        self.drop_partitions(stale_partitions - self._publish(write_dir, schema))

    def fold(self) -> None:
        """Compact all batches into one, except the latest, which may still be retried."""
        if partition_paths := self._live_folders():
            latest_write_dir = max(partition_paths.values()).rsplit("/", 2)[0]
            latest_labels = {
                partition.label
                for partition, path in partition_paths.items()
                if path.startswith(latest_write_dir)
            }
            label = when(
                col(BATCH_COLUMN).isin(*latest_labels), col(BATCH_COLUMN)
            ).otherwise(_COMPACTED)
            self._swap_in(
                self._store(
                    rebalance_by_partition(self.scan().withColumn(BATCH_COLUMN, label)),
                    self.schema,
                ),
                self.schema,
            )

    def partitions_with(
        self, condition: Column, partitions: Collection[Partition] | None = None
    ) -> list[Partition]:
        """Return the partitions containing at least one row that matches ``condition``."""
        return [
            Partition(*row)
            for row in self.scan(partitions)
            .filter(condition)
            .select(MONTH_COLUMN, BATCH_COLUMN)
            .distinct()
            .collect()
        ]

    def withdraw(
        self, condition: Column, partitions: Collection[Partition] | None = None
    ) -> None:
        """Delete the rows that match ``condition``, rewriting only the affected partitions."""
        if self.exists() and (affected := self.partitions_with(condition, partitions)):
            self.rewrite(
                affected, self.scan(affected).filter(~condition.eqNullSafe(True))
            )

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop the partitions and write tombstone markers so that later sessions do not recover them."""
        if partitions:
            for partition, path in self._live_folders().items():
                if partition in partitions:
                    self._files.touch(f"{path}/{_DROPPED}")
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(p.clause() for p in partitions)}"
            )

    def drop(self) -> None:
        """Drop the table from the catalog if it exists."""
        if self.exists():
            self.drop_partitions(self.partitions())
            self.spark.sql(f"DROP TABLE {self.name}")

    def unused_folders(self) -> list[str]:
        """List replaced and dropped partition directories. A retention job may delete them while no writer is active."""
        active_paths = self._folders_in_use()
        all_paths = self._files.glob(
            self.location, f"{_WRITE_PREFIX}*/{MONTH_COLUMN}=*/{BATCH_COLUMN}=*"
        )
        return [
            path
            for path in all_paths
            if path.removeprefix(f"{self.location}/") not in active_paths
        ]

    @cached_property
    def _files(self) -> FileSystemClient:
        return FileSystemClient(self.spark)

    @cached_property
    def _month(self) -> Column:
        if self.time_column is None:
            return lit(NO_MONTH)
        month_key = year_month_key(self.time_column)
        return when(
            month_key.between(FIRST_YEAR * 100, LAST_YEAR * 100 + 12), month_key
        ).otherwise(NO_MONTH)

    def _arranged(self, df: DataFrame, batch_id: str, clustered: bool) -> DataFrame:
        partitioned_df = self.place(df, batch_id)
        if not self.time_column:
            return partitioned_df
        return (
            rebalance_if_needed(partitioned_df, MONTH_COLUMN, BATCH_COLUMN)
            if clustered
            else rebalance_by_partition(partitioned_df)
        )

    def _store(self, partitioned_df: DataFrame, schema: StructType) -> str:
        """Write the rows to a new, unpublished directory and return its path."""
        write_dir = self._folder(self._last_write() + 1)
        write_partitioned(
            partitioned_df.to(StructType([*schema, *_PARTITION_FIELDS])),
            write_dir,
            MONTH_COLUMN,
            BATCH_COLUMN,
        )
        return write_dir

    def _publish(self, write_dir: str, schema: StructType) -> set[Partition]:
        self.create(schema)
        partition_paths = self._folders_in(write_dir)
        self._point_at(partition_paths)
        self._files.touch(f"{write_dir}/{_PUBLISHED}")
        return set(partition_paths)

    def _swap_in(self, write_dir: str, schema: StructType) -> None:
        """Replace the whole table with ``write_dir``. Until it is published, :meth:`exists` recovers the old version."""
        self._files.touch(f"{write_dir}/{_WHOLE}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self._files.touch(f"{write_dir}/{_PUBLISHED}")
        self._register(schema, self._folders_in(write_dir))

    def _register(
        self, schema: StructType, partition_paths: Mapping[Partition, str]
    ) -> None:
        columns_ddl = StructType([*schema, *_PARTITION_FIELDS]).toNullable().toDDL()
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns_ddl}) USING parquet "
            f"PARTITIONED BY ({MONTH_COLUMN}, {BATCH_COLUMN}) LOCATION {to_sql_literal(self.location)}"
        )
        try:
            self._add(partition_paths)
        except Exception:
            self.spark.sql(f"DROP TABLE {self.name}")
            raise

    def _add(self, partition_paths: Mapping[Partition, str]) -> None:
        if clauses := [
            f"{partition.clause()} LOCATION {to_sql_literal(path)}"
            for partition, path in partition_paths.items()
        ]:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(clauses)}")

    def _point_at(self, partition_paths: Mapping[Partition, str]) -> None:
        existing = set(self.partitions())
        self._add(
            {
                partition: path
                for partition, path in partition_paths.items()
                if partition not in existing
            }
        )
        for partition in existing & partition_paths.keys():
            self.spark.sql(
                f"ALTER TABLE {self.name} {partition.clause()} SET LOCATION {to_sql_literal(partition_paths[partition])}"
            )

    def _last_write(self) -> int:
        write_dirs = self._files.glob(self.location, f"{_WRITE_PREFIX}*")
        return max(
            (int(path.rpartition(_WRITE_PREFIX)[2]) for path in write_dirs), default=0
        )

    def _folder(self, write_id: int) -> str:
        return f"{self.location}/{_WRITE_PREFIX}{write_id:08d}"

    def _writes_marked(self, marker: str) -> list[str]:
        return [
            path.removesuffix(f"/{marker}")
            for path in self._files.glob(self.location, f"{_WRITE_PREFIX}*/{marker}")
        ]

    def _folders_in_use(self) -> set[str]:
        """Return the partition directories referenced by the catalog, relative to the table location."""
        return {"/".join(path.split("/")[-4:-1]) for path in self.scan().inputFiles()}

    def _folders_in(self, write_dir: str) -> dict[Partition, str]:
        return {
            Partition.parse(path): path
            for path in self._files.glob(
                write_dir, f"{MONTH_COLUMN}=*/{BATCH_COLUMN}=*"
            )
        }

    def _live_folders(self) -> dict[Partition, str]:
        """Map each partition to its most recently published directory, excluding partitions dropped since."""
        published_dirs = self._writes_marked(_PUBLISHED)
        latest_snapshot_dir = max(
            set(published_dirs).intersection(self._writes_marked(_WHOLE)), default=""
        )
        partition_paths: dict[Partition, str] = {}
        for write_dir in (
            write_dir
            for write_dir in published_dirs
            if write_dir >= latest_snapshot_dir
        ):
            partition_paths |= self._folders_in(write_dir)
            for marker in self._files.glob(
                write_dir, f"{MONTH_COLUMN}=*/{BATCH_COLUMN}=*/{_DROPPED}"
            ):
                del partition_paths[
                    Partition.parse(marker.removesuffix(f"/{_DROPPED}"))
                ]
        return partition_paths
