"""Input for the built-in queries: a directory of trip tables, each a Parquet file or directory."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from flagfall.operators.alignment import union_aligned
from flagfall.operators.cleaning import conform_to_raw_schema, valid_trips
from flagfall.schema import FILE_NAME, TRIP_SCHEMA
from flagfall.sources.landing import LandingFolder
from flagfall.sources.scratch import new_scratch_path

# Rows pending ingestion, one table per file layout; `file_name` holds each row's source file.
CURRENT_LAYOUT = "landed_trips"
LEGACY_LAYOUT = "landed_legacy"
TEXT_LAYOUT = "landed_text"
ALL_LAYOUTS = (CURRENT_LAYOUT, LEGACY_LAYOUT, TEXT_LAYOUT)
LANDED_SCHEMA = StructType([StructField(FILE_NAME, StringType()), *TRIP_SCHEMA.fields])

# Default as-of time for the built-in queries, fixed so that results are reproducible.
AS_OF = datetime(2025, 7, 1)


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def raw(self) -> DataFrame:
        """Read previously loaded trips, conformed to the raw schema."""
        return conform_to_raw_schema(self.table("raw_trips"))

    def trips(self) -> DataFrame:
        """Return the valid raw rows with the staging columns."""
        return valid_trips(self.raw())

    def zones(self) -> DataFrame:
        """Read the zone lookup table: ``location_id``, ``zone_name``, ``district`` and ``zone_kind``."""
        return self.table("zones")

    def file_listing(self) -> DataFrame:
        """Read the file listing of the landing folder."""
        return self.table("file_listing")

    def layouts(self) -> dict[str, DataFrame]:
        """Return all landed tables as stored, keyed by name."""
        return {layout: self.table(layout) for layout in ALL_LAYOUTS}

    def landed(self, *layouts: str) -> DataFrame:
        """Union the given landed tables, aligned to ``file_name`` and the 20 trip columns."""
        return union_aligned(map(self.table, layouts), LANDED_SCHEMA)

    def landing_folder(self, *layouts: str) -> LandingFolder:
        """Write the given landed tables as monthly files to a new landing folder and return it."""
        folder = LandingFolder(self.spark, new_scratch_path(self.spark, "landing"))
        folder.deliver(*map(self.table, layouts))
        return folder
