"""The raw, staging and final layers, each with its own catalog namespace and storage directory."""

from __future__ import annotations

import re
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from flagfall.schema import PICKUP
from flagfall.sources.files import FileSystemClient
from flagfall.sources.scratch import new_scratch_path, unique_suffix
from flagfall.sources.table import Table, to_sql_literal

RAW, STAGING, FINAL = "raw", "staging", "final"
DEFAULT_NAMESPACE = "RAW"

_BY_DAY = "_STAGING_BY_DAY"


def layer_namespace(layer: str | None, default: str = DEFAULT_NAMESPACE) -> str:
    """Return the layer name in upper case, or ``default`` if no layer is given."""
    return default if layer is None else layer.upper()


class Warehouse:
    """Tables and views under ``root``. ``name`` prefixes the namespaces, as in ``trips_STAGING``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "trips"):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(f"{name!r} is not a plain SQL name")
        self.spark = spark
        self.root = FileSystemClient(spark).absolute(root)
        self.name = name
        self._opened: set[str] = set()
        self._by_day = FileSystemClient(spark).exists(f"{self.root}/{_BY_DAY}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory for one-off runs."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"trips_{unique_suffix()}"
        )

    def folder(self, layer: str | None) -> str:
        return f"{self.root}/{layer_namespace(layer).lower()}"

    def namespace(self, layer: str | None) -> str:
        """Return the layer's catalog namespace, creating it on first use."""
        namespace = f"{self.name}_{layer_namespace(layer)}"
        location = self.folder(layer)
        if namespace not in self._opened:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {to_sql_literal(location)}"
            )
            catalog_location = FileSystemClient(self.spark).absolute(
                unquote(self.spark.catalog.getDatabase(namespace).locationUri)
            )
            if catalog_location != location:
                raise ValueError(
                    f"{namespace} already stands for {catalog_location}; choose another warehouse name"
                )
            self._opened.add(namespace)
        return namespace

    def use(self, layer: str | None) -> None:
        """Set the layer as the current database so that SQL can use unqualified table and view names."""
        self.spark.catalog.setCurrentDatabase(self.namespace(layer))

    def table(
        self, layer: str | None, name: str, time_column: str | None = None
    ) -> Table:
        return Table(
            self.spark,
            f"{self.namespace(layer)}.{name}",
            f"{self.folder(layer)}/{name}",
            time_column,
        )

    @property
    def raw(self) -> Table:
        """All trips as ingested, with their load timestamp."""
        return self.table(RAW, "trips", PICKUP)

    @property
    def staging(self) -> Table:
        """Valid, typed trips enriched with duration, speed and tip ratio."""
        return replace(self.table(STAGING, "trips", PICKUP), by_day=self._by_day)

    @property
    def displaced(self) -> Table:
        """Staging rows replaced by upserts, retained for rollback."""
        return self.table(STAGING, "displaced_trips", PICKUP)

    def archive(self, layer: str) -> Table:
        """Return the table of old trips archived from the raw or staging layer."""
        return self.table(layer, "archived_trips", PICKUP)

    def staged_tables(self) -> list[Table]:
        """Return the staging table and its archive, if one exists."""
        return [self.staging, *filter(Table.exists, [self.archive(STAGING)])]

    def split_staging_by_day(self) -> None:
        """Partition future staging writes by day. Worthwhile once a day's data fills a file; call between runs."""
        FileSystemClient(self.spark).touch(f"{self.root}/{_BY_DAY}")
        self._by_day = True

    def register_tables(self) -> list[Table]:
        """Register all stored tables in a non-persistent catalog and return them for reading."""
        tables = (
            self.table(layer, path.rpartition("/")[2])
            for layer in (RAW, STAGING, FINAL)
            for path in FileSystemClient(self.spark).glob(self.folder(layer), "[a-z]*")
        )
        return [table for table in tables if table.exists()]

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view in the final layer."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.namespace(FINAL)}.{name} AS {query}"
        )

    def view(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace(FINAL)}.{name}")
