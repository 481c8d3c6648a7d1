"""Load landed files into the raw table. Raw is append-only: rows are not cleaned, updated or deleted."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    LongType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
)

from flagfall.functions.clock import load_time
from flagfall.operators.alignment import (
    align_to_schema,
    common_type,
    union_aligned,
    union_schema,
)
from flagfall.operators.cleaning import conform_to_raw_schema, with_load_timestamp
from flagfall.operators.loads import high_water_mark, filter_loaded_after
from flagfall.schema import (
    DROPOFF,
    PICKUP,
    RAW_COMMENTS,
    RAW_KEY,
    LOAD_TIMESTAMP,
    LOAD_TIMESTAMP_FIELD,
)
from flagfall.sources.merges import append_unseen
from flagfall.sources.scratch import unique_suffix
from flagfall.sources.table import Partition
from flagfall.sources.warehouse import RAW, Warehouse


def format_raw_batch(max_timestamp: datetime, run_id: str) -> str:
    """Build a batch ID prefixed with its latest load timestamp, so incremental reads can skip older batches."""
    return f"{max_timestamp.year:04d}{max_timestamp:%m%dT%H%M%S}-{run_id}"


def parse_raw_batch(batch_id: str) -> tuple[datetime, str]:
    """Parse a batch ID from :func:`format_raw_batch` into its latest load timestamp and run ID."""
    max_timestamp, _, run_id = batch_id.partition("-")
    return datetime.fromisoformat(max_timestamp), run_id


def get_run_partitions(warehouse: Warehouse, run_id: str) -> list[Partition]:
    """Return the raw partitions written by ``run_id``."""
    return [
        partition
        for partition in warehouse.raw.partitions()
        if parse_raw_batch(partition.batch)[1] == run_id
    ]


def get_partitions_after(warehouse: Warehouse, watermark: datetime) -> list[Partition]:
    """Return the raw partitions that may contain rows loaded after ``watermark``."""
    warehouse.raw.require()
    return [
        partition
        for partition in warehouse.raw.partitions()
        if parse_raw_batch(partition.batch)[0] > watermark
    ]


def next_load_timestamp(
    warehouse: Warehouse, loaded_at: datetime | None = None
) -> datetime:
    """Return the load timestamp for ``loaded_at``, advanced if needed to one second after the latest raw load."""
    load_timestamps = [
        parse_raw_batch(partition.batch)[0] for partition in warehouse.raw.partitions()
    ]
    return max(
        [
            load_time(loaded_at),
            *(timestamp + timedelta(seconds=1) for timestamp in load_timestamps),
        ]
    )


def infer_raw_schema(schemas: Iterable[StructType]) -> StructType:
    """Merge file schemas into the raw table schema, attaching comments to known columns.

    Numeric types are widened to 64 bits, and pickup and dropoff are timestamps even if delivered as strings,
    so a later file with a wider type never forces a table rewrite.
    """

    def get_storage_type(field: StructField) -> DataType:
        if field.name in (PICKUP, DROPOFF):
            return TimestampNTZType()
        is_numeric = isinstance(field.dataType, NumericType)
        return common_type(field.dataType, LongType()) if is_numeric else field.dataType

    schema = StructType()
    for field in union_schema(schemas):
        schema.add(
            field.name, get_storage_type(field), metadata=RAW_COMMENTS.get(field.name)
        )
    return schema


def import_raw(warehouse: Warehouse, df: DataFrame) -> None:
    """Initialize the raw table from externally loaded rows, preserving any load timestamps."""
    if warehouse.raw.exists():
        raise FileExistsError(f"table {warehouse.raw.name} already exists")
    df = align_to_schema(df, infer_raw_schema([df.schema]))
    max_timestamp = high_water_mark(df) if LOAD_TIMESTAMP in df.columns else None
    warehouse.raw.write(
        df, format_raw_batch(max_timestamp or datetime.min, "import"), clustered=True
    )


def read_raw(warehouse: Warehouse, after: datetime | None = None) -> DataFrame:
    """Read the raw table. If ``after`` is set, return only later loads and prune older partitions."""
    raw_table = warehouse.raw
    if after is None:
        return conform_to_raw_schema(raw_table.read())
    return filter_loaded_after(
        conform_to_raw_schema(raw_table.scan(get_partitions_after(warehouse, after))),
        after,
    )


def prepare_load(
    warehouse: Warehouse, layout_dfs: Sequence[DataFrame], *, evolve: bool = False
) -> DataFrame:
    """Ensure raw exists with a load timestamp column, and return the landed rows aligned to its schema.

    The first load infers the table schema from the files. Later loads drop unknown columns
    unless ``evolve`` enables schema evolution.
    """
    raw_table = warehouse.raw
    inferred_schema = infer_raw_schema(df.schema for df in layout_dfs)
    raw_table.create(inferred_schema)
    if evolve:
        raw_table.add_columns(inferred_schema)
    raw_table.add_columns([LOAD_TIMESTAMP_FIELD])
    return union_aligned(layout_dfs, raw_table.schema)


def append_load(
    warehouse: Warehouse, landed_df: DataFrame, loaded_at: datetime | None, run_id: str
) -> None:
    """Add a load timestamp to the prepared rows and append those whose trip key is not in raw or its archive.

    Partitions from an earlier attempt with the same ``run_id`` are dropped first, so retries add no duplicates.
    """
    raw_table = warehouse.raw
    load_timestamp = load_time(loaded_at)
    raw_table.drop_partitions(get_run_partitions(warehouse, run_id))
    append_unseen(
        raw_table,
        with_load_timestamp(landed_df, load_timestamp),
        RAW_KEY,
        format_raw_batch(load_timestamp, run_id),
        also_held=warehouse.archive(RAW),
    )


def load_raw(
    warehouse: Warehouse,
    layout_dfs: Sequence[DataFrame],
    loaded_at: datetime | None = None,
    *,
    evolve: bool = False,
) -> None:
    """Load landed rows, given as one DataFrame per file layout, directly into raw.

    Reloading the same rows appends only those with a null key column, since null keys never match.
    """
    if layout_dfs:
        append_load(
            warehouse,
            prepare_load(warehouse, layout_dfs, evolve=evolve),
            loaded_at,
            f"load-{unique_suffix()}",
        )
