"""Raw table compaction, which removes exact duplicates caused by repeated loads and null keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import LongType, StructField

from flagfall.functions.columns import quoted
from flagfall.plans.raw_load import parse_raw_batch, format_raw_batch
from flagfall.schema import LOAD_TIMESTAMP
from flagfall.sources.run_log import RunLog
from flagfall.sources.table import BATCH_COLUMN, MONTH_COLUMN, Partition
from flagfall.sources.warehouse import Warehouse

COPIES = "copies"


def deduplicate_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Deduplicate rows ignoring the load timestamp, keeping the earliest timestamp and the row count in ``copies``.

    Previously compacted rows contribute their existing ``copies`` count.
    """
    data_cols = [
        quoted(name) for name in raw_df.columns if name not in (LOAD_TIMESTAMP, COPIES)
    ]
    copy_count = coalesce(COPIES, lit(1)) if COPIES in raw_df.columns else lit(1)
    return raw_df.groupBy(*data_cols).agg(
        F.min(LOAD_TIMESTAMP).alias(LOAD_TIMESTAMP), F.sum(copy_count).alias(COPIES)
    )


def compact_raw(warehouse: Warehouse) -> None:
    """Rewrite the raw table with exact duplicates removed.

    Old partitions are dropped only after the compacted rows are written, so an interruption loses no data.
    The next call resumes an interrupted compaction.
    """
    raw_table = warehouse.raw
    raw_table.add_columns([StructField(COPIES, LongType())])
    with RunLog(warehouse, "compaction") as run_log:
        old_partitions = [
            Partition(*partition)
            for partition in run_log.remember("list", raw_table.partitions)
        ]
        if old_partitions:
            latest_load_ts = max(
                parse_raw_batch(partition.batch)[0] for partition in old_partitions
            )
            raw_df = raw_table.scan(old_partitions).drop(MONTH_COLUMN, BATCH_COLUMN)
            run_log.once(
                "write",
                lambda: raw_table.write(
                    deduplicate_raw_rows(raw_df),
                    format_raw_batch(latest_load_ts, run_log.name),
                ),
            )
            raw_table.drop_partitions(old_partitions)
