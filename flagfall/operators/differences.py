"""Row-level diff of two large, nearly identical tables, e.g. after a migration or before a rebuild."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, try_sum, xxhash64

from flagfall.functions.clock import to_epoch_seconds
from flagfall.functions.columns import all_of, quoted
from flagfall.functions.numbers import integer_divide
from flagfall.operators.joins import lookup_join
from flagfall.sources.scratch import materialize

_BUCKET_SECONDS = 60
_LOW_BITS_MASK = 2**32 - 1


def _checksums_match(columns: Sequence[str]) -> Column:
    """Return an aggregate that checks whether both sides' row hashes have equal sums. Overflow counts as a mismatch."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(
        *[part for name in columns for part in (quoted(name).isNull(), quoted(name))]
    )
    hash_halves = (shiftright(row_hash, 32), row_hash.bitwiseAND(_LOW_BITS_MASK))
    return all_of(try_sum(half * col("surplus")).eqNullSafe(0) for half in hash_halves)


def diff_rows(new_df: DataFrame, old_df: DataFrame, time_column: str) -> DataFrame:
    """Return rows whose counts differ, with ``surplus`` as the count in ``new_df`` minus the count in ``old_df``.

    The first pass shuffles only a 64-bit checksum per one-minute bucket of ``time_column``. Full rows are compared
    only in buckets whose checksums differ, so the rows of identical tables are never shuffled.
    """
    combined_df = new_df.withColumn("surplus", lit(1)).unionByName(
        old_df.withColumn("surplus", lit(-1))
    )
    combined_df = combined_df.withColumn(
        "slot", integer_divide(to_epoch_seconds(time_column), _BUCKET_SECONDS)
    )
    mismatched_buckets = (
        combined_df.groupBy("slot")
        .agg(_checksums_match(new_df.columns).alias("alike"))
        .filter(~col("alike"))
    )
    return (
        lookup_join(
            combined_df,
            materialize(mismatched_buckets, "differing-minutes"),
            ["slot"],
            "left_semi",
            nulls_match=True,
        )
        .groupBy(*map(quoted, new_df.columns))
        .agg(F.sum("surplus").alias("surplus"))
        .filter(col("surplus") != 0)
    )
