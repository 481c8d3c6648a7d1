"""Deduplication and conflict resolution by key. Keys containing a null never match unless stated otherwise.

Rows that share a key are compared using aggregates, so each task reduces a hot key to one row before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from flagfall.functions.columns import all_not_null, quoted, make_struct
from flagfall.operators.joins import broadcast_if_few_entries, lookup_join
from flagfall.sources.scratch import materialize


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys, materialized for joining. Only the key columns are read."""
    duplicate_keys = (
        df.filter(all_not_null(key))
        .groupBy(*key)
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    return broadcast_if_few_entries(materialize(duplicate_keys, "repeated-keys"))


def split_unique_and_duplicates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with unique keys and rows with duplicate keys. Most are unique and need no aggregation."""
    duplicate_keys = repeated_keys(df, key)
    return lookup_join(df, duplicate_keys, key, "left_anti"), lookup_join(
        df, duplicate_keys, key, "left_semi"
    )


def find_keys_with_multiple_ranks(
    df: DataFrame, key: Sequence[str], rank: Column, origin_col: str | None = None
) -> DataFrame:
    """Return the keys whose rows differ in ``rank``, each with its ``top_rank``. Key comparison is null-safe.

    If ``origin_col`` is given, ``losers`` lists that column's values for the key's superseded rows.
    """
    aggregates = [F.max(rank).alias("top_rank"), F.min(rank).alias("bottom_rank")]
    if origin_col:
        entries = collect_set(make_struct(rank=rank, origin=origin_col))
        aggregates.append(
            F.filter(entries, lambda entry: entry["rank"] < F.max(rank))[
                "origin"
            ].alias("losers")
        )
    return (
        df.groupBy(*key)
        .agg(*aggregates)
        .filter(col("bottom_rank") < col("top_rank"))
        .drop("bottom_rank")
    )


def get_superseded_rows(
    df: DataFrame, top_ranks: DataFrame, key: Sequence[str], rank: Column
) -> DataFrame:
    """Return rows ranked below their key's ``top_rank`` from :func:`find_keys_with_multiple_ranks`."""
    return (
        lookup_join(df, top_ranks, key, nulls_match=True)
        .filter(rank < col("top_rank"))
        .drop("top_rank")
    )


def drop_superseded_rows(
    df: DataFrame, top_ranks: DataFrame, key: Sequence[str], rank: Column
) -> DataFrame:
    """Drop the rows that :func:`get_superseded_rows` would return."""
    ranked_df = lookup_join(df, top_ranks, key, "left", nulls_match=True)
    return ranked_df.filter(coalesce(rank >= col("top_rank"), lit(True))).drop(
        "top_rank"
    )


def get_new_records(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return distinct rows of ``df`` not in ``existing_df``, using one shuffle and null-safe equality on all columns."""
    combined_df = df.withColumn("is_held", lit(False)).unionByName(
        existing_df.withColumn("is_held", lit(True))
    )
    return (
        combined_df.groupBy(*map(quoted, df.columns))
        .agg(bool_or("is_held").alias("is_held"))
        .filter(~col("is_held"))
        .drop("is_held")
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order`` values for each key, adding the key's row count as ``copies``.

    Ties are broken by the remaining columns, so the result does not depend on input order.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*key, *order)]
    unique_df, duplicates_df = split_unique_and_duplicates(df, key)
    deduplicated_df = (
        duplicates_df.groupBy(xxhash64(*key), *key)
        .agg(
            F.max(struct(*order, *tiebreak_cols)).alias("kept"),
            count("*").alias("copies"),
        )
        .select(*key, "kept.*", "copies")
    )
    return unique_df.withColumn("copies", lit(1).cast("bigint")).unionByName(
        deduplicated_df
    )


def mark_conflicts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a ``reason`` column: ``null_key`` or ``conflict`` if the row cannot be upserted, otherwise null.

    Neither side of the join filters out null keys, so both can reuse the same shuffle of ``df``.
    """
    duplicate_keys = df.groupBy(*key).count().filter(col("count") > 1)
    reason = when(~all_not_null(key), "null_key").when(
        col("count").isNotNull(), "conflict"
    )
    return (
        lookup_join(df, duplicate_keys, key, "left", nulls_match=True)
        .withColumn("reason", reason)
        .drop("count")
    )
