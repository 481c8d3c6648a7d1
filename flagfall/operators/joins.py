"""Join helpers that handle skewed keys and broadcast only inputs whose size has been checked."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    octet_length,
    unix_date,
    when,
    xxhash64,
)

from flagfall.functions.clock import month_of
from flagfall.functions.columns import quoted

# Each key takes under 100 bytes in a hash table. Inputs above this limit are shuffled instead of broadcast.
MAX_BROADCAST_KEYS = 1_000_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per join key.

    Adaptive query execution splits skewed partitions only if both sides come directly from the join's own
    shuffle. A lookup that was just grouped by the key would skip that shuffle and disable skew handling.
    Adding the key's hash to the join condition prevents this and gives the sort a selective leading column.
    """
    aliases = {name: f"_lookup_{name}" for name in key}
    conditions = [xxhash64(*key) == xxhash64(*aliases.values())]
    for name, alias in aliases.items():
        conditions.append(
            col(name).eqNullSafe(col(alias)) if nulls_match else col(name) == col(alias)
        )
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_few_entries(
    df: DataFrame, entry_count: int | None = None
) -> DataFrame:
    """Add a broadcast hint if ``entry_count`` (by default the row count) is within the broadcast limit.

    ``df`` should be narrow and materialized.
    """
    entry_count = df.count() if entry_count is None else entry_count
    return broadcast(df) if entry_count <= MAX_BROADCAST_KEYS else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Apply :func:`broadcast_if_few_entries` to a materialized ``df``, adding one entry per 100 bytes of text."""
    text = concat_ws(
        "", *[quoted(name) for name, dtype in df.dtypes if dtype == "string"]
    )
    row_count, text_bytes = df.agg(count("*"), F.sum(octet_length(text))).first()
    return broadcast_if_few_entries(df, row_count + (text_bytes or 0) // 100)


def find_oversized_months(keys_per_month: Mapping[int, int]) -> list[int]:
    """Return the fewest months to exclude so that the remaining keys fit within the broadcast limit."""
    months = sorted(keys_per_month, key=keys_per_month.get)
    running_totals = accumulate(keys_per_month[month] for month in months)
    return [
        month
        for month, total in zip(months, running_totals)
        if total > MAX_BROADCAST_KEYS
    ]


def semi_join_on_time(
    existing_df: DataFrame, small_df: DataFrame, time_column: str
) -> DataFrame:
    """Return existing rows whose timestamp occurs in ``small_df``, which the caller must check is safe to broadcast."""
    return existing_df.join(
        broadcast(small_df.select(time_column)), time_column, "left_semi"
    )


def prune_to_match_candidates(
    existing_df: DataFrame, batch_df: DataFrame, time_column: str
) -> DataFrame:
    """Prune ``existing_df``, without shuffling it, to a superset of the rows whose timestamp occurs in ``batch_df``.

    A batch is concentrated in a few months, with a few rows in many others. Oversized months are kept in full.
    The rest are matched on exact timestamp, so a few late-arriving trips do not pull in a month of existing rows.
    """
    month = unix_date(month_of(time_column))
    oversized_months = find_oversized_months(
        dict(batch_df.filter(month.isNotNull()).groupBy(month).count().collect())
    )
    pruning_key = xxhash64(month, when(~month.isin(oversized_months), col(time_column)))
    batch_keys = batch_df.select(pruning_key.alias("_slot")).distinct()
    return existing_df.join(
        broadcast(batch_keys), pruning_key == col("_slot"), "left_semi"
    )
