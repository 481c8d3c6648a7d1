"""Incremental merges whose cost scales with the batch size rather than the table size.

Every merge key includes the table's time column, so rows can only match within a month and only the batch's
months are read. Merges are idempotent for a given ``batch`` name, even for rows with a null in the key,
which makes retries and replayed micro-batches safe.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    count,
    flatten,
    lit,
)

from flagfall.functions.columns import all_not_null
from flagfall.operators.joins import semi_join_on_time, find_oversized_months
from flagfall.operators.merge import (
    find_keys_with_multiple_ranks,
    get_new_records,
    get_superseded_rows,
    drop_superseded_rows,
)
from flagfall.sources.partitioned import exceeds_writer_limit
from flagfall.sources.scratch import materialized
from flagfall.sources.table import (
    BATCH_COLUMN,
    CURRENT,
    MONTH_COLUMN,
    NO_MONTH,
    Partition,
    Table,
    rebalance_by_partition,
    is_in_batch,
)


def read_merge_candidates(
    table: Table, rows: DataFrame, batch: str, *, nulls_match: bool = False
) -> list[DataFrame]:
    """Return DataFrames that together include every row from other batches whose timestamp appears in ``rows``.

    Months where ``rows`` is too large to broadcast are read in full. The rest are filtered by a broadcast semi join
    on the exact timestamps, so that a late-arriving trip does not cause its whole month to be shuffled.
    """
    other_partitions = [
        partition for partition in table.partitions() if partition.batch != batch
    ]
    month_counts = table.rows_per_month(rows) if other_partitions else {}
    full_months = [
        *find_oversized_months(month_counts),
        *([NO_MONTH] if nulls_match or not table.time_column else []),
    ]
    candidate_dfs = []
    if full_partitions := [
        p
        for p in other_partitions
        if p.month in month_counts and p.month in full_months
    ]:
        candidate_dfs.append(table.scan(full_partitions))
    if semi_join_partitions := [
        p
        for p in other_partitions
        if p.month in month_counts and p.month not in full_months
    ]:
        candidate_dfs.append(
            semi_join_on_time(
                table.scan(semi_join_partitions),
                rows.filter(~table.in_months(full_months)),
                table.time_column,
            )
        )
    return candidate_dfs


def _store_replaced_rows(
    archive: Table, replaced_df: DataFrame, key: Sequence[str], batch: str
) -> None:
    """Add the rows replaced by a merge to ``archive``, under a batch name that sorts after all earlier merges.

    An interrupted attempt may have already removed some of them from their table, so the rows it archived are kept.
    """
    partitions = archive.partitions()
    if batch_partitions := [
        partition
        for partition in partitions
        if partition.batch.partition("-")[2] == batch
    ]:
        archived_df = archive.scan(batch_partitions).drop(MONTH_COLUMN, BATCH_COLUMN)
        archive.write(
            archived_df.unionByName(
                replaced_df.join(archived_df, list(key), "left_anti")
            ),
            batch_partitions[0].batch,
        )
    else:
        last_sequence = max(
            (int(partition.batch.partition("-")[0]) for partition in partitions),
            default=0,
        )
        archive.write(replaced_df, f"{last_sequence + 1:08d}-{batch}")


def _merge(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    batch: str,
    *,
    first_wins: bool = False,
    latest_by: str | None = None,
    nulls_match: bool = False,
    clustered: bool = False,
    displaced: Table | None = None,
    also_held: Table | None = None,
) -> set[Partition]:
    """Merge ``rows``, keeping each key's incoming, first-written or latest rows, and return the partitions written.

    A first pass over just the key columns finds the conflicting keys, which are usually few. Only partitions with
    superseded rows are rewritten, and they are shuffled only in months with too many conflicting keys to broadcast.
    """
    can_match = lit(True) if nulls_match else all_not_null(key)
    tables = filter(None, (table, also_held))
    matchable_df = rows.filter(can_match)
    existing_dfs = [
        df
        for t in tables
        for df in read_merge_candidates(t, matchable_df, batch, nulls_match=nulls_match)
    ]
    if not existing_dfs and not latest_by:
        return table.write(rows, batch, clustered=clustered)
    incoming_df = table.place(rows, batch)
    is_new = is_in_batch(batch)
    arrival_rank = ~is_new if first_wins else is_new
    rank = col(latest_by) if latest_by else arrival_rank
    candidates = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        existing_dfs,
        incoming_df,
    ).filter(can_match)
    with materialized(
        find_keys_with_multiple_ranks(
            candidates, key, rank, None if first_wins else BATCH_COLUMN
        ),
        "keys",
    ) as conflict_keys:
        superseded_batches = (
            array() if first_wins else array_distinct(flatten(collect_set("losers")))
        )
        monthly_conflicts = (
            table.per_month(conflict_keys).agg(count("*"), superseded_batches).collect()
        )
        affected_partitions = (
            Partition(month, label)
            for month, _, labels in monthly_conflicts
            for label in labels
        )
        stale_partitions = [p for p in affected_partitions if p.batch != batch]
        oversized_months = find_oversized_months(
            {month: key_count for month, key_count, _ in monthly_conflicts}
        )
        can_broadcast, conflict_keys = ~table.in_months(
            oversized_months
        ), conflict_keys.drop("losers")
        broadcast_keys = broadcast(conflict_keys.filter(can_broadcast))

        insert_df = incoming_df.filter(can_broadcast)
        if len(oversized_months) < len(monthly_conflicts) and (first_wins or latest_by):
            insert_df = drop_superseded_rows(insert_df, broadcast_keys, key, rank)
        skip_rebalance = clustered and not exceeds_writer_limit(
            incoming_df, MONTH_COLUMN, BATCH_COLUMN
        )
        output_dfs = [
            insert_df if skip_rebalance else rebalance_by_partition(insert_df)
        ]
        replaced_dfs = []
        if broadcast_join_partitions := [
            p for p in stale_partitions if p.month not in oversized_months
        ]:
            output_dfs.append(
                drop_superseded_rows(
                    table.scan(broadcast_join_partitions), broadcast_keys, key, rank
                )
            )
            replaced_dfs.append(
                get_superseded_rows(
                    table.scan(broadcast_join_partitions), broadcast_keys, key, rank
                )
            )
        if oversized_months:
            oversized_df = incoming_df.filter(~can_broadcast)
            if shuffle_join_partitions := [
                p for p in stale_partitions if p.month in oversized_months
            ]:
                oversized_df = oversized_df.unionByName(
                    table.scan(shuffle_join_partitions)
                )
                replaced_dfs.append(
                    get_superseded_rows(
                        table.scan(shuffle_join_partitions), conflict_keys, key, rank
                    )
                )
            output_dfs.append(
                rebalance_by_partition(
                    drop_superseded_rows(oversized_df, conflict_keys, key, rank)
                )
            )

        def archive_replaced_rows() -> None:
            _store_replaced_rows(
                displaced,
                reduce(DataFrame.unionByName, replaced_dfs).drop(
                    MONTH_COLUMN, BATCH_COLUMN
                ),
                key,
                batch,
            )

        archive_callback = archive_replaced_rows if displaced and replaced_dfs else None
        return table.rewrite(
            stale_partitions,
            reduce(DataFrame.unionByName, output_dfs),
            meanwhile=archive_callback,
        )


def append_unseen(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    batch: str,
    *,
    nulls_match: bool = False,
    also_held: Table | None = None,
) -> None:
    """Append rows whose key is not in the table (insert-only merge). The first write wins; no file is rewritten.

    Keys in ``also_held`` also count as existing. Rows are not deduplicated within the batch.
    """
    _merge(
        table,
        rows,
        key,
        batch,
        first_wins=True,
        nulls_match=nulls_match,
        also_held=also_held,
    )


def upsert(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    batch: str,
    *,
    latest_by: str | None = None,
    clustered: bool = False,
    displaced: Table | None = None,
) -> set[Partition]:
    """Upsert ``rows``, replacing all existing rows with a matching key, and return the partitions written.

    With ``latest_by``, each key keeps the rows with the greatest value in that column, whether existing or incoming.
    Replaced rows are first archived to ``displaced``. See :meth:`Table.write` for ``clustered``.
    """
    return _merge(
        table,
        rows,
        key,
        batch,
        latest_by=latest_by,
        clustered=clustered,
        displaced=displaced,
    )


def append_new_records(table: Table, rows: DataFrame, batch: str) -> None:
    """Deduplicate ``rows`` and append those not already in the table, comparing all columns."""
    existing_dfs = (
        df.drop(MONTH_COLUMN, BATCH_COLUMN)
        for df in read_merge_candidates(table, rows, batch, nulls_match=True)
    )
    table.write(
        get_new_records(
            rows, reduce(DataFrame.unionByName, existing_dfs, rows.limit(0))
        ),
        batch,
    )


def upsert_summary(
    table: Table,
    summary_df: DataFrame,
    key: Sequence[str],
    months: Collection[int] | None = None,
) -> None:
    """Upsert ``summary_df`` into a summary table with one row per key, rewriting only the affected months.

    Pass those ``months``, if known, to avoid an extra scan of ``summary_df``.
    """
    rows = summary_df.withColumn("is_held", lit(False))
    if table.exists():
        existing_df = table.read(
            table.rows_per_month(summary_df)
            if months is None and table.time_column
            else months
        )
        rows = rows.unionByName(existing_df.withColumn("is_held", lit(True)))
    if table.time_column:
        # Range partitioning by time co-locates each key's rows and limits the months per task in a single shuffle.
        rows = rows.repartitionByRange(table.time_column)
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy("is_held"))
    latest_df = (
        rows.withColumn("position", row_number)
        .filter(col("position") == 1)
        .drop("is_held", "position")
    )
    table.overwrite_partitions(table.place(latest_df, CURRENT))
