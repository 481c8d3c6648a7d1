import pytest
from pyspark.sql.functions import col, lit, sha2, when

from flagfall.operators import joins
from flagfall.operators.merge import find_keys_with_multiple_ranks, drop_superseded_rows
from flagfall.schema import PICKUP, RAW_KEY, LOAD_TIMESTAMP
from flagfall.sources.merges import (
    append_new_records,
    append_unseen,
    read_merge_candidates,
    upsert_summary,
    upsert,
)
from flagfall.sources.table import Partition, Table
from flagfall.sources.warehouse import FINAL
from tests.comparing import to_multiset, values
from tests.faults import stopped_at
from tests.rows import SECOND_LOAD, THIRD_LOAD, with_failing_column, raw_frame, trip

EARLY = "2024-05-06 08:00"
LATE = "2024-05-06 09:00"
JUNE = "2024-06-06 08:00"


@pytest.fixture
def table(spark, warehouse):
    existing_rows = [
        trip(EARLY, fare_amount=1.0),
        trip(EARLY, fare_amount=2.0),
        trip(EARLY, fare_amount=3.0, vendorid=None),
        trip(JUNE, fare_amount=4.0, stamp=THIRD_LOAD),
    ]
    warehouse.raw.write(raw_frame(spark, existing_rows), "held")
    return warehouse.raw


@pytest.fixture
def batch(spark):
    rows = [
        trip(EARLY, fare_amount=10.0),
        trip(EARLY, fare_amount=30.0, vendorid=None),
        trip(JUNE, fare_amount=40.0),
        trip(LATE, fare_amount=50.0),
        trip(LATE, fare_amount=50.0),
    ]
    return raw_frame(spark, [row | {LOAD_TIMESTAMP: SECOND_LOAD} for row in rows])


def read_fares(table):
    return values(table.read(), "fare_amount")


@pytest.mark.parametrize(
    ("merge", "options", "expected"),
    [
        (append_unseen, {}, [1, 2, 3, 4, 30, 50, 50]),
        (append_unseen, {"nulls_match": True}, [1, 2, 3, 4, 50, 50]),
        (upsert, {}, [3, 10, 30, 40, 50, 50]),
        (upsert, {"latest_by": LOAD_TIMESTAMP}, [3, 4, 10, 30, 50, 50]),
    ],
)
@pytest.mark.parametrize(
    "broadcast_limit",
    [joins.MAX_BROADCAST_KEYS, 1, 0],
    ids=["broadcast", "mixed", "shuffled"],
)
def test_merge_is_idempotent(
    table, batch, monkeypatch, broadcast_limit, merge, options, expected
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    for _ in range(2):
        merge(table, batch, RAW_KEY, "new", **options)
        assert read_fares(table) == expected


@pytest.mark.parametrize(
    ("broadcast_limit", "expected"),
    [(3, [1, 3, 6]), (1, [1, 2, 3, 6]), (0, [1, 2, 3, 4, 6])],
)
def test_months_exceeding_broadcast_limit_are_not_pruned(
    spark, monkeypatch, broadcast_limit, expected
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    pickups = [EARLY, "2024-05-20", JUNE, "2024-06-20", "2024-07-20", None]
    existing_df = raw_frame(
        spark,
        [
            trip(pickup, fare_amount=float(fare))
            for fare, pickup in enumerate(pickups, 1)
        ],
    )
    incoming_df = raw_frame(spark, [trip(EARLY), trip(LATE), trip(JUNE), trip(None)])
    assert (
        values(
            joins.prune_to_match_candidates(existing_df, incoming_df, PICKUP),
            "fare_amount",
        )
        == expected
    )


def test_append_new_records_skips_exact_duplicates(spark, table):
    new_rows = [trip(EARLY, fare_amount=5.0), trip(None, fare_amount=6.0)]
    rows = [trip(EARLY, fare_amount=3.0, vendorid=None), *new_rows * 2]
    for batch_name in ("new", "new", "newer"):
        append_new_records(table, raw_frame(spark, rows), batch_name)
        assert read_fares(table) == [1, 2, 3, 4, 5, 6]


def test_upsert_summary_replaces_rows_by_null_safe_key(spark, warehouse):
    table = warehouse.table(FINAL, "figures")
    for values_sql in ("(1, 10), (2, 20), (NULL, 30)", "(2, 21), (NULL, 31), (4, 41)"):
        upsert_summary(
            table,
            spark.sql(f"VALUES {values_sql} AS figures(vendor, trips)"),
            ["vendor"],
        )
    assert set(to_multiset(table.read()).items()) == {
        (row, 1) for row in [(1, 10), (2, 21), (None, 31), (4, 41)]
    }


def test_upsert_rewrites_only_partitions_with_superseded_rows(spark, table):
    table.write(raw_frame(spark, [trip(LATE)]), "other")
    unaffected_partitions = [Partition(202406, "held"), Partition(202405, "other")]
    files_before = set(table.scan(unaffected_partitions).inputFiles())
    incoming_rows = [
        trip(day, stamp=SECOND_LOAD) for day in (EARLY, JUNE, "2024-06-07 08:00")
    ]
    upsert(
        table, raw_frame(spark, incoming_rows), RAW_KEY, "new", latest_by=LOAD_TIMESTAMP
    )
    assert set(table.scan(unaffected_partitions).inputFiles()) == files_before


def test_merge_candidates_for_late_trip_are_pruned_by_pickup_time_without_shuffle(
    spark, table
):
    table.write(
        raw_frame(spark, [trip(f"2024-05-{day}") for day in range(10, 30)]), "month"
    )
    (candidates_df,) = read_merge_candidates(
        table, raw_frame(spark, [trip(EARLY)]), "late"
    )
    assert len(candidates_df.collect()) == 3
    assert (
        "Exchange hashpartitioning"
        not in candidates_df._jdf.queryExecution().executedPlan().toString()
    )


def test_failed_upsert_preserves_existing_rows(table, batch):
    with pytest.raises(Exception, match="made-up fault"):
        upsert(table, with_failing_column(batch), RAW_KEY, "new")
    assert read_fares(table) == [1, 2, 3, 4]


def test_retry_completes_upsert_interrupted_after_write(table, batch):
    with stopped_at(Table, "drop_partitions"):
        upsert(table, batch, RAW_KEY, "new")
    upsert(table, batch, RAW_KEY, "new")
    assert read_fares(table) == [3, 10, 30, 40, 50, 50]


def test_hot_key_triggers_adaptive_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 90_000, numPartitions=8).select(
        key, sha2(col("id").cast("string"), 256)
    )
    existing_df = spark.range(180_000).selectExpr("id DIV 2 AS key", "id % 2 AS rank")
    result = drop_superseded_rows(
        skewed_df,
        find_keys_with_multiple_ranks(existing_df, ["key"], col("rank")),
        ["key"],
        lit(0),
    )
    assert len(result.collect()) == 30_000
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
