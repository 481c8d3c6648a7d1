"""Skew-resistant pairing of two sets of rows by key, using salting to split each key into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from flagfall.llm.workers import Batches, map_batches, rebatch_by_key
from flagfall.operators.joins import broadcast_if_few_entries
from flagfall.sources.scratch import materialize

TILE_ROWS = 1024


def map_tiles(
    df: DataFrame,
    key: str,
    id_column: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, which cover each key's resident-visitor pairs exactly once.

    The boolean ``resident`` and ``visitor`` columns of ``df`` mark the two sides of the pairing, and a row may be on
    both. For each key, both sides are hashed by ``id_column`` into buckets of about :data:`TILE_ROWS` rows, and a
    ``tile`` combines one bucket from each side. A key with only one row produces no tile.

    Within a batch, each row is on exactly one side, and a tile's visitors come first. Either side of a tile may be
    empty.
    """
    is_resident = col("resident")
    sides = ("resident", "visitor")
    bucket_counts = df.groupBy(key).agg(
        *[ceil(count_if(side) / TILE_ROWS).alias(f"{side}_parts") for side in sides],
        count("*").alias("members"),
    )
    bucket_counts = bucket_counts.filter(
        "resident_parts > 0 AND visitor_parts > 0 AND members > 1"
    ).drop("members")
    num_buckets = when(is_resident, col("resident_parts")).otherwise(
        col("visitor_parts")
    )
    num_other_buckets = col("resident_parts") + col("visitor_parts") - num_buckets
    bucket = pmod(xxhash64(id_column), num_buckets)
    other_bucket = col("other_part")
    tiles = (
        df.join(broadcast_if_few_entries(materialize(bucket_counts, "tile-sizes")), key)
        .withColumn(
            "resident", explode(array_distinct(array(is_resident, ~col("visitor"))))
        )
        .withColumn("other_part", explode(sequence(lit(0), num_other_buckets - 1)))
        .withColumn(
            "tile",
            when(is_resident, xxhash64(key, bucket, other_bucket)).otherwise(
                xxhash64(key, other_bucket, bucket)
            ),
        )
        .select("tile", *df.drop(key, "visitor").columns)
    )

    def process_partition(batches: Batches) -> Batches:
        return (
            result
            for batch in rebatch_by_key(batches, "tile")
            for result in func(batch)
        )

    return map_batches(
        tiles.repartition("tile").sortWithinPartitions("tile", "resident"),
        process_partition,
        schema,
    )
