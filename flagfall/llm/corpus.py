"""Helpers for identifying documents and filtering them by key, without shuffling their text where possible.

A corpus is a DataFrame with a long ``doc_id`` and a string ``text``. Both are nullable, and duplicate rows are allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, xxhash64

from flagfall.functions.columns import make_struct
from flagfall.operators.joins import broadcast_if_few_entries
from flagfall.sources.files import FileSystemClient
from flagfall.sources.scratch import materialize, unique_suffix

DOC_KEY = "doc_key"

_SPREAD_BYTES_PER_CORE = 16 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column with nulls replaced by the empty string."""
    return coalesce(col(col_name), lit(""))


def doc_key() -> Column:
    """Build a non-null key from a document's id and text hash. Rows share a key only if both match."""
    return make_struct(doc_id="doc_id", text_hash=xxhash64(text_or_empty())).alias(
        DOC_KEY
    )


def temp_column_name() -> str:
    """Return a temporary column name that does not collide with the caller's columns."""
    return f"_{unique_suffix()}"


def filter_by_doc_keys(
    docs: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the documents whose ``doc_key`` is in ``keys``, or exclude them if ``how`` is ``left_anti``."""
    distinct_keys = materialize(keys.select(DOC_KEY).distinct(), "document-keys").toDF(
        key_col := temp_column_name()
    )
    return docs.join(
        broadcast_if_few_entries(distinct_keys), doc_key() == col(key_col), how
    )


def hash_sample(df: DataFrame, size: int, *cols: str) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows, taking those with the lowest hash of ``cols``.

    A plain top-k would send ``size`` rows from every task to a single one, so prefilter to about ``2 * size`` in total.
    """
    row_hash = shiftrightunsigned(xxhash64(*cols), 1)
    fraction = 2 * size / max(df.count(), 1)
    return df.filter(row_hash < fraction * 2.0**63).orderBy(row_hash).limit(size)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE from coalescing small but costly partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(docs: DataFrame) -> DataFrame:
    """Repartition ``docs`` across all cores if the input is a few small files that would leave most cores idle."""
    spark = docs.sparkSession
    files = docs.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        not 0 < len(files) <= cores // 2
        or sum(map(FileSystemClient(spark).size, files))
        > cores * _SPREAD_BYTES_PER_CORE
    ):
        return docs
    return docs.repartition(cores)


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Make each action in the block delete its shuffle files on completion instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
