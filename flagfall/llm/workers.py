"""Helpers for running NumPy and Arrow code in Spark tasks, on blocks of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from flagfall.llm.corpus import text_or_empty

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays take roughly 20x the memory of the text block they are derived from.
BLOCK_BYTES = 4 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _prepare_workers(spark: SparkSession) -> None:
    """Limit Arrow batches to one block unless already configured, since both the JVM and Python buffer a batch.

    Also extend PYTHONPATH so local workers can import the library from a checkout. On a cluster it is installed.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BLOCK_BYTES)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema
) -> DataFrame:
    """Configure the Python workers for this library and apply ``func`` with ``mapInArrow``."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def block_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose ``sizes`` sum to at most ``limit``, not counting the last row of each."""
    block_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return (
        slice(*bounds)
        for bounds in pairwise([*run_starts(block_ids).tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about :data:`BLOCK_BYTES` of text, releasing unused Arrow memory after each."""
    for row_slice in block_slices(pc.binary_length(texts).to_numpy(), BLOCK_BYTES):
        yield row_slice
        pa.default_memory_pool().release_unused()


def text_blocks(batches: Batches) -> Batches:
    """Split batches into blocks by the byte size of their ``text`` column, which must not contain nulls."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to blocks of the ``text`` column as an Arrow UDF, treating nulls as empty strings."""
    _prepare_workers(spark)

    def apply_in_blocks(texts):
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return arrow_udf(apply_in_blocks, return_type)(text_or_empty())


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any column differs from the previous row."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair of start and length."""
    offsets = offsets_of(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the string data and the offsets that delimit each string."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    counts = np.diff(offsets_of(non_empty)[word_lists.offsets.to_numpy()])
    return (words if non_empty.all() else words.filter(non_empty)), counts


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input already sorted by ``key`` so that no key spans two batches. Each key's rows must fit in memory."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(run_starts(keys)[-1])
        if last_group_start or (buffered and buffered[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
