"""SimHash near-duplicate detection, using the codewords of a covering code as join keys (Afrati et al., 2014).

Every bit string is within the covering radius of a codeword (an anchor), and is assigned to it as a ``resident``. It
is also replicated as a ``visitor`` to every anchor within the radius plus the distance threshold. Comparing residents
with visitors per anchor therefore finds every pair within the threshold.

A code over all 64 bits with enough anchors would replicate each fingerprint thousands of times. However, two
fingerprints within Hamming distance d are within d // 2 on at least one half, so each half is coded separately with
the Hamming code of length 31 plus one free bit, giving 2**27 anchors and radius 1. For d = 3, a fingerprint is
replicated to at most 34 anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    lower,
    lpad,
    posexplode,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from flagfall.llm.corpus import (
    DOC_KEY,
    filter_by_doc_keys,
    doc_key,
    get_shuffle_partitions,
    spread,
)
from flagfall.llm.tiles import map_tiles
from flagfall.llm.workers import (
    block_slices,
    offsets_of,
    apply_text_udf,
    concat_ranges,
    to_bytes_and_offsets,
    run_starts,
    split_words,
)
from flagfall.operators.graphs import connected_components
from flagfall.operators.joins import broadcast_if_few_entries
from flagfall.sources.scratch import materialize

SHINGLE_WORDS, MAX_DISTANCE, SEED = 3, 3, 42

_HALF_BITS, _COVERING_RADIUS = 32, 1
_COMPARISONS_PER_BATCH = 1 << 20
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, word_counts = split_words(texts)
    # Append a space to every word so that each shingle is a slice of a single buffer.
    buffer, word_starts = to_bytes_and_offsets(
        pc.binary_join_element_wise(words, "", " ")
    )
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_words = concat_ranges(offsets_of(word_counts)[:-1], shingle_counts)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = word_starts[first_words]
    ends = (
        word_starts[first_words + np.minimum(word_counts, shingle_words)[text_indices]]
        - 1
    )
    data = buffer.tobytes()
    spans = zip(memoryview(starts), memoryview(ends))
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], SEED) for start, end in spans),
        "<u8",
        len(first_words),
    )
    histograms = (
        np.bincount(text_indices * 256 + octets, minlength=256 * len(texts))
        for octets in hashes.view((np.uint8, 8)).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return the ``doc_key`` and SimHash ``fingerprint`` of each row.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII
    whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is a single shingle, and a null or
    blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = apply_text_udf(
        docs.sparkSession, partial(_compute_fingerprints, shingle_words), "long"
    )
    return spread(docs.select("doc_id", "text")).select(
        doc_key(), fingerprint.alias("fingerprint")
    )


def _syndrome(half: Column) -> Column:
    """Return the XOR of the set bit positions: 0 for an anchor, otherwise the position of the bit to flip."""
    masks = [
        sum(1 << bit for bit in range(_HALF_BITS) if bit >> parity_bit & 1)
        for parity_bit in range(5)
    ]
    return sum(
        bit_count(half.bitwiseAND(mask)) % 2 * (1 << parity_bit)
        for parity_bit, mask in enumerate(masks)
    )


def _flips_by_syndrome(max_flips: int) -> Column:
    """Return, per syndrome, all XOR masks of at most ``max_flips`` bits that map such a half to an anchor."""
    flips: list[list[str]] = [[] for _ in range(_HALF_BITS)]
    for weight in range(max_flips + 1):
        for bits in combinations(range(_HALF_BITS), weight):
            flips[reduce(xor, bits, 0)].append(f"{sum(1 << bit for bit in bits)}L")
    return array(*[expr(f"array({', '.join(masks)})") for masks in flips])


def _explode_anchors(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    fingerprint = col("fingerprint")
    half = col("half")
    flip = col("flip")
    halves = array(
        fingerprint.bitwiseAND((1 << _HALF_BITS) - 1),
        shiftrightunsigned(fingerprint, _HALF_BITS),
    )
    flips = _flips_by_syndrome(_COVERING_RADIUS + max_distance // 2)
    return (
        distinct_df.select(fingerprint, posexplode(halves).alias("side", "half"))
        .withColumn("flip", explode(flips[_syndrome(half)]))
        .select(
            fingerprint,
            (2 * half.bitwiseXOR(flip) + col("side")).alias("anchor"),
            # Flipping the free bit (bit 0) maps one anchor to another, so it never gives the nearest anchor.
            ((bit_count(flip) <= _COVERING_RADIUS) & (flip != 1)).alias("resident"),
            lit(True).alias("visitor"),
        )
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Update the union-find ``roots`` in place so that both endpoints of every edge share a root."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _spanning_edges(
    max_distance: int, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Compare residents with visitors in each tile, and yield a spanning forest of the matching pairs."""
    values, is_resident = (
        tiles[name].to_numpy(zero_copy_only=False)
        for name in ("fingerprint", "resident")
    )
    tile_starts = run_starts(tiles["tile"].to_numpy())
    resident_indices = np.flatnonzero(is_resident)
    tile_indices = np.searchsorted(tile_starts, resident_indices, "right") - 1
    visitor_starts = tile_starts[tile_indices]
    visitor_counts = np.add.reduceat(~is_resident, tile_starts, dtype=np.int64)[
        tile_indices
    ]
    distinct_values, node_ids = np.unique(values, return_inverse=True)
    roots = np.arange(len(distinct_values))
    for block in block_slices(visitor_counts, _COMPARISONS_PER_BATCH):
        left = np.repeat(resident_indices[block], visitor_counts[block])
        right = concat_ranges(visitor_starts[block], visitor_counts[block])
        is_match = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
            <= max_distance
        )
        _union_components(roots, node_ids[left[is_match]], node_ids[right[is_match]])
    has_parent = roots != np.arange(len(roots))
    yield pa.record_batch(
        {"src": distinct_values[has_parent], "dst": distinct_values[roots[has_parent]]}
    )


def fingerprint_classes(
    distinct_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each ``fingerprint`` within ``max_distance`` bits of another, with its connected component ``label``."""
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be from 0 to 7")
    replicas = _explode_anchors(distinct_df, max_distance)
    edges = map_tiles(
        replicas,
        "anchor",
        "fingerprint",
        partial(_spanning_edges, max_distance),
        "src long, dst long",
    )
    return connected_components(edges).select(
        col("node").alias("fingerprint"), col("component").alias("label")
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_key`` and ``fingerprint``, with the smallest key in its component as ``leader``."""
    fingerprints_df = materialize(fingerprints(docs, shingle_words), "fingerprints")
    # Exact duplicates share a fingerprint, so they collapse to one row for the remaining steps. Null ids sort last.
    rank = struct(col(f"{DOC_KEY}.doc_id").isNull(), DOC_KEY)
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(rank).alias("rank"), count("*").alias("copies")
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    distinct_df = materialize(
        distinct_df.repartition(num_partitions, "fingerprint"), "distinct-fingerprints"
    )
    labels = materialize(
        fingerprint_classes(distinct_df, max_distance), "fingerprint-classes"
    )
    duplicates = (
        distinct_df.join(broadcast_if_few_entries(labels), "fingerprint", "left")
        .filter(col("label").isNotNull() | (col("copies") > 1))
        .withColumn("label", coalesce("label", "fingerprint"))
    )
    component_leaders = materialize(
        duplicates.groupBy("label").agg(F.min("rank")[DOC_KEY].alias("leader")),
        "class-leaders",
    )
    leaders = materialize(
        duplicates.join(broadcast_if_few_entries(component_leaders), "label").select(
            "fingerprint", "leader"
        ),
        "leaders",
    )
    joined_df = fingerprints_df.join(
        broadcast_if_few_entries(leaders), "fingerprint", "left"
    )
    return joined_df.withColumn("leader", coalesce("leader", DOC_KEY))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the smallest id in its component.

    Null and blank texts have fingerprint 0 and are matched like any other text. Duplicate input rows each produce an
    output row. Rows with a null id are also matched; ``component_id`` is null only if every id in the component is
    null. Sharing an id does not by itself connect two rows. Other input columns are ignored.
    """
    return _with_representatives(docs, shingle_words, max_distance).select(
        f"{DOC_KEY}.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each :func:`near_duplicates` component.

    Ties are broken by the smallest text hash, then arbitrarily. Retained rows are returned unchanged.
    """
    key_counts = (
        _with_representatives(docs, shingle_words, max_distance)
        .groupBy(DOC_KEY, "leader")
        .count()
    )
    is_leader = col(DOC_KEY) == col("leader")
    duplicate_keys = materialize(
        key_counts.filter(~is_leader | (col("count") > 1)), "near-duplicates"
    )
    unique_docs = filter_by_doc_keys(docs, duplicate_keys, "left_anti")
    repeated_leaders = duplicate_keys.filter(is_leader)
    if repeated_leaders.isEmpty():
        return unique_docs
    deduplicated_leaders = (
        filter_by_doc_keys(docs, repeated_leaders)
        .groupBy(doc_key())
        .agg(first(struct("*")).alias("row"))
    )
    return unique_docs.union(deduplicated_leaders.select("row.*"))
