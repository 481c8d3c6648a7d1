"""Cached tokenization that encodes each distinct text chunk once instead of at every occurrence."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from flagfall.llm.workers import from_bytes_and_offsets, to_bytes_and_offsets

TOKEN_ID_DTYPE = np.dtype("<i4")

# The cache holds about a million chunks. Frequent chunks appear early, so it stops accepting entries once full.
_MEMORY_BYTES, _MEMORY_PIECES = 36 << 20, 256
_MAX_CACHED_CHUNK_LENGTH = 48
_CHUNKS_PER_BATCH = 1 << 13
_WHITE_SPACE = b" \t\n\r"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PROBE_TEXT = "It's  one of the tests:\n\n12 345 .\t é ! (x) \r\nin the  end "


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition. A relative ``path`` is resolved against ``$TOKENIZER_DIR``."""
    return spark.sparkContext.broadcast(
        Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")
    )


def _build_byte_mask(members) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


class ChunkEncoder:
    """Splits texts at whitespace that no token spans and calls ``encode`` only on uncached chunks.

    ``encode`` maps a list of strings to their token ids, as bytes of :data:`TOKEN_ID_DTYPE`. If splitting would
    change the tokenizer's output, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str, encode: Callable[[list[str]], list[bytes]]):
        added_tokens = json.loads(tokenizer_json)["added_tokens"]
        # An added token terminates the preceding text, which changes how the whitespace before it is grouped.
        unsafe_lead_bytes = {
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in added_tokens),
        }
        self._opens_word = _build_byte_mask(set(range(0x21, 0x100)) - unsafe_lead_bytes)
        self._closes_word = _build_byte_mask(range(0x21, 0x7F))
        self._is_space = _build_byte_mask(_WHITE_SPACE)
        self._encode = encode
        self._known = pa.schema(
            {"chunk": pa.binary(), "ids": pa.binary()}
        ).empty_table()
        data, offsets = to_bytes_and_offsets(pa.array([_PROBE_TEXT]))
        probe_chunks = (
            from_bytes_and_offsets(data, self._cuts(data, offsets))
            .cast(pa.string())
            .to_pylist()
        )
        spans_space = any(
            token["lstrip"] or token["rstrip"] or len(token["content"].split()) > 1
            for token in added_tokens
        )
        self._may_cut = (
            not spans_space
            and b"".join(encode(probe_chunks)) == encode([_PROBE_TEXT])[0]
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the split offsets: text boundaries, whitespace after a word, and the last space before a word."""
        candidates = np.flatnonzero(data[1:-1] <= ord(" ")) + 1
        after_word = (
            self._is_space[data[candidates]] & self._closes_word[data[candidates - 1]]
        )
        before_word = (data[candidates] == ord(" ")) & self._opens_word[
            data[candidates + 1]
        ]
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[candidates[after_word | before_word]] = is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, chunks: pa.Array) -> pa.Array:
        """Encode uncached chunks and return their token ids, caching the short chunks unless the cache is full."""
        ids = pa.array(
            self._encode(
                chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            ),
            pa.binary(),
        )
        if self._known.get_total_buffer_size() < _MEMORY_BYTES:
            is_short = pc.less_equal(pc.binary_length(chunks), _MAX_CACHED_CHUNK_LENGTH)
            cache = pa.concat_tables(
                [self._known, pa.table({"chunk": chunks, "ids": ids}).filter(is_short)]
            )
            self._known = (
                cache.combine_chunks()
                if cache["ids"].num_chunks > _MEMORY_PIECES
                else cache
            )
        return ids

    def _ids_of(self, chunks: pa.DictionaryArray) -> pa.Array:
        distinct_chunks = chunks.dictionary
        positions = pc.index_in(self._known["chunk"], distinct_chunks)
        hit_indices = positions.drop_null().to_numpy()
        ids = self._known["ids"].filter(positions.is_valid()).chunks
        miss_indices = np.delete(np.arange(len(distinct_chunks)), hit_indices)
        for batch in np.array_split(
            miss_indices, len(miss_indices) // _CHUNKS_PER_BATCH + 1
        ):
            ids.append(self._learn(distinct_chunks.take(batch)))
        return (
            pa.concat_arrays(ids)
            .take(np.argsort(np.concatenate([hit_indices, miss_indices])))
            .take(chunks.indices)
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = to_bytes_and_offsets(texts)
        boundaries = self._cuts(data, offsets) if self._may_cut else np.unique(offsets)
        ids, chunk_offsets = to_bytes_and_offsets(
            self._ids_of(from_bytes_and_offsets(data, boundaries).dictionary_encode())
        )
        text_offsets = (
            chunk_offsets[np.searchsorted(boundaries, offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return pa.ListArray.from_arrays(text_offsets, ids.view(TOKEN_ID_DTYPE))
