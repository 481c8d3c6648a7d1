"""Byte-pair encoding (BPE) and decoding of a corpus, matching the output of the tokenizers library.

The library is used only for normalization and pre-tokenization, so that its Unicode tables apply. Words are encoded
by :mod:`flagfall.llm.merges`, once per distinct word per worker. Encoding requires no shuffle.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from flagfall.functions.columns import quoted
from flagfall.llm.chunks import TOKEN_ID_DTYPE, ChunkEncoder, broadcast_tokenizer
from flagfall.llm.corpus import spread, text_or_empty
from flagfall.llm.merges import MergeRules
from flagfall.llm.workers import (
    Batches,
    block_slices,
    from_bytes_and_offsets,
    map_batches,
    offsets_of,
    text_blocks,
)

# BPE model and added-token options that affect the output and are not supported here.
_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Limit output batch size: results are several times larger than the input and are buffered in Python and the JVM.
_TOKENS_PER_BATCH = 1 << 16


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Visible Latin-1 maps to itself; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def _check_supported(config: dict) -> None:
    unsupported = [option for option in _MODEL_OPTIONS if config["model"].get(option)]
    unsupported += [
        option
        for option in _TOKEN_OPTIONS
        if any(token[option] for token in config["added_tokens"])
    ]
    component_types = (
        component["type"]
        for component in (config["model"], config["decoder"])
        if component
    )
    unsupported += [
        component_type
        for component_type in component_types
        if component_type not in ("BPE", "ByteLevel")
    ]
    if unsupported:
        raise ValueError(
            f"the tokenizer uses {', '.join(unsupported)}, which is not supported"
        )


class BpeCodec:
    """BPE encoder and decoder for Arrow arrays, built from a tokenizer's JSON definition."""

    def __init__(self, source: str):
        config = json.loads(source)
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._rules = MergeRules(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = (
            tokenizer.pre_tokenizer.pre_tokenize_str
            if tokenizer.pre_tokenizer
            else lambda text: [(text, None)]
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        self._byte_level = config["decoder"] is not None
        char_to_byte = _build_char_to_byte_map()
        vocab = model["vocab"] | self._added
        id_to_bytes: list[bytes | None] = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            is_byte_level = self._byte_level and char_to_byte.keys() >= set(token)
            id_to_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._spelled = pa.array(id_to_bytes, pa.binary())
        self.encode = ChunkEncoder(source, self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        words = []
        word_ends = [0]
        added_positions = []
        added_ids = []
        added_ends = [0]
        for chunk in chunks:
            for segment in self._around_added(chunk):
                if segment in self._added:
                    added_positions.append(len(words))
                    added_ids.append(self._added[segment])
                elif segment:
                    words += [word for word, _ in self._split(self._normalize(segment))]
            word_ends.append(len(words))
            added_ends.append(len(added_ids))
        ids, offsets = self._rules.encode(words)
        ids = np.insert(ids, offsets[added_positions], added_ids).astype(TOKEN_ID_DTYPE)
        return from_bytes_and_offsets(
            ids, (offsets[word_ends] + added_ends) * TOKEN_ID_DTYPE.itemsize
        ).to_pylist()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spelled.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spelled)))
        )
        offsets = offsets_of(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = offsets_of(tokens.is_valid().to_numpy(zero_copy_only=False))[
                offsets
            ]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), b"" if self._byte_level else b" "
        )
        if self._byte_level:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.cast(pa.string())


@lru_cache(maxsize=1)
def _get_codec(source: str) -> BpeCodec:
    """Return this worker's cached codec, which is reused across tasks."""
    return BpeCodec(source)


def _encode_batches(
    also_decode: bool, tokenizer: Broadcast, batches: Batches
) -> Batches:
    for block in text_blocks(batches):
        codec = _get_codec(tokenizer.value)
        ids = codec.encode(block["text"])
        encoded = block.drop_columns("text").append_column("token_ids", ids)
        for row_slice in block_slices(
            ids.value_lengths().to_numpy(), _TOKENS_PER_BATCH
        ):
            yield (
                encoded[row_slice].append_column(
                    "decoded", codec.decode(ids[row_slice])
                )
                if also_decode
                else encoded[row_slice]
            )


def _decode_batches(tokenizer: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        decoded = _get_codec(tokenizer.value).decode(batch["token_ids"])
        yield batch.drop_columns("token_ids").append_column("decoded", decoded)


def _apply_codec(
    df: DataFrame,
    input_col: str,
    source: Column,
    result_ddl: str,
    batch_fn,
    tokenizer_path: str,
) -> DataFrame:
    """Replace ``input_col`` with the columns that ``batch_fn`` appends, as declared in ``result_ddl``."""
    tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_path)
    result_schema = StructType.fromDDL(result_ddl)
    _check_supported(json.loads(tokenizer.value))
    passthrough_cols = df.drop(input_col, *result_schema.names).columns
    # Alias passthrough columns by position, because mapInArrow cannot handle arbitrary column names.
    input_df = df.select(
        *[quoted(name).alias(f"_{i}") for i, name in enumerate(passthrough_cols)],
        source.alias(input_col),
    )
    schema = StructType([*input_df.drop(input_col).schema, *result_schema])
    return map_batches(spread(input_df), partial(batch_fn, tokenizer), schema).toDF(
        *passthrough_cols, *result_schema.names
    )


def encode(
    docs: DataFrame, tokenizer_path: str, also_decode: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, and add the ``decoded`` text if ``also_decode`` is set.

    No special tokens are inserted, but any that appear in the text are encoded. There is no truncation or padding.
    Null or empty text yields an empty array. Other columns pass through unless they share a name with a result column.
    """
    result_ddl = "token_ids array<int>" + (", decoded string" if also_decode else "")
    return _apply_codec(
        docs,
        "text",
        text_or_empty(),
        result_ddl,
        partial(_encode_batches, also_decode),
        tokenizer_path,
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace ``token_ids`` with the ``decoded`` text, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are skipped, a null array
    yields an empty string, and invalid UTF-8 becomes U+FFFD. Other columns pass through, except one named ``decoded``.
    """
    ids = col("token_ids").cast("array<int>")
    return _apply_codec(
        df, "token_ids", ids, "decoded string", _decode_batches, tokenizer_path
    )
