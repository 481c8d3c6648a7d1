"""Tokenized training data: token ids concatenated in document order, with Elias-Fano encoded document boundaries.

A store is a folder of shards and a Parquet ``manifest`` that lists them in order. Each shard consists of two files:

- ``NAME.bin`` contains raw little-endian token ids, as uint16 if the vocabulary fits and uint32 otherwise.
- ``NAME.idx`` contains two :class:`~flagfall.llm.succinct.EliasFano` sequences: the document boundaries, and the
  document ids relative to the shard's first id. For 1,000-token documents, an offset takes 12 bits instead of 64.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from flagfall.llm import blobs
from flagfall.llm.chunks import ChunkEncoder, broadcast_tokenizer
from flagfall.llm.corpus import (
    dropping_shuffle_files,
    get_shuffle_partitions,
    text_or_empty,
)
from flagfall.llm.succinct import EliasFano, read_structures
from flagfall.llm.workers import (
    BLOCK_BYTES,
    Batches,
    block_slices,
    from_bytes_and_offsets,
    map_batches,
    offsets_of,
    text_blocks,
)
from flagfall.sources.files import FileSystemClient
from flagfall.sources.scratch import unique_suffix

SHARD_TOKENS = 1 << 26

_MANIFEST_INT_COLUMNS = (
    "task",
    "sequence",
    "id_bytes",
    "first_doc_id",
    "n_docs",
    "n_without_id",
    "n_tokens",
    "index_bytes",
)
_MANIFEST_SCHEMA = pa.schema(
    [("name", pa.string()), *((name, pa.int64()) for name in _MANIFEST_INT_COLUMNS)]
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> tuple[ChunkEncoder, int]:
    """Return the encoder and its maximum token id, cached per worker and reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(chunks: list[str]) -> list[bytes]:
        return [
            array("i", encoding.ids).tobytes()
            for encoding in tokenizer.encode_batch_fast(
                chunks, add_special_tokens=False
            )
        ]

    return ChunkEncoder(tokenizer_json, encode), max(tokenizer.get_vocab().values())


def _write_shards(
    folder: str, tokenizer: Broadcast, end_id: int, shard_tokens: int, batches: Batches
) -> Batches:
    """Stream one partition's documents into shards, yielding a manifest row for each shard."""
    encode, max_token_id = _get_encoder(tokenizer.value)
    token_dtype = np.dtype("<u2" if max(max_token_id, end_id) < 1 << 16 else "<u4")
    partition_id = TaskContext.get().partitionId()
    blocks = text_blocks(batches)
    for shard_index, first_block in enumerate(blocks):
        name = f"{partition_id:06d}-{shard_index:04d}-{unique_suffix()}"
        doc_ids = []
        lengths = []
        with blobs.create(f"{folder}/{name}.bin") as file:
            for block in chain([first_block], blocks):
                encoded = encode(block["text"])
                offsets = encoded.offsets.to_numpy()
                file.write(
                    np.insert(
                        encoded.values.to_numpy().astype(token_dtype),
                        offsets[1:],
                        end_id,
                    )
                )
                doc_ids.append(pa.concat_arrays([block["doc_id"]]))
                lengths.append(np.diff(offsets) + 1)
                if file.tell() >= shard_tokens * token_dtype.itemsize:
                    break
        boundaries = offsets_of(np.concatenate(lengths))
        doc_ids = pa.concat_arrays(doc_ids)
        non_null_ids = doc_ids.drop_null().to_numpy()
        first_doc_id = non_null_ids[0] if len(non_null_ids) else 0
        with blobs.create(f"{folder}/{name}.idx") as file:
            index_bytes = file.write(
                EliasFano.encode(boundaries)
                + EliasFano.encode(non_null_ids - first_doc_id)
            )
        row = (
            name,
            partition_id,
            shard_index,
            token_dtype.itemsize,
            first_doc_id,
            len(doc_ids),
            doc_ids.null_count,
            boundaries[-1],
            index_bytes,
        )
        yield pa.record_batch([[value] for value in row], _MANIFEST_SCHEMA)


class ShardReader:
    """Random-access reader for one shard, built from its row in :meth:`TokenStore.shards`. Does not require Spark."""

    def __init__(self, entry):
        self._entry = entry
        self.ids = np.frombuffer(
            blobs.mmap_or_read(f"{entry['path']}.bin"), f"<u{entry['id_bytes']}"
        )
        self.boundaries, self._doc_ids = read_structures(
            blobs.mmap_or_read(f"{entry['path']}.idx"), EliasFano, EliasFano
        )

    def __len__(self) -> int:
        return self.boundaries.size - 1

    def __getitem__(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at ``doc_index`` in this shard."""
        start, end = self.boundaries[range(len(self))[doc_index] + np.arange(2)]
        return self.ids[start:end]

    def doc_ids(self, doc_indices: np.ndarray) -> pa.Array:
        """Return the ``doc_id`` of each document at ``doc_indices`` in this shard."""
        id_indices = doc_indices - self._entry["n_without_id"]
        ids = np.zeros(len(doc_indices), np.int64)
        ids[id_indices >= 0] = (
            self._doc_ids[id_indices[id_indices >= 0]] + self._entry["first_doc_id"]
        )
        return pa.array(ids, mask=id_indices < 0)

    def documents_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the document that contains each token offset in this shard."""
        return self.boundaries.successors(offsets + 1)[0] - 1

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield this shard's rows of :meth:`TokenStore.documents` as record batches."""
        boundaries = self.boundaries[np.arange(len(self) + 1)]
        for block in block_slices(np.diff(boundaries), BLOCK_BYTES // 4):
            offsets = boundaries[block.start : block.stop + 1]
            token_ids = from_bytes_and_offsets(
                self.ids[offsets[0] : offsets[-1]].astype("<u4"),
                4 * (offsets - offsets[0]),
            )
            doc_ids = self.doc_ids(np.arange(block.start, block.stop))
            yield pa.record_batch(
                [
                    doc_ids,
                    self._entry["start"] + offsets[:-1],
                    np.diff(offsets),
                    token_ids,
                ],
                _DOCUMENT_SCHEMA,
            )


def _read_shards(manifest: Batches) -> Batches:
    return (
        batch
        for entries in manifest
        for entry in entries.to_pylist()
        for batch in ShardReader(entry).batches()
    )


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> TokenStore:
        """Tokenize each text with the tokenizers library, append ``end_id``, and write in ascending ``doc_id`` order.

        ``folder`` must be new and accessible from every executor. A shard is closed once it reaches ``shard_tokens``
        tokens; documents never span shards. A null or empty text is stored as just ``end_id``. Null ids sort first,
        rows with the same id are ordered by text hash, and duplicate rows are kept. Other input columns are ignored.
        """
        spark = docs.sparkSession
        folder = blobs.resolve_new_directory(spark, folder)
        sort_keys = (col("doc_id"), xxhash64("text"))
        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        write_partition = partial(
            _write_shards,
            folder,
            broadcast_tokenizer(spark, tokenizer_path),
            end_id,
            shard_tokens,
        )
        with dropping_shuffle_files(spark):
            map_batches(
                sorted_texts, write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
            ).write.parquet(f"{folder}/manifest")
        return cls(spark, folder)

    def shards(self) -> DataFrame:
        """Return the manifest, adding each shard's ``path`` (without extension) and global token offset ``start``."""
        folder = FileSystemClient(self.spark).absolute(self.folder)
        manifest = self.spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
            FileSystemClient.literal(f"{folder}/manifest")
        )
        start = F.sum("n_tokens").over(Window.orderBy("task", "sequence")) - col(
            "n_tokens"
        )
        return manifest.withColumns(
            {"path": concat(lit(f"{folder}/"), "name"), "start": start}
        )

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, global offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
        num_partitions = get_shuffle_partitions(self.spark)
        return map_batches(
            self.shards().repartition(num_partitions),
            _read_shards,
            from_arrow_schema(_DOCUMENT_SCHEMA),
        )
