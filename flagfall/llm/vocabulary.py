"""Corpus vocabulary with word ids assigned in descending order of frequency.

This ordering gives frequent words compact encodings and makes a word's count a step function of its id. A corpus of N
tokens has fewer than sqrt(2 N) distinct counts, so the whole id-to-count mapping fits in each task's memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    monotonically_increasing_id,
    shiftright,
    struct,
)
from xxhash import xxh64_intdigest

from flagfall.llm.corpus import DOC_KEY, doc_key, spread, text_or_empty
from flagfall.llm.workers import Batches, map_batches, split_words, text_blocks
from flagfall.operators.joins import lookup_join
from flagfall.sources.files import FileSystemClient
from flagfall.sources.scratch import materialize, materialized

# Number of most frequent words whose ids are broadcast (64 MB). Rarer words are resolved with a join.
BROADCAST_WORDS = 1 << 22

# Words are keyed by their 64-bit hash. The end-of-text token is the empty string.
_END_TOKEN_HASH = np.uint64(xxh64_intdigest(b"")).astype(np.int64).item()
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the token count of each text."""
    words, counts = split_words(texts)
    words = words.dictionary_encode()
    distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct)).view(
        np.int64
    )
    return (
        np.append(hashes, _END_TOKEN_HASH),
        np.insert(words.indices.to_numpy(), np.cumsum(counts), len(hashes)),
        counts + 1,
    )


def _lookup_ids(
    hashes: np.ndarray,
    ids: np.ndarray,
    query_hashes: np.ndarray,
    default: np.ndarray | int,
) -> np.ndarray:
    """Look up the id of each query hash in the sorted ``hashes``, using ``default`` where there is no match."""
    if not len(hashes):
        return np.broadcast_to(default, len(query_hashes))
    # Search in ascending order for better CPU cache locality.
    order = np.argsort(query_hashes)
    positions = np.empty(len(query_hashes), np.int64)
    positions[order] = np.minimum(
        np.searchsorted(hashes, query_hashes[order]), len(hashes) - 1
    )
    return np.where(hashes[positions] == query_hashes, ids[positions], default)


@dataclass(frozen=True)
class Lexicon:
    """Lookup data broadcast to every task: the ids of frequent words and the count for every id.

    ``size`` is the vocabulary size and ``total`` the token count. Out-of-vocabulary words get id ``size`` and count 0.
    """

    hashes: np.ndarray
    ids: np.ndarray
    step_ends: np.ndarray
    step_counts: np.ndarray
    size: int
    total: int

    @property
    def end(self) -> int:
        return _lookup_ids(
            self.hashes, self.ids, np.array([_END_TOKEN_HASH]), self.size
        )[0]

    def counts(self, ids: np.ndarray) -> np.ndarray:
        return self.step_counts[np.searchsorted(self.step_ends, ids, "right")]

    def identify(
        self, block: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode a :meth:`Vocabulary.prepare` block as distinct token ids, indices into them, and tokens per text."""
        hashes, codes, lengths = _tokenize(block["text"])
        ids = _lookup_ids(self.hashes, self.ids, hashes, self.size)
        if "rare" in block.column_names:
            rare_hashes, rare_ids = (
                field.to_numpy() for field in block["rare"].flatten().flatten()
            )
            order = np.argsort(rare_hashes)
            ids = _lookup_ids(rare_hashes[order], rare_ids[order], hashes, ids)
        return ids, codes, lengths


def _count_words(batches: Batches) -> Batches:
    for block in text_blocks(batches):
        hashes, codes, _ = _tokenize(block["text"])
        yield pa.record_batch({"word": hashes, "count": np.bincount(codes)})


def _extract_rare_words(broadcast_lexicon: Broadcast, batches: Batches) -> Batches:
    lexicon = broadcast_lexicon.value
    for block in text_blocks(batches):
        hashes, codes, lengths = _tokenize(block["text"])
        is_rare = (_lookup_ids(lexicon.hashes, lexicon.ids, hashes, -1) < 0)[codes]
        packed_pairs = np.unique(
            np.repeat(np.arange(len(block)), lengths)[is_rare] * len(hashes)
            + codes[is_rare]
        )
        row_indices, word_indices = np.divmod(packed_pairs, len(hashes))
        yield pa.record_batch(
            {DOC_KEY: block[DOC_KEY].take(row_indices), "word": hashes[word_indices]}
        )


@dataclass(frozen=True)
class Vocabulary:
    """A Parquet table mapping each ``word`` hash to its ``word_id`` and ``count``."""

    spark: SparkSession
    folder: str

    @classmethod
    def count(cls, docs: DataFrame, folder: str) -> Vocabulary:
        """Build and save the vocabulary of ``docs``, counting ASCII-lowercased words plus one end token per text."""
        counts = map_batches(
            spread(docs.select(text_or_empty().alias("text"))),
            _count_words,
            "word long, count long",
        )
        ranked = (
            counts.groupBy("word")
            .agg(F.sum("count").alias("count"))
            .orderBy(desc("count"), "word")
        )
        with materialized(
            ranked.withColumn("place", monotonically_increasing_id()), "words"
        ) as words:
            words = words.withColumn("part", shiftright("place", _ROW_BITS))
            offset = F.sum("count").over(Window.orderBy("part")) - col("count")
            partition_offsets = (
                words.groupBy("part").count().select("part", offset.alias("first_id"))
            )
            word_id = col("first_id") + col("place") % (1 << _ROW_BITS)
            indexed = words.join(broadcast(partition_offsets), "part").select(
                "word", word_id.alias("word_id"), "count"
            )
            indexed.write.parquet(folder)
        return cls(docs.sparkSession, folder)

    def table(self) -> DataFrame:
        return self.spark.read.schema("word long, word_id long, count long").parquet(
            FileSystemClient.literal(self.folder)
        )

    @cached_property
    def lexicon(self) -> Lexicon:
        frequent = self.table().filter(
            (col("word_id") < BROADCAST_WORDS) | (col("word") == _END_TOKEN_HASH)
        )
        hashes, ids = (
            column.to_numpy()
            for column in frequent.select("word", "word_id").toArrow().columns
        )
        count_histogram = self.table().groupBy("count").agg(F.count("*")).collect()
        counts, num_words = np.array([*sorted(count_histogram, reverse=True), (0, 0)]).T
        order = np.argsort(hashes)
        return Lexicon(
            hashes[order],
            ids[order],
            np.cumsum(num_words[:-1]),
            counts,
            int(num_words.sum()),
            int(counts @ num_words),
        )

    @cached_property
    def shared(self) -> Broadcast:
        """The lexicon as a broadcast variable."""
        return self.spark.sparkContext.broadcast(self.lexicon)

    def prepare(self, docs: DataFrame) -> DataFrame:
        """Select ``doc_id`` and ``text``, adding each text's ``rare`` word ids if the lexicon is incomplete."""
        texts = spread(
            docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        )
        if len(self.lexicon.ids) == self.lexicon.size:
            return texts
        texts = texts.select("*", doc_key())
        schema = texts.select(DOC_KEY).schema.add("word", "long")
        rare_words = map_batches(
            texts, partial(_extract_rare_words, self.shared), schema
        ).join(self.table(), "word")
        rare_by_doc = rare_words.groupBy(DOC_KEY).agg(
            collect_set(struct("word", "word_id")).alias("rare")
        )
        return lookup_join(
            texts, materialize(rare_by_doc, "rare-words"), [DOC_KEY], "left"
        ).drop(DOC_KEY)
