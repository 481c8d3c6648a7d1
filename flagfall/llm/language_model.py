"""Text scoring with an unpruned trigram language model stored in memory-mapped Elias-Fano tries.

The smoothing is hierarchical Dirichlet (MacKay and Peto, 1995), over an add-one unigram model. For words t, u, v::

    P(v | u)    = (c(u v)   + m2(u) P(v))     / (c(u)   + m2(u))
    P(v | t, u) = (c(t u v) + m3(u) P(v | u)) / (c(t u) + m3(u))

Every task can derive unigram counts from word ids, so all terms except c(t u) can be computed from the trigrams that
end in u v. The denominator with c(t u) can be applied one token earlier, when t u is the last bigram (Heafield, Koehn
and Lavie, 2012). The model can therefore be hash-partitioned exactly on a trigram's last two words, which also spreads
frequent words across all shards. No task or broadcast holds more than one shard at a time: trigrams are shuffled to
their shard instead.

Each shard's trie stores paths in the order v, u, t. A node holds the log probability delta relative to its parent.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    explode,
    lit,
    sequence,
    when,
    xxhash64,
)

from flagfall.llm import blobs
from flagfall.llm.corpus import dropping_shuffle_files
from flagfall.llm.ngram_trie import NgramTrie, sum_counts_by_path, build_trie_levels
from flagfall.llm.succinct import from_varints, to_varints
from flagfall.llm.vocabulary import Lexicon, Vocabulary
from flagfall.llm.workers import (
    Batches,
    block_slices,
    from_bytes_and_offsets,
    map_batches,
    offsets_of,
    to_bytes_and_offsets,
    run_starts,
    text_blocks,
)
from flagfall.sources.files import FileSystemClient

SHARD_TOKENS = 1 << 21
# Log probability deltas are stored as integer multiples of this step, using 8 or 9 bits each.
QUANTIZATION_STEP = 1 / 32

_NGRAM_ORDER = 3
_MIN_SHARDS = 32
_PAYLOAD_BYTES = 3 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_DOC_KEY_COLUMNS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing parameters. The backoff weights m2(u) and m3(u) are these factors times ``(c(u) + 1) ** growth``.

    The weights grow with the count because more frequent words are followed by more distinct words.
    """

    bigram: float = 20.0
    trigram: float = 2.0
    growth: float = 0.75

    def weights(self, context_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scale = (context_counts + 1.0) ** self.growth
        return self.bigram * scale, self.trigram * scale


def _unigram_probability(lexicon: Lexicon, counts: np.ndarray) -> np.ndarray:
    return (counts + 1) / (lexicon.total + lexicon.size + 1)


def _build_trigrams(
    tokens: np.ndarray, lengths: np.ndarray, pad_id: int
) -> list[np.ndarray]:
    """Return three columns: each token and its two predecessors.

    The context of a text's first token is ``pad_id`` followed by the end-of-text token.
    """
    columns = [tokens, np.roll(tokens, 1), np.roll(tokens, 2)]
    columns[2][offsets_of(lengths)[:-1]] = pad_id
    return columns


def _pack_trigrams(
    rows: np.ndarray, shards: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Serialize rows into one ``trigrams`` payload per ``shard``.

    Returns the payloads, the indices that sort the rows by shard, and each payload's start in that order.
    """
    last, middle = rows.view(np.uint64).T[:2]
    shard = (
        ((last * _HASH_MULTIPLIER + middle) * _HASH_MULTIPLIER >> 32) % shards
    ).astype(np.min_scalar_type(shards))
    order = np.argsort(shard, kind="stable")
    starts = run_starts(shard[order])
    data, ends = to_varints(rows.take(order, axis=0).ravel())
    packed = from_bytes_and_offsets(
        data, np.concatenate([[0], ends[starts[1:] * rows.shape[1] - 1], [len(data)]])
    )
    return (
        pa.record_batch(
            {"shard": shard[order[starts]].astype(np.int64), "trigrams": packed}
        ),
        order,
        starts,
    )


def _group_by_shard(batches: Batches) -> Iterator[tuple[int, Batches]]:
    """Yield each shard with its payloads in size-bounded chunks. The input must be sorted by shard."""

    def iter_chunks():
        for batch in batches:
            for start, end in pairwise(
                [*run_starts(batch["shard"].to_numpy()), len(batch)]
            ):
                shard_batch = batch[start:end]
                for rows in block_slices(
                    pc.binary_length(shard_batch["trigrams"]).to_numpy(), _PAYLOAD_BYTES
                ):
                    yield shard_batch["shard"][0].as_py(), shard_batch[rows]

    return (
        (shard, map(itemgetter(1), group))
        for shard, group in groupby(iter_chunks(), itemgetter(0))
    )


def _unpack_trigrams(payloads: pa.RecordBatch, width: int) -> np.ndarray:
    return from_varints(to_bytes_and_offsets(payloads["trigrams"])[0]).reshape(
        -1, width
    )


@dataclass(frozen=True)
class _ExecutorTasks:
    """Training and scoring steps that run on the executors."""

    folder: str
    shards: int
    smoothing: SmoothingConfig
    lexicon: Broadcast

    def _file(self, shard: int) -> str:
        return f"{self.folder}/tries/{shard:08d}.trie"

    def count_trigrams(self, batches: Batches) -> Batches:
        lexicon = self.lexicon.value
        for block in text_blocks(batches):
            ids, codes, lengths = lexicon.identify(block)
            # Block-local codes need fewer bits than word ids, so three of them usually fit in one sort key.
            rows = sum_counts_by_path(
                np.column_stack(
                    [*_build_trigrams(codes, lengths, len(ids)), np.ones_like(codes)]
                )
            )
            words = np.append(ids, lexicon.size).take(rows[:, :-1])
            yield _pack_trigrams(np.column_stack([words, rows[:, -1]]), self.shards)[0]

    def _trie(self, rows: np.ndarray) -> bytes:
        lexicon = self.lexicon.value
        unigrams, bigrams, trigrams = levels = build_trie_levels(rows)
        word_counts = lexicon.counts(unigrams.word)
        context_counts = lexicon.counts(bigrams.word)
        m2, m3 = self.smoothing.weights(context_counts)
        prior = m2 * _unigram_probability(lexicon, word_counts)[bigrams.parent]
        # Unless the text ends here, this bigram is the next token's context, so apply that denominator now.
        inverse_next_m3 = (
            (unigrams.word != lexicon.end) / self.smoothing.weights(word_counts)[1]
        )[bigrams.parent]
        bigram_deltas = np.log10(
            (1 + bigrams.count / prior) / (1 + bigrams.count * inverse_next_m3)
        )
        prior = (m3 * (bigrams.count + prior) / (context_counts + m2))[trigrams.parent]
        trigram_deltas = np.log10(
            1 + (trigrams.word != lexicon.size) * trigrams.count / prior
        )
        values = np.zeros(len(unigrams.word)), bigram_deltas, trigram_deltas
        return NgramTrie.encode(
            levels,
            [np.rint(value / QUANTIZATION_STEP).astype(np.int16) for value in values],
        )

    def build_tries(self, batches: Batches) -> Batches:
        for shard, chunks in _group_by_shard(batches):
            buffered, max_rows = [], 2 * SHARD_TOKENS
            for payloads in chunks:
                buffered.append(_unpack_trigrams(payloads, _NGRAM_ORDER + 1))
                # Aggregate early to limit memory use: every block emits the same trigrams for a hot bigram.
                if sum(map(len, buffered)) > max_rows:
                    buffered = [sum_counts_by_path(np.concatenate(buffered))]
                    max_rows = max(max_rows, 2 * len(buffered[0]))
            buffered = np.concatenate(buffered)
            blobs.write_atomic(self._file(shard), trie := self._trie(buffered))
            yield pa.record_batch({"bytes": [len(trie)]})

    def _word_scores(
        self, ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the per-text score components that depend only on unigram counts."""
        lexicon = self.lexicon.value
        counts = lexicon.counts(ids)
        starts = offsets_of(lengths)[:-1]
        terms = {
            "n_known": (counts > 0).astype(np.int64),
            "base_score": np.log10(_unigram_probability(lexicon, counts)),
            # Each token is a context exactly once; the end-of-text token is the context of the first token.
            "backoff": -np.log10(1 + counts / self.smoothing.weights(counts)[0]),
        }
        return {"n_tokens": lengths} | {
            name: np.add.reduceat(term.take(codes), starts)
            for name, term in terms.items()
        }

    def ask_shards(self, batches: Batches) -> Batches:
        """Build per-shard trigram lookup requests, with the source documents run-length encoded by ``runs``.

        One request per block also includes the unigram scores in ``words``, so texts are tokenized only once.
        """
        lexicon = self.lexicon.value
        for block in text_blocks(batches):
            ids, codes, lengths = lexicon.identify(block)
            paths = np.column_stack(
                _build_trigrams(ids.take(codes), lengths, lexicon.size)
            )
            requests, order, starts = _pack_trigrams(paths, self.shards)
            rows = np.repeat(np.arange(len(block), dtype=np.int32), lengths)[order]
            runs = np.union1d(starts, run_starts(rows))
            offsets = np.append(np.searchsorted(runs, starts), len(runs))
            doc_keys = {name: block[name].take(rows[runs]) for name in _DOC_KEY_COLUMNS}
            for name, values in (
                doc_keys | {"runs": np.diff(runs, append=len(rows)).astype(np.int32)}
            ).items():
                requests = requests.append_column(
                    name, pa.ListArray.from_arrays(offsets, values)
                )
            unigram_scores = {
                name: block[name] for name in _DOC_KEY_COLUMNS
            } | self._word_scores(ids, codes, lengths)
            score_offsets = offsets_of(
                len(block) * (np.arange(len(requests)) == len(codes) % len(requests))
            )
            unigram_scores = pa.ListArray.from_arrays(
                score_offsets, pa.record_batch(unigram_scores).to_struct_array()
            )
            yield requests.append_column("words", unigram_scores)

    def answer(self, batches: Batches) -> Batches:
        for shard, chunks in _group_by_shard(batches):
            trie = NgramTrie(blobs.mmap_or_read(self._file(shard)), _NGRAM_ORDER)
            for requests in chunks:
                starts = offsets_of(requests["runs"].flatten().to_numpy())[:-1]
                deltas = np.add.reduceat(
                    trie.sums_along(_unpack_trigrams(requests, _NGRAM_ORDER)), starts
                )
                results = pa.table(
                    {name: requests[name].flatten() for name in _DOC_KEY_COLUMNS}
                    | {"quanta": deltas}
                )
                unigram_scores = pa.Table.from_struct_array(requests["words"].flatten())
                yield from pa.concat_tables(
                    [unigram_scores, results], promote_options="default"
                ).combine_chunks().to_batches()


class TrigramModel:
    """A trigram model stored in a folder accessible to all executors. Create one with :meth:`train` or :meth:`load`.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end-of-text token is appended to each text.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        folder: str,
        shards: int,
        smoothing: SmoothingConfig,
    ):
        self.vocabulary = vocabulary
        self._tasks = _ExecutorTasks(folder, shards, smoothing, vocabulary.shared)

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        smoothing: SmoothingConfig = SmoothingConfig(),
    ) -> TrigramModel:
        """Train on every row of ``docs``, including duplicates, and save the model to a new ``folder``.

        Null text is treated as empty. A model trained on no rows has an empty vocabulary and scores every text as 0.
        """
        spark = docs.sparkSession
        folder = blobs.resolve_new_directory(spark, folder)
        with dropping_shuffle_files(spark):
            vocabulary = Vocabulary.count(docs, f"{folder}/words")
            shards = max(
                _MIN_SHARDS, math.ceil(vocabulary.lexicon.total / SHARD_TOKENS)
            )
            model = cls(vocabulary, folder, shards, smoothing)
            payloads = map_batches(
                vocabulary.prepare(docs),
                model._tasks.count_trigrams,
                "shard long, trigrams binary",
            )
            # Write a file even for empty shards, so a missing file raises an error instead of lowering scores.
            payloads = payloads.union(
                spark.range(shards, numPartitions=1).select("id", lit(b""))
            )
            partitioned = payloads.repartitionById(shards, col("shard").cast("int"))
            size = (
                map_batches(partitioned, model._tasks.build_tries, "bytes long")
                .agg(F.sum("bytes"))
                .first()[0]
            )
        settings = {
            "shards": shards,
            "smoothing": asdict(smoothing),
            "trie_bytes": size,
        }
        FileSystemClient(spark).write_text(f"{folder}/model.json", json.dumps(settings))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrigramModel:
        fs = FileSystemClient(spark)
        folder, settings = fs.absolute(folder), json.loads(
            fs.read_text(f"{folder}/model.json")
        )
        return cls(
            Vocabulary(spark, f"{folder}/words"),
            folder,
            settings["shards"],
            SmoothingConfig(**settings["smoothing"]),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, two log10 probabilities and ``perplexity`` for each row.

        ``n_known`` counts in-vocabulary tokens. ``base_score`` is the exact add-one unigram score. ``score`` is the
        trigram score, accurate to within :data:`QUANTIZATION_STEP` per token. Null or empty text counts as a single
        end-of-text token. Duplicate rows and rows with a null or duplicate id are each scored independently. Other
        columns are ignored.
        """
        # This hash is shuffled to every shard. When there is an id, a short hash is enough to distinguish texts.
        text_hash = when(col("doc_id").isNull(), xxhash64("text")).otherwise(
            crc32("text")
        )
        texts = self.vocabulary.prepare(docs).withColumn("text_hash", text_hash)
        key_schema = "doc_id long, text_hash long"
        unigram_schema = (
            "n_tokens long, n_known long, base_score double, backoff double"
        )
        request_schema = "shard long, trigrams binary, doc_id array<long>, text_hash array<long>, runs array<int>"
        request_schema += f", words array<struct<{key_schema}, {unigram_schema}>>"
        # Any task can memory-map any trie, so requests for a skewed shard can be split across tasks.
        requests = map_batches(texts, self._tasks.ask_shards, request_schema).hint(
            "rebalance", "shard"
        )
        num_copies = count("n_tokens")
        return (
            map_batches(
                requests.sortWithinPartitions("shard"),
                self._tasks.answer,
                f"{key_schema}, {unigram_schema}, quanta long",
            )
            .groupBy(*_DOC_KEY_COLUMNS)
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("n_tokens", "n_known", "base_score")
                ],
                (
                    F.max("base_score")
                    + F.max("backoff")
                    + QUANTIZATION_STEP * F.sum("quanta") / num_copies
                ).alias("score"),
                num_copies.alias("copies"),
            )
            .withColumn("copies", explode(sequence(lit(1), "copies")))
            .withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
            .drop("text_hash", "copies")
        )
