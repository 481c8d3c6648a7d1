import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from flagfall.llm import language_model, queries, vocabulary
from flagfall.llm.language_model import QUANTIZATION_STEP, SmoothingConfig, TrigramModel
from flagfall.llm.ngram_trie import NgramTrie, sum_counts_by_path, build_trie_levels
from tests.llm.tables import sort_rows, table, collect_sorted_tuples

END = b""


def trigrams(text):
    tokens = [None, END, *(text or "").encode().lower().split(), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    """Dictionary-based reference implementation of the trigram model's formulas."""

    def __init__(self, texts):
        ngrams = [ngram for text in texts for ngram in trigrams(text)]
        self.count = Counter(ngram[start:] for ngram in ngrams for start in range(3))
        self.total = len(ngrams)
        self.size = len({ngram[2] for ngram in ngrams})

    def unigram(self, v):
        return (self.count[(v,)] + 1) / (self.total + self.size + 1)

    def probability(self, t, u, v):
        counts = self.count
        m2, m3 = SmoothingConfig().weights(counts[(u,)])
        bigram_prob = (counts[u, v] + m2 * self.unigram(v)) / (counts[(u,)] + m2)
        return (
            bigram_prob
            if t is None
            else (counts[t, u, v] + m3 * bigram_prob) / (counts[t, u] + m3)
        )

    def row(self, text):
        ngrams = trigrams(text)
        base_score = sum(math.log10(self.unigram(v)) for *_, v in ngrams)
        score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(self.count[(v,)] > 0 for *_, v in ngrams),
            base_score,
            score,
        )


def assert_scores(scored_df, reference_model, rows):
    actual = collect_sorted_tuples(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    expected = sort_rows((doc_id, *reference_model.row(text)) for doc_id, text in rows)
    for actual_row, (*id_and_counts, base_score, score) in zip(
        actual, expected, strict=True
    ):
        assert actual_row == (
            *id_and_counts,
            pytest.approx(base_score, rel=1e-10),
            pytest.approx(score, abs=QUANTIZATION_STEP * id_and_counts[1]),
        )


def test_reference_probabilities_sum_to_one_in_every_context():
    reference_model = ReferenceModel(["a b a b c", "", "b a b", "c"])
    words = [b"a", b"b", b"c", b"unknown"]
    for context in [(None, END), *((t, u) for t in [END, *words] for u in words)]:
        assert sum(
            reference_model.probability(*context, v) for v in [END, *words]
        ) == pytest.approx(1)


def test_trie_sums_counts_of_matching_prefixes():
    rng = np.random.default_rng(0)
    stored_paths, query_paths = rng.zipf(1.3, (2, 20_000, 3)) % 2**34 - 1
    counts = Counter(
        tuple(path[:length]) for path in stored_paths.tolist() for length in (1, 2, 3)
    )
    levels = build_trie_levels(
        sum_counts_by_path(
            np.column_stack([stored_paths, np.ones(len(stored_paths), int)])
        )
    )
    trie = NgramTrie(
        memoryview(NgramTrie.encode(levels, [level.count for level in levels])), 3
    )
    expected = [
        sum(counts[tuple(path[:length])] for length in (1, 2, 3))
        for path in query_paths.tolist()
    ]
    assert trie.sums_along(query_paths).tolist() == expected


def test_edge_case_scores_match_reference_regardless_of_sharding(
    spark, monkeypatch, tmp_path
):
    rng = random.Random(0)
    words = ["the", "The", "É", "é", "cat", "sat\xa0down", *(f"w{n}" for n in range(8))]
    train_rows = [
        (n, " ".join(rng.choices(words, k=rng.randrange(6)))) for n in range(10, 200)
    ]
    train_rows += [
        (None, "no id"),
        (None, "cat"),
        (1, None),
        (2, " \t\x0b\n"),
        (3, "the cat"),
        (3, "the cat"),
        (3, "w1"),
    ]
    train_rows += [(4, "la " * 300_000)]
    eval_rows = [*train_rows, (5, "never seen the cat"), (6, "the cat w7 w7 novel")]
    docs_df = table(
        spark,
        [(*row, 0, 0) for row in eval_rows],
        "doc_id long, text string, score int, rare int",
    )
    scored_df = TrigramModel.train(table(spark, train_rows), str(tmp_path / "a")).score(
        docs_df
    )
    assert_scores(scored_df, ReferenceModel(text for _, text in train_rows), eval_rows)

    monkeypatch.setattr(vocabulary, "BROADCAST_WORDS", 3)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 7000)
    TrigramModel.train(table(spark, train_rows), str(tmp_path / "b"))
    assert collect_sorted_tuples(
        TrigramModel.load(spark, str(tmp_path / "b")).score(docs_df)
    ) == collect_sorted_tuples(scored_df)


def test_scoring_reads_each_text_once(spark, tmp_path):
    rows = [(1, "a b c"), (2, "b c a b"), (3, "")]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = table(spark, rows)
    scored_df = TrigramModel.train(docs_df, str(tmp_path / "model")).score(
        docs_df.mapInArrow(count_rows, docs_df.schema)
    )
    assert_scores(scored_df, ReferenceModel(text for _, text in rows), rows)
    assert rows_read.value == len(rows)


def test_model_trained_on_empty_corpus_treats_all_words_as_unknown(spark, tmp_path):
    model = TrigramModel.train(table(spark, []), str(tmp_path / "model"))
    assert collect_sorted_tuples(model.score(table(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(table(spark, [])).count() == 0


def test_query_trains_only_on_training_fold(spark, small_tables):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    ]
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id, _ in rows}
    reference_model = ReferenceModel(
        text for doc_id, text in rows if not held_out[doc_id]
    )
    scored_df = spark.createDataFrame(
        queries.language_model_scores(spark, small_tables).toArrow()
    )
    assert_scores(scored_df, reference_model, rows)
    assert collect_sorted_tuples(
        scored_df, "doc_id", "held_out", "train_tokens"
    ) == sorted((*x, reference_model.total) for x in held_out.items())
