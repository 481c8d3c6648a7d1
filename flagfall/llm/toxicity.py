"""A toxicity classifier trained with counterfactual logit pairing to reduce identity bias (Garg et al., 2019).

Insults often name their target, so a naive classifier learns to flag any mention of a group. To counter this, each
labelled sentence with an identity term is paired with counterfactuals that substitute the other terms in the same
category, and training penalizes the difference between their logits.

The model is a sparse logistic regression over binary word and word-prefix features. Weights are non-negative, so
surrounding an insult with benign text cannot lower its score. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, log, when

from flagfall.llm.corpus import hash_sample, spread, text_or_empty
from flagfall.llm.workers import (
    Batches,
    map_batches,
    offsets_of,
    apply_text_udf,
    concat_ranges,
    run_starts,
    split_words,
    text_blocks,
)
from flagfall.sources.scratch import materialized

TOXICITY_THRESHOLD = 0.7

# Interchangeable identity terms, grouped by category: religion, sexuality, gender, origin, age and ability.
IDENTITY_TERMS = tuple(
    tuple(category.split())
    for category in (
        "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
        "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
        "bisexual gay heterosexual homosexual lesbian nonbinary queer straight transgender",
        "boy girl man woman",
        "boys girls men women",
        "african american arab asian black chinese european indian latino mexican white",
        "africans americans arabs asians europeans immigrants indians latinos mexicans refugees",
        "autistic blind deaf disabled elderly young",
    )
)

_STEM_LENGTHS = (4, 5, 6, 7)
# A feature must be at least three times as frequent in toxic texts as in non-toxic ones, with p < 0.001 in a G-test.
_LEAST_LIFT, _LEAST_G = 3, 10.83
_MAX_SWEEPS, _TOLERANCE = 60, 1e-3
_SWAPS_PER_BATCH = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for :meth:`ToxicityModel.train`.

    ``max_examples`` limits the training examples, sampled by id hash, and ``max_features`` limits the features,
    selected by significance. ``fairness`` is the penalty on the squared logit difference of each counterfactual pair,
    and ``shrinkage`` is the L1 and L2 regularization strength. Both are relative to one example's log loss.
    """

    max_examples: int = 30_000
    max_features: int = 2048
    fairness: float = 5.0
    shrinkage: float = 0.01
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


def _extract_features(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return parallel arrays of text and feature indices, sorted by text, and the vocabulary (inferred if omitted)."""
    tokens, token_counts = split_words(texts)
    tokens = tokens.dictionary_encode()
    split_tokens = pc.split_pattern_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM\pN]+"
    )
    words = split_tokens.flatten()
    word_to_token = split_tokens.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    names = [words.filter(lengths > 0)]
    parent_tokens = [word_to_token[lengths > 0]]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.filter(lengths >= length), 0, length)
        names.append(pc.binary_join_element_wise(stems, "*", ""))
        parent_tokens.append(word_to_token[lengths >= length])
    names = pa.concat_arrays(names)
    parent_tokens = np.concatenate(parent_tokens)
    vocabulary = names.unique() if vocabulary is None else vocabulary
    features = pc.index_in(names, vocabulary).fill_null(-1).to_numpy()
    features, parent_tokens = features[features >= 0], parent_tokens[features >= 0]

    feature_counts = np.bincount(parent_tokens, minlength=len(split_tokens))
    token_ids = tokens.indices.to_numpy()
    occurrences = features[np.argsort(parent_tokens)][
        concat_ranges(offsets_of(feature_counts)[token_ids], feature_counts[token_ids])
    ]
    rows = np.repeat(
        np.repeat(np.arange(len(texts)), token_counts), feature_counts[token_ids]
    )
    pairs = np.sort(rows << 32 | occurrences)
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs.astype(np.int32), vocabulary


def _feature_lists(texts: pa.Array, vocabulary: pa.Array) -> pa.ListArray:
    rows, features, _ = _extract_features(texts, vocabulary)
    return pa.ListArray.from_arrays(
        offsets_of(np.bincount(rows, minlength=len(texts))), features
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Yield a lowercased (sentence, counterfactual) pair for each swap of an identity term within its category."""
    for sentence in re.split(r"[.!?\n]+", text.lower()):
        tokens = re.split(r"(\w+)", sentence)
        unique_tokens = set(tokens)
        for category in identity_terms:
            for term, replacement in product(
                sorted(unique_tokens.intersection(category)), category
            ):
                if replacement != term:
                    yield sentence, "".join(
                        replacement if token == term else token for token in tokens
                    )


def _count_features(batches: Batches) -> Batches:
    for block in text_blocks(batches):
        rows, features, names = _extract_features(block["text"])
        toxic_counts = np.bincount(
            features, block["toxic"].to_numpy()[rows], len(names)
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "feature": names,
                "toxic": toxic_counts,
                "texts": np.bincount(features, minlength=len(names)),
            }
        )


def _featurize_batches(vocabulary: pa.Array, batches: Batches) -> Batches:
    for block in text_blocks(batches):
        yield block.drop_columns("text").append_column(
            "features", _feature_lists(block["text"], vocabulary)
        )


def _fairness_penalty_entries(
    vocabulary: pa.Array, identity_terms: Sequence[Sequence[str]], batches: Batches
) -> Batches:
    """Yield entries of the matrix M, where w'Mw is the sum of squared logit differences over counterfactual pairs."""
    term_pattern = "|".join(
        re.escape(term) for category in identity_terms for term in category
    )
    for block in text_blocks(batches):
        has_identity_term = pc.match_substring_regex(
            block["text"], rf"(^|\PL)({term_pattern})(\PL|$)", ignore_case=True
        )
        products: Counter = Counter()
        texts = block["text"].filter(has_identity_term).to_pylist()
        paired_sentences = (
            sentence
            for text in texts
            for pair in generate_counterfactuals(text, identity_terms)
            for sentence in pair
        )
        while sentences := list(islice(paired_sentences, 2 * _SWAPS_PER_BATCH)):
            feature_sets = map(
                set, _feature_lists(pa.array(sentences), vocabulary).to_pylist()
            )
            for before, after in zip(feature_sets, feature_sets):
                delta = [
                    (feature, 1 if feature in after else -1)
                    for feature in before ^ after
                ]
                products.update(
                    {
                        (row, column): a * b
                        for (row, a), (column, b) in product(delta, delta)
                    }
                )
        entries = np.array(
            [(*index, value) for index, value in products.items()], np.int64
        ).reshape(-1, 3)
        yield pa.record_batch(dict(zip(("row", "column", "value"), entries.T.copy())))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = hash_sample(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id"), limit, "doc_id"
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))


def _log_likelihood(successes: Column, trials: Column) -> Column:
    return sum(
        when(n > 0, n * log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )


def _select_significant_features(examples: DataFrame, limit: int) -> pa.Array:
    """Return up to ``limit`` features that are overrepresented in toxic texts, most significant first."""
    total_texts, total_toxic = examples.agg(
        count("*"), count_if(col("toxic") == 1)
    ).first()
    toxic_count = col("toxic")
    text_count = col("texts")
    split_log_likelihood = _log_likelihood(toxic_count, text_count) + _log_likelihood(
        total_toxic - toxic_count, total_texts - text_count
    )
    g_statistic = 2 * (
        split_log_likelihood - _log_likelihood(lit(total_toxic), lit(total_texts))
    )
    top_features = (
        map_batches(examples, _count_features, "feature string, toxic long, texts long")
        .groupBy("feature")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(text_count).alias("texts"))
        .filter(
            (g_statistic >= _LEAST_G)
            & (
                toxic_count * (total_texts - total_toxic)
                >= _LEAST_LIFT * (text_count - toxic_count) * total_toxic
            )
        )
        .orderBy(g_statistic.desc(), F.length("feature").desc(), "feature")
        .limit(limit)
    )
    return pa.array([row.feature for row in top_features.collect()], pa.string())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _descend(
    feature_lists: pa.ListArray,
    labels: np.ndarray,
    penalty: np.ndarray,
    l1_strength: float,
) -> tuple[np.ndarray, float]:
    """Minimize log loss + w' penalty w + l1_strength * sum(w) over w >= 0, by coordinate descent with Newton steps."""
    features = feature_lists.flatten().to_numpy()
    sorted_rows = feature_lists.value_parent_indices().to_numpy()[
        np.argsort(features, kind="stable")
    ]
    rows_by_feature = np.split(
        sorted_rows, np.cumsum(np.bincount(features, minlength=len(penalty)))
    )[:-1]
    weights = np.zeros(len(penalty))
    weight_sums = np.zeros(len(labels))
    bias = 0.0
    for _ in range(_MAX_SWEEPS):
        previous_weights = weights.copy()
        # Add one featureless pseudo-example per class to keep the bias finite.
        for _ in range(5):
            probs = _sigmoid(np.append(weight_sums, [0, 0]) + bias)
            bias -= np.clip(
                (probs.sum() - labels.sum() - 1) / (probs @ (1 - probs)), -2, 2
            )
        for feature, rows in enumerate(rows_by_feature):
            probs = _sigmoid(weight_sums[rows] + bias)
            gradient = (
                probs.sum()
                - labels[rows].sum()
                + 2 * penalty[feature] @ weights
                + l1_strength
            )
            if weights[feature] or gradient < 0:
                hessian = probs @ (1 - probs) + 2 * penalty[feature, feature] + 1e-9
                step = max(-weights[feature], min(2, max(-2, -gradient / hessian)))
                weights[feature] += step
                weight_sums[rows] += step
        if np.abs(weights - previous_weights).max(initial=0) < _TOLERANCE:
            break
    return weights, float(bias)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model whose ``weights`` are keyed by word, or by word prefix with a trailing ``*``."""

    weights: Mapping[str, float]
    bias: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on the texts in ``docs`` that are labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        Rows with a null id or label are skipped. An id with conflicting labels is treated as toxic, and an id with
        several texts uses the lexicographically smallest. With no training examples, every text scores 0.5.
        """
        with materialized(
            _sample_training_examples(docs, labels, config.max_examples),
            "labelled-texts",
        ) as examples:
            vocabulary = _select_significant_features(examples, config.max_features)
            schema = f"{examples.drop('text').schema.toDDL()}, features array<int>"
            feature_table = (
                map_batches(examples, partial(_featurize_batches, vocabulary), schema)
                .toArrow()
                .sort_by("doc_id")
            )
            compute_penalty_entries = partial(
                _fairness_penalty_entries, vocabulary, config.identity_terms
            )
            grouped_entries = map_batches(
                examples, compute_penalty_entries, "row long, column long, value long"
            ).groupBy("row", "column")
            penalty = config.shrinkage * np.eye(len(vocabulary))
            for row, column, value in grouped_entries.sum("value").collect():
                penalty[row, column] += config.fairness * value
        feature_lists = feature_table["features"].combine_chunks()
        targets = feature_table["toxic"].to_numpy()
        weights, bias = _descend(feature_lists, targets, penalty, config.shrinkage)
        return cls(
            {
                name: weight
                for name, weight in zip(vocabulary.to_pylist(), weights.tolist())
                if weight
            },
            bias,
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        rows, features, _ = _extract_features(
            texts, pa.array(list(self.weights), pa.string())
        )
        weights = np.array(list(self.weights.values()))
        return pa.array(
            _sigmoid(np.bincount(rows, weights[features], len(texts)) + self.bias)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 for each row's full text, replacing any existing ``score`` column.

        Null or empty texts have no features, so they get the lowest possible score.
        """
        return spread(docs).withColumn(
            "score", apply_text_udf(docs.sparkSession, self.probabilities, "double")
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged and including duplicates."""
        return spread(docs).filter(
            apply_text_udf(docs.sparkSession, self.probabilities, "double") < threshold
        )
