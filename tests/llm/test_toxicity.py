"""Tests for the toxicity classifier. All toxic examples are synthetic."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq

from flagfall.llm import queries
from flagfall.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    TrainingConfig,
    generate_counterfactuals,
)
from tests.llm.tables import table, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
GROUPS = (("elves", "dwarves", "giants"),)


def train_model(spark, examples, **config_kwargs):
    docs = table(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = table(
        spark, [(n, toxic) for n, (_, toxic) in enumerate(examples)], LABELS_SCHEMA
    )
    return ToxicityModel.train(docs, labels, TrainingConfig(**config_kwargs))


def predict_scores(model, *texts):
    return model.probabilities(pa.array(texts)).to_pylist()


def test_counterfactuals_swap_whole_terms_in_matching_sentences_only():
    assert list(
        generate_counterfactuals("Shelves are full. Elves help elves!", GROUPS)
    ) == [
        (" elves help elves", " dwarves help dwarves"),
        (" elves help elves", " giants help giants"),
    ]


def test_fairness_penalty_allows_neutral_mentions_and_still_flags_insults(spark):
    # Biased training set: every insult targets one group, which never appears in the non-toxic examples.
    examples = [
        (f"those elves are {insult}", 1) for insult in ("vermin", "fools", "filth")
    ] * 12
    examples += [
        (f"those {group} are {word}", 0)
        for group in ("dwarves", "people")
        for word in ("here", "kind")
    ] * 20
    baseline, fair = (
        train_model(spark, examples, identity_terms=GROUPS, **kwargs)
        for kwargs in ({"fairness": 0}, {})
    )
    assert predict_scores(baseline, "My neighbours are elves.")[0] >= TOXICITY_THRESHOLD
    assert predict_scores(fair, "My neighbours are elves.")[0] < 0.1
    assert min(predict_scores(fair, "Elves are vermin.", "Giants are VERMIN!")) > 0.9


def test_handles_null_empty_duplicate_and_oversized_rows(spark):
    rows = [(n, f"you moron {n}" if n % 2 else f"you there {n}") for n in range(10, 40)]
    rows += [
        (None, "moron"),
        (1, None),
        (2, ""),
        (3, "hello"),
        (3, "hello"),
        (4, "you there " * 200_000 + "#MORON#"),
    ]
    docs = table(
        spark,
        [(*row, "x", 1) for row in rows],
        "doc_id long, text string, score string, toxic int",
    )
    labels = [
        *((n, n % 2) for n in range(10, 40)),
        (None, 0),
        (1, 0),
        (2, None),
        (3, 0),
        (11, 0),
        (12, 7),
        (99, 1),
    ]
    model = ToxicityModel.train(
        docs, table(spark, labels, LABELS_SCHEMA), TrainingConfig(max_examples=25)
    )
    scored = collect_sorted_tuples(
        model.score(docs.filter("doc_id < 10 OR doc_id IS NULL")), "doc_id", "score"
    )
    assert [(doc_id, round(score)) for doc_id, score in scored] == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 0),
        (4, 1),
    ]
    assert collect_sorted_tuples(model.drop_toxic(docs).filter("doc_id < 10")) == [
        (*row, "x", 1) for row in rows[-5:-1]
    ]
    assert model.score(table(spark, [])).count() == 0


def test_empty_training_set_yields_neutral_scores(spark):
    assert predict_scores(train_model(spark, []), "", "anything") == [0.5, 0.5]


def test_toxicity_query_is_accurate_on_holdout_set(spark, medium_tables):
    scored = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, medium_tables).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scored.items()
    )
    labels = pq.read_table(f"{medium_tables}/labels.parquet").to_pylist()
    outcomes = [
        (row["toxic"], scored[row["doc_id"]].predicted)
        for row in labels
        if scored[row["doc_id"]].held_out
    ]
    assert outcomes.count((1, 1)) >= outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)
