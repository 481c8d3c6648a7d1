"""Tests for the corpus pipeline. All documents, including the toxic examples, are synthetic."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from flagfall.llm.queries import WORD_TOKENIZER
from tests.llm.tables import sort_rows, table, collect_sorted_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, n_lines_removed int"
QUESTION = "If {} buys {} apples and gives away half of them, how many apples does she have left in her basket?"


def make_random_text(seed, num_words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(num_words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [(n, f"{make_random_text(n)}\nAll rights reserved") for n in range(10)]
    texts += [(n, f"{make_random_text(n)} you moron") for n in range(10, 20)]
    texts += [
        (20, make_random_text(20, 20_000)),
        (21, f"{make_random_text(20, 20_000)} again"),
        (22, make_random_text(22)),
        (22, make_random_text(22)),
    ]
    texts += [
        (23, f"{make_random_text(23)} {QUESTION.format('Mia', 14)}"),
        (24, None),
        (25, ""),
        (None, make_random_text(26)),
    ]
    tables = {
        "documents": (
            [
                (n, text, None, f"site{n}" if n else None, None, 1, 2)
                for n, text in texts
            ],
            SCHEMA,
        ),
        "labels": ([(n, int(n >= 10)) for n in range(17)], "doc_id long, toxic int"),
        "benchmark": ([(0, QUESTION.format("Ann", 8))], "item_id long, text string"),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_other_columns(spark, folder):
    expected_texts = {n: make_random_text(n) for n in [*range(1, 10), 22]}
    expected_texts |= {
        0: f"{make_random_text(0)}\nAll rights reserved",
        20: make_random_text(20, 20_000),
        24: None,
        None: make_random_text(26),
    }
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    )
    result_df = corpus_pipeline.run(spark, folder)
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_chars", "score", "n_lines_removed", "token_ids"
    ) == sort_rows(
        (doc_id, text and len(text), 1, 2, reference_tokenizer.encode(text or "").ids)
        for doc_id, text in expected_texts.items()
    )


def test_stages_handle_empty_input_and_all_but_last_preserve_schema(spark, folder):
    empty_df = table(spark, [], SCHEMA)
    results = [stage(spark, empty_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(result_df.isEmpty() for result_df in results)
    assert all(result_df.dtypes == empty_df.dtypes for result_df in results[:-1])
