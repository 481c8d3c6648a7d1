"""Tests for benchmark decontamination. The benchmark questions defined here are synthetic."""

import re

import pyarrow.parquet as pq

from flagfall.llm import queries
from flagfall.llm.decontamination import find_leaks, remove_leaks
from tests.llm.tables import uses_python_udf, table, collect_sorted_tuples

QUESTION = "{} walks {} {} to the market, and {} walks {} {} to the mill. How much farther does {} walk than {}?"
ITEM = QUESTION.format("Ann", 12, "miles", "Bob", 7, "miles", "Ann", "Bob")


def benchmark(spark, *rows):
    return table(spark, rows, "item_id long, text string")


def test_detects_copies_and_consistent_substitutions(spark, either_join):
    texts = [
        f"Homework for today: {ITEM} Show your work.",
        ITEM.upper().replace(" ", " *\n"),
        ITEM.lower(),
        QUESTION.format("Zoë", "1,250.5", "km", "Kim", "nine", "km", "Zoë", "Kim"),
        QUESTION.format("Zoë", 3, "km", "Kim", 4, "km", "Lee", "Max"),
        QUESTION.format("Zoë", 3, "km", "Zoë", 4, "km", "Zoë", "Zoë"),
        QUESTION.format("Zoë", 3, "km", "Kim", 4, "hours", "Zoë", "Kim"),
        "Ann walks 12 miles to the market, and buys a goat there.",
    ]
    leaks_df = find_leaks(
        table(spark, list(enumerate(texts))), benchmark(spark, (40, ITEM))
    )
    assert collect_sorted_tuples(leaks_df) == [
        (0, 40, 23, 23, 3, 0),
        (1, 40, 23, 23, 0, 0),
        (2, 40, 23, 23, 0, 0),
        (3, 40, 23, 23, 0, 8),
    ]
    assert not uses_python_udf(leaks_df)


def test_short_items_require_full_match_and_numeric_items_require_exact_match(spark):
    items_df = benchmark(
        spark,
        (1, "Which river flows through Paris?"),
        (2, "Yes."),
        (3, "2 3 5 7 11 13 17 19 23"),
    )
    texts = [
        "Quiz: which river flows through Rome?",
        "Yes. Which river flows",
        "1 2 3 4 5 6 7 8 9 10",
    ]
    docs_df = table(
        spark, list(enumerate([*texts, "Primes: 2, 3, 5, 7, 11, 13, 17, 19, 23"]))
    )
    assert collect_sorted_tuples(
        find_leaks(docs_df, items_df), "doc_id", "item_id"
    ) == [(0, 1), (3, 3)]


def test_phrase_repeated_only_in_benchmark_item_counts_once(spark):
    phrase = "which of the following is the best answer"
    other_phrase = "pick one letter and write it down below"
    items_df = benchmark(
        spark,
        (1, f"{phrase} today, and {phrase} tomorrow"),
        (2, f"{other_phrase} before the bell rings again"),
    )
    texts = [
        f"We asked {phrase} to that.",
        f"{phrase} you may ask, so {other_phrase}",
        f"Say {phrase} today, and {phrase}.",
    ]
    leaks_df = find_leaks(table(spark, list(enumerate(texts))), items_df)
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id", "matched_tokens") == [
        (2, 1, 18)
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, ITEM),
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, ITEM),
        (3, ITEM),
        (3, "clean"),
        (3, "clean"),
    ]
    rows += [(4, "filler " * 200_000 + ITEM)]
    docs_df = table(
        spark,
        [(*row, 8, 9) for row in rows],
        "doc_id long, text string, doc_key int, words int",
    )
    items_df = benchmark(spark, (None, ITEM), (None, ITEM), (5, None), (6, ""))
    assert collect_sorted_tuples(
        find_leaks(docs_df, items_df), "doc_id", "item_id"
    ) == [(None, None), (3, None), (4, None)]
    assert collect_sorted_tuples(remove_leaks(docs_df, items_df)) == [
        (*row, 8, 9) for row in rows if ITEM not in (row[1] or "")
    ]
    assert remove_leaks(docs_df, benchmark(spark)).count() == len(rows)
    assert find_leaks(table(spark, []), items_df).count() == 0


def test_query_finds_documents_sharing_a_13_gram_with_a_benchmark_item(
    spark, medium_tables
):
    def read_ngrams(table_name, id_column):
        for row in pq.read_table(f"{medium_tables}/{table_name}.parquet").to_pylist():
            words = re.findall(r"[^\W_]+", row["text"].lower())
            yield row[id_column], set(zip(*(words[offset:] for offset in range(13))))

    items = list(read_ngrams("benchmark", "item_id"))
    expected = [
        (doc_id, item_id)
        for doc_id, doc_ngrams in read_ngrams("documents", "doc_id")
        for item_id, item_ngrams in items
        if doc_ngrams & item_ngrams
    ]
    assert expected and collect_sorted_tuples(
        queries.benchmark_leaks(spark, medium_tables), "doc_id", "item_id"
    ) == sorted(expected)
