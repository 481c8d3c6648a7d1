from pyspark.sql.functions import concat, explode, lit, sequence

from flagfall.crosscheck import get_query_sql
from flagfall.llm import queries
from flagfall.llm.boilerplate import (
    remove_boilerplate,
    build_site_sketches,
    find_boilerplate_lines,
)
from tests.comparing import assert_matches_sql
from tests.llm.tables import uses_python_udf, table, collect_sorted_tuples

SCHEMA = "doc_id long, text string, source string"


def test_removes_lines_by_distinct_site_count_not_frequency(spark, either_join):
    rows = [
        (1, "Menu\nfirst\n\nMenu", "a"),
        (2, "second\n\n  Menu\r", "b"),
        (3, "Menu\n\nthird\npair", "c"),
    ]
    rows += [(doc_id, "own footer\n" * doc_id + "pair", "a") for doc_id in range(4, 9)]
    cleaned_df = remove_boilerplate(table(spark, rows, SCHEMA), min_sites=3)
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "n_lines_removed") == [
        (1, "first\n", 2),
        (2, "second\n", 1),
        (3, "\nthird\npair", 1),
        *[(doc_id, "own footer\n" * doc_id + "pair", 0) for doc_id in range(4, 9)],
    ]
    assert not uses_python_udf(cleaned_df)


def test_keep_first_preserves_one_copy_of_mirrored_text(spark):
    docs_df = table(
        spark,
        [(doc_id, "news\nmore news", f"site{doc_id}") for doc_id in (7, 5, 6)],
        SCHEMA,
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=3, keep_first=True)
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (5, "news\nmore news"),
        (6, ""),
        (7, ""),
    ]


def test_counts_near_threshold_are_exact_with_and_without_precomputed_sketches(spark):
    site_counts = [100, *range(1995, 2006), 5000]
    docs_df = table(spark, [(n,) for n in site_counts], "n long").select(
        concat(lit("line "), "n").alias("text"),
        explode(sequence(lit(1), "n")).alias("source"),
    )
    crawl_sketches_df = build_site_sketches(docs_df.filter("source <= 1500")).union(
        build_site_sketches(docs_df.filter("source > 1000"))
    )
    for sketches_df in (None, crawl_sketches_df):
        *exact_rows, estimated_row = collect_sorted_tuples(
            find_boilerplate_lines(docs_df, 2000, sketches=sketches_df),
            "n_sites",
            "exact",
        )
        assert exact_rows == [(n, True) for n in range(2000, 2006)]
        assert 4500 < estimated_row[0] < 5500 and not estimated_row[1]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"x\nline {n}" for n in range(40_000))
    rows = [
        (None, "x\nno id", None),
        (1, None, "a"),
        (2, "", "a"),
        (3, "x", "a"),
        (3, "x", "a"),
        (3, "y\nx", "a"),
    ]
    rows += [(4, long_text, None)]
    docs_df = table(
        spark,
        [(*row, 7, 8, 9) for row in rows],
        f"{SCHEMA}, n_lines_removed int, line_hash int, doc_key int",
    )
    assert collect_sorted_tuples(
        remove_boilerplate(docs_df, min_sites=2).drop("source")
    ) == [
        (None, "no id", 1, 8, 9),
        (1, None, 0, 8, 9),
        (2, "", 0, 8, 9),
        (3, "", 1, 8, 9),
        (3, "", 1, 8, 9),
        (3, "y", 1, 8, 9),
        (4, long_text.replace("x\n", ""), 40_000, 8, 9),
    ]
    assert remove_boilerplate(table(spark, [], SCHEMA), keep_first=True).count() == 0


def test_query_matches_reference_sql(spark, medium_tables):
    cleaned_df = queries.boilerplate_removal(spark, medium_tables)
    assert_matches_sql(
        cleaned_df, get_query_sql(queries.boilerplate_removal), medium_tables
    )
