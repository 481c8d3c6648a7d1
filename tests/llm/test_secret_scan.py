"""Tests for secret scanning. All credentials are synthetic random strings."""

import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from flagfall.llm.forest import SqlForest
from flagfall.llm.secret_scan import DICTIONARY, SecretScanner, find_candidates
from tests.llm.tables import uses_python_udf, table, collect_sorted_tuples

SCHEMA = "doc_id long, text string, source string"
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def make_synthetic_documents(seed, count):
    """Yield labelled rows with one candidate each. Each negative differs from a secret in only one respect."""
    rng = random.Random(seed)
    for doc_id in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 40))
        )
        phrase = "".join(word.title() for word in rng.choices(DICTIONARY, k=6))
        text, path, is_secret = rng.choice(
            [
                (f'then api_key = "{key}" is set', "app/main.py", True),
                (f"log in with password={key.lower()} today", "deploy/.env", True),
                (f'then api_key = "{phrase}" is set', "app/main.py", False),
                (f'then checksum = "{key}" is set', "app/main.py", False),
                (f'then api_key = "{key}" is set', "tests/fixtures.py", False),
            ]
        )
        yield doc_id, "É😀 " * (doc_id % 5) + text, path, is_secret


def test_trained_scanner_distinguishes_unseen_secrets_from_hard_negatives(spark):
    train_df = table(
        spark, list(make_synthetic_documents(0, 600)), f"{SCHEMA}, is_secret boolean"
    )
    scanner = SecretScanner.train(
        find_candidates(train_df).join(
            train_df.select("doc_id", "is_secret"), "doc_id"
        ),
        max_examples=500,
    )
    eval_rows = list(make_synthetic_documents(1, 300))
    findings_df = scanner.scan(table(spark, eval_rows, SCHEMA))
    misclassified_ids = {row.doc_id for row in findings_df.collect()} ^ {
        doc_id for doc_id, *_, is_secret in eval_rows if is_secret
    }
    assert len(misclassified_ids) <= 3
    assert not uses_python_udf(findings_df)


def test_sql_forest_probabilities_match_mllib(spark):
    rng = random.Random(0)
    points = [(rng.random(), rng.random()) for _ in range(300)]
    train_df = table(
        spark,
        [(x, y, x + y * rng.random() > 0.7) for x, y in points],
        "x double, y double, up boolean",
    )
    forest = SqlForest.fit(train_df, ["x", "y"], "up", trees=4, depth=4)
    train_df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        train_df
    )
    classifier = RandomForestClassifier(
        numTrees=4, maxDepth=4, maxBins=64, minInstancesPerNode=2, seed=0
    )
    predictions_df = classifier.fit(
        train_df.withColumn("label", train_df.up.cast("double"))
    ).transform(train_df)
    for sql_prob, mllib_probs in predictions_df.select(
        forest.probability(), "probability"
    ).collect():
        assert sql_prob == pytest.approx(mllib_probs[1])


def test_handles_edge_case_rows_and_reports_all_candidate_offsets(spark):
    invalid_findings_df = table(
        spark,
        [(None, "", "", "", True), ("value", None, None, None, None)],
        FINDINGS_SCHEMA,
    )
    scanner = SecretScanner.train(invalid_findings_df)
    key = "Zq81mmA0pL27xWv9Kd3e"
    blob = "A1b2" * 100_000
    rows = [
        (None, key, None),
        (1, None, "a"),
        (2, "", "a"),
        *[(3, f"é\x00 {key} pin: 'p@ss-w0rd', {key}==", "a")] * 2,
    ]
    rows += [(4, "word " * 200_000 + blob, "a")]
    docs_df = table(
        spark, [(*row, 1, 2) for row in rows], f"{SCHEMA}, path int, value int"
    )
    assert collect_sorted_tuples(scanner.scan(docs_df)) == [
        (None, "", 0, 20, "Zq81…", 1.0),
        (3, "a", 3, 20, "Zq81…", 1.0),
        (3, "a", 30, 9, "p…", 1.0),
        (3, "a", 42, 22, "Zq81…", 1.0),
        (4, "a", 1_000_000, 400_000, "A1b2…", 1.0),
    ]
    assert scanner.scan(table(spark, [], SCHEMA)).count() == 0
