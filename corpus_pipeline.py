"""Corpus preprocessing pipeline: filter toxic text, remove boilerplate, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns. Nulls, empty texts and
duplicate rows pass through unless a stage documents otherwise, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from flagfall.llm import boilerplate, bpe, decontamination, simhash
from flagfall.llm.corpus import temp_column_name
from flagfall.llm.queries import WORD_TOKENIZER
from flagfall.llm.toxicity import ToxicityModel
from flagfall.sources.dataset import Dataset
from flagfall.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    dataset = Dataset(spark, sf_dir)
    return ToxicityModel.train(
        dataset.table("documents"), dataset.table("labels")
    ).drop_toxic(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in many sources and recompute ``n_chars``. No rows are dropped.

    Each such line is kept in the first document containing it, so widely mirrored text is not lost entirely.
    """
    counter_col = temp_column_name()
    cleaned_df = boilerplate.remove_boilerplate(
        docs, keep_first=True, counter=counter_col
    ).drop(counter_col)
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Exact duplicates form a cluster, as do all blank texts."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark items."""
    return decontamination.remove_leaks(docs, Dataset(spark, sf_dir).table("benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, and add ``n_tokens`` and the SHA-256 hash of the decoded text."""
    encoded_df = bpe.encode(docs, WORD_TOKENIZER, also_decode=True)
    summary_cols = {
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_cols).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = Dataset(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
