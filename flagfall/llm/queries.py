"""Predefined queries over a folder with the tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, length, lit, sha2, size

from flagfall.llm import boilerplate, bpe, decontamination, neighbours, simhash
from flagfall.llm.language_model import TrigramModel
from flagfall.llm.token_store import TokenStore
from flagfall.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from flagfall.sources.dataset import Dataset
from flagfall.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC32 of its id. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained with a seventh of the corpus held out."""
    docs = Dataset(spark, data_dir).table("documents")
    held_out = _in_fold(2, 7)
    model = TrigramModel.train(
        docs.filter(~held_out), new_scratch_path(spark, "trigram-model")
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.lexicon.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a third of the labels held out."""
    dataset = Dataset(spark, data_dir)
    held_out = _in_fold(1, 3)
    docs = dataset.table("documents").select("doc_id", "text")
    scored = ToxicityModel.train(docs, dataset.table("labels").filter(~held_out)).score(
        docs
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    return simhash.near_duplicates(Dataset(spark, data_dir).table("documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str = WORD_TOKENIZER
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = Dataset(spark, data_dir).table("documents").select("doc_id", "text")
    return bpe.encode(docs, tokenizer_path, also_decode=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = Dataset(spark, data_dir).table("embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0)
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_path: str = BYTE_TOKENIZER
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    docs = Dataset(spark, data_dir).table("documents")
    store = TokenStore.write(
        docs, new_scratch_path(spark, "tokens"), tokenizer_path, end_id=0
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents contaminated with benchmark data, with one row per document and leaked item."""
    dataset = Dataset(spark, data_dir)
    return decontamination.find_leaks(
        dataset.table("documents"), dataset.table("benchmark")
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    cleaned = boilerplate.remove_boilerplate(
        Dataset(spark, data_dir).table("documents")
    )
    return cleaned.withColumn("n_chars", length("text").cast("long"))
