"""Plan the extract by finding the expected monthly files that are missing from the landing folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from flagfall.schema import FILE_NAME
from flagfall.sources.landing import monthly_file_name
from flagfall.sources.literals import build_date_spine

FIRST_MONTH = date(2023, 11, 1)


def expected_files(spark: SparkSession, first_month: date, run_date: date) -> DataFrame:
    """Return ``file_month`` and ``file_name`` for each month from ``first_month`` through ``run_date``."""
    months_df = build_date_spine(
        spark, first_month.replace(day=1), run_date, "file_month", step="1 month"
    )
    return months_df.withColumn(FILE_NAME, monthly_file_name(col("file_month")))


def extract_plan(listing_df: DataFrame, first_month: date, run_date: date) -> DataFrame:
    """Return each expected file with its ``action``: ``skip`` if its exact name is listed, otherwise ``fetch``."""
    existing_files_df = listing_df.select(
        FILE_NAME, "size_bytes", lit("skip").alias("action")
    )
    return (
        expected_files(listing_df.sparkSession, first_month, run_date)
        .join(existing_files_df, FILE_NAME, "left")
        .select(
            "file_month",
            FILE_NAME,
            coalesce("action", lit("fetch")).alias("action"),
            "size_bytes",
        )
    )
