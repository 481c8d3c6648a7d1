"""Tests for the physical plan properties that determine performance at scale."""

import re
from datetime import date
from pathlib import Path

import pytest

from flagfall.models.anomalies import score_trips, save_baselines
from flagfall.operators.cleaning import to_staging
from flagfall.sources.dataset import Dataset


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleaning_needs_no_shuffle(spark, small_tables, plan_of):
    assert "Exchange" not in parse_operators(
        plan_of(to_staging(Dataset(spark, small_tables).raw()))
    )


def test_join_with_small_stored_table_does_not_shuffle_trips(
    spark, small_tables, warehouse, plan_of
):
    trips_df = Dataset(spark, small_tables).trips()
    assert "Exchange" not in parse_operators(
        plan_of(score_trips(trips_df, save_baselines(warehouse, trips_df).read()))
    )
