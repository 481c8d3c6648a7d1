"""Entry points that train and apply the models on the tables in a data directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from flagfall.models import anomalies, duration, forecast, profiles, tariff, tipping
from flagfall.models.training import split_by_cutoff, save_model
from flagfall.sources.dataset import Dataset
from flagfall.sources.warehouse import Warehouse

TRAINING_END = datetime(2025, 1, 1)


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Train and save a model on trips before ``cutoff``, then reload it to predict durations for the rest."""
    train_df, test_df = split_by_cutoff(Dataset(spark, data_dir).trips(), cutoff)
    path = save_model(
        Warehouse.scratch(spark), "duration", duration.train_duration_model(train_df)
    )
    return duration.predict_durations(PipelineModel.load(path), test_df)


def tip_likelihood_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Train and save a model on trips before ``cutoff``, then reload it to predict tip probability for the rest."""
    dataset = Dataset(spark, data_dir)
    zones, (train_df, test_df) = dataset.zones(), split_by_cutoff(
        dataset.trips(), cutoff
    )
    path = save_model(
        Warehouse.scratch(spark), "tipping", tipping.train_tip_model(train_df, zones)
    )
    return tipping.predict_tips(PipelineModel.load(path), test_df, zones)


def tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's base fare, per-mile rate and per-minute rate."""
    return tariff.tariff_fit(Dataset(spark, data_dir).raw())


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return profiles.zone_profile_clusters(Dataset(spark, data_dir).trips())


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 2, 1)
) -> DataFrame:
    """Save and return a four-week forecast of daily pickups per zone, alongside the actuals."""
    return forecast.save_forecast(
        Warehouse.scratch(spark), Dataset(spark, data_dir).trips(), start
    ).read()


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid trip by how far its distance, duration and fare deviate from those of similar trips."""
    trips = Dataset(spark, data_dir).trips()
    return anomalies.score_trips(
        trips, anomalies.save_baselines(Warehouse.scratch(spark), trips).read()
    )
