"""Trip duration prediction from features known at pickup: distance, zones and time.

Traffic has a multiplicative rather than additive effect on duration, so the model is linear on a log scale.
The log transform also keeps the few very long trips from dominating the fit.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    weekday,
)

from flagfall.functions.clock import calendar_date
from flagfall.models.training import fit_on_weighted_groups
from flagfall.operators.cleaning import (
    MAX_SECONDS,
    MIN_SECONDS,
    filter_plausible_durations,
)
from flagfall.schema import PICKUP, ROUTE_KEY, TRIP_KEY

_CATEGORICAL_FEATURES = (*ROUTE_KEY, "time_slot")
_NUMERIC_FEATURES = ("log_miles", "log_miles_squared")
_BANDS_PER_LOG_MILE = 4
_RIDGE_PENALTY = 1e-4
_SATURDAY = 5


def _build_features(trips: DataFrame) -> DataFrame:
    is_weekend = (weekday(calendar_date(PICKUP)) >= _SATURDAY).cast("int")
    return filter_plausible_durations(trips).withColumns(
        {
            "actual_minutes": col("seconds") / 60,
            "log_miles": log("trip_distance"),
            "log_miles_squared": log("trip_distance") ** 2,
            "time_slot": is_weekend * 24 + hour(PICKUP),
        }
    )


def train_duration_model(trips: DataFrame) -> PipelineModel:
    """Train the duration model on trips with a plausible duration."""
    weighted_groups = (
        _build_features(trips)
        .groupBy(
            *_CATEGORICAL_FEATURES,
            floor(col("log_miles") * _BANDS_PER_LOG_MILE).alias("distance_band"),
        )
        .agg(
            count("*").alias("trips"),
            avg(log("actual_minutes")).alias("label"),
            *[avg(name).alias(name) for name in _NUMERIC_FEATURES],
        )
    )
    return fit_on_weighted_groups(
        LinearRegression(weightCol="trips", regParam=_RIDGE_PENALTY),
        weighted_groups,
        _CATEGORICAL_FEATURES,
        _NUMERIC_FEATURES,
    )


def predict_durations(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Return actual and predicted minutes for trips in the plausible duration range, clipping predictions to it."""
    minutes = least(
        greatest(exp("prediction"), lit(MIN_SECONDS / 60)), lit(MAX_SECONDS / 60)
    )
    return model.transform(_build_features(trips)).select(
        *TRIP_KEY,
        *ROUTE_KEY,
        "trip_distance",
        "actual_minutes",
        minutes.alias("predicted_minutes"),
    )
