"""Logistic regression model of tip probability for trips paid by card. Other payment types don't record tips."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor, hour, log2

from flagfall.models.training import fit_on_weighted_groups
from flagfall.operators.zones import with_zone
from flagfall.schema import PICKUP, TRIP_KEY

CARD_PAYMENT_TYPE = 1

# To avoid target leakage, features must exclude the tip and the total amount, which includes it.
_CATEGORICAL_FEATURES = (
    "pickup_district",
    "pickup_kind",
    "dropoff_district",
    "hour",
    "ratecode_id",
    "fare_band",
    "tolled",
)
_BANDS_PER_DOUBLING = 2
_RIDGE_PENALTY = 1e-3


def _build_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return (
        trips.filter(
            (col("payment_type") == CARD_PAYMENT_TYPE) & col("tip_amount").isNotNull()
        )
        .transform(
            with_zone,
            zones,
            "pu_location_id",
            pickup_district="district",
            pickup_kind="zone_kind",
        )
        .transform(with_zone, zones, "do_location_id", dropoff_district="district")
        .withColumns(
            {
                "tipped": col("tip_amount") > 0,
                "hour": hour(PICKUP),
                "fare_band": floor(log2(col("fare_amount") + 1) * _BANDS_PER_DOUBLING),
                "tolled": (col("tolls_amount") > 0).cast("int"),
            }
        )
    )


def train_tip_model(trips: DataFrame, zones: DataFrame) -> PipelineModel:
    """Train the tip model on card trips with a non-null tip amount."""
    label = col("tipped").cast("double").alias("label")
    weighted_groups = (
        _build_features(trips, zones)
        .groupBy(*_CATEGORICAL_FEATURES, label)
        .agg(count("*").alias("trips"))
    )
    return fit_on_weighted_groups(
        LogisticRegression(
            weightCol="trips", regParam=_RIDGE_PENALTY, family="binomial"
        ),
        weighted_groups,
        _CATEGORICAL_FEATURES,
    )


def predict_tips(model: PipelineModel, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the ``tipped`` label and predicted tip probability for card trips with a non-null tip amount."""
    tip_probability = 1 - vector_to_array(col("probability"))[0]
    return model.transform(_build_features(trips, zones)).select(
        *TRIP_KEY,
        "pu_location_id",
        "fare_amount",
        "tipped",
        tip_probability.alias("tip_probability"),
    )
