"""Shared utilities for trip-level models: time-based train/test split, feature encoding and model persistence."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flagfall.functions.clock import timestamp_ntz_lit
from flagfall.schema import PICKUP
from flagfall.sources.scratch import materialize, unique_suffix
from flagfall.sources.warehouse import Warehouse


def split_by_cutoff(trips: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split trips into a training set (pickup before ``cutoff``) and a test set (pickup at or after it)."""
    is_before_cutoff = col(PICKUP) < timestamp_ntz_lit(cutoff)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


def fit_on_weighted_groups(
    estimator: Estimator,
    grouped_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str] = (),
) -> PipelineModel:
    """Fit ``estimator`` on trips pre-aggregated by their features, with each group weighted by its trip count.

    The trips are scanned only once; the encoders and solver iterations read the materialized groups.
    Null is treated as its own category. Unseen categories get no weight and fall back to the intercept.
    """
    string_cols, index_cols, encoded_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("name", "index", "flags")
    )
    string_exprs = ", ".join(
        f"coalesce('=' || {name}, 'null') AS {alias}"
        for name, alias in zip(categorical_cols, string_cols)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {string_exprs} FROM __THIS__"),
        StringIndexer(
            inputCols=string_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=encoded_cols),
        VectorAssembler(inputCols=[*numeric_cols, *encoded_cols], outputCol="features"),
        estimator,
    ]
    grouped_df = materialize(grouped_df, "training-cells")
    if grouped_df.isEmpty():
        raise ValueError("there are no trips to learn from")
    return Pipeline(stages=stages).fit(grouped_df)


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> str:
    """Save the model as a new version, keeping earlier versions, and return its path."""
    path = f"{warehouse.root}/models/{name}/{unique_suffix()}"
    model.save(path)
    return path
