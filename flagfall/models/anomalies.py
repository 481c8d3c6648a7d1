"""Anomaly scoring for trips that pass cleaning but combine distance, duration, fare and zones implausibly.

Three metrics are each compared within a peer group: distance by route, pace by distance bucket and hour,
and fare per mile by distance bucket and rate code. Baselines use the median and quartiles, which are robust
to the anomalies themselves. Small groups are shrunk towards their parent group, and parent groups towards
the citywide baseline, so every trip can be scored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    floor,
    greatest,
    hour,
    inline,
    least,
    lit,
    log,
    log2,
    rint,
    struct,
    when,
)

from flagfall.functions.columns import explode_structs, make_struct
from flagfall.functions.metrics import trip_seconds
from flagfall.operators.quantiles import histogram_quantiles
from flagfall.schema import PICKUP, ROUTE_KEY, TRIP_KEY
from flagfall.sources.table import Table
from flagfall.sources.warehouse import FINAL, Warehouse

ANOMALY_THRESHOLD = 6.0

# Shrinkage strength: the parent group's baseline is weighted as this many trips.
_PRIOR_TRIPS = 20
_BANDS_PER_DOUBLING = 3
# Longer trips share one bucket: pace and fare per mile have levelled off, and a bucket containing only
# meter errors would make them look normal.
_LONG_TRIP_MILES = 10.0
# Histogram bin width on the log scale, about 2%.
_BIN_WIDTH = 0.02
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on the spread, so zero-variance groups (e.g. flat fares) don't flag deviations of a few percent.
_MIN_SPREAD = 0.1


class _AnomalyMetric(NamedTuple):
    """A log-scale metric and its grouping keys: ``broad`` for the parent group and ``narrow`` for the subgroup."""

    value: Column
    broad: Column
    narrow: Column


def _anomaly_metrics() -> dict[str, _AnomalyMetric]:
    miles = col("trip_distance")
    distance_bucket = floor(
        log2(least(miles, lit(_LONG_TRIP_MILES))) * _BANDS_PER_DOUBLING
    )
    return {
        "distance": _AnomalyMetric(
            log(miles), col("pu_location_id"), col("do_location_id")
        ),
        "duration": _AnomalyMetric(
            log((trip_seconds() + 1) / miles),
            distance_bucket,
            hour(PICKUP).cast("bigint"),
        ),
        "fare": _AnomalyMetric(
            log((col("fare_amount") + 1) / miles), distance_bucket, col("ratecode_id")
        ),
    }


def _shrink_to_parent(
    baselines: DataFrame, is_child: Column, is_parent: Column, *parent_keys: str
) -> DataFrame:
    """Shrink each child baseline towards the parent with the same ``parent_keys``. Smaller groups shrink more."""
    weight = when(
        is_child, col("group_rows") / (col("group_rows") + _PRIOR_TRIPS)
    ).otherwise(1.0)

    def shrink(name: str) -> Column:
        parent_value = F.max(when(is_parent, col(name))).over(
            Window.partitionBy(*parent_keys)
        )
        return weight * col(name) + (1 - weight) * parent_value

    return baselines.withColumns({name: shrink(name) for name in ("centre", "spread")})


def fit_baselines(trips: DataFrame) -> DataFrame:
    """Estimate the ``centre`` and ``spread`` of each peer group.

    ``narrow`` is null for parent groups. Both ``broad`` and ``narrow`` are null for the citywide baseline.
    """
    binned_metrics = [
        make_struct(
            aspect=lit(name),
            broad=metric.broad,
            narrow=metric.narrow,
            value=rint(metric.value / _BIN_WIDTH) * _BIN_WIDTH,
        )
        for name, metric in _anomaly_metrics().items()
    ]
    group_keys = ("aspect", "broad", "narrow")
    null_key = lit(None)
    is_citywide = col("broad").isNull()
    is_broad = col("narrow").isNull()
    levels = [
        make_struct(broad=b, narrow=n)
        for b, n in (("broad", "narrow"), ("broad", null_key), (null_key, null_key))
    ]
    histogram = (
        trips.select(explode_structs(*binned_metrics))
        .groupBy(*group_keys, "value")
        .count()
        .select("aspect", "value", "count", inline(array_distinct(array(*levels))))
        .groupBy(*group_keys, "value")
        .agg(F.sum("count").alias("count"))
    )
    spread = greatest((col("upper") - col("lower")) / _NORMAL_IQR, lit(_MIN_SPREAD))
    return (
        histogram_quantiles(
            histogram, group_keys, "value", lower=25, centre=50, upper=75
        )
        .withColumn("spread", spread)
        .transform(_shrink_to_parent, is_broad & ~is_citywide, is_citywide, "aspect")
        .transform(_shrink_to_parent, ~is_broad, is_broad, "aspect", "broad")
        .select(*group_keys, "centre", "spread")
    )


def save_baselines(warehouse: Warehouse, trips: DataFrame) -> Table:
    """Save the output of :func:`fit_baselines` so that new trips can be scored without refitting."""
    table = warehouse.table(FINAL, "trip_norms")
    table.replace(fit_baselines(trips))
    return table


def _with_deviation(
    trips: DataFrame, baselines: DataFrame, name: str, metric: _AnomalyMetric
) -> DataFrame:
    metric_baselines = baselines.filter(col("aspect") == name).select(
        "broad", "narrow", struct("centre", "spread").alias("close")
    )
    fallback = metric_baselines.filter(col("narrow").isNull()).select(
        "broad", col("close").alias("wide")
    )
    baseline = coalesce(
        "close", "wide", fallback.filter(col("broad").isNull()).select("wide").scalar()
    )
    return (
        trips.withColumns({"broad": metric.broad, "narrow": metric.narrow})
        .join(metric_baselines, ["broad", "narrow"], "left")
        .join(fallback, "broad", "left")
        .select(
            *trips.columns,
            ((metric.value - baseline["centre"]) / baseline["spread"]).alias(
                f"{name}_deviation"
            ),
        )
    )


def score_trips(
    trips: DataFrame, baselines: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute each trip's robust z-score per metric against the most specific baseline available.

    ``anomaly_score`` is the largest absolute z-score. If it reaches ``threshold``, ``odd_aspect`` names that metric.
    """
    metrics = _anomaly_metrics()
    for name, metric in metrics.items():
        trips = _with_deviation(trips, baselines, name, metric)
    deviations = {name: col(f"{name}_deviation") for name in metrics}
    score = col("anomaly_score")
    top_metric = coalesce(
        *[
            when(F.abs(deviation) == score, name)
            for name, deviation in deviations.items()
        ]
    )
    return (
        trips.select(
            *TRIP_KEY,
            *ROUTE_KEY,
            "trip_distance",
            "trip_duration",
            "fare_amount",
            *deviations.values(),
        )
        .withColumn(
            "anomaly_score", greatest(lit(0.0), *map(F.abs, deviations.values()))
        )
        .withColumns(
            {
                "is_anomaly": score >= threshold,
                "odd_aspect": when(score >= threshold, top_metric),
            }
        )
    )
