"""Evaluate the models on trips held out from training."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from flagfall.models import (
    anomalies,
    duration,
    forecast,
    profiles,
    queries,
    tariff,
    tipping,
)
from flagfall.schema import PICKUP
from flagfall.sources.dataset import Dataset
from tests.comparing import to_multiset, fetch, values
from tests.rows import at, raw_frame, trip, trips_frame

VALID_DURATION_SQL = "FROM trips WHERE seconds BETWEEN 60 AND 10800"
CARD_TRIPS_SQL = "FROM trips WHERE payment_type = 1 AND tip_amount IS NOT NULL"


def test_duration_model_outperforms_median_baseline(spark, medium_tables):
    [(median,)] = fetch(
        f"SELECT median(seconds / 60) {VALID_DURATION_SQL} AND trip_day < '2025-01-01'",
        medium_tables,
    )
    result = queries.trip_duration_model(spark, medium_tables).toPandas()
    mae = (result.actual_minutes - result.predicted_minutes).abs().mean()
    assert mae <= 0.6 * (result.actual_minutes - median).abs().mean()


def test_predicts_duration_in_range_for_every_holdout_trip(spark, awkward_tables):
    result = queries.trip_duration_model(spark, awkward_tables)
    expected = fetch(
        f"SELECT seconds / 60 {VALID_DURATION_SQL} AND trip_day >= '2025-01-01' ORDER BY 1",
        awkward_tables,
    )
    assert values(result, "actual_minutes") == [minutes for (minutes,) in expected]
    assert all(1 <= minutes <= 180 for minutes in values(result, "predicted_minutes"))


def test_duration_model_falls_back_to_distance_for_unseen_zones_and_hours(spark):
    train_df = trips_frame(
        spark, [trip(seconds=miles * 300, trip_distance=miles) for miles in range(1, 9)]
    )
    model = duration.train_duration_model(train_df)
    test_df = trips_frame(
        spark,
        [trip("2025-01-04 23:00", trip_distance=4.0, pulocationid=77, dolocationid=-1)],
    )
    assert values(duration.predict_durations(model, test_df), "predicted_minutes") == [
        pytest.approx(20, rel=0.02)
    ]
    with pytest.raises(ValueError, match="no trips"):
        duration.train_duration_model(trips_frame(spark, []))


def test_tip_model_meets_auc_and_calibration_thresholds(spark, medium_tables):
    result = queries.tip_likelihood_model(spark, medium_tables).toPandas()
    num_positive = result.tipped.sum()
    num_negative = (~result.tipped).sum()
    rank_sum = result.tip_probability.rank()[result.tipped].sum()
    auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert auc >= 0.75
    assert result.tip_probability.mean() == pytest.approx(
        result.tipped.mean(), abs=0.03
    )


def test_predicts_tip_probability_for_every_holdout_card_trip(spark, awkward_tables):
    [(expected,)] = fetch(
        f"SELECT count(*) {CARD_TRIPS_SQL} AND trip_day >= '2025-01-01'", awkward_tables
    )
    probabilities = values(
        queries.tip_likelihood_model(spark, awkward_tables), "tip_probability"
    )
    assert len(probabilities) == expected and all(
        0 <= probability <= 1 for probability in probabilities
    )


def test_tariff_fit_recovers_coefficients_unless_underdetermined(spark):
    def make_metered_trip(day, miles, minutes):
        return trip(
            day,
            minutes * 60,
            trip_distance=miles,
            fare_amount=3 + 2.5 * miles + 0.4 * minutes,
        )

    rows = [make_metered_trip("2024-01-05", 1.0 + n % 7, 2 + n) for n in range(30)]
    rows += [make_metered_trip("2024-02-05", 0.1 * n, 3 * n) for n in range(1, 31)]
    rows += [make_metered_trip("2024-03-05", 1.1, n) for n in range(1, 31)]
    rows += [make_metered_trip("2024-04-05", 1.0 + n % 7, 2 + n) for n in range(29)]
    fits = [
        tuple(row)[2:]
        for row in tariff.tariff_fit(raw_frame(spark, rows))
        .orderBy("pickup_month")
        .collect()
    ]
    assert fits == [pytest.approx((3, 2.5, 0.4, 0), abs=1e-6), (None,) * 4, (None,) * 4]


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_every_zone_is_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = {}
    for zone, hour, trips in fetch(
        "SELECT pu_location_id, trip_hour, count(*) FROM trips GROUP BY ALL", data_dir
    ):
        counts.setdefault(zone, np.zeros(24))[hour] = trips
    profile = {
        zone: hours / hours.sum() for zone, hours in counts.items() if hours.sum() >= 20
    }
    rows = queries.zone_profile_clusters(spark, data_dir).collect()
    members = {
        row.cluster_id: [
            r.pu_location_id for r in rows if r.cluster_id == row.cluster_id
        ]
        for row in rows
    }
    centroids = {
        cluster: np.mean([profile[zone] for zone in zones], axis=0)
        for cluster, zones in members.items()
    }

    assert sorted(row.pu_location_id for row in rows) == sorted(profile)
    assert len(members) == 4 and all(
        cluster == min(zones) for cluster, zones in members.items()
    )
    for zone, total_trips, peak_hour, cluster, distance in rows:
        distances = {
            label: np.linalg.norm(profile[zone] - centroid)
            for label, centroid in centroids.items()
        }
        assert (total_trips, peak_hour) == (counts[zone].sum(), profile[zone].argmax())
        assert (
            distance == pytest.approx(distances[cluster])
            and distance <= min(distances.values()) + 1e-9
        )


def test_identical_profiles_share_a_cluster_with_few_distinct_profiles(spark):
    rows = [
        trip(f"2024-05-06 0{zone % 2}:00", pulocationid=zone) for zone in range(1, 6)
    ]
    clusters = profiles.zone_profile_clusters(trips_frame(spark, rows), min_trips=1)
    assert to_multiset(clusters, "cluster_id", "centre_distance") == {
        (1, 0.0): 3,
        (2, 0.0): 2,
    }


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    start = date(2025, 2, 1)
    sql = "SELECT pu_location_id, trip_day, count(*) FROM trips GROUP BY ALL"
    actual = {(zone, day): trips for zone, day, trips in fetch(sql, data_dir)}
    rows = queries.zone_demand_forecast(spark, data_dir).collect()

    train_zones = {zone for zone, day in actual if day < start}
    assert sorted(row[:2] for row in rows) == sorted(
        (zone, start + timedelta(n)) for zone in train_zones for n in range(28)
    )
    for zone, day, actual_trips, baseline_trips, forecast_trips in rows:
        baseline_day = start + timedelta((day - start).days % 7 - 7)
        assert (actual_trips, baseline_trips) == (
            actual.get((zone, day), 0),
            actual.get((zone, baseline_day), 0),
        )
        assert forecast_trips >= 0
    forecast_error = sum((row.forecast_trips - row.actual_trips) ** 2 for row in rows)
    assert forecast_error <= 0.7 * sum(
        (row.baseline_trips - row.actual_trips) ** 2 for row in rows
    )


def test_forecast_does_not_leak_future_data(spark, awkward_tables):
    trips = Dataset(spark, awkward_tables).trips()
    start = date(2025, 2, 1)
    daily_trips = trips_frame(
        spark, [trip(at("2025-01-31") - timedelta(days)) for days in range(200)]
    )
    with_future, without_future = (
        values(
            forecast.zone_demand_forecast(df.union(daily_trips), start),
            "forecast_trips",
        )
        for df in (trips, trips.where(col(PICKUP).cast("date") < start))
    )
    assert with_future == pytest.approx(without_future) and sum(with_future) > 0


def test_injected_anomalies_are_detected_and_explained(spark):
    rng = random.Random(1)

    def make_trip(zone=None, miles=None, **overrides):
        zone = zone or rng.choice([2, 20])
        miles = miles or zone * rng.uniform(0.9, 1.1)
        defaults = {
            "seconds": miles * 300 * rng.uniform(0.8, 1.2),
            "fare_amount": 3 + 2.5 * miles,
        }
        return trip(dolocationid=zone, trip_distance=miles, **defaults | overrides)

    baselines = anomalies.fit_baselines(
        trips_frame(spark, [make_trip() for _ in range(600)])
    )
    outliers = [
        make_trip(2, 20.0, vendorid=11),
        make_trip(2, 2.0, vendorid=12, seconds=86_000),
        make_trip(2, 2.0, vendorid=13, seconds=0.5),
        make_trip(2, 2.0, vendorid=14, fare_amount=80.0, ratecodeid=None),
        make_trip(2, 100.0, vendorid=15, pulocationid=999, seconds=300),
    ]
    scored = anomalies.score_trips(
        trips_frame(spark, [make_trip() for _ in range(200)] + outliers), baselines
    )
    assert to_multiset(scored, "vendor_id", "odd_aspect") == {
        (1, None): 200,
        (11, "distance"): 1,
        (12, "duration"): 1,
        (13, "duration"): 1,
        (14, "fare"): 1,
        (15, "duration"): 1,
    }
    # The only trip in a group must not be used as its own baseline.
    trips = trips_frame(spark, [make_trip(2) for _ in range(100)] + outliers[-1:])
    assert values(
        anomalies.score_trips(trips, anomalies.fit_baselines(trips)).where(
            "is_anomaly"
        ),
        "vendor_id",
    ) == [15]


def test_anomaly_rate_is_low_and_extreme_trips_are_flagged(spark, medium_tables):
    scored = queries.trip_anomaly_scores(spark, medium_tables).toPandas()
    assert [(len(scored),)] == fetch("SELECT count(*) FROM trips", medium_tables)
    assert 0 < scored.is_anomaly.mean() < 0.02
    assert scored.is_anomaly[scored.trip_duration > 1200].all()
    assert scored.is_anomaly[scored.trip_distance > 3 * scored.trip_duration + 10].all()
    assert scored.filter(like="_deviation").notna().all(axis=None)


def test_tip_model_handles_null_rate_codes_and_empty_zone_lookup(spark, small_tables):
    trips = trips_frame(
        spark, [trip(ratecodeid=None, tip_amount=tip) for tip in (0.0, 1.0, 2.0, 3.0)]
    )
    empty_zones = Dataset(spark, small_tables).zones().limit(0)
    predictions = tipping.predict_tips(
        tipping.train_tip_model(trips, empty_zones), trips, empty_zones
    )
    assert values(predictions, "tip_probability") == pytest.approx([0.75] * 4, abs=0.01)
