"""Every estimate must be within its stated error bound of the exact result."""

import bisect
import math

import pytest
from pyspark.sql.functions import lit

from flagfall.operators.loads import load_group
from flagfall.sketches import distinct, queries
from flagfall.sources.dataset import Dataset
from tests.comparing import to_multiset, fetch

EXACT_DISTINCT_SQL = """
SELECT load_ts, count(*) FILTER (own),
       count(DISTINCT k) FILTER (own), count(DISTINCT r) FILTER (own), count(DISTINCT k), count(DISTINCT r)
FROM (
    SELECT load_ts, _etl_extract_dt = load_ts AS own,
           CASE WHEN {has_key} THEN ({raw_key}) END AS k, pulocationid || '>' || dolocationid AS r
    FROM (SELECT DISTINCT _etl_extract_dt AS load_ts FROM raw) JOIN raw ON _etl_extract_dt <= load_ts
)
GROUP BY ALL
"""


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    metrics = ("trip_distance", "total_amount", "seconds")
    agg_exprs = ", ".join(f"list({metric} ORDER BY {metric})" for metric in metrics)
    groups = fetch(
        f"SELECT pickup_month, {agg_exprs} FROM trips GROUP BY ROLLUP (pickup_month)",
        data_dir,
    )
    sorted_values = {
        (month, metric): values
        for month, *columns in groups
        for metric, values in zip(metrics, columns)
    }
    rows = queries.approx_trip_quantiles(spark, data_dir).collect()
    assert len(rows) == 3 * len(sorted_values)
    for row in rows:
        values = sorted_values[row.pickup_month, row.metric]
        min_rank = bisect.bisect_left(values, row.estimate) + 1
        max_rank = bisect.bisect_right(values, row.estimate)
        tolerance = 0.002 * len(values) + 1
        assert row.total_trips == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= row.percentile * len(values) / 100
            <= max_rank + tolerance
        )


def test_distinct_counts_are_within_two_percent(spark, data_dir):
    exact = {
        load_ts: counts for load_ts, *counts in fetch(EXACT_DISTINCT_SQL, data_dir)
    }
    rows = queries.approx_distinct_trips(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for load_ts, row_count, *estimates in rows:
        assert row_count == exact[load_ts][0]
        assert estimates == pytest.approx(exact[load_ts][1:], rel=0.02, abs=2)


def test_incrementally_stored_sketches_match_full_computation(
    spark, warehouse, awkward_tables
):
    raw_df = Dataset(spark, awkward_tables).raw()
    group_col = load_group(raw_df, 2)
    for group_id in (0, 1, 1):
        table = distinct.store_load_sketches(
            warehouse, raw_df.filter(group_col == lit(group_id))
        )
    assert to_multiset(distinct.estimate_distinct_counts(table.read())) == to_multiset(
        queries.approx_distinct_trips(spark, awkward_tables)
    )


def test_heavy_routes_are_exactly_those_meeting_the_threshold(spark, data_dir):
    exact = fetch(
        "SELECT pu_location_id, do_location_id, trip_hour, count(*) AS n, (sum(n) OVER ())::BIGINT AS total "
        "FROM trips GROUP BY 1, 2, 3 QUALIFY n >= total / 2000",
        data_dir,
    )
    assert sorted(
        map(tuple, queries.approx_heavy_routes(spark, data_dir).collect())
    ) == sorted(exact)


def test_hourly_preview_is_within_six_standard_errors(spark, data_dir):
    sql = "SELECT trip_hour, count(*), sum(total_amount), sum(total_amount ** 2) FROM trips GROUP BY ALL"
    exact = {hour: aggregates for hour, *aggregates in fetch(sql, data_dir)}
    rows = queries.approx_hourly_preview(spark, data_dir).collect()
    assert sorted(row.trip_hour for row in rows) == list(range(24))
    for row in rows:
        trip_count, revenue, sum_of_squares = exact.get(row.trip_hour, (0, 0, 0))
        assert row.estimated_trips == 10 * row.sampled_trips
        assert abs(row.estimated_trips - trip_count) <= 18 * math.sqrt(trip_count)
        assert abs(row.estimated_revenue - revenue) <= 18 * math.sqrt(sum_of_squares)


def test_hourly_preview_is_deterministic_per_seed(spark, small_tables):
    samples = [
        to_multiset(
            queries.approx_hourly_preview(spark, small_tables, seed), "sampled_trips"
        )
        for seed in (1, 1, 2)
    ]
    assert samples[0] == samples[1] != samples[2]
