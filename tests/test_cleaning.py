import pytest
from pyspark.sql.types import StructType

from flagfall.operators.alignment import align_to_schema, union_schema
from flagfall.operators.cleaning import rejected_trips, to_staging
from flagfall.quality.not_null import DataTestError, not_null_report, require_not_null
from flagfall.schema import STAGING_SCHEMA, LOAD_TIMESTAMP
from tests.comparing import to_multiset, values
from tests.rows import at, raw_frame, trip, trips_frame

VALID_TRIPS = [
    trip(fare_amount=0.0, total_amount=0.0),
    trip(trip_distance=0.1),
    trip(trip_distance=100.0),
    trip(seconds=0.000001),
    trip(vendorid=None),
    trip(pulocationid=999),
]
REJECTED_CASES = [
    (trip(fare_amount=-0.01), "fare"),
    (trip(fare_amount=None, total_amount=None), "fare,total"),
    (trip(seconds=0), "time_order"),
    (trip(seconds=-1), "time_order"),
    (trip(pickup=None), "time_order"),
    (trip(trip_distance=0.09), "distance"),
    (trip(trip_distance=100.01), "distance"),
    (
        trip(total_amount=-1.0, pulocationid=None, dolocationid=None),
        "total,pickup_location,dropoff_location",
    ),
]


def test_every_row_is_staged_or_rejected_with_reasons(spark):
    raw = raw_frame(spark, VALID_TRIPS + [row for row, _ in REJECTED_CASES])
    assert to_staging(raw).count() == len(VALID_TRIPS)
    assert values(rejected_trips(raw), "reasons") == sorted(
        reasons for _, reasons in REJECTED_CASES
    )


@pytest.mark.parametrize(
    ("row", "expected"),
    [
        (
            trip(seconds=600),
            {"trip_duration": 10.0, "trip_speed": 12, "tip_ratio_pct": 20.0},
        ),
        (trip(seconds=0.5), {"trip_duration": 0.0, "trip_speed": None}),
        (
            trip("2024-05-06 08:00:00.9", 0.2),
            {"trip_duration": 0.02, "trip_speed": 7194},
        ),
        (
            trip("2024-03-10 01:30", 7200, trip_distance=25.0),
            {"trip_duration": 120.0, "trip_speed": 13},
        ),
        (trip(tip_amount=0.0), {"tip_ratio_pct": None}),
        (trip(fare_amount=0.0), {"tip_ratio_pct": None}),
        (trip(tip_amount=2.01, fare_amount=200.0), {"tip_ratio_pct": 1.01}),
        (
            trip(passenger_count=2.5, ratecodeid=1.4),
            {"passenger_count": 3, "ratecode_id": 1},
        ),
        (trip(stamp=at("2024-07-01 00:00:00.9")), {LOAD_TIMESTAMP: at("2024-07-01")}),
    ],
)
def test_staging_values(spark, row, expected):
    staged = to_staging(raw_frame(spark, [row]))
    assert staged.dtypes == [
        (field.name, field.dataType.simpleString()) for field in STAGING_SCHEMA
    ]
    assert staged.select(*expected).first().asDict() == expected


def test_not_null_report_includes_all_checks_for_empty_input(spark):
    assert to_multiset(
        not_null_report(trips_frame(spark, [])), "rows_checked", "failures", "passed"
    ) == {(0, 0, True): 16}


def test_require_not_null_reports_every_failing_column(spark):
    require_not_null(trips_frame(spark, [trip(passenger_count=None)]))
    with pytest.raises(
        DataTestError, match="vendor_id is null in 2 rows, trip_speed is null in 1 rows"
    ):
        require_not_null(
            trips_frame(spark, [trip(vendorid=None), trip(vendorid=None, seconds=0.5)])
        )


def test_align_to_schema_matches_columns_by_name_and_casts_types(spark):
    df = spark.sql(
        "SELECT 'x' AS unknown, 2.5D AS `RIDERS.COUNT`, 1710037800L AS Start, TIMESTAMP '2024-03-10 02:30:00Z' AS stop"
    )
    schema = StructType.fromDDL(
        "start timestamp_ntz, stop timestamp_ntz, `riders.count` bigint, absent double"
    )
    assert to_multiset(align_to_schema(df, schema)) == {
        (at("2024-03-10 02:30"), at("2024-03-10 02:30"), 3, None): 1
    }


def test_union_schema_widens_types_and_rejects_ambiguous_names(spark):
    schemas = map(
        StructType.fromDDL,
        ["A int, b bigint, c timestamp_ntz", "C string, B double, a bigint, d int"],
    )
    assert union_schema(schemas) == StructType.fromDDL(
        "a bigint, b double, c string, d int"
    )
    with pytest.raises(ValueError, match="only in case"):
        union_schema([StructType().add("fee", "double").add("Fee", "double")])
