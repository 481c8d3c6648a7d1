"""Names, types and descriptions of the trip columns in the raw and staging layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
LOAD_TIMESTAMP = "_etl_extract_dt"
FILE_NAME = "file_name"

# Trips have no ID. These columns serve as a natural key, although it is not unique and may contain nulls.
RAW_KEY = ("vendorid", PICKUP, DROPOFF)
TRIP_KEY = ("vendor_id", PICKUP, DROPOFF)
ROUTE_KEY = ("pu_location_id", "do_location_id")

_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIME = TimestampNTZType()

# The 20 columns of a published trip record, in file order. Column name casing varies between files.
TRIP_SCHEMA = (
    StructType()
    .add("vendorid", _BIGINT)
    .add(PICKUP, _TIME)
    .add(DROPOFF, _TIME)
    .add("passenger_count", _DOUBLE)
    .add("trip_distance", _DOUBLE)
    .add("ratecodeid", _DOUBLE)
    .add("store_and_fwd_flag", _STRING)
    .add("pulocationid", _BIGINT)
    .add("dolocationid", _BIGINT)
    .add("payment_type", _BIGINT)
    .add("fare_amount", _DOUBLE)
    .add("extra", _DOUBLE)
    .add("mta_tax", _DOUBLE)
    .add("tip_amount", _DOUBLE)
    .add("tolls_amount", _DOUBLE)
    .add("improvement_surcharge", _DOUBLE)
    .add("total_amount", _DOUBLE)
    .add("congestion_surcharge", _DOUBLE)
    .add("airport_fee", _DOUBLE)
    .add("cbd_congestion_fee", _DOUBLE)
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)
DETAIL_COLUMNS = tuple(name for name in TRIP_COLUMNS if name not in RAW_KEY)
LOAD_TIMESTAMP_FIELD = StructField(LOAD_TIMESTAMP, _TIME)
RAW_SCHEMA = StructType([*TRIP_SCHEMA.fields, LOAD_TIMESTAMP_FIELD])

# The nine charges that should add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

# Raw columns that are renamed in staging.
STAGING_NAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "ratecode_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}


@dataclass(frozen=True)
class StagingColumn:
    """A staging column's storage type, plus the type and description declared to downstream consumers."""

    name: str
    stored_type: DataType
    declared_type: str | None = None
    description: str | None = None

    def field(self) -> StructField:
        metadata = {"comment": self.description} if self.description else {}
        return StructField(self.name, self.stored_type, metadata=metadata)


# The 24 staging columns in table order. The load timestamp is an audit column and is not declared to consumers.
STAGING_COLUMNS = (
    StagingColumn(
        "airport_fee", _DOUBLE, "FLOAT", "Dollars added when either end is an airport."
    ),
    StagingColumn("do_location_id", _BIGINT, "INT", "Zone in which the trip ended."),
    StagingColumn("pu_location_id", _BIGINT, "INT", "Zone in which the trip began."),
    StagingColumn(
        "ratecode_id",
        _BIGINT,
        "INT",
        "1 standard, 2 airport, 3 and 4 out of town, 5 agreed, 99 unknown.",
    ),
    StagingColumn("vendor_id", _BIGINT, "INT", "Provider that sent the record."),
    StagingColumn(LOAD_TIMESTAMP, _TIME),
    StagingColumn(
        "cbd_congestion_fee",
        _DOUBLE,
        "FLOAT",
        "Dollars of the second congestion fee, levied since 2025.",
    ),
    StagingColumn(
        "congestion_surcharge",
        _DOUBLE,
        "FLOAT",
        "Dollars added for touching the congestion area.",
    ),
    StagingColumn(
        "extra", _DOUBLE, "FLOAT", "Dollars added at night and in rush hours."
    ),
    StagingColumn(
        "fare_amount", _DOUBLE, "FLOAT", "Dollars on the meter before any addition."
    ),
    StagingColumn(
        "improvement_surcharge",
        _DOUBLE,
        "FLOAT",
        "Dollars of the flat levy due on every trip.",
    ),
    StagingColumn("mta_tax", _DOUBLE, "FLOAT", "Dollars of transit tax."),
    StagingColumn(
        "passenger_count", _BIGINT, "INT", "People on board, as keyed in by hand."
    ),
    StagingColumn(
        "payment_type", _BIGINT, "INT", "0 app, 1 card, 2 cash, 3 no charge, 4 dispute."
    ),
    StagingColumn(
        "store_and_fwd_flag",
        _STRING,
        "STRING",
        "Y if the vehicle was offline and sent the record later.",
    ),
    StagingColumn(
        "tip_amount", _DOUBLE, "FLOAT", "Dollars tipped; tips in cash are not recorded."
    ),
    StagingColumn(
        "tolls_amount", _DOUBLE, "FLOAT", "Dollars of bridge and tunnel tolls."
    ),
    StagingColumn("total_amount", _DOUBLE, "FLOAT", "Dollars billed in all."),
    StagingColumn(PICKUP, _TIME, "TIMESTAMP", "Wall-clock start of the trip."),
    StagingColumn(DROPOFF, _TIME, "TIMESTAMP", "Wall-clock end of the trip."),
    StagingColumn("trip_distance", _DOUBLE, "FLOAT", "Miles by the meter."),
    StagingColumn(
        "trip_duration", _DOUBLE, "FLOAT", "Minutes from start to end, to two decimals."
    ),
    StagingColumn(
        "trip_speed",
        _INT,
        "INT",
        "Whole miles per hour; null if start and end share a clock second.",
    ),
    StagingColumn(
        "tip_ratio_pct",
        _DOUBLE,
        "FLOAT",
        "Tip per hundred dollars of fare; null without a tip or a fare.",
    ),
)
STAGING_SCHEMA = StructType([column.field() for column in STAGING_COLUMNS])

# Trip columns have the same meaning in raw and staging, so raw reuses the staging column comments.
RAW_COMMENTS = {
    name: STAGING_SCHEMA[STAGING_NAMES.get(name, name)].metadata
    for name in TRIP_COLUMNS
}

# Staging columns with a not-null check. The other eight are nullable by design.
NOT_NULL_COLUMNS = (
    "pu_location_id",
    "do_location_id",
    "extra",
    "fare_amount",
    "improvement_surcharge",
    "mta_tax",
    "payment_type",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    DROPOFF,
    PICKUP,
    "trip_distance",
    "vendor_id",
    "trip_duration",
    "trip_speed",
)
