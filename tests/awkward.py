"""A synthetic dataset sampled from a small set of boundary values, so ties, collisions and edge cases are common.

The malformed timestamps and unusual file names are invented for the tests.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa

from flagfall.schema import DROPOFF, FILE_NAME, PICKUP, LOAD_TIMESTAMP
from tests.rows import FILE_ARROW_SCHEMA, RAW_ARROW_SCHEMA, at, trip, write_file

LOAD_TIMESTAMPS = [
    at(f"{month}-01 00:10:00")
    for month in ("2024-02", "2024-05", "2024-10", "2024-12", "2025-02", "2025-04")
]
# Covers pre-epoch times, DST gaps and overlaps, and day, month and year boundaries.
BASE_PICKUP_TIMES = [
    at(text)
    for text in (
        "1969-12-31 23:59:30",
        "2023-11-05 01:30:00",
        "2023-11-30 23:59:40",
        "2024-02-05 12:00:00",
        "2024-03-10 02:29:50",
        "2024-04-30 23:30:00",
        "2024-12-31 23:59:50",
        "2025-01-27 05:59:55",
        "2025-02-03 12:00:00",
        "2025-02-28 23:59:59",
        "2036-02-07 10:00:00",
    )
]
OFFSET_SECONDS = [
    0,
    0,
    0.4,
    9.999999,
    10,
    10.000001,
    20,
    30.5,
    600,
    1800,
    1800.000001,
    3600,
    4200,
    4201,
]
DURATION_SECONDS = [
    -5,
    0,
    0.3,
    1,
    59,
    60,
    590,
    600,
    600,
    600,
    605,
    610,
    610.5,
    3600,
    10_800,
    10_801,
    86_400,
    86_401,
]
COLUMN_VALUES = {
    "vendorid": [1, 1, 2, 2, 2, None],
    "passenger_count": [1.0, 1.0, 0.0, 2.5, 1.5, None],
    "trip_distance": [0.09, 0.1, 0.75, 1.0, 2.5, 2.5, 7.25, 12.0, 100.0, 100.01, None],
    "ratecodeid": [1.0, 1.0, 1.0, 1.0, 1.4, 2.0, None],
    "store_and_fwd_flag": ["N", "N", "n", "N ", "", "Ñ🚕", None],
    "pulocationid": [1, 1, 1, 1, 2, 3, 4, 999, None],
    "dolocationid": [1, 1, 2, 2, 2, 3, 5, 0, None],
    "payment_type": [0, 1, 1, 2, None],
    "fare_amount": [
        0.0,
        -0.0,
        2.5,
        8.0,
        10.0,
        10.0,
        10.0,
        40.0,
        40.01,
        1.005,
        -0.01,
        None,
    ],
    "extra": [0.0, -0.0, 0.5, 0.004, None],
    "mta_tax": [0.5, 0.5, 0.495, 0.505, None],
    "tip_amount": [0.0, 0.01, 0.5, 2.675, 5.0, -1.0, None],
    "total_amount": [0.0, 12.8, 12.8, 12.805, 12.81, 50.0, 50.0, -12.8, -0.001, None],
    "congestion_surcharge": [0.0, 2.5, None],
    "airport_fee": [0.0, 5.0, 1.75, None],
    "cbd_congestion_fee": [0.75, None],
}
INVALID_TIMESTAMPS = [
    "",
    " ",
    "n/a",
    "2025-02-30 10:00:00",
    "2025-05-01 24:00:00",
    "2025-5-1",
    "9" * 20,
    "2025-05-01\n",
    None,
]
ZONES = [
    {
        "location_id": 1,
        "zone_name": "Old Quay",
        "district": "North",
        "zone_kind": "congestion",
    },
    {
        "location_id": 2,
        "zone_name": "Old Quay",
        "district": "north",
        "zone_kind": "standard",
    },
    {
        "location_id": 3,
        "zone_name": " Airfield ",
        "district": "South",
        "zone_kind": "airport",
    },
    {"location_id": 4, "zone_name": None, "district": None, "zone_kind": None},
    {
        "location_id": 5,
        "zone_name": "Strip",
        "district": "South",
        "zone_kind": "Airport",
    },
]


def _random_trip(rng: random.Random) -> dict:
    pickup = rng.choice(BASE_PICKUP_TIMES) + timedelta(
        seconds=rng.choice(OFFSET_SECONDS)
    )
    row = trip(
        pickup,
        rng.choice(DURATION_SECONDS),
        rng.choice(LOAD_TIMESTAMPS),
        **{k: rng.choice(v) for k, v in COLUMN_VALUES.items()},
    )
    return row | {name: None for name in (PICKUP, DROPOFF) if rng.random() < 0.03}


def _random_variant(rng: random.Random, row: dict) -> dict:
    """Return a duplicate, single-column correction or refund of ``row``, with a random load timestamp."""
    column = rng.choice([name for name in COLUMN_VALUES if name != "vendorid"])
    refund = {"total_amount": -(row["total_amount"] or 0)}
    return (
        row
        | {LOAD_TIMESTAMP: rng.choice(LOAD_TIMESTAMPS)}
        | rng.choice([{}, {column: rng.choice(COLUMN_VALUES[column])}, refund])
    )


def _format_time_randomly(rng: random.Random, timestamp: datetime | None) -> str | None:
    if timestamp is None or rng.random() < 0.1:
        return rng.choice(INVALID_TIMESTAMPS)
    micros = (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    epoch_values = [micros // 10**6, micros // 1000, micros, micros * 1000 + 789]
    return rng.choice(
        [
            timestamp.isoformat(),
            f"  {timestamp} ",
            str(timestamp.date()),
            *map(str, epoch_values),
        ]
    )


def _write_landed(
    path: Path, rows: list[dict], type_overrides: dict, rename_column=str
) -> None:
    fields = (
        {FILE_NAME: pa.string()}
        | {field.name: field.type for field in FILE_ARROW_SCHEMA}
        | type_overrides
    )
    schema = pa.schema(
        [
            (rename_column(name), dtype)
            for name, dtype in fields.items()
            if dtype is not None
        ]
    )
    write_file(
        path,
        [{rename_column(name): value for name, value in row.items()} for row in rows],
        schema,
    )


def write_edge_case_dataset(output_dir: Path, seed: int = 7, size: int = 1200) -> str:
    """Write all six tables. The raw table is skewed, with a third of its rows on a single trip key."""
    rng = random.Random(seed)
    base_rows = [_random_trip(rng) for _ in range(size)]
    hot_key_row = trip("2025-02-03 12:00:00")
    raw_rows = base_rows + [
        _random_variant(rng, row)
        for row in rng.sample(base_rows, size // 3) + [hot_key_row] * (size * 2 // 3)
    ]
    write_file(output_dir / "raw_trips.parquet", raw_rows, RAW_ARROW_SCHEMA)

    def generate_landed_rows(*file_names: str) -> list[dict]:
        rows = [_random_trip(rng) for _ in range(size // 8)] + [
            _random_variant(rng, row) for row in rng.sample(raw_rows, size // 4)
        ]
        return [
            row | {FILE_NAME: rng.choice(file_names)}
            for row in rows + rng.sample(rows, size // 20)
        ]

    format_file_name = "yellow_tripdata_{}.parquet".format
    int_columns = ("passenger_count", "ratecodeid")
    current_rows = generate_landed_rows(
        format_file_name("2025-02"),
        format_file_name("2025-03"),
        "_odd/name [1]*.PARQUET" * 20,
    )
    current_rows = [
        row | {name: row[name] and int(row[name]) for name in int_columns}
        for row in current_rows
    ]
    _write_landed(
        output_dir / "landed_trips.parquet",
        current_rows,
        dict.fromkeys(int_columns, pa.int64()),
    )

    legacy_types = {"payment_type": pa.int32(), "cbd_congestion_fee": None}
    _write_landed(
        output_dir / "landed_legacy.parquet",
        generate_landed_rows(format_file_name("2023-11"), format_file_name("2025-03")),
        legacy_types,
    )

    text_rows = [
        row
        | {name: _format_time_randomly(rng, row[name]) for name in (PICKUP, DROPOFF)}
        for row in generate_landed_rows(format_file_name("2024-13"))
    ]
    text_types = dict.fromkeys((PICKUP, DROPOFF, "dispatch.note"), pa.string())
    _write_landed(
        output_dir / "landed_text.parquet",
        text_rows,
        text_types,
        lambda name: name if name == FILE_NAME else name.upper(),
    )

    nonstandard_names = [
        format_file_name("2024-01").upper(),
        f"old/{format_file_name('2024-02')}",
        "_SUCCESS",
    ]
    listed_names = [
        format_file_name("2023-11"),
        format_file_name("2025-02"),
        *nonstandard_names,
    ]
    listing_rows = [
        {FILE_NAME: name, "size_bytes": size, "last_modified": LOAD_TIMESTAMPS[0]}
        for size, name in enumerate(listed_names)
    ]
    write_file(output_dir / "file_listing.parquet", listing_rows, layout=None)
    write_file(output_dir / "zones.parquet", ZONES, layout=None)
    return str(output_dir)
