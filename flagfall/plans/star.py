"""Publish staging as a star schema for BI tools: a trip fact table with day, zone and codes dimensions.

Dimension keys are derived only from each member's attributes, so facts need no lookup and keys are stable across loads.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dayofmonth,
    explode,
    isnull,
    lit,
    weekday,
    xxhash64,
)

from flagfall.functions.clock import calendar_date, year_month_key
from flagfall.functions.columns import explode_structs, make_struct
from flagfall.functions.metrics import trip_day
from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.zones import with_zone
from flagfall.quality.not_null import DataTestError
from flagfall.schema import PICKUP, ROUTE_KEY
from flagfall.session import run_concurrently
from flagfall.sources.merges import append_new_records, append_unseen
from flagfall.sources.table import Table
from flagfall.sources.warehouse import FINAL, Warehouse

CODE_COLUMNS = ("vendor_id", "payment_type", "ratecode_id", "store_and_fwd_flag")
# (column prefix, referenced dimension) for each foreign key in the fact table.
_DIMENSION_ROLES = (("", "day"), ("pu_", "zone"), ("do_", "zone"), ("", "codes"))


def fact_table(warehouse: Warehouse) -> Table:
    """Return the trip fact table, which has four foreign keys and all staging columns not stored in a dimension."""
    return warehouse.table(FINAL, "trip_facts", PICKUP)


def dimension(warehouse: Warehouse, name: str) -> Table:
    """Return the ``day``, ``zone`` or ``codes`` dimension table, keyed by ``<name>_key``."""
    return warehouse.table(FINAL, f"{name}_dimension")


def _keys() -> dict[str, Column]:
    return {
        "day_key": year_month_key(PICKUP).cast("bigint") * 100
        + dayofmonth(calendar_date(PICKUP)),
        "pu_zone_key": col("pu_location_id"),
        "do_zone_key": col("do_location_id"),
        # xxhash64 skips nulls, so include null flags to distinguish which columns are null.
        "codes_key": xxhash64(*CODE_COLUMNS, *map(isnull, CODE_COLUMNS)),
    }


def validate_dimension_keys(warehouse: Warehouse, facts_df: DataFrame) -> None:
    """Raise :class:`DataTestError` if a foreign key matches no dimension row, or several (e.g. a hash collision)."""
    foreign_keys = [
        make_struct(dimension=lit(name), key=f"{prefix}{name}_key", members=lit(0))
        for prefix, name in _DIMENSION_ROLES
    ]
    dimension_key_dfs = (
        dimension(warehouse, name).read().select(lit(name), f"{name}_key", lit(1))
        for name in {name for _, name in _DIMENSION_ROLES}
    )
    grouped_keys = reduce(
        DataFrame.union,
        dimension_key_dfs,
        facts_df.select(explode_structs(*foreign_keys)),
    ).groupBy("dimension", "key")
    if (
        violation := grouped_keys.agg(F.sum("members").alias("members"))
        .filter("members <> 1")
        .first()
    ):
        raise DataTestError(
            f"the {violation.dimension} key {violation.key} has {violation.members} members"
        )


def publish_star_schema(
    warehouse: Warehouse, trips_df: DataFrame, zones_df: DataFrame, run_id: str
) -> None:
    """Insert missing dimension rows, then write ``trips_df`` to the fact table. Idempotent per ``run_id``.

    A zone keeps the name and district it was first published with; both are null if it was not in the lookup.
    """
    keyed_df = trips_df.withColumns(_keys())
    day_dim_df = keyed_df.select(
        "day_key",
        trip_day(),
        (weekday(calendar_date(PICKUP)) + 1).alias("trip_weekday"),
    )
    locations_df = (
        zones_df.select("location_id")
        .union(trips_df.select(explode(array(*ROUTE_KEY))))
        .distinct()
    )
    zone_dim_df = with_zone(
        locations_df,
        zones_df,
        "location_id",
        zone_name="zone_name",
        district="district",
    )
    zone_dim_df = zone_dim_df.select(col("location_id").alias("zone_key"), "*")
    run_concurrently(
        warehouse.spark,
        partial(append_new_records, dimension(warehouse, "day"), day_dim_df, run_id),
        partial(
            append_new_records,
            dimension(warehouse, "codes"),
            keyed_df.select("codes_key", *CODE_COLUMNS),
            run_id,
        ),
        partial(
            append_unseen,
            dimension(warehouse, "zone"),
            zone_dim_df,
            ["zone_key"],
            run_id,
        ),
    )
    validate_dimension_keys(warehouse, keyed_df)
    fact_table(warehouse).write(
        keyed_df.drop(*ROUTE_KEY, *CODE_COLUMNS), run_id, clustered=True
    )


def facts_with_members(warehouse: Warehouse) -> DataFrame:
    """Join the fact table to its dimensions on all four foreign keys, as a BI tool would.

    The join keys are skewed, so small dimensions are broadcast regardless of the session's broadcast threshold.
    """
    facts_df = fact_table(warehouse).read()
    dimension_names = {name for _, name in _DIMENSION_ROLES}
    dimension_dfs = {
        name: broadcast_if_small(dimension(warehouse, name).read())
        for name in dimension_names
    }
    for prefix, name in _DIMENSION_ROLES:
        dimension_df = dimension_dfs[name]
        facts_df = facts_df.join(
            dimension_df.toDF(*[prefix + column for column in dimension_df.columns]),
            f"{prefix}{name}_key",
        )
    return facts_df
