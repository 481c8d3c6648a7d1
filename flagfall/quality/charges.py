"""Audit trip fares, surcharges and refunds. Amounts are rounded to cents first so that sums are exact."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, when

from flagfall.functions.columns import all_not_null, explode_structs, make_struct
from flagfall.functions.metrics import pickup_month, total_trips
from flagfall.functions.numbers import cents, cents_to_dollars, sum_or_zero
from flagfall.operators.cleaning import is_valid, cast_to_staging_types
from flagfall.operators.zones import AIRPORT, CONGESTION, has_zone_kind, with_zone_kinds
from flagfall.schema import CHARGE_COLUMNS, LOAD_TIMESTAMP, TRIP_KEY


class Surcharge(NamedTuple):
    """A fixed charge that applies to all trips, or only to those starting or ending in a ``zone_kind`` zone."""

    column: str
    due_cents: int
    zone_kind: str | None = None


# The documented tax and surcharges.
SURCHARGES = (
    Surcharge("mta_tax", 50),
    Surcharge("improvement_surcharge", 30),
    Surcharge("airport_fee", 500, AIRPORT),
    Surcharge("congestion_surcharge", 250, CONGESTION),
)


def fare_reconciliation(trips_df: DataFrame) -> DataFrame:
    """Report discrepancies between trip totals and the sum of their itemized charges, per month and vendor."""
    itemized_total = sum(coalesce(cents(column), lit(0)) for column in CHARGE_COLUMNS)
    discrepancy = col("gap")
    return (
        trips_df.withColumn("gap", cents("total_amount") - itemized_total)
        .groupBy(pickup_month(), "vendor_id")
        .agg(
            total_trips(),
            count_if(discrepancy > 0).alias("over_trips"),
            count_if(discrepancy < 0).alias("under_trips"),
            cents_to_dollars(F.sum(discrepancy)).alias("net_gap"),
            cents_to_dollars(F.max(F.abs(discrepancy))).alias("largest_gap"),
        )
    )


def surcharge_audit(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Count the trips where each surcharge is due, missing or incorrect, per vendor."""

    def build_audit_metrics(surcharge: Surcharge) -> Column:
        is_due = (
            has_zone_kind(surcharge.zone_kind) if surcharge.zone_kind else lit(True)
        )
        shortfall_cents = surcharge.due_cents - col(surcharge.column)
        return make_struct(
            charge=lit(surcharge.column),
            due_trips=count_if(is_due),
            missing_trips=count_if(is_due & shortfall_cents.isNull()),
            wrong_trips=count_if(is_due & (shortfall_cents != 0)),
            shortfall=cents_to_dollars(sum_or_zero(shortfall_cents, is_due)),
        )

    return (
        with_zone_kinds(trips_df, zones_df)
        .withColumns(
            {surcharge.column: cents(surcharge.column) for surcharge in SURCHARGES}
        )
        .groupBy("vendor_id")
        .agg(explode_structs(*map(build_audit_metrics, SURCHARGES)))
        .filter(col("due_trips") > 0)
    )


def extract_payments(raw_df: DataFrame) -> DataFrame:
    """Return charges (valid rows) and refunds (rows with a negative total) with the absolute ``amount`` in cents."""
    is_refund = col("total_amount") < 0
    return cast_to_staging_types(raw_df.filter(is_valid() | is_refund)).select(
        *TRIP_KEY,
        LOAD_TIMESTAMP,
        F.abs(cents("total_amount")).alias("amount"),
        is_refund.alias("is_refund"),
    )


def aggregate_charges_and_refunds(payments_df: DataFrame) -> DataFrame:
    """Count charges and refunds per trip key and amount, with the earliest load timestamp of each."""
    is_refund = col("is_refund")
    return payments_df.groupBy(*TRIP_KEY, "amount").agg(
        count_if(~is_refund).alias("charges"),
        count_if(is_refund).alias("refunds"),
        F.min(when(~is_refund, col(LOAD_TIMESTAMP))).alias("first_charge_load"),
        F.min(when(is_refund, col(LOAD_TIMESTAMP))).alias("first_refund_load"),
    )


def refund_netting(raw_df: DataFrame) -> DataFrame:
    """Compute monthly revenue gross and net of refunds. Cleaning drops refunds but keeps the original charges.

    A refund offsets one charge with the same trip key and amount. Counting both sides matches them without a join.
    """
    matched_refunds = when(
        all_not_null(TRIP_KEY), least("charges", "refunds")
    ).otherwise(0)
    gross_cents = sum_or_zero(col("charges") * col("amount"))
    refunded_cents = sum_or_zero(matched_refunds * col("amount"))
    return (
        aggregate_charges_and_refunds(extract_payments(raw_df))
        .groupBy(pickup_month())
        .agg(
            cents_to_dollars(gross_cents).alias("gross_revenue"),
            F.sum(matched_refunds).alias("refunded_trips"),
            cents_to_dollars(refunded_cents).alias("refunded_amount"),
            cents_to_dollars(gross_cents - refunded_cents).alias("net_revenue"),
            F.sum(col("refunds") - matched_refunds).alias("unmatched_refunds"),
        )
    )
