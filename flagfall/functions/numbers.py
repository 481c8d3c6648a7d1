"""Helpers for rounding, exact currency arithmetic and shares of totals. Ties always round away from zero."""

from __future__ import annotations

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, rint, signum, when

from flagfall.functions.columns import as_column

MONEY = "decimal(18,2)"
# Adding exactly 0.5 would incorrectly round the largest double below 0.5 up to 1.
_ALMOST_HALF = math.nextafter(0.5, 0)


def integer_divide(value: Column | str, divisor: int) -> Column:
    """Divide integers without converting to double, so the result is exact over the full 64-bit range."""
    return call_function("div", as_column(value), lit(divisor))


def whole(value: Column | str, integer_type: str = "bigint") -> Column:
    """Round to the nearest integer (a plain cast would truncate); null on overflow.

    Equivalent to ``round``, which is much slower because it converts every double to decimal.
    """
    value = as_column(value)
    return (value + signum(value) * _ALMOST_HALF).try_cast(integer_type)


def cents(amount: Column | str) -> Column:
    """Convert dollars to integer cents, so sums are exact regardless of row order.

    Almost all amounts are already a whole number of cents. Only the rest fall back to a decimal cast,
    which resolves ties from the amount's decimal representation but is much slower.
    """
    amount = as_column(amount)
    rounded_cents = rint(amount * 100)
    fallback_cents = (amount.try_cast(MONEY) * 100).cast("bigint")
    return when(
        rounded_cents / 100 == amount, rounded_cents.try_cast("bigint")
    ).otherwise(fallback_cents)


def cents_to_dollars(amount_in_cents: Column | str) -> Column:
    """Convert integer cents to an exact decimal dollar amount."""
    return (as_column(amount_in_cents).cast("decimal(20,0)") / 100).cast(MONEY)


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null if there are none."""
    filtered_value = (
        as_column(value) if where is None else when(where, as_column(value))
    )
    return coalesce(F.sum(filtered_value), lit(0))


def share_of_group_total(value: str, *group_cols: str) -> Column:
    """Return ``value`` as a fraction of its group total. Intended for pre-aggregated rows."""
    return col(value) / F.sum(value).over(Window.partitionBy(*group_cols))
