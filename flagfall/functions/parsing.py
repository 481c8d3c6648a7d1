"""Parse trip timestamps delivered as strings or epoch values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import timestamp_add, trim, when

from flagfall.functions.clock import EPOCH, timestamp_ntz_lit
from flagfall.functions.numbers import integer_divide

# An epoch value is interpreted in the coarsest unit that keeps it below 1,000 years of 365 days.
EPOCH_SECONDS_LIMIT = 31_536_000_000
EPOCH_MILLIS_LIMIT = 31_536_000_000_000
EPOCH_MICROS_LIMIT = 31_536_000_000_000_000

# A cast alone is too lenient: it also accepts time zones, bare years, single-digit fields and words like "today".
DIGITS_PATTERN = r"\A[0-9]+\z"
ISO_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?)?\z"


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", micros, timestamp_ntz_lit(EPOCH))


def from_epoch_any_unit(epoch_value: Column) -> Column:
    """Convert a Unix epoch value to a timestamp, inferring the unit (s, ms, us or ns) from its magnitude."""
    return from_epoch_micros(
        when(epoch_value < EPOCH_SECONDS_LIMIT, epoch_value * 1_000_000)
        .when(epoch_value < EPOCH_MILLIS_LIMIT, epoch_value * 1000)
        .when(epoch_value < EPOCH_MICROS_LIMIT, epoch_value)
        .otherwise(integer_divide(epoch_value, 1000))
    )


def parse_time(text: Column | str) -> Column:
    """Parse an ISO or epoch string as ``timestamp_ntz``. Invalid input returns null instead of raising."""
    text = trim(text)
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")).when(
        text.rlike(DIGITS_PATTERN), from_epoch_any_unit(text.try_cast("bigint"))
    )
