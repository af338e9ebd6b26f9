"""Arithmetic on epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, greatest, lit, pmod, when

SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
YEAR_10000_MS = 253_402_300_800_000


def floor_to_multiple(value: Column | str, width: int) -> Column:
    """Round `value` down to a multiple of `width`. Negative values round away from zero."""
    value = col(value) if isinstance(value, str) else value
    return value - pmod(value, lit(width))


def hour_start(epoch_ms: Column | str = "arrival_ms") -> Column:
    return floor_to_multiple(epoch_ms, HOUR_MS).alias("hour_start_ms")


def minute_start(epoch_ms: Column | str = "arrival_ms") -> Column:
    return floor_to_multiple(epoch_ms, MINUTE_MS).alias("minute_start_ms")


def floor_event_time(width: int) -> Column:
    """Apply `floor_to_multiple` to the sender-supplied `event_time`, clamped to avoid underflow."""
    min_multiple = -(2**63 // width * width)
    return floor_to_multiple(greatest("event_time", lit(min_multiple)), width)


def event_hour() -> Column:
    return floor_event_time(HOUR_MS).alias("hour_start_ms")


def is_valid_timestamp(epoch_ms: Column) -> Column:
    """Check whether a timestamp is positive and before the year 10000."""
    return (epoch_ms > 0) & (epoch_ms < YEAR_10000_MS)


def utc_day(epoch_ms: Column) -> Column:
    """Return the UTC date as yyyy-MM-dd, or `invalid` for a null or out-of-range timestamp."""
    day = date_from_unix_date(
        (floor_to_multiple(epoch_ms, DAY_MS) / DAY_MS).cast("int")
    )
    return when(is_valid_timestamp(epoch_ms), day.cast("string")).otherwise("invalid")
