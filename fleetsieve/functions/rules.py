"""Row-level classification rules over the standard envelope columns."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, try_subtract, when

from fleetsieve.policy import Policy

PARSE_ERROR = "PARSE_ERROR"
REQUIRED_FIELDS = ("event_id", "vehicle_id", "event_type")


@cache
def is_usable() -> Column:
    """Check whether an envelope is valid. Invalid envelopes are dead letters. Never null."""
    return has_required_fields() & (col("event_type") != PARSE_ERROR)


def has_required_fields() -> Column:
    """Check whether all required envelope fields are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))


def dead_letter_reason() -> Column:
    """Return the dead-letter reason for a decoded message, or null if it is valid."""
    reason = when(col("poison"), "undecodable")
    reason = reason.when(col("event_type") == PARSE_ERROR, "parse_error_type")
    for name in REQUIRED_FIELDS:
        reason = reason.when(col(name).isNull(), f"null_{name}")
    return reason


def compute_watermark(max_event_time: Column, policy: Policy) -> Column:
    """Compute the watermark from the maximum event time seen so far."""
    return try_subtract(max_event_time, lit(policy.watermark_lag_ms))


def is_late(event_time: Column, watermark: Column, policy: Policy) -> Column:
    """Check if an event is more than the grace period behind a positive watermark. Never null."""
    return when(watermark > 0, event_time < watermark - policy.grace_ms).otherwise(
        False
    )


@cache
def has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)
