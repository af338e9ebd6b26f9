"""Duplicate event IDs and deduplication state."""

from pyspark.sql import DataFrame, SparkSession

from fleetsieve.reports import duplicates
from fleetsieve.sources.tables import read_table


def dedup_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event IDs still in deduplication state at the end of the log.

    Returns one row per vehicle and ID, with the envelope that started its TTL, the expiry time and
    the number of suppressed duplicates. A replacement job must be initialized with this state.
    """
    return duplicates.get_active_dedup_state(read_table(spark, data_dir, "envelopes"))


def dedup_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and maximum per-vehicle deduplication state size by minute.

    Returns one row per minute in which an ID is added or expires. Use the peak of `live_ids` to
    size the state store.
    """
    return duplicates.state_size_by_minute(read_table(spark, data_dir, "envelopes"))


def dedup_ttl_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates that alternative TTLs would suppress.

    Returns one row for each of six TTLs from one second to one hour, showing the trade-off between
    state size and missed duplicates.
    """
    return duplicates.retention_sweep(read_table(spark, data_dir, "envelopes"))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs that occur more than once across the target table and the feed.

    Returns one row per ID. Multiple vehicles or event times indicate an ID collision rather than a
    retry, so the target's unique key would drop a distinct event.
    """
    return duplicates.repeated_ids(
        read_table(spark, data_dir, "envelopes"),
        read_table(spark, data_dir, "stored_events"),
    )


def approx_retry_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect retry storms, in which a vehicle repeatedly sends the same event ID.

    Finds every (vehicle, ID) pair with at least 10 rows and at least 0.01% of the feed, without
    shuffling the remaining rows. `copies` may undercount by up to half that threshold.
    """
    return duplicates.detect_retry_storms(read_table(spark, data_dir, "envelopes"))


def shared_id_vehicle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of vehicles that share event IDs.

    Returns one row per vehicle that shares an ID, with the group's minimum vehicle ID as
    `group_id`. The target keeps one row per event ID, so these vehicles silently lose events.
    """
    return duplicates.find_shared_id_groups(read_table(spark, data_dir, "envelopes"))
