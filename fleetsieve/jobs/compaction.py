"""Compact the target table's many small files into a few files per event date."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, octet_length, xxhash64

from fleetsieve.functions.clock import utc_day
from fleetsieve.schemas import STORED_COLUMNS, TABLE_SCHEMAS
from fleetsieve.session import run_concurrently
from fleetsieve.sinks.versioned import VersionedTable


def compact(stored_events: DataFrame, output: str) -> DataFrame:
    """Publish and return a copy partitioned by `event_day` and sorted by vehicle and time.

    Rebalancing coalesces small partitions and splits large ones into evenly sized files. The copy
    replaces the previous run's output only after it is verified.
    """
    spark = stored_events.sparkSession
    schema = f"{TABLE_SCHEMAS['stored_events']}, event_day string"
    table = VersionedTable(spark, output, schema, partition_by=["event_day"])
    rebalanced = (
        stored_events.select(
            *STORED_COLUMNS, utc_day(col("event_time")).alias("event_day")
        )
        .hint("rebalance", "event_day")
        .sortWithinPartitions("event_day", "vehicle_id", "event_time")
    )
    table.replace(rebalanced, check=lambda written: verify_copy(stored_events, written))
    return table.latest()


def verify_copy(original: DataFrame, copy: DataFrame) -> None:
    """Raise if row counts or checksums differ. Scans each side once without shuffling its rows."""
    expected, actual = run_concurrently(
        original.sparkSession,
        lambda: _compute_checksum(original),
        lambda: _compute_checksum(copy),
    )
    if expected != actual:
        raise RuntimeError(
            f"the compacted table differs from its source: {actual} != {expected}"
        )


def summarise_days(compacted: DataFrame) -> DataFrame:
    """Return summary statistics for a compacted table by day and event type."""
    return compacted.groupBy("event_day", "event_type").agg(
        count("*").alias("event_count"),
        count_distinct("vehicle_id").alias("vehicle_count"),
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
        F.sum(octet_length("payload_json")).alias("payload_bytes"),
    )


def _compute_checksum(events: DataFrame) -> Row:
    checksum = F.sum(xxhash64(*STORED_COLUMNS).cast("decimal(38, 0)"))
    return events.agg(count("*").alias("rows"), checksum.alias("checksum")).first()
