"""Persisted sketches and Bloom filters for approximate queries without scanning source rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, hll_sketch_agg, xxhash64

from fleetsieve.functions.clock import hour_start
from fleetsieve.functions.rules import is_usable
from fleetsieve.operators.bloom import build_filter, probe_filter
from fleetsieve.workspace import write_table

# 2 ** 14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def write_hourly_sketches(envelopes: DataFrame, path: str) -> DataFrame:
    """Write hourly message counts and HyperLogLog sketches of event and vehicle IDs."""
    sketches = (
        envelopes.filter(is_usable())
        .groupBy(hour_start())
        .agg(
            count("*").alias("messages"),
            # Hash the IDs first, because hll_sketch_agg ignores empty strings.
            hll_sketch_agg(xxhash64("event_id"), _HLL_LG_CONFIG_K).alias("events"),
            hll_sketch_agg(xxhash64("vehicle_id"), _HLL_LG_CONFIG_K).alias("vehicles"),
        )
    )
    return write_table(sketches, path)


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct events and vehicles per hour, plus a grand total with a null hour."""
    merged = sketches.selectExpr(
        "bigint(null) AS hour_start_ms",
        "zeroifnull(sum(messages)) AS messages",
        "hll_union_agg(events) AS events",
        "hll_union_agg(vehicles) AS vehicles",
    )
    return sketches.unionByName(merged).selectExpr(
        "hour_start_ms",
        "messages",
        "zeroifnull(hll_sketch_estimate(events)) AS distinct_events",
        "zeroifnull(hll_sketch_estimate(vehicles)) AS distinct_vehicles",
    )


def write_id_filter(stored_events: DataFrame, path: str) -> DataFrame:
    """Write a Bloom filter of the target's event IDs, using under three bytes per ID."""
    return write_table(build_filter(stored_events, "event_id"), path)


def probe_id_filter(envelopes: DataFrame, id_filter: DataFrame) -> DataFrame:
    """Count the `copies` of each incoming event ID and check it against the Bloom filter.

    Only IDs flagged `maybe_stored` need an exact lookup.
    """
    id_counts = (
        envelopes.filter(is_usable())
        .groupBy("event_id")
        .agg(count("*").alias("copies"))
    )
    return probe_filter(id_counts, "event_id", id_filter, "maybe_stored")
