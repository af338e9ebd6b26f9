"""Reports on duplicate sources and the cost of deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    try_divide,
)

from fleetsieve.functions.clock import MINUTE_MS, floor_to_multiple
from fleetsieve.functions.rules import is_usable
from fleetsieve.operators.components import connected_components
from fleetsieve.operators.dedup import (
    build_dedup_periods,
    build_occurrences,
    find_period_starts_by_retention,
)
from fleetsieve.operators.frequent import drop_singleton_keys, lossy_counts
from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.policy import DEFAULT_POLICY, Policy
from fleetsieve.schemas import ARRIVAL_ORDER, DEDUP_KEY
from fleetsieve.workspace import stage


def get_active_dedup_state(
    envelopes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the unexpired dedup keys as of the last arrival, with suppressed duplicate counts."""
    end_ms = lit(envelopes.agg(F.max("arrival_ms")).first()[0])
    active_periods = build_dedup_periods(envelopes, policy).filter(
        col("expiry_ms") > end_ms
    )
    active_periods = active_periods.selectExpr(
        *DEDUP_KEY,
        "envelope_id AS first_envelope_id",
        "arrival_ms AS since_ms",
        "expiry_ms",
    )
    recent = build_occurrences(
        envelopes.filter(col("arrival_ms") > end_ms - policy.retention_ms)
    )
    return (
        salted_lookup_join(
            recent, active_periods, KeySample.draw(recent, DEDUP_KEY), "inner"
        )
        .filter("arrival_ms >= since_ms")
        .groupBy(*DEDUP_KEY, "first_envelope_id", "expiry_ms")
        .agg((count("*") - 1).alias("suppressed"))
    )


def state_size_by_minute(
    envelopes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the dedup state size at the end of each minute in which IDs are added or expire."""
    cohorts = (
        build_dedup_periods(envelopes, policy)
        .groupBy(
            "vehicle_id",
            floor_to_multiple("arrival_ms", MINUTE_MS).alias("first"),
            floor_to_multiple("expiry_ms", MINUTE_MS).alias("last"),
        )
        .agg(count("*").alias("ids"))
    )
    return (
        cohorts.selectExpr(
            "*", f"explode(sequence(first, last, {MINUTE_MS})) AS minute_start_ms"
        )
        .groupBy("minute_start_ms", "vehicle_id")
        .agg(
            expr("sum(if(minute_start_ms = first, ids, 0)) AS added"),
            expr("sum(if(minute_start_ms = last, ids, 0)) AS expired"),
            expr("sum(if(minute_start_ms < last, ids, 0)) AS live"),
        )
        .groupBy("minute_start_ms")
        .agg(
            F.sum("added").alias("added"),
            F.sum("expired").alias("expired"),
            F.sum("live").alias("live_ids"),
            F.max("live").alias("max_vehicle_ids"),
        )
        .filter("added + expired > 0")
    )


def retention_sweep(
    envelopes: DataFrame,
    retentions_ms: Sequence[int] = (1_000, 10_000, 60_000, 300_000, 900_000, 3_600_000),
) -> DataFrame:
    """Count the duplicates that each retention TTL would suppress. All TTLs share one shuffle."""
    occurrences = build_occurrences(envelopes)
    sample = KeySample.draw(envelopes, DEDUP_KEY)
    period_starts = find_period_starts_by_retention(occurrences, sample, retentions_ms)
    counts_sql = ", ".join(
        f"struct({ttl}L AS ttl_ms, count_if(retention_ms = {ttl} AND first_of_key) AS firsts, "
        f"count_if(retention_ms = {ttl} AND NOT first_of_key) AS passed_repeats)"
        for ttl in retentions_ms
    )
    duplicate_count = occurrences.count() - col("firsts")
    suppressed_count = duplicate_count - col("passed_repeats")
    return (
        period_starts.selectExpr(f"array({counts_sql}) AS tallies")
        .select(inline("tallies"))
        .select(
            "ttl_ms",
            duplicate_count.alias("repeats"),
            suppressed_count.alias("suppressed"),
            "passed_repeats",
            try_divide(suppressed_count, duplicate_count).alias("suppression_rate"),
        )
    )


def repeated_ids(envelopes: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Find duplicate event IDs across the target and feed, and summarize how their rows differ."""
    columns = ("event_id", "vehicle_id", "event_time")
    feed = envelopes.filter(is_usable()).select(*columns, *ARRIVAL_ORDER)
    all_events = feed.unionByName(
        stored_events.select(*columns), allowMissingColumns=True
    )
    return (
        drop_singleton_keys(all_events, ["event_id"])
        .groupBy("event_id")
        .agg(
            count_if(isnull("arrival_ms")).alias("stored_copies"),
            count("arrival_ms").alias("feed_copies"),
            count_distinct("vehicle_id").alias("vehicle_count"),
            count_distinct("event_time").alias("event_time_count"),
            F.min("arrival_ms").alias("first_arrival_ms"),
            F.max("arrival_ms").alias("last_arrival_ms"),
        )
        .filter("stored_copies + feed_copies > 1")
    )


def detect_retry_storms(
    envelopes: DataFrame, inverse_support: int = 10_000, min_copies: int = 10
) -> DataFrame:
    """Find event IDs that a vehicle resends frequently, with an estimated count in `copies`.

    A retry storm accounts for at least 1 / `inverse_support` of all usable envelopes and has at
    least `min_copies` occurrences. Every storm is reported, and no key below half the threshold
    is. Counts are underestimated by less than half.
    """
    usable = envelopes.filter(is_usable())
    threshold = max(min_copies, usable.count() / inverse_support)
    return lossy_counts(usable, DEDUP_KEY, 2 * inverse_support).filter(
        col("copies") >= threshold / 2
    )


def find_shared_id_groups(envelopes: DataFrame) -> DataFrame:
    """Find groups of vehicles that share event IDs, directly or transitively.

    The target keeps one row per ID, so these vehicles silently lose events. Each vehicle is linked
    only to the minimum vehicle ID for that event ID, which yields the same connected components
    as linking all pairs.
    """
    event_keys = envelopes.filter(is_usable()).select(*DEDUP_KEY, "envelope_id")
    shared_ids = (
        event_keys.groupBy("event_id")
        .agg(F.min("vehicle_id").alias("other"), F.max("vehicle_id").alias("greatest"))
        .filter("other != greatest")
        .drop("greatest")
    )
    sample = KeySample.draw(envelopes, ["event_id"])
    edges = stage(
        salted_lookup_join(event_keys, stage(shared_ids, "shared-ids"), sample, "inner")
        .groupBy(col("vehicle_id").alias("node"), "other")
        .agg(count_distinct("event_id").alias("ids")),
        "vehicle-links",
    )
    members = connected_components(edges).join(
        edges.groupBy("node").agg(F.sum("ids").alias("shared_ids")), "node"
    )
    members = stage(members, "group-members")
    sizes = members.groupBy("component").agg(count("*").alias("group_size"))
    return salted_lookup_join(
        members, sizes, KeySample.draw(members, ["component"])
    ).selectExpr(
        "node AS vehicle_id", "component AS group_id", "group_size", "shared_ids"
    )
