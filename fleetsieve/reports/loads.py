"""Dry-run reports on how loading a feed would affect the target table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, when

from fleetsieve.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    floor_to_multiple,
    minute_start,
)
from fleetsieve.functions.rules import has_status
from fleetsieve.operators.classify import classify
from fleetsieve.operators.ordering import Ordering, running_sum
from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.policy import DEFAULT_POLICY, OK, Policy
from fleetsieve.schemas import ARRIVAL_ORDER, RULE_COLUMNS
from fleetsieve.workspace import stage


def growth_by_minute(
    envelopes: DataFrame, stored_events: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count attempted inserts, new rows and total target rows for each minute of the feed."""
    accepted_id = when(has_status(OK), col("event_id")).alias("event_id")
    candidates = stage(
        classify(envelopes, policy).select(minute_start(), accepted_id), "offers"
    )
    inserts = (
        candidates.filter("event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(F.min("minute_start_ms").alias("minute_start_ms"))
        .join(stored_events, "event_id", "left_anti")
    )
    minute_counts = (
        candidates.selectExpr(
            "minute_start_ms", "event_id IS NOT NULL AS offered", "false AS taken"
        )
        .union(inserts.selectExpr("minute_start_ms", "false", "true"))
        .groupBy("minute_start_ms")
        .agg(count_if("offered").alias("offered"), count_if("taken").alias("new_rows"))
    )
    cumulative = Ordering.stepped((), "minute_start_ms", DAY_MS).scan(
        stage(minute_counts, "minutes"), growth=running_sum(col("new_rows"))
    )
    total = col("growth") + stored_events.count()
    return cumulative.select(
        "minute_start_ms", "offered", "new_rows", total.alias("total_rows")
    )


def find_key_conflicts(
    envelopes: DataFrame, stored_events: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return accepted envelopes that conflict on the target key, with the reason and retained row.

    These conflicts account for the difference between the processed counter and inserted rows.
    """
    accepted = classify(envelopes, policy).filter(has_status(OK))
    accepted = accepted.select(*ARRIVAL_ORDER, "event_id", "vehicle_id", "event_time")
    accepted = stage(accepted, "accepted")
    # Stored rows take precedence because their arrival columns are null, and nulls sort first.
    stored = stored_events.select("event_id", "vehicle_id", "event_time")
    all_events = accepted.unionByName(stored, allowMissingColumns=True)
    first_row = F.min(struct(*ARRIVAL_ORDER, "vehicle_id", "event_time")).alias("kept")
    key_summary = all_events.groupBy("event_id").agg(
        first_row, count("*").alias("claims")
    )

    reason = (
        when(isnull("kept.envelope_id"), "already_stored")
        .when(col("kept.vehicle_id") != col("vehicle_id"), "other_vehicle")
        .otherwise("expired_repeat")
    )
    sample = KeySample.draw(accepted, ["event_id"])
    return (
        salted_lookup_join(accepted, key_summary.filter("claims > 1"), sample, "inner")
        .filter("envelope_id IS DISTINCT FROM kept.envelope_id")
        .select(
            "envelope_id",
            "event_id",
            "vehicle_id",
            reason.alias("reason"),
            col("kept.vehicle_id").alias("kept_vehicle_id"),
            col("kept.event_time").alias("kept_event_time"),
        )
    )


def find_replay_differences(
    envelopes: DataFrame,
    slice_ms: int = 10 * MINUTE_MS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return envelopes whose status changes when the log is replayed in slices without saved state.

    `adds_row` flags envelopes accepted on replay whose event ID a continuous run never accepts.
    """
    slice_start = floor_to_multiple("arrival_ms", slice_ms).alias("slice_start_ms")
    baseline = classify(envelopes, policy).select(*RULE_COLUMNS, slice_start, "status")
    baseline = stage(baseline, "unbroken")
    replay_input = baseline.withColumnRenamed("status", "was")
    changed = (
        classify(replay_input, policy, separately_by=["slice_start_ms"])
        .filter("status != was")
        .selectExpr(
            "envelope_id",
            "event_id",
            "slice_start_ms",
            "was AS status",
            "status AS replay_status",
        )
    )

    accepted_ids = (
        baseline.filter(has_status(OK))
        .selectExpr("event_id", "true AS seen")
        .distinct()
    )
    return salted_lookup_join(
        changed, accepted_ids, KeySample.draw(baseline, ["event_id"])
    ).selectExpr(
        "envelope_id",
        "slice_start_ms",
        "status",
        "replay_status",
        f"replay_status = '{OK}' AND seen IS NULL AS adds_row",
    )
