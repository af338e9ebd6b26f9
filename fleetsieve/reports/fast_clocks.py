"""Reports on vehicles whose clock skew advances the global watermark and makes other events late.

An *affected event* (counted in `victims`) is a late event that was on time by the broker's clock.
Its *watermark source* (the `culprit` column) is the envelope that set the watermark applied to it.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, expr, when

from fleetsieve.functions.rules import has_status, is_late, compute_watermark
from fleetsieve.operators.classify import classify
from fleetsieve.operators.ordering import Ordering, running_max
from fleetsieve.operators.watermark import watermark_source_struct
from fleetsieve.policy import DEFAULT_POLICY, DLQ, LATE, Policy
from fleetsieve.schemas import ARRIVAL_ORDER
from fleetsieve.session import cached, create_literal_df
from fleetsieve.workspace import stage

_QUARANTINE_SCHEMA = "round_no int, vehicle_id string, victims bigint, late_before bigint, late_after bigint"


def attribute_late_events(
    envelopes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return affected event counts and the maximum clock skew for each responsible vehicle."""
    candidates = stage(
        _flag_late_events(envelopes, policy).filter(_is_attribution_candidate(policy)),
        "fast-clocks",
    )
    affected_events = _find_affected_events(
        candidates, Ordering.sampled(candidates, (), ARRIVAL_ORDER), policy
    )
    return affected_events.groupBy(col("culprit.vehicle_id").alias("vehicle_id")).agg(
        count("*").alias("victims"),
        count_distinct(affected_events["vehicle_id"]).alias("victim_vehicles"),
        count_distinct("culprit.envelope_id").alias("culprit_events"),
        expr("max(culprit.event_time - culprit.arrival_ms) AS max_ahead_ms"),
    )


def select_vehicles_to_quarantine(
    envelopes: DataFrame, max_vehicles: int = 5, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Greedily select the vehicles that affect the most events, re-evaluating after each removal.

    One fast clock can mask another, so vehicles are selected one at a time. Removing a vehicle
    does not change other vehicles' duplicates and can only lower the watermark. The feed is
    therefore classified once, selection scans only affected events and potential watermark
    sources, and a final pass counts the late events after each removal.
    """
    flagged = stage(_flag_late_events(envelopes, policy), "fast-clocks")
    selected = _rank_vehicles_by_impact(
        flagged.filter(_is_attribution_candidate(policy)), max_vehicles, policy
    )
    late_counts = _count_late_after_removals(
        flagged, [row.vehicle_id for row in selected], policy
    )
    removals = [
        {
            "round_no": n + 1,
            **row.asDict(),
            "late_before": late_counts[n],
            "late_after": late_counts[n + 1],
        }
        for n, row in enumerate(selected)
    ]
    return create_literal_df(envelopes.sparkSession, removals, _QUARANTINE_SCHEMA)


def _flag_late_events(envelopes: DataFrame, policy: Policy) -> DataFrame:
    usable = classify(envelopes, policy).filter(~has_status(DLQ))
    was_late = has_status(LATE).alias("was_late")
    return usable.select(*ARRIVAL_ORDER, "vehicle_id", "event_time", was_late)


def _is_attribution_candidate(policy: Policy) -> Column:
    """Match affected events and future-dated events, their only possible watermark sources."""
    is_on_time = col("event_time") >= col("arrival_ms") - policy.tolerated_lag_ms
    return (col("was_late") & is_on_time) | (col("event_time") > col("arrival_ms"))


def _is_still_late(max_event_time_col: str, policy: Policy) -> Column:
    watermark = compute_watermark(col(max_event_time_col), policy)
    return col("was_late") & is_late(col("event_time"), watermark, policy)


def _find_affected_events(
    candidates: DataFrame, by_arrival: Ordering, policy: Policy
) -> DataFrame:
    """Return the affected events in `candidates`, with their watermark source in `culprit`."""
    watermark_source = running_max(watermark_source_struct("vehicle_id")).before()
    scanned = by_arrival.scan(candidates, culprit=watermark_source)
    return scanned.filter(_is_still_late("culprit.event_time", policy))


def _rank_vehicles_by_impact(
    candidates: DataFrame, max_vehicles: int, policy: Policy
) -> list[Row]:
    """Rank vehicles by affected event count, recounting after each selected vehicle is removed."""
    by_arrival = Ordering.sampled(candidates, (), ARRIVAL_ORDER)
    selected: list[Row] = []
    with cached(by_arrival.arrange(candidates)) as arranged:
        while len(selected) < max_vehicles:
            is_excluded = col("vehicle_id").isin([row.vehicle_id for row in selected])
            top_vehicle = (
                _find_affected_events(arranged.filter(~is_excluded), by_arrival, policy)
                .groupBy(col("culprit.vehicle_id").alias("vehicle_id"))
                .agg(count("*").alias("victims"))
                .orderBy(desc("victims"), "vehicle_id")
                .first()
            )
            if top_vehicle is None:
                break
            selected.append(top_vehicle)
    return selected


def _count_late_after_removals(
    flagged: DataFrame, vehicle_ids: list[str], policy: Policy
) -> Row:
    """Count late events after excluding each prefix of `vehicle_ids`, including the empty one."""
    vehicle_filters = {
        f"newest_{num_removed}": ~col("vehicle_id").isin(vehicle_ids[:num_removed])
        for num_removed in range(len(vehicle_ids) + 1)
    }
    max_event_times = {
        name: running_max(when(is_included, col("event_time"))).before()
        for name, is_included in vehicle_filters.items()
    }
    scanned = Ordering.sampled(flagged, (), ARRIVAL_ORDER).scan(
        flagged, **max_event_times
    )
    late_conditions = [
        is_included & _is_still_late(name, policy)
        for name, is_included in vehicle_filters.items()
    ]
    return scanned.agg(*map(count_if, late_conditions)).first()
