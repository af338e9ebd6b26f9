"""Reports on per-vehicle connectivity and event delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from fleetsieve.functions.numbers import is_finite
from fleetsieve.functions.rules import has_status, is_usable
from fleetsieve.operators.classify import classify
from fleetsieve.operators.ordering import Ordering, running_count, running_max
from fleetsieve.operators.runs import gap_exceeds, assign_run_numbers
from fleetsieve.policy import DEFAULT_POLICY, DLQ, DUP, LATE, OK, Policy
from fleetsieve.schemas import ARRIVAL_ORDER, RULE_COLUMNS


def build_vehicle_substreams(envelopes: DataFrame) -> DataFrame:
    """Return the usable envelopes, numbered in arrival order per vehicle.

    Adds `arrival_no` (1-based), `gap_ms` (time since the previous arrival) and `behind_ms` (how far
    the event time lags the vehicle's running maximum).
    """
    sequenced = Ordering.sampled(envelopes, ["vehicle_id"], ARRIVAL_ORDER).scan(
        envelopes.filter(is_usable()),
        arrival_no=running_count(),
        last_arrival=running_max(col("arrival_ms")).before(),
        newest_time=running_max(col("event_time")),
    )
    return sequenced.selectExpr(
        *envelopes.columns,
        "arrival_no",
        "arrival_ms - last_arrival AS gap_ms",
        "try_subtract(newest_time, event_time) AS behind_ms",
    )


def detect_reconnect_bursts(
    envelopes: DataFrame,
    max_gap_ms: int = 2_000,
    min_idle_ms: int = 60_000,
    min_messages: int = 3,
) -> DataFrame:
    """Detect bursts of arrivals after a long idle period, which indicate a vehicle buffer flush.

    `backlog_ms` is the age, at the start of the burst, of its oldest event with a valid event time.
    """
    by_vehicle = Ordering.sampled(envelopes, ["vehicle_id"], ARRIVAL_ORDER)
    runs = assign_run_numbers(
        envelopes.filter(is_usable()),
        by_vehicle,
        ["arrival_ms"],
        gap_exceeds("arrival_ms", max_gap_ms),
    )
    return (
        runs.groupBy("vehicle_id", "run_no")
        .agg(
            F.min("arrival_ms").alias("start_ms"),
            F.max("arrival_ms").alias("end_ms"),
            expr(
                "max(if(starts_run, arrival_ms - previous.arrival_ms, null)) AS silence_ms"
            ),
            count("*").alias("messages"),
            count_distinct("event_id").alias("distinct_events"),
            expr(
                "min(arrival_ms) - min(if(event_time > 0, event_time, null)) AS backlog_ms"
            ),
        )
        .filter((col("messages") >= min_messages) & (col("silence_ms") >= min_idle_ms))
        .drop("run_no")
    )


def get_connection_states(
    envelopes: DataFrame, vehicles: DataFrame, idle_timeout_ms: int = 300_000
) -> DataFrame:
    """Label each registered or reporting vehicle `active`, `silent` or `never_seen` at log end."""
    activity = (
        build_vehicle_substreams(envelopes)
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("messages"),
            F.max("arrival_ms").alias("last_arrival_ms"),
            F.max("gap_ms").alias("longest_gap_ms"),
        )
    )
    idle_ms = envelopes.agg(F.max("arrival_ms")).scalar() - col("last_arrival_ms")
    state = (
        when(isnull("messages"), "never_seen")
        .when(idle_ms > idle_timeout_ms, "silent")
        .otherwise("active")
    )
    registered_vehicles = vehicles.selectExpr("vehicle_id", "fleet", "true AS listed")
    return registered_vehicles.join(activity, "vehicle_id", "full").select(
        "vehicle_id",
        isnotnull("listed").alias("registered"),
        "fleet",
        zeroifnull("messages").alias("messages"),
        "last_arrival_ms",
        "longest_gap_ms",
        state.alias("link_state"),
    )


def mean_speed_distortion(
    envelopes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each vehicle's mean speed over raw, deduplicated and accepted (non-late) readings."""
    speed = col("payload.speed_kmh")
    reading = when((col("event_type") == "SPEED") & is_finite(speed), speed)
    classified = classify(
        envelopes.select(*RULE_COLUMNS, reading.alias("reading")), policy
    )
    agg_exprs = []
    for prefix, statuses in (
        ("raw", (OK, LATE, DUP)),
        ("unique", (OK, LATE)),
        ("accepted", (OK,)),
    ):
        filtered_reading = when(has_status(*statuses), col("reading"))
        agg_exprs.append(count(filtered_reading).alias(f"{prefix}_readings"))
        agg_exprs.append(avg(filtered_reading).alias(f"{prefix}_mean_kmh"))
    readings = classified.filter(~has_status(DLQ) & isnotnull("reading"))
    return readings.groupBy("vehicle_id").agg(*agg_exprs)
