"""Reliability metrics for pipeline operators and fleet owners."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from fleetsieve.functions.clock import hour_start
from fleetsieve.functions.rules import has_status
from fleetsieve.operators.counters import (
    JOB_COUNTERS,
    VEHICLE_COUNTERS,
    count_by_vehicle,
    count_statuses,
)
from fleetsieve.policy import DLQ, DUP, LATE, OK


@dataclass(frozen=True)
class ServiceTargets:
    """Upper bounds for the hourly service level indicators (SLIs).

    Attributes:
        dead_share: Fraction of all messages that are dead letters.
        duplicate_share: Fraction of usable messages that are duplicates.
        late_share: Fraction of deduplicated events that are late.
        max_watermark_lag_ms: Watermark lag behind arrival time, e.g. after a stall.
        max_watermark_lead_ms: Watermark lead over arrival time, e.g. due to a fast clock.
    """

    dead_share: float = 0.04
    duplicate_share: float = 0.10
    late_share: float = 0.06
    max_watermark_lag_ms: float = 120_000
    max_watermark_lead_ms: float = 0


DEFAULT_TARGETS = ServiceTargets()


def counters_by_partition(classified: DataFrame) -> DataFrame:
    """Compute job counters per source partition, plus a grand total row with a null partition."""
    return classified.rollup("source_partition").agg(
        count("*").alias("events_received"), *count_statuses(JOB_COUNTERS)
    )


def hourly_service_levels(
    classified: DataFrame, targets: ServiceTargets = DEFAULT_TARGETS
) -> DataFrame:
    """Evaluate each service level indicator against its target, per arrival hour.

    An indicator with no data has a null `measured` value and counts as `met`.
    """

    def compute_share(status: str, *other_statuses: str) -> Column:
        return try_divide(
            count_if(has_status(status)), count_if(has_status(status, *other_statuses))
        )

    lag = when(~has_status(DLQ), col("arrival_ms").cast("double") - col("watermark_ms"))
    metrics = {
        "dead_share": compute_share(DLQ, OK, LATE, DUP),
        "duplicate_share": compute_share(DUP, OK, LATE),
        "late_share": compute_share(LATE, OK),
        "max_watermark_lag_ms": F.max(lag),
        "max_watermark_lead_ms": F.max(-lag),
    }
    indicators = [
        struct(
            lit(name).alias("indicator"),
            metric.alias("measured"),
            lit(float(getattr(targets, name))).alias("target"),
        )
        for name, metric in metrics.items()
    ]
    return (
        classified.groupBy(hour_start())
        .agg(array(*indicators).alias("indicators"))
        .select("hour_start_ms", inline("indicators"))
        .withColumn("met", expr("measured IS NULL OR measured <= target"))
    )


def outcomes_by_fleet(classified: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count reporting vehicles and outcomes per fleet, and find the vehicle with most late events.

    Unregistered vehicles are reported separately from registered vehicles that have no fleet.
    """
    registry = vehicles.selectExpr("vehicle_id", "fleet", "true AS listed")
    late_sort_key = when(col("late") > 0, struct(-col("late"), "vehicle_id"))
    return (
        count_by_vehicle(classified)
        .join(registry, "vehicle_id", "left")
        .groupBy(isnotnull("listed").alias("registered"), "fleet")
        .agg(
            count("*").alias("vehicle_count"),
            *[F.sum(name).alias(name) for name in VEHICLE_COUNTERS],
            expr("sum(late) / sum(processed + late) AS late_share"),
            min_by("vehicle_id", late_sort_key).alias("most_late_vehicle_id"),
        )
    )
