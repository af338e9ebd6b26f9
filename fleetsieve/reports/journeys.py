"""Reports that reconstruct vehicle activity from stored readings in event-time order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from fleetsieve.functions.numbers import haversine_distance_m
from fleetsieve.operators.ordering import Ordering, running_last
from fleetsieve.operators.payloads import extract_readings
from fleetsieve.operators.runs import gap_exceeds, assign_run_numbers
from fleetsieve.workspace import stage

_EVENT_ORDER = ("event_time", "event_id")


def extract_position_fixes(stored_events: DataFrame) -> DataFrame:
    """Return GPS fixes with valid times and coordinates, excluding (0, 0), which means no fix."""
    coordinates = ("latitude", "longitude")
    return (
        extract_readings(
            stored_events.filter("event_time > 0"), "LOCATION", coordinates
        )
        .filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .filter("latitude != 0 OR longitude != 0")
        .select("vehicle_id", *_EVENT_ORDER, *coordinates)
    )


def build_trips(stored_events: DataFrame, max_gap_ms: int = 300_000) -> DataFrame:
    """Sessionize each vehicle's fixes into trips with distances, split at gaps over `max_gap_ms`."""
    fixes = stage(extract_position_fixes(stored_events), "fixes")
    legs = assign_run_numbers(
        fixes,
        Ordering.sampled(fixes, ["vehicle_id"], _EVENT_ORDER),
        ["event_time", "latitude", "longitude"],
        gap_exceeds("event_time", max_gap_ms),
    )
    leg_distance_m = haversine_distance_m(
        col("previous"), struct("latitude", "longitude")
    )
    return legs.groupBy("vehicle_id", col("run_no").alias("trip_no")).agg(
        F.min("event_time").alias("start_ms"),
        F.max("event_time").alias("end_ms"),
        count("*").alias("fixes"),
        F.sum(when(col("starts_run"), 0.0).otherwise(leg_distance_m)).alias(
            "distance_m"
        ),
    )


def build_charging_sessions(
    stored_events: DataFrame, max_gap_ms: int = 900_000
) -> DataFrame:
    """Sessionize each vehicle's charging readings, with the start and end state of charge."""
    battery = extract_readings(
        stored_events.filter("event_time > 0"), "BATTERY", ("charging", "soc_percent")
    )
    soc = "if(soc_percent BETWEEN 0 AND 100, soc_percent, null) AS soc"
    readings = battery.filter("charging IS NOT NULL")
    readings = stage(
        readings.selectExpr("vehicle_id", *_EVENT_ORDER, "charging", soc), "battery"
    )
    sessionized = assign_run_numbers(
        readings,
        Ordering.sampled(readings, ["vehicle_id"], _EVENT_ORDER),
        ["event_time", "charging"],
        col("charging")
        & (gap_exceeds("event_time", max_gap_ms) | ~col("previous.charging")),
    )
    sort_key = when(isnotnull("soc"), struct(*_EVENT_ORDER))
    return (
        sessionized.filter("charging")
        .groupBy("vehicle_id", col("run_no").alias("session_no"))
        .agg(
            F.min("event_time").alias("start_ms"),
            F.max("event_time").alias("end_ms"),
            count("*").alias("readings"),
            min_by("soc", sort_key).alias("start_soc"),
            max_by("soc", sort_key).alias("end_soc"),
        )
    )


def enrich_diagnostics_with_position(
    stored_events: DataFrame, max_age_ms: int = 300_000
) -> DataFrame:
    """Add the vehicle's last GPS fix to each diagnostic event, if it is within `max_age_ms`.

    This as-of join unions both event types into one ordered timeline and forward-fills the fix.
    """
    diagnostics = extract_readings(
        stored_events, "DIAGNOSTIC", ("code", "severity")
    ).selectExpr(
        "vehicle_id", *_EVENT_ORDER, "code", "severity", "true AS is_diagnostic"
    )
    fixes = extract_position_fixes(stored_events).withColumn(
        "is_diagnostic", lit(False)
    )
    timeline = stage(
        diagnostics.unionByName(fixes, allowMissingColumns=True), "timeline"
    )

    by_vehicle = Ordering.sampled(
        timeline, ["vehicle_id"], ("event_time", "is_diagnostic", "event_id")
    )
    fix = when(~col("is_diagnostic"), struct(*_EVENT_ORDER, "latitude", "longitude"))
    return (
        by_vehicle.scan(timeline, fix=running_last(fix))
        .filter("is_diagnostic")
        .withColumn(
            "fix", expr(f"if(event_time - fix.event_time <= {max_age_ms}, fix, null)")
        )
        .selectExpr(
            "event_id",
            "vehicle_id",
            "event_time",
            "code",
            "severity",
            "fix.event_id AS fix_event_id",
            "fix.latitude",
            "fix.longitude",
            "event_time - fix.event_time AS fix_age_ms",
        )
    )
