"""Vehicle connectivity, trip and sensor analytics."""

from pyspark.sql import DataFrame, SparkSession

from fleetsieve.jobs.rollup import HourlyRollup
from fleetsieve.models.anomalies import score_readings
from fleetsieve.models.battery_voltage import flag_sensors
from fleetsieve.models.link_clusters import cluster_vehicles
from fleetsieve.reports import connectivity, journeys
from fleetsieve.sources.tables import read_for_parsing, read_table
from fleetsieve.workspace import get_scratch_path


def vehicle_substreams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each envelope's sequence number and out-of-order lag within its vehicle's stream.

    `gap_ms` is the time since the vehicle's previous arrival, and `behind_ms` is the lag behind the
    vehicle's maximum event time so far. Both are independent of other vehicles' clocks.
    """
    substreams_df = connectivity.build_vehicle_substreams(
        read_table(spark, data_dir, "envelopes")
    )
    return substreams_df.select(
        "envelope_id", "vehicle_id", "arrival_no", "gap_ms", "behind_ms"
    )


def reconnect_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of buffered messages that vehicles replay after reconnecting.

    A burst is three or more arrivals at most two seconds apart after a minute of inactivity.
    `backlog_ms` is the age of its oldest event and measures the lateness caused by reconnects.
    """
    return connectivity.detect_reconnect_bursts(
        read_table(spark, data_dir, "envelopes")
    )


def silent_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify vehicles as active, silent or never seen, and flag unregistered ones.

    Returns one row per registered or reporting vehicle. A vehicle is silent if it sent nothing in
    the last five minutes of the log.
    """
    return connectivity.get_connection_states(
        read_table(spark, data_dir, "envelopes"),
        read_table(spark, data_dir, "vehicles"),
    )


def raw_vs_clean_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicates and dropped late events distort each vehicle's mean speed.

    Returns one row per vehicle with three means: over all readings, deduplicated readings and
    accepted readings only.
    """
    return connectivity.mean_speed_distortion(read_table(spark, data_dir, "envelopes"))


def vehicle_hourly_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate event counts and sensor metrics per vehicle and hour, and write them as a table.

    Hours are based on event time, and sensor values outside their documented bounds are ignored.
    `HourlyRollup.refresh` can recompute individual hours, for example after a late backfill.
    """
    rollup = HourlyRollup(spark, output or get_scratch_path(spark, "rollup"))
    rollup.refresh(
        read_for_parsing(spark, data_dir, "stored_events"),
        read_table(spark, data_dir, "payload_fields"),
    )
    return rollup.read()


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's positions into trips and compute their distances.

    A trip is a sequence of valid positions in event-time order with no gap over five minutes.
    Its distance is the sum of the great-circle distances between consecutive positions.
    """
    return journeys.build_trips(read_for_parsing(spark, data_dir, "stored_events"))


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's charging sessions, with the state of charge at start and end.

    A session consists of consecutive charging battery readings with no gap over fifteen minutes.
    """
    return journeys.build_charging_sessions(
        read_for_parsing(spark, data_dir, "stored_events")
    )


def diagnostic_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each diagnostic event with the vehicle's last known position.

    An as-of join selects the latest position at or before the event, at most five minutes old.
    Unmatched events are kept with null position columns.
    """
    return journeys.enrich_diagnostics_with_position(
        read_for_parsing(spark, data_dir, "stored_events")
    )


def vehicle_link_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster vehicles by connection failure pattern and write the centroids.

    Returns one row per vehicle with at least 20 messages. Its rates of duplicate, late and
    out-of-order messages assign it to one of four clusters, each needing different remediation.
    """
    envelopes_df = read_table(spark, data_dir, "envelopes")
    return cluster_vehicles(envelopes_df, output or get_scratch_path(spark, "centres"))


def battery_voltage_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each vehicle's voltage with a fleet-wide model and write the model coefficients.

    The model is linear in state of charge, temperature and charging status. A vehicle whose mean
    residual exceeds 3 V in magnitude is flagged as `suspect`, indicating a possible sensor fault.
    """
    stored_df = read_for_parsing(spark, data_dir, "stored_events")
    return flag_sensors(stored_df, output or get_scratch_path(spark, "coefficients"))


def telemetry_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each valid reading against its vehicle's baseline and write the baselines.

    Returns one row per sensor event that passes validation, with its most anomalous field. `score`
    is the distance from the vehicle's median in robust standard deviations, and `is_anomaly` is
    true when it exceeds 4.
    """
    return score_readings(
        read_for_parsing(spark, data_dir, "stored_events"),
        read_table(spark, data_dir, "payload_fields"),
        output or get_scratch_path(spark, "baselines"),
    )
