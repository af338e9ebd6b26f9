"""Detect readings that are within their documented range but anomalous for their vehicle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, when

from fleetsieve.functions import json_text
from fleetsieve.operators.payloads import with_violations
from fleetsieve.operators.projection import compute_once
from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.workspace import stage, write_table

# Event type and resolution of each scored sensor. Heading is excluded as it has no baseline.
SENSORS = {
    "latitude": ("LOCATION", 0.001),
    "longitude": ("LOCATION", 0.001),
    "altitude": ("LOCATION", 1.0),
    "soc_percent": ("BATTERY", 1.0),
    "voltage": ("BATTERY", 0.5),
    "temperature_c": ("BATTERY", 0.5),
    "speed_kmh": ("SPEED", 1.0),
    "acceleration": ("SPEED", 0.05),
}
# Weight of the fleet-wide spread prior, as an equivalent number of vehicle readings.
FLEET_PRIOR_WEIGHT = 10
# The interdecile range of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563


def score_readings(
    stored_events: DataFrame,
    payload_fields: DataFrame,
    baselines_path: str,
    threshold: float = 4.0,
) -> DataFrame:
    """Score each valid sensor event by its most anomalous field, and write the fitted baselines.

    `score` is a robust z-score: the distance from the vehicle's median in robust standard deviations.
    """
    event_columns = ("event_id", "vehicle_id", "event_type", "event_time")
    readings = _select_valid_readings(stored_events, payload_fields).select(
        *event_columns, *SENSORS
    )
    readings = stage(readings, "readings").dropna("all", subset=[*SENSORS])
    baselines = write_table(fit_baselines(readings), baselines_path)

    score_exprs = ", ".join(
        f"struct(abs({name} - {name}_usual) / {name}_spread AS score, '{name}' AS field_name, "
        f"{name} AS reading, {name}_usual AS usual)"
        for name in SENSORS
    )
    return (
        salted_lookup_join(
            readings, baselines, KeySample.draw(readings, ["vehicle_id"])
        )
        .selectExpr(*event_columns, f"greatest({score_exprs}) AS worst")
        .select(
            *event_columns,
            "worst.field_name",
            "worst.reading",
            "worst.usual",
            "worst.score",
        )
        .withColumn("is_anomaly", col("score") > threshold)
    )


def fit_baselines(readings: DataFrame) -> DataFrame:
    """Compute each vehicle's median (`<sensor>_usual`) and robust scale (`<sensor>_spread`).

    The median and deciles are robust to the outliers being detected. For vehicles with few readings,
    the spread is shrunk towards the fleet's median spread. It is floored at the sensor resolution.
    """
    agg_exprs = [
        f"struct(count({name}) AS n, percentile_approx({name}, array(0.1, 0.5, 0.9), 1000) AS q)"
        f" AS {name}"
        for name in SENSORS
    ]
    vehicle_stats = stage(
        readings.groupBy("vehicle_id").agg(*map(expr, agg_exprs)), "deciles"
    )
    spread_exprs = {
        name: f"({name}.q[2] - {name}.q[0]) / {_NORMAL_INTERDECILE_RANGE}"
        for name in SENSORS
    }
    fleet_spreads = vehicle_stats.selectExpr(
        *[
            f"percentile_approx(if({name}.n > 2, {spread_exprs[name]}, null), 0.5)"
            for name in SENSORS
        ]
    ).first()

    columns = []
    for (name, (_, resolution)), fleet_spread in zip(SENSORS.items(), fleet_spreads):
        prior = FLEET_PRIOR_WEIGHT * (fleet_spread or 0.0)
        spread = (expr(f"{name}.n * {spread_exprs[name]}") + prior) / (
            col(f"{name}.n") + FLEET_PRIOR_WEIGHT
        )
        columns.append(expr(f"{name}.q[1] AS {name}_usual"))
        columns.append(greatest(spread, lit(resolution)).alias(f"{name}_spread"))
    return vehicle_stats.select("vehicle_id", *columns)


def _select_valid_readings(
    stored_events: DataFrame, payload_fields: DataFrame
) -> DataFrame:
    """Return valid events with one column per sensor, populated only for its event type."""
    valid_events = with_violations(stored_events, payload_fields).filter(
        "size(violations) = 0"
    )
    json_values = {
        name: when(
            col("event_type") == event_type, json_text.get_member(col("members"), name)
        )
        for name, (event_type, _) in SENSORS.items()
    }
    numeric_values = {name: json_text.as_number(col(name)) for name in SENSORS}
    return compute_once(valid_events, **json_values).withColumns(numeric_values)
