"""Aggregate event counts and sensor metrics per vehicle and event-time hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, when

from fleetsieve.functions.clock import event_hour
from fleetsieve.operators.payloads import with_payload_fields
from fleetsieve.sinks.versioned import VersionedTable
from fleetsieve.workspace import stage

# Maps each aggregated field to its event type.
_SENSORS = {"speed_kmh": "SPEED", "soc_percent": "BATTERY", "temperature_c": "BATTERY"}


class HourlyRollup:
    """Hourly aggregate table. A refresh recomputes the requested hours and preserves the rest."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path)

    def refresh(
        self,
        stored_events: DataFrame,
        payload_fields: DataFrame,
        hours: DataFrame | None = None,
    ) -> None:
        """Overwrite the hours listed in `hours.hour_start_ms`, or all hours by default.

        A refreshed hour that has no events is removed from the table.
        """
        if hours is None:
            self._table.replace(summarise_hours(stored_events, payload_fields))
            return
        stale = stage(
            hours.selectExpr("hour_start_ms AS stale").distinct(), "stale-hours"
        )
        events = stored_events.join(stale, event_hour() == col("stale"), "left_semi")
        rows = summarise_hours(events, payload_fields)
        if self._table.versions():
            rows = rows.union(
                self.read().join(stale, expr("hour_start_ms = stale"), "left_anti")
            )
        self._table.replace(rows)

    def read(self) -> DataFrame:
        return self._table.latest()


def summarise_hours(stored_events: DataFrame, payload_fields: DataFrame) -> DataFrame:
    """Aggregate by vehicle and hour, ignoring sensor values outside their documented bounds."""
    event_type = col("event_type")
    sensor_payload = when(event_type.isin(*_SENSORS.values()), col("payload_json"))
    events = with_payload_fields(
        stored_events.withColumn("payload_json", sensor_payload), _SENSORS
    )

    for name, (low, high) in _get_sensor_bounds(payload_fields).items():
        is_valid = (event_type == _SENSORS[name]) & col(name).between(low, high)
        events = events.withColumn(name, when(is_valid, col(name)))
    return events.groupBy("vehicle_id", event_hour()).agg(
        count("*").alias("event_count"),
        count_if(event_type == "DIAGNOSTIC").alias("diagnostics"),
        avg("speed_kmh").alias("avg_speed_kmh"),
        F.max("speed_kmh").alias("max_speed_kmh"),
        F.min("soc_percent").alias("min_soc_percent"),
        F.max("temperature_c").alias("max_temperature_c"),
    )


def _get_sensor_bounds(payload_fields: DataFrame) -> dict[str, tuple[float, float]]:
    """Look up each sensor field's inclusive bounds in the catalogue (one row per field)."""
    predicate = " OR ".join(
        f"(event_type = '{event_type}' AND field_name = '{name}')"
        for name, event_type in _SENSORS.items()
    )
    unbounded = {"min_value": float("-inf"), "max_value": float("inf")}
    catalogue_rows = payload_fields.filter(predicate).fillna(unbounded).collect()
    bounds = dict.fromkeys(_SENSORS, tuple(unbounded.values()))
    return bounds | {
        row.field_name: (row.min_value, row.max_value) for row in catalogue_rows
    }
