"""Tables maintained by streaming aggregations. Read them with `VersionedTable.latest`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    expr,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fleetsieve.functions.clock import MINUTE_MS
from fleetsieve.functions.numbers import is_finite
from fleetsieve.functions.rules import is_usable
from fleetsieve.schemas import ARRIVAL_ORDER
from fleetsieve.session import get_schema_ddl
from fleetsieve.sinks.versioned import VersionedTable
from fleetsieve.streaming.triggers import start_foreach_batch

# Twice the typical dead-letter rate.
ALERT_THRESHOLD_PERCENT = 4


def start_vehicle_state(
    envelopes: DataFrame, output: str, checkpoint: str, interval_s: float | None = None
) -> StreamingQuery:
    """Maintain one row per vehicle with its latest position, state of charge and speed.

    Readings are selected by maximum event time, so out-of-order and duplicate events do not
    affect them.
    """
    state_df = (
        envelopes.filter(is_usable())
        .groupBy("vehicle_id")
        .agg(
            F.max("arrival_ms").alias("last_arrival_ms"),
            _latest_reading("LOCATION", "latitude", "longitude").alias("position"),
            _latest_reading("BATTERY", "soc_percent").alias("battery"),
            _latest_reading("SPEED", "speed_kmh").alias("speed"),
        )
        .selectExpr(
            "vehicle_id",
            "last_arrival_ms",
            "position.event_time AS position_time",
            "position.latitude",
            "position.longitude",
            "battery.event_time AS battery_time",
            "battery.soc_percent",
            "speed.event_time AS speed_time",
            "speed.speed_kmh",
        )
    )
    table = VersionedTable(envelopes.sparkSession, output, get_schema_ddl(state_df))

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A retried batch must still be consumed, or Spark will not commit its state.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, ["vehicle_id"], batch_id)

    return start_foreach_batch(
        state_df, upsert_batch, output, checkpoint, interval_s, "update"
    )


def start_dead_letter_rates(
    envelopes: DataFrame,
    output: str,
    checkpoint: str,
    interval_s: float | None = None,
    window_ms: int = 5 * MINUTE_MS,
    slide_ms: int = MINUTE_MS,
    alert_percent: int = ALERT_THRESHOLD_PERCENT,
) -> StreamingQuery:
    """Maintain the dead-letter rate per source partition over sliding arrival-time windows.

    Each batch's counts are merged into the table, so a message is counted however late it is read.
    """
    counts_schema = (
        "window_start_ms bigint, source_partition int, messages bigint, dead bigint"
    )
    schema = f"{counts_schema}, dead_share double, alert boolean"
    table = VersionedTable(envelopes.sparkSession, output, schema)
    durations = f"{window_ms} milliseconds", f"{slide_ms} milliseconds"
    window = F.window(timestamp_millis("arrival_ms"), *durations)

    def update_rates(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            batch_df.groupBy(window, "source_partition")
            .agg(count("*").alias("messages"), count_if(~is_usable()).alias("dead"))
            .select(unix_millis("window.start"), "source_partition", "messages", "dead")
        )
        rates_df = (
            table.read(batch_id - 1)
            .drop("dead_share", "alert")
            .union(counts_df)
            .groupBy("window_start_ms", "source_partition")
            .agg(F.sum("messages").alias("messages"), F.sum("dead").alias("dead"))
            .withColumn("dead_share", expr("dead / messages"))
            .withColumn("alert", col("dead") * 100 > col("messages") * alert_percent)
        )
        table.publish_snapshot(rates_df, batch_id)

    return start_foreach_batch(envelopes, update_rates, output, checkpoint, interval_s)


def _latest_reading(event_type: str, *fields: str) -> Column:
    """Select the latest finite reading by event time, breaking ties by earliest arrival."""
    is_valid_reading = col("event_type") == event_type
    for name in fields:
        is_valid_reading &= is_finite(col(f"payload.{name}"))
    tie_breakers = [bitwise_not(name).alias(f"not_{name}") for name in ARRIVAL_ORDER]
    value_columns = [col(f"payload.{name}").alias(name) for name in fields]
    return F.max(
        when(is_valid_reading, struct("event_time", *tie_breakers, *value_columns))
    )
