"""Inject network faults into an existing event table to test downstream consumers.

Every random value is a hash of the event ID and a seed, so the same seed produces the same
faults regardless of partitioning or task retries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    row_number,
    sequence,
    try_add,
    when,
)

from fleetsieve.functions import json_text
from fleetsieve.functions.numbers import seeded_uniform
from fleetsieve.functions.render import envelope_to_json
from fleetsieve.operators.ordering import Ordering, running_count
from fleetsieve.schemas import STORED_COLUMNS
from fleetsieve.workspace import stage

# Fault labels used by producers.
NO_FAULT = "NONE"
MALFORMED = "MALFORMED"
LATE_FAULT = "LATE"
OUT_OF_ORDER_FAULT = "OOO"
OUT_OF_ORDER_FLUSH_FAULT = "OOO-FLUSH"
DUPLICATE_FAULT = "DUP"
MALFORMED_KEY = "malformed"

_SEND_ORDER = ("ingest_time", "event_id")


@dataclass(frozen=True)
class FaultMix:
    """Rate and magnitude of each fault type."""

    seed: int = 0
    malformed_rate: float = 0.02
    late_rate: float = 0.03
    late_by_ms: tuple[int, int] = (60_000, 120_000)
    out_of_order_rate: float = 0.10
    release_size: int = 10
    duplicate_rate: float = 0.05
    resend_after_ms: tuple[int, int] = (1, 500)

    def hits(self, fault: str) -> Column:
        """Return whether an event is selected for `fault`. Faults are sampled independently."""
        rates = {
            MALFORMED: self.malformed_rate,
            LATE_FAULT: self.late_rate,
            OUT_OF_ORDER_FAULT: self.out_of_order_rate,
            DUPLICATE_FAULT: self.duplicate_rate,
        }
        return seeded_uniform("event_id", fault, self.seed) < rates[fault]

    def amount(self, salt: str, bounds: tuple[int, int]) -> Column:
        """Return an integer sampled uniformly from the inclusive bounds."""
        low, high = bounds
        return low + floor(
            seeded_uniform("event_id", salt, self.seed) * (high - low + 1)
        )


DEFAULT_FAULT_CONFIG = FaultMix()


def corrupt(events: DataFrame, mix: FaultMix = DEFAULT_FAULT_CONFIG) -> DataFrame:
    """Serialize events, truncating some to half length. Adds `fault`, `msg_key` and `msg_value`."""
    fault = when(mix.hits(MALFORMED), MALFORMED).otherwise(NO_FAULT)
    return serialize_messages(events.withColumn("fault", fault))


def backdate(events: DataFrame, mix: FaultMix = DEFAULT_FAULT_CONFIG) -> DataFrame:
    """Add `fault` and `shift_ms`, and subtract `shift_ms` from `event_time`."""
    fault = when(mix.hits(LATE_FAULT), LATE_FAULT).otherwise(NO_FAULT)
    return _apply_backdating(events.withColumn("fault", fault), mix)


def hold_back(events: DataFrame, mix: FaultMix = DEFAULT_FAULT_CONFIG) -> DataFrame:
    """Simulate out-of-order delivery, adding `fault`, `send_ms`, `release_group` and `release_rank`.

    Delayed events share one fleet-wide buffer, which is flushed in random order whenever it
    fills up, and once more after the last event.
    """
    on_time = events.filter(~mix.hits(OUT_OF_ORDER_FAULT)).withColumns(
        {"fault": lit(NO_FAULT), "send_ms": col("ingest_time")}
    )
    buffered = events.filter(mix.hits(OUT_OF_ORDER_FAULT)).withColumn(
        "fault", lit(OUT_OF_ORDER_FAULT)
    )
    released = _assign_release_groups(buffered, events, mix).drop("released_by")
    return on_time.unionByName(released, allowMissingColumns=True)


def resend(events: DataFrame, mix: FaultMix = DEFAULT_FAULT_CONFIG) -> DataFrame:
    """Return every event as `copy_no` 0, duplicating some as copy 1 with a later `ingest_time`."""
    copy_numbers = sequence(lit(0), mix.hits(DUPLICATE_FAULT).cast("int"))
    delay = col("copy_no") * mix.amount("resend", mix.resend_after_ms)
    with_duplicates = events.withColumn("copy_no", explode(copy_numbers))
    return with_duplicates.withColumn(
        "ingest_time", _shift_timestamp("ingest_time", delay)
    )


def degrade(events: DataFrame, mix: FaultMix = DEFAULT_FAULT_CONFIG) -> DataFrame:
    """Apply all four faults, returning one row per message with `message_no`, `send_ms` and `fault`.

    Malformed, late and out-of-order faults are mutually exclusive, in that order of precedence.
    Any event that is not malformed may also be resent immediately, so a duplicate can precede
    its buffered original.
    """
    fault = (
        when(mix.hits(MALFORMED), MALFORMED)
        .when(mix.hits(LATE_FAULT), LATE_FAULT)
        .when(mix.hits(OUT_OF_ORDER_FAULT), OUT_OF_ORDER_FAULT)
        .otherwise(NO_FAULT)
    )
    with_faults = _apply_backdating(events.withColumn("fault", fault), mix)
    is_buffered = col("fault") == OUT_OF_ORDER_FAULT

    def with_send_order(
        df: DataFrame, send_ms: str, trigger_id: str, step: str
    ) -> DataFrame:
        """Add sort keys for the triggering event and `step`. A null trigger is the final flush."""
        return df.selectExpr(
            *STORED_COLUMNS,
            "fault",
            f"{send_ms} AS send_ms",
            f"{trigger_id} IS NULL AS is_flush",
            f"coalesce({trigger_id}, '') AS turn",
            f"{step} AS step",
        )

    released = _assign_release_groups(with_faults.filter(is_buffered), events, mix)
    duplicates = with_faults.filter(
        (col("fault") != MALFORMED) & mix.hits(DUPLICATE_FAULT)
    )
    last_step = str(mix.release_size + 1)
    messages = stage(
        with_send_order(
            with_faults.filter(~is_buffered), "ingest_time", "event_id", "0"
        )
        .union(with_send_order(released, "send_ms", "released_by", "release_rank"))
        .union(
            with_send_order(
                duplicates.withColumn("fault", lit(DUPLICATE_FAULT)),
                "ingest_time",
                "event_id",
                last_step,
            )
        ),
        "messages",
    )
    send_order = Ordering.sampled(messages, (), ("send_ms", "is_flush", "turn", "step"))
    numbered = send_order.scan(messages, message_no=running_count())
    return numbered.select("message_no", "send_ms", "fault", *STORED_COLUMNS)


def serialize_messages(events: DataFrame) -> DataFrame:
    """Add `msg_key` and `msg_value` to stored events, corrupting those marked `MALFORMED`."""
    payload = col("payload_json")
    payload_or_null = when(json_text.is_object(payload), payload).otherwise("null")
    header_columns = tuple(name for name in STORED_COLUMNS if name != "payload_json")
    is_malformed = col("fault") == MALFORMED
    truncated_value = expr("left(msg_value, int(length(msg_value) / 2))")
    return events.withColumn(
        "msg_value", envelope_to_json(payload_or_null, header_columns)
    ).withColumns(
        {
            "msg_key": when(is_malformed, MALFORMED_KEY).otherwise(col("vehicle_id")),
            "msg_value": when(is_malformed, truncated_value).otherwise(
                col("msg_value")
            ),
        }
    )


def _apply_backdating(df: DataFrame, mix: FaultMix) -> DataFrame:
    shift = when(
        col("fault") == LATE_FAULT, mix.amount("shift", mix.late_by_ms)
    ).otherwise(0)
    with_shift = df.withColumn("shift_ms", shift)
    return with_shift.withColumn(
        "event_time", _shift_timestamp("event_time", -col("shift_ms"))
    )


def _shift_timestamp(time_column: str, offset_ms: Column) -> Column:
    """Add an offset to a timestamp, leaving it unchanged on 64-bit overflow."""
    return coalesce(try_add(time_column, offset_ms), time_column)


def _assign_release_groups(
    buffered: DataFrame, events: DataFrame, mix: FaultMix
) -> DataFrame:
    """Group buffered events in send order; `released_by` is the event that filled the group."""
    send_order = Ordering.sampled(buffered, (), _SEND_ORDER)
    numbered = send_order.scan(buffered, held_no=running_count())
    grouped = numbered.withColumn(
        "release_group", expr(f"(held_no - 1) div {int(mix.release_size)} + 1")
    )
    release_window = Window.partitionBy("release_group").orderBy(
        seeded_uniform("event_id", "shuffle", mix.seed), "event_id"
    )
    group_window = release_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_trigger_value(name: str) -> Column:
        fills_group = col("held_no") % mix.release_size == 0
        return F.max(when(fills_group, col(name))).over(group_window)

    flush_ms = events.agg(F.max("ingest_time")).first()[0]
    return grouped.select(
        *buffered.columns,
        coalesce(get_trigger_value("ingest_time"), lit(flush_ms)).alias("send_ms"),
        "release_group",
        row_number().over(release_window).alias("release_rank"),
        get_trigger_value("event_id").alias("released_by"),
    )
