"""Jobs that buffer accepted events until no earlier event can still be accepted.

An event time is final once a new event with that timestamp would be classified as late.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_add, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from fleetsieve.functions.clock import MINUTE_MS, floor_event_time
from fleetsieve.functions.rules import has_status, is_late
from fleetsieve.operators.ordering import Ordering, running_count
from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.policy import DEFAULT_POLICY, OK, Policy
from fleetsieve.schemas import ARRIVAL_ORDER, RULE_COLUMNS
from fleetsieve.session import run_concurrently, get_schema_ddl
from fleetsieve.sinks.versioned import VersionedTable
from fleetsieve.streaming.classifier import ClassifiedBatch, StreamClassifier
from fleetsieve.streaming.triggers import state_path

_OPEN_WINDOWS_SCHEMA = (
    "window_start_ms bigint, event_type string, vehicle_id string, events bigint"
)
_RELEASED_COUNTS_SCHEMA = "vehicle_id string, released bigint"


def start_window_counts(
    envelopes: DataFrame,
    output: str,
    checkpoint: str,
    interval_s: float | None = None,
    policy: Policy = DEFAULT_POLICY,
    window_ms: int = MINUTE_MS,
) -> StreamingQuery:
    """Append counts of accepted events and distinct vehicles by type as each window closes."""
    spark = envelopes.sparkSession
    output_table = VersionedTable(spark, output)
    state_table = VersionedTable(
        spark, state_path(checkpoint, "open_windows"), _OPEN_WINDOWS_SCHEMA
    )

    def write_batch(batch: ClassifiedBatch) -> None:
        accepted_df = batch.rows.filter(has_status(OK)).select(
            floor_event_time(window_ms), "event_type", "vehicle_id", lit(1)
        )
        counts_df = (
            state_table.read(batch.batch_id - 1)
            .union(accepted_df)
            .groupBy("window_start_ms", "event_type", "vehicle_id")
            .agg(F.sum("events").alias("events"))
        )
        window_end_inclusive = try_add("window_start_ms", lit(window_ms - 1))
        is_closed = is_late(window_end_inclusive, batch.watermark, policy).eqNullSafe(
            True
        )
        closed_windows_df = (
            counts_df.filter(is_closed)
            .groupBy("window_start_ms", "event_type")
            .agg(
                F.sum("events").alias("event_count"), count("*").alias("vehicle_count")
            )
        )
        run_concurrently(
            spark,
            lambda: output_table.publish(closed_windows_df, batch.batch_id),
            lambda: state_table.publish_snapshot(
                counts_df.filter(~is_closed), batch.batch_id
            ),
        )

    classifier = StreamClassifier(spark, checkpoint, policy)
    return classifier.start(
        envelopes.select(*RULE_COLUMNS), write_batch, output, interval_s
    )


def start_reordering(
    envelopes: DataFrame,
    output: str,
    checkpoint: str,
    interval_s: float | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Append accepted envelopes with `release_no`, a per-vehicle event-time sequence number.

    The watermark is global, so buffered events from idle vehicles are also emitted.
    """
    spark = envelopes.sparkSession
    output_table = VersionedTable(spark, output)
    buffer_table = VersionedTable(
        spark, state_path(checkpoint, "buffer"), get_schema_ddl(envelopes)
    )
    counts_table = VersionedTable(
        spark, state_path(checkpoint, "released_counts"), _RELEASED_COUNTS_SCHEMA
    )

    def write_batch(batch: ClassifiedBatch) -> None:
        accepted_df = batch.rows.filter(has_status(OK)).select(*envelopes.columns)
        pending_df = buffer_table.read(batch.batch_id - 1).union(accepted_df)
        is_ready = is_late(col("event_time"), batch.watermark, policy)
        ready_df = pending_df.filter(is_ready)
        prev_counts_df = counts_table.read(batch.batch_id - 1)
        updated_counts_df = (
            prev_counts_df.union(ready_df.select("vehicle_id", lit(1)))
            .groupBy("vehicle_id")
            .agg(F.sum("released").alias("released"))
        )
        run_concurrently(
            spark,
            lambda: output_table.publish(
                _assign_release_numbers(ready_df, prev_counts_df), batch.batch_id
            ),
            lambda: buffer_table.publish_snapshot(
                pending_df.filter(~is_ready), batch.batch_id
            ),
            lambda: counts_table.publish_snapshot(updated_counts_df, batch.batch_id),
        )

    return StreamClassifier(spark, checkpoint, policy).start(
        envelopes, write_batch, output, interval_s
    )


def _assign_release_numbers(
    ready_df: DataFrame, prev_counts_df: DataFrame
) -> DataFrame:
    sample = KeySample.draw(ready_df, ["vehicle_id"], ("event_time", *ARRIVAL_ORDER))
    ranked_df = Ordering.from_sample(sample).scan(ready_df, place=running_count())
    return salted_lookup_join(ranked_df, prev_counts_df, sample).select(
        *ready_df.columns, (zeroifnull("released") + col("place")).alias("release_no")
    )
