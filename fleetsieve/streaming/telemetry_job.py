"""End-to-end telemetry job: decode raw messages, classify them, and store accepted events once."""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetsieve.functions.rules import has_status
from fleetsieve.operators.counters import count_by_vehicle, counter_snapshots
from fleetsieve.operators.decode import decode
from fleetsieve.operators.projection import repartition_if_small
from fleetsieve.policy import DEFAULT_POLICY, OK, Policy
from fleetsieve.session import create_literal_df, run_concurrently
from fleetsieve.sinks.database import Database, insert_new_events, insert_rows
from fleetsieve.sinks.dead_letters import to_kafka_records, clear_unused_raw_values
from fleetsieve.sinks.job_outputs import TIMING_SCHEMA, JobOutputs
from fleetsieve.sources.streams import Topic, stream_deliveries
from fleetsieve.streaming.by_partition import PartitionClassifier
from fleetsieve.streaming.classifier import ClassifiedBatch, StreamClassifier
from fleetsieve.streaming.triggers import CHECKPOINT_INTERVAL_S
from fleetsieve.streaming.wall_clock import (
    READ_TIME_COLUMN,
    WallClockClassifier,
    with_read_time,
)


@dataclass
class TelemetryJob:
    """A streaming job that can be restarted at any point without losing or duplicating rows.

    Attributes:
        source: Topic or directory of raw messages, read from the beginning.
        output: Directory for the `JobOutputs` tables.
        checkpoint: Directory for source offsets and state.
        by_partition: Derive the watermark from the slowest active partition, not the fastest.
        wall_clock: Like `by_partition`, but ID expiry and idle timeouts use wall-clock time.
        database: Also load accepted events into this relational table.
        database_only: Write accepted events only to the database, skipping the Parquet target.
        dead_letter_topic: Also publish dead letters here. A replayed batch publishes them again.
        after_write: Called with the batch ID after the write and before the checkpoint commit.
    """

    spark: SparkSession
    source: str
    output: str
    checkpoint: str
    policy: Policy = DEFAULT_POLICY
    by_partition: bool = False
    wall_clock: bool = False
    database: Database | None = None
    database_only: bool = False
    dead_letter_topic: Topic | None = None
    source_options: Mapping[str, str] = field(default_factory=dict)
    after_write: Callable[[int], None] | None = None

    def __post_init__(self) -> None:
        if self.database_only and not self.database:
            raise ValueError("database_only needs a database")

    @cached_property
    def outputs(self) -> JobOutputs:
        return JobOutputs(self.spark, self.output)

    def import_rows(self, stored_events: DataFrame) -> None:
        """Copy an existing table with unique event IDs into each of the job's targets."""
        if self.database:
            insert_rows(stored_events, self.database)
        if not self.database_only:
            self.outputs.events.import_rows(stored_events)

    def catch_up(self) -> None:
        """Process all currently available source data, then stop."""
        self._start(None).awaitTermination()

    def start_live(self, interval_s: float = CHECKPOINT_INTERVAL_S) -> StreamingQuery:
        """Run indefinitely. With a database, the interval is capped to leave time for the write."""
        if self.database:
            interval_s = min(interval_s, self.database.flush_interval_s / 3)
        return self._start(interval_s)

    def _start(self, interval_s: float | None) -> StreamingQuery:
        deliveries = stream_deliveries(self.spark, self.source, **self.source_options)
        classifier_cls = PartitionClassifier if self.by_partition else StreamClassifier
        if self.wall_clock:
            deliveries = with_read_time(deliveries)
            classifier_cls = WallClockClassifier
        classifier = classifier_cls(self.spark, self.checkpoint, self.policy)
        return classifier.start(
            deliveries, self._write, self.output, interval_s, self._decode
        )

    def _decode(self, deliveries: DataFrame) -> DataFrame:
        time_column = READ_TIME_COLUMN if self.wall_clock else "arrival_ms"
        return clear_unused_raw_values(
            decode(repartition_if_small(deliveries), time_column)
        )

    def _write(self, batch: ClassifiedBatch) -> None:
        outputs, batch_id = self.outputs, batch.batch_id
        routes = outputs.route(batch.rows)
        run_concurrently(
            self.spark,
            partial(self._store, batch),
            partial(self._count_vehicles, batch),
            partial(outputs.audit.write, batch.rows, batch_id),
            partial(outputs.metrics.write, batch.progress.totals, batch_id),
            *[partial(table.publish, df, batch_id) for table, df in routes.items()],
        )
        if self.dead_letter_topic:
            records = to_kafka_records(outputs.dead_letters.read(batch_id))
            self.dead_letter_topic.writer(records).save()
        if self.after_write:
            self.after_write(batch_id)

    def _store(self, batch: ClassifiedBatch) -> None:
        accepted = batch.rows.filter(has_status(OK))
        start_time = time.monotonic()
        if self.database:
            insert_new_events(accepted, self.database)
        if not self.database_only:
            self.outputs.events.insert(
                accepted, "stream", batch.counts["events_processed"]
            )
        now_ms = int(time.time() * 1000)
        first_arrival_ms = batch.first_arrival_ms
        timing = {
            "batch_id": batch.batch_id,
            "messages": batch.size,
            "store_write_ms": int((time.monotonic() - start_time) * 1000),
            "stored_at_ms": now_ms,
            "arrival_to_store_ms": (
                None if first_arrival_ms is None else now_ms - first_arrival_ms
            ),
            "watermark_lag_ms": batch.progress.watermark_lag_ms,
        }
        timing_df = create_literal_df(self.spark, [timing], TIMING_SCHEMA)
        self.outputs.timings.publish(timing_df, batch.batch_id)

    def _count_vehicles(self, batch: ClassifiedBatch) -> None:
        counters = self.outputs.vehicle_counters
        snapshots = self.outputs.snapshots
        previous = counters.read(batch.batch_id - 1)
        new_snapshots = counter_snapshots(batch.rows, previous, known_rows=batch.size)
        run_concurrently(
            self.spark,
            lambda: counters.publish_snapshot(
                count_by_vehicle(batch.rows, previous), batch.batch_id
            ),
            lambda: snapshots.publish(new_snapshots, batch.batch_id),
        )
