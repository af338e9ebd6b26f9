"""Stream classification whose results do not depend on micro-batch boundaries.

Spark's built-in watermark only advances between batches and drops late rows that this job must
keep, and keyed state would route every duplicate of a hot ID through one task. Instead, each
micro-batch is classified by the batch operator, using the deduplication state and watermark that
the previous batch saved in small tables under the checkpoint. Batch N reads version N - 1 and
writes version N, so a retried batch starts from the same state and produces the same results.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from fleetsieve.functions.rules import has_status, is_usable, compute_watermark
from fleetsieve.operators.classify import classify
from fleetsieve.operators.counters import JOB_COUNTERS, count_statuses
from fleetsieve.operators.dedup import DEDUP_STATE_SCHEMA
from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.policy import DEFAULT_POLICY, LATE, OK, Policy
from fleetsieve.schemas import ARRIVAL_ORDER, DEDUP_KEY
from fleetsieve.session import create_literal_df, run_concurrently
from fleetsieve.sinks.versioned import VersionedTable
from fleetsieve.streaming.triggers import start_foreach_batch, state_path
from fleetsieve.workspace import stage_with_metrics

_log = logging.getLogger(__name__)

_TIME_COLUMNS = ("clock_ms", "arrived_ms", "watermark_ms")
_PROGRESS_SCHEMA = ", ".join(
    f"{name} bigint" for name in (*_TIME_COLUMNS, *JOB_COUNTERS)
)


@dataclass(frozen=True)
class StreamProgress:
    """A stream's current clock, latest arrival time, watermark and cumulative outcome counts."""

    clock_ms: int | None = None
    arrived_ms: int | None = None
    watermark_ms: int | None = None
    totals: Mapping[str, int] = field(
        default_factory=lambda: dict.fromkeys(JOB_COUNTERS, 0)
    )

    @property
    def watermark_lag_ms(self) -> int | None:
        """Watermark lag behind the clock, or None until the watermark is positive (in effect)."""
        return (
            self.clock_ms - self.watermark_ms if (self.watermark_ms or 0) > 0 else None
        )


@dataclass(frozen=True)
class StagedBatch:
    """A materialized micro-batch that has not been classified yet.

    Attributes:
        clock_ms, arrived_ms: The stream's clock and latest arrival time, including this batch.
        highest_mark: The watermark derived from the batch's maximum event time.
    """

    batch_id: int
    rows: DataFrame
    before: StreamProgress
    size: int
    first_arrival_ms: int | None
    clock_ms: int | None
    arrived_ms: int | None
    highest_mark: int | None

    @property
    def is_straggler(self) -> Column:
        """Whether a row arrived before a row in an earlier batch (possible across partitions)."""
        return (col("arrival_ms") < lit(self.before.arrived_ms)).eqNullSafe(True)

    @property
    def has_stragglers(self) -> bool:
        arrival_times = self.first_arrival_ms, self.before.arrived_ms
        return None not in arrival_times and arrival_times[0] < arrival_times[1]

    def sample(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> KeySample:
        return KeySample.draw(df, keys, order_by, self.size)


@dataclass(frozen=True)
class ClassifiedBatch:
    """A classified, materialized micro-batch with its counts and the updated stream progress."""

    batch_id: int
    rows: DataFrame
    counts: Mapping[str, int]
    first_arrival_ms: int | None
    progress: StreamProgress

    @property
    def size(self) -> int:
        return sum(self.counts.values())

    @property
    def watermark(self) -> Column:
        return lit(self.progress.watermark_ms).cast("bigint")


class StreamClassifier:
    """Classifies envelopes using `arrival_ms` as the clock, so replays are deterministic.

    The watermark tracks the maximum event time across all partitions. A straggler (a row read out
    of arrival order) keeps its arrival time. It is a duplicate if a later-arriving copy has already
    passed deduplication, and its own ID is kept for a full retention period on the stream's clock.
    """

    def __init__(
        self, spark: SparkSession, checkpoint: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self._spark = spark
        self._checkpoint = checkpoint
        self._policy = policy
        self._progress = self._state_table("progress", _PROGRESS_SCHEMA)
        self._last_progress = {-1: StreamProgress()}
        self.remembered = self._state_table(
            "remembered", f"{DEDUP_STATE_SCHEMA}, seen_ms bigint"
        )

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[ClassifiedBatch], None],
        output: str,
        interval_s: float | None = None,
        to_envelopes: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Classify the stream and pass each batch to `write_batch`, which must be idempotent.

        Args:
            to_envelopes: Decodes each micro-batch if the stream does not already contain envelopes.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            staged_batch = self._take_in(
                to_envelopes(batch_df) if to_envelopes else batch_df, batch_id
            )
            classified_batch = self._judge(staged_batch)
            run_concurrently(
                self._spark,
                lambda: write_batch(classified_batch),
                lambda: self._save_remembered(classified_batch, staged_batch.before),
                lambda: self._save_progress(classified_batch),
            )
            _log.info(
                "batch %d: %s, now at %s",
                batch_id,
                classified_batch.counts,
                classified_batch.progress,
            )

        return start_foreach_batch(
            stream_df, process_batch, output, self._checkpoint, interval_s
        )

    def _take_in(self, envelopes: DataFrame, batch_id: int) -> StagedBatch:
        prev_progress = self._last_progress.get(batch_id - 1) or self._load_progress(
            batch_id - 1
        )
        row_watermark = when(
            is_usable(), compute_watermark(col("event_time"), self._policy)
        )
        staged_df, metrics = stage_with_metrics(
            envelopes,
            "micro-batch",
            count("*").alias("size"),
            F.min("arrival_ms").alias("first_arrival_ms"),
            greatest(F.max(self._clock()), lit(prev_progress.clock_ms)).alias(
                "clock_ms"
            ),
            greatest(F.max("arrival_ms"), lit(prev_progress.arrived_ms)).alias(
                "arrived_ms"
            ),
            F.max(row_watermark).alias("highest_mark"),
        )
        return StagedBatch(batch_id, staged_df, prev_progress, **metrics)

    def _judge(self, batch: StagedBatch) -> ClassifiedBatch:
        classified_df, batch_watermark_ms = self._classify(batch)
        staged_df, counts = stage_with_metrics(
            classified_df, "verdicts", *count_statuses(JOB_COUNTERS)
        )
        watermarks = [
            ts
            for ts in (batch.before.watermark_ms, batch_watermark_ms)
            if ts is not None
        ]
        totals = {
            name: batch.before.totals[name] + counts[name] for name in JOB_COUNTERS
        }
        progress = StreamProgress(
            batch.clock_ms, batch.arrived_ms, max(watermarks, default=None), totals
        )
        return ClassifiedBatch(
            batch.batch_id, staged_df, counts, batch.first_arrival_ms, progress
        )

    def _clock(self) -> Column:
        """Return the timestamp at which a row's retention period starts."""
        return col("arrival_ms")

    def _classify(self, batch: StagedBatch) -> tuple[DataFrame, int | None]:
        """Return the rows with `watermark_ms` and `status` added, and the batch's watermark."""
        dedup_state_df = self.remembered.read(batch.batch_id - 1)
        df = batch.rows.withColumn("_true_arrival_ms", col("arrival_ms"))
        sample = batch.sample(df, DEDUP_KEY, ARRIVAL_ORDER)
        if batch.has_stragglers:
            # For classification only, advance a straggler's arrival time into the retention period
            # of a later-arriving copy that was processed first.
            last_seen_df = dedup_state_df.groupBy(*DEDUP_KEY).agg(
                F.max("since_ms").alias("_since_ms")
            )
            df = salted_lookup_join(
                df, last_seen_df, sample, salt_columns=["envelope_id"]
            )
            df = df.withColumn("arrival_ms", greatest("arrival_ms", "_since_ms"))
        classified_df = classify(
            df,
            self._policy,
            remembered=dedup_state_df,
            watermark_ms=batch.before.watermark_ms,
            sample=sample,
        ).withColumn("arrival_ms", col("_true_arrival_ms"))
        return (
            classified_df.select(*batch.rows.columns, "watermark_ms", "status"),
            batch.highest_mark,
        )

    def _save_remembered(
        self, batch: ClassifiedBatch, prev_progress: StreamProgress
    ) -> None:
        """Save unexpired dedup state. The clock is global, so idle vehicles' IDs also expire."""
        new_entries_df = batch.rows.filter(has_status(OK, LATE)).select(
            *DEDUP_KEY, self._clock(), lit(prev_progress.clock_ms).cast("bigint")
        )
        dedup_state_df = self.remembered.read(batch.batch_id - 1).union(new_entries_df)
        retention_cutoff = lit(batch.progress.clock_ms) - self._policy.retention_ms
        is_unexpired = greatest("since_ms", "seen_ms") > retention_cutoff
        self.remembered.publish_snapshot(
            dedup_state_df.filter(is_unexpired), batch.batch_id
        )

    def _save_progress(self, batch: ClassifiedBatch) -> None:
        timestamps = {name: getattr(batch.progress, name) for name in _TIME_COLUMNS}
        df = create_literal_df(
            self._spark, [timestamps | batch.progress.totals], _PROGRESS_SCHEMA
        )
        self._progress.publish_snapshot(df, batch.batch_id)
        self._last_progress = {batch.batch_id: batch.progress}

    def _load_progress(self, batch_id: int) -> StreamProgress:
        row = self._progress.read(batch_id).first()
        return StreamProgress(
            *(row[name] for name in _TIME_COLUMNS),
            {name: row[name] for name in JOB_COUNTERS},
        )

    def _state_table(self, name: str, schema: str) -> VersionedTable:
        return VersionedTable(self._spark, state_path(self._checkpoint, name), schema)
