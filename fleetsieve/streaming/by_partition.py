"""Stream classification with a watermark that accounts for lagging source partitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, isnotnull, least, lit, when

from fleetsieve.functions.clock import HOUR_MS, floor_to_multiple
from fleetsieve.functions.rules import has_status, is_usable, compute_watermark
from fleetsieve.operators.classify import envelope_status
from fleetsieve.operators.ordering import Ordering, running_max
from fleetsieve.operators.skew import salted_lookup_join
from fleetsieve.operators.watermark import (
    TICK_MS,
    partition_watermarks,
    running_max_by_interval,
)
from fleetsieve.policy import DEFAULT_POLICY, DLQ, DUP, Policy
from fleetsieve.session import run_concurrently
from fleetsieve.streaming.classifier import StagedBatch, StreamClassifier

_PARTITION_STATE_SCHEMA = "source_partition int, arrival_ms bigint, event_time bigint, clock_ms bigint, straggled boolean"


class PartitionClassifier(StreamClassifier):
    """Detects late events using the slowest active partition at each second of arrival time.

    For input in arrival order, this matches `partition_watermarks` regardless of batch boundaries.
    A partition with consumer lag still counts as active, however old its arrival times are. It
    holds back the watermark, and its stragglers (rows read out of arrival order) can only be late
    relative to that partition's own maximum event time.
    """

    def __init__(
        self, spark: SparkSession, checkpoint: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        super().__init__(spark, checkpoint, policy)
        self._partitions = self._state_table(
            "partition_progress", _PARTITION_STATE_SCHEMA
        )

    def _classify(self, batch: StagedBatch) -> tuple[DataFrame, int | None]:
        flagged_df, (watermarks_df, batch_watermark_ms) = run_concurrently(
            self._spark,
            lambda: self._flag_duplicates(batch),
            lambda: self._watermarks(batch),
        )
        arrival_tick = floor_to_multiple("arrival_ms", TICK_MS)
        sample = batch.sample(batch.rows.withColumn("at_ms", arrival_tick), ["at_ms"])
        df = flagged_df.withColumn("at_ms", arrival_tick)
        df = salted_lookup_join(df, watermarks_df, sample, salt_columns=["envelope_id"])
        if batch.has_stragglers:
            df = self._spare_stragglers(df, batch)
        status = envelope_status(col("is_duplicate"), col("watermark_ms"), self._policy)
        return (
            df.select(*batch.rows.columns, "watermark_ms", status.alias("status")),
            batch_watermark_ms,
        )

    def _flag_duplicates(self, batch: StagedBatch) -> DataFrame:
        """Add an `is_duplicate` column, which is null for dead letters."""
        classified_df, _ = super()._classify(batch)
        is_duplicate = when(~has_status(DLQ), has_status(DUP)).alias("is_duplicate")
        return classified_df.select(*batch.rows.columns, is_duplicate)

    def _has_timed_out(self, batch: StagedBatch) -> Column:
        """Return a predicate for idle partitions that cannot be detected from arrival times."""
        return lit(False)

    def _watermarks(self, batch: StagedBatch) -> tuple[DataFrame, int | None]:
        """Return the per-second watermarks and the batch's final watermark.

        Each row holds the `watermark_ms` at the start (`at_ms`) of a second that has arrivals.
        """
        is_timed_out = self._has_timed_out(batch)
        partition_watermark = self._mark()
        state_df = self._save_partitions(batch)
        watermark_cap_ms, timeout_watermark_ms = state_df.agg(
            F.min(when(col("straggled"), partition_watermark)),
            when(
                bool_or(is_timed_out), F.min(when(~is_timed_out, partition_watermark))
            ),
        ).first()

        # Treat each partition's history as a single arrival, which is exact for all future ticks.
        prev_state_df = self._partitions.read(batch.batch_id - 1).join(
            state_df.filter(is_timed_out), "source_partition", "left_anti"
        )
        ticks_df = partition_watermarks(
            batch.rows, self._policy, prev_state_df, batch.before.arrived_ms
        )
        capped_watermark = least("watermark_ms", lit(watermark_cap_ms)).alias(
            "watermark_ms"
        )
        updates_df = ticks_df.select(col("tick_ms").alias("at_ms"), capped_watermark)
        watermarks_df = running_max_by_interval(
            batch.rows, updates_df, TICK_MS
        ).withColumn(
            "watermark_ms", greatest("watermark_ms", lit(batch.before.watermark_ms))
        )
        elapsed_df = watermarks_df.filter(col("at_ms") <= lit(batch.arrived_ms))
        batch_watermark_ms = elapsed_df.agg(
            greatest(F.max("watermark_ms"), lit(timeout_watermark_ms))
        ).first()[0]
        return watermarks_df, batch_watermark_ms

    def _save_partitions(self, batch: StagedBatch) -> DataFrame:
        """Save and return each partition's latest timestamps and straggler flag for this batch."""
        prev_state_df = self._partitions.read(batch.batch_id - 1).withColumn(
            "straggled", lit(False)
        )
        arrivals_df = batch.rows.filter(is_usable()).select(
            "source_partition",
            "arrival_ms",
            "event_time",
            self._clock(),
            batch.is_straggler,
        )
        max_exprs = [F.max(name).alias(name) for name in prev_state_df.columns[1:]]
        state_df = (
            prev_state_df.union(arrivals_df).groupBy("source_partition").agg(*max_exprs)
        )
        self._partitions.publish_snapshot(state_df, batch.batch_id)
        return self._partitions.read(batch.batch_id)

    def _spare_stragglers(self, df: DataFrame, batch: StagedBatch) -> DataFrame:
        """Cap each straggler's watermark at the watermark of its own source partition."""
        keys = ["source_partition", "at_ms"]
        arrivals_df = batch.rows.select(
            "source_partition",
            floor_to_multiple("arrival_ms", TICK_MS).alias("at_ms"),
            when(is_usable(), self._mark()).alias("mark"),
        )
        prev_state_df = self._partitions.read(batch.batch_id - 1).select(
            "source_partition", lit(batch.first_arrival_ms - TICK_MS), self._mark()
        )
        ticks_df = (
            arrivals_df.union(prev_state_df)
            .groupBy(*keys)
            .agg(F.max("mark").alias("mark"))
        )
        watermarks_df = Ordering.stepped(["source_partition"], "at_ms", HOUR_MS).scan(
            ticks_df, own_mark=running_max(col("mark")).before()
        )
        sample = batch.sample(arrivals_df, keys)
        df = salted_lookup_join(
            df,
            watermarks_df.select(*keys, "own_mark"),
            sample,
            salt_columns=["envelope_id"],
        )
        has_both_watermarks = isnotnull("own_mark") & isnotnull("watermark_ms")
        capped_watermark = when(has_both_watermarks, least("own_mark", "watermark_ms"))
        watermark = when(batch.is_straggler, capped_watermark).otherwise(
            col("watermark_ms")
        )
        return df.withColumn("watermark_ms", watermark)

    def _mark(self) -> Column:
        return compute_watermark(col("event_time"), self._policy)
