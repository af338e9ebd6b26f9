"""Streaming reconciliation of the producer send log against the raw topic."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.session import cached, run_concurrently
from fleetsieve.sinks.versioned import VersionedTable
from fleetsieve.streaming.triggers import start_foreach_batch, state_path

TOLERANCE_MS = 30_000

_OUTCOME_COLUMNS = ("send_id", "producer_id", "outcome", "transit_ms")
_OUTCOME_SCHEMA = (
    "send_id bigint, producer_id bigint, outcome string, transit_ms bigint"
)
SEND_COLUMNS = ("send_id", "producer_id", "sent_ms", "delivery_id")
_SEND_SCHEMA = (
    f"{_OUTCOME_SCHEMA}, sent_ms bigint, delivery_id bigint, is_final boolean"
)


class SendMatcher:
    """Assigns each send one outcome: `no_ack`, `delivered` within the tolerance, or `overdue`.

    Each stream must be ordered by its own timestamp, but either may run ahead of the other. An
    outcome is appended once neither stream can change it. Unlike a stream-stream outer join, this
    can finalize sends that are still pending when the logs end, and it salts the join to handle
    skew when many sends reference the same delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        tolerance_ms: int = TOLERANCE_MS,
    ) -> None:
        def get_state_table(name: str, schema: str) -> VersionedTable:
            return VersionedTable(spark, state_path(checkpoint, name), schema)

        self._spark = spark
        self._output = output
        self._checkpoint = checkpoint
        self._tolerance_ms = tolerance_ms
        self._frontiers = get_state_table(
            "frontiers", "sent_ms bigint, arrival_ms bigint"
        )
        self._sends = get_state_table("sends", _SEND_SCHEMA)
        self.held_deliveries = get_state_table(
            "deliveries", "delivery_id bigint, arrival_ms bigint"
        )
        self.verdicts = VersionedTable(spark, output, _OUTCOME_SCHEMA)

    def start(
        self,
        sends_df: DataFrame,
        deliveries_df: DataFrame,
        interval_s: float | None = None,
    ) -> StreamingQuery:
        if self.verdicts.has(self._last_batch() + 1):
            raise RuntimeError(f"{self._output} was finished and takes no more sends")
        combined_df = sends_df.select(*SEND_COLUMNS).unionByName(
            deliveries_df.select("delivery_id", "arrival_ms"), allowMissingColumns=True
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                self._process(batch_df, batch_id)

        return start_foreach_batch(
            combined_df, process_batch, self._output, self._checkpoint, interval_s
        )

    def finish(self) -> None:
        """Finalize all pending sends. Call this after both logs have been fully consumed."""
        last_batch_id = self._last_batch()
        self.verdicts.publish(
            self._waiting(last_batch_id).select(*_OUTCOME_COLUMNS), last_batch_id + 1
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        times_df = self._frontiers.read(batch_id - 1).union(
            batch_df.select("sent_ms", "arrival_ms")
        )
        max_times_df = times_df.selectExpr(
            "max(sent_ms) AS sent_ms", "max(arrival_ms) AS arrival_ms"
        )
        self._frontiers.publish_snapshot(max_times_df, batch_id)
        watermarks = self._frontiers.read(batch_id).first()

        new_sends_df = batch_df.filter("send_id IS NOT NULL").select(*SEND_COLUMNS)
        sends_df = self._waiting(batch_id - 1).select(*SEND_COLUMNS).union(new_sends_df)
        new_deliveries_df = batch_df.filter("send_id IS NULL").select(
            "delivery_id", "arrival_ms"
        )
        deliveries_df = self.held_deliveries.read(batch_id - 1).union(new_deliveries_df)
        self._sends.publish_snapshot(
            self._match(sends_df, deliveries_df, watermarks), batch_id
        )

        finalized_df = (
            self._sends.read(batch_id).filter("is_final").select(*_OUTCOME_COLUMNS)
        )
        # Evict old deliveries. Sends before the send watermark have been checked against every
        # delivery so far, and later sends cannot match further back than the tolerance.
        if watermarks.sent_ms is not None:
            deliveries_df = deliveries_df.filter(
                col("arrival_ms") >= watermarks.sent_ms - self._tolerance_ms
            )
        run_concurrently(
            self._spark,
            lambda: self.verdicts.publish(finalized_df, batch_id),
            lambda: self.held_deliveries.publish_snapshot(deliveries_df, batch_id),
        )

    def _match(
        self, sends_df: DataFrame, deliveries_df: DataFrame, watermarks: Row
    ) -> DataFrame:
        """Return each distinct send with its current outcome and an `is_final` flag."""
        sample = KeySample.draw(sends_df, ["delivery_id"])
        sent_ms = col("sent_ms")
        transit_ms = col("arrival_ms") - col("sent_ms")
        is_within_tolerance = F.abs(transit_ms) <= self._tolerance_ms
        outcome = (
            when(isnull("delivery_id"), "no_ack")
            .when(is_within_tolerance, "delivered")
            .otherwise("overdue")
        )
        all_duplicates_seen = sent_ms < lit(watermarks.sent_ms)
        is_past_deadline = sent_ms + self._tolerance_ms < lit(watermarks.arrival_ms)
        is_final = all_duplicates_seen & ((outcome != "overdue") | is_past_deadline)
        return salted_lookup_join(sends_df.distinct(), deliveries_df, sample).select(
            *SEND_COLUMNS,
            outcome.alias("outcome"),
            when(is_within_tolerance, transit_ms).alias("transit_ms"),
            is_final.eqNullSafe(True).alias("is_final"),
        )

    def _waiting(self, batch_id: int) -> DataFrame:
        return self._sends.read(batch_id).filter("NOT is_final")

    def _last_batch(self) -> int:
        return max(self._sends.versions(), default=-1)
