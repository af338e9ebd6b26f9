"""Stream classification that uses wall-clock time for ID expiry and idle partition detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, isnull, lit, unix_millis, when

from fleetsieve.functions.rules import is_usable
from fleetsieve.operators.dedup import get_first_arrivals, build_occurrences
from fleetsieve.schemas import DEDUP_KEY
from fleetsieve.streaming.by_partition import PartitionClassifier
from fleetsieve.streaming.classifier import StagedBatch

READ_TIME_COLUMN = "read_ms"


def with_read_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch start time as a column. A replayed batch gets the same value."""
    return stream.withColumn(READ_TIME_COLUMN, unix_millis(current_timestamp()))


class WallClockClassifier(PartitionClassifier):
    """Classifies envelopes by processing time; see `with_read_time`.

    IDs expire by processing time. The watermark advances within each batch, following the slowest
    active partition, so a backlog can also contain late events. A partition with no reads for
    `idle_after_ms` no longer holds back the watermark, regardless of record timestamps. Results
    therefore depend on when the job runs.
    """

    def _clock(self) -> Column:
        return col(READ_TIME_COLUMN)

    def _has_timed_out(self, batch: StagedBatch) -> Column:
        return col("clock_ms") + self._policy.idle_after_ms < lit(batch.clock_ms)

    def _flag_duplicates(self, batch: StagedBatch) -> DataFrame:
        is_unexpired = col("since_ms") > lit(batch.clock_ms) - self._policy.retention_ms
        seen_ids = self.remembered.read(batch.batch_id - 1).filter(is_unexpired)
        # A batch has one read time, so only an ID's first occurrence can start a retention period.
        period_starts = (
            get_first_arrivals(build_occurrences(batch.rows), DEDUP_KEY)
            .join(seen_ids, list(DEDUP_KEY), "left_anti")
            .selectExpr("envelope_id", "true AS starts_period")
        )
        is_duplicate = when(is_usable(), isnull("starts_period")).alias("is_duplicate")
        joined_df = batch.rows.join(period_starts, "envelope_id", "left")
        return joined_df.select(*batch.rows.columns, is_duplicate)
