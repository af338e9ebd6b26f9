"""Sessionize the raw stream into connection sessions per sender.

Spark's session windows drop rows from lagging partitions. This job instead merges each
micro-batch into a state table of open sessions, so every keyed message is counted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnotnull, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from fleetsieve.functions.clock import floor_to_multiple
from fleetsieve.session import run_concurrently
from fleetsieve.sinks.versioned import VersionedTable
from fleetsieve.streaming.triggers import start_foreach_batch, state_path
from fleetsieve.workspace import stage_with_metrics

SESSION_GAP_MS = 120_000
SESSION_SCHEMA = "msg_key string, start_ms bigint, end_ms bigint, messages bigint, value_bytes bigint"


def message_sizes(deliveries: DataFrame) -> DataFrame:
    """Select the columns needed for sessionization: message key, arrival time and `bytes`."""
    if "bytes" in deliveries.columns:
        return deliveries
    return deliveries.selectExpr(
        "msg_key", "arrival_ms", "octet_length(msg_value) AS bytes"
    )


def start_connection_sessions(
    deliveries: DataFrame,
    output: str,
    checkpoint: str,
    interval_s: float | None = None,
    gap_ms: int = SESSION_GAP_MS,
) -> StreamingQuery:
    """Append each sender's session once it has been inactive for more than `gap_ms`.

    Inactivity is measured on the stream's clock (its latest arrival time) from the session's last
    update, so a lagging sender's session stays open while its messages are still being read.

    Args:
        deliveries: Raw messages, or the output of `message_sizes`.
    """
    spark = deliveries.sparkSession
    output_table = VersionedTable(spark, output, SESSION_SCHEMA)
    state_table = VersionedTable(
        spark,
        state_path(checkpoint, "open_sessions"),
        f"{SESSION_SCHEMA}, grown_ms bigint",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_state_df = state_table.read(batch_id - 1)
        # Treat messages with a null key as one extra sender so they also advance the clock.
        updated_ms = greatest(
            "arrival_ms", lit(prev_state_df.agg(F.max("grown_ms")).first()[0])
        )
        messages_df = batch_df.select(
            "msg_key",
            "arrival_ms",
            "arrival_ms",
            lit(1),
            zeroifnull("bytes"),
            updated_ms,
        )
        sessions_df, metrics = stage_with_metrics(
            _merge(prev_state_df.union(messages_df), gap_ms),
            "sessions",
            F.max("grown_ms").alias("clock_ms"),
        )
        is_closed = col("grown_ms") + gap_ms < lit(metrics["clock_ms"])
        closed_sessions_df = sessions_df.filter(is_closed & isnotnull("msg_key")).drop(
            "grown_ms"
        )
        run_concurrently(
            spark,
            lambda: output_table.publish(closed_sessions_df, batch_id),
            lambda: state_table.publish_snapshot(
                sessions_df.filter(~is_closed), batch_id
            ),
        )

    return start_foreach_batch(
        message_sizes(deliveries), process_batch, output, checkpoint, interval_s
    )


def _merge(partial_sessions_df: DataFrame, gap_ms: int) -> DataFrame:
    """Merge partial sessions, pre-aggregating by sender and `gap_ms` bucket to limit skew."""
    agg_exprs = [
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        F.max("grown_ms").alias("grown_ms"),
    ]
    sender_window = Window.partitionBy("msg_key").orderBy("start_ms")
    prev_max_end_ms = F.max("end_ms").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions_df.groupBy("msg_key", floor_to_multiple("start_ms", gap_ms))
        .agg(*agg_exprs)
        .withColumn("follows_gap", col("start_ms") > prev_max_end_ms + gap_ms)
        .withColumn("session_no", count_if("follows_gap").over(sender_window))
        .groupBy("msg_key", "session_no")
        .agg(*agg_exprs)
        .drop("session_no")
    )
