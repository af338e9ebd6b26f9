"""Helpers for starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetsieve.filesystem import Folder
from fleetsieve.workspace import temporary_stages

CHECKPOINT_INTERVAL_S = 30


def start(
    writer: DataStreamWriter, checkpoint: str, interval_s: float | None
) -> StreamingQuery:
    """Start a query that resumes from `checkpoint`.

    Args:
        interval_s: Trigger interval in seconds. The query runs indefinitely and checkpoints each
            micro-batch. If None, it processes the currently available data and stops.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if interval_s is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{int(interval_s * 1000)} milliseconds"
    ).start()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    checkpoint: str,
    interval_s: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its ID.

    Tables staged by `process_batch` are deleted at the end of each batch.

    Sinks detect replayed batches by ID, and a new checkpoint restarts IDs at 0. To prevent data
    loss, the query fails if `output` was already written from a different checkpoint.
    """
    output_dir = Folder(stream.sparkSession, output)

    def claim_and_process(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not output_dir.claim("written_by", query_id):
            raise RuntimeError(f"{output} was written from another checkpoint")
        with temporary_stages():
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(claim_and_process)
    return start(writer, checkpoint, interval_s)


def state_path(checkpoint: str, table_name: str) -> str:
    """Return the path of a table that persists state across micro-batches."""
    return f"{checkpoint}/tables/{table_name}"
