"""Plans that run the single-purpose streaming jobs on recorded logs."""

from collections.abc import Callable
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetsieve.operators.decode import decode
from fleetsieve.operators.skew import shuffle_width
from fleetsieve.schemas import RULE_COLUMNS
from fleetsieve.sinks.audit_log import AuditLog
from fleetsieve.sinks.dead_letters import DEAD_LETTER_SCHEMA
from fleetsieve.sinks.metrics import MetricsExport
from fleetsieve.sinks.versioned import VersionedTable
from fleetsieve.sources.replay import Replay
from fleetsieve.sources.streams import scoped_state_partitions, stream_files
from fleetsieve.sources.tables import read_for_parsing, read_table, table_path
from fleetsieve.streaming import (
    event_time_jobs,
    live_tables,
    outcome_jobs,
    raw_jobs,
    sessions,
)
from fleetsieve.streaming.send_matching import SEND_COLUMNS, SendMatcher
from fleetsieve.workspace import get_scratch_path

# Approximate size limit per shuffle partition for a file-source micro-batch.
MAX_BYTES_PER_PARTITION = 512 * 2**20

StartJob = Callable[[DataFrame, str, str], StreamingQuery]


def raw_stream_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the raw stream and summarise the archive per hour and partition.

    The archive stores every message exactly once and unchanged, so it can be replayed after the
    topic's retention expires. Reconcile the counts against the broker's.
    """
    output = _run_file_stream(
        spark, data_dir, "deliveries", raw_jobs.start_archive, output
    )
    return raw_jobs.describe_archive(raw_jobs.read_archive(spark, output))


def dead_letter_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route unusable messages to a dead-letter log and return that log.

    Each row is one message with its `reason`, its `raw_value`, and its envelope or poison marker as
    JSON in `letter`. Malformed messages never fail the job.
    """
    output = _run_file_stream(
        spark, data_dir, "deliveries", raw_jobs.start_dead_letters, output
    )
    dead_letters = spark.read.schema(DEAD_LETTER_SCHEMA).parquet(output)
    return dead_letters.withColumnRenamed("envelope_id", "delivery_id").drop(
        "arrival_ms"
    )


def audit_log_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an audit line per classified envelope and return the lines.

    Lines are written to text files, one directory per status, for manual inspection and log tools.
    Dead letters are excluded.
    """
    output = _run_ordered_replay(
        _read_rule_columns(spark, data_dir), outcome_jobs.start_audit_log, output
    )
    return AuditLog(spark, output).read()


def metrics_export_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the outcome counters while processing the raw stream and return the latest export.

    Returns five rows: the four outcomes and their sum. The totals persist across restarts without
    double counting.
    """

    def start_job(
        deliveries: DataFrame, output_path: str, checkpoint: str
    ) -> StreamingQuery:
        return outcome_jobs.start_metrics_export(
            decode(deliveries), output_path, checkpoint
        )

    output = _run_ordered_replay(
        read_for_parsing(spark, data_dir, "deliveries"), start_job, output
    )
    return MetricsExport(spark, output).latest()


def stream_dedup_ttl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the stream with a TTL and return the remaining envelopes, including late ones.

    Intended for consumers that need each event once and handle late data themselves. `expiry_ms` is
    when the ID expires from the state and may be emitted again.
    """
    output = _run_ordered_replay(
        _read_rule_columns(spark, data_dir), outcome_jobs.start_deduplication, output
    )
    deduplicated = VersionedTable(spark, output).read_all()
    return deduplicated.select(
        "envelope_id", "vehicle_id", "event_id", "event_time", "expiry_ms"
    )


def stream_event_time_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count accepted events and distinct vehicles per closed one-minute window and event type.

    A window is appended once any further event for it would be late, and is never updated. Windows
    still open at the end of the log are not emitted.
    """
    envelopes = _read_rule_columns(spark, data_dir)
    output = _run_ordered_replay(envelopes, event_time_jobs.start_window_counts, output)
    return VersionedTable(spark, output).read_all()


def stream_reorder_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reorder each vehicle's accepted envelopes by event time and return the emitted rows.

    Intended for consumers that cannot handle out-of-order events. An event is buffered until no
    accepted event can precede it, so the last events of a log are not emitted.
    """
    output = _run_ordered_replay(
        _read_rule_columns(spark, data_dir), event_time_jobs.start_reordering, output
    )
    reordered = VersionedTable(spark, output).read_all()
    return reordered.select("envelope_id", "vehicle_id", "event_time", "release_no")


def stream_vehicle_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and return the live table of each vehicle's latest position, charge and speed.

    Each value is the finite reading with the latest event time, so out-of-order and duplicate
    events do not affect the result.
    """
    output = _run_file_stream(
        spark, data_dir, "envelopes", live_tables.start_vehicle_state, output
    )
    return VersionedTable(spark, output).latest()


def stream_dead_letter_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and return the live table of dead-letter rates per partition and sliding window.

    Windows span five minutes of arrival time and slide by one minute. `alert` is set when the rate
    exceeds 4%, twice the baseline.
    """
    start_job = live_tables.start_dead_letter_rates
    output = _run_file_stream(spark, data_dir, "envelopes", start_job, output)
    return VersionedTable(spark, output).latest()


def stream_connection_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each sender's closed connection sessions.

    A session closes after two minutes of inactivity for its message key. Messages are not decoded,
    so malformed ones also count as activity.
    """
    sizes = sessions.message_sizes(read_table(spark, data_dir, "deliveries"))
    output = _run_ordered_replay(sizes, sessions.start_connection_sessions, output)
    return VersionedTable(spark, output, sessions.SESSION_SCHEMA).read_all()


def stream_send_matching(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match the send and delivery streams to check whether each send reached the topic in time.

    Returns one row per send: `no_ack`, `delivered` within 30 seconds, or `overdue`. This detects
    message loss between vehicle and broker, which the telemetry job cannot observe.
    """
    arrivals = read_table(spark, data_dir, "deliveries").select(
        "delivery_id", "arrival_ms"
    )
    send_log = read_table(spark, data_dir, "producer_log").select(*SEND_COLUMNS)
    output = output or get_scratch_path(spark, "verdicts")
    matcher = SendMatcher(spark, output, get_scratch_path(spark, "checkpoint"))
    with Replay(send_log, "sent_ms") as sends, Replay(arrivals) as deliveries:
        for _ in zip_longest(sends, deliveries):
            matcher.start(sends.stream(), deliveries.stream()).awaitTermination()
    matcher.finish()
    return matcher.verdicts.read_all()


def _read_rule_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "envelopes").select(*RULE_COLUMNS)


def _run_ordered_replay(
    log_df: DataFrame, start_job: StartJob, output: str | None
) -> str:
    """Replay a log through a job in arrival order and return the output path."""
    output = output or get_scratch_path(log_df.sparkSession, "stream")
    checkpoint = get_scratch_path(log_df.sparkSession, "checkpoint")
    with Replay(log_df) as replay:
        replay.play(lambda stream: start_job(stream, output, checkpoint))
    return output


def _run_file_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_job: StartJob,
    output: str | None,
) -> str:
    """Stream a table's files unsorted to an order-independent job and return the output path."""
    output = output or get_scratch_path(spark, "stream")
    batch_bytes = str(MAX_BYTES_PER_PARTITION * shuffle_width(spark))
    stream = stream_files(
        spark, table_path(data_dir, table), table, maxBytesPerTrigger=batch_bytes
    )
    with scoped_state_partitions(spark, read_table(spark, data_dir, table).count()):
        query = start_job(stream, output, get_scratch_path(spark, "checkpoint"))
    query.awaitTermination()
    return output
