"""Plans that run the telemetry job end to end on a recorded log."""

from pyspark.sql import DataFrame, SparkSession

from fleetsieve.jobs import drills
from fleetsieve.jobs.backfill import reprocess_log
from fleetsieve.schemas import STORED_COLUMNS
from fleetsieve.sinks.database import Database, read_events, create_temp_database
from fleetsieve.sinks.job_outputs import JobOutputs
from fleetsieve.sources.replay import Replay
from fleetsieve.sources.tables import read_table, table_path
from fleetsieve.streaming.telemetry_job import TelemetryJob
from fleetsieve.workspace import get_scratch_path


def telemetry_stream_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the raw log through the full pipeline and return the target table.

    The log is replayed in arrival order, in bounded micro-batches with a checkpoint after each.
    """
    deliveries = read_table(spark, data_dir, "deliveries")
    outputs = drills.stream_log(
        deliveries, output or get_scratch_path(spark, "telemetry")
    )
    return outputs.events.read().select(*STORED_COLUMNS)


def lagging_partition_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the job with a partition-aware watermark and return every message's outcome.

    Events from a lagging but active partition are marked late only if they are late within that
    partition. Each row includes the watermark applied to it. The job is restarted midway.
    """
    deliveries = read_table(spark, data_dir, "deliveries")
    output = output or get_scratch_path(spark, "telemetry")
    outputs = drills.stream_log(deliveries, output, min_batches=2, by_partition=True)
    return outputs.outcomes().withColumnRenamed("envelope_id", "delivery_id")


def telemetry_database_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Stream the raw log directly into a pre-populated database table and return that table.

    The database is the only target. The job crashes once after an uncheckpointed write, and the
    replayed write inserts no rows. The default is an embedded database for testing.
    """
    database = database or create_temp_database(spark)
    drills.run_crash_drill(
        read_table(spark, data_dir, "deliveries"),
        read_table(spark, data_dir, "stored_events"),
        output or get_scratch_path(spark, "telemetry"),
        database=database,
        database_only=True,
    )
    return read_events(spark, database)


def telemetry_stream_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Crash and resume the job on a pre-populated target and return every message's outcome.

    The crash occurs between a write and its checkpoint, so that batch is replayed. The outcomes
    are read back from the outputs and match those of an uninterrupted run.
    """
    outputs = drills.run_crash_drill(
        read_table(spark, data_dir, "deliveries"),
        read_table(spark, data_dir, "stored_events"),
        output or get_scratch_path(spark, "telemetry"),
    )
    return _read_outcomes(outputs)


def telemetry_backfill_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reprocess the raw log in one batch into a copy of the target table and return the copy.

    `is_new` flags the inserted rows; existing rows are never updated. Late events, duplicates, dead
    letters and counters are written alongside the table. Reruns are idempotent.
    """
    outputs = reprocess_log(
        spark,
        table_path(data_dir, "deliveries"),
        output or get_scratch_path(spark, "telemetry"),
        existing=table_path(data_dir, "stored_events"),
    )
    return outputs.events.read_marking_new()


def live_wall_clock_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the live job on the raw log using wall-clock time and return every message's outcome.

    The job would run indefinitely, so it is stopped once the log has been consumed.
    """
    output = output or get_scratch_path(spark, "live")
    checkpoint = get_scratch_path(spark, "checkpoint")
    with Replay(read_table(spark, data_dir, "deliveries")) as replay:
        job = TelemetryJob(spark, replay.path, output, checkpoint, wall_clock=True)
        query = job.start_live(interval_s=0.1)
        try:
            for _ in replay:
                query.processAllAvailable()
        finally:
            query.stop()
    return _read_outcomes(job.outputs)


def validation_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run seven end-to-end checks of storage, duplicates, dead letters, counters and recovery.

    The job streams the log and is restarted midway. Each check compares the streaming outputs with
    the expected values from a batch run over the same log.
    """
    deliveries = read_table(spark, data_dir, "deliveries")
    return drills.run_validation(
        deliveries, output or get_scratch_path(spark, "validation")
    )


def throughput_benchmark(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure messages per second, write time and restart recovery time per micro-batch.

    These are wall-clock measurements of the full pipeline, so they vary between runs.
    """
    deliveries = read_table(spark, data_dir, "deliveries")
    return drills.run_benchmark(
        deliveries, output or get_scratch_path(spark, "benchmark")
    )


def _read_outcomes(outputs: JobOutputs) -> DataFrame:
    return outputs.outcomes().selectExpr(
        "envelope_id AS delivery_id", "status", "event_id", "vehicle_id", "inserted"
    )
