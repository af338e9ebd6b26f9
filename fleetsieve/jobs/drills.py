"""Fault injection, crash recovery and load drills for the telemetry job."""

import time
from functools import partial
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from fleetsieve.functions.rules import has_status
from fleetsieve.operators.classify import classify_deliveries
from fleetsieve.operators.counters import count_statuses
from fleetsieve.operators.faults import (
    DEFAULT_FAULT_CONFIG,
    FaultMix,
    serialize_messages,
    degrade,
)
from fleetsieve.policy import DLQ, DUP, OK
from fleetsieve.session import create_literal_df, run_concurrently
from fleetsieve.sinks.job_outputs import JobOutputs
from fleetsieve.sources.replay import Replay
from fleetsieve.streaming.telemetry_job import TelemetryJob
from fleetsieve.workspace import get_scratch_path, stage, write_table

_DRILL_PARTITIONS = 4


class PlannedCrash(Exception):
    """Raised to simulate a crash between a write and its checkpoint."""


def run_fault_drill(
    stored_events: DataFrame, output: str, config: FaultMix = DEFAULT_FAULT_CONFIG
) -> DataFrame:
    """Inject faults into stored events, classify the raw messages, and join faults to statuses.

    Writes `deliveries`, `verdicts` and `counts` under `output`, and returns the verdicts.
    """
    sent = stage(
        degrade(stored_events, config).withColumnRenamed("send_ms", "arrival_ms"),
        "sent",
    )
    messages = serialize_messages(sent).selectExpr(
        "message_no AS delivery_id",
        f"pmod(hash(msg_key), {_DRILL_PARTITIONS}) AS source_partition",
        "arrival_ms",
        "msg_key",
        "msg_value",
    )
    statuses = classify_deliveries(write_table(messages, f"{output}/deliveries"))
    labelled = sent.select(
        "message_no",
        "arrival_ms",
        "event_id",
        "vehicle_id",
        "event_type",
        "event_time",
        "fault",
    ).join(statuses.selectExpr("envelope_id AS message_no", "status"), "message_no")
    verdicts = write_table(labelled, f"{output}/verdicts")
    counts = verdicts.groupBy("fault", "status").agg(count("*").alias("messages"))
    counts.write.parquet(f"{output}/counts")
    return verdicts


def stream_log(
    deliveries: DataFrame, output: str, min_batches: int = 1, **job_kwargs: Any
) -> JobOutputs:
    """Replay a log in arrival order as bounded micro-batches, restarting the job after each.

    Args:
        job_kwargs: Keyword arguments passed to `TelemetryJob`.
    """
    with Replay(deliveries, min_stretches=min_batches) as replay:
        job = _build_replay_job(replay, deliveries, output, **job_kwargs)
        for _ in replay:
            job.catch_up()
    return job.outputs


def run_crash_drill(
    deliveries: DataFrame, stored_events: DataFrame, output: str, **job_kwargs: Any
) -> JobOutputs:
    """Stream a log into a prepopulated target, crashing once between a write and its checkpoint.

    The crash occurs in the second of at least three batches. On restart, the job must restore the
    first batch's state, replay the second idempotently, and continue.

    Args:
        job_kwargs: Keyword arguments passed to `TelemetryJob`.
    """
    written_batches = []

    def crash_once(batch_id: int) -> None:
        written_batches.append(batch_id)
        if written_batches == [0, 1]:
            raise PlannedCrash(f"stopping before batch {batch_id} is checkpointed")

    with Replay(deliveries, min_stretches=3) as replay:
        job = _build_replay_job(
            replay, deliveries, output, after_write=crash_once, **job_kwargs
        )
        job.import_rows(stored_events)
        for _ in replay:
            try:
                job.catch_up()
            except StreamingQueryException as exc:
                if PlannedCrash.__name__ not in str(exc):
                    raise
    if written_batches[:3] != [0, 1, 1]:
        raise RuntimeError(
            f"the second batch was not repeated: the job wrote {written_batches}"
        )
    if not job.database_only and (
        duplicate_id_count := job.outputs.events.repeated_ids()
    ):
        raise RuntimeError(f"{duplicate_id_count} event IDs are stored more than once")
    return job.outputs


def run_validation(deliveries: DataFrame, output: str) -> DataFrame:
    """Stream a log with a restart at its midpoint, and reconcile the outputs with a batch run.

    Returns seven checks of storage, duplicates, dead letters, counters and recovery.
    """
    spark = deliveries.sparkSession
    first_ms, last_ms = deliveries.agg(F.min("arrival_ms"), F.max("arrival_ms")).first()
    restart_ms = ((first_ms or 0) + (last_ms or 0)) // 2
    expected, observed = run_concurrently(
        spark,
        partial(_expected_figures, deliveries, restart_ms),
        partial(_observed_figures, deliveries, restart_ms, output),
    )
    checks = [
        {"check_name": name, "expected": value, "observed": observed[name]}
        for name, value in expected.items()
    ]
    report = create_literal_df(
        spark, checks, "check_name string, expected bigint, observed bigint"
    )
    return report.selectExpr("*", "expected = observed AS passed")


def run_benchmark(
    deliveries: DataFrame, output: str, min_batches: int = 3
) -> DataFrame:
    """Stream a log, restarting before each batch, and time every batch.

    Returns the throughput in messages per second, the target write duration, and the latency from
    job start until the batch's events were stored.
    """
    runs = []
    with Replay(deliveries, min_stretches=min_batches) as replay:
        job = _build_replay_job(replay, deliveries, output)
        for batch_id in replay:
            started_ms = int(time.time() * 1000)
            job.catch_up()
            elapsed_ms = int(time.time() * 1000) - started_ms
            runs.append(
                {
                    "batch_id": batch_id,
                    "started_ms": started_ms,
                    "elapsed_ms": elapsed_ms,
                }
            )
    run_timings = create_literal_df(
        job.spark, runs, "batch_id bigint, started_ms bigint, elapsed_ms bigint"
    )
    return run_timings.join(job.outputs.timings.read_all(), "batch_id").selectExpr(
        "batch_id",
        "batch_id > 0 AS after_restart",
        "messages",
        "elapsed_ms",
        "try_divide(messages * 1000, elapsed_ms) AS messages_per_second",
        "store_write_ms",
        "stored_at_ms - started_ms AS new_data_after_ms",
    )


def _build_replay_job(
    replay: Replay, deliveries: DataFrame, output: str, **job_kwargs: Any
) -> TelemetryJob:
    spark = deliveries.sparkSession
    return TelemetryJob(
        spark, replay.path, output, get_scratch_path(spark, "checkpoint"), **job_kwargs
    )


def _expected_figures(deliveries: DataFrame, restart_ms: int) -> dict[str, int]:
    classified = classify_deliveries(deliveries).select(
        "event_id", "arrival_ms", "status"
    )
    classified = stage(classified, "expected")
    duplicate_count, dlq_count = classified.agg(
        *count_statuses({"duplicates": DUP, "dead": DLQ})
    ).first()
    stored_count, stored_after_restart = (
        classified.filter(has_status(OK))
        .groupBy("event_id")
        .agg(F.min("arrival_ms").alias("first_ms"))
        .agg(count("*"), count_if(col("first_ms") > restart_ms))
        .first()
    )
    return {
        "stored_rows": stored_count,
        "duplicates_suppressed": duplicate_count,
        "duplicate_counter": duplicate_count,
        "dead_letters": dlq_count,
        "dlq_counter": dlq_count,
        "stored_after_restart": stored_after_restart,
        "repeated_ids": 0,
    }


def _observed_figures(
    deliveries: DataFrame, restart_ms: int, output: str
) -> dict[str, int]:
    with Replay(deliveries, min_stretches=1, also_cut_at=[restart_ms]) as replay:
        job = _build_replay_job(replay, deliveries, output)
        outputs, row_counts = job.outputs, []
        for _ in replay:
            job.catch_up()
            row_counts.append(outputs.events.read().count())
    totals = outputs.metrics.totals()
    return {
        "stored_rows": row_counts[-1],
        "duplicates_suppressed": outputs.duplicates.read_all().count(),
        "duplicate_counter": totals["events_duplicate"],
        "dead_letters": outputs.dead_letters.read_all().filter("letter != ''").count(),
        "dlq_counter": totals["events_dlq"],
        "stored_after_restart": row_counts[-1]
        - row_counts[replay.cuts.index(restart_ms)],
        "repeated_ids": outputs.events.repeated_ids(),
    }
