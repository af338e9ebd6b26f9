"""Batch loads into the event store."""

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from fleetsieve.filesystem import Folder
from fleetsieve.functions.clock import event_hour
from fleetsieve.functions.rules import has_status, is_usable
from fleetsieve.operators.classify import classify
from fleetsieve.operators.counters import JOB_COUNTERS, count_statuses
from fleetsieve.operators.decode import decode
from fleetsieve.operators.projection import repartition_if_small
from fleetsieve.policy import DEFAULT_POLICY, LATE, OK, Policy
from fleetsieve.session import run_concurrently, get_schema_ddl
from fleetsieve.sinks.database import Database, insert_new_events
from fleetsieve.sinks.dead_letters import clear_unused_raw_values
from fleetsieve.sinks.event_store import EventStore
from fleetsieve.sinks.job_outputs import JobOutputs
from fleetsieve.sinks.versioned import VersionedTable
from fleetsieve.sources.tables import read_parquet_with_schema
from fleetsieve.workspace import stage, temporary_stages

BATCH_LOAD = "batch"
LATE_BACKFILL = "late_backfill"


def reprocess_log(
    spark: SparkSession,
    source: str,
    output: str,
    existing: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    database: Database | None = None,
) -> JobOutputs:
    """Run the telemetry job over a retained raw log in one batch.

    Writes are idempotent: only missing messages are appended to each output, so the job can be
    rerun after a failure or after the log has grown. A rerun with a different policy is rejected,
    since it would give some messages conflicting statuses.

    Args:
        existing: A table of stored events to copy into the target first.
        database: Also load accepted events into this relational table.
    """
    if not Folder(spark, output).claim("policy", "_".join(map(str, astuple(policy)))):
        raise ValueError(
            f"{output} was written under another policy; choose a new folder"
        )
    outputs = JobOutputs(spark, output)
    decoded = clear_unused_raw_values(
        decode(
            repartition_if_small(read_parquet_with_schema(spark, source, "deliveries"))
        )
    )

    def write_events(accepted: DataFrame) -> None:
        if existing:
            outputs.events.import_rows(
                read_parquet_with_schema(spark, existing, "stored_events")
            )
        outputs.events.insert(accepted, BATCH_LOAD)
        if database:
            insert_new_events(accepted, database)

    with temporary_stages():
        classified = stage(classify(stage(decoded, "decoded"), policy), "classified")
        counters, *_ = run_concurrently(
            spark,
            classified.agg(*count_statuses(JOB_COUNTERS)).first,
            partial(write_events, classified.filter(has_status(OK))),
            *[
                partial(_append_new, *route)
                for route in outputs.route(classified).items()
            ],
        )
    outputs.metrics.write(counters.asDict())
    return outputs


def merge_envelopes(envelopes: DataFrame, store: EventStore, rejects_path: str) -> None:
    """Merge valid envelopes into the store, even if late or duplicate, and quarantine the rest."""
    spark = envelopes.sparkSession
    rejects_table = VersionedTable(spark, rejects_path, get_schema_ddl(envelopes))
    run_concurrently(
        spark,
        partial(store.insert, envelopes.filter(is_usable()), BATCH_LOAD),
        partial(_append_new, rejects_table, envelopes.filter(~is_usable())),
    )


def load_with_late_events(
    envelopes: DataFrame, store: EventStore, policy: Policy = DEFAULT_POLICY
) -> None:
    """Load the accepted envelopes, then backfill missing events from the late ones."""
    with temporary_stages():
        classified = stage(
            classify(envelopes, policy).filter(has_status(OK, LATE)), "judged"
        )
        store.insert(classified.filter(has_status(OK)), BATCH_LOAD)
        late_events = classified.filter(has_status(LATE))
        store.insert(late_events, LATE_BACKFILL, late_events.count())


def get_backfilled_hours(store: EventStore) -> DataFrame:
    """Return the (vehicle, hour) groups whose aggregates are stale after a late-event backfill."""
    is_backfilled = col("load") == LATE_BACKFILL
    return (
        store.read()
        .groupBy("vehicle_id", event_hour())
        .agg(
            count_if(~is_backfilled).alias("rows_before"),
            count_if(is_backfilled).alias("rows_added"),
            count("*").alias("rows_after"),
        )
        .filter("rows_added > 0")
    )


def _append_new(table: VersionedTable, rows: DataFrame) -> None:
    table.publish(rows.join(table.read_all(), "envelope_id", "left_anti"))
