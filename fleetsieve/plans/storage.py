"""Plans for loading, auditing and maintaining the target table."""

from pyspark.sql import DataFrame, SparkSession

from fleetsieve.functions.rules import has_status
from fleetsieve.jobs import backfill, compaction, summaries
from fleetsieve.jobs.latest_state import LatestReadings
from fleetsieve.operators.classify import classify
from fleetsieve.policy import OK
from fleetsieve.reports import loads
from fleetsieve.sinks.database import (
    Database,
    insert_new_events,
    read_events,
    create_temp_database,
)
from fleetsieve.sinks.event_store import EventStore
from fleetsieve.sources.tables import read_table
from fleetsieve.workspace import get_scratch_path


def store_insert_if_absent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all usable envelopes into a copy of the target table and return the copy.

    Runs only the sink, without classification: the first write of an event ID wins, and `is_new`
    flags the inserted rows. Unusable envelopes are quarantined, and the load is idempotent.
    """
    output = output or get_scratch_path(spark, "store")
    store = _copy_target_table(spark, data_dir, f"{output}/events")
    backfill.merge_envelopes(
        read_table(spark, data_dir, "envelopes"), store, f"{output}/rejected"
    )
    return store.read_marking_new()


def store_database_batched(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the accepted envelopes into a database table and return its contents.

    Inserts run in small batches with retries and skip existing IDs, so the load is idempotent. The
    default is an embedded, file-based database for testing; pass `database` to use an external one.
    """
    database = database or create_temp_database(spark)
    accepted = classify(read_table(spark, data_dir, "envelopes")).filter(has_status(OK))
    insert_new_events(accepted, database)
    return read_events(spark, database)


def late_event_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill late events into a copy of the target and return the affected hours per vehicle.

    Late events are inserted after the accepted ones, and only if their ID does not exist yet. Each
    row identifies an hour whose aggregates must be recomputed.
    """
    store = _copy_target_table(
        spark, data_dir, output or get_scratch_path(spark, "store")
    )
    backfill.load_with_late_events(read_table(spark, data_dir, "envelopes"), store)
    return backfill.get_backfilled_hours(store)


def stored_row_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target table's row count per minute as the feed is loaded.

    `offered` counts the accepted events and `new_rows` those inserted without a key conflict. The
    growth between two times is the difference of their `total_rows`.
    """
    return loads.growth_by_minute(
        read_table(spark, data_dir, "envelopes"),
        read_table(spark, data_dir, "stored_events"),
    )


def accepted_not_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted events that are skipped because of a key conflict in the target table.

    These explain why the processed counter exceeds the number of inserted rows. The `reason` is
    `already_stored`, `other_vehicle`, or `expired_repeat` for a duplicate that arrived after its
    deduplication TTL expired.
    """
    return loads.find_key_conflicts(
        read_table(spark, data_dir, "envelopes"),
        read_table(spark, data_dir, "stored_events"),
    )


def vehicle_latest_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest reading per vehicle and event type.

    The state is initialised from the target table and then upserted from the feed; `origin` records
    each reading's source. An older reading never overwrites a newer one.
    """
    stored_events = read_table(spark, data_dir, "stored_events")
    state = LatestReadings(spark, output or get_scratch_path(spark, "latest"))
    state.upsert_stored(stored_events)
    state.upsert_feed(read_table(spark, data_dir, "envelopes"), stored_events)
    return state.read()


def store_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the target table by event date, verify the copy and summarise it per day and type.

    Micro-batches leave many small files; the compacted copy has only a few per UTC date. Events
    without a valid date are assigned to the day `invalid`.
    """
    stored_events = read_table(spark, data_dir, "stored_events")
    compacted = compaction.compact(
        stored_events, output or get_scratch_path(spark, "compacted")
    )
    return compaction.summarise_days(compacted)


def approx_stored_id_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag incoming IDs that may already be stored, using a Bloom filter of the target table.

    Returns one row per distinct ID. `maybe_stored` has no false negatives and few false positives,
    so only the flagged rows need an exact lookup.
    """
    stored_events = read_table(spark, data_dir, "stored_events")
    id_filter = summaries.write_id_filter(
        stored_events, output or get_scratch_path(spark, "id-filter")
    )
    return summaries.probe_id_filter(
        read_table(spark, data_dir, "envelopes"), id_filter
    )


def _copy_target_table(spark: SparkSession, data_dir: str, path: str) -> EventStore:
    store = EventStore(spark, path)
    store.import_rows(read_table(spark, data_dir, "stored_events"))
    return store
