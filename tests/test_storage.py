"""Tests for loading the target table and building the tables derived from it."""

import pytest
from pyspark.sql.functions import lit

from fleetsieve import Policy
from fleetsieve.jobs.backfill import reprocess_log
from fleetsieve.jobs.compaction import compact, verify_copy
from fleetsieve.plans import storage, whole_job
from fleetsieve.schemas import STORED_COLUMNS
from fleetsieve.sinks import event_store, id_index
from fleetsieve.sinks.event_store import EventStore
from fleetsieve.sinks.job_outputs import JobOutputs
from fleetsieve.sinks.versioned import VersionedTable
from fleetsieve.sources.tables import read_table, table_path
from tests import one_by_one
from tests.made_up import T0, envelope, stored
from tests.one_by_one import filter_by_status
from tests.support import (
    InputTables,
    assert_rows_equal,
    collect_dicts,
    frame,
    group_rows,
)


@pytest.mark.parametrize("row_count", [None, 3])
def test_insert_keeps_first_write_per_event_id(spark, tmp_path, row_count):
    store = EventStore(spark, str(tmp_path))
    store.import_rows(
        frame(spark, "stored_events", [stored("old", 0, vehicle_id="kept")])
    )
    incoming = [
        envelope(1, 9, "new", "second"),
        envelope(2, 5, "new", "first"),
        envelope(3, 1, "old"),
    ]
    for _ in range(2):
        store.insert(frame(spark, "envelopes", incoming), "batch", row_count)
    stored_df = store.read().select("event_id", "vehicle_id", "event_time")
    assert_rows_equal(stored_df, [("old", "kept", T0), ("new", "first", T0 + 5)])


@pytest.fixture
def offer(spark, tmp_path, monkeypatch):
    """Return a function that inserts IDs into a 2,000-row store indexed on every second load."""
    monkeypatch.setattr(event_store, "MAX_UNINDEXED_VERSIONS", 1)
    monkeypatch.setattr(id_index, "BUCKET_IDS", 100)
    history = [stored(f"old-{i}", 0, vehicle_id="kept") for i in range(2_000)]
    EventStore(spark, str(tmp_path)).import_rows(frame(spark, "stored_events", history))

    def insert_ids(*event_ids):
        store = EventStore(spark, str(tmp_path))
        rows = [envelope(i, 0, event_id) for i, event_id in enumerate(event_ids)]
        store.insert(frame(spark, "envelopes", rows), "stream", len(rows))
        return store

    return insert_ids


def test_small_batch_scans_few_ids_and_still_skips_existing_ids(spark, offer, tmp_path):
    for i in range(7):
        store = offer(f"new-{i}", f"new-{i // 2}", f"old-{i}")
    assert store.read().count() == 2_007 and store.repeated_ids() == 0
    assert len(list(tmp_path.glob("_id_index/[0-9]*"))) == 2

    batch_df = spark.createDataFrame(
        [("old-1999",), *((str(n),) for n in range(30))], ["event_id"]
    )
    candidate_ids = {
        row.event_id for row in store.possible_conflicts(batch_df).collect()
    }
    assert "old-1999" in candidate_ids and len(candidate_ids) < 400


def test_crash_between_data_and_index_writes_creates_no_duplicates(offer, monkeypatch):
    def raise_os_error(*args):
        raise OSError("made-up failure")

    offer("a")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("fleetsieve.filesystem.OwnFolder.move_to", raise_os_error)
        offer("a", "b")
    store = offer("a", "b", "old-0")
    assert store.read().count() == 2_002 and store.repeated_ids() == 0


def test_merge_considers_all_usable_envelopes_and_is_idempotent(
    spark, tables, tmp_path
):
    usable = filter_by_status(tables.judged_envelopes, "OK", "LATE", "DUP")
    expected = one_by_one.store(tables.rows("stored_events"), usable).values()
    for _ in range(2):
        assert_rows_equal(
            storage.store_insert_if_absent(spark, tables.path, str(tmp_path)), expected
        )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).select("envelope_id")
    assert_rows_equal(rejected_df, filter_by_status(tables.judged_envelopes, "DLQ"))


def test_backfill_job(spark, tables, tmp_path):
    classified = tables.judged_deliveries
    history = tables.rows("stored_events")
    expected = one_by_one.store(history, filter_by_status(classified, "OK"))
    result_df = whole_job.telemetry_backfill_job(spark, tables.path, str(tmp_path))
    assert_rows_equal(result_df, expected.values())
    outputs = JobOutputs(spark, str(tmp_path))
    assert_rows_equal(outputs.outcomes(), one_by_one.outcomes(classified, history))
    assert outputs.metrics.totals() == one_by_one.totals(classified)


def test_backfill_creates_no_duplicates_after_failed_run_on_partial_log(
    spark, awkward, tmp_path, monkeypatch
):
    def raise_os_error(*args):
        raise OSError("made-up failure")

    classified = awkward.judged_deliveries
    output_path = str(tmp_path / "out")
    partial_tables = InputTables.write(
        tmp_path / "shorter", deliveries=classified[:700]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(EventStore, "insert", raise_os_error)
        reprocess_log(spark, table_path(partial_tables.path, "deliveries"), output_path)
    for _ in range(2):
        outputs = reprocess_log(
            spark, table_path(awkward.path, "deliveries"), output_path
        )
    assert_rows_equal(outputs.outcomes(), one_by_one.outcomes(classified))
    assert outputs.events.repeated_ids() == 0
    stricter_policy = Policy(grace_ms=1)
    with pytest.raises(ValueError, match="another policy"):
        reprocess_log(
            spark,
            table_path(awkward.path, "deliveries"),
            output_path,
            policy=stricter_policy,
        )


def test_late_backfill_is_idempotent(spark, awkward, tmp_path):
    store = EventStore(spark, str(tmp_path))
    storage.late_event_backfill(spark, awkward.path, str(tmp_path))
    storage.late_event_backfill(spark, awkward.path, str(tmp_path))
    classified = awkward.judged_envelopes
    incoming = filter_by_status(classified, "OK") + filter_by_status(classified, "LATE")
    expected = one_by_one.store(awkward.rows("stored_events"), incoming).values()
    assert_rows_equal(store.read_marking_new(), expected)
    backfilled_df = store.read().filter("load = 'late_backfill'").select("envelope_id")
    assert_rows_equal(
        backfilled_df, [row for row in expected if row.get("status") == "LATE"]
    )


def test_latest_state_upsert_is_idempotent(spark, tables, tmp_path):
    accepted = filter_by_status(tables.judged_envelopes, "OK")
    target_rows = one_by_one.store(tables.rows("stored_events"), accepted).values()
    expected = []
    for rows in group_rows(
        target_rows, lambda row: (row["vehicle_id"], row["event_type"])
    ).values():
        latest = max(rows, key=lambda row: (row["event_time"], row["event_id"]))
        expected.append(latest | {"origin": "feed" if latest["is_new"] else "stored"})
    for _ in range(2):
        assert_rows_equal(
            storage.vehicle_latest_state(spark, tables.path, str(tmp_path)), expected
        )


def test_compaction_replaces_previous_output(spark, awkward, tmp_path):
    events_df = read_table(spark, awkward.path, "stored_events").repartition(20)
    compact(events_df.limit(5), str(tmp_path))
    compacted_df = compact(events_df, str(tmp_path))
    assert_rows_equal(
        compacted_df.select(*STORED_COLUMNS), awkward.rows("stored_events")
    )
    assert spark.read.parquet(str(tmp_path)).count() == compacted_df.count()
    assert (
        len(compacted_df.inputFiles())
        == compacted_df.select("event_day").distinct().count()
    )


def test_verify_copy_detects_missing_modified_and_duplicate_rows(spark):
    events_df = frame(spark, "stored_events", [stored(str(n), n) for n in range(3)])
    incomplete_df = events_df.filter("event_id != '0'")
    modified_df = events_df.withColumn("payload_json", lit("null"))
    for corrupted_df in (
        incomplete_df,
        modified_df,
        incomplete_df.union(events_df.filter("event_id = '1'")),
    ):
        with pytest.raises(RuntimeError):
            verify_copy(events_df, corrupted_df)


def test_publishing_a_version_is_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read_all().isEmpty() and table.latest().isEmpty()
    with pytest.raises(ZeroDivisionError):
        table.publish(spark.range(9), 0, check=lambda written_df: 1 / 0)
    assert not list(tmp_path.rglob("*.parquet"))
    table.publish(spark.range(2), 0)
    table.publish(spark.range(5), 0)
    table.publish(spark.range(7, 8))
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(0, 0), (1, 0), (7, 1)])


def test_snapshot_cleanup_removes_only_versions_from_current_run(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "version=0"))
    for row_count in range(2, 6):
        table = VersionedTable(spark, str(tmp_path))
        table.publish_snapshot(spark.range(row_count))
    assert table.versions() == [0, 3, 4]
    assert len(collect_dicts(table.latest())) == 5


def test_replace_archives_old_versions_and_preserves_unmanaged_files(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "version=0"))
    for row_count in 2, 3:
        VersionedTable(spark, str(tmp_path)).replace(spark.range(row_count))
    assert VersionedTable(spark, str(tmp_path)).versions() == [0, 2]
    assert spark.read.parquet(str(tmp_path / "_superseded" / "version-1")).count() == 2
