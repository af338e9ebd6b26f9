"""Tests for the relational database sink, using SQLite files."""

import shutil
import sqlite3
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import replace
from itertools import pairwise
from types import SimpleNamespace

import pytest

from fleetsieve.plans import storage
from fleetsieve.session import session_setting
from fleetsieve.sinks.database import (
    BatchWriter,
    Database,
    insert_new_events,
    read_events,
)
from tests import one_by_one
from tests.made_up import envelope
from tests.support import assert_rows_equal, frame


def make_flaky_database(path, failures):
    """Return a database and a list that records the batch size of each commit attempt.

    Each flag in `failures` determines whether the corresponding commit fails.
    """
    attempts, failures = [], iter(failures)

    class FlakyConnection(sqlite3.Connection):
        committed = 0

        def commit(self):
            attempts.append(self.total_changes - self.committed)
            if next(failures, False):
                raise sqlite3.OperationalError("made-up failure")
            self.committed = self.total_changes
            super().commit()

    database = Database(
        "sqlite3", {"database": path, "factory": FlakyConnection}, retry_pause_s=0
    )
    query(path, database.create_statement())
    return database, attempts


def with_connection_factory(factory, database):
    return replace(database, connect_args={**database.connect_args, "factory": factory})


def query(path, statement):
    with closing(sqlite3.connect(path)) as connection:
        return connection.execute(statement).fetchall()


def make_event_rows(count):
    return [(str(i), "v1", 1, 1, "SPEED", "{}") for i in range(count)]


@pytest.fixture
def turns(monkeypatch):
    """Record each time a writer acquires or releases the write lock."""
    lock_events, write_turn = [], Database.write_turn

    @contextmanager
    def spy_write_turn(database):
        with write_turn(database):
            lock_events.append("take")
            try:
                yield
            finally:
                lock_events.append("leave")

    monkeypatch.setattr(Database, "write_turn", spy_write_turn)
    return lock_events


def test_accepted_events_are_written_to_table(spark, tables):
    expected = one_by_one.store(
        [], one_by_one.filter_by_status(tables.judged_envelopes, "OK")
    )
    assert_rows_equal(
        storage.store_database_batched(spark, tables.path), expected.values()
    )


def test_second_load_skips_existing_ids(spark, tmp_path):
    database = Database.embedded(str(tmp_path / "events.db"), max_connections=3)
    insert_new_events(
        frame(spark, "envelopes", [envelope(1, 1, "a", "first")]), database
    )
    second_load = [
        envelope(2, 0, "a", "second"),
        envelope(3, 0, "a ", "padded"),
        envelope(4, 0, "A"),
    ]
    insert_new_events(frame(spark, "envelopes", second_load), database)
    stored_df = read_events(spark, database).select("event_id", "vehicle_id")
    assert_rows_equal(stored_df, [("a", "first"), ("a ", "padded"), ("A", "v1")])

    columns = query(tmp_path / "events.db", "PRAGMA table_info(telemetry_events)")
    assert all(not_null for _, _, _, not_null, _, _ in columns)
    assert [name for _, name, *_, is_key in columns if is_key] == ["event_id"]


def test_batches_contain_contiguous_ids(spark, tmp_path):
    database = Database.embedded(str(tmp_path / "events.db"), max_connections=3)
    unsorted_rows = [envelope(i, i, f"{i * 761 % 2000:04}") for i in range(2000)]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        insert_new_events(frame(spark, "envelopes", unsorted_rows), database)
    rows = query(
        tmp_path / "events.db", "SELECT event_id FROM telemetry_events ORDER BY rowid"
    )
    written_ids = [int(event_id) for (event_id,) in rows]
    assert sorted(written_ids) == list(range(2000))
    gap_count = sum(
        next_id != prev_id + 1 for prev_id, next_id in pairwise(written_ids)
    )
    assert gap_count < 2 * len(written_ids) / database.batch_size


def test_wal_size_is_bounded_under_concurrent_writes(tmp_path):
    database = Database.embedded(str(tmp_path / "events.db"))
    statements = [*database.session_statements, "PRAGMA wal_autocheckpoint = 100"]
    database, rows = replace(database, session_statements=statements), make_event_rows(
        60_000
    )

    def write_partition(partition_id):
        with closing(BatchWriter(database)) as writer:
            writer.write(rows[partition_id::6])

    # The WAL file only exists while a connection is open.
    with closing(database.connect()) as connection, ThreadPoolExecutor(6) as pool:
        connection.execute(database.create_statement())
        list(pool.map(write_partition, range(6)))
        wal_bytes = (tmp_path / "events.db-wal").stat().st_size
    [(page_bytes,)] = query(tmp_path / "events.db", "PRAGMA page_size")
    assert wal_bytes < 150 * page_bytes
    assert query(tmp_path / "events.db", "SELECT count(*) FROM telemetry_events") == [
        (60_000,)
    ]


def test_writes_fifty_row_batches_with_three_retries(tmp_path):
    database, attempts = make_flaky_database(
        tmp_path / "events.db", [False, True, True, True]
    )
    with closing(BatchWriter(database)) as writer:
        writer.write(make_event_rows(120))
    assert attempts == [50, 50, 50, 50, 50, 20]
    assert query(tmp_path / "events.db", "SELECT count(*) FROM telemetry_events") == [
        (120,)
    ]


def test_write_raises_when_retries_are_exhausted(tmp_path):
    database, attempts = make_flaky_database(tmp_path / "events.db", [True] * 4)
    with pytest.raises(sqlite3.OperationalError):
        BatchWriter(database).write(make_event_rows(1))
    assert attempts == [1, 1, 1, 1]


@pytest.mark.parametrize("flush_interval_s, taken", [(3600, 1), (0, 3)])
def test_write_lock_is_held_until_flush_interval_elapses(
    tmp_path, turns, flush_interval_s, taken
):
    database, attempts = make_flaky_database(tmp_path / "events.db", [])
    with closing(
        BatchWriter(replace(database, flush_interval_s=flush_interval_s))
    ) as writer:
        writer.write(make_event_rows(120))
    assert attempts == [50, 50, 20]
    assert turns == ["take", "leave"] * taken


def test_retries_reset_per_batch_and_release_lock_during_backoff(
    tmp_path, turns, monkeypatch
):
    database, attempts = make_flaky_database(
        tmp_path / "events.db", [True, True, True, False] * 2
    )
    fake_time = SimpleNamespace(monotonic=lambda: 0, sleep=turns.append)
    monkeypatch.setattr("fleetsieve.sinks.database.time", fake_time)
    with closing(BatchWriter(replace(database, retry_pause_s=1))) as writer:
        writer.write(make_event_rows(70))
    assert attempts == [50] * 4 + [20] * 4
    retry_steps = [
        step for backoff_s in (1, 2, 3) for step in ("take", "leave", backoff_s)
    ]
    assert turns == [*retry_steps, *retry_steps, "take", "leave"]
    assert query(tmp_path / "events.db", "SELECT count(*) FROM telemetry_events") == [
        (70,)
    ]


@pytest.mark.parametrize(
    "batch_size, sizes", [(50, [50] * 4 + [10]), (200, [166, 34, 10])]
)
def test_batch_uses_fewest_inserts_within_parameter_limit(tmp_path, batch_size, sizes):
    statements = []

    class TracedConnection(sqlite3.Connection):
        def cursor(self):
            self.set_trace_callback(statements.append)
            self.setlimit(sqlite3.SQLITE_LIMIT_VARIABLE_NUMBER, 999)
            return super().cursor()

    database = Database.embedded(str(tmp_path / "events.db"), batch_size=batch_size)
    query(tmp_path / "events.db", database.create_statement())
    with closing(
        BatchWriter(with_connection_factory(TracedConnection, database))
    ) as writer:
        writer.write(make_event_rows(210))
    assert [
        sql.count("SPEED") for sql in statements if sql.startswith("INSERT")
    ] == sizes
    assert query(
        tmp_path / "events.db", "SELECT * FROM telemetry_events"
    ) == make_event_rows(210)


def test_multi_node_writes_use_wal_without_shared_memory(tmp_path):
    path, files_at_commit = tmp_path / "events.db", []

    class SpyConnection(sqlite3.Connection):
        def commit(self):
            files_at_commit.append({file.name for file in tmp_path.glob("events.db-*")})
            super().commit()

    database = Database.embedded(str(path), one_machine=False)
    query(path, database.create_statement())
    with closing(
        BatchWriter(with_connection_factory(SpyConnection, database))
    ) as writer:
        writer.write(make_event_rows(120))
        assert files_at_commit == [{"events.db-wal", "events.db-writers"}] * 3
        assert query(path, "PRAGMA journal_mode") == [("delete",)]
        assert query(path, "SELECT * FROM telemetry_events") == make_event_rows(120)


def test_next_writer_recovers_wal_after_crash(tmp_path):
    live_dir = tmp_path / "live"
    crash_dir = tmp_path / "crashed"

    class SnapshotConnection(sqlite3.Connection):
        """Snapshot the database files to simulate a writer crashing right after a commit."""

        def commit(self):
            super().commit()
            shutil.copytree(live_dir, crash_dir)

    live_dir.mkdir()
    database = Database.embedded(str(live_dir / "events.db"), one_machine=False)
    query(live_dir / "events.db", database.create_statement())
    with closing(
        BatchWriter(with_connection_factory(SnapshotConnection, database))
    ) as writer:
        writer.write(make_event_rows(50))
    database = Database.embedded(
        str(crash_dir / "events.db"), one_machine=False, max_retries=0
    )
    with closing(BatchWriter(database)) as writer:
        writer.write(make_event_rows(120)[50:])
    assert query(crash_dir / "events.db", "PRAGMA journal_mode") == [("delete",)]
    assert query(
        crash_dir / "events.db", "SELECT * FROM telemetry_events"
    ) == make_event_rows(120)


def test_multi_node_tasks_share_database_with_separate_wals(spark, tmp_path):
    settings = {"one_machine": False, "flush_interval_s": 0, "max_retries": 0}
    database = Database.embedded(str(tmp_path / "events.db"), **settings)
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        for count, vehicle_id in ((1000, "first"), (2000, "second")):
            rows = [envelope(i, i, str(i), vehicle_id) for i in range(count)]
            insert_new_events(frame(spark, "envelopes", rows), database)
    expected = [(str(i), "first" if i < 1000 else "second") for i in range(2000)]
    assert_rows_equal(
        read_events(spark, database).select("event_id", "vehicle_id"), expected
    )


def test_write_raises_when_cleanup_statement_fails(tmp_path, turns):
    database, attempts = make_flaky_database(tmp_path / "events.db", [])
    with pytest.raises(sqlite3.OperationalError):
        BatchWriter(replace(database, after_turn=["SELECT * FROM absent"])).write(
            make_event_rows(1)
        )
    assert attempts == [1]
    assert turns == ["take", "leave"] * 4


def test_rejects_unsafe_table_name():
    with pytest.raises(ValueError):
        Database("sqlite3", {}, table="events; DROP TABLE events")
