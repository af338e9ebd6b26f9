"""Relational database sink, written by the executors in small idempotent batches.

Spark's JDBC writer cannot skip key conflicts, so tasks connect to the database through a Python
DB-API module. The SQL is compatible with PostgreSQL and SQLite.
"""

import importlib
import os
import re
import time
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from functools import cache
from itertools import batched, chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsieve.filesystem import Folder
from fleetsieve.schemas import STORED_COLUMNS, TABLE_SCHEMAS
from fleetsieve.session import register_module_by_value
from fleetsieve.sinks.event_store import prepare_store_rows
from fleetsieve.workspace import get_scratch_path

register_module_by_value(__name__)

_FETCH_SIZE = 10_000
# Some SQLite builds allow at most 999 bind parameters per statement.
_MAX_ROWS_PER_STATEMENT = 999 // len(STORED_COLUMNS)

_WAL_PRAGMAS = (
    "PRAGMA journal_mode = WAL",
    "PRAGMA synchronous = NORMAL",
    "PRAGMA wal_autocheckpoint = 10000",
)
# In exclusive locking mode, SQLite's write-ahead log (WAL) does not need shared memory.
_ENABLE_EXCLUSIVE_WAL_PRAGMAS = ("PRAGMA locking_mode = EXCLUSIVE", *_WAL_PRAGMAS)
# SQLite only releases the exclusive lock on the next read, so the last statement forces one.
_DISABLE_EXCLUSIVE_WAL_PRAGMAS = (
    "PRAGMA synchronous = FULL",
    "PRAGMA journal_mode = DELETE",
    "PRAGMA locking_mode = NORMAL",
    "PRAGMA schema_version",
)


@dataclass(frozen=True)
class Database:
    """Connection and write settings for the target table.

    Attributes:
        module: A DB-API module that the executors can import, such as `psycopg`.
        connect_args: Keyword arguments for the module's `connect` function.
        session_statements: Statements run on every new connection.
        payload_type: SQL type of `payload_json`, such as `JSONB` on PostgreSQL.
        flush_interval_s: Maximum time a streaming job buffers rows before writing them.
        max_connections: Maximum number of tasks that use the database concurrently.
        lock_file: Lock file that serializes writes to a single-writer database.
        before_turn: Statements run at the start of each write time slice, after taking the lock.
        after_turn: Statements run at the end of each write time slice, before releasing the lock.
    """

    module: str
    connect_args: Mapping[str, Any] = field(repr=False)
    table: str = "telemetry_events"
    session_statements: Sequence[str] = ()
    payload_type: str = "TEXT"
    batch_size: int = 50
    flush_interval_s: float = 3.0
    max_retries: int = 3
    retry_pause_s: float = 1.0
    max_connections: int = 16
    lock_file: str | None = None
    before_turn: Sequence[str] = ()
    after_turn: Sequence[str] = ()

    def __post_init__(self) -> None:
        for name in (self.table, self.payload_type):
            if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", name):
                raise ValueError(f"not a plain SQL name: {name!r}")

    @classmethod
    def embedded(
        cls, file: str, one_machine: bool = True, **settings: Any
    ) -> "Database":
        """Configure an embedded SQLite database for trial runs without a server.

        The file must be accessible to all executors.

        Args:
            one_machine: Whether all writers run on one host and can share a WAL. Otherwise each
                write time slice uses its own WAL and checkpoints it at the end. Without a WAL,
                every batch would wait for several disk syncs.
        """
        shared_wal = {"session_statements": _WAL_PRAGMAS}
        exclusive_wal = {
            "before_turn": _ENABLE_EXCLUSIVE_WAL_PRAGMAS,
            "after_turn": _DISABLE_EXCLUSIVE_WAL_PRAGMAS,
        }
        settings = (shared_wal if one_machine else exclusive_wal) | settings
        if os.name == "posix":
            settings.setdefault("lock_file", f"{file}-writers")
        return cls("sqlite3", {"database": file, "timeout": 120}, **settings)

    def connect(self) -> Any:
        connection = importlib.import_module(self.module).connect(**self.connect_args)
        for statement in self.session_statements:
            connection.cursor().execute(statement)
        return connection

    @property
    def turn_s(self) -> float:
        """Time slice per writer, sized so that all writers run well within the flush interval."""
        return self.flush_interval_s / (3 * self.max_connections)

    @contextmanager
    def write_turn(self) -> Iterator[None]:
        """Acquire an exclusive lock on `lock_file`, if set, for the duration of a `with` block.

        SQLite releases its own lock before checkpointing the WAL, and only resets the WAL if no
        write happened in the meantime. Without this lock, the WAL keeps growing under heavy load
        and each batch is slower than the last. The lock is released if the process dies.
        """
        if self.lock_file is None:
            yield
            return
        import fcntl

        with open(self.lock_file, "ab") as lock_handle:
            fcntl.flock(lock_handle, fcntl.LOCK_EX)
            yield

    def create_statement(self) -> str:
        return (
            f"CREATE TABLE IF NOT EXISTS {self.table} ("
            "event_id TEXT NOT NULL PRIMARY KEY, vehicle_id TEXT NOT NULL, "
            "event_time BIGINT NOT NULL, ingest_time BIGINT NOT NULL, "
            f"event_type TEXT NOT NULL, payload_json {self.payload_type} NOT NULL)"
        )

    def parameter_marker(self) -> str:
        return (
            "?" if importlib.import_module(self.module).paramstyle == "qmark" else "%s"
        )

    def insert_statement(self, rows: int = 1) -> str:
        placeholders = f"({', '.join([self.parameter_marker()] * len(STORED_COLUMNS))})"
        return (
            f"INSERT INTO {self.table} ({', '.join(STORED_COLUMNS)}) "
            f"VALUES {', '.join([placeholders] * rows)} ON CONFLICT (event_id) DO NOTHING"
        )


class BatchWriter:
    """Batch writer that owns one task's connection. Rows are not buffered between calls."""

    def __init__(self, database: Database) -> None:
        self._database = database
        self._statement_for = cache(database.insert_statement)
        self._database_error = importlib.import_module(database.module).Error
        self._connection = None
        self._retries = 0

    def write(self, rows: Sequence[tuple]) -> None:
        """Commit the rows in batches. Retry backoff does not block other writers."""
        size = self._database.batch_size
        pending_batches = deque(
            rows[start : start + size] for start in range(0, len(rows), size)
        )
        self._retries, done = 0, not pending_batches
        while not done:
            try:
                self._take_turn(pending_batches)
                done = not pending_batches
            except self._database_error:
                self.close()
                if self._retries == self._database.max_retries:
                    raise
                self._retries += 1
                time.sleep(self._database.retry_pause_s * self._retries)

    def close(self) -> None:
        connection, self._connection = self._connection, None
        if connection is not None:
            with suppress(self._database_error):
                connection.close()

    def _take_turn(self, pending_batches: deque[Sequence[tuple]]) -> None:
        """Commit pending batches one at a time until none remain or the time slice expires.

        SQLite invalidates a connection's page cache whenever another connection writes, so
        releasing the lock after every batch would force each one to re-read the index pages.
        """
        with self._database.write_turn():
            self._connection = self._connection or self._database.connect()
            self._run(self._database.before_turn)
            deadline = time.monotonic() + self._database.turn_s
            while pending_batches:
                self._commit(pending_batches[0])
                pending_batches.popleft()
                self._retries = 0
                if time.monotonic() >= deadline:
                    break
            self._run(self._database.after_turn)

    def _commit(self, batch: Sequence[tuple]) -> None:
        cursor = self._connection.cursor()
        for rows in batched(batch, _MAX_ROWS_PER_STATEMENT):
            cursor.execute(
                self._statement_for(len(rows)), list(chain.from_iterable(rows))
            )
        self._connection.commit()

    def _run(self, statements: Sequence[str]) -> None:
        for statement in statements:
            with closing(self._connection.cursor()) as cursor:
                cursor.execute(statement)


def create_temp_database(spark: SparkSession) -> Database:
    """Create an embedded database in shared scratch storage for the application's lifetime."""
    folder = Folder(spark, get_scratch_path(spark, "database"))
    if folder.local_path() is None:
        raise ValueError(
            "an embedded database needs a mounted file system; pass a database"
        )
    folder.create()
    is_local_mode = spark.sparkContext.master.startswith("local")
    return Database.embedded(f"{folder.local_path()}/events.db", is_local_mode)


def insert_new_events(envelopes: DataFrame, database: Database) -> int:
    """Insert the first arrival of each event ID that is not already in the table.

    Returns:
        The number of distinct IDs submitted, including those already stored.
    """
    return insert_rows(prepare_store_rows(envelopes), database)


def insert_rows(stored_events: DataFrame, database: Database) -> int:
    """Insert rows with distinct event IDs, skipping conflicts and creating the table if needed.

    Each ID goes to exactly one task, so the result does not depend on task timing, and task
    retries are idempotent.

    Returns:
        The number of rows submitted, including those skipped.
    """
    with closing(database.connect()) as connection:
        connection.cursor().execute(database.create_statement())
        connection.commit()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(BatchWriter(database)) as writer:
            for batch in batches:
                writer.write(list(zip(*batch.to_pydict().values())))
                yield pa.record_batch({"offered": [batch.num_rows]})

    row_counts = repartition_for_connections(stored_events, database).mapInArrow(
        write_partition, "offered bigint"
    )
    return row_counts.agg(F.sum("offered")).first()[0] or 0


def repartition_for_connections(
    stored_events: DataFrame, database: Database
) -> DataFrame:
    """Range-partition and sort by `event_id`, so each connection writes its own key ranges.

    A batch of adjacent IDs touches only a few index pages, whereas a batch of random IDs rewrites
    one page per row. The shuffle preserves upstream parallelism and lets small inputs use fewer
    connections.
    """
    partitioned = stored_events.select(*STORED_COLUMNS).repartitionByRange("event_id")
    return partitioned.coalesce(database.max_connections).sortWithinPartitions(
        "event_id"
    )


def read_events(spark: SparkSession, database: Database) -> DataFrame:
    """Read the table into a DataFrame, with one task per primary key range."""
    lower_bounds = _get_range_lower_bounds(database)
    marker = database.parameter_marker()
    columns = ", ".join(STORED_COLUMNS).replace(
        "payload_json", "CAST(payload_json AS TEXT)"
    )
    open_ended_sql = (
        f"SELECT {columns} FROM {database.table} WHERE event_id >= {marker}"
    )
    bounded_sql = f"{open_ended_sql} AND event_id < {marker}"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id in (
            range_id for batch in batches for range_id in batch["id"].to_pylist()
        ):
            bounds = lower_bounds[range_id : range_id + 2]
            with closing(database.connect()) as connection:
                cursor = connection.cursor()
                cursor.execute(
                    bounded_sql if len(bounds) == 2 else open_ended_sql, bounds
                )
                while rows := cursor.fetchmany(_FETCH_SIZE):
                    yield pa.record_batch(
                        list(map(pa.array, zip(*rows))), names=STORED_COLUMNS
                    )

    range_ids = spark.range(0, len(lower_bounds), 1, max(len(lower_bounds), 1))
    return range_ids.mapInArrow(read_partition, TABLE_SCHEMAS["stored_events"])


def _get_range_lower_bounds(database: Database) -> list[str]:
    """Scan the index for the lower bounds of up to `max_connections` evenly sized key ranges."""
    with closing(database.connect()) as connection:
        cursor = connection.cursor()
        cursor.execute(f"SELECT count(*), min(event_id) FROM {database.table}")
        row_count, min_id = cursor.fetchone()
        next_bound_sql = (
            f"SELECT event_id FROM {database.table} WHERE event_id > {database.parameter_marker()} "
            f"ORDER BY event_id LIMIT 1 OFFSET {row_count // database.max_connections}"
        )
        lower_bounds, row = [], (min_id,) if row_count else None
        while row:
            lower_bounds.append(row[0])
            cursor.execute(next_bound_sql, row)
            row = cursor.fetchone()
    return lower_bounds
