"""The target table, with first-write-wins semantics per event ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from fleetsieve.operators.dedup import get_first_arrivals
from fleetsieve.operators.payloads import with_payload_json
from fleetsieve.schemas import ARRIVAL_ORDER, STORED_COLUMNS, TABLE_SCHEMAS
from fleetsieve.sinks.id_index import IdIndex
from fleetsieve.sinks.versioned import VersionedTable

IMPORTED = "imported"
# Maximum number of incoming rows for which IDs are broadcast, as 8-byte hashes.
MAX_BROADCAST_IDS = 2_000_000
# Recent versions are scanned directly until they exceed either limit, and are then indexed.
MAX_UNINDEXED_VERSIONS = 32
MAX_UNINDEXED_BYTES = 256 << 20


class EventStore:
    """An append-only Parquet table keyed by `event_id`. Rows are never updated.

    In addition to the six stored columns, `load` records the type of load that added a row and
    `envelope_id` identifies its source envelope. All writes are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{TABLE_SCHEMAS['stored_events']}, envelope_id bigint, load string"
        self._table = VersionedTable(spark, path, schema)
        self._index = IdIndex(spark, f"{path}/_id_index")

    def read(self) -> DataFrame:
        return self._table.read_all()

    def read_marking_new(self) -> DataFrame:
        """Read the six stored columns with an `is_new` flag, which is false for imported rows."""
        return self.read().select(
            *STORED_COLUMNS, (col("load") != IMPORTED).alias("is_new")
        )

    def import_rows(self, stored_events: DataFrame) -> None:
        """Import rows from an existing table, whose event IDs must be unique."""
        rows = stored_events.selectExpr(*STORED_COLUMNS, "bigint(null) AS envelope_id")
        self._append(rows, self.read(), IMPORTED)

    def insert(
        self, envelopes: DataFrame, load: str, row_count: int | None = None
    ) -> None:
        """Insert the first arrival of each event ID that is not already in the table.

        Args:
            envelopes: Valid envelopes, typed or decoded.
            row_count: Number of envelopes, if known. Small inputs such as micro-batches use an
                index lookup, so the cost scales with the batch size rather than the table size.
        """
        if row_count is None or row_count > MAX_BROADCAST_IDS:
            existing = self.read()
        else:
            id_hashes = broadcast(
                envelopes.select(xxhash64("event_id").alias("id_hash"))
            )
            hash_matches = xxhash64("event_id") == col("id_hash")
            existing = self.possible_conflicts(envelopes).join(
                id_hashes, hash_matches, "left_semi"
            )
        self._append(prepare_store_rows(envelopes), existing, load)

    def possible_conflicts(self, offered: DataFrame) -> DataFrame:
        """Return candidate stored `event_id`s, including every match for the IDs in `offered`.

        The candidates are a small subset of the table. `offered` must also be small.
        """
        last_indexed = self._index.last_version()
        unindexed = [
            version for version in self._table.versions() if version > last_indexed
        ]
        too_many_versions = len(unindexed) > MAX_UNINDEXED_VERSIONS
        if (
            too_many_versions
            or sum(map(self._table.size, unindexed)) > MAX_UNINDEXED_BYTES
        ):
            self._index.extend(
                self._table.read_some(unindexed).select("event_id"), unindexed[-1]
            )
            last_indexed, unindexed = unindexed[-1], []
        scanned = self._table.read_some(unindexed).select("event_id")
        return (
            scanned
            if last_indexed < 0
            else scanned.union(self._index.possible_matches(offered))
        )

    def repeated_ids(self) -> int:
        """Count the duplicate event IDs in the table. The result must always be 0."""
        return self.read().groupBy("event_id").count().filter("count > 1").count()

    def _append(self, rows: DataFrame, existing: DataFrame, load: str) -> None:
        new_rows = rows.join(existing.select("event_id"), "event_id", "left_anti")
        self._table.publish(new_rows.withColumn("load", lit(load)))


def prepare_store_rows(envelopes: DataFrame) -> DataFrame:
    """Return the stored columns and `envelope_id` for the first arrival of each event ID."""
    rows = with_payload_json(envelopes).select(*STORED_COLUMNS, *ARRIVAL_ORDER)
    return get_first_arrivals(rows, ["event_id"]).select(*STORED_COLUMNS, "envelope_id")
