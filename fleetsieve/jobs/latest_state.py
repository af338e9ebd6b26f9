"""State table holding the latest reading per vehicle and event type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from fleetsieve.functions.rules import has_status
from fleetsieve.operators.classify import classify
from fleetsieve.operators.dedup import get_first_arrivals
from fleetsieve.operators.payloads import with_payload_json
from fleetsieve.policy import DEFAULT_POLICY, OK, Policy
from fleetsieve.schemas import RULE_COLUMNS
from fleetsieve.sinks.versioned import VersionedTable
from fleetsieve.workspace import stage

_KEY_COLUMNS = ("vehicle_id", "event_type")
_READING_COLUMNS = ("event_id", "event_time", "ingest_time", "origin", "payload_json")
_SCHEMA = (
    "vehicle_id string, event_type string, event_id string, event_time bigint, "
    "ingest_time bigint, origin string, payload_json string"
)


class LatestReadings:
    """Latest reading per key. Upserts are idempotent and never overwrite a newer reading."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, _SCHEMA)

    def read(self) -> DataFrame:
        return self._table.latest()

    def upsert_stored(self, stored_events: DataFrame) -> None:
        self._upsert(stored_events, "stored")

    def upsert_feed(
        self,
        envelopes: DataFrame,
        stored_events: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        """Upsert the accepted, deduplicated envelopes that are not yet in `stored_events`.

        The latest envelopes are selected on header columns before their payloads are fetched.
        """
        accepted = classify(envelopes.select(*RULE_COLUMNS), policy).filter(
            has_status(OK)
        )
        latest = (
            get_first_arrivals(accepted.select(*RULE_COLUMNS), ["event_id"])
            .join(stored_events, "event_id", "left_anti")
            .groupBy(*_KEY_COLUMNS)
            .agg(_latest_value(col("envelope_id")).alias("envelope_id"))
        )
        selected = envelopes.join(
            stage(latest.select("envelope_id"), "newest"), "envelope_id"
        )
        self._upsert(with_payload_json(selected), "feed")

    def _upsert(self, events: DataFrame, origin: str) -> None:
        candidates = events.withColumn("origin", lit(origin)).select(
            *_KEY_COLUMNS, *_READING_COLUMNS
        )
        latest = _latest_value(struct(*_READING_COLUMNS)).alias("newest")
        state = self.read().union(candidates).groupBy(*_KEY_COLUMNS).agg(latest)
        self._table.publish_snapshot(state.select(*_KEY_COLUMNS, "newest.*"))


def _latest_value(value: Column) -> Column:
    return max_by(value, struct("event_time", "event_id"))
