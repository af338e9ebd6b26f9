"""Output tables of the telemetry job, shared by streaming and batch runs."""

from pyspark.sql import DataFrame, SparkSession

from fleetsieve.functions.rules import has_status
from fleetsieve.operators.counters import VEHICLE_COUNTERS_SCHEMA
from fleetsieve.policy import DLQ, DUP, LATE, OK
from fleetsieve.sinks.audit_log import AuditLog
from fleetsieve.sinks.dead_letters import DEAD_LETTER_SCHEMA, build_dead_letters
from fleetsieve.sinks.event_store import EventStore
from fleetsieve.sinks.metrics import MetricsExport, format_prometheus_metrics
from fleetsieve.sinks.versioned import VersionedTable

_IDENTITY_COLUMNS = ("envelope_id", "event_id", "vehicle_id")
_IDENTITY_SCHEMA = "envelope_id bigint, event_id string, vehicle_id string"
_ARRIVAL_COLUMNS = ("source_partition", "arrival_ms", "watermark_ms")
_ARRIVAL_SCHEMA = "source_partition int, arrival_ms bigint, watermark_ms bigint"
_FULL_ROW_SCHEMA = (
    f"{_IDENTITY_SCHEMA}, {_ARRIVAL_SCHEMA}, msg_key string, event_time bigint, "
    "ingest_time bigint, schema_version string, event_type string, payload_json string"
)
_DEAD_LETTER_OUTPUT_SCHEMA = (
    f"{DEAD_LETTER_SCHEMA}, source_partition int, watermark_ms bigint"
)
_SNAPSHOT_SCHEMA = f"envelope_id bigint, {VEHICLE_COUNTERS_SCHEMA}, stats_line string"
_GAUGES = ("store_write_ms", "arrival_to_store_ms", "watermark_lag_ms")
TIMING_SCHEMA = ", ".join(
    f"{n} bigint" for n in ("batch_id", "messages", "stored_at_ms", *_GAUGES)
)


class JobOutputs:
    """The job's output tables, each in its own folder under `root`.

    Attributes:
        events: The target table.
        accepted: Accepted envelopes, whether or not they were inserted into the target table.
        late, duplicates: Late and duplicate envelopes, as full rows.
        snapshots: Running counters per vehicle, captured every 100 events.
        timings: Per micro-batch, the target table write duration, the arrival-to-store latency
            of the oldest message, and the watermark lag behind the job's clock.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        def make_table(name: str, schema: str) -> VersionedTable:
            return VersionedTable(spark, f"{root}/{name}", schema)

        self.events = EventStore(spark, f"{root}/events")
        self.accepted = make_table("accepted", f"{_IDENTITY_SCHEMA}, {_ARRIVAL_SCHEMA}")
        self.late = make_table("late", _FULL_ROW_SCHEMA)
        self.duplicates = make_table("duplicates", _FULL_ROW_SCHEMA)
        self.dead_letters = make_table("dead_letters", _DEAD_LETTER_OUTPUT_SCHEMA)
        self.audit = AuditLog(spark, f"{root}/audit")
        self.vehicle_counters = make_table("vehicle_counters", VEHICLE_COUNTERS_SCHEMA)
        self.snapshots = make_table("vehicle_stats", _SNAPSHOT_SCHEMA)
        self.metrics = MetricsExport(spark, f"{root}/metrics")
        self.timings = make_table("timings", TIMING_SCHEMA)

    def route(self, classified: DataFrame) -> dict[VersionedTable, DataFrame]:
        """Split decoded, classified messages so that each goes to exactly one side output."""
        full_rows = classified.drop("msg_value", "poison")
        rejected = classified.filter(has_status(DLQ))
        return {
            self.accepted: classified.filter(has_status(OK)).select(
                *_IDENTITY_COLUMNS, *_ARRIVAL_COLUMNS
            ),
            self.late: full_rows.filter(has_status(LATE)).drop("status"),
            self.duplicates: full_rows.filter(has_status(DUP)).drop("status"),
            self.dead_letters: build_dead_letters(
                rejected, "source_partition", "watermark_ms"
            ),
        }

    def exposition(self) -> str:
        """Format the counters and latest batch timings for a Prometheus textfile collector."""
        timing = self.timings.latest().select(*_GAUGES).first()
        gauges = timing.asDict() if timing else {}
        return format_prometheus_metrics(
            "counter", self.metrics.totals()
        ) + format_prometheus_metrics("gauge", gauges)

    def outcomes(self) -> DataFrame:
        """Return the arrival metadata and status of every message in the side outputs.

        The `inserted` column flags messages that were written to `events`.
        """
        dead_letters = self.dead_letters.read_all()
        outcomes = dead_letters.selectExpr(
            "envelope_id", *_ARRIVAL_COLUMNS, f"'{DLQ}' AS status"
        )
        for status, table in (
            (OK, self.accepted),
            (LATE, self.late),
            (DUP, self.duplicates),
        ):
            rows = table.read_all().selectExpr(
                *_IDENTITY_COLUMNS, *_ARRIVAL_COLUMNS, f"'{status}' AS status"
            )
            outcomes = outcomes.unionByName(rows, allowMissingColumns=True)
        inserted = self.events.read().selectExpr("envelope_id", "true AS inserted")
        return outcomes.join(inserted, "envelope_id", "left").fillna(
            {"inserted": False}
        )
