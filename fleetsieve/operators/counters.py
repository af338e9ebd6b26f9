"""Per-vehicle and job-level status counters for classified envelopes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from fleetsieve.functions.render import stats_line
from fleetsieve.functions.rules import has_status
from fleetsieve.operators.ordering import Ordering, running_sum
from fleetsieve.operators.skew import KeySample
from fleetsieve.policy import DLQ, DUP, LATE, OK
from fleetsieve.schemas import ARRIVAL_ORDER

# Maps each exported counter name to the status it counts.
JOB_COUNTERS = {
    "events_processed": OK,
    "events_duplicate": DUP,
    "events_late": LATE,
    "events_dlq": DLQ,
}
VEHICLE_COUNTERS = {"processed": OK, "duplicates": DUP, "late": LATE}
VEHICLE_COUNTERS_SCHEMA = (
    "vehicle_id string, processed bigint, duplicates bigint, late bigint"
)
SNAPSHOT_INTERVAL = 100


def count_statuses(counters: dict[str, str]) -> list[Column]:
    """Return one count aggregate per entry in a mapping of counter name to status."""
    return [
        count_if(has_status(status)).alias(name) for name, status in counters.items()
    ]


def count_by_vehicle(
    classified: DataFrame, previous_counts: DataFrame | None = None
) -> DataFrame:
    """Count `processed`, `duplicates` and `late` per vehicle, adding any `previous_counts`."""
    return (
        _counter_increments(classified, previous_counts)
        .groupBy("vehicle_id")
        .agg(*[F.sum(name).alias(name) for name in VEHICLE_COUNTERS])
    )


def counter_snapshots(
    classified: DataFrame,
    previous_counts: DataFrame | None = None,
    interval: int = SNAPSHOT_INTERVAL,
    known_rows: int | None = None,
) -> DataFrame:
    """Emit a vehicle's counters when an accepted event brings their sum to a multiple of `interval`.

    Multiples reached by a duplicate or late event are skipped. `classified` is scanned several
    times, so it should be materialised.
    """
    sample = KeySample.draw(classified, ["vehicle_id"], ARRIVAL_ORDER, known_rows)
    running_totals = Ordering.from_sample(sample).scan(
        _counter_increments(classified, previous_counts),
        **{name: running_sum(col(name)) for name in VEHICLE_COUNTERS},
    )
    is_snapshot_due = sum(map(col, VEHICLE_COUNTERS)) % interval == 0
    return running_totals.filter(has_status(OK) & is_snapshot_due).select(
        "envelope_id", "vehicle_id", *VEHICLE_COUNTERS, stats_line().alias("stats_line")
    )


def _counter_increments(
    classified: DataFrame, previous_counts: DataFrame | None
) -> DataFrame:
    """Return per-envelope counter increments, with any previous totals as rows that sort first."""
    increment_cols = [
        has_status(status).cast("bigint").alias(name)
        for name, status in VEHICLE_COUNTERS.items()
    ]
    increments = classified.filter(~has_status(DLQ)).select(
        "vehicle_id", *ARRIVAL_ORDER, "status", *increment_cols
    )
    if previous_counts is None:
        return increments
    initial_counts = previous_counts.withColumns(
        dict.fromkeys(ARRIVAL_ORDER, lit(-(2**63)))
    )
    return increments.unionByName(initial_counts, allowMissingColumns=True)
