"""Row-level results and aggregate counts for the four classification outcomes."""

from pyspark.sql import DataFrame, SparkSession

from fleetsieve.operators.classify import classify, classify_deliveries
from fleetsieve.operators.counters import count_by_vehicle, counter_snapshots
from fleetsieve.operators.dedup import get_duplicate_records
from fleetsieve.policy import DEFAULT_POLICY, Policy
from fleetsieve.reports import lateness, loads, reliability, traffic
from fleetsieve.schemas import ARRIVAL_ORDER, HEADER_COLUMNS
from fleetsieve.sources.tables import read_for_parsing, read_table
from fleetsieve.workspace import get_scratch_path, stage, write_table


def classify_events(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each envelope's status and the watermark at its arrival.

    The status is DLQ, DUP, LATE or OK; see `fleetsieve.classify`. `policy` sets the watermark
    delay, the grace period and the deduplication TTL.
    """
    classified_df = classify(read_table(spark, data_dir, "envelopes"), policy)
    return classified_df.select("envelope_id", "status", "watermark_ms")


def accepted_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full accepted records and return each event's margin to the lateness cutoff.

    This is the clean feed before the target's unique key is enforced. Many small `margin_ms` values
    indicate that slightly more delay would make events late.
    """
    accepted_df = lateness.get_accepted_records(
        read_table(spark, data_dir, "envelopes")
    )
    return write_table(
        accepted_df, output or get_scratch_path(spark, "accepted")
    ).select("envelope_id", *HEADER_COLUMNS, "watermark_ms", "margin_ms")


def duplicate_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full duplicate records and return each with the occurrence that started its TTL.

    `delay_ms` and `copy_no` are relative to that occurrence. If `same_event_time` is false, the
    duplicate was given a new timestamp or is a different event with a reused ID.
    """
    duplicates_df = get_duplicate_records(read_table(spark, data_dir, "envelopes"))
    return write_table(
        duplicates_df, output or get_scratch_path(spark, "duplicates")
    ).select(
        "envelope_id",
        "vehicle_id",
        "event_id",
        "first_envelope_id",
        "delay_ms",
        "copy_no",
        "same_event_time",
    )


def late_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Each late event and how far behind the watermark it was. The full rows are written.

    The target never sees these events, so this table is where to inspect them.
    """
    late_df = lateness.get_late_records(read_table(spark, data_dir, "envelopes"))
    return write_table(late_df, output or get_scratch_path(spark, "late")).select(
        "envelope_id",
        "event_id",
        "vehicle_id",
        "event_type",
        "event_time",
        "watermark_ms",
        "behind_ms",
    )


def vehicle_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, duplicate and late raw messages per vehicle.

    Returns one row per vehicle ID exactly as it appears in the messages. Dead letters are excluded.
    """
    return count_by_vehicle(
        classify_deliveries(read_for_parsing(spark, data_dir, "deliveries"))
    )


def pipeline_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the job's outcome counters per source partition and for the whole feed.

    The grand total row has a null `source_partition`. A disproportionate share of late events
    indicates a lagging partition.
    """
    return reliability.counters_by_partition(
        classify(read_table(spark, data_dir, "envelopes"))
    )


def fleet_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes for each registered fleet and find its vehicle with the most late events.

    Vehicles missing from the registry are grouped into one row in which `registered` is false.
    """
    classified_df = classify(read_table(spark, data_dir, "envelopes"))
    return reliability.outcomes_by_fleet(
        classified_df, read_table(spark, data_dir, "vehicles")
    )


def hourly_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly dead-letter, duplicate and late rates and watermark lag with their SLOs.

    Returns one row per hour and indicator; `met` is false when an alert should fire. See
    `ServiceTargets` for the indicator definitions.
    """
    return reliability.hourly_service_levels(
        classify(read_table(spark, data_dir, "envelopes"))
    )


def vehicle_stats_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each vehicle's running counters at every 100th event, if that event is accepted.

    These correspond to the job's `[STATS]` log lines. No snapshot is emitted when a duplicate or
    late event brings the count to a multiple of 100.
    """
    classified_df = classify(read_table(spark, data_dir, "envelopes"))
    statuses_df = classified_df.select("vehicle_id", *ARRIVAL_ORDER, "status")
    return counter_snapshots(stage(statuses_df, "statuses"))


def throughput_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw messages per minute, with outcome counts and peak per-second throughput.

    Minutes are based on arrival time, and empty minutes are omitted. `peak_per_second` is the rate
    that the job must be sized for.
    """
    deliveries_df = read_for_parsing(spark, data_dir, "deliveries")
    return traffic.outcomes_by_minute(classify_deliveries(deliveries_df))


def replay_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find envelopes whose outcome changes when the log is replayed in independent time slices.

    Slices are ten minutes long and start with no watermark or deduplication state. `adds_row` flags
    events that such a replay would store but a continuous run would not.
    """
    return loads.find_replay_differences(read_table(spark, data_dir, "envelopes"))


def inspection_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of 100 envelopes per status, weighted to scale back to the totals.

    Rare and common outcomes are equally represented for manual review. The seed makes the sample
    reproducible.
    """
    return traffic.sample_by_status(
        classify(read_table(spark, data_dir, "envelopes")), seed=seed
    )
