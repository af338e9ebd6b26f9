"""Operational monitoring of the job's logs, counters, latency and load."""

from pyspark.sql import DataFrame, SparkSession

from fleetsieve.jobs import summaries
from fleetsieve.reports import job_log, monitoring, traffic
from fleetsieve.sources.tables import read_table
from fleetsieve.workspace import get_scratch_path


def audit_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each job log line into a typed row.

    `kind` is OK, LATE or DUP for an audit line, STATS for a counter snapshot, and OTHER for the
    rest. For runs without side outputs, this is the only record of late and duplicate events.
    """
    lines_df = read_table(spark, data_dir, "job_log").select("line_id", "log_line")
    return job_log.parse_lines(lines_df).distinct()


def audit_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were logged as accepted but are missing from the target table.

    Log lines are matched to events on vehicle, event time and ID prefix. Each row indicates a lost
    write or an event ID collision.
    """
    return job_log.find_lost_writes(
        read_table(spark, data_dir, "job_log"),
        read_table(spark, data_dir, "stored_events"),
    )


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the outcome counters across all tasks at each minute.

    Reproduces what monitoring showed at the time: each task contributes its latest sample, which
    goes stale after five minutes, and a restart lowers the total.
    """
    return monitoring.totals_by_minute(read_table(spark, data_dir, "metric_samples"))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute increase of each outcome counter, accounting for restarts.

    A sample lower than the previous one is treated as a reset to 0, so increases are non-negative.
    """
    return monitoring.rates_by_minute(read_table(spark, data_dir, "metric_samples"))


def restart_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect task restarts and measure the time until processing resumed.

    A decrease in the processed counter indicates a restart. `recovery_ms` runs from the last scrape
    before the restart to the first with new events, and is null if the task never resumed.
    """
    return monitoring.detect_restarts(read_table(spark, data_dir, "metric_samples"))


def sink_write_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly latency statistics for batch writes to the sink.

    A batch's latency runs from its first attempt to the end of its first successful one.
    `unwritten` counts the batches that never succeeded.
    """
    return monitoring.hourly_write_latency(read_table(spark, data_dir, "sink_writes"))


def latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per event type and stage.

    The stages are `event_to_ingest` inside the vehicle, `ingest_to_arrival` on the network, and
    `end_to_end`. Negative latencies caused by clock skew are kept.
    """
    return traffic.exact_latency_percentiles(read_table(spark, data_dir, "envelopes"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate end-to-end latency percentiles per source partition, hourly and overall.

    Cheap enough for a dashboard, as only small summaries are shuffled. The overall row has a
    null `hour_start_ms`.
    """
    return traffic.approx_latency_percentiles(read_table(spark, data_dir, "envelopes"))


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct event and vehicle counts, hourly and overall, from stored sketches.

    The sketches can be merged over any range of hours without rescanning the feed. The overall row
    has a null `hour_start_ms`.
    """
    envelopes_df = read_table(spark, data_dir, "envelopes")
    sketches_df = summaries.write_hourly_sketches(
        envelopes_df, output or get_scratch_path(spark, "sketches")
    )
    return summaries.estimate_distinct(sketches_df)


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure skew across source partitions and identify hot keys.

    Returns one row per hour and partition. Keying by vehicle routes a high-volume vehicle to a
    single partition, which then lags and delays or loses events.
    """
    return traffic.partition_load(read_table(spark, data_dir, "deliveries"))


def partition_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps that made a source partition idle, and measure the burst after each one.

    Events delivered after a stall may be late because of the partition rather than the vehicles
    that sent them.
    """
    return traffic.detect_partition_stalls(read_table(spark, data_dir, "deliveries"))
