"""Plans for analysing watermarks, late events and clock skew."""

from pyspark.sql import DataFrame, SparkSession

from fleetsieve.models.clock_drift import fit_clock_drift
from fleetsieve.operators.watermark import partition_watermarks
from fleetsieve.reports import fast_clocks, lateness
from fleetsieve.sources.tables import read_table


def watermark_advances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every envelope that advanced the watermark.

    `step_ms` is the size of the advance and `stood_ms` the time since the previous one. A large
    advance followed by a long stall indicates a fast clock.
    """
    return lateness.find_watermark_advances(read_table(spark, data_dir, "envelopes"))


def watermark_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark's lag behind arrival time, per minute.

    The lag is about 30 seconds on a healthy feed, grows during a stall, and turns negative after an
    event from a fast clock.
    """
    return lateness.lag_by_minute(read_table(spark, data_dir, "envelopes"))


def watermark_idle_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the watermark per second as the minimum over active source partitions.

    A partition with no events for ten seconds is idle and excluded. `slowest_partition` is the one
    that limits the watermark, and `global_watermark_ms` tracks the fastest partition.
    """
    return partition_watermarks(read_table(spark, data_dir, "envelopes"))


def late_by_partition_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each envelope's status under both the partition-aware and the global watermark.

    The statuses differ where the global watermark would mark an event from a lagging but active
    partition as late.
    """
    classified = lateness.classify_by_partition(
        read_table(spark, data_dir, "envelopes")
    )
    return classified.select("envelope_id", "watermark_ms", "status", "global_status")


def lateness_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that would be late under different watermark delays and refresh intervals.

    Returns one row per combination of five delays and three intervals, from a single pass over the
    feed. An interval of 0 updates the watermark after every event.
    """
    return lateness.threshold_sweep(read_table(spark, data_dir, "envelopes"))


def watermark_delay_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum watermark delay that meets each target late-event rate.

    Returns one row per target (1, 2, 5 and 10 percent) with the remaining late-event count.
    """
    return lateness.find_min_watermark_delays(read_table(spark, data_dir, "envelopes"))


def fast_clock_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles whose fast clocks caused on-time events to be classified as late.

    The watermark is global, so one fast clock can cause data loss across the fleet. Each affected
    event is attributed to the vehicle that set the watermark in effect when it arrived.
    """
    return fast_clocks.attribute_late_events(read_table(spark, data_dir, "envelopes"))


def fast_clock_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to five fast-clock vehicles to quarantine, with the events each removal recovers.

    One fast clock can mask another, so selection is greedy: the worst is removed before the next is
    chosen. Selection stops early if no affected events remain.
    """
    return fast_clocks.select_vehicles_to_quarantine(
        read_table(spark, data_dir, "envelopes")
    )


def clock_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle's clock offset and drift.

    Both are medians relative to the broker's clock, so they are robust to buffered messages and
    clock jumps. Positive values mean the clock is ahead or running fast.
    """
    return fit_clock_drift(read_table(spark, data_dir, "envelopes"))
