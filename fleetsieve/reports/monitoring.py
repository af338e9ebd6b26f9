"""Health reports for previous runs, based on scraped counters and sink write attempts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from fleetsieve.functions.clock import (
    MINUTE_MS,
    floor_to_multiple,
    hour_start,
    minute_start,
)
from fleetsieve.functions.numbers import is_finite
from fleetsieve.operators.counters import JOB_COUNTERS
from fleetsieve.operators.ordering import Ordering, previous, running_min
from fleetsieve.operators.quantiles import build_cumulative_distribution, percentile
from fleetsieve.workspace import stage

_SERIES_KEY = ("task_id", "metric")


def totals_by_minute(
    metric_samples: DataFrame, stale_after_minutes: int = 5
) -> DataFrame:
    """Sum each counter across tasks at the end of each scraped minute, as a monitoring system would.

    Each task's latest reading is forward-filled until it is stale. A restart lowers the total.
    """
    minute_end = floor_to_multiple(col("scrape_ms") + (MINUTE_MS - 1), MINUTE_MS).alias(
        "end_ms"
    )
    fresh_until = col("end_ms") + (stale_after_minutes - 1) * MINUTE_MS
    return (
        _readings(metric_samples, JOB_COUNTERS)
        .groupBy(*_SERIES_KEY, minute_end)
        .agg(max_by("reading", "scrape_ms").alias("reading"))
        .withColumn("at_ms", explode(sequence("end_ms", fresh_until, lit(MINUTE_MS))))
        .groupBy(*_SERIES_KEY, "at_ms")
        .agg(
            max_by("reading", "end_ms").alias("reading"),
            F.max("end_ms").alias("end_ms"),
        )
        .groupBy("metric", "at_ms")
        .agg(
            count("*").alias("tasks"),
            F.sum("reading").try_cast("bigint").alias("total"),
            F.max("end_ms").alias("end_ms"),
        )
        .filter("end_ms = at_ms")
        .drop("end_ms")
    )


def rates_by_minute(metric_samples: DataFrame) -> DataFrame:
    """Compute each counter's increase per minute, treating a decrease as a counter reset to 0."""
    samples, _ = _with_previous_sample(_readings(metric_samples, JOB_COUNTERS))
    is_reset = col("reading") < col("before.reading")
    delta = when(is_reset, col("reading")).otherwise(expr("reading - before.reading"))
    increase = F.sum(zeroifnull(delta))
    return samples.groupBy("metric", minute_start("scrape_ms")).agg(
        increase.alias("increase"),
        (increase / 60).alias("per_second"),
        count_if(is_reset).alias("resets"),
    )


def detect_restarts(metric_samples: DataFrame) -> DataFrame:
    """Detect resets of each task's processed counter and measure the time to resume processing."""
    samples, by_series = _with_previous_sample(
        _readings(metric_samples, ["events_processed"])
    )
    active_scrape_ms = expr("if(reading > 0, scrape_ms, null)")
    return (
        by_series.reversed()
        .scan(samples, resumed_ms=running_min(active_scrape_ms))
        .filter("reading < before.reading")
        .selectExpr(
            "task_id",
            "scrape_ms AS reset_ms",
            "before.scrape_ms AS last_before_ms",
            "before.reading AS count_before",
            "resumed_ms",
            "resumed_ms - before.scrape_ms AS recovery_ms",
        )
    )


def hourly_write_latency(sink_writes: DataFrame) -> DataFrame:
    """Summarize hourly batch write latency, including retries, and count failed batches."""
    successful_attempt = "if(outcome = 'ok', attempt, null)"
    batches = stage(
        sink_writes.groupBy("batch_id")
        .agg(
            F.min("started_ms").alias("started_ms"),
            count_distinct("attempt").alias("attempts"),
            expr(f"min_by(finished_ms, {successful_attempt}) AS finished_ms"),
            expr(f"min_by(batch_rows, {successful_attempt}) AS rows_written"),
        )
        .select(
            hour_start("started_ms"),
            "attempts",
            "rows_written",
            expr(
                "if(finished_ms >= started_ms, finished_ms - started_ms, null) AS latency"
            ),
        ),
        "batches",
    )
    volumes = batches.groupBy("hour_start_ms").agg(
        count("*").alias("batches"),
        F.sum("attempts").alias("attempts"),
        count_if(isnull("rows_written")).alias("unwritten"),
        F.sum(zeroifnull("rows_written")).alias("rows_written"),
    )
    latencies = (
        build_cumulative_distribution(batches, ["hour_start_ms"], "latency")
        .groupBy("hour_start_ms")
        .agg(
            percentile(50).alias("p50_ms"),
            percentile(95).alias("p95_ms"),
            F.max("value").alias("max_ms"),
        )
    )
    return volumes.join(latencies, "hour_start_ms", "left")


def _readings(metric_samples: DataFrame, metrics: Iterable[str]) -> DataFrame:
    reading = col("reading")
    return metric_samples.filter(
        col("metric").isin(*metrics) & is_finite(reading) & (reading >= 0)
    )


def _with_previous_sample(readings: DataFrame) -> tuple[DataFrame, Ordering]:
    """Return deduplicated samples with the previous sample in `before`, and the series ordering."""
    by_series = Ordering.sampled(readings, _SERIES_KEY, ["scrape_ms"])
    prev_sample = previous(struct("scrape_ms", "reading"))
    return (
        by_series.scan(readings.distinct(), totals_from=readings, before=prev_sample),
        by_series,
    )
