"""Throughput, partition skew and latency reports for a feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
)

from fleetsieve.functions.clock import (
    HOUR_MS,
    SECOND_MS,
    floor_to_multiple,
    hour_start,
    minute_start,
)
from fleetsieve.functions.numbers import seeded_uniform
from fleetsieve.functions.rules import is_usable
from fleetsieve.operators.counters import VEHICLE_COUNTERS, count_statuses
from fleetsieve.operators.ordering import Ordering, running_max
from fleetsieve.operators.quantiles import build_cumulative_distribution, percentile
from fleetsieve.policy import DEFAULT_POLICY, DLQ, STATUSES, Policy
from fleetsieve.workspace import stage

_PERCENTILES = (50, 95, 99)


def outcomes_by_minute(classified: DataFrame) -> DataFrame:
    """Return the message count, status counts and peak per-second rate for each arrival minute."""
    status_counters = {**VEHICLE_COUNTERS, "dead": DLQ}
    return (
        classified.groupBy(
            floor_to_multiple("arrival_ms", SECOND_MS).alias("second_ms")
        )
        .agg(count("*").alias("messages"), *count_statuses(status_counters))
        .groupBy(minute_start("second_ms"))
        .agg(
            F.sum("messages").alias("received"),
            *[F.sum(name).alias(name) for name in status_counters],
            F.max("messages").alias("peak_per_second"),
        )
    )


def partition_load(deliveries: DataFrame) -> DataFrame:
    """Return each source partition's share of messages and most frequent key, per hour."""
    partition_stats = (
        deliveries.groupBy(hour_start(), "source_partition", "msg_key")
        .agg(count("*").alias("sent"))
        .groupBy("hour_start_ms", "source_partition")
        .agg(
            F.sum("sent").alias("messages"),
            expr("sum(if(msg_key IS NULL, sent, 0)) AS null_keys"),
            count("msg_key").alias("distinct_keys"),
            expr("min(if(msg_key IS NULL, null, struct(-sent, msg_key, sent))) AS top"),
        )
    )
    return partition_stats.selectExpr(
        "hour_start_ms",
        "source_partition",
        "messages",
        "messages / sum(messages) OVER (PARTITION BY hour_start_ms) AS hour_share",
        "null_keys",
        "distinct_keys",
        "top.msg_key AS top_key",
        "zeroifnull(top.sent) AS top_key_messages",
    )


def detect_partition_stalls(
    deliveries: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find arrival gaps that exceed the idle timeout in each source partition.

    `burst_messages` counts the messages in the clock second in which the partition resumed. A
    high count indicates a stall followed by a backlog flush, rather than low traffic. Only the
    first aggregation processes individual messages.
    """
    arrival_second = floor_to_multiple("arrival_ms", SECOND_MS).alias("second_ms")
    per_second_stats = stage(
        deliveries.groupBy("source_partition", arrival_second).agg(
            F.min("arrival_ms").alias("resumed_ms"),
            F.max("arrival_ms").alias("last_ms"),
            count("*").alias("burst_messages"),
        ),
        "partition-seconds",
    )
    by_partition = Ordering.stepped(["source_partition"], "second_ms", HOUR_MS)
    return (
        by_partition.scan(
            per_second_stats, last_before_ms=running_max(col("last_ms")).before()
        )
        .withColumn("silence_ms", col("resumed_ms") - col("last_before_ms"))
        .filter(col("silence_ms") > max(policy.idle_after_ms, SECOND_MS))
        .select(
            "source_partition",
            "last_before_ms",
            "resumed_ms",
            "silence_ms",
            "burst_messages",
        )
    )


def exact_latency_percentiles(envelopes: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per event type and stage.

    The stages are event to ingest, ingest to arrival, and end to end.
    """
    stages = envelopes.filter(
        is_usable() & expr("event_time > 0 AND ingest_time > 0")
    ).selectExpr(
        "event_type",
        "ingest_time - event_time AS event_to_ingest",
        "arrival_ms - ingest_time AS ingest_to_arrival",
        "arrival_ms - event_time AS end_to_end",
    )
    latencies = stages.unpivot("event_type", None, "stage", "latency")
    return (
        build_cumulative_distribution(latencies, ["event_type", "stage"], "latency")
        .groupBy("event_type", "stage")
        .agg(
            F.sum("frequency").alias("samples"),
            F.min("value").alias("min_ms"),
            *[percentile(percent).alias(f"p{percent}_ms") for percent in _PERCENTILES],
            F.max("value").alias("max_ms"),
            expr("sum(double(value) * frequency) / sum(frequency) AS avg_ms"),
        )
    )


def approx_latency_percentiles(
    envelopes: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate end-to-end latency percentiles per source partition using map-side sketches.

    Each partition has one row per hour, plus a rollup row with a null `hour_start_ms`.
    """
    quantiles = [percent / 100 for percent in _PERCENTILES]
    return (
        envelopes.filter(is_usable() & (col("event_time") > 0))
        .select(
            "source_partition", hour_start(), expr("arrival_ms - event_time AS latency")
        )
        .groupingSets(
            [["source_partition", "hour_start_ms"], ["source_partition"]],
            "source_partition",
            "hour_start_ms",
        )
        .agg(
            count("*").alias("samples"),
            percentile_approx("latency", quantiles, int(1 / rank_error)).alias(
                "estimates"
            ),
        )
        .withColumns(
            {f"p{p}_ms": get("estimates", i) for i, p in enumerate(_PERCENTILES)}
        )
        .drop("estimates")
    )


def sample_by_status(
    classified: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible uniform sample, stratified by status.

    The weights within each status sum to its `population`.
    """
    df = stage(
        classified.select("envelope_id", "status", "event_id", "vehicle_id"), "statuses"
    )
    status_counts = dict(df.groupBy("status").count().collect())
    counts = lit([status_counts.get(status, 0) for status in STATUSES]).cast(
        "array<bigint>"
    )
    population = map_from_arrays(lit(list(STATUSES)), counts)[col("status")]
    sample_window = Window.partitionBy("status").orderBy("ticket", "envelope_id")
    return (
        df.withColumn("population", population)
        .withColumn("ticket", seeded_uniform("envelope_id", "sample", seed))
        .withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= sample_size)
        .withColumn("weight", col("population") / least("population", lit(sample_size)))
        .select(*df.columns, "population", "weight")
    )
