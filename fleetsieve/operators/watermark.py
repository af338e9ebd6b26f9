"""Event-time watermarks for a recorded stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    struct,
)

from fleetsieve.functions.clock import HOUR_MS, SECOND_MS, floor_to_multiple
from fleetsieve.functions.rules import is_usable, compute_watermark
from fleetsieve.operators.ordering import (
    Ordering,
    running_count,
    running_max,
    running_sum,
)
from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.policy import DEFAULT_POLICY, Policy
from fleetsieve.schemas import ARRIVAL_ORDER
from fleetsieve.workspace import stage

TICK_MS = SECOND_MS


def with_watermark(envelopes: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return usable envelopes with the `watermark_ms` in effect on arrival (null for the first)."""
    arrival_order = Ordering.sampled(envelopes, (), ARRIVAL_ORDER)
    watermark = running_max(compute_watermark(col("event_time"), policy))
    watermarked = arrival_order.scan(
        envelopes.filter(is_usable()), watermark_ms=watermark.before()
    )
    return watermarked.drop(arrival_order.slice_column)


def watermark_source_struct(*extra_columns: str) -> Column:
    """Build a struct whose maximum identifies the first envelope with the latest event time.

    It contains that envelope's `event_time`, `arrival_ms`, `envelope_id` and `extra_columns`.
    """
    earliest_first = [bitwise_not(name).alias(f"not_{name}") for name in ARRIVAL_ORDER]
    return struct("event_time", *earliest_first, *ARRIVAL_ORDER, *extra_columns)


def partition_watermarks(
    envelopes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    previous_state: DataFrame | None = None,
    after_ms: int | None = None,
) -> DataFrame:
    """Compute the minimum watermark across active source partitions after each second with traffic.

    A lagging partition holds the watermark back until it has been idle for `idle_after_ms`.
    `watermark_ms` never decreases, and `global_watermark_ms` tracks the fastest partition. Only
    the first aggregation reads the envelopes.

    Args:
        previous_state: Maximum `arrival_ms` and `event_time` per `source_partition` in earlier input.
        after_ms: Exclude ticks up to and including this time, which earlier input has finalized.
    """
    arrivals = envelopes.filter(is_usable()).select(
        "source_partition", "arrival_ms", "event_time"
    )
    if previous_state is not None:
        arrivals = arrivals.union(previous_state.select(*arrivals.columns))
    tick_end = (floor_to_multiple("arrival_ms", TICK_MS) + TICK_MS).alias("end_ms")
    per_second_stats = stage(
        arrivals.groupBy("source_partition", tick_end).agg(
            compute_watermark(F.max("event_time"), policy).alias("mark"),
            (F.max("arrival_ms") + policy.idle_after_ms).alias("active_until_ms"),
        ),
        "partition-seconds",
    )
    watermarks = Ordering.stepped(["source_partition"], "end_ms", HOUR_MS).scan(
        per_second_stats, peak=running_max(col("mark")), second_no=running_count()
    )
    active_ticks = sequence(
        "end_ms", greatest("end_ms", "active_until_ms"), lit(TICK_MS)
    )
    ticks = (
        watermarks.withColumn("tick_ms", explode(active_ticks))
        .groupBy("tick_ms", "source_partition")
        .agg(
            F.max("peak").alias("mark"),
            expr("any(tick_ms = end_ms) AS delivered"),
            expr("any(tick_ms = end_ms AND second_no = 1) AS is_new"),
        )
        .groupBy("tick_ms")
        .agg(
            count("*").alias("active"),
            count_if("is_new").alias("newly_seen"),
            F.min(struct("mark", "source_partition")).alias("slowest"),
            F.max("mark").alias("fastest_mark"),
            bool_or("delivered").alias("delivered"),
        )
        .filter("delivered")
    )
    if after_ms is not None:
        ticks = ticks.filter(col("tick_ms") > after_ms)
    cumulative = Ordering.stepped((), "tick_ms", HOUR_MS).scan(
        stage(ticks, "ticks"),
        seen=running_sum(col("newly_seen")),
        watermark_ms=running_max(col("slowest.mark")),
        global_watermark_ms=running_max(col("fastest_mark")),
    )
    return cumulative.selectExpr(
        "tick_ms",
        "int(active) AS active_partitions",
        "int(seen - active) AS idle_partitions",
        "slowest.source_partition AS slowest_partition",
        "watermark_ms",
        "global_watermark_ms",
    )


def with_interval_maxima(
    df: DataFrame, envelopes: DataFrame, updates: DataFrame, interval_ms: int
) -> DataFrame:
    """Join rows derived from `envelopes` to `running_max_by_interval`, salting hot intervals."""
    interval_start = floor_to_multiple("arrival_ms", interval_ms)
    sample = KeySample.draw(envelopes.withColumn("at_ms", interval_start), ["at_ms"])
    maxima = running_max_by_interval(envelopes, updates, interval_ms)
    return salted_lookup_join(
        df.withColumn("at_ms", interval_start),
        maxima,
        sample,
        salt_columns=["envelope_id"],
    )


def running_max_by_interval(
    envelopes: DataFrame, updates: DataFrame, interval_ms: int
) -> DataFrame:
    """Return running maxima as of the start (`at_ms`) of each interval that has arrivals.

    This turns the as-of join between envelopes and a periodic watermark into an equi-join with a
    materialized table, which has one row per interval and which Spark broadcasts when small.

    Args:
        updates: `at_ms`, a multiple of the interval, and the values effective from that time.
    """
    value_columns = [name for name in updates.columns if name != "at_ms"]
    intervals = envelopes.select(
        floor_to_multiple("arrival_ms", interval_ms).alias("at_ms")
    )
    interval_values = (
        updates.unionByName(intervals, allowMissingColumns=True)
        .groupBy("at_ms")
        .agg(*[F.max(name).alias(name) for name in value_columns])
    )
    maxima = Ordering.stepped((), "at_ms", HOUR_MS).scan(
        interval_values, **{name: running_max(col(name)) for name in value_columns}
    )
    return stage(maxima.select("at_ms", *value_columns), "interval-peaks")
