"""Reports on watermark behavior and the effect of alternative settings on late events."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from fleetsieve.functions.clock import floor_to_multiple, minute_start
from fleetsieve.functions.rules import has_status, is_late, is_usable, compute_watermark
from fleetsieve.operators.classify import classify
from fleetsieve.operators.ordering import Ordering, running_max
from fleetsieve.operators.quantiles import (
    build_cumulative_distribution,
    percentile,
    is_at_or_above_percentile,
)
from fleetsieve.operators.watermark import (
    TICK_MS,
    partition_watermarks,
    watermark_source_struct,
    with_interval_maxima,
    with_watermark,
)
from fleetsieve.policy import DEFAULT_POLICY, LATE, OK, Policy
from fleetsieve.schemas import ARRIVAL_ORDER


def get_accepted_records(
    envelopes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return accepted envelopes with all their columns and the watermark at arrival.

    `margin_ms` is how much older an event could have been without being late. It is null until
    the watermark is positive, since no event can be late before then.
    """
    accepted = classify(envelopes, policy).filter(has_status(OK)).drop("status")
    watermark = col("watermark_ms")
    lateness_cutoff = when(watermark > 0, watermark - policy.grace_ms)
    return accepted.withColumn("margin_ms", try_subtract("event_time", lateness_cutoff))


def get_late_records(
    envelopes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return late envelopes with all their columns, the watermark and their lag behind it."""
    late = classify(envelopes, policy).filter(has_status(LATE)).drop("status")
    return late.withColumn("behind_ms", try_subtract("watermark_ms", "event_time"))


def find_watermark_advances(
    envelopes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return envelopes that advanced the watermark, with the step and time since the last advance."""
    scanned = Ordering.sampled(envelopes, (), ARRIVAL_ORDER).scan(
        envelopes.filter(is_usable()),
        setter=running_max(watermark_source_struct()).before(),
    )
    return scanned.filter("setter IS NULL OR event_time > setter.event_time").select(
        "envelope_id",
        "vehicle_id",
        "arrival_ms",
        compute_watermark(col("event_time"), policy).alias("watermark_ms"),
        expr("try_subtract(event_time, setter.event_time) AS step_ms"),
        expr("arrival_ms - setter.arrival_ms AS stood_ms"),
    )


def lag_by_minute(envelopes: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Summarize watermark lag behind arrival time per minute. A fast clock can make it negative."""
    return (
        with_watermark(envelopes, policy)
        .select(minute_start(), try_subtract("arrival_ms", "watermark_ms").alias("lag"))
        .filter("lag IS NOT NULL")
        .groupBy("minute_start_ms")
        .agg(
            count("*").alias("samples"),
            F.min("lag").alias("min_lag_ms"),
            F.max("lag").alias("max_lag_ms"),
            avg("lag").alias("avg_lag_ms"),
        )
    )


def classify_by_partition(
    envelopes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add `watermark_ms` and `status` under the partition-aware watermark, and `global_status`.

    That watermark is never ahead of the global one, so it can only turn LATE into OK.
    """
    ticks = partition_watermarks(envelopes, policy).selectExpr(
        "tick_ms AS at_ms", "watermark_ms"
    )
    classified = classify(envelopes, policy).drop("watermark_ms")
    watermarked = with_interval_maxima(classified, envelopes, ticks, TICK_MS)
    is_no_longer_late = has_status(LATE) & ~is_late(
        col("event_time"), col("watermark_ms"), policy
    )
    return watermarked.select(
        *envelopes.columns,
        "watermark_ms",
        when(is_no_longer_late, OK).otherwise(col("status")).alias("status"),
        col("status").alias("global_status"),
    )


def threshold_sweep(
    envelopes: DataFrame,
    delays_ms: Sequence[int] = (0, 10_000, 30_000, 60_000, 120_000),
    refreshes_ms: Sequence[int] = (0, 3_000, 30_000),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count late events for each combination of watermark delay and refresh interval in one pass.

    A refresh interval of 0 updates the watermark after every row.
    """
    classified = classify(envelopes, replace(policy, watermark_delay_ms=0)).filter(
        has_status(OK, LATE)
    )
    classified = classified.selectExpr(
        *ARRIVAL_ORDER, "event_time", "watermark_ms + 1 AS newest_0"
    )
    if intervals_ms := [refresh for refresh in refreshes_ms if refresh]:
        updates = _build_watermark_refreshes(envelopes, intervals_ms)
        classified = with_interval_maxima(
            classified, envelopes, updates, gcd(*intervals_ms)
        )

    agg_exprs = []
    for delay, refresh in product(delays_ms, refreshes_ms):
        trial_policy = replace(policy, watermark_delay_ms=delay)
        watermark = compute_watermark(col(f"newest_{refresh}"), trial_policy)
        late_count = count_if(
            is_late(col("event_time"), watermark, trial_policy)
        ).alias("late")
        field_exprs = (
            f"{delay}L AS delay_ms",
            f"{refresh}L AS refresh_ms",
            "count(*) AS judged",
        )
        agg_exprs.append(struct(*map(expr, field_exprs), late_count))
    counts = classified.agg(array(*agg_exprs).alias("settings")).select(
        inline("settings")
    )
    return counts.withColumn("late_share", try_divide("late", "judged"))


def find_min_watermark_delays(
    envelopes: DataFrame,
    target_percents: Sequence[int] = (1, 2, 5, 10),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find the minimum watermark delay that keeps the late-event rate within each target.

    Each event has a minimum delay at which it is accepted, either because it falls within the
    grace period or because the watermark is not positive. The results are exact quantiles of
    those delays.
    """
    classified = classify(envelopes, replace(policy, watermark_delay_ms=0)).filter(
        has_status(OK, LATE)
    )
    required_delay = when(
        has_status(LATE),
        expr(f"watermark_ms - greatest(event_time + {policy.grace_ms}, 0)"),
    ).otherwise(0)

    agg_exprs = []
    for target in target_percents:
        late_count = when(
            is_at_or_above_percentile(100 - target), col("total") - col("at_most")
        )
        agg_exprs.append(
            struct(
                lit(target).alias("target_percent"),
                zeroifnull(percentile(100 - target)).alias("delay_ms"),
                zeroifnull(F.max("total")).alias("judged"),
                zeroifnull(F.max(late_count)).alias("late"),
            )
        )
    quantiles = build_cumulative_distribution(classified, (), required_delay).agg(
        array(*agg_exprs).alias("targets")
    )
    return quantiles.select(inline("targets"))


def _build_watermark_refreshes(
    envelopes: DataFrame, intervals_ms: Sequence[int]
) -> DataFrame:
    """Return the event-time maxima applied at each periodic refresh, one column per interval."""
    max_event_times = (
        envelopes.filter(is_usable())
        .groupBy(floor_to_multiple("arrival_ms", gcd(*intervals_ms)).alias("from_ms"))
        .agg(F.max("event_time").alias("newest"))
        .withColumn("every", explode(lit(list(intervals_ms))))
    )
    return max_event_times.selectExpr(
        "from_ms - pmod(from_ms, every) + every AS at_ms",
        *[
            f"if(every = {interval}, newest, null) AS newest_{interval}"
            for interval in intervals_ms
        ],
    )
