"""Exact quantiles of integers, for groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from fleetsieve.operators.ordering import Ordering, running_sum
from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.workspace import stage


def build_cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value: Column | str
) -> DataFrame:
    """Return a cumulative histogram with one row per group and distinct non-null `value`.

    `frequency` is the value's row count, `at_most` the cumulative count and `total` the group's
    count. Rows are pre-aggregated before the shuffle, so only distinct values are sorted.
    """
    histogram = stage(
        df.withColumn("value", col(value) if isinstance(value, str) else value)
        .filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(count("*").alias("frequency")),
        "histogram",
    )
    sample = KeySample.draw(histogram, keys, ["value"])
    cumulative = Ordering.from_sample(sample).scan(
        histogram, at_most=running_sum(col("frequency"))
    )
    totals = histogram.groupBy(*keys).agg(F.sum("frequency").alias("total"))
    return (
        salted_lookup_join(cumulative, totals, sample)
        if keys
        else cumulative.withColumn("total", totals.scalar())
    )


def is_at_or_above_percentile(percent: int) -> Column:
    """Return whether a `build_cumulative_distribution` row is at or above the given percentile."""
    return expr(f"at_most * 100 >= total * {int(percent)}")


def percentile(percent: int) -> Column:
    """Aggregate a cumulative distribution to the value at rank ceil(total * percent / 100)."""
    return F.min(when(is_at_or_above_percentile(percent), col("value")))
