"""Estimate each vehicle's clock offset and drift relative to the broker's clock."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr

from fleetsieve.functions.clock import MINUTE_MS, floor_to_multiple
from fleetsieve.functions.rules import is_usable
from fleetsieve.models.median_slope import median_slopes

MIN_POINTS = 3


def fit_clock_drift(envelopes: DataFrame, bucket_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Estimate `offset_ms` and `drift_ppm` per vehicle; positive means ahead or running fast.

    The lowest-latency message in each time bucket gives the best offset estimate, and medians
    across buckets are robust to clock jumps. Each vehicle contributes one point per bucket,
    regardless of message volume.
    """
    offset_series = (
        envelopes.filter(is_usable() & (col("ingest_time") > 0))
        .groupBy("vehicle_id", floor_to_multiple("arrival_ms", bucket_ms).alias("x"))
        .agg(expr("max(ingest_time - arrival_ms) AS y"))
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("points"),
            expr("sort_array(collect_list(struct(x, y))) AS line"),
        )
        .filter(col("points") >= MIN_POINTS)
    )
    slope = arrow_udf(median_slopes, "double")("line.x", "line.y")
    return offset_series.select(
        "vehicle_id",
        "points",
        expr("sort_array(line.y)[(points - 1) div 2] AS offset_ms"),
        (slope * 1_000_000).alias("drift_ppm"),
    )
