"""Cluster vehicles by connection failure pattern: retries, late or out-of-order messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from fleetsieve.models.kmeans import fit_centres, nearest_centre
from fleetsieve.operators.classify import classify
from fleetsieve.operators.counters import count_by_vehicle
from fleetsieve.policy import DEFAULT_POLICY, Policy
from fleetsieve.reports.connectivity import build_vehicle_substreams
from fleetsieve.session import create_literal_df
from fleetsieve.workspace import stage

FEATURE_COLUMNS = ("dup_share", "late_share", "disorder_share")


def link_profiles(
    envelopes: DataFrame, min_messages: int = 20, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute duplicate, late and out-of-order rates for vehicles with at least `min_messages`."""
    message_counts = (
        build_vehicle_substreams(envelopes)
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("messages"),
            expr("count_if(behind_ms IS DISTINCT FROM 0) AS disordered"),
        )
    )
    return (
        count_by_vehicle(classify(envelopes, policy))
        .join(message_counts.filter(col("messages") >= min_messages), "vehicle_id")
        .selectExpr(
            "vehicle_id",
            "messages",
            "duplicates / messages AS dup_share",
            "late / messages AS late_share",
            "disordered / messages AS disorder_share",
        )
    )


def cluster_vehicles(
    envelopes: DataFrame, centres_path: str, num_clusters: int = 4
) -> DataFrame:
    """Assign a `cluster_no` to each link profile and write the centres to `centres_path`."""
    profiles = stage(link_profiles(envelopes), "link-profiles")
    centres = fit_centres(profiles, FEATURE_COLUMNS, num_clusters)
    records = [
        dict(zip(FEATURE_COLUMNS, centre), cluster_no=n)
        for n, centre in enumerate(centres.tolist())
    ]
    schema = ", ".join(
        ["cluster_no int", *[f"{name} double" for name in FEATURE_COLUMNS]]
    )
    create_literal_df(envelopes.sparkSession, records, schema).write.parquet(
        centres_path
    )
    return profiles.withColumn("cluster_no", nearest_centre(centres, FEATURE_COLUMNS))
