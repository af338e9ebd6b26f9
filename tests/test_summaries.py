"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import Counter

from pyspark.sql.functions import col, md5

from fleetsieve.jobs import summaries
from fleetsieve.operators.bloom import probe_filter
from fleetsieve.operators.frequent import lossy_counts
from fleetsieve.plans import duplicates, operations, storage
from tests import one_by_one
from tests.support import assert_rows_equal, collect_dicts, group_rows, hour_of


def usable(tables):
    return list(filter(one_by_one.is_usable, tables.rows("envelopes")))


def test_latency_quantiles(spark, tables):
    timestamped_rows = [row for row in usable(tables) if row["event_time"] > 0]
    groups = group_rows(
        timestamped_rows, lambda row: (row["source_partition"], hour_of(row))
    )
    groups |= group_rows(timestamped_rows, lambda row: (row["source_partition"], None))
    for row in collect_dicts(operations.approx_latency_quantiles(spark, tables.path)):
        group = groups.pop((row["source_partition"], row["hour_start_ms"]))
        latencies = sorted(event["arrival_ms"] - event["event_time"] for event in group)
        assert row["samples"] == len(latencies)
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile / 100 - 0.002) * len(latencies)), 1)
            max_rank = min(
                math.ceil((percentile / 100 + 0.002) * len(latencies) + 1),
                len(latencies),
            )
            assert (
                latencies[min_rank - 1]
                <= row[f"p{percentile}_ms"]
                <= latencies[max_rank - 1]
            )
    assert not groups


def test_distinct_counts(spark, tables):
    groups = group_rows(usable(tables), hour_of) | {None: usable(tables)}
    for row in collect_dicts(operations.approx_distinct_counts(spark, tables.path)):
        group = groups.pop(row["hour_start_ms"])
        assert row["messages"] == len(group)
        source_columns = {
            "distinct_events": "event_id",
            "distinct_vehicles": "vehicle_id",
        }
        for estimate_column, source_column in source_columns.items():
            exact_count = len({event[source_column] for event in group})
            assert abs(row[estimate_column] - exact_count) <= 0.05 * exact_count + 2
    assert not groups


def test_retry_storms(spark, tables):
    exact_counts = Counter(
        (row["vehicle_id"], row["event_id"]) for row in usable(tables)
    )
    threshold = max(10, exact_counts.total() / 10_000)
    storms = collect_dicts(duplicates.approx_retry_storms(spark, tables.path))
    estimates = {(row["vehicle_id"], row["event_id"]): row["copies"] for row in storms}
    assert {
        key for key, count in exact_counts.items() if count >= threshold
    } <= estimates.keys()
    for key, count in estimates.items():
        assert (
            exact_counts[key] >= threshold / 2
            and abs(count - exact_counts[key]) <= threshold / 2
        )


def test_lossy_counts_omit_rare_keys_within_error_bound(spark):
    total, inverse_epsilon = 30_000, 200
    keys_df = spark.range(0, total, 1, 4).selectExpr(
        "int(30000 / (1 + pmod(hash(id), 30000))) AS key"
    )
    exact_counts = dict(keys_df.groupBy("key").count().collect())
    estimates = dict(lossy_counts(keys_df, ["key"], inverse_epsilon).collect())
    assert len(estimates) < len(exact_counts) / 5
    assert all(
        0 <= count - estimates.get(key, 0) < total / inverse_epsilon
        for key, count in exact_counts.items()
    )


def test_bloom_filter_has_no_false_negatives(spark, tables):
    stored_ids = {row["event_id"] for row in tables.rows("stored_events")}
    incoming_counts = Counter(row["event_id"] for row in usable(tables))
    result_df = storage.approx_stored_id_filter(spark, tables.path)
    assert_rows_equal(result_df.select("event_id", "copies"), incoming_counts.items())
    negative_ids = {
        row["event_id"]
        for row in collect_dicts(result_df)
        if row["maybe_stored"] is False
    }
    new_ids = incoming_counts.keys() - stored_ids
    assert (
        negative_ids <= new_ids
        and len(new_ids - negative_ids) <= 0.01 * len(new_ids) + 5
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    ids_df = spark.range(200_000).select(
        "id", md5(col("id").cast("string")).alias("event_id")
    )
    id_filter = summaries.write_id_filter(
        ids_df.filter("id < 100000"), str(tmp_path / "filter")
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("filter/*.parquet"))
        < 3 * 100_000
    )
    positives_df = probe_filter(ids_df, "event_id", id_filter, "maybe").filter("maybe")
    assert positives_df.filter("id < 100000").count() == 100_000
    assert positives_df.filter("id >= 100000").count() < 300
