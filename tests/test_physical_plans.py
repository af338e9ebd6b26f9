"""Tests for physical plan properties that only matter at production scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, spark_partition_id

from fleetsieve import classify, decode
from fleetsieve.operators import payloads
from fleetsieve.operators.watermark import with_interval_maxima
from fleetsieve.plans import outcomes
from fleetsieve.session import session_setting
from fleetsieve.sinks.database import Database, repartition_for_connections
from fleetsieve.sinks.event_store import prepare_store_rows
from fleetsieve.sources.tables import read_table
from fleetsieve.workspace import stage
from tests.support import assert_rows_equal, collect_dicts


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan):
    """Return the set of input column names for each shuffle in the plan."""
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_decode_parses_json_once_without_shuffle_or_python_udf(spark, awkward, plan_of):
    decoded_df = decode(read_table(spark, awkward.path, "deliveries"))
    plan = plan_of(
        decoded_df.filter("NOT poison AND event_time > 0 AND event_id != vehicle_id")
    )
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_classify_events_prunes_payload_and_shuffles_keys_once(
    spark, open_tables, plan_of
):
    plan = plan_of(outcomes.classify_events(spark, open_tables("sf0.001").path))
    assert "payload" not in plan and "SinglePartition" not in plan
    assert sum("event_id" in columns for columns in get_shuffled_columns(plan)) == 1


def test_payloads_are_shuffled_once_even_with_hot_key(spark, awkward, plan_of):
    plan = plan_of(classify(read_table(spark, awkward.path, "envelopes")))
    assert sum("payload" in columns for columns in get_shuffled_columns(plan)) == 1


def test_hot_key_duplicates_in_one_millisecond_are_spread_across_tasks(spark):
    events_df = spark.range(240_000).selectExpr(
        "id AS envelope_id",
        "if(id % 3 = 0, 5000, id) AS arrival_ms",
        "if(id % 3 = 0, 'hot', string(id)) AS event_id",
        "'v1' AS vehicle_id",
        "id AS event_time",
        "'SPEED' AS event_type",
    )
    classified_df = classify(stage(events_df, "feed")).withColumn(
        "task", spark_partition_id()
    )
    task_counts = collect_dicts(
        classified_df.groupBy("task").agg(count("status").alias("rows"))
    )
    assert max(task["rows"] for task in task_counts) < 0.2 * 240_000


def test_rules_table_is_broadcast_only_when_small(spark, awkward, plan_of, monkeypatch):
    def get_violations():
        tables = (
            read_table(spark, awkward.path, name)
            for name in ("stored_events", "payload_fields")
        )
        return payloads.with_violations(*tables).select(
            "event_id", inline("violations")
        )

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        broadcast_result_df = get_violations()
        assert "BroadcastExchange" in plan_of(broadcast_result_df)
        monkeypatch.setattr(payloads, "MAX_BROADCAST_RULES", 3)
        assert "BroadcastExchange" not in plan_of(get_violations())
        assert_rows_equal(get_violations(), collect_dicts(broadcast_result_df))


def test_sample_limit_is_applied_before_shuffle(spark, awkward, plan_of):
    plan = plan_of(outcomes.inspection_sample(spark, awkward.path))
    assert re.search(r"Exchange \(\d+\)\n[ +-]*WindowGroupLimit", plan)


def test_deduplication_keeps_full_parallelism_before_database_load(
    spark, awkward, plan_of
):
    prepared_df = prepare_store_rows(read_table(spark, awkward.path, "envelopes"))
    plan = plan_of(
        repartition_for_connections(
            prepared_df, Database("sqlite3", {}, max_connections=2)
        )
    )
    assert re.search(r"Coalesce \(\d+\)\n[ +-]*Exchange", plan)


def test_watermark_join_spreads_one_second_burst_across_tasks(spark):
    columns = "id AS envelope_id", "if(id % 2 = 0, 5000, id * 10) AS arrival_ms"
    events_df = stage(spark.range(100_000).selectExpr(*columns), "feed")
    updates_df = spark.sql("SELECT 0L AS at_ms, 1L AS watermark_ms")
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = with_interval_maxima(events_df, events_df, updates_df, 1_000)
        task_counts = collect_dicts(
            joined_df.groupBy(spark_partition_id()).agg(
                F.sum("watermark_ms").alias("rows")
            )
        )
    assert max(task["rows"] for task in task_counts) < 0.3 * 100_000
