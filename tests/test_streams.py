"""Tests for state, micro-batch boundaries and restarts in the single-purpose streaming jobs."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from fleetsieve import decode
from fleetsieve.operators import skew
from fleetsieve.plans import streams_sql
from fleetsieve.sinks.dead_letters import to_kafka_records, build_dead_letters
from fleetsieve.sinks.versioned import VersionedTable
from fleetsieve.sources.streams import Topic, records_to_deliveries, stream_files
from fleetsieve.streaming import event_time_jobs, live_tables, outcome_jobs, raw_jobs
from fleetsieve.streaming.send_matching import SendMatcher
from fleetsieve.streaming.sessions import start_connection_sessions
from fleetsieve.streaming.triggers import state_path
from tests.made_up import T0, delivery, envelope
from tests.support import assert_rows_equal, collect_dicts, frame


class FileStreamHarness:
    """An appendable file source, with output and checkpoint paths for the job that reads it."""

    def __init__(self, spark, base_dir, table):
        self.spark, self.table = spark, table
        self.source, self.output, self.checkpoint = (
            str(base_dir / name) for name in (table, "output", "checkpoint")
        )

    def add(self, rows):
        frame(self.spark, self.table, rows).write.mode("append").parquet(self.source)
        return stream_files(self.spark, self.source, self.table)

    def run(self, start_job, rows):
        query = start_job(self.add(rows), self.output, self.checkpoint)
        assert query.awaitTermination(300)
        return query

    def state(self, name):
        return VersionedTable(self.spark, state_path(self.checkpoint, name)).latest()


def pieces(rows):
    """Split rows into three batches, with one boundary inside the same-millisecond burst."""
    first_end = len(rows) // 5
    second_end = len(rows) // 2
    return rows[:first_end], rows[first_end:second_end], rows[second_end:]


@pytest.mark.parametrize(
    ("start_job", "read", "sql"),
    [
        (outcome_jobs.start_deduplication, "read_all", streams_sql.STREAM_DEDUP_TTL),
        (
            event_time_jobs.start_window_counts,
            "read_all",
            streams_sql.STREAM_EVENT_TIME_WINDOWS,
        ),
        (
            event_time_jobs.start_reordering,
            "read_all",
            streams_sql.STREAM_REORDER_EVENTS,
        ),
        (live_tables.start_vehicle_state, "latest", streams_sql.STREAM_VEHICLE_STATE),
        (
            live_tables.start_dead_letter_rates,
            "latest",
            streams_sql.STREAM_DEAD_LETTER_RATE,
        ),
    ],
    ids=[
        "deduplication",
        "windows",
        "reordering",
        "vehicle_state",
        "dead_letter_rates",
    ],
)
def test_output_is_unaffected_by_batch_boundaries_and_crash_after_write(
    spark, awkward, tmp_path, monkeypatch, start_job, read, sql
):
    # Lower the threshold so that hot-key detection also runs on these small batches.
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 100)
    original_publish = VersionedTable.publish

    def publish_and_crash(table, *args):
        version_dir = original_publish(table, *args)
        if (tmp_path / "output" / "version=1").exists():
            raise OSError("made-up crash")
        return version_dir

    harness = FileStreamHarness(spark, tmp_path, "envelopes")
    first_batch, second_batch, third_batch = pieces(awkward.judged_envelopes)
    harness.run(start_job, first_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(VersionedTable, "publish", publish_and_crash)
        harness.run(start_job, second_batch)
    harness.run(start_job, third_batch)

    expected = awkward.sql(sql)
    result_df = getattr(VersionedTable(spark, harness.output), read)()
    assert_rows_equal(result_df.select(*expected.column_names), expected.to_pylist())


def test_idle_vehicle_event_ids_are_evicted_from_state(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "envelopes")
    harness.run(
        outcome_jobs.start_deduplication,
        [envelope(0, 0, "a", "silent"), envelope(1, 1, "b")],
    )
    harness.run(outcome_jobs.start_deduplication, [envelope(2, 300_000, "c")])
    assert_rows_equal(harness.state("remembered").select("event_id"), [("b",), ("c",)])


def test_window_closes_exactly_when_its_last_timestamp_becomes_late(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "envelopes")
    windows = VersionedTable(spark, harness.output)
    harness.run(
        event_time_jobs.start_window_counts,
        [envelope(0, 0, "a"), envelope(1, 135_000, "b")],
    )
    assert windows.read_all().isEmpty()
    boundary_event = envelope(2, 135_000, "c", "v2", event_time=59_999)
    harness.run(
        event_time_jobs.start_window_counts, [boundary_event, envelope(3, 135_001, "d")]
    )
    assert_rows_equal(windows.read_all(), [(T0, "LOCATION", 2, 2)])
    assert_rows_equal(
        harness.state("open_windows").select("window_start_ms"), [(T0 + 120_000,)]
    )


def make_delivery(delivery_id, arrival_ms, key):
    return delivery(envelope(delivery_id, arrival_ms), msg_key=key, msg_value="é")


def test_session_closes_and_is_evicted_once_gap_is_exceeded(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "deliveries")
    sessions = VersionedTable(spark, harness.output)
    harness.run(
        start_connection_sessions,
        [make_delivery(0, 0, "a"), make_delivery(1, 120_000, None)],
    )
    boundary_delivery = make_delivery(2, 120_000, "a")
    harness.run(
        start_connection_sessions, [boundary_delivery, make_delivery(3, 240_000, None)]
    )
    assert sessions.read_all().isEmpty()
    harness.run(start_connection_sessions, [make_delivery(4, 240_001, None)])
    assert_rows_equal(sessions.read_all(), [("a", T0, T0 + 120_000, 2, 4)])
    assert harness.state("open_sessions").filter("msg_key IS NOT NULL").isEmpty()


def test_consumer_lag_does_not_split_session(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "deliveries")
    harness.run(start_connection_sessions, [make_delivery(0, 1_000_000, None)])
    for step in 1, 2, 3:
        recent_delivery = make_delivery(step, 1_000_000 + 50_000 * step, None)
        harness.run(
            start_connection_sessions,
            [recent_delivery, make_delivery(10 + step, 50_000 * step, "slow")],
        )
    harness.run(start_connection_sessions, [make_delivery(4, 2_000_000, None)])
    expected = [("slow", T0 + 50_000, T0 + 150_000, 3, 6)]
    assert_rows_equal(VersionedTable(spark, harness.output).read_all(), expected)


def test_delayed_dead_letter_is_counted_in_all_five_sliding_windows(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "envelopes")
    for batch in [envelope(0, 0)], [envelope(1, 1_000_000)], [envelope(2, 2_000_000)]:
        harness.run(live_tables.start_dead_letter_rates, batch)
    harness.run(live_tables.start_dead_letter_rates, [envelope(3, 1, event_id=None)])
    early_windows_df = (
        VersionedTable(spark, harness.output)
        .latest()
        .filter(f"window_start_ms <= {T0}")
    )
    assert_rows_equal(
        early_windows_df, [(T0 - 60_000 * n, 0, 2, 1, 0.5, True) for n in range(5)]
    )


def test_archive_stores_each_message_exactly_once_across_restarts(
    spark, awkward, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, "deliveries")
    for batch in pieces(awkward.rows("deliveries")):
        harness.run(raw_jobs.start_archive, batch)
    archive_df = raw_jobs.read_archive(spark, harness.output)
    assert_rows_equal(archive_df.drop("hour_start_ms"), awkward.rows("deliveries"))
    assert (tmp_path / "output" / f"hour_start_ms={T0}").is_dir()


@pytest.mark.parametrize("ahead", ["sends", "deliveries"])
def test_send_matching_when_either_stream_runs_ahead(spark, awkward, tmp_path, ahead):
    logs = {
        "sends": sorted(awkward.rows("producer_log"), key=lambda row: row["sent_ms"]),
        "deliveries": awkward.judged_deliveries,
    }
    batches_by_stream = {
        name: [*pieces(rows), []] if name == ahead else [[], *pieces(rows)]
        for name, rows in logs.items()
    }
    sends = FileStreamHarness(spark, tmp_path, "producer_log")
    deliveries = FileStreamHarness(spark, tmp_path, "deliveries")
    for send_batch, delivery_batch in zip(*batches_by_stream.values()):
        matcher = SendMatcher(spark, sends.output, sends.checkpoint)
        assert matcher.start(
            sends.add(send_batch), deliveries.add(delivery_batch)
        ).awaitTermination(300)

    expected = awkward.sql(streams_sql.STREAM_SEND_MATCHING).to_pylist()
    assert matcher.verdicts.read_all().count() > 0.9 * len(expected)
    assert matcher.held_deliveries.latest().count() < 0.1 * len(logs["deliveries"])
    matcher.finish()
    matcher.finish()
    assert_rows_equal(matcher.verdicts.read_all(), expected)
    with pytest.raises(RuntimeError, match="finished"):
        matcher.start(sends.add([]), deliveries.add([]))


def test_topic_uri_parsing():
    assert Topic.parse("kafka://a:1,b:2/raw").read_options() == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "raw",
        "startingOffsets": "earliest",
    }
    assert Topic.parse("/some/folder") is None
    with pytest.raises(ValueError):
        Topic.parse("kafka://a:1")


def test_kafka_records_convert_to_deliveries_and_dead_letters(spark):
    arrival_time = datetime.fromtimestamp(T0 / 1000, UTC)
    # Synthetic records in the Kafka connector's schema; one value is invalid UTF-8.
    records_df = spark.createDataFrame(
        [(b"v1", b"\xff{", 0, 7, arrival_time), (None, None, 1, 7, arrival_time)],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    deliveries_df = records_to_deliveries(records_df)
    assert_rows_equal(
        deliveries_df,
        [(7 << 16, 0, T0, "v1", "\ufffd{"), ((7 << 16) + 1, 1, T0, None, None)],
    )

    dlq_records_df = to_kafka_records(build_dead_letters(decode(deliveries_df)))
    assert dlq_records_df.columns == ["value", "headers"]
    for record in collect_dicts(dlq_records_df):
        assert f'"event_id":"POISON-{T0}"' in record["value"]
        assert {"key": "reason", "value": b"undecodable"} in record["headers"]
