"""End-to-end tests for the streaming job. The malformed messages are synthetic."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from fleetsieve import Policy, classify, decode
from fleetsieve.operators.counters import count_by_vehicle, counter_snapshots
from fleetsieve.plans import streams, whole_job
from fleetsieve.sinks.database import Database, read_events
from fleetsieve.sinks.job_outputs import JobOutputs
from fleetsieve.sources.tables import read_table
from fleetsieve.workspace import stage
from tests import one_by_one
from tests.made_up import make_boundary_envelopes, delivery, envelope
from tests.one_by_one import filter_by_status
from tests.support import InputTables, assert_rows_equal, collect_dicts, statuses


def test_routes_valid_duplicate_and_malformed_messages_across_restart(
    spark, send, tmp_path
):
    database = Database.embedded(str(tmp_path / "events.db"))
    valid = [
        delivery(envelope(n, 50 * n, f"normal-{n}", f"v{n % 3}")) for n in range(100)
    ]
    duplicates = [delivery(envelope(n, 50 * n, "repeated")) for n in range(100, 120)]
    malformed = [
        delivery(envelope(n, 50 * n), msg_value="{broken json!!}")
        for n in range(120, 125)
    ]
    outputs = send(valid + duplicates + malformed, database=database)
    assert outputs.events.read().count() == 101
    assert (
        outputs.events.read().filter("event_id = 'repeated'").first().envelope_id == 100
    )
    assert outputs.duplicates.read_all().count() == 19
    assert outputs.dead_letters.read_all().count() == 5

    next_batch = [delivery(envelope(n, 100 * n, f"later-{n}")) for n in range(200, 250)]
    outputs = send(
        [*next_batch, delivery(envelope(250, 25_000, "repeated"))], database=database
    )
    assert outputs.events.read().count() == 151 and outputs.events.repeated_ids() == 0
    assert_rows_equal(
        read_events(spark, database), collect_dicts(outputs.events.read())
    )
    assert outputs.metrics.totals() == {
        "events_processed": 151,
        "events_duplicate": 20,
        "events_late": 0,
        "events_dlq": 5,
        "events_received": 176,
    }


def test_deduplicates_large_batch(send):
    unique = [delivery(envelope(n, n, f"bulk-{n}", f"v{n % 3}")) for n in range(50_000)]
    duplicates = [
        delivery(envelope(n, n, f"copy-{n % 1000}")) for n in range(50_000, 55_000)
    ]
    outputs = send(unique + duplicates)
    assert (
        outputs.events.read().count() == 51_000 and outputs.events.repeated_ids() == 0
    )
    assert outputs.metrics.totals()["events_duplicate"] == 4_000


def test_stream_job_populates_target_table(spark, tables):
    expected = one_by_one.store([], filter_by_status(tables.judged_deliveries, "OK"))
    assert_rows_equal(
        whole_job.telemetry_stream_job(spark, tables.path), expected.values()
    )


def test_all_outputs_are_correct_after_crash_recovery(spark, tables, tmp_path):
    classified = tables.judged_deliveries
    history = tables.rows("stored_events")
    result_df = whole_job.telemetry_stream_restart(spark, tables.path, str(tmp_path))
    assert_rows_equal(result_df, one_by_one.outcomes(classified, history))

    outputs = JobOutputs(spark, str(tmp_path))
    expected = one_by_one.store(history, filter_by_status(classified, "OK"))
    assert_rows_equal(outputs.events.read_marking_new(), expected.values())
    assert_rows_equal(outputs.late.read_all(), filter_by_status(classified, "LATE"))
    assert_rows_equal(
        outputs.duplicates.read_all(), filter_by_status(classified, "DUP")
    )
    assert_rows_equal(
        outputs.audit.read().select("status"),
        filter_by_status(classified, "OK", "LATE", "DUP"),
    )
    assert outputs.metrics.totals() == one_by_one.totals(classified)

    decoded_df = stage(decode(read_table(spark, tables.path, "deliveries")), "decoded")
    batch_df = stage(classify(decoded_df), "classified")
    assert_rows_equal(
        outputs.vehicle_counters.latest(), collect_dicts(count_by_vehicle(batch_df))
    )
    assert_rows_equal(
        outputs.snapshots.read_all(), collect_dicts(counter_snapshots(batch_df))
    )


def test_validation_passes_all_seven_checks(spark, tables):
    classified = tables.judged_deliveries
    arrival_times = [row["arrival_ms"] for row in classified] or [0]
    target_rows = one_by_one.store([], filter_by_status(classified, "OK")).values()
    midpoint_ms = (arrival_times[0] + arrival_times[-1]) // 2
    expected_counts = {
        "stored_rows": len(target_rows),
        "duplicates_suppressed": len(filter_by_status(classified, "DUP")),
        "duplicate_counter": len(filter_by_status(classified, "DUP")),
        "dead_letters": len(filter_by_status(classified, "DLQ")),
        "dlq_counter": len(filter_by_status(classified, "DLQ")),
        "stored_after_restart": sum(
            row["arrival_ms"] > midpoint_ms for row in target_rows
        ),
        "repeated_ids": 0,
    }
    expected = [(name, count, count, True) for name, count in expected_counts.items()]
    assert_rows_equal(whole_job.validation_run(spark, tables.path), expected)


def test_validation_reports_all_checks_when_one_fails(spark, tmp_path, monkeypatch):
    original_route = JobOutputs.route

    def route_without_duplicates(outputs, classified_df):
        return original_route(outputs, classified_df.filter("status != 'DUP'"))

    monkeypatch.setattr(JobOutputs, "route", route_without_duplicates)
    tables = InputTables.write(
        tmp_path, deliveries=map(delivery, make_boundary_envelopes())
    )
    report_df = whole_job.validation_run(spark, tables.path)
    assert report_df.count() == 7
    assert_rows_equal(
        report_df.filter("NOT passed"), [("duplicates_suppressed", 3, 0, False)]
    )


def test_database_only_target_recovers_from_crash(spark, tables, tmp_path):
    classified = tables.judged_deliveries
    expected = one_by_one.store(
        tables.rows("stored_events"), filter_by_status(classified, "OK")
    )
    result_df = whole_job.telemetry_database_job(spark, tables.path, str(tmp_path))
    assert_rows_equal(result_df, expected.values())
    assert not (tmp_path / "events").exists()
    assert_rows_equal(
        JobOutputs(spark, str(tmp_path)).outcomes().select("envelope_id", "status"),
        classified,
    )


def test_checkpoint_retains_two_versions_per_state_table_and_no_messages(
    send, tmp_path
):
    for i in range(6):
        send([delivery(envelope(i, i, str(i)))], by_partition=True)
    table_dirs = (tmp_path / "checkpoint" / "tables").iterdir()
    versions = {
        table_dir.name: sorted(v.name for v in table_dir.glob("version=*"))
        for table_dir in table_dirs
    }
    state_tables = ("progress", "remembered", "partition_progress")
    assert versions == dict.fromkeys(state_tables, ["version=4", "version=5"])


def test_metrics_export(spark, tables):
    expected = one_by_one.totals(tables.judged_deliveries).items()
    assert_rows_equal(streams.metrics_export_job(spark, tables.path), expected)


def test_benchmark_times_every_batch(spark, awkward):
    batches = collect_dicts(whole_job.throughput_benchmark(spark, awkward.path))
    assert sum(row["messages"] for row in batches) == len(awkward.judged_deliveries)
    assert any(row["after_restart"] for row in batches)
    for row in batches:
        assert (
            0 < row["store_write_ms"] <= row["new_data_after_ms"] <= row["elapsed_ms"]
        )


def test_detects_out_of_order_duplicate(send):
    send([delivery(envelope(1, 9_000, "a"))])
    outputs = send([delivery(envelope(0, 1_000, "a"))])
    assert statuses(outputs) == {1: "OK", 0: "DUP"}


def test_new_checkpoint_cannot_reuse_existing_output(send):
    send([delivery(envelope(0, 0))])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        send([delivery(envelope(1, 1, "b"))], checkpoint="fresh")


def test_live_job_classifies_each_message_exactly_once(spark, awkward, tmp_path):
    started_ms = time.time() * 1000
    outcomes = collect_dicts(
        whole_job.live_wall_clock_job(spark, awkward.path, str(tmp_path))
    )
    classified = awkward.judged_deliveries

    def get_dlq_flags(rows):
        return sorted((row["delivery_id"], row["status"] == "DLQ") for row in rows)

    assert get_dlq_flags(outcomes) == get_dlq_flags(classified)
    classified_without_expiry = one_by_one.classify(classified, retention=10**12)
    assert {row["delivery_id"] for row in filter_by_status(outcomes, "DUP")} == {
        row["delivery_id"] for row in filter_by_status(classified_without_expiry, "DUP")
    }
    dead_letters_df = JobOutputs(spark, str(tmp_path)).dead_letters.read_all()
    for row in collect_dicts(dead_letters_df.filter("reason = 'undecodable'")):
        assert (
            started_ms
            <= int(row["event_id"].removeprefix("POISON-"))
            <= time.time() * 1000
        )


@pytest.mark.parametrize(
    ("patience_ms", "copy", "straggler"), [(3_600_000, "DUP", "OK"), (1, "OK", "LATE")]
)
def test_wall_clock_expires_ids_and_marks_partitions_idle(
    send, patience_ms, copy, straggler
):
    def make_delivery(partition, delivery_id, event_id, event_time):
        return delivery(
            envelope(
                delivery_id, 0, event_id, "v1", event_time, source_partition=partition
            )
        )

    policy = Policy(retention_ms=patience_ms, idle_after_ms=patience_ms)
    batches = [
        [make_delivery(0, 0, "a", 0), make_delivery(1, 1, "b", 0)],
        [make_delivery(0, 2, "c", 500_000)],
        [make_delivery(0, 3, "c", 500_000), make_delivery(1, 4, "d", 1_000)],
    ]
    for batch in batches:
        outputs = send(batch, wall_clock=True, policy=policy)
    assert statuses(outputs) == {0: "OK", 1: "OK", 2: "OK", 3: copy, 4: straggler}
