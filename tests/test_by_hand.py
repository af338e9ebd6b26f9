"""Test queries on small synthetic tables against manually calculated results."""

import pytest

from fleetsieve.plans import (
    duplicates,
    faults,
    fleet,
    operations,
    outcomes,
    storage,
    streams,
    watermarks,
)
from tests.made_up import T0, make_boundary_envelopes, envelope, stored
from tests.support import InputTables, assert_rows_equal


@pytest.fixture(scope="module")
def boundary(tmp_path_factory):
    """Write the twelve `BOUNDARY_CASES` and a target table seeded with event IDs C and Z."""
    stored_events = [stored("C", 7, vehicle_id="v9"), stored("Z", 0)]
    data_dir = tmp_path_factory.mktemp("boundary")
    return InputTables.write(
        data_dir, envelopes=make_boundary_envelopes(), stored_events=stored_events
    ).path


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **rows: query(spark, InputTables.write(tmp_path, **rows).path)


def test_duplicate_events_reference_original_envelope(spark, boundary):
    expected = [
        (4, "v2", "D", 3, 1_000, 1, True),
        (7, "v1", "A", 0, 299_999, 1, False),
        (10, "v1", "A", 8, 4_000, 1, False),
    ]
    assert_rows_equal(outcomes.duplicate_events(spark, boundary), expected)


def test_late_events_report_lag_behind_watermark(spark, boundary):
    expected = [
        (3, "D", "v2", "LOCATION", T0 + 124_998, T0 + 169_999, 45_001),
        (9, "D", "v2", "LOCATION", T0 + 124_998, T0 + 169_999, 45_001),
        (11, "E", "v1", "LOCATION", T0 + 200_000, T0 + 369_999, 169_999),
    ]
    assert_rows_equal(outcomes.late_events(spark, boundary), expected)


def test_accepted_events_report_lateness_margin(spark, boundary):
    margins_df = outcomes.accepted_events(spark, boundary).select(
        "envelope_id", "margin_ms"
    )
    assert_rows_equal(
        margins_df, [(0, None), (1, 275_001), (2, 0), (5, 75_001), (8, 75_001)]
    )


def test_status_counters_sum_to_total(spark, boundary):
    expected = [(0, 12, 5, 3, 3, 1), (None, 12, 5, 3, 3, 1)]
    assert_rows_equal(outcomes.pipeline_counters(spark, boundary), expected)


def test_watermark_advances_on_duplicates_but_not_dead_letters(spark, boundary):
    expected = [
        (0, "v1", T0, T0 - 30_001, None, None),
        (1, "v1", T0 + 1_000, T0 + 169_999, 200_000, 1_000),
        (10, "v1", T0 + 304_000, T0 + 369_999, 200_000, 303_000),
    ]
    assert_rows_equal(watermarks.watermark_advances(spark, boundary), expected)


def test_watermark_lag_is_negative_after_future_dated_event(spark, boundary):
    expected = [
        (T0, 5, -167_999, 31_001, -634_995 / 5),
        (T0 + 240_000, 1, 130_000, 130_000, 130_000.0),
        (T0 + 300_000, 4, -64_999, 134_001, 332_004 / 4),
    ]
    assert_rows_equal(watermarks.watermark_lag(spark, boundary), expected)


def test_dedup_state_excludes_keys_expiring_at_last_arrival(spark, boundary):
    expected = [
        ("v1", "A", 8, T0 + 600_000, 1),
        ("v2", "D", 9, T0 + 603_000, 0),
        ("v1", "E", 11, T0 + 605_000, 0),
    ]
    assert_rows_equal(duplicates.dedup_state_snapshot(spark, boundary), expected)


def test_stored_row_growth_counts_only_new_event_ids(spark, boundary):
    expected = [(T0, 4, 2, 4), (T0 + 240_000, 0, 0, 4), (T0 + 300_000, 1, 0, 4)]
    assert_rows_equal(storage.stored_row_growth(spark, boundary), expected)


def test_duplicate_key_audit_combines_stored_and_incoming_events(spark, boundary):
    expected = [
        ("A", 0, 4, 1, 3, T0, T0 + 304_000),
        ("B", 0, 2, 2, 1, T0 + 1_000, T0 + 5_000),
        ("C", 1, 1, 2, 2, T0 + 2_000, T0 + 2_000),
        ("D", 0, 3, 1, 1, T0 + 3_000, T0 + 303_000),
    ]
    assert_rows_equal(duplicates.duplicate_key_audit(spark, boundary), expected)


def test_substreams_ignore_other_vehicles(spark, boundary):
    v1_rows = [
        (0, 1, None, 0),
        (1, 2, 1_000, 0),
        (7, 3, 298_999, 0),
        (8, 4, 1, 0),
        (10, 5, 4_000, 0),
    ]
    v2_rows = [(2, 1, None, 0), (3, 2, 1_000, 1), (4, 3, 1_000, 1), (5, 4, 1_000, 0)]
    last_rows = [(11, 6, 1_000, 200_000), (9, 5, 298_000, 75_002)]
    assert_rows_equal(
        fleet.vehicle_substreams(spark, boundary).drop("vehicle_id"),
        v1_rows + v2_rows + last_rows,
    )


def test_stats_snapshot_due_on_duplicate_is_skipped_not_deferred(run):
    envelopes = [envelope(n, n, f"e{n}") for n in range(202)]
    envelopes[99] = envelope(99, 99, "e0")
    envelopes[120] = envelope(120, 120, "late", event_time=-80_000)
    envelopes[150] = envelope(150, 150, event_id=None)
    expected_line = "[STATS] vehicle=v1 processed=198 duplicates=1 late=1"
    result_df = run(outcomes.vehicle_stats_snapshots, envelopes=envelopes)
    assert_rows_equal(result_df, [(200, "v1", 198, 1, 1, expected_line)])


@pytest.mark.parametrize(
    ("last_arrival", "at_eleven_seconds"),
    [(1_000, (2, 0, 1, T0 - 30_001)), (999, (1, 1, 0, T0 + 469_999))],
)
def test_partition_is_idle_only_after_timeout_is_exceeded(
    run, last_arrival, at_eleven_seconds
):
    lagging_event = envelope(0, last_arrival, "a", event_time=0, source_partition=1)
    leading_event = envelope(1, 10_500, "b", event_time=500_000)
    ticks_df = run(
        watermarks.watermark_idle_partitions, envelopes=[lagging_event, leading_event]
    )
    expected = [(T0 + 11_000, *at_eleven_seconds, T0 + 469_999)]
    assert_rows_equal(ticks_df.filter(f"tick_ms > {T0 + 2_000}"), expected)


def test_audit_log_truncates_ids_and_replaces_newlines(run):
    envelopes = [
        envelope(0, 0, "0123456789", "v\n1"),
        envelope(1, 1, "0123456789", "v\n1", 5),
        envelope(2, 2, "é", event_time=-90_000),
        envelope(3, 3, None),
    ]
    expected = [
        ("OK", f"[OK] 01234567 vehicle=v 1 time={T0}"),
        ("DUP", f"[DUP] 01234567 vehicle=v 1 time={T0 + 5}"),
        ("LATE", f"[LATE] é vehicle=v1 time={T0 - 90_000}"),
    ]
    assert_rows_equal(run(streams.audit_log_job, envelopes=envelopes), expected)


def test_latency_percentiles_use_nearest_rank(run):
    envelopes = [
        envelope(n, 100, event_time=100 - n, ingest_time=T0 + 90) for n in range(1, 22)
    ]
    envelopes.append(envelope(0, 100, ingest_time=0))
    expected = [
        ("LOCATION", "end_to_end", 21, 1, 11, 20, 21, 21, 11.0),
        ("LOCATION", "event_to_ingest", 21, -9, 1, 10, 11, 11, 1.0),
        ("LOCATION", "ingest_to_arrival", 21, 10, 10, 10, 10, 10, 10.0),
    ]
    assert_rows_equal(run(operations.latency_profile, envelopes=envelopes), expected)


def test_sink_write_latency_includes_retries(run):
    columns = (
        "batch_id",
        "attempt",
        "started_ms",
        "finished_ms",
        "batch_rows",
        "outcome",
    )
    attempts = [
        (1, 0, T0, T0 + 30, 50, "timeout"),
        *[(1, 1, T0 + 40, T0 + 70, 50, "ok")] * 2,
        (2, 0, T0 + 5, T0 + 15, 7, "ok"),
        (3, 0, T0 + 9, None, 20, None),
    ]
    writes = [dict(zip(columns, attempt), task_id=1) for attempt in attempts]
    result_df = run(operations.sink_write_latency, sink_writes=writes)
    assert_rows_equal(result_df, [(T0, 3, 4, 1, 57, 10, 70, 70)])


def test_fault_ledger_deduplicates_log_rows(run):
    labels = [None, "DUP", "OOO", "OOO-FLUSH", "LATE", "MALFORMED", "late"]
    sends = [
        {"send_id": n, "producer_id": 7, "sent_ms": T0, "fault": fault}
        for n, fault in enumerate(labels)
    ]
    assert_rows_equal(
        run(faults.fault_ledger, producer_log=sends + sends[:3]),
        [(7, 6, 7, 1, 2, 1, 1)],
    )
