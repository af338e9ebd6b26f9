"""Tests that jobs tolerate extreme timestamps, since producers can send any 64-bit value."""

import pytest

from fleetsieve.operators import faults as inject
from fleetsieve.operators.faults import FaultMix
from fleetsieve.plans import faults, fleet, storage, streams
from fleetsieve.sources.tables import read_table
from tests.made_up import T0, delivery, envelope, stored
from tests.support import InputTables, assert_rows_equal

LOWEST, HIGHEST = -(2**63), 2**63 - 1
BOUNDARY_TIMESTAMPS = [LOWEST, T0, HIGHEST]


def floor_in_range(timestamp, window_ms):
    start = timestamp // window_ms * window_ms
    return start if start >= LOWEST else start + window_ms


@pytest.fixture(scope="module")
def extreme(tmp_path_factory):
    def with_timestamps(row, ts):
        return row | {"event_time": ts, "ingest_time": ts}

    envelopes = [
        with_timestamps(envelope(n, n, f"new-{n}"), ts)
        for n, ts in enumerate([*BOUNDARY_TIMESTAMPS, LOWEST])
    ]
    return InputTables.write(
        tmp_path_factory.mktemp("extreme"),
        envelopes=envelopes,
        deliveries=map(delivery, envelopes),
        stored_events=[
            with_timestamps(stored(f"old-{n}", 0), ts)
            for n, ts in enumerate(BOUNDARY_TIMESTAMPS)
        ],
    )


def test_event_time_windows_handle_extreme_timestamps(spark, extreme):
    expected = [(floor_in_range(ts, 60_000), "LOCATION", 1, 1) for ts in (LOWEST, T0)]
    assert_rows_equal(streams.stream_event_time_windows(spark, extreme.path), expected)


def test_hourly_rollup_and_backfill_handle_extreme_timestamps(spark, extreme):
    hours_df = fleet.vehicle_hourly_rollup(spark, extreme.path).select("hour_start_ms")
    assert_rows_equal(
        hours_df, [(floor_in_range(ts, 3_600_000),) for ts in BOUNDARY_TIMESTAMPS]
    )
    backfill_df = storage.late_event_backfill(spark, extreme.path)
    assert_rows_equal(backfill_df, [("v1", floor_in_range(LOWEST, 3_600_000), 2, 1, 3)])


def test_fault_injection_does_not_overflow_timestamps(spark, extreme):
    events_df = read_table(spark, extreme.path, "stored_events")
    config = FaultMix(
        late_rate=1, late_by_ms=(9, 9), duplicate_rate=1, resend_after_ms=(9, 9)
    )
    backdated_df = inject.backdate(events_df, config).select("event_time")
    assert_rows_equal(backdated_df, [(LOWEST,), (T0 - 9,), (HIGHEST - 9,)])
    duplicates_df = (
        inject.resend(events_df, config).filter("copy_no = 1").select("ingest_time")
    )
    assert_rows_equal(duplicates_df, [(LOWEST + 9,), (T0 + 9,), (HIGHEST,)])


def test_fault_model_handles_extreme_timestamps(spark, extreme):
    predictions_df = faults.fault_label_classifier(spark, extreme.path)
    assert_rows_equal(
        predictions_df, [(i, "unlabelled", None, "NONE") for i in range(4)]
    )
