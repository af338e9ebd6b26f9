"""Tests for event classification and the reports that aggregate its outcomes."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetsieve import Policy, classify
from fleetsieve.plans import outcomes, watermarks
from tests import one_by_one
from tests.made_up import BOUNDARY_CASES, T0, make_boundary_envelopes, envelope
from tests.one_by_one import filter_by_status
from tests.support import assert_rows_equal, collect_dicts, frame, group_rows


def statuses(spark, rows, *policy):
    classified_df = classify(frame(spark, "envelopes", rows), *policy)
    return [
        row["status"]
        for row in sorted(
            collect_dicts(classified_df), key=one_by_one.arrival_order_key
        )
    ]


def test_classifies_boundary_cases(spark):
    assert statuses(spark, make_boundary_envelopes()) == [
        case[-1] for case in BOUNDARY_CASES
    ]


def test_duplicate_does_not_extend_retention(spark):
    rows = [envelope(n, n * 200_000) for n in range(3)]
    assert statuses(spark, rows) == ["OK", "DUP", "OK"]


def test_no_events_are_late_until_watermark_is_positive(spark):
    event_times = [30_001, -(10**6), 30_002, -(10**6)]
    rows = [
        envelope(n, n, str(n), event_time=time_ms - T0)
        for n, time_ms in enumerate(event_times)
    ]
    assert statuses(spark, rows) == ["OK", "OK", "OK", "LATE"]


def test_extreme_event_times_do_not_overflow(spark):
    event_times = [-(2**63), -(2**63), 2**63 - 1, -(2**63)]
    rows = [
        envelope(n, n, str(n), event_time=time_ms - T0)
        for n, time_ms in enumerate(event_times)
    ]
    assert statuses(spark, rows) == ["OK", "OK", "OK", "LATE"]


def test_policy_rejects_invalid_durations():
    with pytest.raises(ValueError):
        Policy(retention_ms=0)
    with pytest.raises(ValueError):
        Policy(grace_ms=-1)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    durations=st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(1, 40)),
    size=st.integers(0, 300),
    partitions=st.integers(1, 5),
    rng=st.randoms(use_true_random=True),
)
def test_classify_matches_reference_on_random_input(
    spark, durations, size, partitions, rng
):
    rows = []
    for envelope_id in rng.sample(range(size), size):
        arrival_offset_ms = rng.randrange(100)
        event_id = rng.choice(["hot", "hot", str(rng.randrange(20)), None])
        vehicle_id = rng.choice("ab")
        event_time = arrival_offset_ms - rng.randrange(15)
        rows.append(
            envelope(envelope_id, arrival_offset_ms, event_id, vehicle_id, event_time)
        )
    classified_df = classify(
        frame(spark, "envelopes", rows).repartition(partitions), Policy(*durations)
    )
    expected = one_by_one.classify(rows, *durations)
    assert_rows_equal(
        classified_df.select("envelope_id", "status", "watermark_ms"), expected
    )


def test_vehicle_counters(spark, tables):
    valid_rows = filter_by_status(tables.judged_deliveries, "OK", "DUP", "LATE")
    expected = [
        (
            vehicle_id,
            *[len(filter_by_status(rows, status)) for status in ("OK", "DUP", "LATE")],
        )
        for vehicle_id, rows in group_rows(valid_rows, "vehicle_id").items()
    ]
    assert_rows_equal(outcomes.vehicle_counters(spark, tables.path), expected)


def test_throughput_by_minute(spark, tables):
    expected = []
    rows_by_minute = group_rows(
        tables.judged_deliveries, lambda row: row["arrival_ms"] // 60_000 * 60_000
    )
    for minute, rows in rows_by_minute.items():
        counts = [
            len(filter_by_status(rows, status))
            for status in ("OK", "DUP", "LATE", "DLQ")
        ]
        counts_by_second = Counter(row["arrival_ms"] // 1000 for row in rows)
        expected.append((minute, len(rows), *counts, max(counts_by_second.values())))
    assert_rows_equal(outcomes.throughput_by_minute(spark, tables.path), expected)


def test_quarantine_reclassifies_after_each_vehicle_removal(spark, tables):
    remaining, expected = tables.rows("envelopes"), []
    late_rows = filter_by_status(tables.judged_envelopes, "LATE")
    while len(expected) < 5:
        falsely_late_rows = [
            row for row in late_rows if row["event_time"] >= row["arrival_ms"] - 75_001
        ]
        caused_late_counts = Counter(
            row["setter"]["vehicle_id"] for row in falsely_late_rows
        )
        if not caused_late_counts:
            break
        quarantined_id = min(
            caused_late_counts,
            key=lambda vehicle_id: (-caused_late_counts[vehicle_id], vehicle_id),
        )
        remaining = [row for row in remaining if row["vehicle_id"] != quarantined_id]
        late_count_before, late_rows = len(late_rows), filter_by_status(
            one_by_one.classify(remaining), "LATE"
        )
        expected.append(
            (
                len(expected) + 1,
                quarantined_id,
                caused_late_counts[quarantined_id],
                late_count_before,
                len(late_rows),
            )
        )
    assert_rows_equal(watermarks.fast_clock_quarantine(spark, tables.path), expected)


def test_inspection_sample_weights_sum_to_population(spark, tables):
    rows_by_id = {row["envelope_id"]: row for row in tables.judged_envelopes}
    population = Counter(row["status"] for row in tables.judged_envelopes)
    sample_df = outcomes.inspection_sample(spark, tables.path)
    sampled_rows = [
        rows_by_id[envelope_id]
        for envelope_id in {row["envelope_id"] for row in collect_dicts(sample_df)}
    ]
    sample_sizes = Counter(row["status"] for row in sampled_rows)
    assert sample_sizes == {
        status: min(count, 100) for status, count in population.items()
    }

    def get_weight_columns(status):
        return {
            "population": population[status],
            "weight": population[status] / sample_sizes[status],
        }

    assert_rows_equal(
        sample_df, [row | get_weight_columns(row["status"]) for row in sampled_rows]
    )


def test_inspection_sample_is_deterministic_per_seed(spark, awkward):
    first_ids, same_seed_ids, other_seed_ids = (
        {
            row["envelope_id"]
            for row in collect_dicts(
                outcomes.inspection_sample(spark, awkward.path, seed)
            )
        }
        for seed in (1, 1, 2)
    )
    assert first_ids == same_seed_ids != other_seed_ids
