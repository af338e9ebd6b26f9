"""Tests for fault injection and for reconciling injected faults with detected faults."""

import json
import math
from collections import Counter
from operator import itemgetter
from statistics import mean

import pytest

from fleetsieve.operators import faults as inject
from fleetsieve.operators.faults import FaultMix
from fleetsieve.plans import faults
from fleetsieve.sources.tables import read_table
from tests import one_by_one
from tests.support import assert_rows_equal, collect_dicts, group_rows, hour_of

send_order_key = itemgetter("ingest_time", "event_id")


def assert_rate(observed, trials, rate):
    assert abs(observed - trials * rate) <= 5 * math.sqrt(trials * rate) + 1


def pair_with_stored_events(result_df, tables):
    """Pair each result row with its stored event, asserting a one-to-one match on event_id."""
    rows = sorted(collect_dicts(result_df), key=itemgetter("event_id"))
    originals = sorted(tables.rows("stored_events"), key=itemgetter("event_id"))
    assert [row["event_id"] for row in rows] == [row["event_id"] for row in originals]
    return list(zip(rows, originals))


def test_malformed_text_replaces_events(spark, tables):
    pairs = pair_with_stored_events(faults.inject_malformed(spark, tables.path), tables)
    assert_rate(sum(row["fault"] == "MALFORMED" for row, _ in pairs), len(pairs), 0.02)
    for row, event in pairs:
        if row["fault"] == "MALFORMED":
            assert row["msg_key"] == "malformed" and row["msg_value"]
            assert one_by_one.decode(row["msg_value"]) is None
        else:
            text = event.pop("payload_json")
            payload = (
                json.loads(text)
                if isinstance(one_by_one.try_parse_json(text), dict)
                else None
            )
            assert json.loads(row["msg_value"]) == event | {"payload": payload}
            assert (row["fault"], row["msg_key"]) == ("NONE", event["vehicle_id"])


def test_backdating_changes_only_event_time(spark, tables):
    pairs = pair_with_stored_events(faults.inject_late(spark, tables.path), tables)
    assert_rate(sum(row["fault"] == "LATE" for row, _ in pairs), len(pairs), 0.03)
    for row, event in pairs:
        shift_ms = row.pop("shift_ms")
        assert (
            60_000 <= shift_ms <= 120_000
            if row.pop("fault") == "LATE"
            else shift_ms == 0
        )
        assert row == event | {"event_time": event["event_time"] - shift_ms}


def test_duplicates_differ_only_in_ingest_time(spark, tables):
    result_df = faults.inject_duplicates(spark, tables.path)
    assert_rows_equal(
        result_df.filter("copy_no = 0").drop("copy_no"),
        tables.rows("stored_events"),
        (),
    )
    events_by_id = {row["event_id"]: row for row in tables.rows("stored_events")}
    duplicates = collect_dicts(result_df.filter("copy_no != 0"))
    assert_rate(len(duplicates), len(events_by_id), 0.05)
    for duplicate in duplicates:
        event = events_by_id.pop(duplicate["event_id"])
        assert 1 <= duplicate["ingest_time"] - event["ingest_time"] <= 500
        assert duplicate == event | {
            "copy_no": 1,
            "ingest_time": duplicate["ingest_time"],
        }


def test_buffered_events_are_flushed_in_batches_of_ten(spark, tables):
    pairs = pair_with_stored_events(
        faults.inject_out_of_order(spark, tables.path), tables
    )
    rows = sorted((row for row, _ in pairs), key=send_order_key)
    buffered = [row for row in rows if row["fault"] == "OOO"]
    assert_rate(len(buffered), len(rows), 0.1)
    for row in rows:
        if row["fault"] != "OOO":
            assert row["send_ms"] == row["ingest_time"]
            assert row["release_group"] is None and row["release_rank"] is None
    for batch_no, start in enumerate(range(0, len(buffered), 10), 1):
        batch = buffered[start : start + 10]
        send_ms = (batch if len(batch) == 10 else rows)[-1]["ingest_time"]
        assert {(row["release_group"], row["send_ms"]) for row in batch} == {
            (batch_no, send_ms)
        }
        ranks = [row["release_rank"] for row in batch]
        assert sorted(ranks) == list(range(1, len(batch) + 1))
        assert len(batch) < 10 or ranks != sorted(ranks)


@pytest.mark.parametrize(
    "fault",
    [inject.corrupt, inject.backdate, inject.hold_back, inject.resend, inject.degrade],
)
def test_faults_depend_on_seed_not_partitioning(spark, awkward, fault):
    events_df = read_table(spark, awkward.path, "stored_events")
    baseline, repartitioned, reseeded = (
        sorted(map(repr, collect_dicts(fault(df, FaultMix(seed)))))
        for df, seed in ((events_df, 1), (events_df.repartition(7), 1), (events_df, 2))
    )
    assert baseline == repartitioned != reseeded


def test_fault_sampling_is_uniform_and_independent(spark):
    config, trials = FaultMix(), 200_000
    events_df = spark.range(trials).selectExpr("string(id) AS event_id")
    late_df = events_df.filter(config.hits("LATE"))
    shifts = [
        row[0]
        for row in late_df.select(config.amount("shift", config.late_by_ms)).collect()
    ]
    assert_rate(len(shifts), trials, 0.03)
    assert 89_000 < mean(shifts) < 91_000
    assert_rate(late_df.filter(config.hits("DUP")).count(), trials, 0.03 * 0.05)


def test_fault_drill_matches_sequential_buffered_producer(spark, tables, tmp_path):
    result_df = faults.fault_drill(spark, tables.path, str(tmp_path))
    sent = sorted(collect_dicts(result_df), key=itemgetter("message_no"))
    assert [row["message_no"] for row in sent] == list(range(1, len(sent) + 1))
    events = sorted(tables.rows("stored_events"), key=send_order_key)
    rates = {
        "MALFORMED": 0.02,
        "LATE": 0.98 * 0.03,
        "OOO": 0.98 * 0.97 * 0.1,
        "DUP": 0.98 * 0.05,
    }
    for fault, rate in rates.items():
        assert_rate(sum(row["fault"] == fault for row in sent), len(events), rate)

    messages = group_rows(sent, "event_id")
    expected = []
    buffer = []

    def send(rows, send_ms):
        expected.extend(sorted((row["message_no"], send_ms) for row in rows))

    for event in events:
        original, *duplicates = sorted(
            messages[event["event_id"]], key=lambda r: r["fault"] == "DUP"
        )
        shift_ms = event["event_time"] - original["event_time"]
        assert (
            60_000 <= shift_ms <= 120_000
            if original["fault"] == "LATE"
            else shift_ms == 0
        )
        assert [row["event_time"] for row in duplicates] in (
            [],
            [original["event_time"]],
        )
        if original["fault"] != "OOO":
            send([original], event["ingest_time"])
        elif len(buffer := [*buffer, original]) == 10:
            send(buffer, event["ingest_time"])
            buffer = []
        send(duplicates, event["ingest_time"])
        if event is events[-1]:
            send(buffer, event["ingest_time"])
    assert [(row["message_no"], row["arrival_ms"]) for row in sent] == expected

    parse_error = {"event_type": "PARSE_ERROR"}
    received = [
        row
        | {"envelope_id": row["message_no"]}
        | (parse_error if row["fault"] == "MALFORMED" else {})
        for row in sent
    ]
    assert_rows_equal(
        result_df.select("message_no", "status"), one_by_one.classify(received)
    )
    counts = Counter((row["fault"], row["status"]) for row in sent)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "counts")),
        [(*k, n) for k, n in counts.items()],
    )


def join_sends_to_messages(tables):
    messages = {row["delivery_id"]: row for row in tables.judged_deliveries}
    sends = {row["send_id"]: row for row in tables.rows("producer_log")}.values()
    return [(send, messages.get(send["delivery_id"])) for send in sends]


def test_reconciliation(spark, tables):
    pairs = join_sends_to_messages(tables)
    counts = Counter(
        (
            "NONE" if send["fault"] is None else send["fault"],
            message["status"] if message else "UNMATCHED",
        )
        for send, message in pairs
    )
    logged_ids = {send["delivery_id"] for send, _ in pairs}
    unlogged = [
        row for row in tables.judged_deliveries if row["delivery_id"] not in logged_ids
    ]
    counts.update(("UNLOGGED", row["status"]) for row in unlogged)
    expected = [(*key, count) for key, count in counts.items()]
    assert_rows_equal(faults.fault_reconciliation(spark, tables.path), expected)


def test_detection_rates(spark, tables):
    joined_rows = [
        message | send for send, message in join_sends_to_messages(tables) if message
    ]
    expected = []
    for hour, rows in group_rows(joined_rows, hour_of).items():
        for fault, status in (("DUP", "DUP"), ("LATE", "LATE"), ("MALFORMED", "DLQ")):
            injected = sum(row["fault"] == fault for row in rows)
            flagged = sum(row["status"] == status for row in rows)
            true_positives = sum(
                (row["fault"], row["status"]) == (fault, status) for row in rows
            )
            rates = [
                true_positives / total if total else None
                for total in (injected, flagged)
            ]
            expected.append((hour, fault, injected, flagged, true_positives, *rates))
    assert_rows_equal(faults.detection_rates(spark, tables.path), expected)
