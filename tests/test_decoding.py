"""Tests for decoding and encoding against Python's JSON parser. All messages are synthetic."""

import json
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from fleetsieve import decode
from fleetsieve.operators.decode import DECODED_COLUMNS
from fleetsieve.plans import decoding, streams
from fleetsieve.schemas import HEADER_COLUMNS, PAYLOAD_FIELDS, STORED_COLUMNS
from fleetsieve.sources.tables import read_parquet_with_schema
from tests import made_up, one_by_one
from tests.made_up import T0, delivery, envelope
from tests.support import assert_rows_equal, collect_dicts, frame, group_rows, hour_of

VALID_MESSAGE = delivery(envelope(0, 0))["msg_value"]


def make_deliveries(messages):
    return [
        delivery(envelope(n, n), msg_value=message)
        for n, message in enumerate(messages)
    ]


def get_decodable_deliveries(tables):
    return [row for row in tables.judged_deliveries if not row["poison"]]


def test_decoded_deliveries_match_reference(spark, tables):
    assert_rows_equal(
        decoding.decode_envelopes(spark, tables.path), tables.judged_deliveries
    )


def test_undecodable_message_becomes_poison_marker(spark):
    row = decode(
        frame(spark, "deliveries", make_deliveries(["{broken json!!}"]))
    ).first()
    marker = [f"POISON-{T0}", "unknown", T0, T0, "error", "PARSE_ERROR", "null"]
    assert row.poison and [row[name] for name in DECODED_COLUMNS] == marker


def test_fields_are_coerced_as_documented(spark):
    cases = [
        ("event_id", "1.10", "1.10"),
        ("event_id", "true", "true"),
        ("event_id", '"{\\"a\\": 1}"', '{"a": 1}'),
        ("event_time", '"17"', 17),
        ("event_time", "-17.9", -17),
        ("event_time", "null", 0),
    ]
    messages = [
        f'{VALID_MESSAGE[:-1]}, "{name}": {raw_value}}}' for name, raw_value, _ in cases
    ]
    rows = (
        decode(frame(spark, "deliveries", make_deliveries(messages)))
        .orderBy("envelope_id")
        .collect()
    )
    assert [row[case[0]] for row, case in zip(rows, cases)] == [
        case[2] for case in cases
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_decoded_fuzzed_messages_match_reference(spark, seed):
    rng = random.Random(seed)
    nested = delivery(
        envelope(0, 0, payload={"a": [1, -2.5e3], "b": {"c": None}}, firmware="7")
    )
    corpus = [VALID_MESSAGE, nested["msg_value"]] * 40 + [
        *filter(None, made_up.make_edge_case_messages(VALID_MESSAGE))
    ]
    rows = make_deliveries(made_up.make_corrupted_texts(rng, corpus, 6000))
    decoded_df = decode(frame(spark, "deliveries", rows))
    assert_rows_equal(decoded_df, map(one_by_one.decode_delivery, rows))


def test_large_and_deeply_nested_messages_are_not_truncated(spark):
    payloads = [
        {"description": "x" * 300_000},
        {"description": '\\"\n' * 100_000},
        {"values": list(range(50_000))},
        {"deep": json.loads("[" * 200 + "]" * 200)},
    ]
    rows = [
        delivery(envelope(n, n, payload=payload)) for n, payload in enumerate(payloads)
    ]
    rows.append(delivery(envelope(9, 9), msg_value=rows[1]["msg_value"][:-9]))
    decoded_df = decode(frame(spark, "deliveries", rows))
    assert_rows_equal(decoded_df, map(one_by_one.decode_delivery, rows))


def test_schema_field_profile(spark, tables):
    rows_by_field = defaultdict(list)
    for row in get_decodable_deliveries(tables):
        message = one_by_one.parse_json_prefix(row["msg_value"])
        for section, fields in (
            ("envelope", message),
            ("payload", message.get("payload") or {}),
        ):
            for name, value in fields.items():
                json_type = one_by_one.JSON_TYPE_NAMES[type(value)]
                rows_by_field[
                    row["schema_version"], row["event_type"], section, name, json_type
                ].append(row)
    expected = []
    for key, rows in rows_by_field.items():
        vehicle_ids = {row["vehicle_id"] for row in rows} - {None}
        arrival_range = rows[0]["arrival_ms"], rows[-1]["arrival_ms"]
        expected.append((*key, len(rows), len(vehicle_ids), *arrival_range))
    assert_rows_equal(decoding.schema_field_census(spark, tables.path), expected)


def test_quality_report(spark, tables):
    uuid_pattern = re.compile("-".join(f"[0-9a-fA-F]{{{n}}}" for n in (8, 4, 4, 4, 12)))

    def get_violation_flags(row):
        return (
            None in (row["event_id"], row["vehicle_id"], row["event_type"]),
            row["event_id"] is not None and not uuid_pattern.fullmatch(row["event_id"]),
            row["event_type"] not in (None, *PAYLOAD_FIELDS),
            row["event_time"] <= 0 or row["ingest_time"] <= 0,
            row["event_time"] > row["arrival_ms"] + 30_000,
            len({row["msg_key"], row["vehicle_id"]} - {None}) == 2,
        )

    groups = group_rows(
        get_decodable_deliveries(tables),
        lambda row: (hour_of(row), row["schema_version"]),
    )
    expected = [
        (*key, len(rows), *map(sum, zip(*map(get_violation_flags, rows))))
        for key, rows in groups.items()
    ]
    assert_rows_equal(decoding.envelope_quality_report(spark, tables.path), expected)


def test_dead_letter_count(spark, tables):
    expected = []
    for hour, rows in group_rows(tables.rows("dead_letters"), hour_of).items():
        values = [
            one_by_one.try_parse_json(row["msg_value"])
            for row in rows
            if row["msg_value"]
        ]
        ids = [value.get("event_id") for value in values if isinstance(value, dict)]
        poison_ids = [i for i in ids if isinstance(i, str) and i.startswith("POISON-")]
        category_counts = (
            len(poison_ids),
            len(ids) - len(poison_ids),
            len(values) - len(ids),
        )
        expected.append(
            (hour, len(rows), len(values), *category_counts, len(set(poison_ids)))
        )
    assert_rows_equal(decoding.dead_letter_count(spark, tables.path), expected)


def test_dead_letter_job_records_raw_value_and_reason(spark, tables):
    expected = []
    for row in one_by_one.filter_by_status(tables.judged_deliveries, "DLQ"):
        reasons = {
            "undecodable": row["poison"],
            "parse_error_type": row["event_type"] == "PARSE_ERROR",
            **{
                f"null_{n}": row[n] is None
                for n in ("event_id", "vehicle_id", "event_type")
            },
        }
        dead_letter = {name: row[name] for name in HEADER_COLUMNS}
        dead_letter["payload"] = one_by_one.try_parse_json(row["payload_json"])
        dlq_fields = {
            "reason": next(reason for reason, applies in reasons.items() if applies),
            "raw_value": row["msg_value"],
            "letter": one_by_one.to_text(dead_letter),
        }
        expected.append(row | dlq_fields)
    assert_rows_equal(
        streams.dead_letter_job(spark, tables.path), expected, json_columns=["letter"]
    )


def test_redrive_recovers_wrapped_events_and_quarantines_the_rest(
    spark, tables, tmp_path
):
    expected = []
    for row in tables.rows("deliveries"):
        value = one_by_one.try_parse_json(row["msg_value"])
        candidates = [value] if type(value) is str else []
        if isinstance(value, list):
            candidates = map(one_by_one.to_text, value)
        for item_no, fields in enumerate(map(one_by_one.decode, candidates)):
            if fields and one_by_one.is_usable(fields):
                expected.append(row | fields | {"item_no": item_no})
    assert_rows_equal(
        decoding.dead_letter_redrive(spark, tables.path, str(tmp_path)), expected
    )

    replayed_df = decode(
        read_parquet_with_schema(spark, str(tmp_path / "messages"), "deliveries")
    )
    assert_rows_equal(replayed_df.select(*STORED_COLUMNS), expected)
    id_counts = Counter(
        row["envelope_id"]
        for row in collect_dicts(replayed_df) + tables.judged_deliveries
    )
    assert set(id_counts.values()) <= {1}

    recovered_ids = {row["delivery_id"] for row in expected}
    unrecovered = [
        r
        for r in tables.judged_deliveries
        if r["poison"] and r["delivery_id"] not in recovered_ids
    ]
    assert_rows_equal(
        read_parquet_with_schema(spark, str(tmp_path / "quarantine"), "deliveries"),
        unrecovered,
    )


def test_envelope_json_round_trip(spark, tables):
    result_df = decoding.envelope_to_json(spark, tables.path)
    encoded_by_id = {row["envelope_id"]: row for row in collect_dicts(result_df)}
    assert len(encoded_by_id) == len(tables.rows("envelopes"))
    for row in tables.rows("envelopes"):
        actual = encoded_by_id[row["envelope_id"]]
        payload = one_by_one.drop_null_and_nonfinite_fields(row["payload"])
        expected = {**{name: row[name] for name in HEADER_COLUMNS}, "payload": payload}
        assert repr(json.loads(actual["event_json"])) == repr(expected)
        assert json.loads(actual["payload_json"]) == payload
        assert actual["payload_members"] == (None if payload is None else len(payload))
        assert len(actual["event_json"].splitlines()) == 1


def test_summary_lines(spark, tables):
    lines = {
        r["envelope_id"]: r
        for r in collect_dicts(decoding.event_summary_lines(spark, tables.path))
    }
    assert len(lines) == len(tables.rows("envelopes"))
    for row in tables.rows("envelopes"):
        display_values = {
            name: "null" if value is None else value for name, value in row.items()
        }
        header = (
            "[{event_id:.8}] vehicle={vehicle_id} type={event_type} version={schema_version} "
            "time={event_time}"
        ).format(**display_values)
        fields = {k: v for k, v in (row["payload"] or {}).items() if v is not None}
        pattern_builders = {
            float: lambda v: "([^,}]+)",
            bool: json.dumps,
            str: re.escape,
        }
        fields_pattern = ", ".join(
            f"{k}={pattern_builders[type(v)](v)}" for k, v in fields.items()
        )
        payload_pattern = (
            "null" if row["payload"] is None else rf"\{{{fields_pattern}\}}"
        )

        line = lines[row["envelope_id"]]
        assert line["summary_head"] == header
        float_strings = re.fullmatch(
            f"{re.escape(header)} payload={payload_pattern}", line["summary"]
        ).groups()
        for text, value in zip(
            float_strings, (v for v in fields.values() if isinstance(v, float))
        ):
            assert float(text) == value or math.isnan(float(text)) and math.isnan(value)
