"""Tests for payload typing, validation and aggregation."""

import random

import pytest

from fleetsieve.jobs.rollup import HourlyRollup
from fleetsieve.plans import decoding
from fleetsieve.schemas import FIELD_KINDS, PAYLOAD_FIELDS
from fleetsieve.sources.tables import read_parquet_with_schema
from tests import made_up, one_by_one
from tests.made_up import T0, stored
from tests.support import InputTables, assert_rows_equal, frame

# Synthetic payloads on which JSON parsers disagree.
EDGE_CASE_PAYLOADS = [
    '{"speed_kmh": 1, "speed_kmh": "2", "acceleration": "x", "acceleration": -3}',
    '{"speed_kmh": 1, "acceleration": 1, "speed_kmh": null}',
    '{"speed_kmh": 1e400, "acceleration": 2E-1}',
    '{"speed_kmh": "NaN", "acceleration": NaN}',
    '{"speed_kmh": {"a": 1, "a": 2}, "acceleration": 3}',
    '{"speed\\u005fkmh": 5, "nested": {"acceleration": 1}}',
    ' {"speed_kmh": 1, "acceleration": 1}\n',
    '{"speed_kmh": 1, "acceleration": 1} junk',
    '{"speed_kmh": 1, "acceleration": 1},{"end": "end"}]',
    '{"speed_kmh": 1},{"end":"end"}],"pair":[{"acceleration": 1}',
    '{"speed_kmh": 1, "acceleration": 1,}',
    '[{"speed_kmh": 1, "acceleration": 1}]',
    '"{}"',
    "",
]


@pytest.fixture(scope="module")
def tricky(tmp_path_factory):
    rows = [
        stored(str(n), n, "SPEED", text) for n, text in enumerate(EDGE_CASE_PAYLOADS)
    ]
    valid_payloads = {
        "BATTERY": '{"soc_percent": 55, "voltage": 3.9e2, "charging": true, "cells": [1, {}]}',
        "DIAGNOSTIC": '{"code": " 7", "severity": "\\" a\\\\", "description": "\\u0022 {b}"}',
    }
    for event_type, payload in valid_payloads.items():
        texts = [
            payload,
            *made_up.make_corrupted_texts(random.Random(1), [payload], 1500),
        ]
        rows += [
            stored(f"{event_type}-{n}", n, event_type, text)
            for n, text in enumerate(texts)
        ]
    input_dir = tmp_path_factory.mktemp("tricky")
    return InputTables.write(
        input_dir, stored_events=rows, payload_fields=made_up.payload_fields()
    )


def check_typed_tables(spark, tables, output):
    events = tables.rows("stored_events")
    expected = [
        row | dict.fromkeys(FIELD_KINDS) | one_by_one.extract_typed_fields(row)
        for row in events
        if row["event_type"] in PAYLOAD_FIELDS
    ]
    assert_rows_equal(
        decoding.typed_payload_tables(spark, tables.path, str(output)), expected
    )
    speed_df = spark.read.parquet(str(output / "speed"))
    assert speed_df.columns == [
        "event_id",
        "vehicle_id",
        "event_time",
        "speed_kmh",
        "acceleration",
    ]
    other_events = [row for row in events if row["event_type"] not in PAYLOAD_FIELDS]
    assert_rows_equal(spark.read.parquet(str(output / "other_types")), other_events)


def check_validation(spark, tables, output):
    rules = tables.rows("payload_fields")
    events = tables.rows("stored_events")
    expected = [
        (row["event_id"], row["event_type"], *violation)
        for row in events
        for violation in one_by_one.violations(row, rules)
    ]
    assert_rows_equal(
        decoding.payload_validation(spark, tables.path, str(output)), expected
    )
    invalid_ids = {violation[0] for violation in expected}
    expected_events = [
        row | {"verdict": "quarantine" if row["event_id"] in invalid_ids else "clean"}
        for row in events
    ]
    assert_rows_equal(
        read_parquet_with_schema(spark, str(output), "stored_events"), expected_events
    )


@pytest.mark.parametrize("check", [check_typed_tables, check_validation])
def test_full_tables_match_reference(spark, tables, tmp_path, check):
    check(spark, tables, tmp_path / "out")


@pytest.mark.parametrize("check", [check_typed_tables, check_validation])
def test_json_edge_cases_match_reference(spark, tricky, tmp_path, check):
    check(spark, tricky, tmp_path / "out")


def test_rollup_refresh_overwrites_only_recomputed_hours(spark, tmp_path):
    def make_speed_events(vehicle_id, speed):
        payload = f'{{"speed_kmh": {speed}}}'
        rows = [
            stored(str(hour), hour * 3_600_000, "SPEED", payload, vehicle_id)
            for hour in range(2)
        ]
        return frame(spark, "stored_events", rows)

    rules_df = frame(spark, "payload_fields", made_up.payload_fields())
    rollup = HourlyRollup(spark, str(tmp_path))
    rollup.refresh(make_speed_events("v1", 10), rules_df)
    rollup.refresh(
        make_speed_events("v2", 20),
        rules_df,
        spark.sql(f"SELECT {T0} AS hour_start_ms"),
    )
    rollup_df = HourlyRollup(spark, str(tmp_path)).read()
    assert_rows_equal(
        rollup_df.select("vehicle_id", "hour_start_ms", "avg_speed_kmh"),
        [("v2", T0, 20.0), ("v1", T0 + 3_600_000, 10.0)],
    )
    hours_to_clear_df = spark.sql(f"SELECT {T0} AS hour_start_ms")
    rollup.refresh(make_speed_events("v2", 20).limit(0), rules_df, hours_to_clear_df)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("hour_start_ms"), [(T0 + 3_600_000,)]
    )
    rollup.refresh(make_speed_events("v3", 30), rules_df)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("vehicle_id"), [("v3",), ("v3",)]
    )
