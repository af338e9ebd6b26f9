"""Synthetic test data. All IDs, vehicles, log lines and corrupted messages are fictional."""

import json
import random

from fleetsieve.schemas import PAYLOAD_FIELDS

T0 = 1_704_067_200_000
NAN, INFINITY = float("nan"), float("inf")

FIELD_RANGES = {
    "latitude": (-90.0, 90.0),
    "longitude": (-180.0, 180.0),
    "altitude": (0.0, 200.0),
    "heading": (0.0, 360.0),
    "soc_percent": (10.0, 100.0),
    "voltage": (350.0, 420.0),
    "temperature_c": (15.0, 45.0),
    "speed_kmh": (0.0, 120.0),
    "acceleration": (-3.0, 3.0),
}
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a b",
    "é",
    "e\u0301",
    "🚗🚗🚗🚗🚗",
    "\uffff",
    "two\nlines\r",
    "it's \\ ${x}",
]
EDGE_CASE_VEHICLE_IDS = ["V1", "v1 ", "", "vé", "v\n2", "unknown", "🚗"]

# Deliberately malformed or unusual messages.
EDGE_CASE_MESSAGES = [
    None,
    "",
    " \n",
    "null",
    "42",
    "{}",
    "[]",
    "{broken json!!}",
    '"{\\"broken json\\": 12"',
    "{'event_id': 'a', 'vehicle_id': 'v1', 'event_type': 'SPEED'}",
    '\ufeff{"event_id": "a"}',
    '{"Event_Id": "a", "Vehicle_Id": "v1", "Event_Type": "SPEED"}',
    '{"event_id": "a\n, "vehicle_id": "v1", "event_type": "SPEED"}',
    '{1: 2, "event_id": "a"}',
]
# JSON fields appended to an otherwise valid message, overriding fields of the same name.
EDGE_CASE_JSON_FIELDS = [
    *[
        f'"event_id": {v}'
        for v in ("12", "1.10", "-0", "1E+5", "true", "null", '{"a": 1}', "[]")
    ],
    *[
        f'"vehicle_id": {v}'
        for v in ('"{x}"', '"\\u007b"', '"/1"', '"\\"/"', '"a\\\\"', "null")
    ],
    *[
        f'"event_time": {v}'
        for v in ('"17"', '"-017"', '"17.9"', '" 17"', '"+1"', '""', '"٣"')
    ],
    *[
        f'"event_time": {v}'
        for v in ("17.9", "-17.9", "1.7e1", "1e-999999999", "1e999999999")
    ],
    *[
        f'"ingest_time": {v}'
        for v in ("true", "[0]", "null", "01", "1.", "-", "NaN", '"17\\n"')
    ],
    *[
        f'"ingest_time": {v}'
        for v in (2**63 - 1, 2**63, -(2**63), f"{2**63 - 1}.9", "9.3e18")
    ],
    *[
        f'"payload": {v}'
        for v in ("5", '"{}"', "[]", "null", "{}", '{"a": NaN}', '{"a": 1,}')
    ],
    '"payload": {"a": 0.1234567890123456789012, "b": [1e400, {"/1": "/2"}], "c": "\\"/\\n"}',
    '"payload": {"a": 1, "a": "x", "event_id": {"b": {"c": [[null]]}}}',
    '"event_type": "PARSE_ERROR"',
    '"event_type": null',
    '"event\\u005ftype": "SPEED"',
    '"schema_version": 2.0',
    '"schema_version": null',
    '"relay": {"event_id": 5, "payload": 7}, "_broken": "no", "": false',
    '"event_time": "x", "event_time": 5',
    '"note": "tab\there"',
    '"note": "\\q"',
    "",
]
EDGE_CASE_PAYLOADS = [
    "null",
    "{}",
    "[1]",
    "5",
    '{"speed_kmh": 1',
    '{"latitude": 0, "longitude": 0.0}',
]

# (arrival offset, event ID, vehicle ID, event time offset, expected status)
BOUNDARY_CASES = [
    (0, "A", "v1", 0, "OK"),  # there is no watermark yet
    (1_000, "B", "v1", 200_000, "OK"),
    (2_000, "C", "v2", 124_999, "OK"),  # exactly on the lateness threshold
    (
        3_000,
        "D",
        "v2",
        124_998,
        "LATE",
    ),  # past the threshold set by another vehicle's event time
    (4_000, "D", "v2", 124_998, "DUP"),  # late events also enter the dedup state
    (5_000, "B", "v2", 200_000, "OK"),  # IDs are deduplicated per vehicle
    (6_000, None, "v1", 900_000, "DLQ"),  # does not advance the watermark
    (299_999, "A", "v1", 200_000, "DUP"),
    (
        300_000,
        "A",
        "v1",
        200_000,
        "OK",
    ),  # the previous duplicate did not extend retention
    (
        303_000,
        "D",
        "v2",
        124_998,
        "LATE",
    ),  # dedup state expired, so it is classified as new
    (304_000, "A", "v1", 400_000, "DUP"),
    (
        305_000,
        "E",
        "v1",
        200_000,
        "LATE",
    ),  # the previous duplicate advanced the watermark
]


def make_boundary_envelopes():
    return [envelope(row_id, *case[:-1]) for row_id, case in enumerate(BOUNDARY_CASES)]


def envelope(
    row_id, arrival_offset_ms, event_id="e", vehicle_id="v1", event_time=None, **fields
):
    """Build a typed envelope from arrival and event times given as offsets from T0."""
    return {
        "envelope_id": row_id,
        "source_partition": 0,
        "arrival_ms": T0 + arrival_offset_ms,
        "event_id": event_id,
        "vehicle_id": vehicle_id,
        "event_time": T0 + (arrival_offset_ms if event_time is None else event_time),
        "ingest_time": T0 + arrival_offset_ms,
        "schema_version": "1.0",
        "event_type": "LOCATION",
        "payload": {
            "latitude": 47.6,
            "longitude": -122.3,
            "altitude": 50.0,
            "heading": 90.0,
        },
        **fields,
    }


def delivery(row, **fields):
    """Serialize a typed envelope into the raw message that a vehicle would send."""
    transport_columns = ("envelope_id", "source_partition", "arrival_ms")
    message = {
        name: value for name, value in row.items() if name not in transport_columns
    }
    return {
        "delivery_id": row["envelope_id"],
        "source_partition": row["source_partition"],
        "arrival_ms": row["arrival_ms"],
        "msg_key": row["vehicle_id"],
        "msg_value": json.dumps(message, ensure_ascii=False),
        **fields,
    }


def stored(
    event_id, event_time, event_type="SPEED", payload_json="{}", vehicle_id="v1"
):
    """Build a target table row from an event time given as an offset from T0."""
    return {
        "event_id": event_id,
        "vehicle_id": vehicle_id,
        "event_time": T0 + event_time,
        "ingest_time": T0 + event_time,
        "event_type": event_type,
        "payload_json": payload_json,
    }


def make_edge_case_messages(valid_json):
    """Return all edge-case messages, including variants of the given valid message."""
    return [
        *EDGE_CASE_MESSAGES,
        *[f"{valid_json[:-1]}, {field}}}" for field in EDGE_CASE_JSON_FIELDS],
        *[valid_json + suffix for suffix in (" #crc=1", '"', "}", valid_json)],
        f" \t\r\n{valid_json}",
        valid_json[:-1],
        json.dumps(valid_json),
        json.dumps(valid_json + " junk"),
        json.dumps(valid_json) + " junk",
        json.dumps(json.dumps(valid_json)),
        f" [{valid_json}, 5, null, {json.dumps(valid_json)}, [{valid_json}], {{}}, {valid_json}] ",
        f"[{valid_json}] junk",
        f"[{valid_json}, ",
    ]


def make_corrupted_texts(rng, sources, count):
    """Sample `count` strings from `sources` and apply one or two small random edits to each."""
    replacements = [
        *'{}[]",:\\ \n0-.e/',
        "",
        "",
        "null",
        "true",
        '"payload"',
        '"event_id"',
        "é",
        "\x00",
    ]
    texts = []
    for text in rng.choices(sources, k=count):
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(replacements)
                + text[position + rng.randrange(3) :]
            )
        texts.append(text)
    return texts


def payload_fields():
    return [
        {"event_type": event_type, "field_name": name, "json_kind": json_type}
        | dict(zip(("min_value", "max_value"), FIELD_RANGES.get(name, ())))
        for event_type, fields in PAYLOAD_FIELDS.items()
        for name, json_type in fields.items()
    ]


def awkward_tables(seed=7):
    """Generate small tables with hot keys, ties, boundary values, nulls and duplicate rows."""
    rng = random.Random(seed)
    envelopes = feed(rng, 1500)
    deliveries = _make_deliveries(rng)
    stored_events = _make_stored_events(rng)
    return {
        "envelopes": envelopes,
        "deliveries": deliveries,
        "stored_events": stored_events,
        "producer_log": _with_copies(rng, _make_producer_log(rng, deliveries)),
        "dead_letters": _make_dead_letters(rng),
        "job_log": _with_copies(rng, _make_job_log(rng, stored_events)),
        "metric_samples": _with_copies(rng, _make_metric_samples(rng)),
        "sink_writes": _with_copies(rng, _make_sink_writes(rng)),
        "vehicles": [
            {"vehicle_id": f"v{n}", "fleet": rng.choice(["a", None])}
            for n in range(3, 40)
        ],
        "payload_fields": [
            rule | {"max_value": None} if rule["field_name"] == "speed_kmh" else rule
            for rule in payload_fields()
            if rule["field_name"] != "temperature_c"
        ],
    }


def feed(rng, size):
    """Generate skewed envelopes: about a third share a dedup key and a third an arrival time."""
    rows, clock_ms = [], 0
    for position, envelope_id in enumerate(rng.sample(range(-50, 3 * size), size)):
        if not size // 3 <= position < 2 * size // 3:
            steps = [0, 0, 0, 1_000, 2_000, 2_000, 10_000] * 3 + [
                60_000,
                120_000,
                300_000,
            ]
            clock_ms += rng.choice(steps)
            arrival_offset_ms = clock_ms + rng.choice([0, 0, 0, 1, -1])
        else:
            arrival_offset_ms = clock_ms
        lag_ms = rng.choice([0] * 20 + [500, 75_001, 75_002, 200_000])
        vehicle_id = rng.choice(
            [f"v{rng.randrange(30)}"] * 8 + ["v0", rng.choice(EDGE_CASE_VEHICLE_IDS)]
        )
        if (
            vehicle_id in ("v3", "v4", "v5", "v6", "v7", "v8", "V1")
            and rng.random() < 0.1
        ):
            lag_ms = -rng.choice([1, 76_000, 90_000, 200_000])
        vehicle_scoped_id = f"{rng.randrange(60):08x}-{vehicle_id}"
        event_id = rng.choice(
            [vehicle_scoped_id] * 30
            + [f"id-{rng.randrange(30)}", rng.choice(EDGE_CASE_TEXTS)]
        )
        if rng.random() < 1 / 3:
            vehicle_id, event_id = "v0", "hot"
        event_type = rng.choice([*PAYLOAD_FIELDS] * 8 + ["PARSE_ERROR", "speed", ""])
        row = envelope(
            envelope_id,
            arrival_offset_ms,
            event_id,
            vehicle_id,
            arrival_offset_ms - lag_ms,
            source_partition=rng.choice([0, 0, 0, 1, 1, 2, 9]),
            ingest_time=rng.choice(
                [T0 + arrival_offset_ms - rng.randrange(-99, 999)] * 9 + [0]
            ),
            event_type=event_type,
            payload=rng.choice(
                [_make_payload(rng, event_type, NAN, -INFINITY)] * 9 + [None]
            ),
        )
        if rng.random() < 0.04:
            row[
                rng.choice(["event_id", "vehicle_id", "event_type", "schema_version"])
            ] = None
        if rng.random() < 0.01:
            row["event_time"] = rng.choice([0, -1, T0 // 1000])
        rows.append(row)
    return rng.sample(rows, size)


def _make_payload(rng, event_type, *edge_case_values):
    def generate_value(name, json_type):
        if rng.random() < 0.1:
            return (
                rng.choice([None, 999.0, *edge_case_values])
                if json_type == "number"
                else None
            )
        if json_type == "number":
            return rng.choice(
                [round(rng.uniform(*FIELD_RANGES[name]), 3)] * 8 + [*FIELD_RANGES[name]]
            )
        return (
            rng.random() < 0.7
            if json_type == "boolean"
            else rng.choice([*EDGE_CASE_TEXTS, '"\u2028"'])
        )

    return {
        name: generate_value(name, json_type)
        for name, json_type in PAYLOAD_FIELDS.get(event_type, {}).items()
    }


def _make_deliveries(rng):
    rows = [delivery(row) for row in feed(rng, 1200)]
    valid_json = delivery(envelope(0, 0, "0a1b2c3d-0000-4000-8000-00000000ABCD"))[
        "msg_value"
    ]
    for row, text in zip(rows, make_edge_case_messages(valid_json)):
        row["msg_value"] = text
    max(rows, key=lambda row: row["arrival_ms"]).update(msg_key=None)
    max(rows, key=lambda row: row["arrival_ms"])["arrival_ms"] += 100_000
    return rows


def _make_stored_events(rng):
    event_ids = {*EDGE_CASE_TEXTS, *[f"id-{n}" for n in range(0, 30, 3)]}
    event_ids |= {f"{rng.randrange(900):08x}-v{rng.randrange(30)}" for _ in range(1500)}
    rows = []
    for event_id in sorted(event_ids):
        event_type = rng.choice([*PAYLOAD_FIELDS] * 8 + ["PARSE_ERROR", "speed", ""])
        payload = json.dumps(_make_payload(rng, event_type, "5", True, 40))
        row = stored(
            event_id,
            rng.randrange(-150, 50) * 300_000 + rng.choice([0, 0, 1, 40_000]),
            event_type,
            rng.choice([payload] * 15 + [rng.choice(EDGE_CASE_PAYLOADS)]),
            rng.choice(
                ["v0"] * 6 + ["v1", "v2", "v3", rng.choice(EDGE_CASE_VEHICLE_IDS)]
            ),
        )
        if rng.random() < 0.02:
            row["event_time"] = rng.choice(
                [0, -1, 1, 253_402_300_799_999, 253_402_300_800_000]
            )
        rows.append(row)
    return rng.sample(rows, len(rows))


def _make_producer_log(rng, deliveries):
    rows = []
    transit_times_ms = [0, 5, 30_000, 30_001, -30_000, -30_001]
    for send_id in range(1200):
        delivery_row = rng.choice(deliveries)
        acked_ids = (
            [delivery_row["delivery_id"]] * 4
            + [deliveries[0]["delivery_id"]] * 3
            + [None, 10**9]
        )
        faults = [None] * 9 + [
            "LATE",
            "OOO",
            "OOO-FLUSH",
            "DUP",
            "MALFORMED",
            "dup",
            "NONE",
        ]
        rows.append(
            {
                "send_id": send_id,
                "producer_id": rng.randrange(3),
                "sent_ms": delivery_row["arrival_ms"] - rng.choice(transit_times_ms),
                "fault": rng.choice(faults),
                "delivery_id": rng.choice(acked_ids),
            }
        )
    return rows


def _make_dead_letters(rng):
    poison_markers = [
        json.dumps({"event_id": f"POISON-{n}", "payload": None}) for n in range(9)
    ]
    non_markers = [
        '{"event_id": "poison-1"}',
        '{"event_id": "POISON-1", "event_id": 5}',
        "[{}]",
    ]
    texts = [
        *poison_markers * 3,
        *EDGE_CASE_MESSAGES,
        *non_markers,
        poison_markers[0] + " x",
        poison_markers[0][:-1],
    ]
    return [
        {
            "letter_id": n,
            "dlq_partition": n % 2,
            "arrival_ms": T0 + n * 60_000,
            "msg_value": text,
        }
        for n, text in enumerate(rng.choices(texts, k=200))
    ]


def _make_job_log(rng, stored_events):
    lines = [
        None,
        "",
        "[OK] 123456789 vehicle=v time=1",
        "[OK]  vehicle= time=-0",
        "[LATE] a vehicle=x time=1 vehicle=y  time=2",
        "[DUP] a vehicle=v time=1\n",
        "[OK] a vehicle=v time=1234567890123456789",
        "[ok] a vehicle=v time=1",
        "12> [STATS] vehicle=a b processed=007 duplicates=0 late=3",
        "[STATS] vehicle=v processed=-1 duplicates=0 late=0",
        "WARN made-up warning " + "x" * 50_000,
    ]
    for row in rng.choices(stored_events[:200], k=300):
        event_time = row["event_time"] + rng.choice([0, 0, 1])
        line = (
            f"[OK] {row['event_id'][:8]} vehicle={row['vehicle_id']} time={event_time}"
        )
        lines.append(rng.choice(["", "3> "]) + line)
    return [
        {"line_id": n, "task_id": 1, "logged_ms": T0 + n, "log_line": line}
        for n, line in enumerate(lines)
    ]


def _make_metric_samples(rng):
    rows = []
    series = [
        (0, "events_processed", 600),
        (0, "events_dlq", 80),
        (0, "heap_used_mb", 20),
    ]
    for task_id, metric, size in [
        *series,
        *[(n, "events_processed", 30 * n) for n in range(1, 5)],
    ]:
        scrape_ms, count = T0, 0.0
        for _ in range(size):
            scrape_ms += rng.choice([5_000] * 30 + [60_000, 300_000])
            count = 0.0 if rng.random() < 0.05 else count + rng.choice([0, 0, 0.5, 7])
            reading = rng.choice([count] * 30 + [None, NAN, INFINITY, -1.0])
            rows.append(
                {
                    "task_id": task_id,
                    "metric": metric,
                    "scrape_ms": scrape_ms,
                    "reading": reading,
                }
            )
    return rows


def _make_sink_writes(rng):
    rows = []
    for batch_id in range(200):
        started_ms = T0 + rng.choice([0, 0, rng.randrange(40)]) * 3_600_000 - 500
        for attempt in range(rng.randint(1, 4)):
            started_ms += rng.randrange(-100, 900)
            rows.append(
                {
                    "batch_id": batch_id,
                    "attempt": attempt,
                    "task_id": 1,
                    "started_ms": started_ms,
                    "finished_ms": rng.choice(
                        [started_ms + rng.randrange(-50, 500)] * 5 + [None]
                    ),
                    "batch_rows": rng.randint(1, 50),
                    "outcome": rng.choice(["ok", "ok", "OK", "timeout", None]),
                }
            )
    return rows


def _with_copies(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10) + rows[-1:] * (len(rows) // 3)
