"""Sequential pure-Python reference implementation used to verify the Spark results."""

import json
import math
import re
from decimal import Decimal
from operator import itemgetter

from fleetsieve.schemas import PAYLOAD_FIELDS

TEXT_FIELDS = ("event_id", "vehicle_id", "schema_version", "event_type")
TIME_FIELDS = ("event_time", "ingest_time")
arrival_order_key = itemgetter("arrival_ms", "envelope_id")


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def reject(value):
    raise ValueError(value)


STRICT_JSON_DECODER = json.JSONDecoder(
    parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=reject
)
JSON_TYPE_NAMES = {
    RawJsonNumber: "number",
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def parse_json_prefix(text):
    return STRICT_JSON_DECODER.raw_decode(text.lstrip(" \t\r\n"))[0]


def try_parse_json(text):
    """Parse the entire string as JSON, returning None if it is invalid."""
    try:
        return STRICT_JSON_DECODER.decode(text or "")
    except ValueError:
        return None


def to_text(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json.dumps(k)}:{to_text(v)}" for k, v in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(to_text, value)) + "]"
    return str(value) if isinstance(value, RawJsonNumber) else json.dumps(value)


def decode(text):
    """Return the fields of a message, or None if it cannot be decoded."""
    try:
        message = parse_json_prefix(text or "")
        if not isinstance(message, dict) or not isinstance(
            message.get("payload"), dict | None
        ):
            return None
        return {
            **{name: _to_string(message.get(name)) for name in TEXT_FIELDS},
            **{name: _parse_timestamp(message.get(name)) for name in TIME_FIELDS},
            "payload_json": to_text(message.get("payload")),
        }
    except ValueError:
        return None


def decode_delivery(delivery):
    arrival_ms = delivery["arrival_ms"]
    fields = decode(delivery["msg_value"])
    poison_marker = {
        **dict(
            zip(
                TEXT_FIELDS, (f"POISON-{arrival_ms}", "unknown", "error", "PARSE_ERROR")
            )
        ),
        **dict.fromkeys(TIME_FIELDS, arrival_ms),
        "payload_json": "null",
    }
    metadata = {"envelope_id": delivery["delivery_id"], "poison": fields is None}
    return delivery | metadata | (fields or poison_marker)


def is_usable(row):
    required = (row["event_id"], row["vehicle_id"], row["event_type"])
    return None not in required and row["event_type"] != "PARSE_ERROR"


def classify(envelopes, delay=30_000, grace=45_000, retention=300_000):
    """Return envelopes in arrival order with `status`, `watermark_ms` and `setter` added.

    `setter` is the earlier envelope whose event time determined the watermark.
    """
    classified = []
    expiry_by_key = {}
    max_event_row = None
    for row in sorted(envelopes, key=arrival_order_key):
        watermark = max_event_row and max_event_row["event_time"] - delay - 1
        classification = {
            "watermark_ms": watermark,
            "setter": max_event_row,
            "status": "DLQ",
        }
        if is_usable(row):
            dedup_key = row["vehicle_id"], row["event_id"]
            if row["arrival_ms"] < expiry_by_key.get(dedup_key, -math.inf):
                classification["status"] = "DUP"
            else:
                expiry_by_key[dedup_key] = row["arrival_ms"] + retention
                is_late = (watermark or 0) > 0 and row["event_time"] < watermark - grace
                classification["status"] = "LATE" if is_late else "OK"
            max_event_row = max(max_event_row or row, row, key=itemgetter("event_time"))
        classified.append(row | classification)
    return classified


def by_partition(classified, idle_timeout_ms=10_000):
    """Reclassify lateness using the minimum watermark across active partitions.

    The watermark is updated at the end of each second in which a valid event arrived.
    """
    max_event_times, last_arrivals, watermark, next_tick_ms, reclassified = (
        {},
        {},
        None,
        None,
        [],
    )
    for row in classified:
        if next_tick_ms is not None and row["arrival_ms"] >= next_tick_ms:
            active_partitions = [
                p
                for p, arrival_ms in last_arrivals.items()
                if arrival_ms >= next_tick_ms - idle_timeout_ms
            ]
            min_watermark = (
                min(max_event_times[partition] for partition in active_partitions)
                - 30_001
            )
            watermark, next_tick_ms = (
                min_watermark if watermark is None else max(min_watermark, watermark)
            ), None
        status, partition = row["status"], row["source_partition"]
        if status in ("OK", "LATE"):
            is_late = (watermark or 0) > 0 and row["event_time"] < watermark - 45_000
            status = "LATE" if is_late else "OK"
        if status != "DLQ":
            max_event_times[partition] = max(
                row["event_time"], max_event_times.get(partition, row["event_time"])
            )
            last_arrivals[partition] = row["arrival_ms"]
            next_tick_ms = row["arrival_ms"] // 1_000 * 1_000 + 1_000
        reclassified.append(row | {"watermark_ms": watermark, "status": status})
    return reclassified


def filter_by_status(classified, *statuses):
    return [row for row in classified if row["status"] in statuses]


def store(stored_events, incoming_rows):
    """Insert rows in order, skipping existing IDs, and return the target keyed by event ID."""
    target = {row["event_id"]: row | {"is_new": False} for row in stored_events}
    for row in incoming_rows:
        payload_json = row.get("payload_json") or json.dumps(
            drop_null_and_nonfinite_fields(row["payload"])
        )
        target.setdefault(
            row["event_id"], row | {"is_new": True, "payload_json": payload_json}
        )
    return target


def outcomes(classified, stored_events=()):
    """Return the outcome that the job is expected to report for each message."""
    target = store(stored_events, filter_by_status(classified, "OK"))
    inserted_ids = {row["envelope_id"] for row in target.values() if row["is_new"]}
    null_ids = {"event_id": None, "vehicle_id": None}
    return [
        row
        | {"inserted": row["envelope_id"] in inserted_ids}
        | (null_ids if row["status"] == "DLQ" else {})
        for row in classified
    ]


def totals(classified):
    counter_names = {
        "OK": "processed",
        "DUP": "duplicate",
        "LATE": "late",
        "DLQ": "dlq",
    }
    counts = {
        f"events_{name}": len(filter_by_status(classified, status))
        for status, name in counter_names.items()
    }
    return counts | {"events_received": len(classified)}


def drop_null_and_nonfinite_fields(payload):
    return payload and {
        name: value
        for name, value in payload.items()
        if value is not None and (not isinstance(value, float) or math.isfinite(value))
    }


def extract_typed_fields(event):
    """Return a stored event's payload fields whose name and JSON type match the schema."""
    payload = try_parse_json(event["payload_json"])
    expected_types = PAYLOAD_FIELDS.get(event["event_type"], {})
    return {
        name: float(value) if isinstance(value, RawJsonNumber) else value
        for name, value in (payload.items() if isinstance(payload, dict) else ())
        if expected_types.get(name) == JSON_TYPE_NAMES[type(value)]
    }


def violations(event, payload_fields):
    """Yield (field_name, problem) for each payload validation failure in a stored event."""
    payload = try_parse_json(event["payload_json"])
    rules = [
        rule for rule in payload_fields if rule["event_type"] == event["event_type"]
    ]
    if not rules or not isinstance(payload, dict):
        yield None, "no_payload" if rules else "unknown_type"
        return
    for rule in rules:
        name = rule["field_name"]
        min_value = rule["min_value"]
        max_value = rule["max_value"]
        value = payload.get(name)
        if value is None:
            yield name, "missing"
        elif JSON_TYPE_NAMES[type(value)] != rule["json_kind"]:
            yield name, "wrong_kind"
        elif isinstance(value, RawJsonNumber):
            if (
                min_value is not None
                and float(value) < min_value
                or max_value is not None
                and float(value) > max_value
            ):
                yield name, "out_of_range"


def _to_string(value):
    if isinstance(value, dict | list):
        reject(value)
    if isinstance(value, bool):
        return json.dumps(value)
    return None if value is None else str(value)


def _parse_timestamp(value):
    if value is None:
        return 0
    is_integer_string = isinstance(value, str) and re.fullmatch("-?[0-9]+", value)
    if (
        not (isinstance(value, RawJsonNumber) or is_integer_string)
        or not -(2**63) - 1 < Decimal(value) < 2**63
    ):
        reject(value)
    return int(Decimal(value))
