"""Decode raw JSON messages into envelopes."""

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    nullif,
    regexp_replace,
    split,
    substring_index,
    when,
)

from fleetsieve.functions import json_text
from fleetsieve.functions.rules import PARSE_ERROR
from fleetsieve.operators.projection import compute_once
from fleetsieve.schemas import HEADER_COLUMNS

# Placeholder values for poison (undecodable) messages.
POISON_ID_PREFIX = "POISON-"
POISON_VEHICLE = "unknown"
POISON_VERSION = "error"

DECODED_COLUMNS = (*HEADER_COLUMNS, "payload_json")
_MEMBERS = (*HEADER_COLUMNS, "payload")
_TIME_FIELDS = ("event_time", "ingest_time")


def decode(deliveries: DataFrame, stamp: str = "arrival_ms") -> DataFrame:
    """Decode a batch or streaming DataFrame of deliveries into envelopes.

    Renames `delivery_id` to `envelope_id`; see `decode_messages` for the parsing rules.
    """
    return decode_messages(
        deliveries.withColumnRenamed("delivery_id", "envelope_id"), stamp
    )


def decode_messages(messages: DataFrame, stamp: str = "arrival_ms") -> DataFrame:
    """Parse `msg_value` and add `poison`, the header fields and `payload_json`.

    A message must begin with a strict JSON object. Trailing text and unknown fields are ignored,
    so every schema version is accepted. String fields accept any scalar verbatim, timestamps
    accept a number or quoted digits and default to 0, and the payload must be an object or missing.
    Invalid messages never raise; they become poison markers timestamped from the `stamp` column.

    Nearly all messages use the producers' standard layout and take a much cheaper fast path with
    a single regex match. The rest fall back to the general parser.
    """
    *steps, fields = _build_decoding_steps(stamp)
    for columns in steps:
        messages = messages.withColumns(columns)
    return compute_once(messages, **fields).drop(
        *[name for step in steps for name in step]
    )


@cache
def _build_decoding_steps(stamp: str) -> list[dict[str, Column]]:
    """Return groups of intermediate columns in dependency order, followed by the decoded fields."""
    text = col("msg_value")
    parts = col("_parts")
    parsed = col("_parsed")
    is_standard = col("_is_standard")
    is_poison = col("_poison")
    general_fields = {name: col(f"_general_{name}") for name in DECODED_COLUMNS}
    marker = _poison_marker(col(stamp))
    fields = {"poison": is_poison}
    for position, name in enumerate(DECODED_COLUMNS):
        standard_value = get(parts, position).cast(
            "bigint" if name in _TIME_FIELDS else "string"
        )
        if name == "schema_version":
            standard_value = nullif(standard_value, lit(""))
        fallback_value = when(is_poison, marker[name]).otherwise(general_fields[name])
        fields[name] = when(is_standard, standard_value).otherwise(fallback_value)
    has_event_time = get(parts, DECODED_COLUMNS.index("event_time")) != ""
    return [
        {"_parts": _split_standard_layout(text)},
        {"_is_standard": has_event_time.eqNullSafe(True)},
        {"_parsed": when(~is_standard, _parse_any_layout(text))},
        {f"_general_{name}": _read_field(name, parsed) for name in DECODED_COLUMNS},
        {"_poison": ~is_standard & ~_is_decodable(parsed, general_fields)},
        fields,
    ]


def _split_standard_layout(text: Column) -> Column:
    """Extract the seven fields from a message with no escapes and its keys in wire order.

    Other messages yield empty strings. Only `schema_version` is optional; it is empty if absent.
    """
    # Java regex matches enumerated characters with one table lookup; ranges are much slower.
    control_chars = "".join(rf"\x{code:02x}" for code in range(0x20))
    content = rf'[^"\\{control_chars}]*'
    scalar = rf'(?:{json_text.NUMBER_PATTERN}|"{content}"|true|false|null)'

    def build_object_pattern(value_pattern: str) -> str:
        return rf'\{{(?:"{content}": *{value_pattern}(?:, *(?=")|(?=\}})))*+\}}'

    payload = build_object_pattern(
        rf"(?:{scalar}|{build_object_pattern(scalar)}|\[(?:{scalar}(?:, *{scalar})*+)?\])"
    )
    time_pattern = r"(0|[1-9]\d{0,17})"
    string_pattern = f'"({content})"'
    field_patterns = {
        name: f'"{name}": *{string_pattern}, *' for name in HEADER_COLUMNS
    }
    field_patterns |= {name: f'"{name}": *{time_pattern}, *' for name in _TIME_FIELDS}
    field_patterns["schema_version"] = (
        f'(?:"schema_version": *(?!""){string_pattern}, *)?'
    )
    header = "".join(field_patterns.values())
    extra_fields = rf'(?:, *"(?!(?:{"|".join(_MEMBERS)})"){content}": *{scalar})*+'
    layout_pattern = (
        rf'(?s)\A(?:\{{{header}"payload": *({payload}){extra_fields}\}})?+.*'
    )
    replacement = "\n".join(f"${index + 1}" for index in range(len(DECODED_COLUMNS)))
    return split(regexp_replace(text, layout_pattern, replacement), "\n")


def _parse_any_layout(text: Column) -> Column:
    return json_text.parse_leading_record(
        json_text.tag_preserving_numbers(text), _MEMBERS
    )


def _is_decodable(parsed: Column, fields: dict[str, Column]) -> Column:
    checks = [json_text.is_valid_record(parsed), fields["payload_json"].isNotNull()]
    for name in HEADER_COLUMNS:
        checks.append(json_text.field(parsed, name).isNull() | fields[name].isNotNull())
    return reduce(and_, checks)


def _read_field(name: str, parsed: Column) -> Column:
    """Extract a field from a parsed message, or null if its JSON type is incompatible."""
    if name == "payload_json":
        payload = json_text.field(parsed, "payload")
        is_object = payload.startswith("{")
        return when(payload.isNull(), "null").when(
            is_object, json_text.container_to_json(payload)
        )
    value = json_text.field(parsed, name)
    return _read_time(value) if name in _TIME_FIELDS else json_text.as_text(value)


def _read_time(value: Column) -> Column:
    quoted = json_text.as_string(value)
    number_text = json_text.as_number_text(value)
    # Check the magnitude first, because a decimal cast would expand an arbitrarily large exponent.
    magnitude = F.abs(number_text.try_cast("double"))
    return (
        when(value.isNull(), 0)
        .when(quoted.rlike(r"\A-?\d++\z"), quoted.try_cast("bigint"))
        .when(
            ~number_text.rlike("[eE]"),
            substring_index(number_text, ".", 1).try_cast("bigint"),
        )
        .when(magnitude < 1, 0)
        .when(
            magnitude < 1e19, number_text.try_cast("decimal(38, 19)").try_cast("bigint")
        )
    )


def _poison_marker(stamp: Column) -> dict[str, Column]:
    return {
        "event_id": concat(lit(POISON_ID_PREFIX), stamp.cast("string")),
        "vehicle_id": lit(POISON_VEHICLE),
        "event_time": stamp,
        "ingest_time": stamp,
        "schema_version": lit(POISON_VERSION),
        "event_type": lit(PARSE_ERROR),
        "payload_json": lit("null"),
    }
