"""Render envelopes as JSON and log lines."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    replace,
    rtrim,
    struct,
    substring,
    to_json,
    when,
)

from fleetsieve.functions.numbers import is_finite
from fleetsieve.schemas import FIELD_KINDS, HEADER_COLUMNS

# Downstream log consumers depend on these line formats.
AUDIT_FORMAT = "[%s] %s vehicle=%s time=%d"
STATS_FORMAT = "[STATS] vehicle=%s processed=%d duplicates=%d late=%d"
SUMMARY_FORMAT = "[%s] vehicle=%s type=%s version=%s time=%d"
ID_PREFIX_LENGTH = 8

# Valid inside a JSON string, but treated as line breaks by some readers.
_UNICODE_LINE_BREAKS = "\u0085\u2028\u2029"


def id_prefix() -> Column:
    """Return the `event_id` prefix shown in log lines."""
    return substring("event_id", 1, ID_PREFIX_LENGTH)


def audit_line() -> Column:
    """Format a classified envelope's audit line, replacing line breaks with spaces."""
    line = _format_line(AUDIT_FORMAT, "status", id_prefix(), "vehicle_id", "event_time")
    return replace(replace(line, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def stats_line() -> Column:
    return _format_line(STATS_FORMAT, "vehicle_id", "processed", "duplicates", "late")


def summary_head() -> Column:
    """Format an envelope's header as human-readable text. Null fields print as `null`."""
    return _format_line(
        SUMMARY_FORMAT,
        id_prefix(),
        "vehicle_id",
        "event_type",
        "schema_version",
        "event_time",
    )


def payload_summary(payload: Column) -> Column:
    """Format a typed payload's non-null fields as `{name=value, name=value}`."""
    pairs = [
        concat(lit(f"{name}="), payload[name].cast("string")) for name in FIELD_KINDS
    ]
    summary = concat(lit("{"), concat_ws(", ", *pairs), lit("}"))
    return when(payload.isNull(), "null").otherwise(summary)


def payload_to_json(payload: Column) -> Column:
    """Serialise a typed payload's non-null, finite fields. A null payload gives the text `null`."""
    text = to_json(struct(*_json_fields(payload)), {"ignoreNullFields": "true"})
    return when(payload.isNull(), "null").otherwise(_escape_line_breaks(text))


def payload_member_count(payload: Column) -> Column:
    """Count the members that `payload_to_json` writes. Return null for a null payload."""
    non_null_flags = [field.isNotNull().cast("int") for field in _json_fields(payload)]
    return when(payload.isNotNull(), sum(non_null_flags))


def envelope_to_json(
    payload_json: Column, header: tuple[str, ...] = HEADER_COLUMNS
) -> Column:
    """Serialise the `header` columns to JSON, including nulls, with the payload nested verbatim."""
    header_json = _escape_line_breaks(
        to_json(struct(*header), {"ignoreNullFields": "false"})
    )
    json_prefix = rtrim(header_json, lit("}"))
    return concat(json_prefix, lit(',"payload":'), payload_json, lit("}"))


def _format_line(line_format: str, *values: Column | str) -> Column:
    """Like `format_string` for plain %s and %d, but without parsing the format for every row."""
    prefix, *literals = map(lit, re.split("%[sd]", line_format))
    parts = [prefix]
    for value, literal in zip(values, literals, strict=True):
        column = col(value) if isinstance(value, str) else value
        parts += [coalesce(column.cast("string"), lit("null")), literal]
    return concat(*parts)


def _json_fields(payload: Column) -> list[Column]:
    fields = []
    for name, kind in FIELD_KINDS.items():
        value = payload[name]
        fields.append(
            (when(is_finite(value), value) if kind == "number" else value).alias(name)
        )
    return fields


def _escape_line_breaks(json_text: Column) -> Column:
    for character in _UNICODE_LINE_BREAKS:
        json_text = replace(json_text, lit(character), lit(f"\\u{ord(character):04x}"))
    return json_text
