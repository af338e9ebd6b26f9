"""Convert payloads between JSON text and typed columns, and validate them."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from fleetsieve.functions import json_text
from fleetsieve.functions.render import payload_to_json
from fleetsieve.operators.projection import compute_once
from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.schemas import FIELD_KINDS

MAX_BROADCAST_RULES = 100_000


def with_payload_json(envelopes: DataFrame) -> DataFrame:
    """Replace the typed `payload` with `payload_json`. Decoded envelopes already have it."""
    if "payload_json" in envelopes.columns:
        return envelopes
    return envelopes.withColumn("payload_json", payload_to_json(col("payload"))).drop(
        "payload"
    )


def with_payload_fields(events: DataFrame, names: Collection[str]) -> DataFrame:
    """Add the named schema fields as typed columns. Missing or mistyped fields become null."""
    record = json_text.parse_exact_record(json_text.tag(col("payload_json")), names)
    typed_columns = {
        name: json_text.as_typed_scalar(
            json_text.field(col("_record"), name), FIELD_KINDS[name]
        )
        for name in names
    }
    return compute_once(events.withColumn("_record", record), **typed_columns).drop(
        "_record"
    )


def extract_readings(
    events: DataFrame, event_type: str, names: Collection[str]
) -> DataFrame:
    """Filter to one event type and extract the named fields. Other payloads are not parsed."""
    return with_payload_fields(events.filter(col("event_type") == event_type), names)


def with_violations(events: DataFrame, payload_fields: DataFrame) -> DataFrame:
    """Add `members` and `violations`, an array of (field_name, problem), empty for a valid event.

    `payload_fields` is a catalog with one row per schema field.
    """

    def build_violation(field_name: Column, problem: Column) -> Column:
        return struct(field_name.alias("field_name"), problem.alias("problem"))

    def build_event_violations(problem: str) -> Column:
        return array(build_violation(lit(None).cast("string"), lit(problem)))

    def validate_field(rule: Column, value: Column) -> Column:
        number = json_text.as_number(value)
        problem = (
            when(value.isNull(), "missing")
            .when(json_text.json_type_of(value) != rule["json_kind"], "wrong_kind")
            .when(
                (number < rule["min_value"]) | (number > rule["max_value"]),
                "out_of_range",
            )
        )
        return build_violation(rule["field_name"], problem)

    values = transform(
        "rules", lambda rule: json_text.get_member(col("members"), rule.field_name)
    )
    violations = (
        when(col("rules").isNull(), build_event_violations("unknown_type"))
        .when(col("members").isNull(), build_event_violations("no_payload"))
        .otherwise(
            F.filter(
                zip_with("rules", values, validate_field),
                lambda v: v.problem.isNotNull(),
            )
        )
    )
    members = json_text.parse_exact_object(json_text.tag(col("payload_json")))
    with_rules = _with_validation_rules(events, payload_fields).withColumn(
        "members", members
    )
    return compute_once(with_rules, violations=violations).select(
        *events.columns, "members", "violations"
    )


def _with_validation_rules(events: DataFrame, payload_fields: DataFrame) -> DataFrame:
    """Add the `rules` for each event's type. A plain join would send a whole type to one task."""
    rule = struct("field_name", "json_kind", "min_value", "max_value")
    rules = payload_fields.groupBy("event_type").agg(collect_set(rule).alias("rules"))
    if payload_fields.count() <= MAX_BROADCAST_RULES:
        return events.join(broadcast(rules), "event_type", "left")
    return salted_lookup_join(events, rules, KeySample.draw(events, ["event_type"]))
