"""Schema profiling and data quality reports for raw messages and dead letters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    struct,
    transform,
    when,
)

from fleetsieve.functions import json_text
from fleetsieve.functions.clock import hour_start
from fleetsieve.functions.rules import has_required_fields, is_usable
from fleetsieve.operators.decode import POISON_ID_PREFIX, decode
from fleetsieve.operators.projection import compute_once
from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.schemas import PAYLOAD_FIELDS
from fleetsieve.workspace import stage

CLOCK_TOLERANCE_MS = 30_000

_UUID_PATTERN = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def profile_json_fields(deliveries: DataFrame) -> DataFrame:
    """Profile JSON field names, types and arrival time ranges by schema version and event type.

    Covers the envelope and top-level payload fields of every decodable message. Each vehicle
    sends only a few distinct JSON shapes, so messages are aggregated by shape first and fields
    are extracted only from those shapes.
    """
    group_keys = ("schema_version", "event_type", "vehicle_id")
    shapes = (
        decode(deliveries)
        .filter("NOT poison")
        .groupBy(*group_keys, json_text.mask_scalars(col("msg_value")).alias("shape"))
        .agg(
            count("*").alias("sent"),
            F.min("arrival_ms").alias("first_ms"),
            F.max("arrival_ms").alias("last_ms"),
        )
    )
    envelope = json_text.parse_leading_object(json_text.tag(col("shape")))
    payload = json_text.parse_leading_object(
        json_text.get_member(col("envelope"), "payload")
    )
    parsed = compute_once(shapes.withColumn("envelope", envelope), payload=payload)
    return (
        parsed.select(
            "*",
            inline(concat(_json_field_types("envelope"), _json_field_types("payload"))),
        )
        .groupBy("schema_version", "event_type", "section", "field_name", "json_kind")
        .agg(
            F.sum("sent").alias("messages"),
            count_distinct("vehicle_id").alias("vehicle_count"),
            F.min("first_ms").alias("first_arrival_ms"),
            F.max("last_ms").alias("last_arrival_ms"),
        )
    )


def hourly_quality_metrics(deliveries: DataFrame) -> DataFrame:
    """Count decodable messages that fail each envelope quality check, by hour and schema version.

    The job accepts most of these messages, so producer regressions show up here first.
    """
    violations = {
        "missing_field": ~has_required_fields(),
        "non_uuid_id": ~col("event_id").rlike(_UUID_PATTERN),
        "unknown_type": ~col("event_type").isin(*PAYLOAD_FIELDS),
        "unset_time": least("event_time", "ingest_time") <= 0,
        "future_time": col("event_time") > col("arrival_ms") + CLOCK_TOLERANCE_MS,
        "key_mismatch": col("msg_key") != col("vehicle_id"),
    }
    return (
        decode(deliveries)
        .filter("NOT poison")
        .groupBy(hour_start(), "schema_version")
        .agg(
            count("*").alias("messages"),
            *[
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ],
        )
    )


def version_rollout(envelopes: DataFrame) -> DataFrame:
    """Count the vehicles that have used and still use each schema version, per event type.

    A vehicle's current version is that of its latest event of that type by event time, so
    replaying an old event does not revert it. A version with no current vehicles can be retired.
    """
    usage = (
        envelopes.filter(is_usable())
        .groupBy("vehicle_id", "event_type", "schema_version")
        .agg(
            count("*").alias("messages"),
            F.max("event_time").alias("newest_time"),
            F.min("arrival_ms").alias("first_ms"),
            F.max("arrival_ms").alias("last_ms"),
        )
    )
    usage = stage(usage, "version-usage")
    join_keys = ["vehicle_id", "event_type"]
    max_event_times = usage.groupBy(*join_keys).agg(
        F.max("newest_time").alias("newest_of_all")
    )
    return (
        salted_lookup_join(usage, max_event_times, KeySample.draw(usage, join_keys))
        .groupBy("event_type", "schema_version")
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("vehicle_count"),
            count_if(col("newest_time") == col("newest_of_all")).alias(
                "current_vehicles"
            ),
            F.min("first_ms").alias("first_arrival_ms"),
            F.max("last_ms").alias("last_arrival_ms"),
        )
    )


def hourly_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters by category per hour. `marker_ids` < `markers` indicates ID collisions."""
    record = json_text.parse_exact_record(json_text.tag(col("msg_value")), ["event_id"])
    event_id = json_text.as_string(json_text.field(col("record"), "event_id"))
    parsed = compute_once(
        dead_letters.withColumn("record", record),
        is_object=isnotnull("record"),
        marker_id=when(event_id.startswith(POISON_ID_PREFIX), event_id),
    )
    non_empty = octet_length("msg_value") > 0
    return parsed.groupBy(hour_start()).agg(
        count("*").alias("letters"),
        count_if(non_empty).alias("non_empty"),
        count("marker_id").alias("markers"),
        count_if(col("is_object") & isnull("marker_id")).alias("other_objects"),
        count_if(non_empty & ~col("is_object")).alias("unreadable"),
        count_distinct("marker_id").alias("marker_ids"),
    )


def _json_field_types(section: str) -> Column:
    """Return the distinct field names in the map column `section`, with their JSON types."""
    members = col(section)

    def describe_field(name: Column) -> Column:
        json_type = json_text.json_type_of(json_text.get_member(members, name))
        return struct(
            lit(section).alias("section"),
            name.alias("field_name"),
            json_type.alias("json_kind"),
        )

    return coalesce(transform(json_text.member_names(members), describe_field), array())
