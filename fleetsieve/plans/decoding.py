"""Decoding, encoding and inspecting messages and payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from fleetsieve.functions import render
from fleetsieve.jobs import payload_tables
from fleetsieve.jobs.redrive import redrive
from fleetsieve.operators.decode import DECODED_COLUMNS, decode_messages
from fleetsieve.reports import messages
from fleetsieve.sources.tables import read_for_parsing, read_table
from fleetsieve.workspace import get_scratch_path


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw message into a typed envelope or a poison marker.

    Returns one row per delivery, regardless of schema version. `poison` flags unparseable messages,
    and `payload_json` is the string `null` when there is no payload.
    """
    decoded_df = decode_messages(read_for_parsing(spark, data_dir, "deliveries"))
    return decoded_df.select("delivery_id", "poison", *DECODED_COLUMNS)


def schema_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed for each schema version and event type.

    Returns one row per version, event type, section (envelope or payload), field and JSON type,
    with message and vehicle counts and first and last seen times. Reveals schema drift, such as a
    new field or a number sent as a string, before it breaks a consumer.
    """
    return messages.profile_json_fields(read_for_parsing(spark, data_dir, "deliveries"))


def schema_version_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles that have sent, and still send, each schema version of each event type.

    A version whose `current_vehicles` is 0 no longer needs to be supported.
    """
    return messages.version_rollout(read_table(spark, data_dir, "envelopes"))


def envelope_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages that violate envelope conventions, per hour and schema version.

    Covers missing fields, non-UUID IDs, unknown types, unset and future timestamps, and message
    keys that differ from the vehicle ID. The job accepts most of these, so they would otherwise go
    undetected.
    """
    return messages.hourly_quality_metrics(
        read_for_parsing(spark, data_dir, "deliveries")
    )


def dead_letter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead-letter records per hour.

    Splits non-empty records into poison markers, other JSON objects and unparseable text. Marker
    IDs are derived from timestamps, so fewer `marker_ids` than `markers` indicates ID collisions.
    """
    return messages.hourly_dead_letters(read_table(spark, data_dir, "dead_letters"))


def dead_letter_redrive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover events from double-encoded or array-wrapped messages.

    Returns one row per recovered event, identified by its delivery and array position. Writes the
    events as raw messages for reprocessing and quarantines unrecoverable messages. Truncated text
    is never repaired.
    """
    deliveries_df = read_for_parsing(spark, data_dir, "deliveries")
    return redrive(deliveries_df, output or get_scratch_path(spark, "redrive"))


def typed_payload_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse stored payloads into typed columns and write one table per event type.

    Returns the union of the four tables, which can be queried without JSON functions. A field with
    the wrong JSON type becomes null, and events of other types are written separately, unchanged.
    """
    stored_df = read_for_parsing(spark, data_dir, "stored_events")
    return payload_tables.split_by_type(
        stored_df, output or get_scratch_path(spark, "typed")
    )


def payload_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each violation of the documented payload schema and quarantine the invalid events.

    `problem` is `unknown_type` or `no_payload` for an event-level violation, and `missing`,
    `wrong_kind` or `out_of_range` for a field-level one. All other events are written as clean.
    """
    return payload_tables.quarantine_invalid(
        read_for_parsing(spark, data_dir, "stored_events"),
        read_table(spark, data_dir, "payload_fields"),
        output or get_scratch_path(spark, "validated"),
    )


def envelope_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each typed envelope and its payload as single-line JSON.

    Used to store or republish events. The payload omits null fields, as well as non-finite values,
    which strict JSON cannot represent. The envelope keeps its nulls.
    """
    payload = col("payload")
    payload_json = render.payload_to_json(payload)
    return read_for_parsing(spark, data_dir, "envelopes").select(
        "envelope_id",
        render.payload_member_count(payload).alias("payload_members"),
        payload_json.alias("payload_json"),
        render.envelope_to_json(payload_json).alias("event_json"),
    )


def event_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each typed envelope as a human-readable summary line.

    `summary_head` is the header and `summary` adds the payload. Null fields render as `null`, so
    incomplete rows can still be printed for debugging.
    """
    header = render.summary_head()
    summary = concat(header, lit(" payload="), render.payload_summary(col("payload")))
    return read_table(spark, data_dir, "envelopes").select(
        "envelope_id", header.alias("summary_head"), summary.alias("summary")
    )
