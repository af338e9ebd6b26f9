"""Dead-letter records: invalid messages with their raw value and rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fleetsieve.functions.render import envelope_to_json
from fleetsieve.functions.rules import dead_letter_reason, is_usable
from fleetsieve.operators.projection import compute_once

DEAD_LETTER_SCHEMA = (
    "envelope_id bigint, arrival_ms bigint, reason string, event_id string, vehicle_id string, "
    "raw_value string, letter string"
)


def clear_unused_raw_values(decoded: DataFrame) -> DataFrame:
    """Set `msg_value` to null except for dead letters, which halves the shuffle size."""
    return decoded.withColumn("msg_value", when(~is_usable(), col("msg_value")))


def build_dead_letters(decoded: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build one dead-letter record per invalid message.

    The `letter` column holds the envelope, or its poison message marker, as JSON.
    """
    rejected = compute_once(decoded, reason=dead_letter_reason()).filter(
        "reason IS NOT NULL"
    )
    return rejected.select(
        "envelope_id",
        "arrival_ms",
        "reason",
        "event_id",
        "vehicle_id",
        col("msg_value").alias("raw_value"),
        envelope_to_json(col("payload_json")).alias("letter"),
        *passthrough_columns,
    )


def to_kafka_records(dead_letters: DataFrame) -> DataFrame:
    """Convert dead letters to unkeyed Kafka records, with non-envelope fields as headers."""
    headers = ", ".join(
        f"struct('{name}' AS key, binary(string({name})) AS value)"
        for name in ("envelope_id", "reason", "raw_value")
    )
    return dead_letters.selectExpr("letter AS value", f"array({headers}) AS headers")
