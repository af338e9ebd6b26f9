"""Build typed and validated tables from the JSON payloads of stored events."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from fleetsieve.operators.payloads import extract_readings, with_violations
from fleetsieve.schemas import PAYLOAD_FIELDS
from fleetsieve.session import run_concurrently
from fleetsieve.workspace import write_table


def split_by_type(stored_events: DataFrame, output_path: str) -> DataFrame:
    """Write one typed table per documented event type, plus `other_types` for the rest.

    Each payload is parsed once, when its table is written. Returns the union of the typed tables.
    """

    def write_typed_table(event_type: str) -> DataFrame:
        base_columns = ("event_id", "vehicle_id", "event_time")
        fields = PAYLOAD_FIELDS[event_type]
        readings = extract_readings(stored_events, event_type, fields).select(
            *base_columns, *fields
        )
        table = write_table(readings, f"{output_path}/{event_type.lower()}")
        return table.select(*base_columns, lit(event_type).alias("event_type"), *fields)

    other_events = stored_events.filter(~col("event_type").isin(*PAYLOAD_FIELDS))
    _, *tables = run_concurrently(
        stored_events.sparkSession,
        partial(write_table, other_events, f"{output_path}/other_types"),
        *[partial(write_typed_table, event_type) for event_type in PAYLOAD_FIELDS],
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def quarantine_invalid(
    stored_events: DataFrame, payload_fields: DataFrame, output_path: str
) -> DataFrame:
    """Write each event to `verdict=clean` or `verdict=quarantine` in one pass without a shuffle.

    Quarantined events are stored with their `violations`. Returns one row per violation.
    """
    validated = with_violations(stored_events, payload_fields).selectExpr(
        *stored_events.columns,
        "violations",
        "if(size(violations) = 0, 'clean', 'quarantine') AS verdict",
    )
    validated.write.partitionBy("verdict").parquet(output_path)
    written = stored_events.sparkSession.read.schema(validated.schema).parquet(
        output_path
    )
    return written.filter("verdict = 'quarantine'").select(
        "event_id", "event_type", inline("violations")
    )
