"""Recover events from double-encoded or array-wrapped messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, transform, when

from fleetsieve.functions import json_text
from fleetsieve.functions.rules import is_usable
from fleetsieve.operators.decode import decode_messages
from fleetsieve.operators.ordering import Ordering, running_count
from fleetsieve.operators.projection import compute_once
from fleetsieve.schemas import STORED_COLUMNS
from fleetsieve.session import run_concurrently
from fleetsieve.workspace import stage, write_table


def redrive(deliveries: DataFrame, output_path: str) -> DataFrame:
    """Reprocess poison messages into three tables under `output_path` and return `recovered`.

    * `recovered`: the decoded events, with their source `delivery_id` and `item_no`.
    * `messages`: the same events as replayable deliveries, with IDs following the log's maximum.
    * `quarantine`: the undecodable deliveries from which no event was recovered.
    """
    undecodable = (
        decode_messages(deliveries).filter("poison").select(*deliveries.columns)
    )
    undecodable = stage(undecodable, "undecodable")
    usable = (
        decode_messages(unwrap_messages(undecodable)).filter(is_usable()).drop("poison")
    )
    recovered = write_table(usable, f"{output_path}/recovered")

    def write_messages() -> None:
        ordering = Ordering.sampled(
            recovered, (), ("arrival_ms", "delivery_id", "item_no")
        )
        max_delivery_id = deliveries.agg(F.max("delivery_id")).scalar()
        ordering.scan(recovered, number=running_count()).select(
            (max_delivery_id + col("number")).alias("delivery_id"),
            "source_partition",
            "arrival_ms",
            col("vehicle_id").alias("msg_key"),
            "msg_value",
        ).write.parquet(f"{output_path}/messages")

    def write_quarantine() -> None:
        unrecoverable = undecodable.join(recovered, "delivery_id", "left_anti")
        unrecoverable.write.parquet(f"{output_path}/quarantine")

    run_concurrently(deliveries.sparkSession, write_messages, write_quarantine)
    return recovered.select("delivery_id", "item_no", *STORED_COLUMNS)


def unwrap_messages(messages: DataFrame) -> DataFrame:
    """Unwrap `msg_value` by one level, decoding a JSON string or exploding a JSON array.

    Adds `item_no`, the element's index. Non-object array elements produce a null message.
    """
    wrapper = col("wrapper")
    objects = transform(
        json_text.parse_leading_array(wrapper),
        lambda element: when(
            element.startswith("{"), json_text.container_to_json(element)
        ),
    )
    json_type = json_text.json_type_of(wrapper)
    items = when(json_type == "array", objects).when(
        json_type == "string", array(json_text.as_string(wrapper))
    )
    tagged = json_text.tag_preserving_numbers(col("msg_value"))
    parsed = compute_once(messages, wrapper=json_text.parse_exact_value(tagged))
    passthrough_columns = [name for name in messages.columns if name != "msg_value"]
    return parsed.select(
        *passthrough_columns, posexplode(items).alias("item_no", "msg_value")
    )
