"""Jobs that process the raw stream without classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, octet_length, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from fleetsieve.functions.clock import hour_start
from fleetsieve.operators.decode import decode
from fleetsieve.schemas import TABLE_SCHEMAS
from fleetsieve.sinks.dead_letters import to_kafka_records, build_dead_letters
from fleetsieve.sources.streams import Topic
from fleetsieve.streaming.triggers import start


def start_archive(
    deliveries: DataFrame, output: str, checkpoint: str, interval_s: float | None = None
) -> StreamingQuery:
    """Archive each raw message unmodified and exactly once, partitioned by arrival hour."""
    writer = deliveries.select("*", hour_start()).writeStream.partitionBy(
        "hour_start_ms"
    )
    return start(
        writer.format("parquet").option("path", output), checkpoint, interval_s
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        f"{TABLE_SCHEMAS['deliveries']}, hour_start_ms bigint"
    ).parquet(path)


def describe_archive(archive_df: DataFrame) -> DataFrame:
    """Summarize the archive by hour and source partition to reconcile with broker metrics."""
    value_size = octet_length("msg_value")
    return archive_df.groupBy("hour_start_ms", "source_partition").agg(
        count("*").alias("messages"),
        count_if(value_size.isNull()).alias("null_values"),
        count_if(value_size == 0).alias("empty_values"),
        F.sum(zeroifnull(value_size)).alias("value_bytes"),
        F.min("arrival_ms").alias("first_arrival_ms"),
        F.max("arrival_ms").alias("last_arrival_ms"),
    )


def start_dead_letters(
    deliveries: DataFrame, output: str, checkpoint: str, interval_s: float | None = None
) -> StreamingQuery:
    """Write invalid messages as dead letters: exactly once to files, at least once to Kafka."""
    dead_letters_df = build_dead_letters(decode(deliveries))
    if topic := Topic.parse(output):
        writer = topic.writer(to_kafka_records(dead_letters_df))
    else:
        writer = dead_letters_df.writeStream.format("parquet").option("path", output)
    return start(writer, checkpoint, interval_s)
