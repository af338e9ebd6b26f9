"""Streaming sources for Kafka topics and Parquet directories."""

import re
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fleetsieve.filesystem import Folder
from fleetsieve.operators.skew import estimate_shuffle_partitions
from fleetsieve.schemas import TABLE_SCHEMAS
from fleetsieve.session import session_setting

CONNECTOR = "kafka"
MAX_TOPIC_PARTITIONS = 65_536
# Cap the micro-batch size so a backlog is processed and checkpointed incrementally.
RECORDS_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class Topic:
    """A Kafka topic at `kafka://host:port[,host:port]/name`. Requires the Kafka connector."""

    servers: str
    name: str

    @classmethod
    def parse(cls, location: str) -> "Topic | None":
        """Parse a Kafka URI, or return None if `location` is a filesystem path."""
        if not location.startswith("kafka://"):
            return None
        match = re.fullmatch(r"kafka://([^/]+)/([\w.-]+)", location)
        if not match:
            raise ValueError(f"expected kafka://host:port/topic, got {location}")
        return cls(*match.groups())

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }

    def stream(self, spark: SparkSession, **options: str) -> DataFrame:
        """Stream the topic from the earliest offset in size-limited micro-batches."""
        defaults = self.read_options() | {
            "maxOffsetsPerTrigger": str(RECORDS_PER_BATCH)
        }
        return spark.readStream.load(format=CONNECTOR, **(defaults | options))

    def writer(self, df: DataFrame) -> DataFrameWriter | DataStreamWriter:
        """Return a batch or streaming writer that appends `df` to the topic."""
        writer = df.writeStream if df.isStreaming else df.write.mode("append")
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return writer.format(CONNECTOR).options(**options)


def stream_deliveries(spark: SparkSession, location: str, **options: str) -> DataFrame:
    """Stream raw messages from the beginning of a Kafka topic or directory.

    Args:
        options: Source options, such as `maxOffsetsPerTrigger` or `kafka.security.protocol`.
    """
    topic = Topic.parse(location)
    if topic is None:
        return stream_files(spark, location, "deliveries", **options)
    return records_to_deliveries(topic.stream(spark, **options))


def stream_files(
    spark: SparkSession, path: str, table: str, **options: str
) -> DataFrame:
    """Stream a Parquet file or directory using the declared schema of `table`."""
    if Folder(spark, path).is_file():
        # The file source requires a directory or glob, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(path)
        .select(*schema.names)
    )


def scoped_state_partitions(
    spark: SparkSession, log_rows: int
) -> AbstractContextManager:
    """Temporarily set the shuffle partition count based on the size of a recorded log.

    Start the query inside this context, since Spark never resizes state partitions.
    """
    num_partitions = estimate_shuffle_partitions(spark, log_rows)
    return session_setting(spark, "spark.sql.shuffle.partitions", str(num_partitions))


def records_to_deliveries(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka records to the deliveries schema. The topic should use `LogAppendTime`."""
    return kafka_df.selectExpr(
        f"offset * {MAX_TOPIC_PARTITIONS} + partition AS delivery_id",
        "partition AS source_partition",
        "unix_millis(timestamp) AS arrival_ms",
        "make_valid_utf8(string(key)) AS msg_key",
        "make_valid_utf8(string(value)) AS msg_value",
    )
