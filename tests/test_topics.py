"""Tests for jobs on Kafka topics, using directories of synthetic records as a fake broker."""

import json
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from fleetsieve.session import register_module_by_value
from fleetsieve.sources import streams
from fleetsieve.sources.streams import Topic, stream_deliveries
from fleetsieve.streaming.raw_jobs import start_dead_letters
from fleetsieve.streaming.telemetry_job import TelemetryJob
from tests.made_up import BOUNDARY_CASES, make_boundary_envelopes, delivery

register_module_by_value(__name__)

RAW = "kafka://broker.invalid:9092/raw"
DEAD = "kafka://broker.invalid:9092/dead"


class FolderReader(SimpleDataSourceStreamReader):
    def __init__(self, folder):
        self.folder = folder

    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        end = {"offset": len(list(self.folder.iterdir()))}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start, end):
        records = []
        for offset in range(start["offset"], end["offset"]):
            row = json.loads((self.folder / str(offset)).read_text())
            arrival_time = datetime.fromtimestamp(row["arrival_ms"] / 1000, UTC)
            records.append(
                (
                    row["msg_key"].encode(),
                    row["msg_value"].encode(),
                    0,
                    offset,
                    arrival_time,
                )
            )
        return iter(records)


class FolderWriter(DataSourceWriter, DataSourceStreamWriter):
    def __init__(self, folder):
        self.folder = folder

    def write(self, records):
        for record in records:
            (self.folder / uuid.uuid4().hex).write_text(record.value)
        return WriterCommitMessage()

    def commit(self, *args):
        pass


@pytest.fixture
def topics(spark, tmp_path, monkeypatch):
    """Register a fake Kafka data source and return its root, with one subdirectory per topic."""
    root = str(tmp_path)
    format_name = f"topics_{uuid.uuid4().hex}"

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def simpleStreamReader(self, schema):
            assert self.options["startingOffsets"] == "earliest"
            return FolderReader(Path(root, self.options["subscribe"]))

        def writer(self, schema, overwrite):
            assert "key" not in schema.names and not overwrite
            return FolderWriter(Path(root, self.options["topic"]))

        streamWriter = writer

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(streams, "CONNECTOR", format_name)
    for topic in ("raw", "dead"):
        (tmp_path / topic).mkdir()
    return tmp_path


def produce(topics_dir, envelopes):
    for row in map(delivery, envelopes):
        (topics_dir / "raw" / str(row["delivery_id"])).write_text(json.dumps(row))


def read_dead_letter_vehicle_ids(topics_dir):
    return [
        json.loads(file.read_text())["vehicle_id"]
        for file in (topics_dir / "dead").iterdir()
    ]


def test_job_resumes_from_topic_and_publishes_dead_letters(spark, topics):
    job_paths = (str(topics / "output"), str(topics / "checkpoint"))
    for envelopes in (make_boundary_envelopes()[:4], make_boundary_envelopes()[4:]):
        produce(topics, envelopes)
        job = TelemetryJob(spark, RAW, *job_paths, dead_letter_topic=Topic.parse(DEAD))
        job.catch_up()
    outcomes = job.outputs.outcomes().orderBy("envelope_id").collect()
    assert [row.status for row in outcomes] == [case[-1] for case in BOUNDARY_CASES]
    assert read_dead_letter_vehicle_ids(topics) == ["v1"]


def test_routes_dead_letters_from_raw_topic_to_dlq_topic(spark, topics):
    produce(topics, make_boundary_envelopes())
    query = start_dead_letters(
        stream_deliveries(spark, RAW), DEAD, str(topics / "checkpoint")
    )
    assert query.awaitTermination(300)
    assert read_dead_letter_vehicle_ids(topics) == ["v1"]
