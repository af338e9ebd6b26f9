"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest
from pyspark.sql import SparkSession

from fleetsieve.session import RECOMMENDED_SETTINGS
from fleetsieve.streaming.telemetry_job import TelemetryJob
from tests import made_up
from tests.support import InputTables, frame

SYNTHETIC_DATASETS = {"awkward": made_up.awkward_tables, "empty": dict}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward",
        help="comma-separated folders of TEST_DATA_DIR, or the made-up sets awkward and empty",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=RECOMMENDED_SETTINGS)
        # Results must not depend on the time zone or on Arrow batch boundaries.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def open_tables(tmp_path_factory):
    """Return a function that loads a dataset by name, generating synthetic ones on first use."""
    cache = {}

    def load_dataset(name):
        if name not in cache:
            if name in SYNTHETIC_DATASETS:
                cache[name] = InputTables.write(
                    tmp_path_factory.mktemp(name), **SYNTHETIC_DATASETS[name]()
                )
            elif "TEST_DATA_DIR" in os.environ:
                cache[name] = InputTables(
                    os.path.join(os.environ["TEST_DATA_DIR"], name)
                )
            else:
                pytest.skip(f"set TEST_DATA_DIR to the folder that holds {name}")
        return cache[name]

    return load_dataset


@pytest.fixture
def tables(request, open_tables):
    return open_tables(request.param)


@pytest.fixture
def awkward(open_tables):
    return open_tables("awkward")


@pytest.fixture
def send(spark, tmp_path):
    """Return a function that appends messages to the source and processes them with a new job."""

    def send_and_process(messages, checkpoint="checkpoint", **job_options):
        source = str(tmp_path / "source")
        frame(spark, "deliveries", messages).write.mode("append").parquet(source)
        paths = (source, str(tmp_path / "output"), str(tmp_path / checkpoint))
        job = TelemetryJob(spark, *paths, **job_options)
        job.catch_up()
        return job.outputs

    return send_and_process
