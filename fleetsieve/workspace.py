"""Staging of intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fleetsieve.filesystem import Folder, OwnFolder

_TEMP_DIRS: ContextVar[list[OwnFolder]] = ContextVar("temporary_folders")


def get_scratch_dir(spark: SparkSession, label: str) -> OwnFolder:
    """Return a unique scratch directory, shared by all executors and kept until application exit."""
    run_dir = _get_run_dir(spark.sparkContext, _get_checkpoint_root(spark))
    return run_dir / f"{label}-{uuid.uuid4().hex[:12]}"


def get_scratch_path(spark: SparkSession, label: str) -> str:
    return get_scratch_dir(spark, label).path


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as a Parquet table and return a DataFrame that reads it.

    The table survives executor loss, and later scans read only the columns they need. It is kept
    until the application exits, unless it is created inside `temporary_stages`.
    """
    scratch_dir = get_scratch_dir(rows.sparkSession, label)
    _TEMP_DIRS.get([]).append(scratch_dir)
    return write_table(rows, scratch_dir.path)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the tables staged inside the `with` block when it exits."""
    temp_dirs: list[OwnFolder] = []
    token = _TEMP_DIRS.set(temp_dirs)
    try:
        yield
    finally:
        _TEMP_DIRS.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def stage_with_metrics(
    rows: DataFrame, label: str, *aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `stage`, but also return named aggregates observed during the write."""
    observation = Observation()
    return stage(rows.observe(observation, *aggregates), label), observation.get


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table to a new path and return a DataFrame that reads it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the temp directory."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _get_run_dir(context: SparkContext, root: str) -> OwnFolder:
    name = f"fleetsieve-{context.applicationId}-{uuid.uuid4().hex[:8]}"
    run_dir = Folder(SparkSession.active(), root).create_own(name)
    run_dir.remove_at_exit()
    return run_dir
