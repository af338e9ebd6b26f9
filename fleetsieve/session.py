"""Spark session utilities."""

import json
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These reduce the query planning overhead of each micro-batch and do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session() -> SparkSession:
    """Return the active session, or create one with the recommended settings."""
    builder = SparkSession.builder.appName("fleetsieve").config(
        map=RECOMMENDED_SETTINGS
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_schema_ddl(rows: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string, with every column nullable."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in rows.dtypes)


def literal_array_sql(values: Sequence[Any], element_type: str) -> str:
    """Build SQL for a constant array, using a single literal regardless of its length.

    Pass struct elements as dicts.
    """
    escaped_json = (
        json.dumps(list(values)).replace("'", "\\u0027").replace("$", "\\u0024")
    )
    return f"from_json(r'{escaped_json}', 'array<{element_type}>')"


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from a SQL literal, so reading it needs no Python worker."""
    array_sql = literal_array_sql(records, f"struct<{schema}>")
    return spark.sql(f"SELECT inline({array_sql})" + ("" if records else " LIMIT 0"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results.

    All actions finish before the first failure is raised, so none is still writing during a retry.
    """

    def run(action: Callable[[], Any]) -> Any:
        # A new thread has no active session, so it would miss registered sources and settings.
        spark._jsparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run), action
            )
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block.

    If an executor is lost, Spark recomputes its cached partitions.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a `with` block."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
