"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
    xxhash64,
)

from fleetsieve.session import session_setting, register_module_by_value
from fleetsieve.workspace import stage

register_module_by_value(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Beyond this many tasks per stage, shuffle overhead outweighs the extra parallelism.
MOST_PARTITIONS = 1 << 17


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> Column:
    """Return a hash key that distinguishes different texts with the same `doc_id`."""
    return xxhash64(document_id(), document_text()).alias("row_key")


def split_words(text: Column) -> Column:
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` iterates over an array."""
    return transform(array(value), lambda bound: func(bound))[0]


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to the shared checkpoint directory and clean up the upstream shuffle files."""
    shuffle_cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with session_setting(rows.sparkSession, shuffle_cleanup_key, "true"):
        return stage(rows, label)


def pack_rows(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `row_key`, nesting all columns in a `row` struct to avoid collisions."""
    return documents.select(document_id(), row_key(), struct("*").alias("row"))


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `row` struct and add `results`, replacing any columns with the same name."""
    columns = [
        results.pop(name.lower(), col("row").getField(name)).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *columns, *(column.alias(name) for name, column in results.items())
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Return a getter for tasks that lazily computes `factory(*args)` once per Python worker.

    The arguments are broadcast, so their size must not grow with the data (e.g. a vocabulary).
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
