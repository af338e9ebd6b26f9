"""Helpers for projecting expensive expressions."""

from pyspark.sql import Column, DataFrame


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    Predicate pushdown inlines a projected expression at every reference in a filter, which would
    parse the same JSON repeatedly. Spark does not push these filters through a generator, so a
    single-row generator serves as an optimization barrier.
    """
    temp_columns = {f"_once_{name}": column for name, column in columns.items()}
    struct_fields = ", ".join(f"_once_{name} AS {name}" for name in columns)
    computed = rows.withColumns(temp_columns).drop(*columns)
    return computed.selectExpr("*", f"inline(array(struct({struct_fields})))").drop(
        *temp_columns
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a table with too few partitions across all cores. Large tables are unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or 2 * rows.rdd.getNumPartitions() > parallelism:
        return rows
    return rows.repartition(parallelism)
