"""Sessionization: split ordered groups into runs such as trips, sessions and bursts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from fleetsieve.operators.ordering import Ordering, previous, running_count


def assign_run_numbers(
    df: DataFrame, ordering: Ordering, lag_columns: Sequence[str], starts_run: Column
) -> DataFrame:
    """Add `previous`, `starts_run` and `run_no`, the 1-based run number within each group.

    Args:
        lag_columns: Columns of the preceding row to include in the `previous` struct, which is
            null for a group's first row.
        starts_run: Whether a row starts a new run. May reference `previous`.
    """
    with_previous = ordering.scan(df, previous=previous(struct(*lag_columns)))
    flagged = with_previous.withColumn("starts_run", starts_run)
    return ordering.scan(flagged, run_no=running_count(col("starts_run")))


def gap_exceeds(time_column: str, max_gap_ms: int) -> Column:
    """Return whether a row is first in its group or more than `max_gap_ms` after `previous`."""
    return expr(
        f"previous IS NULL OR {time_column} - previous.{time_column} > {int(max_gap_ms)}"
    )
