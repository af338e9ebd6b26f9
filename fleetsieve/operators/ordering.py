"""Running aggregates over groups of any size, including the whole table.

A window function processes an entire group in one task. An `Ordering` splits large groups into
contiguous ranges called slices, evaluates the window within each slice, and combines it with a
carry: the prefix aggregate of the preceding slices' totals. The result matches a single window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from fleetsieve.operators.skew import SAMPLES_PER_SLICE, KeySample, key_hash_sql
from fleetsieve.session import literal_array_sql

_slice_column_counter = count()


@dataclass(frozen=True)
class Running:
    """An aggregate over the current row and all preceding rows. Nulls are ignored.

    Attributes:
        aggregate: Reduces values in order. Also applied to the slice totals.
        combine: Merges the carry from preceding slices with the aggregate within a slice.
        order_matters: Whether a slice's total is its last value rather than a plain aggregate.
        crosses_slices: Whether preceding slices contribute to the result.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    order_matters: bool = False
    includes_row: bool = True
    crosses_slices: bool = True

    def before(self) -> "Running":
        """Return a copy that excludes the current row."""
        return replace(self, includes_row=False)

    def within_slice(self) -> "Running":
        """Return a slice-local copy. All relevant rows must be in the current row's slice."""
        return replace(self, crosses_slices=False)


def running_sum(value: Column) -> Running:
    return Running(
        value, F.sum, lambda carry, local: zeroifnull(carry) + zeroifnull(local)
    )


def running_count(condition: Column | None = None) -> Running:
    return running_sum(lit(1) if condition is None else condition.cast("int"))


def running_max(value: Column) -> Running:
    return Running(value, F.max, greatest)


def running_min(value: Column) -> Running:
    return Running(value, F.min, least)


def running_last(value: Column) -> Running:
    return Running(
        value,
        lambda values: last(values, ignorenulls=True),
        lambda carry, local: coalesce(local, carry),
        order_matters=True,
    )


def previous(value: Column) -> Running:
    """Return the last non-null value before the current row."""
    return running_last(value).before()


@dataclass(frozen=True)
class Ordering:
    """Rows grouped by `keys`, sorted by `order` and split into slices.

    Key, sort and slice columns must not be null.

    Attributes:
        slice_column: Column holding the slice number, non-decreasing in a group's sort order.
        slice_steps: Chained, named SQL expressions, the last of which is the slice number.
        is_cut: Whether a row's group may span multiple slices; None if no group does.
        partitions: Number of partitions for round-robin assignment of sampled slices, which are
            evenly sized. None to hash-partition slices of arbitrary size and number.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    slice_column: str
    slice_steps: Mapping[str, str]
    is_cut: Column | None
    partitions: int | None
    descending: bool = False

    @classmethod
    def sampled(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Ordering":
        """Split hot groups at sampled quantiles, distributing even a single-millisecond burst."""
        return cls.from_sample(KeySample.draw(rows, keys, order))

    @classmethod
    def from_sample(cls, sample: KeySample) -> "Ordering":
        boundaries = sorted(
            boundary
            for group in sample.hot_groups().values()
            for boundary in sorted(group)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
        )
        name = _new_slice_column()
        steps = _build_slice_search_exprs(sample, boundaries)
        is_cut = sample.is_hot() if boundaries else None
        return cls(sample.keys, sample.order, name, steps, is_cut, sample.partitions)

    @classmethod
    def stepped(cls, keys: Sequence[str], column: str, width: int) -> "Ordering":
        """Split into fixed-width ranges of an integer column that is unique within each group."""
        name = _new_slice_column()
        steps = {"_step": f"{column} div {int(width)}"}
        return cls(tuple(keys), (column,), name, steps, lit(True), partitions=None)

    def reversed(self) -> "Ordering":
        """Return a copy with the same slices and the opposite sort direction."""
        return replace(self, descending=not self.descending)

    def then_by(self, tiebreaker: str) -> "Ordering":
        """Append a sort column without changing the slices. Tied rows always share a slice."""
        return replace(self, order=(*self.order, tiebreaker))

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add the slice column if it is missing."""
        if self.slice_column in rows.columns:
            return rows
        steps = [f"{sql} AS {name}" for name, sql in self.slice_steps.items()]
        # Without the generator, predicate pushdown expands a filter on the slice exponentially.
        slice_expr = f"explode(array({[*self.slice_steps][-1]})) AS {self.slice_column}"
        return (
            rows.selectExpr("*", *steps)
            .selectExpr("*", slice_expr)
            .drop(*self.slice_steps)
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Shuffle and sort as the scans need it. Cache the result to scan it again and again."""
        order = self._directed(*self.order)
        return self._shuffled(rows).sortWithinPartitions(
            self.slice_column, *self.keys, *order
        )

    def scan(
        self, rows: DataFrame, totals_from: DataFrame | None = None, **columns: Running
    ) -> DataFrame:
        """Add the named running aggregates and the slice column.

        Later scans need no extra shuffle as long as the slice column is kept. Computing the slice
        totals requires a second pass over the split groups.

        Args:
            totals_from: A cheaper source for that pass, with the same rows and values.
        """
        window = Window.partitionBy(self.slice_column, *self.keys)
        window = window.orderBy(*self._directed(*self.order))
        local_aggs = {}
        for name, agg in columns.items():
            end = Window.currentRow if agg.includes_row else -1
            frame = window.rowsBetween(Window.unboundedPreceding, end)
            local_aggs[name] = agg.aggregate(agg.value).over(frame)

        cross_slice_aggs = {
            name: agg for name, agg in columns.items() if agg.crosses_slices
        }
        if self.is_cut is None:
            without_carry = {
                name: columns[name].combine(lit(None), local_aggs[name])
                for name in cross_slice_aggs
            }
            return self._shuffled(rows).withColumns(local_aggs | without_carry)

        carry = self._carry(
            rows if totals_from is None else totals_from, cross_slice_aggs
        )
        # Sampled boundaries produce at most 2 * MAX_SLICES slices, with one carry row each.
        carry = broadcast(carry) if self.partitions else carry
        combined = {
            name: agg.combine(col(f"_carry_{name}"), col(name))
            for name, agg in cross_slice_aggs.items()
        }
        return (
            self._shuffled(rows)
            .withColumns(local_aggs)
            .join(carry, [self.slice_column, *self.keys], "left")
            .withColumns(combined)
            .drop(*[f"_carry_{name}" for name in cross_slice_aggs])
        )

    def _shuffled(self, rows: DataFrame) -> DataFrame:
        if self.slice_column in rows.columns or self.partitions is None:
            return self.sliced(rows)
        return self.sliced(rows).repartitionById(self.partitions, self.slice_column)

    def _carry(self, rows: DataFrame, columns: dict[str, Running]) -> DataFrame:
        """For each slice of a split group, aggregate the preceding slices as `_carry_<name>`."""
        totals = (
            self.sliced(rows.filter(self.is_cut))
            .groupBy(*self.keys, self.slice_column)
            .agg(*[self._total(agg).alias(name) for name, agg in columns.items()])
        )
        # Without keys, all totals (one row per slice) go to one task. The constant key only avoids
        # the unpartitioned-window warning, which is meant for raw rows, on every micro-batch.
        partition_keys = self.keys or [expr(f"{self.slice_column} % 1")]
        preceding_window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*self._directed(self.slice_column))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_columns = [
            agg.aggregate(col(name)).over(preceding_window).alias(f"_carry_{name}")
            for name, agg in columns.items()
        ]
        return totals.select(*self.keys, self.slice_column, *carry_columns)

    def _total(self, agg: Running) -> Column:
        if not agg.order_matters:
            return agg.aggregate(agg.value)
        sort_key = when(agg.value.isNotNull(), struct(*self.order))
        return (min_by if self.descending else max_by)(agg.value, sort_key)

    def _directed(self, *names: str) -> list[Column]:
        return [desc(name) if self.descending else asc(name) for name in names]


def _build_slice_search_exprs(
    sample: KeySample, boundaries: list[tuple]
) -> dict[str, str]:
    """Build chained SQL expressions that compute a row's slice number.

    The slice number is the count of boundaries at or before the row, offset by its key hash so
    that a sort can distinguish most groups by this one integer. The count uses a binary search,
    unrolled into one step per bit to stay within codegen. Each step embeds only the boundaries
    it can reach.
    """
    columns = _get_boundary_columns(sample, boundaries)
    steps = {"_key_hash": key_hash_sql(sample.keys)}
    index_sql = "0"
    for bit in reversed(range(len(boundaries).bit_length())):
        predicate = None
        for name, sql_type, values in reversed(columns):
            midpoints = literal_array_sql(
                values[2**bit - 1 :: 2 ** (bit + 1)], sql_type
            )
            boundary = f"get({midpoints}, {index_sql})"
            with_tiebreaker = (
                f"{boundary} < {name} OR {boundary} = {name} AND ({predicate})"
            )
            predicate = with_tiebreaker if predicate else f"{boundary} <= {name}"
        steps[f"_passed_{bit}"] = f"2 * {index_sql} + if({predicate}, 1, 0)"
        index_sql = f"_passed_{bit}"
    return steps | {"_number": f"int(shiftright(_key_hash, 34)) + {index_sql}"}


def _get_boundary_columns(
    sample: KeySample, boundaries: list[tuple]
) -> list[tuple[str, str, tuple]]:
    """Return (name, SQL type, values) for the shortest column prefix that keeps boundaries unique."""
    columns = list(
        zip(
            ("_key_hash", *sample.order),
            ("bigint", *sample.order_types),
            zip(*boundaries),
        )
    )
    prefix_lengths = (
        n
        for n in range(2, len(columns))
        if len({b[:n] for b in boundaries}) == len(boundaries)
    )
    return columns[0 if sample.keys else 1 : next(prefix_lengths, len(columns))]


def _new_slice_column() -> str:
    return f"_slice_{next(_slice_column_counter)}"
