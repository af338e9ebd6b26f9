"""Hot key detection and salted joins for skewed data.

A small sample determines how work is distributed. It never affects correctness: a poor sample
leads to unbalanced tasks but the same output rows.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, when

SLICES_PER_PARTITION = 4
MIN_SLICES = 16
MAX_SLICES = 16_384
MIN_SLICE_ROWS = 5_000
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class KeySample:
    """A sample of about `SAMPLES_PER_SLICE` rows per slice (an evenly sized unit of work).

    Attributes:
        rows: Tuples of the key hash followed by the `order` columns.
        order_types: SQL types of the `order` columns.
        table_rows: Row count of the source table.
        partitions: Number of shuffle partitions a table of that size can use effectively.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    order_types: tuple[str, ...]
    rows: list[tuple]
    table_rows: int
    partitions: int

    @classmethod
    def draw(
        cls,
        table: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        known_rows: int | None = None,
    ) -> "KeySample":
        """Sample a table, which should be cheap to scan. `MAX_SLICES` bounds the sample size.

        Args:
            known_rows: Row count, if known. Skips counting, and also sampling if the table fits
                in one slice.
        """
        if known_rows is not None and known_rows <= MIN_SLICE_ROWS:
            return cls(tuple(keys), tuple(order), (), [], known_rows, partitions=1)
        projected = table.select(expr(key_hash_sql(keys)), *order)
        row_count = table.count() if known_rows is None else known_rows
        num_partitions = estimate_shuffle_partitions(table.sparkSession, row_count)
        num_slices = max(
            MIN_SLICES, min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
        )
        fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / max(row_count, 1))
        rows = [tuple(row) for row in projected.sample(fraction, seed=0).collect()]
        order_types = tuple(sql_type for _, sql_type in projected.dtypes[1:])
        return cls(
            tuple(keys), tuple(order), order_types, rows, row_count, num_partitions
        )

    def without_keys(self) -> "KeySample":
        """Return a copy that treats the whole table as a single group."""
        return replace(self, keys=(), rows=[(0, *row[1:]) for row in self.rows])

    def hot_groups(self) -> dict[int, list[tuple]]:
        """Return the sampled rows of each key larger than one slice, grouped by key hash."""
        groups = defaultdict(list)
        for row in self.rows:
            groups[row[0]].append(row)
        return {
            key: rows for key, rows in groups.items() if len(rows) > SAMPLES_PER_SLICE
        }

    def is_hot(self) -> Column:
        """Return a hot key predicate, or a literal false that Spark prunes if no key is hot."""
        return _hash_in(self.keys, self.hot_groups())


def shuffle_width(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_shuffle_partitions(spark: SparkSession, rows: int) -> int:
    """Return the shuffle partition count, reduced if there are too few rows to use them all."""
    num_slices = max(MIN_SLICES, rows // MIN_SLICE_ROWS)
    return min(shuffle_width(spark), num_slices // SLICES_PER_PARTITION)


def key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    sample: KeySample,
    how: str = "left",
    salt_columns: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to a lookup `table` with at most one row per key, spreading hot keys over tasks.

    Adaptive query execution cannot split a skewed join whose other side is an aggregate on the
    join key. Instead, rows with a hot key are salted and their lookup row is replicated per salt.

    Args:
        sample: Sample of `rows`, or of a table with the same keys. Its keys are the join keys.
        salt_columns: Columns that vary within a key, hashed into the salt. Defaults to all columns.
    """
    keys = list(sample.keys)
    hot_groups = sample.hot_groups()
    if not hot_groups:
        return rows.join(table, keys, how)
    num_salts = 4 * max(map(len, hot_groups.values())) // SAMPLES_PER_SLICE
    salts_per_key = when(sample.is_hot(), num_salts).otherwise(1)
    salted = rows.withColumn(
        "_salt", pmod(F.hash(*(salt_columns or rows.columns)), salts_per_key)
    )
    replicated = table.withColumn("_salt", explode(sequence(lit(0), salts_per_key - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    values = ", ".join(f"{value}L" for value in hashes)
    return expr(f"{key_hash_sql(keys)} IN ({values})") if values else lit(False)
