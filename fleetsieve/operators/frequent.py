"""Find frequent keys without shuffling rare ones."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from fleetsieve.operators.arrow_chunks import iter_chunks
from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.session import get_schema_ddl, register_module_by_value
from fleetsieve.workspace import stage

register_module_by_value(__name__)


def drop_singleton_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep all rows with duplicate keys and drop nearly all others.

    Only hashes are counted, so a unique key is kept if its hash collides with another. Use this
    as a prefilter for exact operations that only need duplicate keys.
    """
    hashed = df.withColumn("_hash", xxhash64(*keys))
    duplicate_hashes = stage(
        hashed.groupBy("_hash").count().filter("count > 1").drop("count"), "repeated"
    )
    return salted_lookup_join(
        hashed, duplicate_hashes, KeySample.draw(hashed, ["_hash"]), "inner"
    ).drop("_hash")


def lossy_counts(df: DataFrame, keys: Sequence[str], inverse_error: int) -> DataFrame:
    """Estimate each key's count as `copies`, undercounting by less than total rows / `inverse_error`.

    Tasks count one chunk at a time and emit only keys that make up at least 1 / `inverse_error`
    of the chunk. A key's omitted counts sum to less than that fraction of the table, so the error
    bound always holds, and unique keys, which are the vast majority, never reach the shuffle.
    """
    keys = list(keys)

    def count_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 10 * inverse_error):
            counts = chunk.group_by(keys, use_threads=False).aggregate(
                [([], "count_all")]
            )
            is_frequent = pc.greater_equal(
                counts["count_all"], chunk.num_rows / inverse_error
            )
            yield from counts.filter(is_frequent).select(
                [*keys, "count_all"]
            ).to_batches()

    keys_df = df.select(*keys)
    partial_counts = keys_df.mapInArrow(
        count_frequent_keys, f"{get_schema_ddl(keys_df)}, count_all bigint"
    )
    return partial_counts.groupBy(*keys).agg(F.sum("count_all").alias("copies"))
