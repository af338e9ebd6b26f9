"""A blocked Bloom filter stored as a table so that it can scale beyond a single machine.

Each key sets eight bits within one block of four 64-bit words. At two bytes per key, the false
positive rate is about 1 in 700. The filter is built with an aggregation and probed with a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

KEYS_PER_BLOCK = 16
_WORDS = range(4)
FILTER_SCHEMA = (
    f"block bigint, {', '.join(f'word_{n} bigint' for n in _WORDS)}, block_count bigint"
)


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on `key`, with `block_count`, `block` and one column per word."""
    block_count = df.count() // KEYS_PER_BLOCK + 1
    return (
        df.groupBy(_block_index(key, block_count).alias("block"))
        .agg(
            *[expr(f"bit_or({_mask_sql(key, word)}) AS word_{word}") for word in _WORDS]
        )
        .withColumn("block_count", lit(block_count).cast("bigint"))
    )


def probe_filter(
    df: DataFrame, key: str, blocks: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, which is false only if the key is definitely absent. Pass distinct keys."""
    metadata = blocks.select("block_count").first()
    if metadata is None:
        return df.withColumn(output_col, lit(False))
    all_bits_set = " AND ".join(
        f"({_mask_sql(key, word)} & ~word_{word}) = 0" for word in _WORDS
    )
    probed = df.withColumn("block", _block_index(key, metadata.block_count)).join(
        blocks, "block", "left"
    )
    return probed.select(
        *df.columns, expr(f"coalesce({all_bits_set}, false)").alias(output_col)
    )


def block_for_key(key: str, keys: int) -> Column:
    """Return the block index of `key` in a filter sized for `keys` entries."""
    return _block_index(key, keys // KEYS_PER_BLOCK + 1)


def _block_index(key: str, block_count: int) -> Column:
    return expr(f"pmod(xxhash64('block', {key}), {block_count}L)")


def _mask_sql(key: str, word: int) -> str:
    """Return SQL for a word's two-bit mask, derived from twelve bits of the key's hash."""
    first_bit, second_bit = (
        f"shiftleft(1L, int(shiftright(xxhash64('bits', {key}), {offset}) & 63))"
        for offset in (12 * word, 12 * word + 6)
    )
    return f"({first_bit} | {second_bit})"
