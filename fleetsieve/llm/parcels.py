"""Shuffle large numbers of small records into buckets of bounded size.

Records from the same input chunk and for the same bucket are packed into a single row, a shuffle
block, with numeric fields in one column and texts in another. Blocks have no header, so even when
a huge input has so many buckets that each block holds one record, they cost no more than plain
rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

from fleetsieve.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    starts_run,
)
from fleetsieve.llm.frames import MOST_PARTITIONS
from fleetsieve.operators.skew import shuffle_width
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)
register_module_by_value(shuffle_width.__module__)

PARCELS = "bucket int, is_compressed boolean, numbers binary, texts binary"
_BUCKETS_PER_TASK = 64
_HELD_BYTES = 48 << 20
# Smaller blocks do not benefit from per-block compression, so they rely on shuffle compression.
_COMPRESSED_FROM_BYTES = 1 << 10

# Partially reduces a bucket's records, returning the results already final and the remaining records.
Combiner = Callable[[pa.RecordBatch], tuple[pa.RecordBatch, pa.RecordBatch]]


def bucket_count(spark: SparkSession, total_bytes: int, bucket_bytes: int) -> int:
    """Return the number of buckets needed, rounded up to a multiple of the shuffle partitions."""
    num_partitions = shuffle_width(spark)
    return num_partitions * (1 + total_bytes // (num_partitions * bucket_bytes))


def pack_shuffle_blocks(
    records: pa.RecordBatch, keys: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Partition records by key and pack them into one shuffle block per non-empty bucket.

    Args:
        records: Non-null numeric columns and an optional nullable binary `text` column.
        keys: A uniformly distributed 64-bit hash for each record.
    """
    bucket_ids = ((keys >> 32) % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    records = records.take(order)
    bucket_ids = bucket_ids[order]
    block_offsets = np.append(np.flatnonzero(starts_run(bucket_ids)), len(bucket_ids))

    numbers = np.empty(len(records), _record_dtype(records.schema))
    texts = pa.nulls(len(records))
    for name, column in zip(records.column_names, records.columns):
        if name == "text":
            texts, column = column, pc.binary_length(column).fill_null(-1)
        numbers[name] = column.to_numpy(zero_copy_only=False)
    data, offsets = flatten_bytes(texts)
    payloads = {
        "numbers": binary_array(
            numbers.view(np.uint8), numbers.itemsize * block_offsets
        ),
        "texts": binary_array(data, offsets[block_offsets]),
    }
    if should_compress := numbers.nbytes + len(data) >= _COMPRESSED_FROM_BYTES * len(
        block_offsets
    ):
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = {
            name: _map_column(compress, column) for name, column in payloads.items()
        }
    block_bucket_ids = bucket_ids[block_offsets[:-1]].astype(np.int32)
    is_compressed = np.full(len(block_bucket_ids), should_compress)
    return pa.record_batch(
        {"bucket": block_bucket_ids, "is_compressed": is_compressed, **payloads}
    )


def reduce_buckets(
    blocks: DataFrame,
    num_buckets: int,
    record_schema: pa.Schema,
    combine: Combiner,
    finalise: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group blocks by bucket, unpack them with `record_schema` and reduce them with `finalise`."""

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduce_records(
            (_unpack_shuffle_blocks(batch, record_schema) for batch in batches),
            combine,
            finalise,
        )

    min_partitions = min(num_buckets // _BUCKETS_PER_TASK, MOST_PARTITIONS)
    repartitioned = blocks.repartitionById(
        max(shuffle_width(blocks.sparkSession), min_partitions), "bucket"
    )
    return repartitioned.groupBy("bucket").applyInArrow(reduce_bucket, schema)


def _reduce_records(
    batches: Iterable[pa.RecordBatch],
    combine: Combiner,
    finalise: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a bucket's records, running the combiner whenever the buffer exceeds its limit.

    This limits memory use for hot keys, which can arrive once from every input chunk.
    """
    buffer = []
    buffered_bytes = 0
    max_bytes = _HELD_BYTES
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > max_bytes:
            results, remaining = combine(pa.concat_batches(buffer))
            buffer = [remaining]
            buffered_bytes = remaining.nbytes
            max_bytes = max(max_bytes, 2 * buffered_bytes)
            yield results
    yield finalise(pa.concat_batches(buffer))


def _unpack_shuffle_blocks(
    blocks: pa.RecordBatch, record_schema: pa.Schema
) -> pa.RecordBatch:
    is_compressed = blocks["is_compressed"]
    decompress = zstandard.ZstdDecompressor().decompress

    def read_payload(column: pa.Array) -> np.ndarray:
        decompressed = _map_column(decompress, column.filter(is_compressed))
        return flatten_bytes(
            pa.concat_arrays([column.filter(pc.invert(is_compressed)), decompressed])
        )[0]

    numbers = read_payload(blocks["numbers"]).view(_record_dtype(record_schema))
    columns = {name: numbers[name].copy() for name in record_schema.names}
    if (lengths := columns.get("text")) is not None:
        texts = binary_array(
            read_payload(blocks["texts"]), lengths_to_offsets(np.maximum(lengths, 0))
        )
        columns["text"] = pc.if_else(lengths >= 0, texts, None)
    return pa.record_batch(columns, record_schema)


def _record_dtype(record_schema: pa.Schema) -> np.dtype:
    """Return a record's structured dtype, which stores `text` as its length, or -1 if null."""
    dtypes = {field.name: field.type.to_pandas_dtype() for field in record_schema}
    return np.dtype(
        [
            (name, np.int32 if name == "text" else dtype)
            for name, dtype in dtypes.items()
        ]
    )


def _map_column(convert: Callable[[bytes], bytes], column: pa.Array) -> pa.Array:
    return pa.array(map(convert, column.to_numpy(zero_copy_only=False)), column.type)
