"""Process a task's texts in chunks to bound memory usage.

Arrow batches are split by text size in bytes, regardless of the incoming batch size. A document
that exceeds the limit gets its own chunk.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from fleetsieve.llm.arrays import bounded_slices
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)

CHUNK_BYTES = 1 << 20
# For steps that deduplicate words or pieces within a chunk and so benefit from larger chunks.
LARGE_CHUNK_BYTES = 5 << 20
_BATCH_BYTES = 4 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one large chunk, unless the session already sets a limit.

    At Spark's default of 64 MB, each task holds several buffers of that size off-heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, _BATCH_BYTES)


def make_text_udf(
    func: Callable[..., pa.Array | np.ndarray],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on chunks of a text column and any extra columns."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in _iter_with_memory_release(batches):
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in _chunk_slices(columns[0], chunk_bytes):
                yield pa.array(func(*(column[chunk] for column in columns)))

    configure_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, result_type)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their `text` column, using `LARGE_CHUNK_BYTES` as the limit."""
    for batch in _iter_with_memory_release(batches):
        yield from (
            batch[chunk] for chunk in _chunk_slices(batch["text"], LARGE_CHUNK_BYTES)
        )


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def _iter_with_memory_release(batches: Iterable) -> Iterator:
    """Yield batches, releasing unused memory before and after the iteration.

    Workers are reused across tasks, so each allocator would otherwise retain its peak memory.
    """
    _release_memory()
    yield from batches
    _release_memory()


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
