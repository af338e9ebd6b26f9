"""Rechunk a task's Arrow record batches."""

from collections.abc import Iterator

import pyarrow as pa

from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    """Yield non-empty tables of exactly `chunk_rows` rows; the last may be shorter."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= chunk_rows:
            yield buffer.slice(0, chunk_rows)
            buffer = buffer.slice(chunk_rows)
    if buffer is not None and buffer.num_rows:
        yield buffer
