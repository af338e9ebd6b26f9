"""The only sequential step of deduplication, run within tasks on sorted Arrow batches."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)


def walk_sightings(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    retentions: Sequence[int],
    columns: Sequence[str],
    starts: bool = True,
) -> Iterator[pa.RecordBatch]:
    """Yield `columns` of rows that start a retention period, or of duplicates if `starts` is false.

    Input must be sorted by key and arrival order. Only the open period is tracked across batches,
    so memory use does not depend on the number of rows per key.
    """
    period_start_ms = dict.fromkeys(retentions, 0)
    for batch, is_new_key in _with_key_changes(batches, keys):
        for retention in retentions:
            timestamps = np.append(
                period_start_ms[retention], batch["arrival_ms"].to_numpy()
            )
            is_start = compute_period_start_mask(
                timestamps, np.append(True, is_new_key), retention
            )
            period_start_ms[retention] = timestamps[is_start][-1]
            indices = np.flatnonzero(is_start[1:] == starts)
            retention_ms = np.full(len(indices), retention, np.int64)
            yield _take_rows(
                batch,
                indices,
                columns,
                retention_ms=retention_ms,
                first_of_key=is_new_key[indices],
            )


def walk_bitmaps(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    retentions: Sequence[int],
    columns: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield `columns` for the arrival times that start a retention period.

    Input must be sorted by key and arrival order. Bit n of a row's `bitmap` is set if its key was
    seen n milliseconds after its `arrival_ms`.
    """
    expiry: dict[int, int] = {}
    for batch, is_new_key in _with_key_changes(batches, keys):
        period_starts = []
        for row_index, base_ms in enumerate(batch["arrival_ms"].to_pylist()):
            bitmap = np.frombuffer(batch["bitmap"][row_index].as_buffer(), np.uint8)
            arrivals = base_ms + np.flatnonzero(
                np.unpackbits(bitmap, bitorder="little")
            )
            if is_new_key[row_index]:
                expiry = dict.fromkeys(retentions, base_ms)
            for retention in retentions:
                while (pos := np.searchsorted(arrivals, expiry[retention])) < len(
                    arrivals
                ):
                    period_starts.append(
                        (
                            row_index,
                            arrivals[pos],
                            retention,
                            is_new_key[row_index] and pos == 0,
                        )
                    )
                    expiry[retention] = arrivals[pos] + retention
        indices, arrival_ms, retention_ms, is_first = (
            np.array(period_starts, np.int64).reshape(-1, 4).T
        )
        extra_columns = {"arrival_ms": arrival_ms, "retention_ms": retention_ms}
        yield _take_rows(
            batch, indices, columns, first_of_key=is_first == 1, **extra_columns
        )


def compute_period_start_mask(
    timestamps: np.ndarray, is_new_key: np.ndarray, retention: int
) -> np.ndarray:
    """Flag rows that start a retention period: each key's first, and the first after each expiry."""
    # Treat a key change as a gap of one retention period, so all keys share a monotonic timeline.
    gaps = np.diff(timestamps, prepend=timestamps[0]).astype(np.uint64)
    gaps = np.where(is_new_key, retention, np.minimum(gaps, retention).astype(np.int64))
    timeline = np.cumsum(gaps)

    # Every full-retention gap starts a chain of periods. All chains advance together, and each
    # stops at the next such gap or at the sentinel past the end.
    is_start = np.append(gaps == retention, True)
    frontier = np.flatnonzero(is_start[:-1] & ~is_start[1:])
    while len(frontier):
        frontier = np.searchsorted(timeline, timeline[frontier] + retention)
        frontier = frontier[~is_start[frontier]]
        is_start[frontier] = True
    return is_start[:-1]


def _with_key_changes(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch with a mask marking the first row of each key."""
    last_key = None
    for batch in filter(len, batches):
        is_new_key = np.zeros(len(batch), bool)
        is_new_key[0] = [batch[key][0] for key in keys] != last_key
        for key in keys:
            values = batch[key]
            is_new_key[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(
                zero_copy_only=False
            )
        last_key = [batch[key][-1] for key in keys]
        yield batch, is_new_key


def _take_rows(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    columns: Sequence[str],
    **extra_columns: np.ndarray,
) -> pa.RecordBatch:
    """Select `columns` at the given row indices. `extra_columns` take precedence over the batch."""
    return pa.record_batch(
        {
            name: (
                extra_columns[name] if name in extra_columns else batch[name].take(rows)
            )
            for name in columns
        }
    )
