"""Split texts into runs of consecutive windows that share a minimiser.

A window is a fixed number of consecutive units (words or bytes) in one text. Its minimiser is the
minimum hash of the shorter n-grams it contains. Identical windows have the same minimiser
regardless of position, and adjacent windows usually share one. See Roberts et al., "Reducing
storage requirements for biological sequence comparison", Bioinformatics 2004.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa

from fleetsieve.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    enumerate_ranges,
    flatten_bytes,
    mix64,
    take_ranges,
)
from fleetsieve.llm.words import WordArray
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)

# Hashing this many windows at a time keeps the working arrays in the CPU cache.
_BLOCK_SIZE = 1 << 14


@dataclass(frozen=True)
class MinimiserRuns:
    """Runs of windows in a batch of texts, with units indexed consecutively across the batch.

    Attributes:
        data: The concatenated bytes of all units.
        bounds: The byte offset of each unit in `data`, or None if the units are bytes.
        offsets: The index of each text's first unit.
        window: The window size in units.
        rows: The index of the text containing each run.
        starts: The index of each run's first unit, relative to the start of its text.
        counts: The number of windows in each run.
        keys: The hash of each run's minimiser.
    """

    data: np.ndarray
    bounds: np.ndarray | None
    offsets: np.ndarray
    window: int
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    keys: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> Self:
        run_fields = ("rows", "starts", "counts", "keys")
        return replace(
            self, **{name: getattr(self, name)[index] for name in run_fields}
        )

    def split(self, max_windows: int) -> Self:
        """Split runs so that each contains at most `max_windows` windows."""
        run_indices, split_indices = enumerate_ranges(-(-self.counts // max_windows))
        runs = self[run_indices]
        counts = np.minimum(runs.counts - max_windows * split_indices, max_windows)
        return replace(
            runs, starts=runs.starts + max_windows * split_indices, counts=counts
        )

    def byte_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        start = self.offsets[self.rows] + self.starts
        stop = start + self.counts + self.window - 1
        return (
            (start, stop)
            if self.bounds is None
            else (self.bounds[start], self.bounds[stop])
        )

    def strings(self) -> pa.Array:
        """Return one string per run, spanning all of its overlapping windows."""
        return take_ranges(self.data, *self.byte_ranges())


def word_runs(texts: pa.Array, window: int) -> MinimiserRuns:
    """Find runs of word windows, using n-grams one sixth of the window size."""
    words = WordArray.of(texts)
    runs = _find_runs(
        words.rough_hashes(), 1, max(1, window // 6), words.offsets, window
    )
    return MinimiserRuns(words.data, words.bounds, words.offsets, window, *runs)


def byte_runs(texts: pa.Array, window: int) -> MinimiserRuns:
    """Find runs of windows of at least eight bytes.

    N-grams are about half the window size, so any given n-gram is rare.
    """
    data, offsets = flatten_bytes(texts)
    runs = _find_runs(
        sliding_uint64(data), 8, 8 * max(1, window // 16), offsets, window
    )
    return MinimiserRuns(data, None, offsets, window, *runs)


def _find_runs(
    symbols: np.ndarray, stride: int, ngram_size: int, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the rows, starts, counts and keys of the runs.

    `symbols[i]` represents the `stride` units starting at position `i`.
    """
    num_windows = max(0, offsets[-1] - window + 1)
    # Windows that cross a text boundary are hashed too. Put them in separate runs to drop later.
    is_run_start = np.zeros(offsets[-1] + 1, bool)
    is_run_start[offsets] = True
    is_run_start[np.maximum(offsets[1:] - window + 1, offsets[:-1])] = True

    minimisers = [np.zeros(0, np.uint64)]
    prev_minimiser = None
    for start in range(0, num_windows, _BLOCK_SIZE):
        stop = min(start + _BLOCK_SIZE, num_windows)
        block = np.ascontiguousarray(symbols[start : stop + window - stride])
        min_hashes = _sliding_minimum(
            _gram_hashes(block, stride, ngram_size), window - ngram_size + 1
        )
        is_run_start[start] |= min_hashes[0] != prev_minimiser
        is_run_start[start + 1 : stop] |= min_hashes[1:] != min_hashes[:-1]
        minimisers.append(min_hashes[is_run_start[start:stop]])
        prev_minimiser = min_hashes[-1]

    run_starts = np.flatnonzero(is_run_start[:num_windows])
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    keys = mix64(np.concatenate(minimisers))
    runs = (
        rows,
        run_starts - offsets[rows],
        np.diff(run_starts, append=num_windows),
        keys,
    )
    is_within_text = run_starts + window <= offsets[rows + 1]
    return tuple(values[is_within_text] for values in runs)


def _gram_hashes(symbols: np.ndarray, stride: int, ngram_size: int) -> np.ndarray:
    num_ngrams = len(symbols) - ngram_size + stride
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(0, ngram_size, stride):
        hashes ^= symbols[offset : offset + num_ngrams]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
