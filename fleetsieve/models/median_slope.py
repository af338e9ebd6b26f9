"""Theil-Sen slope estimator: the lower median of all pairwise slopes.

A point's height is its residual from a candidate line. A pair's slope is at most the line's slope
if the later point's height is no greater than the earlier one's, so sorting by height and counting
inversions counts these pairs without materialising them. The median is found bit by bit, using
exact integer arithmetic vectorised across many series.
"""

import numpy as np
import pyarrow as pa

from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)


def median_slopes(xs: pa.Array, ys: pa.Array) -> pa.Array:
    """Return the median slope of each series of two or more integer points with strictly increasing x."""
    sizes = xs.value_lengths().to_numpy().astype(np.int64)
    ranks = (sizes * (sizes - 1) // 2 - 1) // 2
    return pa.array(
        select_slopes(xs.flatten().to_numpy(), ys.flatten().to_numpy(), sizes, ranks)
    )


def select_slopes(
    x: np.ndarray, y: np.ndarray, sizes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Select the pairwise slope at a zero-based rank for each concatenated series of the given sizes."""
    starts = np.cumsum(sizes) - sizes
    series_ids = np.repeat(np.arange(len(sizes)), sizes)
    series_starts = np.repeat(starts, sizes)
    x_steps = (x - x[series_starts]) // np.gcd.reduce(x - x[series_starts])
    y_offsets = (y - np.minimum.reduceat(y, starts)[series_ids]).view(np.uint64)
    max_gaps = x_steps[starts + sizes - 1][series_ids] + 2
    if 8 * max_gaps.sum(dtype=float) >= 2**63:
        raise OverflowError("the series span too many steps of x")

    # Heights are residuals from a line whose slope stays below the target, in units of the current bit.
    heights = _compress_gaps(x_steps, series_ids, max_gaps)
    for bit in range(
        int(y_offsets.max()).bit_length(), -2 * int(max_gaps.max()).bit_length(), -1
    ):
        low_bits = y_offsets & np.uint64(2 ** max(bit, 0) - 1)
        order = _argsort_heights(heights - x_steps, low_bits)
        is_below_target = (
            np.add.reduceat(
                _count_inversions(order - series_starts, series_starts), starts
            )
            <= ranks
        )
        heights = 2 * _compress_gaps(
            heights - x_steps * is_below_target[series_ids], series_ids, max_gaps
        )
        if bit > 0:
            heights += (low_bits >> (bit - 1)).view(np.int64)

    # Only one slope remains within two units; recover it from a pair adjacent in height order.
    order = _argsort_heights(heights, low_bits)
    low, high = order[:-1], order[1:]
    is_target_pair = heights[high] - heights[low] <= 2 * (x_steps[high] - x_steps[low])
    is_target_pair &= (low < high) & (series_ids[low] == series_ids[high])
    low = low[is_target_pair]
    high = high[is_target_pair]
    slopes = np.empty(len(sizes))
    signs = np.where(y_offsets[high] >= y_offsets[low], 1.0, -1.0)
    abs_dy = np.maximum(y_offsets[high], y_offsets[low]) - np.minimum(
        y_offsets[high], y_offsets[low]
    )
    slopes[series_ids[low]] = signs * abs_dy / (x[high] - x[low])
    return slopes


def _argsort_heights(heights: np.ndarray, low_bits: np.ndarray) -> np.ndarray:
    """Return indices sorted by height, then `low_bits`, with the later point first on ties."""
    return len(heights) - 1 - np.lexsort((low_bits[::-1], heights[::-1]))


def _compress_gaps(
    heights: np.ndarray, series_ids: np.ndarray, max_gaps: np.ndarray
) -> np.ndarray:
    """Cap gaps too large for later bits to close, and offset each series above the previous one."""
    order = np.lexsort((heights, series_ids))
    gaps = np.minimum(np.diff(heights[order]), max_gaps[1:])
    gaps = np.where(np.diff(series_ids) > 0, max_gaps[1:], gaps)
    compressed = np.zeros_like(heights)
    compressed[order[1:]] = np.cumsum(gaps)
    return compressed


def _count_inversions(positions: np.ndarray, series_starts: np.ndarray) -> np.ndarray:
    """Return counts that sum, per series, to the number of inversions in `positions`.

    Uses an MSD radix sort: each 0 bit adds one inversion per preceding 1 bit in its bucket.
    """
    counts = np.zeros_like(positions)
    indices = np.arange(len(positions))
    for bit in reversed(range(int(positions.max()).bit_length())):
        is_set = positions >> bit & 1
        bucket_starts = series_starts + (positions >> bit + 1 << bit + 1)
        ones_before = np.cumsum(is_set) - is_set
        ones_before -= ones_before[bucket_starts]
        counts += ones_before * (1 - is_set)
        destinations = np.where(
            is_set, bucket_starts + (1 << bit) + ones_before, indices - ones_before
        )
        positions[destinations] = positions.copy()
    return counts
