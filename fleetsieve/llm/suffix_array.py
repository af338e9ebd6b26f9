"""Compute longest previous factors (LPF) from a suffix array.

A suffix's longest match among suffixes earlier in the corpus is one of two candidates: the nearest
such suffix before it in suffix array order, or the nearest after it. See Crochemore and Ilie,
"Computing Longest Previous Factor in linear time and applications", IPL 2008.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fleetsieve.llm.arrays import sliding_uint64
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length, in bytes, with any earlier suffix.

    Args:
        starts: Start offset of each suffix in `data`. Each must have at least `depth` bytes.
        positions: Corpus position of each suffix. Suffixes with equal positions never match.
        depth: Maximum number of bytes used to sort suffixes and measure matches.
    """
    prefixes = sliding_window_view(data, depth).view(f"S{depth}")[:, 0]
    # Presort by the first eight bytes as an integer so the string merge sort gets nearly sorted input.
    presorted = np.argsort(sliding_uint64(data)[starts].byteswap())
    suffix_array = presorted[np.argsort(prefixes[starts[presorted]], kind="stable")]
    prefixes, positions = prefixes[starts[suffix_array]], positions[suffix_array]

    lcp_lengths = [
        np.where(
            neighbours < 0,
            0,
            _common_prefix_lengths(prefixes, prefixes.take(neighbours)),
        )
        for neighbours in (previous_smaller(positions), next_smaller(positions))
    ]
    factors = np.empty(len(starts), np.int64)
    factors[suffix_array] = np.maximum(*lcp_lengths)
    return factors


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value before each value, or -1 if there is none.

    A vectorised search ascends a min segment tree until a left sibling contains a smaller value,
    then descends into that sibling. This takes O(log n) steps regardless of the input order.
    """
    levels = [values]
    while len(levels[-1]) > 1:
        levels.append(np.minimum(levels[-1][:-1:2], levels[-1][1::2]))

    result = np.full(len(values), -1)
    pending = np.flatnonzero(values > np.minimum.accumulate(values))
    for height, minima in enumerate(levels):
        nodes = pending >> height
        is_hit = (nodes & 1 == 1) & (minima[nodes - 1] < values[pending])
        hits = pending[is_hit]
        nodes = nodes[is_hit] - 1
        pending = pending[~is_hit]
        query_values = values[hits]
        for child_minima in reversed(levels[:height]):
            nodes = 2 * nodes + (child_minima[2 * nodes + 1] < query_values)
        result[hits] = nodes
    return result


def next_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value after each value, or -1 if there is none."""
    reversed_indices = previous_smaller(values[::-1])[::-1]
    return np.where(reversed_indices < 0, -1, len(values) - 1 - reversed_indices)


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    is_mismatch = (left.view(np.uint8) != right.view(np.uint8)).reshape(len(left), -1)
    first_mismatch = is_mismatch.argmax(axis=1)
    return np.where(
        (first_mismatch > 0) | is_mismatch[:, 0], first_mismatch, left.itemsize
    )
