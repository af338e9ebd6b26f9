"""Batch tokenisation that encodes each distinct word only once."""

import os
from collections.abc import Callable, Iterable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetsieve.llm.arrays import binary_array, flatten_lists, list_array
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)

# Maps a binary array of segments to a list array of 32-bit token ids.
Encoder = Callable[[pa.Array], pa.Array]


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at `path`, or `default_name` in TOKENIZER_DIR if no path is given."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass the path of {default_name}, or set TOKENIZER_DIR to its folder"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def build_byte_adjacency(tokens: Iterable[str]) -> np.ndarray:
    """Build a 256 x 256 boolean matrix of the byte pairs that occur consecutively in any token."""
    is_adjacent = np.zeros((256, 256), bool)
    for pair in set(chain.from_iterable(pairwise(token.encode()) for token in tokens)):
        is_adjacent[pair] = True
    return is_adjacent


class SegmentCache:
    """Caches the token ids of text segments, using up to roughly `capacity` bytes."""

    def __init__(self, capacity: int = 32 << 20) -> None:
        self._capacity = capacity
        self._segments = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        is_boundary: np.ndarray,
        encoder: Encoder,
    ) -> pa.Array:
        """Return each text's token ids. `is_boundary` marks bytes that must start a new token."""
        is_boundary = np.append(is_boundary, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(data, boundaries).dictionary_encode()
        encoded = self._look_up(segments.dictionary, encoder)
        ids, id_offsets = flatten_lists(encoded.take(segments.indices))
        return list_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, distinct_segments: pa.Array, encoder: Encoder) -> pa.Array:
        matches = pc.index_in(self._segments, distinct_segments)
        slots = np.full(len(distinct_segments), -1)
        slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(slots < 0)
        if len(misses):
            slots[misses] = len(self._segments) + np.arange(len(misses))
            uncached_segments = distinct_segments.take(misses)
            self._ids = pa.concat_arrays([self._ids, encoder(uncached_segments)])
            self._segments = pa.concat_arrays([self._segments, uncached_segments])
        id_lists = self._ids.take(slots)
        # Evict the newest entries first, since frequent segments tend to be cached early.
        while self._segments.nbytes + self._ids.nbytes > self._capacity:
            n_retained = 3 * len(self._ids) // 4
            self._segments, self._ids = (
                self._segments[:n_retained],
                self._ids[:n_retained],
            )
        return id_lists


def append_token_id(id_lists: pa.Array, token_id: int) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    return list_array(
        np.insert(ids, offsets[1:], token_id), offsets + np.arange(len(offsets))
    )
