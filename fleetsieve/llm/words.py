"""Vectorised whitespace tokenisation for batches of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from fleetsieve.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    sliding_uint64,
    flatten_bytes,
    lengths_to_offsets,
    mix64,
)
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)

# The most common function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that for it as was with be by on not at this from are have".split(),
    *"der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch".split(),
    *"de la le et les en un du une que est pour qui dans par pas au sur ne se plus".split(),
    *"el y los del las por con no una su para es al lo como más".split(),
)


@dataclass(frozen=True)
class WordArray:
    """The words of a batch of texts, flattened and indexed consecutively.

    Attributes:
        data: The UTF-8 bytes of all words, each followed by one space.
        bounds: Start offset of each word in `data`, followed by the length of `data`.
        offsets: Index of each text's first word, followed by the total word count.
        origins: Byte offset of each word in the concatenated original texts.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        raw, text_offsets = flatten_bytes(texts)
        in_word = np.zeros(len(raw) + 2, bool)
        in_word[1:-1] = (raw != 0x20) & ((raw < 0x09) | (raw > 0x0D))
        before, after = in_word[:-1], in_word[1:]
        is_start = after & ~before
        is_end = before & ~after
        is_start[text_offsets], is_end[text_offsets] = (
            after[text_offsets],
            before[text_offsets],
        )
        word_starts = np.flatnonzero(is_start)
        bounds = lengths_to_offsets(np.flatnonzero(is_end) - word_starts + 1)

        data = np.full(bounds[-1], 0x20, np.uint8)
        is_word_byte = np.ones(bounds[-1], bool)
        is_word_byte[bounds[1:] - 1] = False
        data[is_word_byte] = raw[in_word[1:-1]]
        return cls(
            data, bounds, np.searchsorted(word_starts, text_offsets), word_starts
        )

    def lengths(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return np.diff(self.bounds) - 1

    def coded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words, each including its trailing space."""
        return binary_array(self.data, self.bounds).dictionary_encode()

    def rough_hashes(self) -> np.ndarray:
        """Hash each word using only its length and its first and last eight bytes."""
        packed_bytes = sliding_uint64(self.data)
        lengths = self.lengths()
        unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        prefix = packed_bytes[self.bounds[:-1]] << unused_bits
        suffix = (
            packed_bytes[self.bounds[:-1] + np.maximum(lengths - 8, 0)] << unused_bits
        )
        return mix64(prefix * GOLDEN_RATIO_64 + suffix + lengths.astype(np.uint64))
