"""Document-level statistics used as features for text quality classification."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetsieve.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_range_ids,
    mix64,
    starts_run,
    sum_ranges,
)
from fleetsieve.llm.words import STOP_WORDS, WordArray
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)

_BYTE_CLASSES = {
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "blank": b" \t\v\f\r",
    "line_break": b"\n",
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "pause": b".,;:",
    "outcry": b"!?",
    "symbol": b"#*$%&|<>",
    "other_mark": b"\"'()+-/=@[\\]^_`{}~",
    "non_ascii": bytes(range(0x80, 0x100)),
}
STATISTICS = (
    *(f"{byte_class}_share" for byte_class in _BYTE_CLASSES),
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "stop_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
    "words_per_line",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per binary text. An empty text yields all zeros."""
    words = WordArray.of(texts)
    encoded = words.coded()
    lengths = words.lengths()
    word_counts = np.diff(words.offsets)
    codes = encoded.indices.to_numpy()
    inv_word_counts = 1 / np.maximum(word_counts, 1)
    stop_words = pa.array([f"{word} ".encode() for word in STOP_WORDS])
    is_stop_word = pc.is_in(encoded.dictionary, stop_words).to_numpy(
        zero_copy_only=False
    )[codes]
    repeated_words, top_word_counts = _count_repeats(
        codes, offsets_to_range_ids(words.offsets), len(texts)
    )
    line_counts, repeated_lines = _count_lines(texts)
    columns = [
        word_counts,
        sum_ranges(lengths, words.offsets) * inv_word_counts,
        sum_ranges(lengths <= 3, words.offsets) * inv_word_counts,
        sum_ranges(lengths >= 20, words.offsets) * inv_word_counts,
        sum_ranges(is_stop_word, words.offsets) * inv_word_counts,
        repeated_words * inv_word_counts,
        top_word_counts * inv_word_counts,
        _count_repeated_trigrams(words) * inv_word_counts,
        repeated_lines / np.maximum(line_counts, 1),
        word_counts / np.maximum(line_counts, 1),
    ]
    return np.column_stack([_byte_class_fractions(texts), *columns]).astype(np.float32)


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    n_classes = len(_BYTE_CLASSES)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    bin_ids = np.repeat(n_classes * np.arange(len(texts)), np.diff(offsets))
    bin_ids += byte_to_class.take(data)
    counts = np.bincount(bin_ids, minlength=n_classes * len(texts)).reshape(
        -1, n_classes
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-empty lines in each text, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_text = pc.binary_length(lines.flatten()).to_numpy() > 0
    row_ids = offsets_to_range_ids(
        lengths_to_offsets(pc.list_value_length(lines).to_numpy())
    )[has_text]
    codes = lines.flatten().dictionary_encode().indices.to_numpy()[has_text]
    return (
        np.bincount(row_ids, minlength=len(texts)),
        _count_repeats(codes, row_ids, len(texts))[0],
    )


def _count_repeated_trigrams(words: WordArray) -> np.ndarray:
    """Count the word trigrams in each text whose hash matches that of an earlier trigram."""
    hashes = words.rough_hashes()
    row_ids = offsets_to_range_ids(words.offsets)
    trigram_hashes = (
        mix64(
            (hashes[:-2] * GOLDEN_RATIO_64 + hashes[1:-1]) * GOLDEN_RATIO_64
            + hashes[2:]
        )
        >> 32
    )
    is_same_row = row_ids[:-2] == row_ids[2:]
    codes = trigram_hashes[is_same_row].astype(np.int64)
    return _count_repeats(codes, row_ids[2:][is_same_row], len(words.offsets) - 1)[0]


def _count_repeats(
    codes: np.ndarray, row_ids: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the number of duplicate codes and the count of the most frequent code."""
    keys = np.sort(row_ids << 32 | codes)
    group_starts = np.flatnonzero(starts_run(keys))
    group_row_ids = keys[group_starts] >> 32
    counts = np.diff(group_starts, append=len(keys))
    max_counts = np.zeros(n_rows, np.int64)
    np.maximum.at(max_counts, group_row_ids, counts)
    return np.bincount(group_row_ids, counts - 1, n_rows), max_counts
