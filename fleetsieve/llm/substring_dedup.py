"""Word-level substring deduplication: remove passages that occur in an earlier document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fleetsieve.llm.arrays import (
    enumerate_ranges,
    flatten_bytes,
    offsets_to_range_ids,
    starts_run,
)
from fleetsieve.llm.chunks import make_text_udf
from fleetsieve.llm.frames import pack_rows, unpack_rows
from fleetsieve.llm.minimisers import word_runs
from fleetsieve.llm.spans import Ranges, join_spans
from fleetsieve.llm.super_kmers import DuplicateSpanFinder, select_document_texts
from fleetsieve.llm.words import WordArray
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs in a smaller `doc_id`.

    Windows are matched against the original input and compared word by word, ignoring whitespace
    differences. They are shuffled to buckets as super-k-mers, then sorted to group duplicates.

    Returns all input columns plus `n_words` (the count before removal) and `n_removed`. Each word
    is removed with its trailing whitespace; all other text is preserved. Null text stays null.
    Rows with the same `doc_id` are not deduplicated against each other, and rows with a null
    `doc_id` are excluded from matching.

    Args:
        documents: Scanned several times, so pass a materialised table rather than an expensive plan.
        bucket_bytes: Target bytes of text per bucket. Bounds memory without affecting the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    finder = DuplicateSpanFinder(
        window, word_runs, _find_duplicate_windows, bucket_bytes
    )
    spans = finder.repeated_spans(select_document_texts(documents))

    text = col("row.text").cast("string")
    remove_spans_udf = make_text_udf(
        _remove_word_spans, "text binary, n_words bigint, n_removed bigint"
    )
    joined = join_spans(pack_rows(documents), spans, "left")
    return unpack_rows(
        joined.select(
            "row", remove_spans_udf(text.cast("binary"), "spans").alias("cut")
        ),
        text=when(text.isNotNull(), col("cut.text").cast("string")),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
    )


def _find_duplicate_windows(
    pieces: pa.Array, counts: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows in a bucket that also occur in a smaller `doc_id`."""
    words = WordArray.of(pieces)
    piece_ids, positions = enumerate_ranges(counts)
    ranks = _rank_windows(words.coded().indices.to_numpy(), window)[
        words.offsets[piece_ids] + positions
    ]
    order = np.argsort(ranks)
    ids = doc_ids[piece_ids[order]]
    group_starts = np.flatnonzero(starts_run(ranks[order]))
    group_sizes = np.diff(group_starts, append=len(order))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ids > np.repeat(
        np.minimum.reduceat(ids, group_starts), group_sizes
    )
    return is_duplicate


def _rank_windows(codes: np.ndarray, window: int) -> np.ndarray:
    """Rank the window starting at each word. Ranks are equal if and only if the windows are.

    Uses prefix doubling: each step ranks pairs of codes, covering up to twice as many words.
    """
    prefix_length = 1
    while prefix_length < window:
        step = min(prefix_length, window - prefix_length)
        pairs = codes[:-step].astype(np.int64) << 32 | codes[step:]
        codes = np.unique(pairs, return_inverse=True)[1]
        prefix_length += step
    return codes


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    words = WordArray.of(texts)
    removed = Ranges.covered_by(spans, words.offsets)
    word_starts = np.append(words.origins, len(data))
    ends = np.minimum(
        word_starts[removed.ends], offsets[offsets_to_range_ids(removed.offsets) + 1]
    )
    deduplicated = Ranges(word_starts[removed.starts], ends, removed.offsets).cut_from(
        data, offsets
    )
    return pa.StructArray.from_arrays(
        [deduplicated, np.diff(words.offsets), removed.sizes()],
        ["text", "n_words", "n_removed"],
    )
