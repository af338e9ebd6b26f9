"""Byte-level substring deduplication across documents, using suffix arrays.

A single suffix array would be many times the size of the corpus. Two exact steps reduce its size:

1. A suffix can only match if the minimiser of its prefix occurs more than once. Shuffling just the
   minimisers identifies the candidate text segments.
2. The suffixes of those segments are sharded by minimiser, which co-locates matching suffixes.
   Each shard builds its own suffix array and longest previous factor array.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from fleetsieve.llm.arrays import (
    enumerate_ranges,
    flatten_bytes,
    list_array,
    offsets_to_range_ids,
    starts_run,
    take_ranges,
)
from fleetsieve.llm.chunks import iter_text_chunks, make_text_udf
from fleetsieve.llm.frames import materialise, pack_rows, unpack_rows
from fleetsieve.llm.minimisers import byte_runs
from fleetsieve.llm.parcels import (
    PARCELS,
    bucket_count,
    reduce_buckets,
    pack_shuffle_blocks,
)
from fleetsieve.llm.spans import DOCUMENT_KEY, SPANS_SCHEMA, Ranges, join_spans
from fleetsieve.llm.suffix_array import longest_previous_factors
from fleetsieve.llm.super_kmers import (
    DuplicateSpanFinder,
    sort_deterministically,
    runs_to_records,
    runs_to_spans,
    salted_keys,
    select_document_texts,
)
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)

_SEGMENTS_SCHEMA = "doc_id bigint, row_key bigint, origin bigint, text binary"
_RUN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "start": pa.int32(),
        "count": pa.int32(),
        "tag": pa.uint32(),
        "is_shared": pa.bool_(),
    }
)
# A minimiser bucket covers this many times as much text as a suffix shard.
_SHARDS_PER_BUCKET = 16


def remove_repeated_bytes(
    documents: DataFrame, min_length: int = 50, shard_bytes: int = 512 << 10
) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs in a smaller `doc_id`.

    Texts are compared as UTF-8 bytes against the original input, and matches never cross document
    boundaries. The first occurrence is kept.

    Returns all input columns plus `n_bytes`, `n_removed`, `removed_spans` (maximal spans as structs
    of `start` and `end`) and `kept_bytes`, which is binary because a match may end mid-character.
    Rows with the same `doc_id` are not deduplicated against each other, and rows with a null
    `doc_id` are excluded from matching.

    Args:
        documents: Scanned several times, so pass a materialised table rather than an expensive plan.
        shard_bytes: Target bytes of text per suffix array. Does not affect the result.
    """
    if min_length < 8:
        raise ValueError("matches must be at least eight bytes long")
    texts = select_document_texts(documents)
    candidates = _find_shared_minimiser_spans(
        texts, min_length, _SHARDS_PER_BUCKET * shard_bytes
    )
    segments = join_spans(texts, candidates, "inner").mapInArrow(
        _extract_segments, _SEGMENTS_SCHEMA
    )
    finder = DuplicateSpanFinder(
        min_length, byte_runs, _find_duplicate_suffixes, shard_bytes
    )
    spans = finder.repeated_spans(materialise(segments, "stretches"))

    remove_spans_udf = make_text_udf(
        _remove_byte_spans,
        "n_bytes bigint, n_removed bigint, "
        "removed_spans array<struct<start: bigint, end: bigint>>, kept_bytes binary",
    )
    text = col("row.text").cast("string").cast("binary")
    joined = join_spans(pack_rows(documents), spans, "left")
    joined = joined.select("row", remove_spans_udf(text, "spans").alias("cut"))
    return unpack_rows(
        joined, **{name: col("cut")[name] for name in remove_spans_udf.returnType.names}
    )


def _find_duplicate_suffixes(
    pieces: pa.Array, counts: np.ndarray, doc_ids: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first `min_length` bytes occur in a smaller `doc_id`.

    Document ids are used as suffix positions so that a document never matches itself.
    """
    data, offsets = flatten_bytes(pieces)
    piece_ids, local_offsets = enumerate_ranges(counts)
    starts = offsets[piece_ids] + local_offsets
    return (
        longest_previous_factors(data, starts, doc_ids[piece_ids], min_length)
        >= min_length
    )


def _find_shared_minimiser_spans(
    texts: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return the spans (`SPANS_SCHEMA`) of all runs that share a minimiser with another run.

    Hash collisions may add a few false positives.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = bucket_count(texts.sparkSession, total_bytes, bucket_bytes)

    def combine(runs: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        runs, is_representative = _mark_shared(runs, runs["tag"].to_numpy())
        return runs_to_spans(runs.filter(~is_representative), window), runs.filter(
            is_representative
        )

    def finalise(runs: pa.RecordBatch) -> pa.RecordBatch:
        runs, _ = _mark_shared(runs, runs["tag"].to_numpy())
        return runs_to_spans(runs.filter(runs["is_shared"]), window)

    blocks = sort_deterministically(texts).mapInArrow(
        partial(_partition_minimisers, window, buckets), PARCELS
    )
    return reduce_buckets(blocks, buckets, _RUN_SCHEMA, combine, finalise, SPANS_SCHEMA)


def _partition_minimisers(
    window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition runs by minimiser, salting all but one per minimiser and chunk to avoid skew."""
    for chunk in iter_text_chunks(batches):
        runs = byte_runs(chunk["text"], window)
        is_shared = pa.array(np.zeros(len(runs.keys), bool))
        records = runs_to_records(chunk, runs).append_column("is_shared", is_shared)
        records, is_representative = _mark_shared(records, runs.keys)
        keys = np.where(is_representative, runs.keys, salted_keys(records))
        yield pack_shuffle_blocks(records, keys, buckets)


def _mark_shared(
    runs: pa.RecordBatch, keys: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the runs with `is_shared` set for repeated keys, and a mask of one run per key."""
    order = np.argsort(keys)
    is_first = starts_run(keys[order])
    is_representative, is_shared = np.empty((2, len(keys)), bool)
    is_representative[order], is_shared[order] = is_first, ~(
        is_first & np.roll(is_first, -1)
    )
    is_shared |= runs["is_shared"].to_numpy(zero_copy_only=False)
    marked = runs.drop_columns("is_shared").append_column(
        "is_shared", pa.array(is_shared)
    )
    return marked, is_representative


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        data, offsets = flatten_bytes(chunk["text"])
        segments = Ranges.covered_by(chunk["spans"], offsets)
        row_ids = offsets_to_range_ids(segments.offsets)
        yield (
            chunk.select(DOCUMENT_KEY)
            .take(row_ids)
            .append_column("origin", pa.array(segments.starts - offsets[row_ids]))
            .append_column("text", take_ranges(data, segments.starts, segments.ends))
        )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    removed = Ranges.covered_by(spans, offsets)
    text_starts = offsets[offsets_to_range_ids(removed.offsets)]
    bounds = [removed.starts - text_starts, removed.ends - text_starts]
    removed_spans = list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]), removed.offsets
    )
    return pa.StructArray.from_arrays(
        [
            np.diff(offsets),
            removed.sizes(),
            removed_spans,
            removed.cut_from(data, offsets),
        ],
        ["n_bytes", "n_removed", "removed_spans", "kept_bytes"],
    )
