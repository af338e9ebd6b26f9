"""Find windows that also occur in an earlier document, using super-k-mer partitioning.

Consecutive windows that share a minimiser are packed into one string, a super-k-mer (or "piece"),
and shuffled to that minimiser's bucket. All occurrences of a window therefore land in one bucket,
where they are compared byte by byte. Hashes only assign buckets and never decide a match. See
Deorowicz et al., "KMC 2: fast and resource-frugal k-mer counting", Bioinformatics 2015.

Two sources of bucket skew are handled. Identical super-k-mers are deduplicated within each chunk
before the shuffle, since those from later documents are already known duplicates. Hot minimisers,
shared by many distinct super-k-mers (e.g. at boilerplate boundaries), are detected by sampling, and
their windows are partitioned individually by content hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length

from fleetsieve.llm.arrays import (
    bounded_slices,
    enumerate_ranges,
    is_duplicated,
    lengths_to_offsets,
    mix64,
    starts_run,
)
from fleetsieve.llm.chunks import (
    LARGE_CHUNK_BYTES,
    configure_arrow_batch_size,
    iter_text_chunks,
)
from fleetsieve.llm.frames import document_id, document_text, row_key
from fleetsieve.llm.minimisers import MinimiserRuns
from fleetsieve.llm.parcels import (
    PARCELS,
    bucket_count,
    reduce_buckets,
    pack_shuffle_blocks,
)
from fleetsieve.llm.spans import DOCUMENT_KEY, SPANS_SCHEMA, build_span_batch
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)

# A null `text` marks a known duplicate. `tag` holds the low 32 bits of the super-k-mer's key.
_SUPER_KMER_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "start": pa.int32(),
        "count": pa.int32(),
        "tag": pa.uint32(),
        "text": pa.binary(),
    }
)
# Periodic text never changes minimiser. Capping runs splits it into identical super-k-mers.
_MAX_WINDOWS = 120
_SAMPLED_BYTES_PER_BUCKET = 16 << 10
_MAX_HOT_KEYS = 1 << 20

# Takes the strings, window counts and document ids of a bucket's super-k-mers, and the window size.
# Returns for each window, in order, whether it also occurs in a document with a smaller id.
WindowComparator = Callable[[pa.Array, np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class DuplicateSpanFinder:
    """Find duplicate spans, using `cut` to split texts into windows and `judge` to compare them.

    Attributes:
        bucket_bytes: Target input bytes per bucket, which bounds per-task memory.
    """

    window: int
    cut: Callable[[pa.Array, int], MinimiserRuns]
    judge: WindowComparator
    bucket_bytes: int

    def repeated_spans(self, texts: DataFrame) -> DataFrame:
        """Return the spans (`SPANS_SCHEMA`) of windows that also occur in a smaller `doc_id`.

        Args:
            texts: Non-null `doc_id`, `row_key`, binary `text` and `origin` (the offset of `text`
                within its document). Scanned three times.
        """
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        buckets = bucket_count(texts.sparkSession, total_bytes, self.bucket_bytes)
        hot_keys = self._crowded_keys(texts, total_bytes / buckets)
        blocks = sort_deterministically(texts).mapInArrow(
            partial(self._send, buckets, hot_keys), PARCELS
        )
        return reduce_buckets(
            blocks,
            buckets,
            _SUPER_KMER_SCHEMA,
            self._combine,
            self._finish,
            SPANS_SCHEMA,
        )

    def _crowded_keys(self, texts: DataFrame, bucket_bytes: float) -> np.ndarray:
        """Sample for hot keys: minimisers whose distinct super-k-mers fill over half a bucket.

        Hot keys only affect load balancing, not the result.
        """
        sampled_bytes = min(bucket_bytes, _SAMPLED_BYTES_PER_BUCKET)
        key_loads = (
            texts.sample(sampled_bytes / max(bucket_bytes, 1), seed=0)
            .mapInArrow(self._weigh, "key bigint, content bigint, load double")
            .distinct()
            .groupBy("key")
            .agg((F.sum("load") - F.max("load")).alias("load"))
        )
        hot_key_loads = key_loads.filter(col("load") > sampled_bytes / 2).orderBy(
            desc("load")
        )
        keys = hot_key_loads.limit(_MAX_HOT_KEYS).select("key").toArrow()["key"]
        return keys.to_numpy().view(np.uint64)

    def _weigh(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Estimate each super-k-mer's load: the input bytes spanned by its window starts."""
        for chunk in iter_text_chunks(batches):
            runs = self.cut(chunk["text"], self.window).split(_MAX_WINDOWS)
            starts, ends = runs.byte_ranges()
            yield pa.record_batch(
                {
                    "key": runs.keys.view(np.int64),
                    "content": _content_hashes(runs).view(np.int64),
                    "load": (ends - starts)
                    * runs.counts
                    / (runs.counts + self.window - 1),
                }
            )

    def _send(
        self, buckets: int, hot_keys: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            runs = self.cut(chunk["text"], self.window).split(_MAX_WINDOWS)
            super_kmers = _nullify_duplicate_texts(_pieces(chunk, runs))
            is_hot = np.isin(runs.keys, hot_keys) & _has_text(super_kmers)
            yield _partition_super_kmers(
                super_kmers.filter(~is_hot), runs.keys[~is_hot], buckets
            )

            runs = runs[is_hot]
            starts, ends = runs.byte_ranges()
            for batch_slice in bounded_slices(
                (ends - starts) * runs.counts, LARGE_CHUNK_BYTES
            ):
                windows = runs[batch_slice].split(1)
                windows = replace(windows, keys=_content_hashes(windows))
                yield _partition_super_kmers(
                    _nullify_duplicate_texts(_pieces(chunk, windows)),
                    windows.keys,
                    buckets,
                )

    def _combine(
        self, super_kmers: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        super_kmers = _nullify_duplicate_texts(_drop_duplicates(super_kmers))
        return self._spans_of_copies(super_kmers), super_kmers.filter(
            _has_text(super_kmers)
        )

    def _finish(self, super_kmers: pa.RecordBatch) -> pa.RecordBatch:
        known_spans = self._spans_of_copies(super_kmers)
        super_kmers = super_kmers.filter(
            _has_text(super_kmers) & is_duplicated(super_kmers["tag"].to_numpy())
        )
        if not super_kmers.num_rows:
            return known_spans
        row_ids, positions = enumerate_ranges(super_kmers["count"].to_numpy())
        duplicate_flags, flag_offsets = self._judge_distinct(super_kmers)
        is_duplicate = duplicate_flags[flag_offsets[row_ids] + positions]
        is_boundary = starts_run(is_duplicate) | (positions == 0)
        is_first = is_duplicate & is_boundary
        is_last = is_duplicate & np.roll(is_boundary, -1)
        matches = super_kmers.drop_columns("text").take(row_ids[is_first])
        starts = matches["start"].to_numpy()
        spans = build_span_batch(
            matches,
            starts + positions[is_first],
            starts + positions[is_last] + self.window,
        )
        return pa.concat_batches([known_spans, spans])

    def _judge_distinct(
        self, super_kmers: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-window duplicate flags and each super-k-mer's offset into them.

        Identical super-k-mers from the same document share their flags.
        """
        id_codes, text_codes = (
            super_kmers[n].dictionary_encode().indices.to_numpy()
            for n in ("doc_id", "text")
        )
        codes = id_codes.astype(np.int64) << 32 | text_codes
        _, first_indices, inverse = np.unique(
            codes, return_index=True, return_inverse=True
        )
        distinct = super_kmers.take(first_indices)
        counts = distinct["count"].to_numpy()
        duplicate_flags = self.judge(
            distinct["text"], counts, distinct["doc_id"].to_numpy(), self.window
        )
        return duplicate_flags, lengths_to_offsets(counts)[inverse]

    def _spans_of_copies(self, super_kmers: pa.RecordBatch) -> pa.RecordBatch:
        return runs_to_spans(super_kmers.filter(~_has_text(super_kmers)), self.window)


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select documents with a non-null id as input for `DuplicateSpanFinder.repeated_spans`."""
    configure_arrow_batch_size(documents.sparkSession)
    text = document_text().cast("binary").alias("text")
    texts = documents.select(document_id(), row_key(), lit(0).alias("origin"), text)
    return texts.filter("doc_id IS NOT NULL")


def sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort within partitions so that a retried task produces the same chunks.

    This is required because a record's bucket depends on its chunk.
    """
    return texts.sortWithinPartitions(*DOCUMENT_KEY, "origin")


def runs_to_records(chunk: pa.RecordBatch, runs: MinimiserRuns) -> pa.RecordBatch:
    """Build one record per run with its document key, start offset, window count and tag."""
    doc_keys = chunk.select(DOCUMENT_KEY).take(runs.rows)
    starts = chunk["origin"].to_numpy()[runs.rows] + runs.starts
    columns = (
        starts.astype(np.int32),
        runs.counts.astype(np.int32),
        runs.keys.astype(np.uint32),
    )
    return pa.record_batch(
        [*doc_keys.columns, *columns], names=[*DOCUMENT_KEY, "start", "count", "tag"]
    )


def runs_to_spans(records: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans (`SPANS_SCHEMA`) that cover each run in full."""
    starts = records["start"].to_numpy()
    return build_span_batch(
        records, starts, starts + records["count"].to_numpy() + window - 1
    )


def salted_keys(records: pa.RecordBatch) -> np.ndarray:
    """Return salted keys that evenly distribute records that don't need to be co-located."""
    return mix64(
        (records["row_key"].to_numpy() + np.arange(len(records))).view(np.uint64)
    )


def _pieces(chunk: pa.RecordBatch, runs: MinimiserRuns) -> pa.RecordBatch:
    return runs_to_records(chunk, runs).append_column("text", runs.strings())


def _partition_super_kmers(
    super_kmers: pa.RecordBatch, keys: np.ndarray, buckets: int
) -> pa.RecordBatch:
    return pack_shuffle_blocks(
        super_kmers,
        np.where(_has_text(super_kmers), keys, salted_keys(super_kmers)),
        buckets,
    )


def _nullify_duplicate_texts(super_kmers: pa.RecordBatch) -> pa.RecordBatch:
    """Set `text` to null for each super-k-mer that duplicates one with a smaller `doc_id`."""
    texts = super_kmers["text"].dictionary_encode(null_encoding="encode")
    codes = texts.indices.to_numpy()
    doc_ids = super_kmers["doc_id"].to_numpy()
    min_doc_ids = np.full(len(texts.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    masked_texts = texts.dictionary.take(
        pa.array(codes, mask=doc_ids > min_doc_ids[codes])
    )
    return super_kmers.drop_columns("text").append_column("text", masked_texts)


def _drop_duplicates(super_kmers: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate the identical super-k-mers emitted by repeated input rows."""
    keys = np.rec.fromarrays(
        [super_kmers[name].to_numpy() for name in (*DOCUMENT_KEY, "start", "count")]
    )
    return super_kmers.take(np.unique(keys, return_index=True)[1])


def _has_text(super_kmers: pa.RecordBatch) -> np.ndarray:
    return super_kmers["text"].is_valid().to_numpy(zero_copy_only=False)


def _content_hashes(runs: MinimiserRuns) -> np.ndarray:
    strings = runs.strings().to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, strings), np.uint64, len(strings))
