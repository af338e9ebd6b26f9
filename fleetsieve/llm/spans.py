"""Helpers for encoding spans, joining them to their documents and removing them from the text."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from fleetsieve.llm.arrays import (
    binary_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_range_ids,
    starts_run,
    sum_ranges,
)
from fleetsieve.llm.frames import materialise
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)

DOCUMENT_KEY = ["doc_id", "row_key"]
# A span packs its start offset into the upper 32 bits and its exclusive end into the lower 32.
SPANS_SCHEMA = "doc_id bigint, row_key bigint, span bigint"


def build_span_batch(
    keys: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    spans = starts.astype(np.int64) << 32 | ends
    return keys.select(DOCUMENT_KEY).append_column("span", pa.array(spans))


def join_spans(documents: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each document to its `spans` array, whose size is bounded by the document's length.

    Materialising the arrays lets Spark split skewed join partitions when a row has many duplicates.
    """
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(collect_set("span").alias("spans"))
    return documents.join(materialise(spans_by_doc, "spans"), DOCUMENT_KEY, how)


@dataclass(frozen=True)
class Ranges:
    """Sorted ranges over a flattened array of rows, disjoint and non-adjacent within each row.

    Attributes:
        offsets: Index of each row's first range, followed by the total number of ranges.
    """

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def covered_by(cls, spans: pa.Array, row_offsets: np.ndarray) -> Self:
        """Merge each row's overlapping or adjacent spans, given relative to the row's start."""
        packed, offsets = flatten_lists(spans)
        rows = offsets_to_range_ids(offsets)
        starts = row_offsets[rows] + (packed >> 32)
        ends = row_offsets[rows] + (packed & 0xFFFFFFFF)
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_start = starts_run(rows)
        is_start[1:] |= starts[1:] > max_ends[:-1]
        return cls(
            starts[is_start],
            max_ends[np.roll(is_start, -1)],
            lengths_to_offsets(is_start)[offsets],
        )

    def sizes(self) -> np.ndarray:
        """Return the number of covered positions in each row."""
        return sum_ranges(self.ends - self.starts, self.offsets)

    def cut_from(self, data: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Return each row's bytes with the ranges removed."""
        boundaries = np.column_stack([self.starts, self.ends]).ravel()
        lengths = np.diff(boundaries, prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        return binary_array(
            data[keep_mask], row_offsets - lengths_to_offsets(self.sizes())
        )
