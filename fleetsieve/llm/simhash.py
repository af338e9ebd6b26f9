"""Near-duplicate document detection with SimHash.

See Charikar, "Similarity estimation techniques from rounding algorithms", STOC 2002.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, to_json, zeroifnull

from fleetsieve.llm.arrays import enumerate_ranges, starts_run
from fleetsieve.llm.chunks import make_text_udf
from fleetsieve.llm.frames import (
    document_id,
    document_text,
    materialise,
    pack_rows,
    row_key,
    unpack_rows,
)
from fleetsieve.llm.groups import assign_component_ids
from fleetsieve.llm.hamming_join import find_hamming_edges
from fleetsieve.llm.words import WordArray
from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)

_SHINGLES_PER_STEP = 1 << 14


def group_by_simhash(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2, seed: int = 42
) -> DataFrame:
    """Return each document's `doc_id`, 64-bit `fingerprint` and near-duplicate `component_id`.

    Documents match if their fingerprints are within Hamming distance `max_distance`.
    `component_id` is the minimum `doc_id` in each connected component.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes, so ties
    give zero. Shingles are space-joined words with ASCII letters lowercased. A text shorter than
    `shingle_words` forms a single shingle. Null text or text with no words has fingerprint zero
    and is matched like any other.

    Only distinct fingerprints are joined, so exact duplicates add no candidate pairs. Rows with a
    null `doc_id` are also matched; `component_id` is null only if all ids in the component are.
    """
    components = _compute_components(documents, shingle_words, max_distance, seed)
    return components.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2, seed: int = 42
) -> DataFrame:
    """Keep exactly one row per `group_by_simhash` component: the one with the lowest `doc_id`.

    Ties, including duplicate rows, are broken by row content.
    """
    components = _compute_components(documents, shingle_words, max_distance, seed)
    candidates = components.filter("doc_id <=> component_id").groupBy(
        "component", "component_id"
    )
    canonical_keys = candidates.agg(F.min("row_key").alias("row_key"))
    canonical_keys = canonical_keys.select(
        "row_key", zeroifnull("component_id").alias("doc_id")
    )

    # Use the same non-null keys for the window and the join so that they share one shuffle.
    packed_df = pack_rows(documents).withColumn("doc_id", zeroifnull("doc_id"))
    tiebreaker = to_json(col("row").withField("text", lit("")))
    row_num = row_number().over(
        Window.partitionBy(*canonical_keys.columns).orderBy(tiebreaker)
    )
    deduped_df = packed_df.withColumn("copy", row_num).filter("copy = 1")
    return unpack_rows(
        deduped_df.join(materialise(canonical_keys, "keepers"), canonical_keys.columns)
    )


def fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> np.ndarray:
    """Compute the SimHash of each text as a signed 64-bit integer."""
    words = WordArray.of(texts)
    lowered = words.data.tobytes().lower()
    word_counts = np.diff(words.offsets)
    shingle_counts = np.minimum(
        word_counts, np.maximum(word_counts - shingle_words + 1, 1)
    )
    row_ids, positions = enumerate_ranges(shingle_counts)
    first_words = words.offsets[row_ids] + positions
    starts = words.bounds[first_words]
    ends = (
        words.bounds[
            np.minimum(first_words + shingle_words, words.offsets[row_ids + 1])
        ]
        - 1
    )

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(row_ids), _SHINGLES_PER_STEP):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_STEP)
        shingles = [
            lowered[a:b] for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").astype(np.uint16)
        row_starts = np.flatnonzero(starts_run(row_ids[batch]))
        # Sum four 16-bit counters at once as a uint64. Batches are too small to overflow a counter.
        sums = np.add.reduceat(bits.view(np.uint64).reshape(-1, 16), row_starts)
        bit_counts[row_ids[batch][row_starts]] += sums.view(np.uint16)
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _compute_components(
    documents: DataFrame, shingle_words: int, max_distance: int, seed: int
) -> DataFrame:
    """Return `doc_id`, `row_key`, `node` (the fingerprint), `component` and `component_id`."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "a shingle needs a word, and the distance must be from 0 to 63"
        )
    compute_simhash = partial(fingerprints, shingle_words=shingle_words, seed=seed)
    node = make_text_udf(compute_simhash, "bigint")(
        document_text().cast("binary")
    ).alias("node")
    hashed_df = materialise(
        documents.select(document_id(), row_key(), node), "fingerprints"
    )
    nodes = materialise(
        hashed_df.groupBy("node").agg(F.min("doc_id").alias("first_id")), "nodes"
    )
    components = assign_component_ids(nodes, find_hamming_edges(nodes, max_distance))
    labels = nodes.join(components, "node", "left").selectExpr(
        "node",
        "coalesce(component, node) AS component",
        "coalesce(component_id, first_id) AS component_id",
    )
    return salted_lookup_join(
        hashed_df, materialise(labels, "labels"), KeySample.draw(hashed_df, ["node"])
    )
