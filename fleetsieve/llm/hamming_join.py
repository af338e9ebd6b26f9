"""Hamming-distance self-join of 64-bit fingerprints using binary tries.

Two fingerprints within distance d match on at least one of any d + 1 disjoint bit blocks. Each
block is used in turn as the trie prefix, and the subtries below it (cells) are joined
independently. Cells too large for one task are split recursively on their remaining bits. No
match is missed and no cell is truncated.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from fleetsieve.llm.arrays import starts_run
from fleetsieve.llm.frames import materialise
from fleetsieve.llm.groups import UnionFind
from fleetsieve.operators.skew import shuffle_width
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)

_CELL_KEY = ["mask", "prefix"]
_PAIRS_PER_STEP = 1 << 15


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, cell_rows: int = 1 << 18
) -> DataFrame:
    """Return (`node`, `other`) edges with the same connectivity as all pairs within `max_distance`.

    Args:
        nodes: DataFrame with distinct fingerprints in its `node` column.
        cell_rows: Maximum number of fingerprints per cell.
    """
    # A cell with at most `max_distance` unmasked bits cannot be made smaller by splitting.
    cell_rows = max(cell_rows, 2**max_distance)
    rows = nodes.select("node", lit(0).cast("bigint").alias("mask"))
    masks = [0]
    assigned = None
    while True:
        rows, masks = _split_into_cells(rows, masks, max_distance + 1)
        large_cells = rows.groupBy(*_CELL_KEY).count().filter(col("count") > cell_rows)
        if large_cells.isEmpty():
            break
        large_cells = materialise(large_cells.select(*_CELL_KEY), "large-cells")
        small_cells = rows.join(large_cells, _CELL_KEY, "left_anti")
        assigned = (
            small_cells if assigned is None else assigned.unionByName(small_cells)
        )
        rows = materialise(rows.join(large_cells, _CELL_KEY, "left_semi"), "crowded")

    cells = rows if assigned is None else assigned.unionByName(rows)
    cells = cells.repartition(shuffle_width(nodes.sparkSession), *_CELL_KEY)
    find_edges = partial(_find_cell_edges, max_distance)
    return cells.sortWithinPartitions(*_CELL_KEY).mapInArrow(
        find_edges, "node bigint, other bigint"
    )


def find_close_pairs(
    keys: np.ndarray, suffix_bits: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of keys that share a prefix and differ in at most `max_distance` bits.

    `keys` must be sorted and distinct, so each trie node is a range of keys. Node pairs are
    traversed one bit at a time and pruned as soon as their mismatch count exceeds `max_distance`.
    """
    starts = np.flatnonzero(starts_run(keys >> suffix_bits))
    stops = np.append(starts[1:], len(keys))
    stack = [
        (
            suffix_bits - 1,
            np.stack([starts, stops, starts, stops, np.zeros_like(starts)]),
        )
    ]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            stack += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            stack.append(
                (bit - 1, _descend(keys, bit, pairs[:, ~is_leaf_pair], max_distance))
            )


def _descend(
    keys: np.ndarray, bit: int, pairs: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the child node pairs that are non-empty, ordered and within `max_distance`."""

    def get_children(
        start: np.ndarray, stop: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split = np.searchsorted(keys, (keys[start] >> bit | 1) << bit)
        return [(start, split), (split, stop)]

    left = get_children(*pairs[:2])
    right = get_children(*pairs[2:4])
    distance = pairs[4]
    pairs = np.hstack(
        [[*left[a], *right[b], distance + (a != b)] for a in (0, 1) for b in (0, 1)]
    )
    is_nonempty = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3])
    return pairs[:, is_nonempty & (pairs[0] <= pairs[2]) & (pairs[4] <= max_distance)]


def _split_into_cells(
    rows: DataFrame, masks: list[int], num_blocks: int
) -> tuple[DataFrame, list[int]]:
    """Split each row's unmasked bits into blocks and replicate the row to one cell per block."""
    child_masks = {}
    for mask in masks:
        unmasked = [
            -(1 << 63) if bit == 63 else 1 << bit
            for bit in range(64)
            if not mask >> bit & 1
        ]
        child_masks[mask] = [
            mask + sum(unmasked[block::num_blocks]) for block in range(num_blocks)
        ]
    entries = (
        f"{mask}L, array({'L, '.join(map(str, children))}L)"
        for mask, children in child_masks.items()
    )
    exploded = rows.selectExpr(
        "node", f"explode(map({', '.join(entries)})[mask]) AS mask"
    )
    cells = exploded.withColumn("prefix", expr("node & mask"))
    return cells, sorted(
        {mask for children in child_masks.values() for mask in children}
    )


def _find_cell_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells in _rebatch_by_cell(batches):
        masks = cells["mask"].to_numpy()
        for mask in np.unique(masks).tolist():
            yield _find_mask_edges(
                cells["node"].to_numpy()[masks == mask], mask, max_distance
            )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no cell spans a batch boundary."""
    buffered = []
    for batch in batches:
        is_start = starts_run(batch["mask"].to_numpy()) | starts_run(
            batch["prefix"].to_numpy()
        )
        if last_cell_start := np.flatnonzero(is_start).max(initial=0):
            yield pa.concat_batches([*buffered, batch[:last_cell_start]])
            buffered = []
        buffered.append(batch[last_cell_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _find_mask_edges(nodes: np.ndarray, mask: int, max_distance: int) -> pa.RecordBatch:
    """Self-join the cells of one mask and link each fingerprint to its component's root."""
    unmasked = [bit for bit in range(64) if not mask >> bit & 1]
    keys = np.zeros(len(nodes), np.uint64)
    for position, bit in enumerate(
        [*unmasked, *(bit for bit in range(64) if mask >> bit & 1)]
    ):
        keys |= (nodes.view(np.uint64) >> bit & 1) << position
    keys, first_indices = np.unique(keys, return_index=True)

    nodes = nodes[first_indices]
    union_find = UnionFind(len(keys))
    for left, right in find_close_pairs(keys, len(unmasked), max_distance):
        union_find.join(left, right)
    roots = nodes[union_find.roots()]
    return pa.record_batch({"node": nodes, "other": roots}).filter(nodes != roots)
