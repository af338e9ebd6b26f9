"""Similarity search between pairs of shards using their HNSW indexes, with recall audits."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from fleetsieve.llm.arrays import flatten_lists
from fleetsieve.llm.groups import UnionFind
from fleetsieve.llm.small_world import HnswIndex
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)

SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["node", "other", "n_links", "audited_links"], pa.int64())
)
_BLOCK_SIZE = 1024
_FLOAT32_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SearchSettings:
    """Parameters for building and searching HNSW indexes.

    Attributes:
        degree: Number of neighbours assigned to a newly inserted point.
        beam: Beam width for insertions, and the initial beam width for searches.
        recall: Target recall. The beam widens until an audit finds this fraction of true edges.
        audit_rows: Number of vectors sampled per shard for the brute-force recall audit.
    """

    degree: int = 16
    beam: int = 40
    recall: float = 0.97
    audit_rows: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.degree, self.beam) < 2
            or self.audit_rows < 1
            or not 0 <= self.recall <= 1
        ):
            raise ValueError(f"unusable settings: {self}")

    def beams(self, beam: int, n_points: int) -> Iterator[int]:
        """Yield increasing beam widths, ending with `n_points` once a full scan costs no more."""
        while beam < min(n_points, max(8 * self.beam, n_points // (8 * self.degree))):
            yield beam
            beam += (beam + 1) // 2
        yield n_points


@dataclass(frozen=True)
class Shard:
    """Distinct vectors of the same dimension, in a deterministic pseudo-random order."""

    rows: pa.Table
    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Self:
        rows = rows.sort_by([("draw", "ascending"), ("node", "ascending")])
        vectors = flatten_lists(rows["vector"].combine_chunks())[0].reshape(
            len(rows), -1
        )
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        return cls(rows, vectors, np.linalg.norm(vectors, axis=1))

    def __len__(self) -> int:
        return len(self.norms)

    def points(self) -> np.ndarray:
        return (self.vectors / self.norms[:, None]).astype(np.float32)

    def audited(self, settings: SearchSettings) -> np.ndarray:
        return np.arange(len(self) - 1, -1, -len(self) // settings.audit_rows)

    def cosines(
        self, src_idx: np.ndarray, dst: "Shard", dst_idx: np.ndarray
    ) -> np.ndarray:
        """Return pairwise float64 cosine similarities of selected vectors in `self` and `dst`."""
        dots = self.vectors[src_idx] @ dst.vectors[dst_idx].T
        return dots / np.outer(self.norms[src_idx], dst.norms[dst_idx])


def build_graph(threshold: float, settings: SearchSettings, rows: pa.Table) -> pa.Table:
    """Build a shard's HNSW index and return its rows with `links` and an initial search `beam`.

    The beam width is tuned until synthetic probes reach the target recall. Each probe is just above
    the similarity threshold to an audited vector, so it tests the hardest edges to find and has a
    match even if the data contains no similar pairs.
    """
    shard = Shard.of(rows)
    index = HnswIndex.build(shard.points(), settings.degree, settings.beam)
    probes = _generate_probes(
        index.points[shard.audited(settings)], threshold + (1 - threshold) / 10
    )
    for beam in settings.beams(settings.beam, len(shard)):
        nearest = index.points[index.search(probes, beam, 1)[:, 0]]
        if (
            np.mean(np.vecdot(nearest, probes) >= threshold - _FLOAT32_TOLERANCE)
            >= settings.recall
        ):
            break
    beams = pa.array(np.full(len(shard), beam, np.int32))
    return shard.rows.append_column("links", index.link_lists()).append_column(
        "beam", beams
    )


def link_shards(threshold: float, settings: SearchSettings, rows: pa.Table) -> pa.Table:
    """Find similar vectors between two shards, or within a single shard.

    Each shard's vectors query the other shard's index. A vector whose candidates all match falls
    back to a full scan of that shard, so a large component does not require an equally wide beam.
    Edges within each resulting connected component are then counted exactly.

    Args:
        rows: Rows of both indexes, each with its own `shard` and the `host` shard to search.

    Returns:
        A `SEARCH_RESULT_SCHEMA` table with a row for each matched or audited vector. `other` is a
        representative node of its component.
    """
    shard_ids = rows["shard"].to_numpy()
    if rows["host"][0].as_py() not in shard_ids:
        return SEARCH_RESULT_SCHEMA.empty_table()
    shards = [
        Shard.of(rows.filter(shard_ids == shard_id))
        for shard_id in np.unique(shard_ids)
    ]
    shard_pairs = list(zip(shards, reversed(shards)))
    nodes = np.concatenate([shard.rows["node"].to_numpy() for shard in shards])

    audit_masks = [
        np.isin(np.arange(len(shard)), shard.audited(settings)) for shard in shards
    ]
    is_audited = np.concatenate(audit_masks)
    n_true = np.concatenate(
        [
            _count_edges(
                src,
                np.where(audit_mask, 0, -1),
                dst,
                np.zeros(len(dst), int),
                threshold,
            )
            for (src, dst), audit_mask in zip(shard_pairs, audit_masks)
        ]
    )
    initial_beam = int(rows["beam"].to_numpy().max())
    for beam in settings.beams(initial_beam, max(map(len, shards))):
        roots = _cross_search_shards(shard_pairs, beam, threshold, settings)
        groups = np.split(
            np.where(np.bincount(roots)[roots] > 1, roots, -1), [len(shards[0])]
        )
        groups = groups[: len(shards)]
        n_found = np.concatenate(
            [
                _count_edges(src, src_groups, dst, dst_groups, threshold)
                for (src, dst), src_groups, dst_groups in zip(
                    shard_pairs, groups, reversed(groups)
                )
            ]
        )
        # Macro-average recall over audited vectors so one large component cannot mask missed pairs.
        if (
            not n_true.any()
            or np.mean(n_found[n_true > 0] / n_true[n_true > 0]) >= settings.recall
        ):
            break
    columns = [nodes, nodes[roots], n_found, pa.array(n_true, mask=~is_audited)]
    return pa.table(columns, schema=SEARCH_RESULT_SCHEMA).filter(
        is_audited | (np.concatenate(groups) >= 0)
    )


def _generate_probes(points: np.ndarray, cosine: float) -> np.ndarray:
    """Generate a seeded random unit vector at the given cosine similarity to each unit vector."""
    orthogonal = np.random.default_rng(0).standard_normal(points.shape, np.float32)
    orthogonal -= points * np.vecdot(orthogonal, points)[:, None]
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), _FLOAT32_TOLERANCE
    )
    return cosine * points + (1 - cosine**2) ** 0.5 * orthogonal


def _cross_search_shards(
    shard_pairs: list[tuple[Shard, Shard]],
    beam: int,
    threshold: float,
    settings: SearchSettings,
) -> np.ndarray:
    """Return each vector's component root (lowest index) over verified edges, in shard order.

    If every candidate in a beam matches, other matches may have been truncated, so that vector
    falls back to a full scan. All vectors do so once the beam width reaches the shard size.
    """
    offsets = [0, len(shard_pairs[0][0])][: len(shard_pairs)]
    union_find = UnionFind(sum(len(src) for src, _ in shard_pairs))
    for (src, dst), src_offset, dst_offset in zip(
        shard_pairs, offsets, reversed(offsets)
    ):
        src_nodes = src_offset + np.arange(len(src))
        dst_nodes = dst_offset + np.arange(len(dst))
        must_scan = np.ones(len(src), bool)
        if beam < len(dst):
            for src_idx, dst_idx, is_match in _iter_candidates(
                src, dst, beam, threshold, settings
            ):
                union_find.join(
                    src_nodes[src_idx[is_match]], dst_nodes[dst_idx[is_match]]
                )
                must_scan[src_idx[~is_match]] = False
        for src_idx, dst_idx, is_match in _scan(
            src, np.flatnonzero(must_scan), dst, threshold
        ):
            left = union_find.roots(src_nodes[src_idx])
            right = union_find.roots(dst_nodes[dst_idx])
            rows, columns = np.nonzero(is_match & (left[:, None] != right))
            union_find.join(left[rows], right[columns])
    return union_find.roots()


def _iter_candidates(
    src: Shard, dst: Shard, beam: int, threshold: float, settings: SearchSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield all HNSW candidate pairs in batches of (`src` indices, `dst` indices, match mask)."""
    links = dst.rows["links"].combine_chunks()
    index = HnswIndex.from_link_lists(dst.points(), settings.degree, links)
    queries = src.points()
    for start in range(0, len(src), _BLOCK_SIZE):
        for nearest in index.search(queries[start : start + _BLOCK_SIZE], beam, beam).T:
            src_idx = start + np.flatnonzero(nearest >= 0)
            dst_idx = nearest[nearest >= 0]
            dots = np.vecdot(src.vectors[src_idx], dst.vectors[dst_idx])
            yield src_idx, dst_idx, dots / (
                src.norms[src_idx] * dst.norms[dst_idx]
            ) >= threshold


def _scan(
    src: Shard, query_idx: np.ndarray, dst: Shard, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Compare the selected `src` vectors with all of `dst` by brute force.

    Yields (`src` indices, `dst` indices, match matrix) for each pair of blocks.
    """
    for src_start in range(0, len(query_idx), _BLOCK_SIZE):
        src_idx = query_idx[src_start : src_start + _BLOCK_SIZE]
        for dst_start in range(0, len(dst), _BLOCK_SIZE):
            dst_idx = np.arange(dst_start, min(dst_start + _BLOCK_SIZE, len(dst)))
            yield src_idx, dst_idx, src.cosines(src_idx, dst, dst_idx) >= threshold


def _count_edges(
    src: Shard,
    src_groups: np.ndarray,
    dst: Shard,
    dst_groups: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Count each `src` vector's matching `dst` rows in the same group. Group -1 means ungrouped."""
    counts = np.zeros(len(src), np.int64)
    copy_counts = dst.rows["copies"].to_numpy()
    src_order = np.argsort(src_groups)[np.count_nonzero(src_groups < 0) :]
    dst_order = np.argsort(dst_groups)
    for src_start in range(0, len(src_order), _BLOCK_SIZE):
        src_idx = src_order[src_start : src_start + _BLOCK_SIZE]
        groups = src_groups[src_idx]
        start, stop = np.searchsorted(
            dst_groups, [groups[0], groups[-1] + 1], sorter=dst_order
        )
        for dst_start in range(start, stop, _BLOCK_SIZE):
            dst_idx = dst_order[dst_start : min(dst_start + _BLOCK_SIZE, stop)]
            is_match = src.cosines(src_idx, dst, dst_idx) >= threshold
            is_match &= groups[:, None] == dst_groups[dst_idx]
            if src is dst:
                is_match &= src_idx[:, None] != dst_idx
            counts[src_idx] += is_match @ copy_counts[dst_idx]
    return counts
