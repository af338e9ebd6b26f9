"""Tests for near-duplicate clustering with SimHash and embeddings."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fleetsieve.llm import queries
from fleetsieve.llm.embedding_dedup import group_similar_embeddings
from fleetsieve.llm.groups import UnionFind
from fleetsieve.llm.hamming_join import find_close_pairs, find_hamming_edges
from fleetsieve.llm.shard_search import SearchSettings, build_graph, link_shards
from fleetsieve.llm.simhash import drop_near_duplicates, fingerprints, group_by_simhash
from fleetsieve.llm.small_world import HnswIndex
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, overlapping_rows, prose
from tests.support import assert_rows_equal, collect_dicts

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def expected_simhash_clusters(rows, max_distance):
    ids = [doc_id for doc_id, _ in rows]
    hashes = [brute_force.simhash(text) for _, text in rows]
    component_ids = brute_force.find_component_min_ids(
        ids, brute_force.find_near_duplicate_pairs(hashes, max_distance)
    )
    return list(zip(ids, hashes, component_ids))


def make_near_duplicate_fingerprints(count):
    """Generate distinct 64-bit fingerprints by flipping one to four bits of earlier ones."""
    rng = random.Random(0)
    hashes = [0, 2**64 - 1, 2**63]
    while len(hashes) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 4))
        hashes.append(rng.choice(hashes) ^ sum(1 << bit for bit in bits_to_flip))
    return np.unique(np.array(hashes, np.uint64))


def expected_embedding_clusters(ids, vectors, threshold=0.9):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(ids), dtype=bool
    )
    component_ids = brute_force.find_component_min_ids(
        ids, np.argwhere(adjacency).tolist()
    )
    return [
        (i, n, min_id, i == min_id)
        for i, n, min_id in zip(ids, adjacency.sum(1).tolist(), component_ids)
    ]


def make_vector_cluster(rng, size, angle):
    """Generate distinct vectors with cosine similarity of about 0.999, centred at `angle` in the first two axes."""
    centre = np.r_[np.cos(angle), np.sin(angle), np.zeros(62)]
    return centre + np.pad(0.004 * rng.standard_normal((size, 62)), [(0, 0), (2, 0)])


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_fingerprints_match_brute_force(shingle_words):
    texts = [*EDGE_CASE_TEXTS, "a tie of two", prose(0, 40_000), "x " * 70_000]
    actual = fingerprints(pa.array(texts), shingle_words, 42).view(np.uint64)
    assert actual.tolist() == [
        brute_force.simhash(text, shingle_words) for text in texts
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_trie_join_finds_each_close_pair_once(max_distance):
    keys = make_near_duplicate_fingerprints(500)
    actual = [
        pair
        for pairs in find_close_pairs(keys, 64, max_distance)
        for pair in zip(*pairs)
    ]
    assert sorted(actual) == brute_force.find_near_duplicate_pairs(
        keys.tolist(), max_distance
    )


def test_splitting_large_cells_preserves_connected_components(spark):
    hashes = make_near_duplicate_fingerprints(900).view(np.int64).tolist()
    nodes_df = spark.createDataFrame(pa.table({"node": hashes}))
    edge_rows = find_hamming_edges(nodes_df, 2, cell_rows=12).collect()
    edges = [tuple(map(hashes.index, row)) for row in edge_rows]
    expected = brute_force.find_component_min_ids(
        hashes, brute_force.find_near_duplicate_pairs(hashes, 2)
    )
    assert brute_force.find_component_min_ids(hashes, edges) == expected


def test_union_find_merges_long_chain_into_one_component():
    union_find = UnionFind(100_001)
    union_find.join(np.arange(1, 100_000), np.arange(2, 100_001))
    assert union_find.roots().tolist() == [0, *[1] * 100_000]


def test_simhash_clusters_match_brute_force_on_edge_cases(spark):
    base_words = prose("base", 900).split(" ")
    edited_rows = [
        (600 + n, " ".join([*base_words[: 9 * n], "edit", *base_words[9 * n :]]))
        for n in range(60)
    ]
    rows = [*overlapping_rows(), *edited_rows]
    expected = expected_simhash_clusters(rows, 2)
    assert len({(value, min_id) for _, value, min_id in expected if min_id == 600}) > 5
    expected_signed = [
        (doc_id, (value + 2**63) % 2**64 - 2**63, min_id)
        for doc_id, value, min_id in expected
    ]
    assert_rows_equal(group_by_simhash(documents(spark, rows)), expected_signed)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (prose(seed, 80) for seed in range(3))
    rows = [
        (4, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (None, text_c),
    ]
    deduped_df = drop_near_duplicates(documents(spark, [*rows, (8, None), (9, " ")]))
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(3, text_a), (3, text_b), (None, text_c), (8, None)],
    )


def test_simhash_query_matches_brute_force(spark, corpus, corpus_rows):
    expected = [
        (n, f"{value:016x}", min_id)
        for n, value, min_id in expected_simhash_clusters(corpus_rows, 2)
    ]
    assert_rows_equal(queries.simhash_near_duplicates(spark, corpus.path), expected)


def test_embedding_clustering_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [nan, 1.0],
        [nan, 1.0],
        [inf, 1.0],
        [None, 1.0],
    ]
    rows = [
        *[
            (5, [1.0, 0.0]),
            (4, [1e300, 4e299]),
            (3, [1e-300, 9e-301]),
            (6, [-1.0, 0.0]),
        ],
        *[
            (7, [1.0, 0.0, 0.0]),
            (7, [1.0, 0.0, 0.0]),
            (None, [2.0, 0.0, 0.0]),
            (8, [3.0]),
        ],
        *enumerate(invalid_vectors, 10),
    ]
    result_df = group_similar_embeddings(
        spark.createDataFrame(rows, VECTOR_SCHEMA)
    ).drop("audited_links")
    expected = [
        *[(5, 1, 3, False), (4, 2, 3, False), (3, 1, 3, True), (6, 0, 6, True)],
        *[(7, 2, 7, True), (7, 2, 7, True), (None, 2, 7, False), (8, 0, 8, True)],
        *[(n, 0, n, True) for n in range(10, 18)],
    ]
    assert_rows_equal(result_df, expected)


def test_intra_shard_link_is_counted_once_when_other_shards_are_empty(spark):
    rows = [(2 * dim + n, [n + 1.0] * dim) for dim in range(1, 30) for n in (0, 1)]
    result_df = group_similar_embeddings(
        spark.createDataFrame(rows, VECTOR_SCHEMA)
    ).drop("audited_links")
    assert_rows_equal(result_df, [(n, 1, n // 2 * 2, n % 2 == 0) for n, _ in rows])


def test_finds_near_threshold_and_large_cluster_links_without_false_positives(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((1500, 64))
    near_threshold_vectors = base_vectors[:500] + 0.47 * rng.standard_normal((500, 64))
    large_cluster = base_vectors[-1] + 0.2 * rng.standard_normal((1000, 64))
    vectors = np.vstack(
        [base_vectors, near_threshold_vectors, large_cluster, large_cluster[:50]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    table = pa.table({"vec_id": ids, "embedding": vectors.tolist()})
    rows_by_id = {
        row["vec_id"]: row
        for row in collect_dicts(group_similar_embeddings(spark.createDataFrame(table)))
    }

    expected = expected_embedding_clusters(ids, vectors)
    for vec_id, n_links, min_id, _ in expected:
        assert (
            rows_by_id[vec_id]["n_links"] <= n_links
            and rows_by_id[vec_id]["component_id"] >= min_id
        )
        assert rows_by_id[vec_id]["audited_links"] in (None, n_links)
    pair_link_counts = [
        rows_by_id[vec_id]["n_links"]
        for vec_id, n_links, _, _ in expected
        if n_links == 1
    ]
    assert 300 < len(pair_link_counts) < 900 and np.mean(pair_link_counts) >= 0.99
    assert all(
        rows_by_id[vec_id]["n_links"] == n for vec_id, n, _, _ in expected if n > 1
    )


@pytest.mark.parametrize("size", [100, 400])
def test_adjacent_dense_clusters_match_brute_force(spark, size):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [make_vector_cluster(rng, size, angle) for angle in (0, np.arccos(0.92))]
    )
    ids = list(range(len(vectors)))
    expected = expected_embedding_clusters(ids, vectors)
    assert {row[1:3] for row in expected} == {(2 * size - 1, 0)}
    table = pa.table({"vec_id": ids, "embedding": vectors.tolist()})
    assert_rows_equal(
        group_similar_embeddings(spark.createDataFrame(table)).drop("audited_links"),
        expected,
    )


@pytest.mark.parametrize("shards", [1, 2])
@pytest.mark.parametrize(
    "size, beam",
    [(12, 40), (1100, 40), (12, 1000)],
    ids=["groups fit the beam", "groups overfill the beam", "the beam holds the shard"],
)
def test_adjacent_clusters_are_linked_without_recall_audit(shards, size, beam):
    rng = np.random.default_rng(0)
    settings = SearchSettings(beam=beam, recall=0)
    clusters = [
        make_vector_cluster(rng, size * shards, angle) for angle in (0, np.arccos(0.92))
    ]
    vectors = np.vstack([*clusters, rng.standard_normal((200, 64))])
    nodes = np.arange(len(vectors))
    columns = {"node": nodes, "draw": rng.permutation(nodes), "shard": nodes % shards}
    columns |= {"host": np.zeros_like(nodes), "copies": np.ones_like(nodes)}
    table = pa.table(columns | {"vector": vectors.tolist()})
    graphs = [
        build_graph(0.9, settings, table.filter(nodes % shards == n))
        for n in range(shards)
    ]

    result_rows = link_shards(0.9, settings, pa.concat_tables(graphs)).to_pylist()
    linked_rows = [row for row in result_rows if row["n_links"]]
    assert sorted(row["node"] for row in linked_rows) == list(range(2 * size * shards))
    assert {row["n_links"] for row in linked_rows} == {2 * size - (shards == 1)}
    assert len({row["other"] for row in linked_rows}) == 1


def test_failed_recall_audit_increases_beam_width():
    vectors = np.random.default_rng(0).standard_normal((1500, 32))
    table = pa.table(
        {"node": range(1500), "draw": range(1500), "vector": vectors.tolist()}
    )
    low_recall_beam, high_recall_beam = (
        build_graph(0.9, SearchSettings(degree=4, beam=4, recall=recall), table)[
            "beam"
        ][0].as_py()
        for recall in (0, 0.9)
    )
    assert 4 == low_recall_beam < high_recall_beam


def test_hnsw_index_round_trips_through_adjacency_lists():
    points = np.random.default_rng(0).standard_normal((700, 8), np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index = HnswIndex.build(points, degree=4, beam=16)
    restored = HnswIndex.from_link_lists(points, 4, index.link_lists())
    assert len(index.layers) > 2 and all(
        map(np.array_equal, index.layers, restored.layers)
    )
    assert np.mean(restored.search(points, 16, 1)[:, 0] == np.arange(700)) > 0.95
    assert (restored.search(points, 700, 1)[:, 0] == np.arange(700)).all()


def test_embedding_query_matches_brute_force(spark, corpus):
    rows = corpus.rows("embeddings")
    expected = expected_embedding_clusters(
        [r["vec_id"] for r in rows], np.array([r["embedding"] for r in rows])
    )
    result_df = queries.embedding_near_duplicates(spark, corpus.path)
    assert_rows_equal(result_df.drop("audited_links"), expected)
