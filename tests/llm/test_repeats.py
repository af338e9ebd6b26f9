"""Tests for word-level and byte-level substring deduplication."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetsieve.llm import parcels, queries, queries_sql
from fleetsieve.llm.minimisers import byte_runs, word_runs
from fleetsieve.llm.substring_dedup import remove_repeated_passages
from fleetsieve.llm.suffix_array import (
    longest_previous_factors,
    next_smaller,
    previous_smaller,
)
from fleetsieve.llm.suffix_dedup import remove_repeated_bytes
from fleetsieve.llm.super_kmers import DuplicateSpanFinder
from tests.llm import brute_force
from tests.llm.corpora import documents, overlapping_rows, prose, words_in
from tests.support import assert_rows_equal, collect_dicts


def expected_word_dedup(rows, window):
    sequences = [(doc_id, tuple(words_in(text))) for doc_id, text in rows]
    return [
        (
            doc_id,
            len(words),
            len(positions),
            " ".join(brute_force.without(words, positions)),
        )
        for (doc_id, words), positions in zip(
            sequences, brute_force.find_duplicate_positions(sequences, window)
        )
    ]


def expected_byte_dedup(rows, window):
    sequences = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return [
        (
            *(doc_id, len(data), len(positions)),
            sum(position - 1 not in positions for position in positions),
            bytes(brute_force.without(data, positions)),
        )
        for (doc_id, data), positions in zip(
            sequences, brute_force.find_duplicate_positions(sequences, window)
        )
    ]


def collect_word_dedup(deduped_df):
    return Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            " ".join(words_in(row["text"])),
        )
        for row in collect_dicts(deduped_df)
    )


def collect_byte_dedup(deduped_df):
    return Counter(
        (
            r["doc_id"],
            r["n_bytes"],
            r["n_removed"],
            len(r["removed_spans"]),
            r["kept_bytes"],
        )
        for r in collect_dicts(deduped_df)
    )


def two_word_rows():
    """Generate rows from a two-word vocabulary, so nearly all windows share a few minimisers."""
    rng = random.Random(1)
    return [(n, " ".join(rng.choices("ab", k=rng.randrange(150)))) for n in range(120)]


@pytest.mark.parametrize(
    ("rows", "window"),
    [(overlapping_rows, 50), (overlapping_rows, 1), (two_word_rows, 14)],
)
def test_word_dedup_matches_brute_force(spark, rows, window):
    deduped_df = remove_repeated_passages(
        documents(spark, rows()), window, bucket_bytes=1000
    )
    assert collect_word_dedup(deduped_df) == Counter(
        expected_word_dedup(rows(), window)
    )


@pytest.mark.parametrize(
    ("rows", "window"),
    [(overlapping_rows, 50), (overlapping_rows, 8), (two_word_rows, 29)],
)
def test_byte_dedup_matches_brute_force(spark, rows, window):
    deduped_df = remove_repeated_bytes(
        documents(spark, rows()), window, shard_bytes=500
    )
    assert collect_byte_dedup(deduped_df) == Counter(
        expected_byte_dedup(rows(), window)
    )


def test_combining_within_buckets_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(parcels, "_HELD_BYTES", 1)
    rows = overlapping_rows()
    docs_df = documents(spark, rows, partitions=8)
    assert collect_word_dedup(remove_repeated_passages(docs_df)) == Counter(
        expected_word_dedup(rows, 50)
    )
    assert collect_byte_dedup(remove_repeated_bytes(docs_df)) == Counter(
        expected_byte_dedup(rows, 50)
    )


def test_mostly_empty_buckets_preserve_results(spark, monkeypatch):
    monkeypatch.setattr(parcels, "MOST_PARTITIONS", 11)
    rows = [(n, f"{prose(n, 30)} {prose('shared', 60)}") for n in range(6)]
    docs_df = documents(spark, rows)
    assert collect_word_dedup(remove_repeated_passages(docs_df, 50, 1)) == Counter(
        expected_word_dedup(rows, 50)
    )
    assert collect_byte_dedup(remove_repeated_bytes(docs_df, 50, 1)) == Counter(
        expected_byte_dedup(rows, 50)
    )


def test_removes_only_duplicate_words_and_their_trailing_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\na  b\tc \ny "),
        (3, "a b\n"),
        (4, None),
        (5, "a\nb\nc"),
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(1, "a b c"), (2, " x\n\ny "), (3, "a b\n"), (4, None), (5, "")],
    )


def test_byte_match_may_split_character_but_never_spans_documents(spark):
    rows = [
        (1, "01234567é"),
        (2, "--01234567è"),
        (3, "abcd"),
        (4, "efgh"),
        (5, "abcdefgh"),
    ]
    rows_by_id = {
        r["doc_id"]: r
        for r in collect_dicts(remove_repeated_bytes(documents(spark, rows, 1), 8))
    }
    assert rows_by_id[2]["removed_spans"] == [{"start": 2, "end": 11}]
    assert rows_by_id[2]["kept_bytes"] == b"--\xa8"
    assert rows_by_id[1]["n_removed"] == rows_by_id[5]["n_removed"] == 0


def test_shared_boilerplate_does_not_cause_bucket_skew(spark):
    rows = [
        (n, f"{prose(n, 9)} {prose('footer', 45)} {prose(-n - 1, 9)}")
        for n in range(600)
    ]
    texts_df = documents(spark, rows).selectExpr(
        "doc_id", "doc_id AS row_key", "0 AS origin", "binary(text) AS text"
    )

    def flag_oversized_bucket(super_kmers, counts, doc_ids, window):
        return np.full(counts.sum(), counts.sum() > 600 * 14 / 10)

    assert (
        DuplicateSpanFinder(50, word_runs, flag_oversized_bucket, 4000)
        .repeated_spans(texts_df)
        .isEmpty()
    )


def test_word_dedup_query_matches_brute_force_and_sql(spark, open_tables):
    tables = open_tables("sf0.001")
    expected = expected_word_dedup(
        [(r["doc_id"], r["text"]) for r in tables.rows("documents")], 50
    )
    assert any(n_removed for _, _, n_removed, _ in expected)
    result_df = queries.substring_dedup(spark, tables.path)
    assert_rows_equal(
        result_df,
        [(*row, sha256(text.encode()).hexdigest()) for *row, text in expected],
    )
    assert_rows_equal(
        result_df, tables.sql(queries_sql.WORDS_LEFT_BY_REPEATED_PASSAGES).to_pylist()
    )


def test_byte_dedup_query_matches_brute_force(spark, corpus, corpus_rows):
    expected = [
        (*row, sha256(deduped).hexdigest())
        for *row, deduped in expected_byte_dedup(corpus_rows, 50)
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, corpus.path), expected)


@pytest.mark.parametrize(
    ("cut", "units"), [(word_runs, words_in), (byte_runs, str.encode)]
)
def test_runs_cover_each_window_once_and_equal_windows_share_key(cut, units):
    texts = [prose(1, 20_000), "", prose(2, 30), f"shifted {prose(1, 20_000)}"]
    runs = cut(pa.array(texts), 50)
    windows = runs.split(1)
    assert [*zip(windows.rows, windows.starts)] == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(units(text)) - 49)
    ]
    strings = windows.strings().to_pylist()
    assert len(set(zip(strings, windows.keys))) == len(set(strings))
    assert runs.counts.mean() > 10


@given(st.lists(st.integers(0, 6), min_size=1, max_size=70))
@settings(deadline=None)
def test_nearest_smaller_values(values):
    smaller_indices = [
        [i for i, other in enumerate(values) if other < value] for value in values
    ]
    expected_previous = [
        max((i for i in indices if i < pos), default=-1)
        for pos, indices in enumerate(smaller_indices)
    ]
    expected_next = [
        min((i for i in indices if i > pos), default=-1)
        for pos, indices in enumerate(smaller_indices)
    ]
    assert previous_smaller(np.array(values)).tolist() == expected_previous
    assert next_smaller(np.array(values)).tolist() == expected_next


@given(st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=60).map(bytes))
@settings(deadline=None)
def test_longest_previous_factors(data):
    starts = np.arange(len(data) - 5)
    expected = [
        max(
            [
                0,
                *(
                    n
                    for j in range(i)
                    for n in range(7)
                    if data[i : i + n] == data[j : j + n]
                ),
            ]
        )
        for i in starts
    ]
    actual = longest_previous_factors(np.frombuffer(data, np.uint8), starts, starts, 6)
    assert actual.tolist() == expected
