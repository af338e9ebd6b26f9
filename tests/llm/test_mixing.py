"""Tests for mixing sources according to target weights."""

from collections import Counter

import pytest

from fleetsieve.llm import queries
from fleetsieve.llm.mixing import assign_cyclic_weights, plan_mixture
from tests.llm.corpora import documents, prose, words_in
from tests.support import assert_rows_equal, collect_dicts, group_rows


def make_rows_per_source(doc_counts):
    """Generate the given number of ten-word documents for each source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [(n, prose(n, 10), source) for n, source in enumerate(sources)]


def totals(allocations):
    return {
        source: (rows[0]["target"], sum(row["taken"] for row in rows))
        for source, rows in group_rows(allocations, "source").items()
    }


def test_capping_one_source_can_push_another_over_its_cap(spark):
    rows = [
        *make_rows_per_source({"tiny": 2, "small": 10, "large": 60, None: 28}),
        (100, None, "blank"),
    ]
    weights = {"tiny": 1, "small": 1, "large": 1, None: 1, "blank": 1, "absent": 5}
    allocations = collect_dicts(
        plan_mixture(documents(spark, rows), weights).allotments()
    )
    assert totals(allocations) == {
        "tiny": (60, 60),
        "small": (300, 300),
        "large": (320, 320),
        None: (320, 320),
        "blank": (0, 0),
    }
    by_source = group_rows(allocations, "source")
    copies = {
        source: {row["copies"] for row in group} for source, group in by_source.items()
    }
    assert copies == {
        "tiny": {3},
        "small": {3},
        "large": {0, 1},
        None: {1, 2},
        "blank": {0},
    }


def test_excess_budget_is_not_allocated_to_unweighted_sources(spark):
    docs = documents(spark, make_rows_per_source({"a": 4, "zero": 4, "unlisted": 4}))
    mixture = plan_mixture(docs, {"a": 0.1, "zero": 0}, budget_share=9, max_epochs=1.5)
    expected = {"a": (60, 60), "zero": (0, 0), "unlisted": (0, 0)}
    assert totals(collect_dicts(mixture.allotments())) == expected


def test_sampling_depends_on_seed_not_partitioning(spark):
    rows = make_rows_per_source({"hot": 300, "cold": 100})
    rows += [rows[0], (0, "same id", "hot"), (None, "no id", "cold")]

    def sample_mixture(partitions, seed):
        docs = documents(spark, rows, partitions)
        mixture = plan_mixture(docs, {"hot": 1, "cold": 1.5}, seed=seed)
        sampled = collect_dicts(mixture.apply(docs))
        assert len(sampled) == sum(
            row["copies"] for row in collect_dicts(mixture.allotments())
        )
        return Counter((row["doc_id"], row["text"], row["epoch"]) for row in sampled)

    assert (
        sample_mixture(1, seed=0)
        == sample_mixture(7, seed=0)
        != sample_mixture(7, seed=1)
    )


def test_cyclic_weights_use_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "src10", "src2", "￿", "🙂", None]
    docs = documents(spark, [(0, "", source) for source in reversed(sources * 2)])
    assert_rows_equal(
        assign_cyclic_weights(docs, (1, 2, 3)), zip(sources, [1.0, 2.0, 3.0] * 3)
    )


def test_query_meets_each_target_within_half_the_largest_document(spark, corpus):
    result = collect_dicts(queries.source_mixture(spark, corpus.path))
    sizes = {
        row["doc_id"]: len(words_in(row["text"])) for row in corpus.rows("documents")
    }
    assert {row["doc_id"]: row["size"] for row in result} == sizes
    assert sum(target for target, _ in totals(result).values()) == pytest.approx(
        sum(sizes.values())
    )

    target_per_weight = max(row["target"] / row["weight"] for row in result)
    for rank, (_, rows) in enumerate(sorted(group_rows(result, "source").items())):
        doc_sizes = [row["size"] for row in rows]
        assert rows[0]["source_size"] == sum(doc_sizes)
        assert rows[0]["target"] == pytest.approx(
            min(3 * sum(doc_sizes), target_per_weight * (rank % 3 + 1))
        )
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(doc_sizes) / 2
        )
        assert all(row["taken"] <= 3 * row["size"] for row in rows)
