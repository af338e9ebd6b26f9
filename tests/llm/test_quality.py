"""Tests for the quality rules and the quality classifier."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from fleetsieve.llm import queries
from fleetsieve.llm.boosted_trees import BoostedTrees, BoostingParams
from fleetsieve.llm.quality_classifier import fit_quality_model, score_quality
from fleetsieve.llm.quality_rules import Threshold, apply_quality_rules
from fleetsieve.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    overlapping_rows,
    prose,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_dicts


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_quality_counts_match_brute_force_on_edge_cases(spark, tmp_path):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\nx\n x\nx\r\n \n \n",
        junk(0, 99),
        junk(2, 99),
    ]
    rows = [*overlapping_rows(), *enumerate(texts, 600)]
    result_df = queries.quality_rule_verdicts(spark, write_corpus(tmp_path, rows))
    expected = [
        brute_force.compute_quality_counts(text) | {"doc_id": doc_id}
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df.drop("kept", "failed_rules"), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_failed_rules_are_reported_by_name(spark):
    words = prose(1, 120).split()
    lines = [" ".join(words[i : i + 6]) for i in range(0, 120, 6)]
    cases = {
        prose(1, 50): [],
        prose(1, 49): ["too_short"],
        None: ["too_short"],
        " ".join(words * 2): ["repetitive"],
        " ".join(word if len(word) < 5 else word * 5 for word in words): [
            "odd_word_length"
        ],
        "#\n".join(lines): ["many_symbols"],
        "!!\n".join(lines): ["many_exclamations"],
        "x ".join(words): ["few_stop_words"],
        "\n".join(f"{line}\nmenu\nhome" for line in lines): ["repeated_lines"],
        "\n".join(f"• {line}" for line in lines): ["bullet_list"],
        "... \n".join(lines): ["cut_off_lines"],
        "\n".join(words): ["short_lines"],
    }
    result_df = apply_quality_rules(documents(spark, enumerate(cases)))
    expected = [
        (text, failed_rules, not failed_rules) for text, failed_rules in cases.items()
    ]
    assert_rows_equal(result_df.select("text", "failed_rules", "kept"), expected)


def test_custom_thresholds_replace_defaults(spark):
    docs_df = documents(spark, [(1, "a #"), (2, "# #"), (3, "")])
    symbol_threshold = Threshold("marks", "n_symbols", per="n_words", most=0.5)
    result_df = apply_quality_rules(docs_df, [symbol_threshold]).select(
        "doc_id", "kept"
    )
    assert_rows_equal(result_df, [(1, True), (2, False), (3, True)])
    assert apply_quality_rules(docs_df, []).filter("kept").count() == 3
    with pytest.raises(ValueError, match="n_verbs"):
        apply_quality_rules(docs_df, [Threshold("verbs", "n_verbs", least=1)])


def test_rule_query_matches_brute_force_and_agrees_with_labels(
    spark, corpus, corpus_rows
):
    result_df = queries.quality_rule_verdicts(spark, corpus.path)
    expected = [
        brute_force.compute_quality_counts(text) | {"doc_id": n}
        for n, text in corpus_rows
    ]
    assert_rows_equal(result_df.drop("kept", "failed_rules"), expected)
    passed_by_id = {
        row["doc_id"]: row["kept"]
        for row in collect_dicts(result_df.filter("NOT base_failed"))
    }
    labels = [row for row in corpus.rows("labels") if row["doc_id"] in passed_by_id]
    assert (
        np.mean([passed_by_id[row["doc_id"]] == row["quality"] for row in labels])
        > 0.98
    )


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(pa.array([b"", b"the A# 1\nthe A# 1\n\nx"]))
    actual = dict(zip(STATISTICS, stats[1], strict=True))
    expected = {
        "words": 7,
        "symbol_share": 2 / 20,
        "line_break_share": 3 / 20,
        "mean_word_bytes": 13 / 7,
        "stop_word_share": 2 / 7,
        "repeated_word_share": 3 / 7,
        "top_word_share": 2 / 7,
        "repeated_phrase_share": 1 / 7,
        "repeated_line_share": 1 / 3,
    }
    assert not stats[0].any()
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_text_statistics_are_independent_of_batching():
    texts = pa.array([(text or "").encode() for text in EDGE_CASE_TEXTS])
    unbatched_stats = np.vstack(
        [compute_text_statistics(texts[i : i + 1]) for i in range(len(texts))]
    )
    assert (
        np.array_equal(compute_text_statistics(texts), unbatched_stats)
        and np.isfinite(unbatched_stats).all()
    )


def test_boosted_trees_learn_feature_interaction_and_match_naive_traversal():
    rows = np.random.default_rng(0).random((4000, 3))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)
    model = BoostedTrees.fit(
        rows[:3000], labels[:3000], BoostingParams(trees=30, feature_share=1)
    )
    probabilities = model.probabilities(rows[3000:])
    assert np.mean((probabilities > 0.5) == labels[3000:]) > 0.98

    for row, probability in zip(rows[3000:3020], probabilities):
        log_odds = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            log_odds += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    rows = [(n, (prose if n % 4 else junk)(n, 60 + n)) for n in range(120)]
    labels = [(n, int(n % 4 > 0)) for n in range(120)]
    rows += [*enumerate(EDGE_CASE_TEXTS, 200), rows[5], (None, prose(0, 70))]
    labels += [(1, None), (None, 1), (999, 0), labels[2], (3, 0)]
    flipped_labels = [
        (n, int(not quality) if is_held_out(n) else quality) for n, quality in labels
    ]
    baseline_df, flipped_df = (
        queries.quality_scores(
            spark, write_corpus(tmp_path_factory.mktemp("corpus"), rows, label_rows)
        )
        for label_rows in (labels, flipped_labels)
    )
    scores = collect_dicts(baseline_df)
    assert_rows_equal(flipped_df, scores)
    assert len(scores) == len(rows) and all(0 <= row["score"] <= 1 for row in scores)
    for row in scores:
        assert row["held_out"] == (
            row["doc_id"] is not None and is_held_out(row["doc_id"])
        )
        assert row["doc_id"] not in range(120) or row["predicted"] == (
            row["doc_id"] % 4 > 0
        )


def test_training_sample_is_bounded_and_may_be_empty(spark):
    docs_df = documents(spark, [(n % 20, prose(n, 9)) for n in range(60)])
    labels_df = docs_df.selectExpr("doc_id", "1 AS quality")
    assert fit_quality_model(
        docs_df, labels_df, max_training_rows=7
    ).base == pytest.approx(np.log(8))
    untrained_model = fit_quality_model(docs_df, labels_df.filter("false"))
    assert {row.score for row in score_quality(docs_df, untrained_model).collect()} == {
        0.5
    }


def test_classifier_query_is_accurate_on_held_out_documents(spark, corpus):
    held_out_df = queries.quality_scores(spark, corpus.path).filter("held_out")
    predictions = {
        row["doc_id"]: row["predicted"] for row in collect_dicts(held_out_df)
    }
    labels = [row for row in corpus.rows("labels") if row["doc_id"] in predictions]
    for quality in 0, 1:
        is_correct = [
            predictions[row["doc_id"]] == quality
            for row in labels
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) >= 0.9
