"""End-to-end tests for the pipeline from documents to token IDs."""

from collections import Counter

import pytest

import corpus_pipeline
from fleetsieve.workspace import stage
from tests.llm.corpora import (
    documents,
    junk,
    prose,
    with_conflicting_columns,
    words_in,
    write_corpus,
)
from tests.support import collect_dicts

SHARED_PASSAGE = prose("passage", 60)


def make_corpus_rows():
    clean_rows = [
        (n, prose(n, 100), ["hot", "hot", "hot", "mild", None][n % 5])
        for n in range(60)
    ]
    return [
        *clean_rows,
        *[(n, junk(n, 100), "hot") for n in range(60, 90)],
        *[
            (90, None, "hot"),
            (91, "", None),
            clean_rows[1],
            (92, clean_rows[2][1], "mild"),
        ],
        *[
            (93, f"{SHARED_PASSAGE} {prose(93, 70)}", "hot"),
            (94, f"{prose(94, 70)}\n{SHARED_PASSAGE}", "hot"),
        ],
        *[(95, SHARED_PASSAGE, "hot"), (None, prose(96, 100), "hot")],
    ]


def test_each_stage_produces_expected_output(spark, tmp_path, piece_library):
    rows = make_corpus_rows()
    corpus_dir = write_corpus(tmp_path, rows, [(n, int(n < 60)) for n in range(92)])
    docs = with_conflicting_columns(documents(spark, rows))
    input_dtypes, results = docs.dtypes, []
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(apply_stage(spark, docs, corpus_dir), name)
        results.append(collect_dicts(docs))
    filtered, deduplicated, trimmed, mixed, encoded = results

    def count_ids(result):
        return Counter(row["doc_id"] for row in result)

    assert count_ids(filtered) == Counter([*range(60), 1, 92, 93, 94, 95, None])
    assert count_ids(deduplicated) == Counter([*range(60), 93, 94, 95, None])
    texts = {doc_id: text for doc_id, text, _ in rows} | {94: f"{prose(94, 70)}\n"}
    assert count_ids(trimmed) == Counter([*range(60), 93, 94, None])
    assert all(
        r["text"] == texts[r["doc_id"]] and r["n_chars"] == len(r["text"])
        for r in trimmed
    )

    word_counts = Counter(row["source"] for row in mixed for _ in words_in(row["text"]))
    assert dict(word_counts) == pytest.approx(
        {"hot": 1050, "mild": 2100, None: 3150}, abs=65
    )
    assert (
        count_ids(encoded)
        == count_ids(mixed)
        == count_ids(collect_dicts(corpus_pipeline.run(spark, corpus_dir)))
    )
    for row in encoded:
        assert row["token_ids"] == piece_library.encode(
            texts[row["doc_id"]], add_eos=True
        )


@pytest.mark.usefixtures("tokenizer_dir")
@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)] * 2 + [(1, prose(0, 100_000), None)]]
)
def test_each_stage_handles_empty_input_null_rows_and_long_text(spark, tmp_path, rows):
    corpus_dir = write_corpus(tmp_path, rows, [(1, 1)])
    for _, apply_stage in corpus_pipeline.STAGES:
        doc_ids = [
            row["doc_id"]
            for row in collect_dicts(
                apply_stage(spark, documents(spark, rows), corpus_dir)
            )
        ]
        assert doc_ids.count(1) == bool(rows) and len(doc_ids) <= len(rows)
