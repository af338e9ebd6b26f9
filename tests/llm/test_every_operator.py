"""Contract tests for corpus operators: empty input, column conflicts, long texts and query plans."""

import pytest
from pyspark.sql.functions import array, col, lit

from fleetsieve.llm import queries
from fleetsieve.llm.chunks import configure_arrow_batch_size
from fleetsieve.llm.embedding_dedup import group_similar_embeddings
from fleetsieve.llm.licenses import scan_licenses
from fleetsieve.llm.mixing import plan_mixture
from fleetsieve.llm.quality_classifier import fit_quality_model, score_quality
from fleetsieve.llm.quality_rules import apply_quality_rules
from fleetsieve.llm.sentence_pieces import encode_pieces
from fleetsieve.llm.simhash import drop_near_duplicates
from fleetsieve.llm.substring_dedup import remove_repeated_passages
from fleetsieve.llm.suffix_dedup import remove_repeated_bytes
from fleetsieve.llm.token_files import read_token_files, write_token_files
from fleetsieve.session import session_setting
from fleetsieve.workspace import get_scratch_path
from tests.llm.corpora import documents, prose, with_conflicting_columns, write_corpus

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

LONG_DOC_WORD_COUNT = 200_000
LICENSED_SUFFIX = f"{prose('ending', 60)} Released under the MIT License."
EXPECTED_SCHEMAS = {
    queries.license_scan: "doc_id:bigint,license:string,license_category:string",
    queries.source_mixture: (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint"
    ),
    queries.substring_dedup: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.suffix_array_dedup: (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    ),
    queries.sentencepiece_round_trip: (
        "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string"
    ),
    queries.token_file_round_trip: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.quality_rule_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean"
    ),
    queries.simhash_near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.embedding_near_duplicates: (
        "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean"
    ),
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
}


def mix(docs):
    return plan_mixture(docs, {None: 1}).apply(docs)


def classify(docs):
    return score_quality(
        docs, fit_quality_model(docs, docs.withColumn("quality", lit(1)))
    )


def store_and_read(docs):
    path = get_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, end_id=2)
    return read_token_files(docs.sparkSession, path)


def link_embeddings(docs):
    vectors = docs.withColumns({"vec_id": col("doc_id"), "embedding": array("n_chars")})
    return group_similar_embeddings(vectors).withColumnRenamed("vec_id", "doc_id")


@pytest.mark.usefixtures("executors_without_the_package")
@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    result = query(spark, write_corpus(tmp_path))
    assert result.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
    assert result.collect() == []


@pytest.mark.parametrize(
    ("operator", "of_the_long_text"),
    [
        (scan_licenses, "license = 'MIT'"),
        (mix, "epoch = 0"),
        (
            remove_repeated_passages,
            f"n_removed = 65 AND n_words = {LONG_DOC_WORD_COUNT + 65}",
        ),
        (remove_repeated_bytes, f"n_removed = {len(LICENSED_SUFFIX.encode())}"),
        (encode_pieces, f"size(token_ids) > {LONG_DOC_WORD_COUNT}"),
        (store_and_read, f"n_tokens > {LONG_DOC_WORD_COUNT} AND start > 65"),
        (apply_quality_rules, f"n_words = {LONG_DOC_WORD_COUNT + 65}"),
        (drop_near_duplicates, "true"),
        (link_embeddings, "component_id = 1"),
        (classify, "score > 0.5"),
    ],
)
def test_handles_long_text_with_conflicting_columns(spark, operator, of_the_long_text):
    docs = documents(
        spark,
        [
            (1, LICENSED_SUFFIX),
            (2, f"{prose(0, LONG_DOC_WORD_COUNT)} {LICENSED_SUFFIX}"),
        ],
    )
    result = operator(with_conflicting_columns(docs))
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    if "text" in result.columns:
        result = result.where("`a.b`['own'] = 'a.b' AND `row`['own'] = 'row'")
    assert result.where(f"doc_id = 2 AND {of_the_long_text}").count() == 1


@pytest.mark.parametrize("operator", [scan_licenses, apply_quality_rules])
def test_license_scan_and_quality_rules_avoid_python_udfs_and_shuffles(
    spark, tmp_path, operator
):
    docs = spark.read.parquet(f"{write_corpus(tmp_path)}/documents.parquet")
    plan = operator(docs)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))


def test_arrow_batch_size_is_capped_unless_already_configured(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(config_key)
    with session_setting(spark, config_key, "1234"):
        configure_arrow_batch_size(spark)
        assert spark.conf.get(config_key) == "1234"
    configure_arrow_batch_size(spark)
    assert spark.conf.get(config_key) == str(4 << 20)
