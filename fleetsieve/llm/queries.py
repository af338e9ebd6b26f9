"""Queries that run each corpus operator on a full table with the production settings.

Results contain counts and hashes instead of text and token ids, so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from fleetsieve.llm.boosted_trees import BoostedTrees
from fleetsieve.llm.embedding_dedup import group_similar_embeddings
from fleetsieve.llm.frames import document_text, split_words
from fleetsieve.llm.licenses import scan_licenses
from fleetsieve.llm.mixing import Mixture, assign_cyclic_weights, plan_mixture
from fleetsieve.llm.quality_classifier import fit_quality_model, score_quality
from fleetsieve.llm.quality_rules import BASE_THRESHOLDS, apply_quality_rules
from fleetsieve.llm.sentence_pieces import encode_pieces
from fleetsieve.llm.simhash import group_by_simhash
from fleetsieve.llm.substring_dedup import remove_repeated_passages
from fleetsieve.llm.suffix_dedup import remove_repeated_bytes
from fleetsieve.llm.token_files import read_token_files, write_token_files
from fleetsieve.operators.projection import repartition_if_small
from fleetsieve.sources.tables import table_path
from fleetsieve.workspace import get_scratch_path

MIN_QUALITY_SCORE = 0.7
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
PASSAGE_WORDS = 50


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document, to determine its eligibility for training."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the default mixture, with its source's target."""
    return plan_default_mixture(
        read_corpus_table(spark, data_dir, "documents")
    ).allotments()


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and count removed words per document."""
    deduped_df = remove_repeated_passages(_read_texts(spark, data_dir), PASSAGE_WORDS)
    text_hash = sha2(array_join(split_words(document_text()), " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and count removed bytes per document."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), min_length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids with EOS, decode them, and hash both results."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encode_pieces(_read_texts(spark, data_dir), round_trip=True).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as seekable token files and read back each document's offset and ids."""
    path = get_scratch_path(spark, "token-files")
    write_token_files(_read_texts(spark, data_dir), path, end_id=2)
    return read_token_files(spark, path, as_bytes=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and the quality rules it fails."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_THRESHOLDS])
    )
    return apply_quality_rules(_read_texts(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(base_failed.alias("base_failed"), "kept", "failed_rules"),
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 2."""
    groups = group_by_simhash(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and connected component at cosine similarity >= 0.9."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = _read_texts(spark, data_dir)
    return score_quality(
        documents, fit_default_quality_model(documents, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def plan_default_mixture(documents: DataFrame) -> Mixture:
    """Plan a corpus-sized mixture with source weights cycling 1, 2, 3 and at most three epochs."""
    weights = assign_cyclic_weights(documents, (1, 2, 3))
    return plan_mixture(documents, weights, budget_share=1.0, max_epochs=3)


def fit_default_quality_model(documents: DataFrame, data_dir: str) -> BoostedTrees:
    """Fit a quality model on the `labels` table, holding out a fixed 25% for evaluation."""
    labels = documents.sparkSession.read.parquet(table_path(data_dir, "labels"))
    return fit_quality_model(documents, labels.filter(~_is_held_out()))


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(table_path(data_dir, table_name)))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
