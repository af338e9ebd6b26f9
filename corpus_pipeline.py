"""Pipeline that turns raw documents into token IDs for a training corpus.

Every stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory.
Each consumes the previous stage's full output, and all but the last return the columns of `docs`.
See the operators in `fleetsieve.llm` for how nulls, ties and duplicate rows are handled. Every
stage accepts an empty table, and extra columns pass through unchanged regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from fleetsieve.llm import queries
from fleetsieve.llm.frames import materialise, unpack_rows
from fleetsieve.llm.quality_classifier import score_quality
from fleetsieve.llm.sentence_pieces import encode_pieces
from fleetsieve.llm.simhash import drop_near_duplicates
from fleetsieve.llm.substring_dedup import remove_repeated_passages


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `labels`. Null text scores as empty."""
    scored = score_quality(
        _select_operator_input(docs), queries.fit_default_quality_model(docs, sf_dir)
    )
    return unpack_rows(scored.filter(col("score") >= queries.MIN_QUALITY_SCORE))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that lose every word.

    `n_chars` is recomputed for modified texts. Other rows, including null and empty texts, are
    unchanged.
    """
    deduplicated = remove_repeated_passages(
        _select_operator_input(docs), queries.PASSAGE_WORDS
    )
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        is_modified = col("n_removed") > 0
        updates["n_chars"] = when(is_modified, length("text")).otherwise(
            col("row.n_chars")
        )
    return unpack_rows(
        deduplicated.filter("n_removed = 0 OR n_removed < n_words"), **updates
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their ID."""
    return unpack_rows(
        queries.plan_default_mixture(docs).apply(_select_operator_input(docs, "source"))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row, including duplicates, as SentencePiece IDs. Null text yields only EOS."""
    encoded = encode_pieces(docs.select("doc_id", "source", "text"))
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "source", n_tokens, "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet for the next stage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def _select_operator_input(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select operator inputs, packing all columns into `row` so outputs cannot overwrite them."""
    return docs.select("doc_id", "text", *extra_columns, struct("*").alias("row"))
