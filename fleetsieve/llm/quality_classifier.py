"""Document quality scoring with boosted trees trained on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, struct, xxhash64

from fleetsieve.llm.arrays import flatten_lists, list_array
from fleetsieve.llm.boosted_trees import BoostedTrees, BoostingParams
from fleetsieve.llm.chunks import make_text_udf
from fleetsieve.llm.frames import (
    document_id,
    document_text,
    materialise,
    row_key,
    unpack_rows,
)
from fleetsieve.llm.text_statistics import STATISTICS, compute_text_statistics
from fleetsieve.operators.projection import compute_once
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train a classifier to predict `labels.quality` (0 or 1) from text alone, joined on `doc_id`.

    Null labels and labels with no matching document are ignored. Multiple labels for a document
    are resolved by majority vote, and ties are dropped. With no labels, every text scores 0.5.

    Args:
        max_training_rows: The maximum size of the seeded sample of labelled documents used for
            training. Bounds the data that is broadcast and collected, at about 100 bytes per row.
    """
    quality = col("quality").cast("double")
    valid_labels = labels.filter(quality.isin(0, 1))
    votes = valid_labels.groupBy(document_id()).agg(avg(quality).alias("vote"))
    matched_labels = votes.filter("vote != 0.5").join(
        documents.select(document_id()), "doc_id", "left_semi"
    )
    sampling_hash = xxhash64(lit(params.seed), "doc_id")
    sampled_labels = materialise(
        matched_labels.orderBy(sampling_hash).limit(max_training_rows),
        "training-labels",
    )

    features = make_text_udf(_extract_features, "array<float>")(
        col("text").cast("binary")
    )
    texts = documents.select(document_id(), document_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialise(
        texts.select(row_key(), "vote", features.alias("row")), "examples"
    )
    # Reapply the limit, since a doc_id may match multiple rows.
    sample = examples.orderBy("row_key").limit(max_training_rows).toArrow()
    feature_matrix = flatten_lists(sample["row"].combine_chunks())[0].reshape(
        -1, len(STATISTICS)
    )
    return BoostedTrees.fit(feature_matrix, sample["vote"].to_numpy() > 0.5, params)


def score_quality(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add `score`, the predicted probability of label 1 for the full `text`, without a shuffle.

    A null text is scored as an empty one, and identical texts get the same score.
    """
    score_udf = make_text_udf(
        lambda texts: model.probabilities(compute_text_statistics(texts)), "double"
    )
    df = documents.select(struct("*").alias("row"), document_text())
    df = compute_once(df, score=score_udf(col("text").cast("binary")))
    return unpack_rows(df, score=col("score"))


def _extract_features(texts: pa.Array) -> pa.Array:
    return list_array(
        compute_text_statistics(texts).ravel(),
        len(STATISTICS) * np.arange(len(texts) + 1),
    )
