"""Train a fault classifier to label raw messages that are missing from the producer log."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from fleetsieve.functions.clock import MINUTE_MS, floor_to_multiple
from fleetsieve.functions.rules import is_usable
from fleetsieve.operators.decode import decode
from fleetsieve.operators.faults import NO_FAULT
from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.schemas import ARRIVAL_ORDER, DEDUP_KEY
from fleetsieve.session import create_literal_df, run_concurrently, get_schema_ddl
from fleetsieve.workspace import stage

FEATURES = (
    "is_dead",
    "is_repeat",
    "restamped",
    "backdated",
    "transit",
    "held",
    "queued",
)
TEST_ONE_IN = 5


def label_messages(
    deliveries: DataFrame, producer_log: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a model, and return each delivery's split, known fault and predicted fault.

    One in five of the messages found in the producer log is held out as the `test` split.
    """
    known_faults = producer_log.groupBy("delivery_id").agg(
        min_by(coalesce("fault", lit(NO_FAULT)), "send_id").alias("known_fault")
    )
    split = (
        when(isnull("known_fault"), "unlabelled")
        .when(col("delivery_id") % TEST_ONE_IN == 0, "test")
        .otherwise("train")
    )
    examples = extract_message_features(deliveries).join(
        known_faults, "delivery_id", "left"
    )
    examples = stage(examples.withColumn("data_split", split), "examples")
    model = train(examples.filter("data_split = 'train'"))
    model.save(model_path)
    return model.transform(examples).select(
        "delivery_id", "data_split", "known_fault", "predicted_fault"
    )


def extract_message_features(deliveries: DataFrame) -> DataFrame:
    """Return `delivery_id` and the `FEATURES` as small integers, using only the raw messages.

    Transit time is also measured relative to the lowest-latency message of the same vehicle and of
    the same partition within a time bucket, which cancels out clock offsets and broker stalls.
    """
    has_ingest_time = is_usable() & (col("ingest_time") > 0)
    messages = stage(
        decode(deliveries).select(
            *ARRIVAL_ORDER,
            *DEDUP_KEY,
            "source_partition",
            (~is_usable()).alias("is_dead"),
            expr("double(ingest_time) - event_time AS age"),
            when(has_ingest_time, col("ingest_time")).alias("stamp"),
            when(has_ingest_time, expr("double(arrival_ms) - ingest_time")).alias(
                "transit"
            ),
            floor_to_multiple("arrival_ms", 15 * MINUTE_MS).alias("quarter"),
            floor_to_multiple("arrival_ms", MINUTE_MS).alias("minute"),
        ),
        "messages",
    )
    first_copy = F.min(struct(*ARRIVAL_ORDER))["envelope_id"].alias("first_copy")
    baselines = {
        DEDUP_KEY: [first_copy, F.min("stamp").alias("first_stamp")],
        ("vehicle_id", "quarter"): [F.min("transit").alias("vehicle_transit")],
        ("source_partition", "minute"): [
            F.min(F.abs("transit")).alias("partition_transit")
        ],
    }
    samples = run_concurrently(
        deliveries.sparkSession,
        *[partial(KeySample.draw, messages, keys) for keys in baselines],
    )
    enriched = messages
    for sample in samples:
        enriched = salted_lookup_join(
            enriched,
            messages.groupBy(*sample.keys).agg(*baselines[sample.keys]),
            sample,
        )
    return enriched.select(
        col("envelope_id").alias("delivery_id"),
        col("is_dead").cast("int"),
        expr("int(NOT is_dead AND envelope_id != first_copy) AS is_repeat"),
        _log2_bucket("stamp - first_stamp").alias("restamped"),
        _log2_bucket("age").alias("backdated"),
        _log2_bucket("transit").alias("transit"),
        _log2_bucket("transit - vehicle_transit").alias("held"),
        _log2_bucket("transit - partition_transit").alias("queued"),
    )


def train(examples: DataFrame, max_labels: int = 1_000) -> PipelineModel:
    """Fit a decision tree that predicts `known_fault` from the `FEATURES`.

    Identical examples are first aggregated into weighted rows. This keeps training cheap
    regardless of log size and avoids sampling, so the result is deterministic.

    Args:
        max_labels: Maximum number of distinct labels, since the tree's statistics grow with the
            label count. Labels are never dropped; exceeding the limit raises `ValueError`.
    """
    spark = examples.sparkSession
    weighted_examples = examples.groupBy(*FEATURES, "known_fault").agg(
        count("*").alias("weight")
    )
    weighted_examples = stage(weighted_examples, "example-cells")
    label_counts = weighted_examples.groupBy("known_fault").agg(
        F.sum("weight").alias("weight")
    )
    label_counts = label_counts.orderBy(desc("weight"), "known_fault").take(
        max_labels + 1
    )
    labels = [row.known_fault for row in label_counts]
    if len(labels) > max_labels:
        raise ValueError(f"the log names more than {max_labels} different faults")
    if not labels:
        labels = [NO_FAULT]
        default_row = {
            **dict.fromkeys(FEATURES, 0),
            "known_fault": NO_FAULT,
            "weight": 1,
        }
        weighted_examples = create_literal_df(
            spark, [default_row], get_schema_ddl(weighted_examples)
        )

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    label = array_position(lit(labels), col("known_fault")) - 1
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(labels)}}
    indexed = assembler.transform(weighted_examples).select(
        "*", label.alias("label", metadata=label_metadata)
    )
    tree = DecisionTreeClassifier(
        weightCol="weight",
        maxDepth=7,
        maxBins=64,
        minWeightFractionPerNode=0.0005,
        seed=0,
    ).fit(indexed)
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_fault", labels=labels
    )
    return PipelineModel([assembler, tree, label_converter])


def _log2_bucket(duration_ms: str) -> Column:
    """Bucket a duration on a log2 scale, capped at 24; 0 if non-positive and -1 if null."""
    bucket_sql = f"int(least(log2(greatest({duration_ms}, 0) + 1), 24))"
    return expr(f"nvl2({duration_ms}, {bucket_sql}, -1)")
