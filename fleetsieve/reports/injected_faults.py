"""Reports that reconcile producer-logged fault injections with the faults the job detected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, inline

from fleetsieve.functions.clock import hour_start
from fleetsieve.operators.faults import (
    LATE_FAULT,
    OUT_OF_ORDER_FLUSH_FAULT,
    OUT_OF_ORDER_FAULT,
    MALFORMED,
    NO_FAULT,
    DUPLICATE_FAULT,
)
from fleetsieve.policy import DLQ, DUP, LATE

# Expected classification status for each detectable fault.
EXPECTED_STATUS = {DUPLICATE_FAULT: DUP, LATE_FAULT: LATE, MALFORMED: DLQ}


def summarize_faults_by_producer(producer_log: DataFrame) -> DataFrame:
    """Count generated events, sent messages and injected faults by type for each producer."""

    def count_faults(*faults: str):
        return count_if(col("fault").isin(*faults))

    sends = producer_log.select("send_id", "producer_id", "fault").distinct()
    return sends.groupBy("producer_id").agg(
        (count("*") - count_faults(DUPLICATE_FAULT)).alias("events_generated"),
        count("*").alias("total_sent"),
        count_faults(DUPLICATE_FAULT).alias("duplicates_injected"),
        count_faults(OUT_OF_ORDER_FAULT, OUT_OF_ORDER_FLUSH_FAULT).alias(
            "out_of_order_injected"
        ),
        count_faults(LATE_FAULT).alias("late_injected"),
        count_faults(MALFORMED).alias("malformed_injected"),
    )


def count_by_fault_and_status(
    classified: DataFrame, producer_log: DataFrame
) -> DataFrame:
    """Count messages by injected fault and classification status.

    Messages missing from the producer log are `UNLOGGED`; sends without a message are `UNMATCHED`.
    """
    send_counts = _count_sends_by_message(producer_log)
    return (
        send_counts.join(
            classified.select("envelope_id", "status"), "envelope_id", "full"
        )
        .fillna({"fault": "UNLOGGED", "status": "UNMATCHED", "sends": 1})
        .groupBy("fault", "status")
        .agg(F.sum("sends").alias("messages"))
    )


def hourly_detection_rates(classified: DataFrame, producer_log: DataFrame) -> DataFrame:
    """Compute hourly classification recall and precision for each detectable fault."""
    counts_sql = ", ".join(
        f"struct('{fault}' AS fault, sum(if(fault = '{fault}', sends, 0)) AS injected, "
        f"sum(if(status = '{status}', sends, 0)) AS flagged, "
        f"sum(if(fault = '{fault}' AND status = '{status}', sends, 0)) AS caught)"
        for fault, status in EXPECTED_STATUS.items()
    )
    return (
        _count_sends_by_message(producer_log)
        .join(classified, "envelope_id")
        .groupBy(hour_start())
        .agg(expr(f"array({counts_sql}) AS tallies"))
        .select("hour_start_ms", inline("tallies"))
        .selectExpr(
            "*",
            "try_divide(caught, injected) AS recall_rate",
            "try_divide(caught, flagged) AS precision_rate",
        )
    )


def _count_sends_by_message(producer_log: DataFrame) -> DataFrame:
    """Count distinct sends per message and fault. Pre-aggregating avoids hot join keys."""
    sends = producer_log.fillna({"fault": NO_FAULT})
    return sends.groupBy(col("delivery_id").alias("envelope_id"), "fault").agg(
        count_distinct("send_id").alias("sends")
    )
