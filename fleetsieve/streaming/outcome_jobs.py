"""Jobs that each write one classification output, for teams that don't need the full pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fleetsieve.functions.rules import has_status
from fleetsieve.policy import DEFAULT_POLICY, LATE, OK, Policy
from fleetsieve.schemas import RULE_COLUMNS
from fleetsieve.sinks.audit_log import AuditLog
from fleetsieve.sinks.metrics import MetricsExport
from fleetsieve.sinks.versioned import VersionedTable
from fleetsieve.streaming.classifier import ClassifiedBatch, StreamClassifier


def start_audit_log(
    envelopes: DataFrame,
    output: str,
    checkpoint: str,
    interval_s: float | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Write an audit log entry for every accepted, late and duplicate envelope."""
    spark = envelopes.sparkSession
    audit_log = AuditLog(spark, output)

    def write_batch(batch: ClassifiedBatch) -> None:
        audit_log.write(batch.rows, batch.batch_id)

    classifier = StreamClassifier(spark, checkpoint, policy)
    return classifier.start(
        envelopes.select(*RULE_COLUMNS), write_batch, output, interval_s
    )


def start_metrics_export(
    envelopes: DataFrame,
    output: str,
    checkpoint: str,
    interval_s: float | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Export the cumulative outcome counts after every micro-batch."""
    spark = envelopes.sparkSession
    exporter = MetricsExport(spark, output)

    def write_batch(batch: ClassifiedBatch) -> None:
        exporter.write(batch.progress.totals, batch.batch_id)

    classifier = StreamClassifier(spark, checkpoint, policy)
    return classifier.start(
        envelopes.select(*RULE_COLUMNS), write_batch, output, interval_s
    )


def start_deduplication(
    envelopes: DataFrame,
    output: str,
    checkpoint: str,
    interval_s: float | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Deduplicate valid envelopes, including late ones, and append them with `expiry_ms`."""
    spark = envelopes.sparkSession
    table = VersionedTable(spark, output)

    def write_batch(batch: ClassifiedBatch) -> None:
        deduplicated_df = batch.rows.filter(has_status(OK, LATE)).drop(
            "status", "watermark_ms"
        )
        expiry = col("arrival_ms") + policy.retention_ms
        table.publish(deduplicated_df.withColumn("expiry_ms", expiry), batch.batch_id)

    return StreamClassifier(spark, checkpoint, policy).start(
        envelopes, write_batch, output, interval_s
    )
